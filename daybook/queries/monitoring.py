"""Monitoring queries for the job schedulers."""

from pyspark.sql import DataFrame, SparkSession

from daybook.reports import monitoring
from daybook.sources.dataset import Dataset


def monitoring_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the values of all monitoring panels for the last hour."""
    return monitoring.dashboard_panels(Dataset(spark, data_dir)["monitor_samples"])


def metric_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest value and its age for each time series."""
    return monitoring.latest_values(Dataset(spark, data_dir)["monitor_samples"])


def metric_rate_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean task duration over a trailing five-minute window, for the full history."""
    return monitoring.mean_task_duration(Dataset(spark, data_dir)["monitor_samples"])


def counter_hourly_increase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly task counts and failure rates per scheduler."""
    return monitoring.hourly_task_counts(Dataset(spark, data_dir)["monitor_samples"])


def heartbeat_stalls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods longer than one minute without a scheduler heartbeat."""
    return monitoring.heartbeat_stalls(Dataset(spark, data_dir)["monitor_samples"])
