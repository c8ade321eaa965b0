"""Queries that run each streaming job until it has processed all files in its input table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from daybook.operators.dimensions import CUSTOMERS, SELLERS
from daybook.queries import TODAY
from daybook.scratch import create_scratch_dir
from daybook.sources.dataset import Dataset
from daybook.streaming.dimensions import LiveDimension
from daybook.streaming.events import EventWindows
from daybook.streaming.monitoring import ImportErrorAlerts
from daybook.streaming.orders import (
    ActiveCustomers,
    OrderStatus,
    QualityAlerts,
    TopSellers,
)


def stream_top_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five sellers per day from the order stream."""
    dataset = Dataset(spark, data_dir)
    job = TopSellers(
        spark,
        create_scratch_dir(spark, "stream"),
        SELLERS.current(dataset["seller_feed"]),
    )
    return job.catch_up(dataset.stream("order_history"))


def stream_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records, distinct orders and distinct buyers per day from the raw order stream."""
    job = ActiveCustomers(spark, create_scratch_dir(spark, "stream"))
    return job.catch_up(Dataset(spark, data_dir).stream("order_feed"))


def stream_order_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's initial and current status from the raw order stream."""
    job = OrderStatus(spark, create_scratch_dir(spark, "stream"))
    return job.catch_up(Dataset(spark, data_dir).stream("order_feed"))


def stream_dq_alerts(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Return data quality alerts per delivery and rule from the raw order stream."""
    dataset = Dataset(spark, data_dir)
    job = QualityAlerts(
        spark, create_scratch_dir(spark, "stream"), dataset["order_deliveries"], today
    )
    return job.catch_up(dataset.stream("order_feed"))


def stream_dim_customer_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer dimension by upserting streamed snapshot records."""
    job = LiveDimension(spark, create_scratch_dir(spark, "stream"), CUSTOMERS)
    return job.catch_up(Dataset(spark, data_dir).stream("customer_feed"))


def stream_event_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate site events from streamed CSV lines over one-hour sliding windows."""
    job = EventWindows(spark, create_scratch_dir(spark, "stream"))
    return job.catch_up(Dataset(spark, data_dir).stream("event_csv_lines"))


def stream_import_error_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect import error incidents in the stream of monitoring samples."""
    job = ImportErrorAlerts(spark, create_scratch_dir(spark, "stream"))
    return job.catch_up(Dataset(spark, data_dir).stream("monitor_samples"))
