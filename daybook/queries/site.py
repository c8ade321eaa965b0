"""Reports on site traffic and events."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from daybook.operators.dimensions import PRODUCTS
from daybook.operators.events import file_events, parse_lines
from daybook.queries import TODAY
from daybook.queries.checks import build_final_fact
from daybook.reports import traffic, visits
from daybook.sources.dataset import Dataset


def hourly_metric_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect hourly metrics that are outliers relative to the same hour in the previous four weeks."""
    return traffic.detect_hourly_anomalies(Dataset(spark, data_dir)["hourly_metrics"])


def traffic_and_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily page views, errors, orders and revenue."""
    dataset = Dataset(spark, data_dir)
    return traffic.traffic_and_orders(
        dataset["hourly_metrics"], dataset["order_history"]
    )


def event_daily_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate site events by day, event type and device."""
    return visits.daily_engagement(Dataset(spark, data_dir)["app_events"])


def event_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's events with a 30-minute inactivity timeout."""
    return visits.sessionize_events(Dataset(spark, data_dir)["app_events"])


def event_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily users through the funnel from page view to click to purchase."""
    return visits.purchase_funnel(Dataset(spark, data_dir)["app_events"])


def event_source_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find event mismatches between the landed files and the operational log."""
    dataset = Dataset(spark, data_dir)
    return visits.reconcile_event_sources(
        file_events(parse_lines(dataset["event_csv_lines"])), dataset["app_events"]
    )


def product_page_conversion(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Compare monthly page views with orders for each product."""
    dataset = Dataset(spark, data_dir)
    products = PRODUCTS.current(dataset["product_feed"])
    return visits.product_conversion(
        dataset["app_events"], build_final_fact(dataset, today), products
    )
