"""Customer reports and models."""

from pyspark.sql import DataFrame, SparkSession

from daybook.models import dormancy, segments
from daybook.operators.dimensions import CUSTOMERS
from daybook.reports import customers, estimates
from daybook.sources.dataset import Dataset


def customer_active_dormant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, active, recent, dormant and reactivated customers per day."""
    return customers.activity_by_day(Dataset(spark, data_dir)["order_history"])


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report buyers and revenue by month for each monthly signup cohort."""
    data = Dataset(spark, data_dir)
    return customers.cohort_retention(
        data["order_history"], CUSTOMERS.current(data["customer_feed"])
    )


def customer_value_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return customers.value_scores(Dataset(spark, data_dir)["order_history"])


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts that have shared an email address."""
    return customers.identity_clusters(Dataset(spark, data_dir)["customer_feed"])


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, weekly and monthly active customers."""
    return estimates.active_customers(Dataset(spark, data_dir)["order_history"])


def customer_dormancy_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's predicted dormancy risk for the latest 30 days, with the actual outcome."""
    return dormancy.backtest(Dataset(spark, data_dir)["order_history"])


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster buyers into five segments."""
    return segments.segment_customers(Dataset(spark, data_dir)["order_history"])


def site_user_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each site account to customers by email address, and report their orders and revenue."""
    data = Dataset(spark, data_dir)
    current_customers = CUSTOMERS.current(data["customer_feed"])
    return customers.match_site_users(
        data["app_users"], current_customers, data["order_history"]
    )
