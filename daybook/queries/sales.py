"""Sales metrics from the order history, by day, seller, category and geography."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from daybook.functions.times import date_range
from daybook.models import anomalies, forecast
from daybook.operators import metrics
from daybook.operators.dimensions import CUSTOMERS, PRODUCTS, SELLERS
from daybook.queries import REPORTING_PERIOD
from daybook.reports import estimates, revenue, sellers
from daybook.sources.dataset import Dataset
from daybook.sources.frames import create_dates_df


def daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily order count, units sold, gross merchandise value and average order value."""
    return metrics.daily_metrics(Dataset(spark, data_dir)["order_history"])


def seller_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders and revenue per day and seller, using the seller's current name."""
    dataset = Dataset(spark, data_dir)
    return metrics.seller_metrics(
        dataset["order_history"], SELLERS.current(dataset["seller_feed"])
    )


def category_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders and revenue per day and current category."""
    dataset = Dataset(spark, data_dir)
    return metrics.category_metrics(
        dataset["order_history"], PRODUCTS.current(dataset["product_feed"])
    )


def customer_metrics(
    spark: SparkSession, data_dir: str, period: tuple[date, date] = REPORTING_PERIOD
) -> DataFrame:
    """Return the exact distinct buyer count per day, with 0 for days in `period` that have no orders."""
    return metrics.customer_metrics(
        Dataset(spark, data_dir)["order_history"],
        create_dates_df(spark, date_range(*period)),
    )


def sales_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the two dashboard cards for each day: revenue and top five sellers."""
    return metrics.sales_cards(
        daily_metrics(spark, data_dir), seller_metrics(spark, data_dir)
    )


def orders_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each order with the current attributes of its seller and product."""
    dataset = Dataset(spark, data_dir)
    return metrics.enrich_orders(
        dataset["order_history"],
        SELLERS.current(dataset["seller_feed"]),
        PRODUCTS.current(dataset["product_feed"]),
    )


def revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue with day-over-day, week-over-week and month-to-date comparisons."""
    return revenue.revenue_trend(Dataset(spark, data_dir)["order_history"])


def revenue_calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return subtotals and distinct buyer counts by year, month and weekday."""
    return revenue.calendar_rollup(Dataset(spark, data_dir)["order_history"])


def revenue_by_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly sales by seller country and customer city."""
    dataset = Dataset(spark, data_dir)
    return revenue.revenue_by_geography(
        dataset["order_history"],
        SELLERS.current(dataset["seller_feed"]),
        CUSTOMERS.current(dataset["customer_feed"]),
    )


def order_status_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue by order status."""
    return revenue.status_mix(Dataset(spark, data_dir)["order_history"])


def seller_rolling_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rolling and cumulative revenue per seller."""
    return sellers.rolling_revenue(Dataset(spark, data_dir)["order_history"])


def seller_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all sellers by monthly revenue, with cumulative shares."""
    return sellers.concentration(Dataset(spark, data_dir)["order_history"])


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of order value per month and category."""
    dataset = Dataset(spark, data_dir)
    return estimates.order_value_quantiles(
        dataset["order_history"], PRODUCTS.current(dataset["product_feed"])
    )


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the sellers, products and customers that account for at least 0.5% of all orders."""
    return estimates.heavy_hitters(Dataset(spark, data_dir)["order_history"])


def category_revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual revenue per category for the latest two weeks."""
    dataset = Dataset(spark, data_dir)
    return forecast.backtest(
        dataset["order_history"], PRODUCTS.current(dataset["product_feed"])
    )


def order_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each order for price and quantity anomalies relative to its product and customer."""
    return anomalies.score_anomalies(Dataset(spark, data_dir)["order_history"])
