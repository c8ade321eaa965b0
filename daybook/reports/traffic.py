"""Site traffic reports: hourly anomaly detection and daily traffic compared with sales."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions.numbers import cast_total, safe_divide
from daybook.operators.metrics import aggregate_sales
from daybook.operators.traffic import get_latest_readings


def detect_hourly_anomalies(
    readings: DataFrame,
    baseline_days: int = 28,
    min_baseline_values: int = 14,
    threshold: float = 3.0,
) -> DataFrame:
    """Find values more than `threshold` standard deviations from the mean for the same hour on preceding days."""
    baseline_window = (
        Window.partitionBy("metric_type", "hour_of_day")
        .orderBy(F.unix_date("metric_date"))
        .rangeBetween(-baseline_days, -1)
    )
    value = F.col("metric_value")
    has_variance = F.min(value).over(baseline_window) < F.max(value).over(
        baseline_window
    )
    return (
        get_latest_readings(readings)
        .dropna(subset="metric_value")
        .select(
            "metric_type",
            "metric_date",
            "hour_of_day",
            "metric_value",
            F.avg(value).over(baseline_window).alias("baseline_mean"),
            F.stddev_samp(value).over(baseline_window).alias("baseline_sd"),
            (
                has_variance
                & (F.count(value).over(baseline_window) >= min_baseline_values)
            ).alias("comparable"),
        )
        .withColumn(
            "z_score", safe_divide(value - F.col("baseline_mean"), "baseline_sd")
        )
        .filter(F.col("comparable") & (F.abs("z_score") > threshold))
        .drop("comparable")
    )


def traffic_and_orders(readings: DataFrame, orders: DataFrame) -> DataFrame:
    """Join daily page views and errors with daily sales. `orders_per_view` requires all 24 hours of views."""

    def get_metric_value(metric_type: str) -> Column:
        return F.when(F.col("metric_type") == metric_type, F.col("metric_value"))

    daily_traffic = (
        get_latest_readings(readings)
        .dropna(subset="metric_value")
        .groupBy(F.col("metric_date").alias("dt"))
        .agg(
            F.sum(get_metric_value("page_views")).alias("page_views"),
            F.sum(get_metric_value("errors")).alias("errors"),
            F.count(get_metric_value("page_views")).alias("hours"),
        )
    )
    orders_count = F.zeroifnull("orders_count")
    is_complete_day = (F.col("hours") == 24) & (F.col("page_views") > 0)
    return daily_traffic.join(aggregate_sales(orders, "dt"), "dt", "full").select(
        "dt",
        "page_views",
        "errors",
        F.zeroifnull("hours").cast("int").alias("hours_covered"),
        orders_count.alias("orders_count"),
        cast_total("revenue").alias("gmv"),
        F.when(is_complete_day, safe_divide(orders_count, "page_views")).alias(
            "orders_per_view"
        ),
    )
