"""Hourly site traffic metrics from the API. If a date is refetched, the latest fetch takes precedence."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.functions.numbers import safe_divide
from daybook.schemas import METRIC_TYPES


def get_latest_readings(readings: DataFrame) -> DataFrame:
    """Return the most recently fetched reading per date, hour and metric type, even if its value is null."""
    return readings.groupBy("metric_date", "hour_of_day", "metric_type").agg(
        F.max_by("metric_value", "fetched_at").alias("metric_value"),
        F.max("fetched_at").alias("fetched_at"),
    )


def is_valid_reading() -> Column:
    """Return a predicate that is true for readings with an hour from 0 to 23 and a known metric type."""
    return (
        F.col("hour_of_day").between(0, 23) & F.col("metric_type").isin(METRIC_TYPES)
    ).eqNullSafe(True)


def build_hourly_grid(readings: DataFrame) -> DataFrame:
    """Pivot readings to one column per metric type, with all 24 hours of each date that has a valid reading."""
    pivoted = (
        readings.filter(is_valid_reading())
        .groupBy("metric_date", "hour_of_day")
        .agg(*[_latest_value(metric_type) for metric_type in METRIC_TYPES])
    )
    hour = F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour_of_day")
    grid = pivoted.select("metric_date").distinct().select("metric_date", hour)
    return grid.join(pivoted, ["metric_date", "hour_of_day"], "left").withColumns(
        {
            "error_rate": safe_divide("errors", "api_calls"),
            "complete": F.forall(F.array(*METRIC_TYPES), F.isnotnull),
        }
    )


def _latest_value(metric_type: str) -> Column:
    fetched_at = F.when(F.col("metric_type") == metric_type, F.col("fetched_at"))
    return F.max_by("metric_value", fetched_at).alias(metric_type)
