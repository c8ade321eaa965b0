"""Approximate aggregations using mergeable sketches, which shuffle a few kilobytes per task instead of raw IDs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.functions.times import month_start
from daybook.operators.hot_keys import frequent_values, skew_aware_join

# 2^14 registers give a standard error of about 0.8%.
_HLL_LG_CONFIG_K = 14


def _build_hll_sketch(col_name: str) -> Column:
    """Build a HyperLogLog sketch of a column's non-null values.

    Values are hashed first to support any data type and to count empty strings, which sketches ignore.
    """
    return F.hll_sketch_agg(
        F.when(F.isnotnull(col_name), F.xxhash64(col_name)), _HLL_LG_CONFIG_K
    )


def _estimate_distinct_count(sketch: Column, value_count: Column) -> Column:
    """Estimate the distinct count from a sketch, floored at 1 and then capped at `value_count`."""
    return F.least(F.greatest(F.hll_sketch_estimate(sketch), F.lit(1)), value_count)


def active_customers(
    orders: DataFrame, window_days: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Estimate distinct buyer counts over trailing windows ending on each day with orders."""
    daily_sketches = orders.groupBy(F.col("dt").alias("day")).agg(
        F.count("*").alias("orders"), _build_hll_sketch("customer_id").alias("buyers")
    )
    return (
        daily_sketches.withColumn("window_days", F.explode(F.lit(list(window_days))))
        .withColumn(
            "dt",
            F.explode(F.sequence("day", F.date_add("day", F.col("window_days") - 1))),
        )
        .groupBy("dt", "window_days")
        .agg(
            F.sum("orders").alias("orders_count"),
            _estimate_distinct_count(F.hll_union_agg("buyers"), F.sum("orders")).alias(
                "active_customers"
            ),
            F.max("day").alias("last_day"),
        )
        .filter(F.col("last_day") == F.col("dt"))
        .drop("last_day")
    )


def order_value_quantiles(
    orders: DataFrame, products: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of order amounts per month and current category."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    estimates = F.percentile_approx(
        "total_amount", list(quantiles.values()), int(1 / rank_error)
    )
    enriched = skew_aware_join(
        orders,
        products.select("product_id", "category"),
        "product_id",
        "left",
        spread_by=["order_id"],
    )
    return enriched.groupBy(month_start(), "category").agg(
        F.count("*").alias("orders_count"),
        *[estimates[index].alias(name) for index, name in enumerate(quantiles)],
    )


def heavy_hitters(
    orders: DataFrame, min_share: float = 0.005, tolerance: float = 0.001
) -> DataFrame:
    """Find the sellers, products and customers that account for at least `min_share` of all orders.

    Any false positives are within `tolerance` of that share.
    """
    member_ids = orders.select(
        [F.col(f"{name}_id").alias(name) for name in ("seller", "product", "customer")]
    )
    return frequent_values(member_ids, min_share, tolerance).toDF(
        "dimension", "member_id", "estimated_orders"
    )


def feed_profile(records: DataFrame, batch_col: str = "delivery_id") -> DataFrame:
    """Return exact record and null counts and an approximate distinct count per batch and column."""
    columns = [col_name for col_name in records.columns if col_name != batch_col]

    def profile_column(col_name: str) -> Column:
        return F.struct(
            F.lit(col_name).alias("column_name"),
            (F.count("*") - F.count(col_name)).alias("null_count"),
            _estimate_distinct_count(
                _build_hll_sketch(col_name), F.count(col_name)
            ).alias("distinct_values"),
        )

    batch_stats = records.groupBy(batch_col).agg(
        F.count("*").alias("records"),
        F.array(*map(profile_column, columns)).alias("all"),
    )
    profiles = batch_stats.select(batch_col, "records", F.inline("all"))
    return profiles.select(
        batch_col, "column_name", "records", "null_count", "distinct_values"
    )
