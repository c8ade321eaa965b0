"""Hot key detection and salted joins for skewed data.

Adaptive query execution splits a skewed join only if both sides come directly from a shuffle. That
excludes tables just aggregated by the join key, such as every current-state dimension.
`skew_aware_join` handles this case.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MERGE_GROUPS = 256
_MIN_HOT_KEY_FRACTION = 0.001
_SAMPLE_FRACTION = 0.1


def frequent_values(df: DataFrame, min_fraction: float, tolerance: float) -> DataFrame:
    """Return each `column` and `value` occurring in at least `min_fraction` of rows, with an estimated `count`.

    All columns must have the same type. Values below `min_fraction - tolerance` are never reported, and counts
    are off by at most half the tolerance: a sketch with k counters has an error below 3.5 / k of the row count.
    """
    num_counters = int(7 / tolerance)
    max_values = int(1 / (min_fraction - tolerance)) + 1
    # Merge sketches in two stages so that no single task has to merge them all.
    sketches = df.groupBy(F.spark_partition_id() % _MERGE_GROUPS).agg(
        F.count("*").alias("_rows"),
        *[
            F.expr(f"approx_top_k_accumulate({name}, {num_counters})").alias(name)
            for name in df.columns
        ],
    )
    merged_sketch = F.expr(f"approx_top_k_combine(sketch, {num_counters})")
    return (
        sketches.unpivot("_rows", df.columns, "column", "sketch")
        .groupBy("column")
        .agg(F.sum("_rows").alias("_rows"), merged_sketch.alias("sketch"))
        .select(
            "column",
            "_rows",
            F.inline(F.expr(f"approx_top_k_estimate(sketch, {max_values})")),
        )
        .filter(F.col("count") >= (min_fraction - tolerance / 2) * F.col("_rows"))
        .select("column", F.col("item").alias("value"), "count")
    )


def skew_aware_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    how: str = "inner",
    *,
    spread_by: Sequence[str],
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Join a potentially skewed `df` to a `lookup_df` with few rows per key (inner, left or semi).

    A lookup table within the broadcast threshold uses a regular join. Otherwise, rows with hot keys
    are salted across shuffle partitions by hashing `spread_by`, and matching lookup rows are replicated
    for each salt. Pass `keys_like` to detect hot keys from a DataFrame that is cheaper to read than `df`.
    The choice of hot keys never affects the result.
    """
    if is_broadcastable(lookup_df):
        return df.join(lookup_df, join_key, how)
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    is_hot = _is_hot_key(
        df if keys_like is None else keys_like, join_key, num_partitions
    )
    salt = F.when(
        is_hot, F.pmod(F.xxhash64(*spread_by), F.lit(num_partitions)).cast("int")
    ).otherwise(0)
    lookup_salts = F.explode(
        F.sequence(F.lit(0), F.when(is_hot, num_partitions - 1).otherwise(0))
    )
    joined = df.withColumn("_salt", salt).join(
        lookup_df.withColumn("_salt", lookup_salts), [join_key, "_salt"], how
    )
    return joined.drop("_salt")


def _is_hot_key(df: DataFrame, join_key: str, num_partitions: int) -> Column:
    """Return whether a key, including null, fills at least half an average partition. At most 2,000 keys qualify."""
    min_fraction = max(0.5 / num_partitions, _MIN_HOT_KEY_FRACTION)
    sample = df.select(F.xxhash64(join_key).alias("key_hash")).sample(
        _SAMPLE_FRACTION, seed=0
    )
    return F.xxhash64(join_key).isin(
        [
            row.value
            for row in frequent_values(sample, min_fraction, min_fraction / 2).collect()
        ]
    )


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether `df` would be broadcast, using the optimizer's size check, which has no public PySpark API."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )
