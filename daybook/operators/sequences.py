"""Lag and run detection (gaps and islands) for sequences too large for one task.

A sequence is split into slices, numbered in row order in `SLICE_COLUMN`: either time buckets or
the range partitions from `ranking.assign_range_slices`. Each slice is processed independently, and
only its boundary rows are combined with those of other slices.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.operators.ranking import SLICE_COLUMN


def with_previous(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str], value_col: str
) -> DataFrame:
    """Add `previous`, the lag of `value_col` per key, ordered by `order_by`. It is null for a key's first row."""
    boundary_rows = (
        df.groupBy(*key_cols, SLICE_COLUMN)
        .agg(
            F.max_by(
                value_col, F.struct(*order_by) if len(order_by) > 1 else order_by[0]
            ).alias(value_col)
        )
        .withColumn(
            value_col,
            F.lag(value_col).over(Window.partitionBy(*key_cols).orderBy(SLICE_COLUMN)),
        )
    )
    slice_window = Window.partitionBy(*key_cols, SLICE_COLUMN).orderBy(
        "_own", *order_by
    )
    return (
        df.withColumn("_own", F.lit(True))
        .unionByName(
            boundary_rows.withColumn("_own", F.lit(False)), allowMissingColumns=True
        )
        .withColumn("previous", F.lag(value_col).over(slice_window))
        .filter("_own")
        .drop("_own", SLICE_COLUMN)
    )


def find_partial_runs(
    df: DataFrame, key_cols: Sequence[str], time_col: str, state: Column, value_col: str
) -> DataFrame:
    """Find runs of equal, non-null `state` within each slice. `time_col` must be unique per key.

    Each partial run has a `state`, `started_at`, `last_seen_at`, number of `samples` and `peak` value.
    `ended_at` is the start of the next partial run in the slice, and `opens_slice` flags the first.
    """
    slice_window = Window.partitionBy(*key_cols, SLICE_COLUMN).orderBy(time_col)
    running_window = slice_window.rowsBetween(Window.unboundedPreceding, 0)
    return (
        df.withColumn("state", state)
        .withColumn("changed", F.col("state") != F.lag("state").over(slice_window))
        .withColumn("piece", F.count_if("changed").over(running_window))
        .groupBy(*key_cols, SLICE_COLUMN, "piece", "state")
        .agg(
            F.min(time_col).alias("started_at"),
            F.max(time_col).alias("last_seen_at"),
            F.count("*").alias("samples"),
            F.max(value_col).alias("peak"),
        )
        .withColumn(
            "ended_at",
            F.lead("started_at").over(
                Window.partitionBy(*key_cols, SLICE_COLUMN).orderBy("piece")
            ),
        )
        .withColumn("opens_slice", F.col("piece") == 0)
        .drop("piece")
    )


def merge_partial_runs(partial_runs: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Merge the output of `find_partial_runs` into complete runs. `ended_at` is null for a key's last run."""
    is_boundary = F.col("opens_slice") | F.col("ended_at").isNull()
    # Interior runs are already complete and stay in their slice; only boundary runs share a partition per key.
    partial_runs = partial_runs.withColumn(
        SLICE_COLUMN, F.when(~is_boundary, F.col(SLICE_COLUMN))
    )
    slice_window = Window.partitionBy(*key_cols, SLICE_COLUMN).orderBy("started_at")
    running_window = slice_window.rowsBetween(Window.unboundedPreceding, 0)
    is_continuation = F.col("opens_slice") & F.col("state").eqNullSafe(
        F.lag("state").over(slice_window)
    )
    next_start = F.coalesce("ended_at", F.lead("started_at").over(slice_window))
    return (
        partial_runs.withColumns(
            {"starts_run": ~is_continuation, "ended_at": next_start}
        )
        .withColumn("run", F.count_if("starts_run").over(running_window))
        .groupBy(*key_cols, SLICE_COLUMN, "run", "state")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("last_seen_at").alias("last_seen_at"),
            F.max_by("ended_at", "started_at").alias("ended_at"),
            F.sum("samples").alias("samples"),
            F.max("peak").alias("peak"),
        )
        .drop(SLICE_COLUMN, "run")
    )


def build_date_spine(dates: DataFrame) -> DataFrame:
    """Return one `dt` row per calendar date from the minimum to the maximum `dt` in `dates`, inclusive."""
    return dates.agg(F.sequence(F.min("dt"), F.max("dt")).alias("dates")).select(
        F.explode("dates").alias("dt")
    )
