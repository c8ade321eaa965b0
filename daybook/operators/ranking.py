"""Deduplication, ranking and running totals for groups of any size.

A plain window function sends an entire group to one task. These operators either reduce each group
before the shuffle or split it into slices that are processed in parallel.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.scratch import materialize

SLICE_COLUMN = "_slice"


def latest_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the greatest `order_by`. Duplicates are reduced before the shuffle."""
    value_cols = [name for name in df.columns if name not in key_cols]
    latest = F.max_by(F.struct(*value_cols), F.struct(*order_by))
    return (
        df.groupBy(*key_cols).agg(latest.alias("latest")).select(*key_cols, "latest.*")
    )


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
) -> DataFrame:
    """Return each group's first `limit` rows by `order_by`, with their 1-based row number in `place`."""

    def take_top_n(candidates: DataFrame, *partition_cols: str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return candidates.withColumn("place", row_number).filter(
            F.col("place") <= limit
        )

    # Up to this threshold, Spark's window group limit optimization already limits each task's output.
    if limit > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        salt = F.pmod(
            F.xxhash64(*df.columns),
            F.lit(df.sparkSession.sparkContext.defaultParallelism),
        )
        df = take_top_n(
            df.withColumn(SLICE_COLUMN, salt), *group_cols, SLICE_COLUMN
        ).drop(SLICE_COLUMN)
    return take_top_n(df, *group_cols)


def assign_range_slices(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Range-partition rows by `order_by` into similarly sized slices, numbered in order in `SLICE_COLUMN`.

    Range boundaries are sampled, so the result is materialized to give every reader the same slices.
    """
    return materialize(
        df.repartitionByRange(*order_by).withColumn(
            SLICE_COLUMN, F.spark_partition_id()
        ),
        "slices",
    )


def running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    measures: Mapping[str, Column],
) -> DataFrame:
    """Compute the cumulative sum of each measure by `order_by`, which must be unique within a group.

    The column `<name>` holds the sum through the current row and `<name>_overall` the group total.
    Each slice is summed independently, then offset by the totals of the preceding slices.
    """
    sliced = assign_range_slices(df, [*group_cols, *order_by])
    group_window = Window.partitionBy(*group_cols).orderBy(SLICE_COLUMN)
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = (
        sliced.groupBy(*group_cols, SLICE_COLUMN)
        .agg(*[F.sum(expr).alias(name) for name, expr in measures.items()])
        .select(
            F.struct(*group_cols, SLICE_COLUMN).alias("_part"),
            F.struct(
                *[F.sum(name).over(preceding_window).alias(name) for name in measures]
            ).alias("_offset"),
            *[
                F.sum(name).over(full_window).alias(f"{name}_overall")
                for name in measures
            ],
        )
    )
    running_window = (
        Window.partitionBy("_part")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = {
        name: F.zeroifnull(F.col("_offset")[name]) + F.sum(expr).over(running_window)
        for name, expr in measures.items()
    }
    return (
        sliced.withColumn("_part", F.struct(*group_cols, SLICE_COLUMN))
        .join(offsets, "_part")
        .withColumns(totals)
        .drop("_part", "_offset", SLICE_COLUMN)
    )
