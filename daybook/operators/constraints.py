"""Column and key constraint checks that a database would enforce but plain files do not."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Constraints:
    """NOT NULL constraints and maximum character lengths for string columns."""

    required: tuple[str, ...]
    max_length: Mapping[str, int]

    def missing(self) -> Column:
        """Return whether any required column is null. Empty strings do not count as null."""
        return reduce(
            or_, [F.col(name).isNull() for name in self.required], F.lit(False)
        )

    def too_long(self) -> Column:
        """Return whether any string exceeds its maximum length. The result is never null."""
        length_violations = [
            F.length(name) > limit for name, limit in self.max_length.items()
        ]
        return reduce(or_, length_violations, F.lit(False)).eqNullSafe(True)

    def problem(self) -> Column:
        """Return the first violation, 'missing' or 'too_long', or null for a valid record."""
        return F.when(self.missing(), "missing").when(self.too_long(), "too_long")

    def fits(self) -> Column:
        """Return whether a record satisfies all constraints."""
        return ~self.missing() & ~self.too_long()


def count_nulls(
    records: DataFrame, batch_col: str, constraints: Constraints
) -> DataFrame:
    """Count nulls in each required column, grouped by `batch_col`, in a single pass."""
    required_cols = list(constraints.required)
    null_counts = [
        F.count_if(F.col(name).isNull()).alias(name) for name in required_cols
    ]
    return (
        records.groupBy(batch_col)
        .agg(F.count("*").alias("records"), *null_counts)
        .unpivot([batch_col, "records"], required_cols, "column_name", "null_count")
        .select(
            F.col(batch_col).cast("string").alias("batch"),
            "column_name",
            "records",
            "null_count",
            (F.col("null_count") == 0).alias("passed"),
        )
    )


def find_orphan_keys(
    child_df: DataFrame, parent_df: DataFrame, key: str, *aggregates: Column
) -> DataFrame:
    """Return one row per non-null `key` in `child_df` missing from `parent_df`, with `aggregates` over its rows."""
    child_keys = child_df.filter(F.col(key).isNotNull()).groupBy(key).agg(*aggregates)
    return child_keys.join(parent_df.select(key), key, "left_anti")
