"""Column expressions shared by the corpus operators."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, Window
from pyspark.sql import functions as F


def sanitize_text(column: str = "text") -> Column:
    """Convert null text to an empty string and invalid UTF-8 bytes to replacement characters."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def word_count(text: Column) -> Column:
    """Count words delimited by ASCII whitespace."""
    return F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


def exclusive_running_sum(
    value: Column | str, partition_by: Sequence[str], order_by: Sequence[Column | str]
) -> Column:
    """Sum `value` over the preceding rows of each window partition. Partitions must be bounded in size."""
    preceding_rows = (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.zeroifnull(F.sum(value).over(preceding_rows))


def bind_once(value: Column | str, func: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once per row and pass it to `func`, avoiding per-element evaluation in array functions."""
    return F.transform(F.array(value), lambda x: func(x))[0]
