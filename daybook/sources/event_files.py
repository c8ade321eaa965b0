"""Read daily event files, named `events_<yyyy-MM-dd>.csv`, as numbered lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.operators.ranking import running_totals

_LINE_NUMBERS_PER_DAY = 10**12


def read_event_files(spark: SparkSession, directory: str) -> DataFrame:
    """Read the event files in a directory into `line_no`, `file_name` and `line_text` columns.

    `line_no` increases monotonically within a file and across days, and is deterministic
    across reads. Large files are split across tasks.
    """
    lines_df = spark.read.text(
        directory, pathGlobFilter="events_????-??-??.csv"
    ).select(
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place_in_block"),
        F.col("value").alias("line_text"),
    )
    numbered_df = running_totals(
        lines_df, ["file_name"], ["block", "place_in_block"], {"line_in_file": F.lit(1)}
    )
    epoch_day = F.unix_date(F.to_date("file_name", "'events_'yyyy-MM-dd'.csv'")).cast(
        "bigint"
    )
    line_no = epoch_day * _LINE_NUMBERS_PER_DAY + F.col("line_in_file")
    return numbered_df.select(line_no.alias("line_no"), "file_name", "line_text")
