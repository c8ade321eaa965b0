"""Helpers for disk-efficient writes: compression, and skipping the shuffle when rows are already clustered."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.operators.hot_keys import is_broadcastable

# Gzip files and Parquet row groups are not splittable across tasks, so keep both small.
_GZIP_OPTIONS = {"compression": "gzip", "maxRecordsPerFile": "250000"}
_ZSTD_OPTIONS = {"compression": "zstd", "parquet.block.size": str(16 * 2**20)}
# Write options by file format. Readers need no options and handle files written with or without these.
COMPRESSION_OPTIONS = {
    "json": _GZIP_OPTIONS,
    "text": _GZIP_OPTIONS,
    "parquet": _ZSTD_OPTIONS,
}

MAX_OPEN_FILES = 24
_SMALL_FILES_PER_FOLDER = 4
_ROWS_WORTH_A_FILE = 50_000


@contextmanager
def unsorted(rows: DataFrame) -> Iterator[DataFrame]:
    """Yield `rows` set up for a partitioned write that uses concurrent file writers instead of sorting.

    Beyond `MAX_OPEN_FILES` output partitions, a task falls back to sorting its remaining rows. Spark only exposes
    this as a session config, so a separate session is used to avoid affecting writes in other threads.
    """
    spark = rows.sparkSession
    view_name = f"daybook_{uuid.uuid4().hex}"
    write_session = spark.newSession()
    for name, value in spark.conf.getAll.items() - write_session.conf.getAll.items():
        # Application-level configs cannot be set here, but already apply to every session.
        with suppress(AnalysisException):
            write_session.conf.set(name, value)
    write_session.conf.set("spark.sql.maxConcurrentOutputFileWriters", MAX_OPEN_FILES)
    rows.createGlobalTempView(view_name)
    try:
        yield write_session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def should_repartition(rows: DataFrame, partition_column: str) -> bool:
    """Return whether `rows` should be repartitioned before a write partitioned by `partition_column`.

    Only that column is scanned. Small tables always return True, since the shuffle is cheaper than the check.
    """
    counts = rows.groupBy(F.spark_partition_id().alias("task"), partition_column).agg(
        F.count("*").alias("records")
    )
    return is_broadcastable(rows) or should_repartition_from_counts(
        counts, partition_column
    )


def should_repartition_from_counts(counts: DataFrame, partition_column: str) -> bool:
    """Return whether a write would create many small files, given `records` per `task` and `partition_column`.

    Many output partitions per task do not justify a shuffle alone, since Spark packs more input files into each
    task as a table grows. Beyond `MAX_OPEN_FILES` partitions the task sorts locally, which is cheaper than shuffling
    and sorting the whole table. Such tasks only matter if their files are small and they hold most of the rows.
    """
    file_stats = counts.groupBy("task", partition_column).agg(
        F.sum("records").alias("records")
    )
    task_stats = file_stats.groupBy("task").agg(
        F.count("*").alias("files"), F.sum("records").alias("records")
    )
    is_fragmented = (F.col("files") > MAX_OPEN_FILES) & (
        F.col("records") < F.col("files") * _ROWS_WORTH_A_FILE
    )
    totals = task_stats.select(
        F.sum(F.when(is_fragmented, F.col("records"))), F.sum("files"), F.sum("records")
    )
    fragmented_records, total_files, total_records = (
        total or 0 for total in totals.first()
    )
    if 2 * fragmented_records > total_records:
        return True
    small_files = total_files - total_records // _ROWS_WORTH_A_FILE
    return (
        small_files > 0
        and small_files
        > _SMALL_FILES_PER_FOLDER * counts.select(partition_column).distinct().count()
    )
