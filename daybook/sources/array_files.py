"""Reader for order payloads uploaded as raw API responses: one JSON array per file.

The files are stored under `orders/dt=<run date>/`. A JSON array is not splittable, so a single task
streams each file, validates its syntax in full and splits it into records for Spark to parse.
"""

import logging
from collections.abc import Iterator
from functools import partial
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook import schemas
from daybook.scratch import materialize
from daybook.sources.frames import ddl_to_arrow_schema, create_local_df
from daybook.sources.json_arrays import (
    BYTES_PER_READ,
    MalformedArray,
    iter_array_elements,
    chunk_elements,
)
from daybook.sources.task_files import can_open, open_file

log = logging.getLogger(__name__)

_PAYLOAD_READ_OPTIONS = {"pathGlobFilter": "*.json", "recursiveFileLookup": "true"}
_FILE_CHUNK_SCHEMA = (
    f"path string, offset bigint, elements {schemas.ELEMENTS}, problem string"
)
# Target JSON input size per task for the distinct ID count, regardless of the number or size of the files.
_BYTES_PER_TASK = 64 * 2**20


def read_array_files(files_df: DataFrame) -> DataFrame:
    """Read the records, with `dt` and `received`, from the files that `inspect_array_files` marked readable.

    Values of the wrong type become null, so that the quality gate rejects their delivery.
    """
    readable_df = files_df.filter("readable").select("path", "dt")
    spark = files_df.sparkSession
    paths = [row.path for row in readable_df.collect()]
    records_df = _parse_files(
        spark, paths, spark.sparkContext.defaultParallelism
    ).filter(F.isnotnull("received"))
    return (
        records_df.join(readable_df, "path")
        .drop("path", "problem")
        .withColumnRenamed("date", "order_date")
    )


def inspect_array_files(spark: SparkSession, raw_location: str) -> DataFrame:
    """Return one row per payload file: whether it is `readable` (a complete JSON array) and, if so, its statistics.

    `delivery_id` and `dt` are extracted from the path. The paths of unreadable files are also logged.
    """
    files_df = spark.read.load(
        f"{raw_location}/orders", "binaryFile", **_PAYLOAD_READ_OPTIONS
    )
    total_bytes = files_df.select(F.zeroifnull(F.sum("length"))).first()[0]
    tasks = max(spark.sparkContext.defaultParallelism, total_bytes // _BYTES_PER_TASK)
    # IDs are nearly unique, so partial aggregation before the shuffle would only make each task buffer all its IDs.
    records_df = (
        _parse_files(spark, [unquote(uri) for uri in files_df.inputFiles()], tasks)
        .select(
            "path", "problem", "id", "total", F.isnotnull("received").alias("is_record")
        )
        .repartition(tasks, "path", "id")
    )
    is_readable = F.isnull(F.max("problem"))
    metrics = {
        "records": F.count_if("is_record"),
        "distinct_ids": F.count_distinct("id"),
        "total_sum": F.sum("total"),
    }
    file_stats_df = records_df.groupBy("path").agg(
        F.regexp_extract("path", r"/([0-9]+)\.json$", 1)
        .try_cast("bigint")
        .alias("delivery_id"),
        F.regexp_extract("path", r"/dt=([0-9-]+)/[^/]*$", 1)
        .try_cast("date")
        .alias("dt"),
        is_readable.alias("readable"),
        *[
            F.when(is_readable, F.zeroifnull(metric)).alias(name)
            for name, metric in metrics.items()
        ],
        F.max("problem").alias("problem"),
    )
    file_stats_df = materialize(file_stats_df, "payload-files")
    for row in (
        file_stats_df.filter(~F.col("readable"))
        .select("path", "problem")
        .toLocalIterator()
    ):
        log.warning(
            "payload file is not a complete JSON array: %s: %s", row.path, row.problem
        )
    return file_stats_df.drop("problem")


def _parse_files(spark: SparkSession, paths: list[str], tasks: int) -> DataFrame:
    """Parse each file into typed records, plus one status row with the parse error, if any, in `problem`."""
    chunk_schema = ddl_to_arrow_schema(_FILE_CHUNK_SCHEMA)

    def split_file(path: str, file: pa.NativeFile) -> Iterator[dict]:
        offset, parse_error = 0, None
        try:
            for elements in chunk_elements(
                iter_array_elements(iter(partial(file.read, BYTES_PER_READ), b""))
            ):
                yield {"path": path, "offset": offset, "elements": elements}
                offset += len(elements)
        except MalformedArray as error:
            parse_error = str(error)
        yield {"path": path, "problem": parse_error}

    def split_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(
                batch["path"].to_pylist(), batch["content"], strict=True
            ):
                with (
                    pa.BufferReader(content.as_buffer())
                    if content.is_valid
                    else open_file(path)
                ) as file:
                    yield from (
                        pa.RecordBatch.from_pylist([chunk], chunk_schema)
                        for chunk in split_file(path, file)
                    )

    return (
        _distribute_paths(spark, paths, tasks)
        .mapInArrow(split_files, _FILE_CHUNK_SCHEMA)
        .select(
            "path",
            "problem",
            "offset",
            F.posexplode_outer("elements").alias("position", "received"),
        )
        .withColumn(
            "received",
            F.col("received").withField(
                "record_no", F.col("offset") + F.col("position") + 1
            ),
        )
        .select(
            "path",
            "problem",
            "received",
            F.from_json("received.text", schemas.ORDER_PAYLOAD).alias("record"),
        )
        .select("path", "problem", "record.*", "received")
    )


def _distribute_paths(spark: SparkSession, paths: list[str], tasks: int) -> DataFrame:
    """Distribute paths evenly across `tasks`. If tasks cannot open the files directly, Spark loads the `content`."""
    paths_df = create_local_df(spark, [(path,) for path in paths], "path string")
    if not paths or can_open(paths[0]):
        return paths_df.repartitionByRange(tasks, "path").withColumn(
            "content", F.lit(None).cast("binary")
        )
    content_df = spark.read.load(paths, "binaryFile").select("path", "content")
    # The scan skips zero-byte files, so add them back.
    paths_df = paths_df.withColumn(
        "path", F.regexp_replace("path", "^([a-z0-9]+):///", "$1:/")
    )
    empty_files_df = paths_df.join(content_df, "path", "left_anti").withColumn(
        "content", F.lit(b"")
    )
    return content_df.union(empty_files_df)
