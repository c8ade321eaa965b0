"""Count tokens per document in flat, unindexed token files.

Each file contains only fixed-width little-endian ids, with an end-of-document id after each document.
Files are split into byte blocks that tasks scan independently. A block's first document may start in
an earlier block, so a prefix scan over one summary row per block supplies the previous boundary and
the running document count. A document may span any number of blocks.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daybook.llm.columns import exclusive_running_sum
from daybook.scratch import materialize
from daybook.sources.task_files import can_open, open_file

BLOCK_TOKENS = 2**22

_BLOCKS_PER_TASK = 16
_BOUNDARY_SCHEMA = "file string, block long, ends array<long>, open_end boolean"


def count_tokens(
    spark: SparkSession,
    path: str,
    end_id: int,
    id_bytes: int = 2,
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Return one row per document in the files at `path`: `file`, `document`, `start`, `tokens` and `closed`.

    Documents are numbered from 0 in each file. `start` is the document's token offset, and `tokens`
    excludes its end id, so two consecutive end ids delimit a document of 0 tokens. Ids after a file's
    last end id form a document with `closed` set to false. An empty file has no documents, and a file
    truncated in the middle of an id raises ValueError.

    Executors read byte ranges on filesystems that PyArrow supports. On any other filesystem that Spark
    can read, each file is read in full by one task, subject to Spark's 2 GB limit for binary files.
    """
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    truncated_path = F.min(F.when(F.col("length") % id_bytes != 0, F.col("path")))
    blocks = F.ceil(F.col("length") / (block_tokens * id_bytes))
    first_file, truncated_file, total_blocks = files.select(
        F.min("path"), truncated_path, F.zeroifnull(F.sum(blocks))
    ).first()
    if truncated_file:
        raise ValueError(
            f"{truncated_file} does not hold a whole number of {id_bytes}-byte ids"
        )

    def scan_block(file_path: str, file: pa.NativeFile, block: int) -> pa.RecordBatch:
        block_start = block * block_tokens
        ids = np.frombuffer(
            file.read_at(block_tokens * id_bytes, block_start * id_bytes),
            f"<u{id_bytes}",
        )
        ends = np.flatnonzero(ids == end_id)
        is_unterminated = bool(
            (block_start + len(ids)) * id_bytes == file.size() and ids[-1] != end_id
        )
        ends = block_start + (np.append(ends, len(ids)) if is_unterminated else ends)
        ends_array = pa.ListArray.from_arrays([0, len(ends)], ends)
        return pa.record_batch(
            {
                "file": [file_path],
                "block": [block],
                "ends": ends_array,
                "open_end": [is_unterminated],
            }
        )

    def scan_byte_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            with open_file(row["path"]) as file:
                yield scan_block(row["path"], file, row["block"])

    def scan_whole_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file_path, content in (
            row for batch in batches for row in zip(*batch.columns, strict=True)
        ):
            file = pa.BufferReader(content.as_buffer())
            for block in range(-(-file.size() // (block_tokens * id_bytes))):
                yield scan_block(file_path.as_py(), file, block)

    if first_file and can_open(first_file):
        num_partitions = max(
            total_blocks // _BLOCKS_PER_TASK, spark.sparkContext.defaultParallelism
        )
        ranges = files.filter("length > 0").select(
            "path", F.explode(F.sequence(F.lit(0), blocks - 1)).alias("block")
        )
        boundaries = ranges.repartition(num_partitions, "path", "block").mapInArrow(
            scan_byte_ranges, _BOUNDARY_SCHEMA
        )
    else:
        boundaries = files.select("path", "content").mapInArrow(
            scan_whole_files, _BOUNDARY_SCHEMA
        )
    return _boundaries_to_documents(
        materialize(boundaries.filter(F.size("ends") > 0), "boundaries")
    )


def _boundaries_to_documents(boundaries: DataFrame) -> DataFrame:
    """Convert each block's `ends` to document rows. The prefix scan uses only each block's count and last offset."""
    preceding_blocks = (
        Window.partitionBy("file")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    summaries = boundaries.select(
        "file",
        "block",
        F.size("ends").alias("documents"),
        F.array_max("ends").alias("last"),
    )
    block_offsets = summaries.select(
        "file",
        "block",
        exclusive_running_sum("documents", ["file"], ["block"]).alias(
            "documents_before"
        ),
        F.coalesce(F.max("last").over(preceding_blocks), F.lit(-1)).alias("end_before"),
    )
    previous_ends = F.slice(
        F.array_prepend("ends", F.col("end_before")), 1, F.size("ends")
    )
    extents = F.arrays_zip(previous_ends.alias("previous"), F.col("ends").alias("end"))
    return (
        boundaries.join(block_offsets, ["file", "block"])
        .select(
            "file",
            "documents_before",
            F.when(F.col("open_end"), F.size("ends") - 1),
            extents,
        )
        .toDF("file", "documents_before", "open_document", "extents")
        .select(
            "file",
            "documents_before",
            "open_document",
            F.posexplode("extents").alias("nth", "extent"),
        )
        .select(
            "file",
            (F.col("documents_before") + F.col("nth")).alias("document"),
            (F.col("extent.previous") + 1).alias("start"),
            (F.col("extent.end") - F.col("extent.previous") - 1).alias("tokens"),
            (~F.col("nth").eqNullSafe(F.col("open_document"))).alias("closed"),
        )
    )
