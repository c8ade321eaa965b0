"""Intermediate results that survive executor loss, either materialized to shared storage or cached."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from daybook.sources import files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_current_scratch_dir: ContextVar[str | None] = ContextVar(
    "enclosing scratch folder", default=None
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. If unset, only local mode falls back to a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="daybook-"))
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """Create a directory in shared storage that is deleted when its `scratch_scope` or the application ends."""
    scratch_dir = _generate_scratch_path(spark, label)
    files.make_temp_dir(spark, scratch_dir)
    return scratch_dir


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete scratch directories created in this context on exit, so a streaming job does not accumulate them."""
    scope_dir = _generate_scratch_path(spark, "scope")
    cleanup = files.make_temp_dir(spark, scope_dir)
    token = _current_scratch_dir.set(scope_dir)
    try:
        yield
    finally:
        _current_scratch_dir.reset(token)
        cleanup()


def _generate_scratch_path(spark: SparkSession, label: str) -> str:
    return f"{_current_scratch_dir.get() or get_checkpoint_dir(spark)}/daybook-{label}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, label: str, **options: str) -> DataFrame:
    """Write `rows` to a scratch table with the given Parquet `options` and read it back.

    This truncates the lineage, pins the results of non-deterministic steps, and gives the
    optimizer accurate size statistics.
    """
    spark = rows.sparkSession
    path = f"{create_scratch_dir(spark, label)}/rows"
    rows.write.options(**options).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` until the context exits. Lineage is preserved, so lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
