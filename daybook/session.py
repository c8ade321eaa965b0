"""Spark session setup and helpers for running independent actions concurrently."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    # Joins use no broadcast hints: adaptive query execution broadcasts a side that is small at runtime,
    # and otherwise splits skewed partitions, even at the cost of an extra shuffle.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # One refresh overflows the default codegen cache, so a stream would recompile for every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # No session adds its own artifacts. With isolation, compiling a plan makes a network lookup per class name.
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every column expression makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(settings: dict[str, str] | None = None) -> SparkSession:
    """Start a session with the recommended settings; master and sizing are left to spark-submit."""
    return (
        SparkSession.builder.appName("daybook")
        .config(map=SETTINGS | (settings or {}))
        .getOrCreate()
    )


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override runtime settings and restore them when the context exits."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def background(spark: SparkSession) -> Iterator[Callable[[Callable[[], Any]], Future]]:
    """Yield a non-blocking function that submits a step to a thread pool, and wait for all steps on exit.

    All steps finish before the first failure is raised, so no write is left in flight.
    The steps inherit the caller's job group and can be cancelled with it.
    """
    futures: list[Future] = []

    def submit(step: Callable[[], Any]) -> Future:
        futures.append(
            future := pool.submit(
                copy_context().run, inheritable_thread_target(spark)(step)
            )
        )
        return future

    with ThreadPoolExecutor() as pool:
        yield submit
    for future in futures:
        future.result()


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently using `background` and return their results in input order."""
    with background(spark) as submit:
        futures = [submit(step) for step in steps]
    return [future.result() for future in futures]
