"""A recovery drill: inject a failure just before the daily writes are published and record what readers see.

Shows, for a given file system and catalog, that a failed refresh changes nothing and a rerun fully recovers.
"""

from collections.abc import Mapping
from contextlib import suppress
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions.numbers import TOTAL_TYPE, sum_totals
from daybook.operators.dimensions import SNAPSHOT_DIMENSIONS, PRODUCTS
from daybook.plans.dimensions import build_dimensions
from daybook.plans.ingest import ingest_orders
from daybook.scratch import materialize
from daybook.session import run_concurrently
from daybook.sources.frames import union_by_name
from daybook.sources.tables import PublishedTable
from daybook.warehouse import Warehouse


class SimulatedWriteFailure(Exception):
    """Raised to abort a write after its rows are stored but before they are published."""


def simulate_interrupted_refresh(
    warehouse: Warehouse,
    deliveries: DataFrame,
    records: DataFrame,
    feeds: Mapping[str, DataFrame],
    today: date,
) -> DataFrame:
    """Refresh the fact and dimension tables twice, aborting each table's write on the first attempt.

    Returns the `summarize_tables` output at each `moment`: 'before', 'stopped' and 'after'. Requires a catalog.
    """

    def refresh(target: Warehouse) -> None:
        def ingest() -> None:
            with suppress(SimulatedWriteFailure):
                ingest_orders(target, deliveries, records, today=today)

        def upsert() -> None:
            with suppress(SimulatedWriteFailure):
                build_dimensions(
                    target, feeds, deliveries.select(F.col("run_date").alias("dt"))
                )

        run_concurrently(warehouse.spark, ingest, upsert)

    def capture_summary(phase: str) -> DataFrame:
        return materialize(
            summarize_tables(warehouse).select(F.lit(phase).alias("moment"), "*"), phase
        )

    def inject_failure(table: PublishedTable) -> None:
        raise SimulatedWriteFailure(table.catalog_name)

    baseline = capture_summary("before")
    refresh(
        Warehouse(
            warehouse.spark,
            warehouse.location,
            warehouse.raw.location,
            warehouse.catalog_prefix,
            inject_failure,
        )
    )
    after_failure = capture_summary("stopped")
    refresh(warehouse)
    return union_by_name([baseline, after_failure, capture_summary("after")])


def summarize_tables(warehouse: Warehouse) -> DataFrame:
    """Return `row_count` and `amount` per fact date and per snapshot dimension, reading tables by catalog name."""

    def read_table(name: str) -> DataFrame:
        return warehouse.spark.table(f"{warehouse.catalog_prefix}dwh.{name}")

    orders_by_date = read_table("fact_orders").groupBy(
        F.lit("fact_orders"), F.col("dt").cast("string")
    )
    summaries = [orders_by_date.agg(F.count("*"), sum_totals("total_amount"))]
    for dimension in SNAPSHOT_DIMENSIONS:
        name = f"dim_{dimension.name}"
        amount = (
            sum_totals("base_price")
            if dimension is PRODUCTS
            else F.lit(None).cast(TOTAL_TYPE)
        )
        summaries.append(
            read_table(name).select(F.lit(name), F.lit(""), F.count("*"), amount)
        )
    return union_by_name(
        summary.toDF("table_name", "table_part", "row_count", "amount")
        for summary in summaries
    )
