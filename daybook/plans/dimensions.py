"""The dimension job: upsert the three snapshot feeds and add the run dates to the date dimension."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions.times import utc_now
from daybook.operators.dimensions import (
    SNAPSHOT_DIMENSIONS,
    Dimension,
    insert_missing_dates,
)
from daybook.scratch import materialize
from daybook.session import run_concurrently
from daybook.sources.frames import create_local_df
from daybook.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class UpsertResult:
    """Counts of received and quarantined records, and the stored `members` with the `action` applied to each."""

    records: int
    quarantined: int
    members: DataFrame


def build_dimensions(
    warehouse: Warehouse,
    feeds: Mapping[str, DataFrame],
    run_dates: DataFrame,
    now: datetime | None = None,
) -> dict[str, UpsertResult]:
    """Refresh all four dimensions from `feeds` (keyed by table name) and the `dt` column of `run_dates`.

    Record counts per feed and a new `ready_at` are written to the dimension log only after all four
    succeed, so that downstream jobs can wait on it.
    """
    upserts = {
        dim.name: partial(upsert_dimension, warehouse, dim, feeds[dim.feed])
        for dim in SNAPSHOT_DIMENSIONS
    }
    _, *results = run_concurrently(
        warehouse.spark, partial(add_dates, warehouse, run_dates), *upserts.values()
    )
    results_by_name = dict(zip(upserts, results, strict=True))

    ready_at = now or utc_now()
    log_entries = [
        (name, result.records, result.quarantined, ready_at)
        for name, result in results_by_name.items()
    ]
    log_df = create_local_df(
        warehouse.spark, log_entries, warehouse.dimension_log.schema
    )
    warehouse.dimension_log.upsert(log_df, ["dimension"])
    return results_by_name


def upsert_dimension(
    warehouse: Warehouse, dimension: Dimension, records: DataFrame
) -> UpsertResult:
    """Merge full snapshots into a dimension table and quarantine invalid records."""

    def quarantine() -> tuple[int, int]:
        record_counts = materialize(dimension.tally(records), "snapshots")
        is_invalid = F.isnotnull("reason")
        totals = (
            record_counts.groupBy("snapshot_date", is_invalid).sum("records").collect()
        )
        warehouse.quarantine(dimension.name).replace_dates(
            record_counts.filter(is_invalid), [day for day, _, _ in totals]
        )
        return sum(count for _, _, count in totals), sum(
            count for _, invalid, count in totals if invalid
        )

    def merge() -> DataFrame:
        merged = warehouse.members(dimension.name).update(
            lambda existing: dimension.merge(existing, records)
        )
        return merged.drop("snapshot_date")

    counts, members = run_concurrently(warehouse.spark, quarantine, merge)
    result = UpsertResult(*counts, members)
    log.info(
        "%s: %d records received, %d quarantined",
        dimension.feed,
        result.records,
        result.quarantined,
    )
    return result


def add_dates(warehouse: Warehouse, dates: DataFrame) -> DataFrame:
    """Insert missing `dt` values into the date dimension and return it with an `inserted` flag."""
    return warehouse.dimension("date").update(
        lambda existing: insert_missing_dates(existing, dates)
    )
