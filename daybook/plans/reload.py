"""Load orders from raw payloads instead of the API, after a rule change or for an initial migration."""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.operators.quality import ORDER_RULES
from daybook.operators.ranking import latest_per_key
from daybook.plans.ingest import IngestReport, Rules, ingest_orders, allocate_deliveries
from daybook.scratch import materialize
from daybook.sources.array_files import inspect_array_files, read_array_files
from daybook.sources.frames import collect_distinct_dates
from daybook.sources.raw_zone import RawZone
from daybook.warehouse import Warehouse


@dataclass(frozen=True)
class Payloads:
    """One payload, possibly empty, for each of `run_dates`. The `dt` column of `records` holds the run date."""

    run_dates: set[date]
    records: DataFrame


def read_archived_payloads(raw_zone: RawZone) -> Payloads:
    """Read the latest archived payload for each date, whether or not it passed validation."""
    return Payloads(raw_zone.archived_dates(), raw_zone.read_orders(as_received=True))


def read_uploaded_payloads(spark: SparkSession, raw_location: str) -> Payloads:
    """Read the latest readable JSON array file for each date, skipping dates with only corrupt files."""
    readable_files = inspect_array_files(spark, raw_location).filter("readable")
    latest_files = latest_per_key(readable_files, ["dt"], ["delivery_id", "path"])
    return Payloads(
        set(collect_distinct_dates(latest_files)), read_array_files(latest_files)
    )


def reload_payloads(
    warehouse: Warehouse,
    payloads: Payloads,
    *,
    today: date,
    run_dates: Iterable[date] | None = None,
    rules: Rules = ORDER_RULES,
) -> IngestReport:
    """Ingest the payloads for `run_dates` (default: all) as new deliveries. Dates with no payload are unchanged."""
    dates = (
        payloads.run_dates
        if run_dates is None
        else payloads.run_dates.intersection(run_dates)
    )
    deliveries = allocate_deliveries(warehouse, dates)
    records = payloads.records.filter(F.col("dt").isin(dates)).withColumnRenamed(
        "dt", "run_date"
    )
    records = materialize(records.join(deliveries, "run_date"), "orders")
    return ingest_orders(warehouse, deliveries, records, today=today, rules=rules)
