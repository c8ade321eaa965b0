"""Load site data: landed event files, the operational database and hourly metrics."""

import logging
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.functions.events import CSV_SCHEMA
from daybook.operators.events import (
    file_events,
    flatten_payloads,
    merge_events,
    parse_lines,
    with_users,
)
from daybook.operators.ranking import latest_per_key
from daybook.operators.traffic import (
    build_hourly_grid,
    is_valid_reading,
    get_latest_readings,
)
from daybook.schemas import INPUTS
from daybook.scratch import materialize
from daybook.session import run_concurrently
from daybook.sources.frames import collect_distinct_dates
from daybook.sources.tables import DatedTable, PlainTable

log = logging.getLogger(__name__)

# Fallback partition for rows with no date.
DEFAULT_EVENT_DATE = date(1970, 1, 1)

_FILE_EVENTS_SCHEMA = f"{CSV_SCHEMA}, file_name string, line_no bigint, dt date"
_MERGED_EVENTS_SCHEMA = """event_id bigint, user_id bigint, event_type string, page string, device string, duration_ms bigint,
    created_at timestamp_ntz, origin string, copies bigint, dt date"""
_EVENTS_SCHEMA = """event_id bigint, user_id bigint, event_type string, created_at timestamp_ntz, page string,
    device string, duration_ms bigint, username string, user_city string, user_active boolean"""
_HOURLY_METRICS_SCHEMA = """metric_date date, hour_of_day int, page_views int, api_calls int, errors int, latency_ms int,
    error_rate double, complete boolean"""


class SiteLake:
    """The site data tables stored under one location."""

    def __init__(self, spark: SparkSession, location: str):
        def make_metrics_table(name: str, schema: str) -> DatedTable:
            return DatedTable(
                spark,
                f"{location}/{name}",
                schema,
                date_column="metric_date",
                few_rows_per_date=True,
            )

        self.spark = spark
        self.file_events = DatedTable(
            spark, f"{location}/file_events", _FILE_EVENTS_SCHEMA
        )
        self.bad_lines = DatedTable(
            spark, f"{location}/bad_lines", f"{INPUTS['event_csv_lines']}, dt date"
        )
        self.logged_events = DatedTable(
            spark, f"{location}/logged_events", f"{CSV_SCHEMA}, dt date"
        )
        self.site_events = DatedTable(
            spark, f"{location}/site_events", _MERGED_EVENTS_SCHEMA
        )
        self.users = PlainTable(spark, f"{location}/users", INPUTS["app_users"])
        self.events = PlainTable(spark, f"{location}/events", _EVENTS_SCHEMA)
        self.readings = make_metrics_table("readings", INPUTS["hourly_metrics"])
        self.unknown_readings = make_metrics_table(
            "unknown_readings", INPUTS["hourly_metrics"]
        )
        self.hourly = make_metrics_table("hourly", _HOURLY_METRICS_SCHEMA)


def load_event_files(lake: SiteLake, lines: DataFrame) -> DataFrame:
    """Upsert the valid lines into the typed event table by id, and return them. Invalid lines are quarantined.

    The line with the highest `line_no` is kept, regardless of load order or repeated loads. Only the date
    partitions that gain or lose an event are rewritten, along with the files' quarantine partitions.
    """
    file_date = F.regexp_extract("file_name", "[0-9]{4}-[0-9]{2}-[0-9]{2}", 0).try_cast(
        "date"
    )
    invalid_text = F.when(~F.col("valid"), F.col("line_text"))
    parsed = parse_lines(lines).withColumns(
        {"line_text": invalid_text, "dt": _coalesce_event_date(file_date)}
    )
    parsed = materialize(parsed, "lines")
    valid = parsed.filter("valid")

    def upsert_events() -> None:
        affected_dates = _get_affected_dates(lake.file_events, valid)
        existing = lake.file_events.read_dates(affected_dates).withColumn(
            "valid", F.lit(True)
        )
        lake.file_events.replace_dates(
            file_events(valid.unionByName(existing, allowMissingColumns=True)),
            affected_dates,
        )

    run_concurrently(
        lake.spark,
        upsert_events,
        lambda: lake.bad_lines.upsert(parsed.filter(~F.col("valid")), ["line_no"]),
    )
    return valid


def build_site_events(lake: SiteLake, log_events: DataFrame, lines: DataFrame) -> None:
    """Load operational log rows and event file lines, and merge both sources into `site_events`.

    Either input may be new, late, duplicated or empty. Only the date partitions containing their ids are
    re-merged: all copies of a logged event share its date, and the matching file event is assigned that date.
    """
    log_events = materialize(
        flatten_payloads(log_events).withColumn("dt", _coalesce_event_date()), "events"
    )
    csv_events, affected_dates = run_concurrently(
        lake.spark,
        lambda: load_event_files(lake, lines),
        lambda: _upsert_logged_events(lake, log_events),
    )
    loaded_ids = log_events.select("id").union(csv_events.select("id")).toDF("event_id")
    affected_dates |= _get_affected_dates(lake.logged_events, csv_events) | {
        *lake.site_events.dates_holding(loaded_ids, "event_id")
    }

    log_rows = lake.logged_events.read_dates(affected_dates)
    file_rows = lake.file_events.read_dates(affected_dates)
    matched_file_rows = lake.file_events.read_key_range(log_rows, "id").join(
        log_rows, "id", "left_semi"
    )
    unmatched_file_rows = file_rows.join(
        lake.logged_events.read_key_range(file_rows, "id"), "id", "left_anti"
    )
    lake.site_events.replace_dates(
        merge_events(
            log_rows, matched_file_rows.unionByName(unmatched_file_rows), "dt"
        ),
        affected_dates,
    )


def _upsert_logged_events(lake: SiteLake, events: DataFrame) -> set[date]:
    affected_dates = _get_affected_dates(lake.logged_events, events)
    existing = lake.logged_events.read_dates(affected_dates).withColumn(
        "is_new", F.lit(False)
    )
    combined = existing.unionByName(
        events.withColumn("is_new", F.lit(True)).select(existing.columns)
    )
    lake.logged_events.replace_dates(
        latest_per_key(combined, ["id"], ["is_new"]), affected_dates
    )
    return affected_dates


def _coalesce_event_date(*fallbacks: Column) -> Column:
    return F.coalesce(
        F.col("created_at").cast("date"), *fallbacks, F.lit(DEFAULT_EVENT_DATE)
    )


def _get_affected_dates(table: DatedTable, events: DataFrame) -> set[date]:
    """Return the dates affected by an upsert: the events' own dates and those currently containing their ids."""
    return {*collect_distinct_dates(events), *table.dates_holding(events, "id")}


def copy_source_tables(lake: SiteLake, users: DataFrame, events: DataFrame) -> None:
    """Overwrite the lake's users and events tables, flattening event payloads and adding user attributes."""
    enriched = with_users(flatten_payloads(events), users).withColumnRenamed(
        "id", "event_id"
    )
    run_concurrently(
        lake.spark,
        lambda: lake.users.overwrite(users),
        lambda: lake.events.overwrite(enriched),
    )


def load_hourly_metrics(lake: SiteLake, readings: DataFrame) -> int:
    """Upsert `readings`, keeping the latest fetch, and rebuild their date partitions in the hourly table.

    Fetches may be loaded in any order and in parts. Return the number of readings with an unknown type or hour.
    """
    valid = readings.filter(is_valid_reading())
    invalid = readings.filter(~is_valid_reading())
    dates = collect_distinct_dates(valid, "metric_date")
    latest = materialize(
        get_latest_readings(lake.readings.read_dates(dates).unionByName(valid)),
        "readings",
    )
    lake.readings.replace_dates(latest)
    lake.hourly.replace_dates(build_hourly_grid(latest))
    invalid_count = invalid.count()
    if invalid_count:
        lake.unknown_readings.upsert(invalid, ["metric_date", "fetched_at"])
        log.warning(
            "%d hourly readings have an unknown type or hour: %s",
            invalid_count,
            lake.unknown_readings.path,
        )
    return invalid_count
