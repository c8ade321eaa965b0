"""Ingestion queries: the raw zone, event files, the operational database and hourly metrics."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.operators.dimensions import (
    CUSTOMERS,
    SNAPSHOT_DIMENSIONS,
    Dimension,
    profile_snapshots,
)
from daybook.operators.orders import conform_orders, get_latest_deliveries
from daybook.operators.ranking import top_per_group
from daybook.plans import site
from daybook.scratch import create_scratch_dir
from daybook.session import run_concurrently
from daybook.sources.dataset import Dataset
from daybook.sources.frames import union_by_name
from daybook.sources.raw_zone import RawZone


def archive_raw_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive each run date's latest payload as JSON and read the archive back."""
    data = Dataset(spark, data_dir)
    raw_zone = RawZone(spark, create_scratch_dir(spark, "raw"))
    raw_zone.archive_orders(
        get_latest_deliveries(data["order_deliveries"]), data["order_feed"]
    )
    return raw_zone.read_orders()


def extract_dimension_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land all snapshots as JSON, and report each landed snapshot's size, quality issues and removed ids."""
    data = Dataset(spark, data_dir)
    raw_zone = RawZone(spark, create_scratch_dir(spark, "raw"))

    def land_and_profile(dimension: Dimension) -> DataFrame:
        snapshots = raw_zone.snapshots(dimension.name)
        snapshots.replace_dates(data[dimension.feed])
        profile = profile_snapshots(snapshots.read(), dimension.constraints)
        return profile.select(F.lit(f"{dimension.name}s").alias("feed"), "*")

    return union_by_name(
        run_concurrently(
            spark, *[partial(land_and_profile, dim) for dim in SNAPSHOT_DIMENSIONS]
        )
    )


def limit_customers(spark: SparkSession, data_dir: str, limit: int = 500) -> DataFrame:
    """Return the first `limit` records of each customer snapshot, unvalidated, mirroring the API's limit."""
    first_records = top_per_group(
        Dataset(spark, data_dir)["customer_feed"],
        ["snapshot_date"],
        ["record_no"],
        limit,
    )
    return first_records.select("snapshot_date", "place", *CUSTOMERS.columns())


def conform_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform every raw order record to the staging schema, flagging any error that would prevent loading it."""
    return conform_orders(Dataset(spark, data_dir)["order_feed"])


def events_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all event files and return the typed event table."""
    lake = site.SiteLake(spark, create_scratch_dir(spark, "site"))
    site.load_event_files(lake, Dataset(spark, data_dir)["event_csv_lines"])
    return lake.file_events.read().drop("line_no", "dt")


def source_tables_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the operational tables to the lake and return the events with flattened payloads and user attributes."""
    data = Dataset(spark, data_dir)
    lake = site.SiteLake(spark, create_scratch_dir(spark, "site"))
    site.copy_source_tables(lake, data["app_users"], data["app_events"])
    return lake.events.read()


def site_events_build_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the operational log and the landed files into the lake and return the deduplicated events."""
    data = Dataset(spark, data_dir)
    lake = site.SiteLake(spark, create_scratch_dir(spark, "site"))
    site.build_site_events(lake, data["app_events"], data["event_csv_lines"])
    return lake.site_events.read().drop("dt")


def hourly_metrics_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all readings and return the hourly table: 24 rows per day, one column per metric type."""
    lake = site.SiteLake(spark, create_scratch_dir(spark, "site"))
    site.load_hourly_metrics(lake, Dataset(spark, data_dir)["hourly_metrics"])
    return lake.hourly.read()
