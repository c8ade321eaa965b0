"""Warehouse table definitions and storage layout.

`staging`, `dwh` and `analytics` hold the ten tables that analysts query. `raw` stores unmodified
payloads, and `ops` holds the jobs' operational metadata.
"""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import SparkSession

from daybook import schemas
from daybook.sources.raw_zone import RawZone
from daybook.sources.tables import (
    DatedTable,
    DateFolders,
    PlainTable,
    PublishedTable,
    SnapshotTable,
)

DIMENSION_SCHEMAS = {
    "seller": "seller_id string, name string, country string, joined_date date",
    "customer": "customer_id string, email string, city string, signup_date date",
    "product": "product_id string, name string, category string, base_price decimal(10,2)",
    "date": "dt date, year int, month int, day_of_week int",
}

_SALES_SCHEMA = "orders_count bigint, revenue decimal(20,2), avg_order_value decimal(10,2), loaded_at timestamp_ntz"
METRIC_SCHEMAS = {
    "daily": "dt date, orders_count bigint, total_quantity bigint, gmv decimal(20,2), avg_order_value double",
    "seller": f"dt date, seller_id string, seller_name string, {_SALES_SCHEMA}",
    "category": f"dt date, category string, {_SALES_SCHEMA}",
    "customer": "dt date, active_customers bigint",
}

STAGED_ORDER_SCHEMA = f"{schemas.STORED_ORDER}, delivery_id bigint"
DELIVERY_LOG_SCHEMA = f"""{schemas.DELIVERY}, verdict string, records bigint, staged_rows bigint,
    promoted_rows bigint, rules_passed int, reasons array<string>, loaded_at timestamp_ntz"""
QUALITY_REPORT_SCHEMA = (
    f"{schemas.DELIVERY}, rule_name string, status string, errors bigint"
)
ALERTS_SCHEMA = f"{schemas.DELIVERY}, verdict string, reasons array<string>, raised_at timestamp_ntz"
ORDER_CLAIMS_SCHEMA = f"order_id string, {schemas.DELIVERY}"
QUARANTINE_SCHEMA = f"{schemas.SNAPSHOT_POSITION}, reason string, record string"
DIMENSION_LOG_SCHEMA = (
    "dimension string, records bigint, quarantined bigint, ready_at timestamp_ntz"
)
REFRESH_LOG_SCHEMA = (
    "dt date, delivery_id bigint, category_refused boolean, refreshed_at timestamp_ntz"
)


class Warehouse:
    """The warehouse tables under one root location. Construction performs no I/O.

    If `catalog_prefix` is given, even as an empty string, the ten published tables are also registered in the
    Spark SQL catalog, e.g. `<prefix>dwh.fact_orders`. The `before_publish` hook is called with each of them
    after its new rows are written but before they are visible, and can raise to abort the publish.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        raw_location: str | None = None,
        catalog_prefix: str | None = None,
        before_publish: Callable[[PublishedTable], None] | None = None,
    ):
        self.spark = spark
        self.catalog_prefix = catalog_prefix
        self.before_publish = before_publish
        self.location = location = location.rstrip("/")
        self.raw = RawZone(spark, raw_location or f"{location}/raw")
        self.staging = DatedTable(
            **self._place("staging", "orders"), schema=STAGED_ORDER_SCHEMA, compact=True
        )
        self.fact = DatedTable(
            **self._place("dwh", "fact_orders"),
            schema=schemas.STORED_ORDER,
            compact=True,
        )

        self.delivery_log = SnapshotTable(
            spark, f"{location}/ops/delivery_log", DELIVERY_LOG_SCHEMA
        )
        self.quality_report = SnapshotTable(
            spark, f"{location}/ops/quality_report", QUALITY_REPORT_SCHEMA
        )
        self.alerts = SnapshotTable(spark, f"{location}/ops/alerts", ALERTS_SCHEMA)
        self.order_claims = PlainTable(
            spark, f"{location}/ops/order_claims", ORDER_CLAIMS_SCHEMA, compact=True
        )
        self.blocking_rows = SnapshotTable(
            spark, f"{location}/ops/blocking_rows", STAGED_ORDER_SCHEMA
        )
        self.dimension_log = SnapshotTable(
            spark, f"{location}/ops/dimension_log", DIMENSION_LOG_SCHEMA
        )
        self.refresh_log = SnapshotTable(
            spark, f"{location}/ops/refresh_log", REFRESH_LOG_SCHEMA
        )

    def dimension(self, name: str) -> SnapshotTable:
        """Return the seller, customer, product or date dimension table."""
        return SnapshotTable(
            **self._place("dwh", f"dim_{name}"), schema=DIMENSION_SCHEMAS[name]
        )

    def members(self, name: str) -> SnapshotTable:
        """Return a feed-backed dimension table, including the `snapshot_date` each member was last loaded from."""
        return replace(
            self.dimension(name),
            schema=f"{DIMENSION_SCHEMAS[name]}, snapshot_date date",
        )

    def metrics(self, name: str) -> DatedTable:
        """Return the daily, seller, category or customer metrics table."""
        table_kwargs = self._place("analytics", f"{name}_metrics")
        return DatedTable(
            **table_kwargs,
            schema=METRIC_SCHEMAS[name],
            few_rows_per_date=name != "seller",
        )

    def quarantine(self, dimension: str) -> DateFolders:
        """Return the quarantine table for a dimension's rejected snapshot records."""
        path = f"{self.location}/ops/quarantine_{dimension}"
        return DateFolders(
            self.spark, path, QUARANTINE_SCHEMA, date_column="snapshot_date"
        )

    def published_tables(self) -> dict[tuple[str, str], PublishedTable]:
        """Return the analyst-facing tables keyed by (layer, name). Staged orders omit `delivery_id`."""
        return {
            ("staging", "orders"): replace(self.staging, schema=schemas.STORED_ORDER),
            ("dwh", "fact_orders"): self.fact,
            **{
                ("dwh", f"dim_{name}"): self.dimension(name)
                for name in DIMENSION_SCHEMAS
            },
            **{
                ("analytics", f"{name}_metrics"): self.metrics(name)
                for name in METRIC_SCHEMAS
            },
        }

    def _place(self, layer: str, name: str) -> dict:
        return {
            "spark": self.spark,
            "path": f"{self.location}/{layer}/{name}",
            "catalog_name": (
                None
                if self.catalog_prefix is None
                else f"{self.catalog_prefix}{layer}.{name}"
            ),
            "before_publish": self.before_publish,
        }
