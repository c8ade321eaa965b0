"""Incremental warehouse refresh as deliveries arrive in the landing zone."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.operators.quality import ORDER_RULES
from daybook.plans.ingest import Rules
from daybook.plans.refresh import refresh_warehouse
from daybook.scratch import materialize, scratch_scope
from daybook.sources.landing import LANDED_LINE_SCHEMA
from daybook.streaming.batches import BatchTable, StreamJob
from daybook.warehouse import Warehouse

# The inbox has one partition for each landing's records, plus this partition for all receipts.
_RECEIPTS = "receipts"


class LiveRefresh(StreamJob):
    """Reads `LandingZone.stream` and refreshes the warehouse for each delivery once it is complete.

    The quality gate needs complete deliveries in order, but a micro-batch may end mid-delivery. Records
    are therefore buffered as Parquet, which the refresh reads several times anyway. A delivery stays
    pending until its record count matches its receipt and no earlier delivery is pending. `today`
    defaults to the current date at each refresh.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        feeds: Mapping[str, DataFrame],
        today: date | None = None,
        rules: Rules = ORDER_RULES,
    ):
        super().__init__(f"{warehouse.location}/ops/live_refresh")
        self.warehouse = warehouse
        self.feeds = feeds
        self.today = today
        self.rules = rules
        inbox_schema = f"{LANDED_LINE_SCHEMA}, tray string, batch_id bigint"
        self.inbox = BatchTable(
            warehouse.spark, f"{self.location}/inbox", inbox_schema, section="tray"
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        partition_value = F.when(F.isnull("records"), F.col("landing")).otherwise(
            _RECEIPTS
        )
        self.inbox.write(
            batch_df.withColumn("tray", partition_value), batch_id, regroup=False
        )
        with scratch_scope(self.warehouse.spark):
            self._refresh_ready_deliveries()

    def _refresh_ready_deliveries(self) -> None:
        processed = self.warehouse.delivery_log.read()
        pending = self.inbox.read_sections([_RECEIPTS]).join(
            processed, ["delivery_id", "run_date"], "left_anti"
        )
        records = self.inbox.read_sections(
            row.landing for row in pending.select("landing").distinct().collect()
        )
        ready_deliveries = materialize(
            _get_complete_landings(pending, records), "receipts"
        )
        records = records.join(
            ready_deliveries, ["landing", "delivery_id"], "left_semi"
        )
        refresh_warehouse(
            self.warehouse,
            ready_deliveries,
            records,
            self.feeds,
            today=self.today,
            rules=self.rules,
        )

    def result(self) -> DataFrame:
        """Return the stored daily metrics and source delivery ID for each refreshed date that has orders."""
        refreshed_dates = self.warehouse.refresh_log.read().select("dt", "delivery_id")
        daily_metrics, customer_metrics = (
            self.warehouse.metrics(name).read() for name in ("daily", "customer")
        )
        return refreshed_dates.join(daily_metrics, "dt").join(customer_metrics, "dt")


def _get_complete_landings(receipts: DataFrame, records: DataFrame) -> DataFrame:
    """Return one complete landing per delivery, stopping before the first delivery that has none."""
    record_counts = records.groupBy("landing", "delivery_id").agg(
        F.count("*").alias("arrived")
    )
    is_complete = F.zeroifnull("arrived") == F.col("records")
    deliveries = (
        receipts.join(record_counts, ["landing", "delivery_id"], "left")
        .groupBy("delivery_id", "run_date")
        .agg(F.min(F.when(is_complete, F.col("landing"))).alias("landing"))
    )
    first_incomplete_id = (
        deliveries.filter(F.isnull("landing")).select(F.min("delivery_id")).scalar()
    )
    return deliveries.filter(
        F.coalesce(F.col("delivery_id") < first_incomplete_id, F.lit(True))
    )
