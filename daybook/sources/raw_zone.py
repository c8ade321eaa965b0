"""The raw zone: unmodified payloads stored as gzipped JSON Lines, partitioned by date.

Unlike one array per day, JSON Lines lets many tasks write and read a large partition in parallel. A record
that arrived as JSON text also retains that text and its surrounding delimiters in the `received` field.
This preserves unknown fields and wrongly typed values, so the payload can be restored byte for byte.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook import schemas
from daybook.sources.frames import collect_distinct_dates
from daybook.sources.tables import DateFolders
from daybook.sources.writing import should_repartition


@dataclass(frozen=True)
class RawZone:
    """Stores orders under `orders/dt=<run date>` and feed snapshots under `<feed>s/snapshot_date=<date>`."""

    spark: SparkSession
    location: str

    @property
    def _orders(self) -> DateFolders:
        schema = f"dt date, {schemas.ORDER_PAYLOAD}"
        return DateFolders(
            self.spark, f"{self.location}/orders", schema, "json", compact=True
        )

    def archive_orders(
        self,
        deliveries_df: DataFrame,
        records_df: DataFrame,
        repartition: bool | None = None,
    ) -> None:
        """Overwrite each run date's partition with the unvalidated records of its single delivery, even if empty.

        By default, `should_repartition` decides whether to shuffle. Set `repartition` to skip that check.
        """
        if repartition is None:
            repartition = should_repartition(records_df, "delivery_id")
        payloads_df = records_df.drop("run_date").join(
            deliveries_df.select("delivery_id", "run_date"), "delivery_id"
        )
        payloads_df = payloads_df.withColumnsRenamed(
            {"run_date": "dt", "order_date": "date"}
        )
        _overwrite_partitions(
            self._orders,
            payloads_df,
            collect_distinct_dates(deliveries_df, "run_date"),
            repartition,
        )

    def archived_dates(self) -> set[date]:
        """Return the archived run dates, including those with an empty payload."""
        return self._orders.dates()

    def read_orders(
        self, run_dates: Iterable[date] | None = None, as_received: bool = False
    ) -> DataFrame:
        """Read the archived records for `run_dates` (all by default), with the run date in `dt`."""
        table = _with_received(self._orders) if as_received else self._orders
        payloads_df = table.read() if run_dates is None else table.read_dates(run_dates)
        return payloads_df.withColumnRenamed("date", "order_date")

    def order_texts(self) -> DataFrame:
        """Return the raw JSON `text` of each archived record, with the run date in `dt`."""
        lines_df = replace(
            self._orders, schema="value string, dt date", format="text"
        ).read()
        return lines_df.select(
            "dt",
            F.coalesce(F.get_json_object("value", "$.received.text"), "value").alias(
                "text"
            ),
        )

    def restore_response(self, run_date: date) -> Iterator[bytes]:
        """Yield the original response bytes for a run date in chunks. A payload without records yields nothing."""
        received_df = (
            self.read_orders([run_date], as_received=True)
            .select("received.*")
            .dropna()
            .orderBy("record_no")
        )
        return (
            row[0].encode()
            for row in received_df.select(
                F.concat("before", "text", "after")
            ).toLocalIterator()
        )

    def snapshots(self, dimension: str) -> DateFolders:
        """Return the table of archived snapshots for the seller, customer or product feed."""
        schema = schemas.INPUTS[f"{dimension}_feed"]
        return DateFolders(
            self.spark,
            f"{self.location}/{dimension}s",
            schema,
            "json",
            "snapshot_date",
            compact=True,
        )

    def archive_snapshot(
        self, dimension: str, df: DataFrame, snapshot_date: date
    ) -> None:
        """Overwrite a feed's snapshot for one date, even if `df` is empty."""
        _overwrite_partitions(
            self.snapshots(dimension),
            df,
            [snapshot_date],
            should_repartition(df, "snapshot_date"),
        )


def _with_received(table: DateFolders) -> DateFolders:
    return replace(table, schema=f"{table.schema}, {schemas.RECEIVED}")


def _overwrite_partitions(
    table: DateFolders, df: DataFrame, dates: Iterable[date], repartition: bool
) -> None:
    (_with_received(table) if "received" in df.columns else table).replace_dates(
        df, dates, repartition
    )
