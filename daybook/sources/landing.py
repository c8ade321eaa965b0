"""The landing zone, where deliveries are staged as gzipped JSON files for the streaming refresh.

A file stream never reprocesses a path and cannot detect an empty payload. Each landing therefore
gets a new directory, and its records are followed by one receipt per delivery with the record
count. Records without a receipt are ignored, so a landing is safe to retry.
"""

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook import schemas
from daybook.sources import files
from daybook.sources.dataset import BYTES_PER_BATCH
from daybook.sources.tables import PlainTable

_RECORD_SCHEMA = f"landing string, delivery_id bigint, {schemas.ORDER_RECORD}"
_RECEIPT_SCHEMA = f"landing string, {schemas.DELIVERY}, records bigint"
LANDED_LINE_SCHEMA = f"{_RECEIPT_SCHEMA}, {schemas.ORDER_RECORD}"


@dataclass(frozen=True)
class LandingZone:
    """A directory with one subdirectory per landing. Deliveries are expected to land in ID order."""

    spark: SparkSession
    location: str

    def land(self, deliveries_df: DataFrame, records_df: DataFrame) -> None:
        """Write the records of the given deliveries, followed by their receipts."""
        landing_id = uuid.uuid4().hex
        deliveries_df = deliveries_df.select(
            "delivery_id", "run_date", F.lit(landing_id).alias("landing")
        )
        counts_df = records_df.groupBy("delivery_id").agg(F.count("*").alias("records"))
        receipts_df = deliveries_df.join(counts_df, "delivery_id", "left").fillna(
            {"records": 0}
        )

        landing_dir = f"{self.location}/{landing_id}"
        PlainTable(
            self.spark, f"{landing_dir}/records", _RECORD_SCHEMA, "json", compact=True
        ).append(records_df.drop("run_date").join(deliveries_df, "delivery_id"))
        # Write the receipts (one row per delivery) to a single file so they arrive in the same micro-batch.
        PlainTable(
            self.spark, f"{landing_dir}/receipts", _RECEIPT_SCHEMA, "json"
        ).append(receipts_df.repartition(1))

    def stream(self, bytes_per_batch: int = BYTES_PER_BATCH) -> DataFrame:
        """Stream all landed records and receipts. Receipts are the rows where `records` is not null.

        `bytes_per_batch` applies to the compressed file size.
        """
        files.make_dir(self.spark, self.location)
        return self.spark.readStream.load(
            self.location,
            "json",
            LANDED_LINE_SCHEMA,
            recursiveFileLookup=True,
            maxBytesPerTrigger=bytes_per_batch,
        )
