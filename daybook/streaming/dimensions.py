"""Streaming dimension updates from snapshot records that may arrive out of order."""

from pyspark.sql import DataFrame, SparkSession

from daybook import schemas
from daybook.operators.dimensions import RECORD_ORDER_COLUMNS, Dimension
from daybook.streaming.batches import BatchTable, LatestTable, StreamJob
from daybook.warehouse import DIMENSION_SCHEMAS, QUARANTINE_SCHEMA


class LiveDimension(StreamJob):
    """Upserts dimension members with their snapshot position, so an older record never overwrites a newer one."""

    def __init__(self, spark: SparkSession, location: str, dimension: Dimension):
        super().__init__(location)
        self.dimension = dimension
        members_schema = (
            f"{DIMENSION_SCHEMAS[dimension.name]}, {schemas.SNAPSHOT_POSITION}"
        )
        self.members = LatestTable(
            spark,
            f"{location}/members",
            members_schema,
            key=[dimension.key],
            order=RECORD_ORDER_COLUMNS,
        )
        self.quarantine = BatchTable(
            spark, f"{location}/quarantine", f"{QUARANTINE_SCHEMA}, batch_id bigint"
        )

    def apply(self, records: DataFrame, batch_id: int) -> None:
        self.quarantine.write(self.dimension.unloadable(records), batch_id)
        self.members.merge(self.dimension.loadable(records))

    def result(self) -> DataFrame:
        return self.members.read().drop("record_no")
