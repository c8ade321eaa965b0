"""Sliding-window counts of site events, streamed from the lines of event files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.operators.events import parse_lines
from daybook.sources.tables import SnapshotTable
from daybook.streaming.batches import (
    BatchTable,
    StreamJob,
    add_counts,
    deduplicate_across_batches,
)

_SEEN_EVENTS_SCHEMA = "event_date date, id bigint, event_type string, created_at timestamp_ntz, batch_id bigint"
_WINDOW_COUNTS_SCHEMA = "window_start timestamp_ntz, event_type string, window_end timestamp_ntz, event_count bigint, batch_id bigint"


class EventWindows(StreamJob):
    """Counts events per type and window, deduplicated by event ID, type and timestamp."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        length: str = "1 hour",
        slide: str = "15 minutes",
    ):
        super().__init__(location)
        self.length, self.slide = length, slide
        self.seen = BatchTable(
            spark, f"{location}/seen", _SEEN_EVENTS_SCHEMA, section="event_date"
        )
        self.counts = SnapshotTable(spark, f"{location}/counts", _WINDOW_COUNTS_SCHEMA)

    def prepare(self, lines: DataFrame) -> DataFrame:
        event_date = F.col("created_at").cast("date").alias("event_date")
        return (
            parse_lines(lines)
            .filter("valid")
            .select(event_date, "id", "event_type", "created_at")
        )

    def apply(self, events: DataFrame, batch_id: int) -> None:
        counts = (
            deduplicate_across_batches(self.seen, events, batch_id)
            .groupBy(F.window("created_at", self.length, self.slide), "event_type")
            .count()
            .select("window.start", "event_type", "window.end", "count")
        )
        key_columns = ["window_start", "event_type", "window_end"]
        add_counts(
            self.counts, counts.toDF(*key_columns, "event_count"), key_columns, batch_id
        )

    def result(self) -> DataFrame:
        return self.counts.read().drop("batch_id")
