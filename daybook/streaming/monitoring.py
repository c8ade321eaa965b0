"""Streaming detection of alert episodes from the import-error gauge."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook import schemas
from daybook.operators.ranking import SLICE_COLUMN
from daybook.reports.monitoring import (
    IMPORT_ERRORS,
    import_error_episodes,
    import_error_segments,
    filter_valid_samples,
)
from daybook.scratch import cached
from daybook.sources.frames import collect_distinct_dates
from daybook.sources.tables import DatedTable
from daybook.streaming.batches import BatchTable, StreamJob

_SAMPLES_SCHEMA = f"{schemas.INPUTS['monitor_samples']}, dt date, batch_id bigint"
_SEGMENTS_SCHEMA = f"""series string, {SLICE_COLUMN} bigint, state boolean, started_at timestamp_ntz, last_seen_at timestamp_ntz,
    ended_at timestamp_ntz, samples bigint, peak double, opens_slice boolean, dt date"""
_EPISODES_SCHEMA = "series string, started_at timestamp_ntz, cleared_at timestamp_ntz, samples bigint, peak double, dt date"
_OPEN_EPISODE_DATE = date.max


class ImportErrorAlerts(StreamJob):
    """Tracks import-error episodes per scheduler, including open episodes.

    A late sample can extend or split an episode, so samples are retained, partitioned by date. Each batch
    recomputes the segments of the affected dates. Episodes are partitioned by the date they cleared,
    and those that cleared before the batch's earliest date are neither read nor written.
    """

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(location)
        self.samples = BatchTable(
            spark, f"{location}/samples", _SAMPLES_SCHEMA, section="dt"
        )
        self.pieces = DatedTable(spark, f"{location}/pieces", _SEGMENTS_SCHEMA)
        self.episodes = DatedTable(spark, f"{location}/episodes", _EPISODES_SCHEMA)

    def prepare(self, samples: DataFrame) -> DataFrame:
        return filter_valid_samples(samples, IMPORT_ERRORS).withColumn(
            "dt", F.col("sampled_at").cast("date")
        )

    def apply(self, samples: DataFrame, batch_id: int) -> None:
        if dates := collect_distinct_dates(samples):
            self.samples.write(samples, batch_id)
            segments = import_error_segments(self.samples.read_sections(dates))
            self.pieces.replace_dates(
                segments.withColumn("dt", F.col("started_at").cast("date"))
            )
            self._rejoin(samples.select("series").distinct(), dates[0])

    def _rejoin(self, series: DataFrame, start_date: date) -> None:
        """Rebuild the episodes of `series` from `start_date`, or from the start of an episode that overlaps it."""
        dates = [day for day in self.episodes.dates() if day >= start_date]
        existing_episodes = self.episodes.read_dates(dates)
        cutoff = F.least(F.min("started_at"), F.lit(start_date).cast("timestamp_ntz"))
        needs_rebuild = (F.col("started_at") >= F.col("since")).eqNullSafe(True)
        with cached(
            series.join(existing_episodes, "series", "left")
            .groupBy("series")
            .agg(cutoff.alias("since"))
        ) as cutoffs:
            earliest_date = cutoffs.select(F.min("since").cast("date")).first()[0]
            segments = self.pieces.read_dates(
                day for day in self.pieces.dates() if day >= earliest_date
            )
            episodes = import_error_episodes(
                segments.join(cutoffs, "series").filter(needs_rebuild)
            )
            episodes = episodes.withColumn(
                "dt",
                F.coalesce(F.col("cleared_at").cast("date"), F.lit(_OPEN_EPISODE_DATE)),
            )
            unchanged_episodes = (
                existing_episodes.join(cutoffs, "series", "left")
                .filter(~needs_rebuild)
                .drop("since")
            )
            self.episodes.replace_dates(unchanged_episodes.unionByName(episodes), dates)

    def result(self) -> DataFrame:
        return self.episodes.read().drop("dt")
