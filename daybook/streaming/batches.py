"""Shared streaming components: the base job class and tables with idempotent micro-batch writes.

After a restart, Spark replays the last batch with the same batch ID. Every write here is keyed by
that ID, which gives exactly-once results across any number of restarts. No job uses a watermark,
because arbitrarily old dates may be replayed.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterable, Sequence
from contextlib import nullcontext
from dataclasses import KW_ONLY, dataclass
from itertools import count
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from daybook.operators.ranking import latest_per_key
from daybook.scratch import cached
from daybook.session import temporary_settings
from daybook.sources import files
from daybook.sources.frames import collect_distinct_dates, union_by_name
from daybook.sources.tables import SnapshotTable, Table
from daybook.sources.writing import unsorted

# Without a watermark, state may outgrow the heap. RocksDB keeps it on disk and checkpoints only the changelog.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_ROWS_IN_FIRST_TIER, _TIER_GROWTH = 256, 16
_start_lock = Lock()


class StreamJob(ABC):
    """Base class for streaming jobs that maintain a stored result, with checkpoint and tables under `location`."""

    def __init__(self, location: str):
        self.location = location

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations that produce each micro-batch's new or updated rows."""
        return stream_df

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the stored result with one micro-batch. Implementations must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current stored result."""

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with `trigger_interval`, such as '1 minute', or an `availableNow` trigger if omitted."""
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        writer = (
            self.prepare(stream_df)
            .writeStream.outputMode("update")
            .foreachBatch(self.apply)
            .trigger(**trigger)
        )
        # A query copies the session config when it starts, so the original settings can be restored afterwards.
        with _start_lock, temporary_settings(stream_df.sparkSession, _STATE_SETTINGS):
            return writer.start(checkpointLocation=f"{self.location}/progress")

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all input that has arrived since the last run and return the result."""
        self.start(stream_df).awaitTermination()
        return self.result()


@dataclass(frozen=True)
class BatchTable(Table):
    """A table partitioned by an optional `section` column, such as the date, and then by `batch_id`."""

    section: str | None = None

    def write(self, df: DataFrame, batch_id: int, regroup: bool = True) -> None:
        """Write a batch, overwriting any rows from a previous attempt of the same batch.

        `regroup` shuffles and sorts by the `section` column, which is unnecessary if each task writes few partitions.
        """
        df = self._by_name(df.withColumn("batch_id", F.lit(batch_id)))
        if self.section and regroup:
            df = df.hint("rebalance", self.section)
        partition_columns = [self.section, "batch_id"] if self.section else ["batch_id"]
        with nullcontext(df) if regroup else unsorted(df) as output_df:
            self._writer(output_df).save(
                self.path,
                self.format,
                "overwrite",
                partition_columns,
                partitionOverwriteMode="dynamic",
            )

    def read_sections(self, partition_values: Iterable[object]) -> DataFrame:
        """Read the given `section` partitions without listing files in other partitions."""
        requested_dirs = {f"{self.section}={value}" for value in partition_values}
        existing_dirs = sorted(
            requested_dirs.intersection(files.list_dir(self.spark, self.path))
        )
        return self._load(
            [f"{self.path}/{name}" for name in existing_dirs], basePath=self.path
        )


@dataclass(frozen=True)
class LatestTable(Table):
    """A table of the latest row per `key` by `order`, stored in LSM-style tiers that grow by a factor of 16.

    Upserts go to the smallest tier, which is compacted into the next when full. Write cost therefore
    scales with batch size, and a read merges only a few tiers regardless of the stream's age.
    Merges are idempotent, so the job can safely be interrupted at any point.
    """

    _: KW_ONLY
    key: Sequence[str]
    order: Sequence[str]

    def read(self) -> DataFrame:
        levels = sorted(
            int(name.removeprefix("tier-"))
            for name in files.list_dir(self.spark, self.path)
        )
        tier_dfs = [self._tier(level).read() for level in levels or [0]]
        return (
            tier_dfs[0]
            if len(tier_dfs) == 1
            else latest_per_key(union_by_name(tier_dfs), self.key, self.order)
        )

    def merge(self, df: DataFrame) -> None:
        """Upsert `df` into the smallest tier that fits it along with the rows of that tier and all lower ones."""
        with cached(self._by_name(df)) as updates:
            row_count, dfs, compacted_tiers = updates.count(), [updates], []
            if not row_count:
                return
            for level in count():
                tier = self._tier(level)
                if files.exists(self.spark, tier.path):
                    dfs.append(tier.read())
                    row_count += dfs[-1].count()
                    compacted_tiers.append(tier)
                if row_count <= _ROWS_IN_FIRST_TIER * _TIER_GROWTH**level:
                    tier.update(
                        lambda _: latest_per_key(
                            union_by_name(dfs), self.key, self.order
                        )
                    )
                    break
        for compacted_tier in compacted_tiers:
            if compacted_tier is not tier:
                compacted_tier.clear()

    def _tier(self, level: int) -> SnapshotTable:
        return SnapshotTable(self.spark, f"{self.path}/tier-{level}", self.schema)


def deduplicate_across_batches(
    seen_table: BatchTable, keys: DataFrame, batch_id: int
) -> DataFrame:
    """Return the distinct rows of `keys` not seen in earlier batches, and record them by date in `seen_table`.

    Unlike a streaming `dropDuplicates`, this removes duplicates before the shuffle and keeps the keys
    of past dates in files that are only read when that date appears again.
    """
    with cached(keys.distinct()) as distinct_keys:
        dates = collect_distinct_dates(distinct_keys, seen_table.section)
        seen_keys = seen_table.read_sections(dates).filter(F.col("batch_id") < batch_id)
        seen_table.write(
            distinct_keys.join(seen_keys, keys.columns, "left_anti"), batch_id
        )
    return (
        seen_table.read_sections(dates)
        .filter(F.col("batch_id") == batch_id)
        .select(keys.columns)
    )


def add_counts(
    totals_table: SnapshotTable,
    counts: DataFrame,
    key_columns: Sequence[str],
    batch_id: int,
) -> None:
    """Add a batch's counts to the running totals, unless the stored `batch_id` shows it was already applied."""
    measures = [name for name in counts.columns if name not in key_columns]

    def merge_counts(existing_totals: DataFrame) -> DataFrame:
        is_new_batch = existing_totals.select(
            F.coalesce(F.max("batch_id"), F.lit(-1)) < batch_id
        ).scalar()
        return (
            existing_totals.unionByName(
                counts.filter(is_new_batch).withColumn("batch_id", F.lit(batch_id))
            )
            .groupBy(*key_columns)
            .agg(
                *[F.zeroifnull(F.sum(name)).alias(name) for name in measures],
                F.max("batch_id").alias("batch_id"),
            )
        )

    totals_table.update(merge_counts)
