"""Tiled similarity join of sharded weighted sets. Each tile indexes one host shard and probes it with a few shards.

A tile emits a match count and one spanning edge per set, not all pairs, so its output is no larger than its input.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import groupby, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybook.llm.set_relations import SkippingIndex, WeightedSets

_PROBE_SHARDS_PER_TILE = 2
_TILES_PER_BATCH = 256
_LINK_COLUMNS = ("first_id", "set_id", "root_first_id", "root_set_id", "links")


def join_shards(
    sharded_sets: DataFrame, shard_pairs: DataFrame, threshold: Fraction
) -> DataFrame:
    """Run a similarity join for each (`host`, `shard`) pair in `shard_pairs`. A shard may be paired with itself.

    `sharded_sets` assigns each `set` to a `shard`. Returns one row per set for each tile in which it has
    a match, with the number of matching documents (`links`) and the root of its connected component
    within the tile. Sets and roots are identified by their first id and set id.
    """
    is_cross_shard = F.col("shard") != F.col("host")
    probe_rank = F.count_if(is_cross_shard).over(
        Window.partitionBy("host").orderBy(is_cross_shard, "shard")
    )
    tile_assignments = (
        shard_pairs.withColumn("tile", F.ceil(probe_rank / _PROBE_SHARDS_PER_TILE))
        .select("host", "tile", F.explode(F.array("host", "shard")).alias("shard"))
        .distinct()
    )
    # Tiles are small but compute-heavy, so use an explicit partition count to prevent coalescing by size.
    num_partitions = int(
        sharded_sets.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )

    def join_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(batch["key"].to_pylist(), batch["sets"], strict=True)
        )
        tile_results = (
            _join_tile(
                (_Shard.of(sets.values) for _, sets in tile_rows),
                key["tile"] == 0,
                threshold,
            )
            for key, tile_rows in groupby(rows, key=lambda row: row[0])
        )
        while links := list(islice(tile_results, _TILES_PER_BATCH)):
            yield pa.record_batch(list(np.vstack(links).T.copy()), names=_LINK_COLUMNS)

    return (
        sharded_sets.groupBy("shard")
        .agg(F.sort_array(F.collect_list("set")).alias("sets"))
        .join(tile_assignments, "shard")
        .repartition(num_partitions, "host", "tile")
        .sortWithinPartitions("host", "tile", is_cross_shard)
        .select(F.struct("host", "tile").alias("key"), "sets")
        .mapInArrow(join_tiles, ", ".join(f"{name} long" for name in _LINK_COLUMNS))
    )


@dataclass(frozen=True)
class _Shard:
    """A shard of weighted sets, sorted by the (first id, set id) keys in `names`."""

    names: np.ndarray
    copies: np.ndarray
    sets: WeightedSets

    @classmethod
    def of(cls, rows: pa.StructArray) -> "_Shard":
        first_id, set_id, size, copies, tokens, weights = rows.flatten()
        offsets = tokens.offsets.to_numpy().astype(np.int64)
        sets = WeightedSets(
            size.to_numpy(),
            offsets - offsets[0],
            tokens.flatten().to_numpy(),
            weights.flatten().to_numpy(),
        )
        return cls(
            np.column_stack([first_id.to_numpy(), set_id.to_numpy()]),
            copies.to_numpy(),
            sets,
        )


def _join_tile(
    shards: Iterable[_Shard], is_self_join: bool, threshold: Fraction
) -> np.ndarray:
    """Return each matched set's key, the smallest host key in its component, and its count of matching documents."""
    host, *probe_shards = shards
    index = SkippingIndex(host.sets, threshold)
    roots = np.arange(len(host.names))
    host_link_counts = np.zeros(len(host.names), np.int64)
    probe_rows = []
    for shard in [host] if is_self_join else probe_shards:
        for set_index, matches in index.answers(shard.sets):
            if is_self_join:
                # Only shared shingles are indexed, so a set may not reach the threshold against itself.
                matches = np.append(matches[matches != set_index], set_index)
            elif not len(matches):
                continue
            merge_mask = np.zeros(len(roots), bool)
            merge_mask[roots[matches]] = True
            roots[merge_mask[roots]] = merge_mask.argmax()
            if is_self_join:
                host_link_counts[set_index] = (
                    host.copies[matches].sum() - host.copies[set_index]
                )
            else:
                host_link_counts[matches] += shard.copies[set_index]
                probe_rows.append(
                    [*shard.names[set_index], matches[0], host.copies[matches].sum()]
                )

    probe_rows = np.array(probe_rows, np.int64).reshape(-1, 4)
    rows = np.vstack(
        [
            np.column_stack([host.names, host.names[roots], host_link_counts]),
            np.column_stack(
                [
                    probe_rows[:, :2],
                    host.names[roots[probe_rows[:, 2]]],
                    probe_rows[:, 3],
                ]
            ),
        ]
    )
    return rows[rows[:, -1] > 0]
