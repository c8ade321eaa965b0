"""Compact shingle set representation for similarity joins.

Most shingles occur in a single set and only contribute to its size. The rest tend to co-occur: all
shingles of a quoted passage, or of the text two near duplicates share, appear in exactly the same
sets. Each such group is merged into one *token*, weighted by its shingle count, so the total weight
of the tokens two sets share equals the size of their intersection.

Shingles, sets and tokens are identified by 64-bit hashes.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.llm.arrays import (
    is_run_start,
    lookup_sorted,
    mix64,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)
from daybook.llm.texts import Words, iter_chunk_slices, chunked_text_udf
from daybook.scratch import materialize
from daybook.sources.frames import union_by_name

_MIN_BUCKETS = 64
_CHUNK_BYTES = 2 * 2**20


@dataclass(frozen=True)
class ShingleConfig:
    """Shingle width (`words`) and partitioning settings for counting shingles. Only `words` affects results.

    A task counts about `shingles_per_bucket` shingles at a time. To handle skew, one in `sampled_one_in`
    is sampled, and the top `most_hot` with at least `hot_from` samples are salted across all buckets.

    Shuffle compression degrades as the bucket count grows. Above `buckets_per_pass`, buckets are
    processed in up to `most_passes` passes over the texts, with only one pass's shuffle on disk at a time.
    """

    words: int = 5
    shingles_per_bucket: int = 2_000_000
    sampled_one_in: int = 1024
    hot_from: int = 16
    most_hot: int = 1_000_000
    buckets_per_pass: int = 128
    most_passes: int = 3

    def describe(self, text: Column) -> Column:
        """Summarize a text's shingle set as a struct of `set_id` (equal for equal sets), `size` and `sample`."""

        def describe_chunk(texts: pa.Array) -> pa.Array:
            shingles, offsets, set_ids = self.sets_of(texts)
            sampled = np.flatnonzero(
                mix64(shingles ^ set_ids[parent_indices(offsets)]) % self.sampled_one_in
                == 0
            )
            sample = pa.ListArray.from_arrays(
                sampled.searchsorted(offsets), shingles[sampled].view(np.int64)
            )
            fields = [
                pa.array(set_ids.view(np.int64)),
                pa.array(np.diff(offsets)),
                sample,
            ]
            return pa.StructArray.from_arrays(fields, ["set_id", "size", "sample"])

        return chunked_text_udf(
            describe_chunk, "struct<set_id long, size long, sample array<long>>"
        )(text)

    def sets_of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's distinct shingles in one flat array, along with per-text offsets and set ids."""
        shingles, offsets = Words.of(pc.ascii_lower(texts)).shingles(self.words)
        for start, end in pairwise(offsets.tolist()):
            shingles[start:end].sort()
        distinct_indices = np.flatnonzero(
            is_run_start(shingles, parent_indices(offsets))
        )
        shingles = shingles[distinct_indices]
        offsets = distinct_indices.searchsorted(offsets)
        return (
            shingles,
            offsets,
            mix64(np.diff(np.cumsum(np.pad(shingles, (1, 0)))[offsets])),
        )

    def hot_shingles(self, sets: DataFrame) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted hot shingles from the `sample` column and the estimated number of sets containing each."""
        hot_counts = (
            sets.select(F.explode("sample").alias("shingle"))
            .groupBy("shingle")
            .count()
            .filter(F.col("count") >= self.hot_from)
            .orderBy(F.desc("count"), "shingle")
            .limit(self.most_hot)
            .toArrow()
            .sort_by("shingle")
        )
        return (
            hot_counts["shingle"].to_numpy(),
            hot_counts["count"].to_numpy() * self.sampled_one_in,
        )


def find_shared_tokens(
    texts: DataFrame, sets: DataFrame, config: ShingleConfig
) -> DataFrame:
    """Return one row per `set_id` and shared `token`, with the token's `weight`, set `frequency` and `leader`.

    `sets` holds the `size` and `sample` of each distinct shingle set in `texts`. The leader is the
    smallest id of any set containing the token. Hot shingles are salted across buckets, so each acts
    as its own token and leader, with an estimated frequency.
    """
    sc = texts.sparkSession.sparkContext
    total_shingles = sets.select(F.zeroifnull(F.sum("size"))).first()[0]
    num_buckets = max(
        total_shingles // config.shingles_per_bucket + 1,
        sc.defaultParallelism,
        _MIN_BUCKETS,
    )
    num_passes = min(-(-num_buckets // config.buckets_per_pass), config.most_passes)
    hot_keys = sc.broadcast(config.hot_shingles(sets))

    def merge_bucket(postings: pa.Table) -> pa.Table:
        shingles, set_ids = (
            pc.list_flatten(postings[name]).to_numpy()
            for name in ("shingles", "set_ids")
        )
        return _merge_shared_shingles(shingles, set_ids, *hot_keys.value)

    def build_pass_tokens(pass_index: int) -> DataFrame:
        bucket_range = range(
            num_buckets * pass_index // num_passes,
            num_buckets * (pass_index + 1) // num_passes,
        )

        def emit_postings(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for rows in iter_chunk_slices(batch["text"], _CHUNK_BYTES):
                    yield _partition_postings(
                        *config.sets_of(batch["text"][rows]),
                        hot_keys.value[0],
                        num_buckets,
                        bucket_range,
                    )

        return (
            texts.select("text")
            .mapInArrow(
                emit_postings, "bucket long, shingles array<long>, set_ids array<long>"
            )
            .groupBy("bucket")
            .applyInArrow(
                merge_bucket,
                "set_id long, token long, frequency long, leader long, weight long",
            )
        )

    materialized = [
        materialize(_merge_token_weights(build_pass_tokens(i)), "tokens")
        for i in range(1, num_passes)
    ]
    return _merge_token_weights(union_by_name([build_pass_tokens(0), *materialized]))


def _merge_token_weights(partial_weights: DataFrame) -> DataFrame:
    """Sum each token's weights across buckets. The result remains partitioned by `set_id`."""
    grouped = partial_weights.repartition("set_id").groupBy(
        "set_id", "token", "frequency", "leader"
    )
    return grouped.agg(F.sum("weight").alias("weight"))


def _partition_postings(
    shingles: np.ndarray,
    offsets: np.ndarray,
    set_ids: np.ndarray,
    hot_keys: np.ndarray,
    num_buckets: int,
    bucket_range: range,
) -> pa.RecordBatch:
    """Return one row of (shingle, set) postings per bucket in `bucket_range`, deduplicating sets within the chunk."""
    set_ids, text_indices = np.unique(set_ids, return_index=True)
    shingles = shingles[
        concat_ranges(offsets[text_indices], offsets[text_indices + 1])
    ].view(np.int64)
    set_ids = np.repeat(set_ids, np.diff(offsets)[text_indices]).view(np.int64)
    salted_keys = np.where(
        lookup_sorted(hot_keys, shingles)[0], shingles ^ set_ids, shingles
    )
    bucket_ids = (salted_keys % num_buckets).astype(np.min_scalar_type(num_buckets))
    order = np.argsort(bucket_ids, kind="stable")
    order = order[
        slice(*bucket_ids[order].searchsorted([bucket_range.start, bucket_range.stop]))
    ]
    starts = np.flatnonzero(is_run_start(bucket_ids[order]))
    bucket_offsets = np.append(starts, len(order))
    return pa.record_batch(
        {
            "bucket": bucket_ids[order[starts]].astype(np.int64),
            "shingles": pa.ListArray.from_arrays(bucket_offsets, shingles[order]),
            "set_ids": pa.ListArray.from_arrays(bucket_offsets, set_ids[order]),
        }
    )


def _merge_shared_shingles(
    shingles: np.ndarray,
    set_ids: np.ndarray,
    hot_keys: np.ndarray,
    hot_counts: np.ndarray,
) -> pa.Table:
    """Drop a bucket's unshared shingles and merge those that occur in the same sets into weighted tokens."""
    order = np.argsort(shingles)
    is_start = is_run_start(shingles[order])
    order = order[
        ~(is_start & np.append(is_start[1:], True))
        | lookup_sorted(hot_keys, shingles[order])[0]
    ]
    order = order[np.lexsort((set_ids[order], shingles[order]))]
    order = order[is_run_start(shingles[order], set_ids[order])]
    shingles = shingles[order]
    set_ids = set_ids[order]

    starts = np.flatnonzero(is_run_start(shingles))
    set_counts = np.diff(starts, append=len(shingles))
    is_hot, hot_indices = lookup_sorted(hot_keys, shingles[starts])
    frequency = set_counts.copy()
    frequency[is_hot] = hot_counts[hot_indices]
    token = np.where(is_hot, shingles[starts], np.add.reduceat(set_ids, starts))
    leader = np.where(is_hot, shingles[starts], set_ids[starts])

    shared_indices = np.flatnonzero(is_hot | (set_counts > 1))
    _, first_indices, weight = np.unique(
        token[shared_indices], return_index=True, return_counts=True
    )
    distinct = shared_indices[first_indices]
    token_indices = parent_indices(lengths_to_offsets(set_counts[distinct]))
    return pa.table(
        {
            "set_id": set_ids[
                concat_ranges(starts[distinct], starts[distinct] + set_counts[distinct])
            ],
            "token": token[distinct][token_indices],
            "frequency": frequency[distinct][token_indices],
            "leader": leader[distinct][token_indices],
            "weight": weight[token_indices],
        }
    )
