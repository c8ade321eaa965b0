"""Pack documents into training sequences using shortest-pack-first histogram packing (SPFHP).

Follows Krell et al., "Efficient Sequence Packing without Cross-contamination" (2021). Pieces of
equal length are interchangeable, so packing is solved on the length histogram, whose size is bounded
by the sequence length regardless of corpus size. Each piece is then assigned to a slot in the
resulting patterns by its rank among pieces of the same length.
"""

import heapq
from collections import Counter
from collections.abc import Iterator, Mapping
from itertools import groupby
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.llm.arrays import lengths_to_offsets, parent_indices, concat_ranges
from daybook.llm.columns import exclusive_running_sum, sanitize_text
from daybook.llm.tokenizing import map_token_ids, serialize_token_ids
from daybook.scratch import materialize
from daybook.sources.frames import create_local_df

SEQUENCE_LENGTH = 1024

_PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"
_SLOT_SCHEMA = "length long, first_rank long, pieces long, per_sequence long, first_sequence long, first_offset long"


def tokenize_and_split(
    documents: DataFrame,
    capacity: int = SEQUENCE_LENGTH,
    tokenizer_path: str | None = None,
    eos_token_id: int = 0,
    id_bytes: int = 4,
) -> DataFrame:
    """Tokenize each document, append `eos_token_id`, and split it into full-length pieces plus any remainder.

    Each piece has a `doc_id`, a `start` and `length` within the document's `doc_tokens`, and `ids`
    encoded as little-endian integers of `id_bytes` bytes. Documents that fit in one sequence are not
    split. Empty or null text yields only the EOS token. Duplicate rows yield duplicate pieces.
    """

    def split_batch(
        batch: pa.RecordBatch, ids: np.ndarray, offsets: np.ndarray
    ) -> pa.RecordBatch:
        doc_lengths = np.diff(offsets) + 1
        piece_counts = -(-doc_lengths // capacity)
        doc_indices = parent_indices(lengths_to_offsets(piece_counts))
        starts = concat_ranges(0, piece_counts) * capacity
        lengths = np.minimum(doc_lengths[doc_indices] - starts, capacity)
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "start": starts,
                "length": lengths,
                "doc_tokens": doc_lengths[doc_indices],
                "ids": serialize_token_ids(
                    np.insert(ids, offsets[1:], eos_token_id),
                    lengths_to_offsets(lengths),
                    id_bytes,
                ),
            }
        )

    texts = documents.select(
        F.col("doc_id").cast("long"), sanitize_text().alias("text")
    )
    return map_token_ids(texts, split_batch, _PIECE_SCHEMA, tokenizer_path)


def shortest_pack_first(
    histogram: Mapping[int, int], capacity: int
) -> list[tuple[tuple[int, ...], int]]:
    """Return packing patterns as (piece lengths, sequence count) pairs.

    Lengths are processed in descending order and added to the currently shortest packs. New packs
    are opened when none has room. Counts are assigned in bulk, so runtime is independent of the
    number of pieces. Each length adds at most two patterns.
    """
    packs: list[tuple[int, tuple[int, ...], int]] = []
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining and packs and packs[0][0] + length <= capacity:
            pack_length, pattern, count = heapq.heappop(packs)
            num_extended = min(count, remaining)
            heapq.heappush(
                packs, (pack_length + length, (*pattern, length), num_extended)
            )
            if count > num_extended:
                heapq.heappush(packs, (pack_length, pattern, count - num_extended))
            remaining -= num_extended
        # No existing pack has room, so fill each new pack with as many pieces of this length as fit.
        while remaining:
            repeats = min(capacity // length, remaining)
            count, remaining = divmod(remaining, repeats)
            heapq.heappush(packs, (length * repeats, (length,) * repeats, count))
    return [(pattern, count) for _, pattern, count in sorted(packs, reverse=True)]


def pack_pieces(
    pieces: DataFrame, capacity: int = SEQUENCE_LENGTH, seed: int = 0
) -> DataFrame:
    """Assign each piece a zero-based `sequence_id` and an `offset`, leaving no gaps between pieces.

    `length` must be between 1 and `capacity`. Pieces of equal length are ranked by a seeded hash,
    with ties broken on all columns, so the result is independent of input partitioning. Duplicate
    pieces each get their own slot.
    """
    spark = pieces.sparkSession
    pieces = materialize(pieces.drop("sequence_id", "offset"), "pieces")
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(pieces.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )

    # Safe to broadcast: at most 2 * capacity patterns, each with fewer than sqrt(2 * capacity) distinct lengths.
    slots = F.broadcast(
        create_local_df(
            spark, _iter_slots(shortest_pack_first(histogram, capacity)), _SLOT_SCHEMA
        )
    )
    slot_index = F.col("rank") - F.col("first_rank")
    return (
        _rank_within_length(pieces, histogram, seed)
        .join(slots, "length")
        .filter((slot_index >= 0) & (slot_index < F.col("pieces")))
        .select(
            "piece.*",
            (
                F.col("first_sequence")
                + F.call_function("div", slot_index, F.col("per_sequence"))
            ).alias("sequence_id"),
            (
                F.col("first_offset")
                + slot_index % F.col("per_sequence") * F.col("length")
            ).alias("offset"),
        )
    )


def _iter_slots(
    patterns: list[tuple[tuple[int, ...], int]],
) -> Iterator[tuple[int, ...]]:
    """Yield one `_SLOT_SCHEMA` row per pattern and length, mapping a rank range to sequences and offsets."""
    next_rank: Counter[int] = Counter()
    first_sequence = 0
    for pattern, num_sequences in patterns:
        offset = 0
        for length, run in groupby(pattern):
            repeats = len(list(run))
            yield length, next_rank[
                length
            ], repeats * num_sequences, repeats, first_sequence, offset
            next_rank[length] += repeats * num_sequences
            offset += repeats * length
        first_sequence += num_sequences


def _rank_within_length(
    pieces: DataFrame, histogram: Mapping[int, int], seed: int
) -> DataFrame:
    """Return each `piece` with its `length` and zero-based `rank` among pieces of that length.

    The n pieces of each length are ranked in sqrt(n) buckets, offset by cumulative bucket counts.
    This avoids the skew of sending all full-length pieces to a single task.
    """
    bucket_counts = [(length, isqrt(count)) for length, count in histogram.items()]
    buckets = F.broadcast(
        create_local_df(pieces.sparkSession, bucket_counts, "length long, buckets long")
    )
    # Hash only the non-binary columns so the token ids can be pruned when counting bucket sizes.
    hash_columns = [name for name, dtype in pieces.dtypes if dtype != "binary"]
    bucketed = (
        pieces.select(
            "length",
            F.xxhash64(F.lit(seed), *hash_columns).alias("draw"),
            F.struct("*").alias("piece"),
        )
        .join(buckets, "length")
        .withColumn("bucket", F.pmod("draw", "buckets"))
    )
    bucket_starts = (
        bucketed.groupBy("length", "bucket")
        .count()
        .select(
            "length",
            "bucket",
            exclusive_running_sum("count", ["length"], ["bucket"]).alias(
                "bucket_start"
            ),
        )
    )
    rank = F.col("bucket_start") + exclusive_running_sum(
        F.lit(1), ["length", "bucket"], ["draw", "piece"]
    )
    return bucketed.join(bucket_starts, ["length", "bucket"]).select(
        "piece", "length", rank.alias("rank")
    )


def assemble_sequences(
    packed_pieces: DataFrame, capacity: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Build one row per `sequence_id` with zero-padded `input_ids` and the unpadded length in `tokens`.

    `doc_ids`, `starts` and `lengths` list the pieces in order so a trainer can build the attention mask.
    """
    parts = packed_pieces.select(
        "sequence_id",
        F.struct("offset", "doc_id", "start", "length", "ids").alias("part"),
    )
    is_full = F.col("part.length") == capacity
    # A full-length piece is already a complete sequence, so it skips the groupBy shuffle.
    full_length = parts.filter(is_full).select(
        "sequence_id", F.array("part").alias("parts")
    )
    grouped = (
        parts.filter(~is_full)
        .groupBy("sequence_id")
        .agg(F.sort_array(F.collect_list("part")).alias("parts"))
    )

    ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, part_ids: F.concat(acc, part_ids)
    )
    id_bytes = F.length(F.col("parts.ids")[0]) / F.col("parts.length")[0]
    return full_length.unionByName(grouped).select(
        "sequence_id",
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.start").alias("starts"),
        F.col("parts.length").alias("lengths"),
        (F.element_at("parts.offset", -1) + F.element_at("parts.length", -1)).alias(
            "tokens"
        ),
        F.rpad(ids, (id_bytes * capacity).cast("int"), F.lit(b"\0")).alias("input_ids"),
    )
