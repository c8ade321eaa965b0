"""Order MinHash fingerprints, based on Marçais et al., "Locality-sensitive hashing for the edit distance" (2019).

Standard MinHash treats a text as a set, so it ignores repetition and reordering. Order MinHash tags
each k-mer (a sequence of k code points) with its occurrence index, which makes repeats distinct.
Each of several random permutations selects the lowest-ranked few, and the selected k-mers are
hashed in text order. Two texts match on such a tuple only if they contain its k-mers in the
same order.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.llm.arrays import (
    is_run_start,
    group_indices_by_hash,
    mix64,
    rolling_hashes,
)
from daybook.llm.columns import sanitize_text, bind_once
from daybook.llm.texts import chunked_text_udf

BYTES_PER_TUPLE = 4
# Sized so that a batch of ranks fits in the CPU cache.
_RANKS_PER_BATCH = 2**17
_SELECTED_SENTINEL = np.iinfo(np.uint32).max


@dataclass(frozen=True)
class OrderMinHash:
    """Compute fingerprints of `tuples` tuples, each with `tuple_size` k-mers of `kmer_length` code points.

    Larger tuples are more sensitive to order and tolerate fewer edits. Fingerprints are comparable
    only if they were computed with the same settings.
    """

    kmer_length: int = 8
    tuple_size: int = 2
    tuples: int = 64
    seed: int = 0

    def signatures(self, texts: pa.Array) -> pa.Array:
        """Compute the fingerprint of each text."""
        # Multiplication by an odd number is a permutation of the 32-bit integers.
        permutations = (
            mix64(
                np.arange(self.tuples, dtype=np.uint64) + self.seed * self.tuples
            ).astype(np.uint32)
            | 1
        )
        return pa.array(
            [self._signature(text, permutations) for text in texts.to_pylist()],
            pa.binary(),
        )

    def _signature(self, text: str, permutations: np.ndarray) -> bytes:
        code_points = np.zeros(max(len(text), self.kmer_length), np.uint64)
        code_points[: len(text)] = np.frombuffer(text.encode("utf-32-le"), "<u4") + 1
        kmers = rolling_hashes(code_points, self.kmer_length)
        positions, occurrence_hashes = _hash_kmer_occurrences(kmers)
        tuple_size = min(self.tuple_size, len(kmers))
        selected_positions = np.sort(
            positions[_bottom_k_indices(occurrence_hashes, permutations, tuple_size)]
        )
        return (
            rolling_hashes(kmers[selected_positions], tuple_size)
            .astype("<u4")
            .tobytes()
        )


def _hash_kmer_occurrences(kmers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the k-mer positions and a 32-bit hash of each (k-mer, occurrence index) pair."""
    positions = group_indices_by_hash(kmers)
    grouped_kmers = kmers[positions]
    indices = np.arange(len(kmers), dtype=np.uint64)
    occurrences = indices - np.maximum.accumulate(indices * is_run_start(grouped_kmers))
    return positions, mix64(grouped_kmers + occurrences).astype(np.uint32)


def _bottom_k_indices(keys: np.ndarray, permutations: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the `k` lowest-ranked keys under each permutation."""
    indices = np.empty((len(permutations), k), np.int64)
    batch_size = max(_RANKS_PER_BATCH // len(keys), 1)
    for start in range(0, len(permutations), batch_size):
        ranks = np.multiply.outer(permutations[start : start + batch_size], keys)
        for i in range(k):
            min_indices = indices[start : start + batch_size, i] = ranks.argmin(axis=1)
            ranks[np.arange(len(ranks)), min_indices] = _SELECTED_SENTINEL
    return indices


def with_fingerprint(
    documents: DataFrame,
    text_column: str = "text",
    into: str = "fingerprint",
    hasher: OrderMinHash = OrderMinHash(),
) -> DataFrame:
    """Add the binary fingerprint of `text_column` as the column `into`, without a shuffle.

    Equal texts have equal fingerprints. A text shorter than a k-mer, including empty or null text,
    is padded to one k-mer. Texts with fewer k-mers than the tuple size produce shorter tuples.
    Time and memory are linear in the text length.
    """
    return documents.withColumn(
        into, chunked_text_udf(hasher.signatures, "binary")(sanitize_text(text_column))
    )


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of matching tuples in two fingerprints: 1 for equal texts, decreasing with edit distance."""
    width = F.lit(BYTES_PER_TUPLE)

    def split_tuples(fingerprint: Column) -> Column:
        starts = F.sequence(F.lit(1), F.length(fingerprint), width)
        return F.transform(starts, lambda start: F.substr(fingerprint, start, width))

    matches = F.zip_with(
        bind_once(left, split_tuples),
        bind_once(right, split_tuples),
        lambda x, y: x == y,
    )
    return F.size(F.array_remove(matches, False)) * width / F.length(left)
