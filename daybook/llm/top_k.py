"""Exact top-k inner product search using distributed histogram selection.

The full score matrix is never stored or shuffled. Each pass scores all candidates against a block of
queries and builds a histogram over a score range. The bin containing a query's k-th best score becomes
the next pass's range, until that score is known. A final pass keeps the candidates at or above it.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.llm.arrays import parent_indices, concat_ranges
from daybook.operators.ranking import top_per_group
from daybook.scratch import materialize, create_scratch_dir, scratch_scope

SCALE = 1024
QUERIES_PER_BLOCK = 8192

_BIN_BITS = 8
_BINS = 2**_BIN_BITS
_SCORES_PER_BATCH = 2**20
_MAX_SQUARED_NORM = 2.0**60
_FLOAT64_EXACT_INT_LIMIT = 2**53
_SELF_MATCH_SCORE = -(2**62)
_RESULT_SCHEMA = "query_id long, rank int, vec_id long, score long"


def quantize(vector: Column | str, scale: int = SCALE) -> Column:
    """Quantize each component x to floor(scale * x). Null and non-finite components become null."""

    def quantize_component(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return F.when(F.abs(scaled) < float("inf"), F.floor(scaled))

    return F.transform(vector, quantize_component)


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    queries_per_block: int = QUERIES_PER_BLOCK,
) -> DataFrame:
    """Return up to `k` top-scoring candidates per query: `query_id`, 1-based `rank`, `vec_id` and `score`.

    Both inputs have a `vec_id` and an integer `vector`. Ties are broken by the smaller id, and
    candidates with the query's own id are excluded. Duplicate rows are treated independently. Shorter
    vectors are zero-padded. Rows are dropped if their id, vector or any component is null, or if the
    vector's L2 norm exceeds 2**30, since its scores could overflow.

    About `queries_per_block` queries are broadcast at a time, so candidate vectors are not shuffled.
    """
    spark = queries.sparkSession
    output_dir = create_scratch_dir(spark, "neighbours")
    with scratch_scope(spark):
        candidates = materialize(_filter_valid_vectors(candidates), "candidates")
        queries = materialize(
            _filter_valid_vectors(queries).withColumn("draw", F.rand(0)), "queries"
        )
        max_sq_norms = [
            df.select(F.zeroifnull(F.max("squared_length"))).first()[0]
            for df in (queries, candidates)
        ]
        # Cauchy-Schwarz bounds the absolute score; the margin covers rounding error in the squared norms.
        score_bound = isqrt(int(max_sq_norms[0] * max_sq_norms[1] * 1.001)) + 1
        num_blocks = -(-queries.count() // queries_per_block)
        for block_index in range(num_blocks):
            block = queries.filter(
                F.floor(F.col("draw") * num_blocks) == block_index
            ).toArrow()
            if not block.num_rows:
                continue
            ids, vectors = block["vec_id"].to_numpy(), _to_matrix(
                block["vector"].combine_chunks()
            )
            search = _TopKSearch(
                candidates.select("vec_id", "vector"),
                spark.sparkContext.broadcast((ids, vectors)),
                score_bound,
            )
            search.best(search.kth_scores(k), k).write.parquet(
                output_dir, mode="append"
            )
            search.queries.destroy()
    return spark.read.schema(_RESULT_SCHEMA).parquet(output_dir)


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    squared_norm = F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    return df.select(
        F.col("vec_id").cast("long"),
        F.col("vector").cast("array<long>"),
        squared_norm.alias("squared_length"),
    ).filter(F.isnotnull("vec_id") & (F.col("squared_length") <= _MAX_SQUARED_NORM))


def _to_matrix(vectors: pa.ListArray) -> np.ndarray:
    lengths = np.diff(vectors.offsets.to_numpy())
    matrix = np.zeros((len(vectors), lengths.max()), np.int64)
    matrix[parent_indices(vectors.offsets.to_numpy()), concat_ranges(0, lengths)] = (
        vectors.flatten().to_numpy()
    )
    return matrix


def _iter_score_batches(
    batches: Iterator[pa.RecordBatch],
    query_ids: np.ndarray,
    queries: np.ndarray,
    score_bound: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the ids and score matrix for each chunk of candidates, with one matrix row per query."""
    exact_dtype = np.float64 if score_bound < _FLOAT64_EXACT_INT_LIMIT else np.int64
    queries, chunk_size = queries.astype(exact_dtype), max(
        _SCORES_PER_BATCH // len(queries), 1
    )
    for batch in batches:
        for start in range(0, batch.num_rows, chunk_size):
            chunk = batch.slice(start, chunk_size)
            ids = chunk["vec_id"].to_numpy()
            vectors = _to_matrix(chunk["vector"]).astype(exact_dtype)
            num_dims = min(queries.shape[1], vectors.shape[1])
            scores = (queries[:, :num_dims] @ vectors[:, :num_dims].T).astype(np.int64)
            scores[query_ids[:, None] == ids] = _SELF_MATCH_SCORE
            yield ids, scores


@dataclass(frozen=True)
class _Ranges:
    """Per-query search ranges. The k-th score is the `wanted`-th best in [`lowest`, `lowest + 2**bits`)."""

    lowest: np.ndarray
    wanted: np.ndarray
    bits: int

    @property
    def bin_bits(self) -> int:
        return max(self.bits - _BIN_BITS, 0)

    def count(self, scores: np.ndarray) -> np.ndarray:
        """Build a histogram of the in-range scores for each query."""
        score_offsets = (scores - self.lowest[:, None]).ravel()
        in_range = np.flatnonzero(score_offsets >> self.bits == 0)
        cells = in_range // scores.shape[1] * _BINS + (
            score_offsets[in_range] >> self.bin_bits
        )
        return np.bincount(cells, minlength=len(scores) * _BINS).reshape(-1, _BINS)

    def deciding(self, histograms: np.ndarray) -> np.ndarray:
        """Zero out the bins below the k-th score. This is safe because more candidates can only raise that score."""
        return histograms * (_count_in_higher_bins(histograms) < self.wanted[:, None])

    def narrowed(self, histograms: np.ndarray) -> "_Ranges":
        """Narrow each range to the bin containing the k-th score, or the lowest score if there are fewer than k."""
        bins = (self.deciding(histograms) > 0).argmax(axis=1)
        higher_counts = _count_in_higher_bins(histograms)[np.arange(len(bins)), bins]
        return _Ranges(
            self.lowest + (bins << self.bin_bits),
            self.wanted - higher_counts,
            self.bin_bits,
        )


def _count_in_higher_bins(histograms: np.ndarray) -> np.ndarray:
    return histograms.sum(axis=1, keepdims=True) - histograms.cumsum(axis=1)


@dataclass(frozen=True)
class _TopKSearch:
    """A search of all `candidates` for one block of `queries` (ids, vectors). No absolute score exceeds `bound`."""

    candidates: DataFrame
    queries: Broadcast
    bound: int

    def kth_scores(self, k: int) -> np.ndarray:
        """Return each query's k-th best score, or its lowest score if it has fewer than k candidates."""
        num_queries = len(self.queries.value[0])
        ranges = _Ranges(
            np.full(num_queries, -self.bound),
            np.full(num_queries, k),
            (2 * self.bound).bit_length(),
        )
        while ranges.bits:
            ranges = ranges.narrowed(self._histograms(ranges))
        return ranges.lowest

    def _histograms(self, ranges: _Ranges) -> np.ndarray:
        queries, score_bound = self.queries, self.bound

        def build_partial_histograms(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            totals = np.zeros((len(ranges.lowest), _BINS), np.int64)
            for _, scores in _iter_score_batches(batches, *queries.value, score_bound):
                totals += ranges.count(scores)
            cells = np.flatnonzero(ranges.deciding(totals))
            yield pa.record_batch({"cell": cells, "scores": totals.ravel()[cells]})

        partial_histograms = self.candidates.mapInArrow(
            build_partial_histograms, "cell long, scores long"
        )
        cells, counts = (
            partial_histograms.groupBy("cell").sum("scores").toArrow().columns
        )
        histograms = np.zeros(len(ranges.lowest) * _BINS, np.int64)
        histograms[cells.to_numpy()] = counts.to_numpy()
        return histograms.reshape(-1, _BINS)

    def best(self, kth_scores: np.ndarray, k: int) -> DataFrame:
        """Rank the candidates at or above the k-th score. Each task emits at most k per query, even with ties."""
        queries, score_bound = self.queries, self.bound

        def select_local_top_k(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            matches = np.zeros((3, 0), np.int64)
            for ids, scores in _iter_score_batches(
                batches, *queries.value, score_bound
            ):
                query, column = np.nonzero(scores >= kth_scores[:, None])
                query, score, vec_id = matches = np.hstack(
                    [matches, [query, scores[query, column], ids[column]]]
                )
                matches = matches[
                    :,
                    np.lexsort((vec_id, -score, query))[
                        concat_ranges(0, np.bincount(query)) < k
                    ],
                ]
            query, score, vec_id = matches.copy(order="C")
            query_id = queries.value[0][query]
            yield pa.record_batch(
                {"query": query, "query_id": query_id, "vec_id": vec_id, "score": score}
            )

        local_top_k = self.candidates.mapInArrow(
            select_local_top_k, "query long, query_id long, vec_id long, score long"
        )
        ranked = top_per_group(local_top_k, ["query"], [F.desc("score"), "vec_id"], k)
        return ranked.select(
            "query_id", F.col("place").alias("rank"), "vec_id", "score"
        )
