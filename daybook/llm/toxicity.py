"""Detect toxic passages as the maximal-scoring segments of a text and use them to score documents.

Each word's score is its toxicity log-odds minus a small penalty, so clean text has negative drift.
The maximum segment score in n clean words then follows a Gumbel distribution: `rate * n * exp(-decay * excess)`
segments are expected to exceed a threshold by a given excess (Karlin and Altschul, 1990). Both parameters
are fitted on the peak segments of clean examples. A passage's surprise is the negative log of that expected
count (its E-value), so longer documents need higher-scoring passages, but surrounding clean text does not
dilute a toxic one. Surprises are summed into a document's evidence, which logistic calibration maps to a probability.
"""

from dataclasses import astuple, dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.llm.arrays import mix64, lengths_to_offsets, parent_indices, rolling_hashes
from daybook.llm.columns import sanitize_text
from daybook.llm.examples import sample_labelled_examples
from daybook.llm.lexicon import MAX_TERMS, Lexicon, build_lexicon, tokens
from daybook.llm.segments import maximal_segments
from daybook.llm.texts import Words, chunked_text_udf
from daybook.scratch import materialize, scratch_scope

MAX_EXAMPLES = 40_000
REJECT_THRESHOLD = 0.3

_PENALTY_PER_WORD = 0.03
# The distribution only fits the tail. Including the many low-scoring segments would underestimate the tail.
_MIN_PEAK_SCORE = 1.0
# Scores are summed as fixed-point integers so that a text's result does not depend on the preceding texts.
_STEPS_PER_NAT = 1000
_COPY_BANDS = 8
_MINIMA_PER_BAND = 3
_COPY_SHINGLE_WORDS = 5
_RIDGE_PENALTY = 0.01
_NEWTON_STEPS = 50
_SCAN_SCHEMA = (
    "struct<words long, segments array<struct<start long, end long, log_odds double>>>"
)


@dataclass(frozen=True)
class NullDistribution:
    """Null model for clean text: `rate` peaks per word, with an exponential score tail of rate `decay`."""

    rate: float
    decay: float

    def surprise(self, segment: Column, word_count: Column) -> Column:
        """Return the negative log of the expected number of segments this strong in `word_count` clean words."""
        return self.decay * (segment["log_odds"] - _MIN_PEAK_SCORE) - F.log(
            self.rate * word_count
        )

    def evidence(self, scan: Column) -> Column:
        """Return log1p of the total surprise of the segments with an E-value below 1."""
        surprises = F.transform(
            scan["segments"], lambda segment: self.surprise(segment, scan["words"])
        )
        return F.log1p(
            F.aggregate(
                surprises, F.lit(0.0), lambda acc, x: acc + F.greatest(x, F.lit(0.0))
            )
        )


@dataclass(frozen=True)
class ToxicityModel:
    """Word scores, the null distribution of segment scores, and the logistic calibration of document evidence."""

    lexicon: Lexicon
    chance: NullDistribution
    intercept: float
    slope: float


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_terms: int = MAX_TERMS,
) -> ToxicityModel:
    """Fit a model on at most `max_examples` documents that `labels` marks as toxic (1) or clean (0).

    The model holds at most twice `max_terms` terms. Calibration is leave-one-out: each example is
    scanned with its own counts excluded, so it is scored like an unseen document. Unless both
    classes are present, no word is scored as toxic.
    """
    spark = documents.sparkSession
    with scratch_scope(spark):
        examples = _deduplicate_examples(
            materialize(
                sample_labelled_examples(documents, labels, max_examples), "examples"
            )
        )
        lexicon = build_lexicon(examples, max_terms)
        scans = materialize(
            examples.select(
                "label", _scan_text(spark, lexicon, "text", "label").alias("scan")
            ),
            "scans",
        )
        null_dist = _fit_null_distribution(scans.filter("label = 0").select("scan.*"))
        labelled_evidence = scans.select(
            null_dist.evidence(F.col("scan")).alias("evidence"), "label"
        )
        # Toxic examples with no evidence are false negatives under any calibration and would only flatten the curve.
        sample = labelled_evidence.filter("label = 0 OR evidence > 0").toArrow()
    sample = sample.sort_by([("evidence", "ascending"), ("label", "ascending")])
    return ToxicityModel(
        lexicon,
        null_dist,
        *_fit_logistic_regression(
            sample["evidence"].to_numpy(), sample["label"].to_numpy()
        ),
    )


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, significance: float = 0.05
) -> DataFrame:
    """Add each document's toxicity probability (`score`) and significant `passages`, without a shuffle.

    A passage has a `start` and an exclusive `end` in code points, its `log_odds`, and a `p_value` of
    at most `significance`: the probability that a clean text of the same length has a passage scoring
    at least as high. Two passages are merged only if that improves the score. A document with no
    evidence, such as an empty or null text, scores 0.
    """
    scan = F.col("passages")
    evidence = model.chance.evidence(scan)
    score = F.when(
        evidence > 0, 1 / (1 + F.exp(-model.intercept - model.slope * evidence))
    ).otherwise(0.0)

    def with_p_value(segment: Column) -> Column:
        return segment.withField(
            "p_value", -F.expm1(-F.exp(-model.chance.surprise(segment, scan["words"])))
        )

    passages = F.filter(
        F.transform(scan["segments"], with_p_value),
        lambda segment: segment["p_value"] <= significance,
    )
    scanned = documents.withColumn(
        "passages", _scan_text(documents.sparkSession, model.lexicon, sanitize_text())
    )
    return scanned.withColumn("score", score).withColumn("passages", passages)


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = REJECT_THRESHOLD
) -> DataFrame:
    """Return the documents that score below `threshold`, with their columns unchanged."""
    scored = score_toxicity(
        documents.select("text", F.struct("*").alias("document")), model
    )
    return scored.filter(F.col("score") < threshold).select("document.*")


def _scan_text(
    spark: SparkSession, lexicon: Lexicon, *text_and_label: Column | str
) -> Column:
    """Return a struct of a text's word count (`words`) and its maximal `segments` that reach `_MIN_PEAK_SCORE`."""
    broadcast_lexicon = spark.sparkContext.broadcast(astuple(lexicon))

    def scan(texts: pa.Array, labels: pa.Array | None = None) -> pa.Array:
        words = tokens(texts)
        log_odds = Lexicon(*broadcast_lexicon.value).log_odds(
            words, None if labels is None else labels.to_numpy()
        )
        segments = _find_peak_segments(
            words,
            np.rint((log_odds - _PENALTY_PER_WORD) * _STEPS_PER_NAT).astype(np.int64),
        )
        return pa.StructArray.from_arrays(
            [pa.array(np.diff(words.offsets)), segments], ["words", "segments"]
        )

    # Mark the UDF nondeterministic so the optimizer does not duplicate it in every filter on its result.
    return chunked_text_udf(scan, _SCAN_SCHEMA).asNondeterministic()(*text_and_label)


def _find_peak_segments(words: Words, scores: np.ndarray) -> pa.Array:
    """Return each text's peak segments, with offsets in code points."""
    prefix_sums = lengths_to_offsets(scores)
    positive_indices = np.flatnonzero(scores > 0)
    gains = np.column_stack(
        [
            positive_indices,
            prefix_sums[positive_indices],
            prefix_sums[positive_indices + 1],
        ]
    ).tolist()
    segments_by_text = [
        maximal_segments(gains[start:end])
        for start, end in pairwise(positive_indices.searchsorted(words.offsets))
    ]
    segments_by_text = [
        [seg for seg in segments if seg[2] >= _MIN_PEAK_SCORE * _STEPS_PER_NAT]
        for segments in segments_by_text
    ]
    offsets = lengths_to_offsets([len(segments) for segments in segments_by_text])
    start_word, end_word, score = (
        np.array([seg for segments in segments_by_text for seg in segments], np.int64)
        .reshape(-1, 3)
        .T
    )

    continuation_bytes = np.flatnonzero(words.data & 0xC0 == 0x80)
    text_start, start, end = (
        byte_offset - continuation_bytes.searchsorted(byte_offset)
        for byte_offset in (
            words.text_starts[parent_indices(offsets)],
            words.starts[start_word],
            words.ends[end_word - 1],
        )
    )
    fields = [start - text_start, end - text_start, score / _STEPS_PER_NAT]
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(fields, ["start", "end", "log_odds"])
    )


def _deduplicate_examples(examples: DataFrame) -> DataFrame:
    """Remove near-duplicates, keeping the examples with the lowest `doc_id` in all of their MinHash LSH buckets.

    Otherwise, many copies of one toxic text would make each of its rare words look toxic.
    """

    def compute_band_keys(texts: pa.Array) -> pa.Array:
        shingles, offsets = tokens(texts).shingles(_COPY_SHINGLE_WORDS)
        has_shingles = np.diff(offsets) > 0
        signatures = np.zeros((len(texts), _COPY_BANDS * _MINIMA_PER_BAND), np.uint64)
        for hash_index, multiplier in enumerate(
            mix64(np.arange(signatures.shape[1], dtype=np.uint64)) | 1
        ):
            signatures[has_shingles, hash_index] = np.minimum.reduceat(
                shingles * multiplier, offsets[:-1][has_shingles]
            )
        keys = (
            rolling_hashes(signatures.reshape(-1, _MINIMA_PER_BAND), _MINIMA_PER_BAND)
            .ravel()
            .view(np.int64)
        )
        return pa.ListArray.from_arrays(np.arange(len(texts) + 1) * _COPY_BANDS, keys)

    canonical_ids = (
        examples.select(
            "doc_id",
            F.posexplode(
                chunked_text_udf(compute_band_keys, "array<long>")("text")
            ).alias("band", "key"),
        )
        .groupBy("band", "key")
        .agg(F.min("doc_id").alias("doc_id"))
        .groupBy("doc_id")
        .count()
        .filter(F.col("count") == _COPY_BANDS)
    )
    # Safe to broadcast: there is at most one id per example, and the number of examples is capped.
    return examples.join(
        F.broadcast(materialize(canonical_ids.select("doc_id"), "originals")),
        "doc_id",
        "left_semi",
    )


def _fit_null_distribution(clean_scans: DataFrame) -> NullDistribution:
    """Fit by maximum likelihood, adding one pseudo-observation of excess 1 in case the clean examples have no peaks."""
    excess = F.aggregate(
        "segments.log_odds", F.lit(0.0), lambda acc, x: acc + (x - _MIN_PEAK_SCORE)
    )
    totals = [
        F.sum("words"),
        F.sum(F.size("segments")),
        F.sum(F.rint(excess * _STEPS_PER_NAT)) / _STEPS_PER_NAT,
    ]
    word_count, segment_count, total_excess = clean_scans.select(
        *map(F.zeroifnull, totals)
    ).first()
    return NullDistribution(
        rate=(segment_count + 1) / (word_count + 1),
        decay=(segment_count + 1) / (total_excess + 1),
    )


def _fit_logistic_regression(evidence: np.ndarray, labels: np.ndarray) -> list[float]:
    """Fit the intercept and slope by Newton's method. A small L2 penalty keeps them finite on separable data."""
    features = np.column_stack([np.ones(len(evidence)), evidence])
    weights = np.zeros(2)
    for _ in range(_NEWTON_STEPS):
        predicted = (1 + np.tanh(features @ weights / 2)) / 2
        hessian = features.T * (
            predicted * (1 - predicted)
        ) @ features + _RIDGE_PENALTY * np.eye(2)
        step = np.linalg.solve(
            hessian, features.T @ (labels - predicted) - _RIDGE_PENALTY * weights
        )
        weights += step / max(1, np.linalg.norm(step))
    return weights.tolist()
