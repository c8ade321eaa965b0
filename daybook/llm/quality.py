"""Document quality classifier using similarity-weighted k-nearest neighbours in a latent semantic space.

Each document is a bag of hashed terms: words, word shapes, and the distances between repeated words
and phrases. Shapes and distances are included because low-quality text differs from prose more in
structure than in topic. The latent space is a truncated SVD of the training examples' TF-IDF matrix.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from daybook.llm.arrays import (
    is_run_start,
    group_indices_by_hash,
    mix64,
    parent_indices,
    rolling_hashes,
)
from daybook.llm.columns import sanitize_text
from daybook.llm.examples import sample_labelled_examples
from daybook.llm.texts import Words, chunked_text_udf

MAX_EXAMPLES = 8192

_WORD_TERMS = 608
_SHAPE_TERMS = 384
_DISTANCE_TERMS = 16
_NUM_FEATURES = _WORD_TERMS + _SHAPE_TERMS + 2 * _DISTANCE_TERMS
_PHRASE_WORDS = 3
# Latent vectors are scaled to this norm and rounded to integers. Their dot products are then exact in
# float32, so scores do not depend on summation order or on how documents are split into blocks.
_VECTOR_NORM = 2048
_DOCUMENTS_PER_BLOCK = 256


@dataclass(frozen=True)
class QualityModel:
    """The term-to-latent-space `projection`, with the deduplicated training `vectors` and their `labels`."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray


def fit_quality(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    dimensions: int = 48,
) -> QualityModel:
    """Fit the model on at most `max_examples` documents that `labels` marks as good (1) or bad (0).

    The limit bounds both the data collected to the driver (4 kB per example) and the model size.
    Duplicate texts are merged into one neighbour with their mean label.
    """
    examples = sample_labelled_examples(documents, labels, max_examples)
    terms_udf = chunked_text_udf(
        lambda texts: pa.array([row.tobytes() for row in _term_weights(texts)]),
        "binary",
    )
    sample = (
        examples.select("doc_id", "label", terms_udf("text").alias("terms"))
        .toArrow()
        .sort_by("doc_id")
    )
    weights = np.frombuffer(b"".join(sample["terms"].to_pylist()), np.float32).reshape(
        -1, _NUM_FEATURES
    )

    idf = 1 + np.log((1 + len(weights)) / (1 + np.count_nonzero(weights, axis=0)))
    tf_idf = _normalize_rows(weights * idf.astype(np.float32))
    _, singular_vectors = np.linalg.eigh((tf_idf.T @ tf_idf).astype(np.float64))
    projection = idf[:, None] * singular_vectors[:, -dimensions:]

    vectors, inverse = np.unique(
        _latent_vectors(weights, projection), axis=0, return_inverse=True
    )
    inverse = inverse.ravel()
    return QualityModel(
        projection,
        vectors,
        np.bincount(inverse, sample["label"].to_numpy()) / np.bincount(inverse),
    )


def score_quality(
    documents: DataFrame, model: QualityModel, neighbours: int = 15
) -> DataFrame:
    """Add a `score` column in [0, 1]: the similarity-weighted mean label of the nearest `neighbours`.

    The model is broadcast and each document is compared with every training vector, with no shuffle.
    All examples tied with the k-th neighbour are included. The score is 0 if the document has no
    words, has no positive similarity to any example, or the training set was empty.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(
        (model.projection, model.vectors, model.labels)
    )

    def score_chunk(texts: pa.Array) -> pa.Array:
        projection, vectors, labels = broadcast_model.value
        latent = _latent_vectors(_term_weights(texts), projection)
        blocks = np.split(
            latent, range(_DOCUMENTS_PER_BLOCK, len(latent), _DOCUMENTS_PER_BLOCK)
        )
        return pa.array(
            np.concatenate(
                [vote(block, vectors, labels, neighbours) for block in blocks]
            )
        )

    return documents.withColumn(
        "score", chunked_text_udf(score_chunk, "double")(sanitize_text())
    )


def vote(
    block: np.ndarray, vectors: np.ndarray, labels: np.ndarray, neighbours: int
) -> np.ndarray:
    """Return the mean label of the nearest `vectors` to each `block` row, weighted by positive cosine similarity."""
    if not len(vectors):
        return np.zeros(len(block))
    # Query rows need no normalization: a row's norm scales all its similarities equally and cancels out.
    similarities = block @ vectors.T / np.maximum(np.linalg.norm(vectors, axis=1), 1)
    kth_index = max(len(vectors) - neighbours, 0)
    cutoff = np.partition(similarities, kth_index, axis=1)[:, [kth_index]]
    rows, neighbour_indices = np.divmod(
        np.flatnonzero((similarities >= cutoff) & (similarities > 0)), len(vectors)
    )
    weights = similarities[rows, neighbour_indices].astype(np.float64)
    totals = np.bincount(rows, weights, len(block))
    return np.bincount(
        rows, weights * labels[neighbour_indices], len(block)
    ) / np.where(totals > 0, totals, 1)


def _latent_vectors(weights: np.ndarray, projection: np.ndarray) -> np.ndarray:
    return np.rint(_normalize_rows(weights @ projection) * _VECTOR_NORM).astype(
        np.float32
    )


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)


def _term_weights(texts: pa.Array) -> np.ndarray:
    """Return a matrix of square-root term frequencies with one row per text."""
    words = Words.of(texts)
    rows = parent_indices(words.offsets)
    hashes = words.hashes()
    salted_hashes = mix64(hashes + rows.view(np.uint64))
    phrase_hashes = rolling_hashes(
        np.pad(salted_hashes, (0, _PHRASE_WORDS - 1)), _PHRASE_WORDS
    )
    feature_groups = [
        (hashes, _WORD_TERMS),
        (_word_shape_hashes(words), _SHAPE_TERMS),
        (_repeat_distance_buckets(salted_hashes), _DISTANCE_TERMS),
        (_repeat_distance_buckets(phrase_hashes), _DISTANCE_TERMS),
    ]
    counts = [
        np.bincount(
            rows * size + (terms % size).astype(np.int64), minlength=len(texts) * size
        ).reshape(-1, size)
        for terms, size in feature_groups
    ]
    return np.sqrt(np.hstack(counts), dtype=np.float32)


def _word_shape_hashes(words: Words) -> np.ndarray:
    """Hash each word's log2 length bucket and the character classes of its first byte and last two bytes."""
    char_classes = np.arange(256, dtype=np.uint64)
    for first, last in ("az", "AZ", "09"):
        char_classes[ord(first) : ord(last) + 1] = ord(first)
    char_classes[0x80:] = ord("a")
    shapes = np.log2(words.ends - words.starts).astype(np.uint64)
    for positions in (
        words.starts,
        np.maximum(words.ends - 2, words.starts),
        words.ends - 1,
    ):
        shapes = shapes << 8 | char_classes[words.data[positions]]
    return mix64(shapes)


def _repeat_distance_buckets(hashes: np.ndarray) -> np.ndarray:
    """Return the capped bit length of the distance to each hash's previous occurrence, or 0 if there is none."""
    positions = group_indices_by_hash(hashes)
    distances = np.zeros(len(hashes), np.int64)
    distances[positions[1:]] = np.diff(positions) * ~is_run_start(hashes[positions])[1:]
    return np.minimum(np.frexp(distances)[1], _DISTANCE_TERMS - 1)
