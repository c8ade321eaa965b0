"""Tests for the nearest-neighbour quality classifier."""

from random import Random
from zlib import crc32

import numpy as np
import pytest

from daybook.llm.examples import sample_labelled_examples
from daybook.llm.quality import fit_quality, score_quality, vote
from daybook.llm.queries import quality_scores, read_table, training_labels
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus,
    generate_words,
    make_labels,
    generate_text,
    with_conflicting_columns,
)
from tests.rows import tuples, values


def generate_spam(rng):
    """Generate synthetic spam: either keyword stuffing or a navigation menu."""
    words = generate_words(rng, 60)
    return (
        " | ".join(words)
        if rng.random() < 0.5
        else " ".join(word for word in words[:6] for _ in range(12))
    )


def test_vote_matches_brute_force_cosine_knn():
    rng = np.random.default_rng(1)
    queries, vectors = (
        rng.integers(-500, 500, (count, 8)).astype(np.float32) for count in (30, 200)
    )
    labels = rng.random(200)
    for query, score in zip(queries, vote(queries, vectors, labels, 7), strict=True):
        similarities = (
            vectors @ query / np.linalg.norm(vectors, axis=1) / np.linalg.norm(query)
        )
        nearest = np.argsort(similarities)[-7:]
        assert score == pytest.approx(
            np.average(labels[nearest], weights=similarities[nearest])
        )


def test_vote_includes_ties_and_ignores_negative_similarities():
    vectors = np.array([[3, 4], [3, -4], [-5, 0]], np.float32)
    labels = np.array([1.0, 0.0, 1.0])
    for num_neighbours in (1, 10):
        assert vote(
            np.array([[1, 0], [0, 0]], np.float32), vectors, labels, num_neighbours
        ).tolist() == [0.5, 0]


def test_sampling_is_bounded_deterministic_and_resolves_label_conflicts(spark):
    documents_df = make_corpus(
        spark,
        [*enumerate(f"text {n}" for n in range(900)), (0, "another"), (None, "no id")],
    )
    dirty_labels_df = make_labels(
        spark, [(0, 0), (0, 1), (1, 0), (1, 0), (1, 1), (2, None), (None, 1), (5000, 1)]
    )
    assert tuples(sample_labelled_examples(documents_df, dirty_labels_df, 10)) == [
        (0, 1, "another"),
        (1, 0, "text 1"),
    ]
    labels_df = make_labels(spark, [1] * 2000)
    first_ids, second_ids = (
        values(
            sample_labelled_examples(documents_df.repartition(n), labels_df, 20),
            "doc_id",
        )
        for n in (1, 5)
    )
    assert first_ids == second_ids and len(first_ids) == 20


def test_scores_unseen_spam_and_edge_case_rows(spark):
    rng = Random(2)
    texts = [
        generate_text(rng, rng.randint(40, 200)) if n % 3 else generate_spam(rng)
        for n in range(240)
    ]
    rows = [
        *enumerate([*texts, *EDGE_CASE_TEXTS]),
        (None, texts[200]),
        (200, texts[200]),
    ]
    documents_df = with_conflicting_columns(make_corpus(spark, rows))
    model = fit_quality(
        documents_df,
        make_labels(spark, [int(n % 3 > 0) for n in range(180)]),
        max_examples=150,
    )
    scored_rows = score_quality(documents_df, model).collect()
    scores = {row.text: row.score for row in scored_rows}

    assert len(model.vectors) <= 150 and len(scored_rows) == len(rows)
    assert all(0 <= row.score == scores[row.text] <= 1 for row in scored_rows)
    assert [scores[texts[n]] >= 0.5 for n in range(180, 240)] == [
        n % 3 > 0 for n in range(180, 240)
    ]
    assert [scores[text] for text in EDGE_CASE_TEXTS[:3]] == [0, 0, 0]


def test_handles_empty_training_and_scoring_inputs(spark):
    model = fit_quality(make_corpus(spark, []), make_labels(spark, []))
    assert values(score_quality(make_corpus(spark, ["some text"]), model), "score") == [
        0
    ]
    assert score_quality(make_corpus(spark, []), model).collect() == []


def test_held_out_accuracy_on_sample_corpus(spark, data_dir):
    assert all(
        crc32(b"%d" % doc_id) % 3 != 1
        for doc_id in values(training_labels(spark, data_dir, "quality"), "doc_id")
    )
    rows = (
        quality_scores(spark, data_dir)
        .join(read_table(spark, data_dir, "labels"), "doc_id")
        .collect()
    )
    assert all(row.held_out == (crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows)
    for label in (0, 1):
        assert (
            np.mean(
                [
                    row.predicted == label
                    for row in rows
                    if row.held_out and row.quality == label
                ]
            )
            >= 0.95
        )
