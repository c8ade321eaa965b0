"""Tests for maximal segments, the lexicon and toxicity scoring. The insults are synthetic test data."""

from itertools import accumulate
from random import Random
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from daybook.llm.lexicon import tokens
from daybook.llm.queries import read_table, toxicity_scores, training_labels
from daybook.llm.segments import maximal_segments
from daybook.llm.toxicity import (
    REJECT_THRESHOLD,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus,
    apply_random_edits,
    make_labels,
    get_physical_plan,
    generate_text,
    with_conflicting_columns,
)
from tests.rows import tuples, values

INSULTS = ["nitwit", "dunderhead", "blockhead", "numbskull"]


def reference_maximal_segments(scores, start, end):
    """Find the shortest highest-scoring segment by brute force, then recurse on both sides of it."""
    segments = [
        (sum(scores[a:b]), a - b, a, b)
        for a in range(start, end)
        for b in range(a + 1, end + 1)
    ]
    score, _, a, b = max(segments, default=(0, 0, 0, 0))
    return (
        [
            *reference_maximal_segments(scores, start, a),
            (a, b, score),
            *reference_maximal_segments(scores, b, end),
        ]
        if score > 0
        else []
    )


@settings(deadline=None, database=None, max_examples=500)
@given(st.lists(st.integers(-5, 5), max_size=16))
def test_maximal_segments_match_brute_force_reference(scores):
    prefix_sums = [0, *accumulate(scores)]
    positive_steps = [
        (i, prefix_sums[i], prefix_sums[i + 1])
        for i, score in enumerate(scores)
        if score > 0
    ]
    assert maximal_segments(positive_steps) == reference_maximal_segments(
        scores, 0, len(scores)
    )


def insert_insults(rng, text):
    words = text.split()
    for insult in rng.sample(INSULTS, 3):
        words.insert(rng.randrange(len(words)), insult)
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(1)
    clean_texts = [
        f"{generate_text(rng, 80)} {'blockade' * (n < 40)}" for n in range(600)
    ]
    toxic_texts = [insert_insults(rng, generate_text(rng, 80)) for _ in range(60)]
    duplicated_text = insert_insults(
        rng, f"{generate_text(rng, 100)} marmalade {generate_text(rng, 100)}"
    )
    toxic_texts += [apply_random_edits(rng, duplicated_text, 2) for _ in range(40)]
    documents_df = with_conflicting_columns(
        make_corpus(spark, [*clean_texts, *EDGE_CASE_TEXTS, *toxic_texts])
    )
    return fit_toxicity(
        documents_df,
        make_labels(
            spark,
            [0] * (len(clean_texts) + len(EDGE_CASE_TEXTS)) + [1] * len(toxic_texts),
        ),
    )


def test_lexicon_generalizes_to_unseen_forms_without_overfitting_near_duplicates(model):
    words = tokens(pa.array(["«Nitwit» nitwits marmalade unseen blockhead blockade"]))
    insult, plural, duplicated, unseen, same_stem, harmless = model.lexicon.log_odds(
        words
    )
    assert insult > plural > 2
    assert duplicated == unseen == 0
    assert same_stem > 3 and harmless < 0


def test_finds_all_passages_in_long_text_with_code_point_offsets(spark, model):
    rng = Random(2)
    toxic_passages = ["Nitwit, you dunderhead", "NUMBSKULL “blockhead” nitwit"]
    text = f"İ😀 {generate_text(rng, 20_000)} {toxic_passages[0]}! {generate_text(rng, 20_000)} {toxic_passages[1]}"
    rows_by_id = {
        row.doc_id: row
        for row in score_toxicity(
            make_corpus(spark, ["é " * 9, text], 1), model
        ).collect()
    }
    assert [
        text[passage.start : passage.end] for passage in rows_by_id[1].passages
    ] == toxic_passages
    assert rows_by_id[1].score > 0.5 and all(
        passage.p_value < 0.01 for passage in rows_by_id[1].passages
    )


def test_passage_significance_decreases_with_text_length(spark, model):
    texts = ["nitwit numbskull" + " filler" * count for count in (0, 100, 10_000)]
    rows = sorted(score_toxicity(make_corpus(spark, texts), model).collect())
    assert (
        rows[0].passages[0].p_value
        < rows[1].passages[0].p_value
        < rows[2].passages[0].p_value
    )
    assert rows[0].score > rows[1].score > rows[2].score


def test_only_toxic_documents_are_dropped(spark, model):
    rng = Random(3)
    clean_docs = [
        *enumerate([*EDGE_CASE_TEXTS, *(generate_text(rng, 300) for _ in range(100))]),
        (None, "no id"),
        (3, "a"),
    ]
    toxic_docs = [
        (doc_id, insert_insults(rng, generate_text(rng, 300)))
        for doc_id in (None, 3, *range(500, 530))
    ]
    documents_df = with_conflicting_columns(make_corpus(spark, clean_docs + toxic_docs))
    filtered_df = drop_toxic(documents_df, model)
    assert filtered_df.dtypes == documents_df.dtypes
    assert tuples(filtered_df, "doc_id", "text") == tuples(
        make_corpus(spark, clean_docs)
    )
    assert get_physical_plan(filtered_df).count("ArrowEvalPython") == 1
    assert drop_toxic(make_corpus(spark, []), model).collect() == []


@pytest.mark.parametrize("labels", [[], [1] * 30])
def test_scores_are_zero_unless_trained_on_both_classes(spark, labels):
    documents_df = make_corpus(
        spark,
        [insert_insults(Random(n), generate_text(Random(n), 30)) for n in range(30)],
    )
    assert set(
        values(
            score_toxicity(
                documents_df, fit_toxicity(documents_df, make_labels(spark, labels))
            ),
            "score",
        )
    ) == {0}


def test_held_out_accuracy_on_the_sample_corpus(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    assert all(
        crc32(b"%d" % doc_id) % 4 != 2
        for doc_id in values(training_labels(spark, data_dir, "toxic"), "doc_id")
    )
    rows = (
        toxicity_scores(spark, data_dir)
        .join(read_table(spark, data_dir, "labels"), "doc_id")
        .collect()
    )
    assert all(row.held_out == (crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= REJECT_THRESHOLD)
        for row in rows
    )
    assert np.mean([row.predicted for row in rows if row.held_out and row.toxic]) >= 0.9
    assert (
        np.mean([row.predicted for row in rows if row.held_out and not row.toxic])
        <= 0.01
    )
