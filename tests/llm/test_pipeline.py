"""Tests for each corpus pipeline stage, using the sample corpus plus edge-case rows and injected documents."""

import re
from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from daybook.llm.queries import read_table
from daybook.llm.tokenizing import read_tokenizer_definition
from daybook.scratch import materialize
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus,
    apply_random_edits,
    generate_text,
    with_conflicting_columns,
)
from tests.rows import tuples, values

# The injected documents, including the insults and the secret token, are synthetic test data.
ORIGINAL_TEXT = generate_text(Random(1), 300)
INJECTED_DOCS = {
    9001: ORIGINAL_TEXT,
    9002: ORIGINAL_TEXT,
    9003: apply_random_edits(Random(2), ORIGINAL_TEXT, 3),
    9004: f"{generate_text(Random(3), 3000)} you stupid idiot, you worthless moron",
    9005: f"{generate_text(Random(4), 50)} token = 'made-up-value' {generate_text(Random(5), 50)}",
}
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS, 9100),
    (None, "no id"),
    (9001, ORIGINAL_TEXT),
]


@pytest.fixture(scope="module")
def stages(spark, data_dir):
    injected_df = make_corpus(spark, [*INJECTED_DOCS.items(), *EDGE_CASE_ROWS])
    documents_df = with_conflicting_columns(
        read_table(spark, data_dir, "documents").unionByName(
            injected_df, allowMissingColumns=True
        )
    )
    results = {"input": documents_df}
    for name, stage in corpus_pipeline.STAGES:
        documents_df = results[name] = materialize(
            stage(spark, documents_df, data_dir), name
        )
    return results


def collect_stage_texts(stages, name):
    return tuples(stages[name], "doc_id", "text")


def test_all_stages_except_last_preserve_schema(stages):
    assert all(
        stages[name].dtypes == stages["input"].dtypes
        for name, _ in corpus_pipeline.STAGES[:-1]
    )


def test_removes_toxic_documents_and_keeps_clean_ones(spark, data_dir, stages):
    retained_ids = {doc_id for doc_id, _ in collect_stage_texts(stages, "toxicity")}
    assert retained_ids & INJECTED_DOCS.keys() == INJECTED_DOCS.keys() - {9004}
    assert retained_ids >= {doc_id for doc_id, _ in EDGE_CASE_ROWS}
    non_toxic_rows = read_table(spark, data_dir, "labels").filter("toxic = 0").collect()
    assert np.mean([row.doc_id in retained_ids for row in non_toxic_rows]) >= 0.98


def test_removes_toxic_documents_from_unlabelled_batch(spark, data_dir):
    filtered_df = corpus_pipeline.remove_toxic(
        spark, make_corpus(spark, list(INJECTED_DOCS.items())), data_dir
    )
    assert set(values(filtered_df, "doc_id")) == INJECTED_DOCS.keys() - {9004}


def test_deduplication_keeps_one_document_per_group(stages):
    deduplicated_rows = collect_stage_texts(stages, "near_duplicates")
    assert [doc_id for doc_id, _ in deduplicated_rows if doc_id in INJECTED_DOCS] == [
        9001,
        9005,
    ]
    assert max(Counter(text for _, text in deduplicated_rows).values()) == 1
    assert set(deduplicated_rows) >= set(EDGE_CASE_ROWS)


def test_redacts_secrets_and_leaves_other_texts_unchanged(stages):
    before, after = (
        dict(collect_stage_texts(stages, name))
        for name in ("near_duplicates", "secrets")
    )
    assert after[9005] == INJECTED_DOCS[9005].replace("made-up-value", "<redacted>")
    assert not any(re.search("[0-9a-f]{24}", text or "") for text in after.values())
    assert all(
        text == after[doc_id] or re.search("token|[0-9a-f]{24}", text, re.I)
        for doc_id, text in before.items()
    )
    assert stages["secrets"].filter("n_chars <> length(text)").isEmpty()


def test_mixing_upsamples_and_downsamples_documents(stages):
    before = collect_stage_texts(stages, "secrets")
    after = collect_stage_texts(stages, "mixing")
    copy_counts = Counter(after)
    assert copy_counts.keys() <= set(before) and {
        copy_counts[row] for row in before
    } == {0, 1, 2}
    words_before, words_after = (
        sum(len((text or "").split()) for _, text in rows) for rows in (before, after)
    )
    assert words_after == pytest.approx(1.5 * words_before, rel=0.03)


def test_packed_sequences_match_tokenized_mixing_output(stages):
    tokenizer = Tokenizer.from_str(read_tokenizer_definition())
    expected = Counter()
    actual = Counter()
    for doc_id, text in collect_stage_texts(stages, "mixing"):
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u2"
        )
        expected.update(
            (doc_id, start, ids[start : start + 1024].tobytes())
            for start in range(0, len(ids), 1024)
        )
    for row in stages["packing"].collect():
        *pieces, padding = np.split(
            np.frombuffer(row.input_ids, "<u2"), np.cumsum(row.lengths)
        )
        actual.update(zip(row.doc_ids, row.starts, map(bytes, pieces), strict=True))
        assert padding.tolist() == [0] * (1024 - row.tokens)
    assert actual == expected


def test_rerun_resumes_after_completed_stages(
    spark, data_dir, tmp_path, monkeypatch, capsys
):
    started_stages = []

    def make_filter_stage(name, condition):
        return name, lambda spark, docs, sf_dir: started_stages.append(
            name
        ) or docs.filter(condition)

    is_even_id = F.col("doc_id") % 2 == 0
    is_low_id = F.col("doc_id") < 100
    args = ["--data", data_dir, "--output", str(tmp_path)]
    failing_condition = F.isnull(F.assert_true(is_low_id, "cut short"))
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [
            make_filter_stage("even", is_even_id),
            make_filter_stage("low", failing_condition),
        ],
    )
    with pytest.raises(Exception, match="cut short"):
        corpus_pipeline.main(args)
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [make_filter_stage("even", is_even_id), make_filter_stage("low", is_low_id)],
    )
    corpus_pipeline.main(args)

    expected = tuples(
        read_table(spark, data_dir, "documents").filter(is_even_id & is_low_id)
    )
    assert started_stages == ["even", "low", "low"]
    assert tuples(spark.read.parquet(f"{tmp_path}/low/attempt-2")) == expected
    assert (
        f"low: {len(expected)} rows in {tmp_path}/low/attempt-2"
        in capsys.readouterr().out
    )


def test_pipeline_handles_empty_corpus(spark, data_dir, tmp_path):
    for name in ("documents", "labels"):
        read_table(spark, data_dir, name).limit(0).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
