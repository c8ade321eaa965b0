"""Tests for the EOS separator scan against a sequential scan of the token IDs."""

from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from daybook.llm import token_counts
from daybook.llm.token_counts import count_tokens
from tests.rows import tuples

EOS_TOKEN_ID = 0x0102


def reference_document_spans(file_name, token_ids):
    start, spans = 0, []
    for position, token_id in enumerate(token_ids):
        if token_id == EOS_TOKEN_ID:
            spans.append((file_name, len(spans), start, position - start, True))
            start = position + 1
    return spans + [(file_name, len(spans), start, len(token_ids) - start, False)] * (
        start < len(token_ids)
    )


@pytest.mark.parametrize(
    ("id_bytes", "block_tokens", "by_ranges"),
    [(2, 7, True), (4, 10_000, True), (2, 64, False)],
)
def test_merges_document_spans_across_block_boundaries(
    spark, tmp_path, monkeypatch, id_bytes, block_tokens, by_ranges
):
    files = {
        # When adjacent, the two non-EOS IDs contain the EOS byte pattern across their boundary.
        "mixed.bin": Random(1).choices(
            [EOS_TOKEN_ID, 0x0200, 0x0001], [1, 6, 6], k=3000
        ),
        "long.bin": [5] * 2000 + [EOS_TOKEN_ID] + [5] * 1000,
        "100% full blocks.bin": ([5] * 6 + [EOS_TOKEN_ID]) * 64,
        "ends.bin": [EOS_TOKEN_ID] * 20,
        "open.bin": [5] * 448,
        "empty.bin": [],
    }
    for name, ids in files.items():
        np.array(ids, f"<u{id_bytes}").tofile(tmp_path / name)
    monkeypatch.setattr(token_counts, "can_open", lambda _: by_ranges)

    counts_df = count_tokens(spark, str(tmp_path), EOS_TOKEN_ID, id_bytes, block_tokens)
    actual = tuples(counts_df.withColumn("file", F.substring_index("file", "/", -1)))
    assert actual == sorted(
        span
        for name, ids in files.items()
        for span in reference_document_spans(name, ids)
    )


def test_handles_empty_directory_and_rejects_truncated_file(spark, tmp_path):
    assert count_tokens(spark, str(tmp_path), EOS_TOKEN_ID).collect() == []
    (tmp_path / "torn.bin").write_bytes(b"abc")
    with pytest.raises(ValueError, match="torn.bin"):
        count_tokens(spark, str(tmp_path), EOS_TOKEN_ID)
