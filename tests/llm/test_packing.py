"""Tests for tokenization and sequence packing: exact round trips, and histogram packing against per-piece packing."""

import os
from collections import Counter, defaultdict
from itertools import pairwise
from pathlib import Path
from random import Random
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from daybook.llm import tokenizing
from daybook.llm.packing import (
    assemble_sequences,
    tokenize_and_split,
    pack_pieces,
    shortest_pack_first,
)
from daybook.llm.queries import packed_pieces, read_table
from daybook.llm.tokenizing import Encoder, read_tokenizer_definition
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus,
    generate_text,
    with_conflicting_columns,
)
from tests.rows import tuples

FRAGMENTS = [
    *"ab1.é😀ß \n\t\r\x00\x1c\x85\xa0\u2028\u2029\u205f\u3000",
    " ",
    " ",
    "'s",
    "the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_str(read_tokenizer_definition())
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


@pytest.mark.parametrize("special_as_text", [False, True])
@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_matches_full_text_tokenization(monkeypatch, name, special_as_text):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_WORDS", 3000)
    definition = read_tokenizer_definition(str(Path(os.environ["TOKENIZER_DIR"], name)))
    rng = Random(1)
    encoder = Encoder(definition, special_as_text)
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = special_as_text
    for num_texts in (1, 2, 500, 500, 500, 500, 0):
        texts = [
            "".join(rng.choices(FRAGMENTS, k=rng.randrange(40)))
            for _ in range(num_texts)
        ] + [None]
        ids, offsets = encoder.encode(pa.array(texts, pa.string()))
        expected = [
            tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
        ]
        assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == expected


@settings(deadline=None, database=None)
@given(st.dictionaries(st.integers(1, 24), st.integers(1, 30)))
def test_histogram_packing_matches_per_piece_packing(histogram):
    packs = []
    for length in sorted(Counter(histogram).elements(), reverse=True):
        packs.sort(key=lambda pack: (sum(pack), pack))
        if packs and sum(packs[0]) + length <= 24:
            packs[0] += (length,)
        else:
            packs.append((length,))
    patterns = shortest_pack_first(histogram, 24)
    assert sorted(
        pattern for pattern, count in patterns for _ in range(count)
    ) == sorted(packs)
    assert len(patterns) <= 2 * len(histogram)


def test_packing_cost_is_independent_of_piece_counts():
    assert shortest_pack_first({700: 10**12, 300: 4 * 10**12}, 1024) == [
        ((700, 300), 10**12),
        ((300,) * 3, 10**12),
    ]


def test_edge_case_and_duplicate_documents_round_trip(spark, ids_of):
    rng = Random(2)
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(rng, rng.randrange(40)) for _ in range(200)),
    ]
    rows = [
        *enumerate(texts),
        (None, "no id"),
        (9, texts[9]),
        (9, "same id, other text"),
    ]
    pieces_df = tokenize_and_split(
        with_conflicting_columns(make_corpus(spark, rows)), capacity=64, id_bytes=2
    )
    sequences = sorted(assemble_sequences(pack_pieces(pieces_df, 64), 64).collect())

    unpacked = Counter()
    for sequence in sequences:
        ids, bounds = np.frombuffer(sequence.input_ids, "<u2").tolist(), np.cumsum(
            [0, *sequence.lengths]
        )
        assert (len(ids), sequence.tokens, any(ids[sequence.tokens :])) == (
            64,
            bounds[-1],
            False,
        )
        pieces = [tuple(ids[start:end]) for start, end in pairwise(bounds)]
        unpacked.update(zip(sequence.doc_ids, sequence.starts, pieces, strict=True))
    encoded = [(doc_id, ids_of(text)) for doc_id, text in rows]
    assert unpacked == Counter(
        (doc_id, start, tuple(ids[start : start + 64]))
        for doc_id, ids in encoded
        for start in range(0, len(ids), 64)
    )
    assert [sequence.sequence_id for sequence in sequences] == list(
        range(len(sequences))
    )


def test_packing_is_partition_independent_and_preserves_extra_columns(spark):
    pieces_df = spark.range(3000).selectExpr(
        "id AS rank", "1 + id * id % 16 AS length", "'x' AS bucket", "0 AS offset"
    )
    first_df, second_df = (
        pack_pieces(pieces_df.repartition(num_partitions), 16)
        for num_partitions in (2, 7)
    )
    assert first_df.columns == ["rank", "length", "bucket", "sequence_id", "offset"]
    assert tuples(first_df) == tuples(second_df)


def test_handles_empty_corpus_and_rejects_invalid_piece_lengths(spark):
    assert (
        assemble_sequences(
            pack_pieces(tokenize_and_split(make_corpus(spark, [])))
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="2 pieces have no length from 1 to 4"):
        pack_pieces(spark.range(6).toDF("length"), 4)


def test_sample_corpus_packs_losslessly_with_high_utilization(spark, data_dir, ids_of):
    ids_by_doc = {
        row.doc_id: ids_of(row.text)
        for row in read_table(spark, data_dir, "documents").collect()
    }
    pieces = packed_pieces(spark, data_dir).collect()
    doc_lengths = defaultdict(int)
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces):
        piece_token_ids = np.array(
            ids_by_doc[piece.doc_id][piece.start : piece.start + piece.length], "<u4"
        )
        assert (piece.start, piece.ids_crc32) == (
            doc_lengths[piece.doc_id],
            crc32(piece_token_ids),
        )
        doc_lengths[piece.doc_id] += piece.length
    for piece in sorted(pieces, key=lambda row: row.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert (
        doc_lengths
        == {piece.doc_id: piece.doc_tokens for piece in pieces}
        == {doc_id: len(ids) for doc_id, ids in ids_by_doc.items()}
    )
    assert max(sequence_lengths.values()) == 1024
    assert sum(sequence_lengths.values()) > 0.98 * 1024 * len(sequence_lengths)
