"""Tests for vectorised word splitting and hashing against a pure Python reference."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from daybook.llm.arrays import (
    group_indices_by_hash,
    lookup_sorted,
    mix64,
    concat_ranges,
)
from daybook.llm.texts import Words, iter_chunk_slices

TEXTS = st.lists(
    st.none() | st.text("ab é😀\x00\t\n\x0b\x1c\xa0", max_size=40),
    min_size=1,
    max_size=8,
)


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def assert_one_to_one(items, hashes):
    assert (
        len(set(items)) == len(set(hashes)) == len(set(zip(items, hashes, strict=True)))
    )


@settings(deadline=None, database=None)
@given(TEXTS)
def test_words_match_reference_and_hash_one_to_one(texts):
    words = Words.of(pa.array(["sliced off", *texts], pa.string())[1:])
    expected = [word for text in texts for word in split(text)]
    assert [
        bytes(words.data[start:end]).decode()
        for start, end in zip(words.starts, words.ends, strict=True)
    ] == expected
    assert np.diff(words.offsets).tolist() == [len(split(text)) for text in texts]
    assert_one_to_one(expected, words.hashes().tolist())
    assert_one_to_one(
        [word.encode()[:5] for word in expected], words.hashes(5).tolist()
    )


@settings(deadline=None, database=None)
@given(TEXTS)
def test_shingles_do_not_cross_text_boundaries(texts):
    hashes, offsets = Words.of(pa.array(texts, pa.string())).shingles(3)
    word_lists = map(split, texts)
    expected = [
        [tuple(words[n : n + 3]) for n in range(max(len(words) - 2, bool(words)))]
        for words in word_lists
    ]
    assert np.diff(offsets).tolist() == list(map(len, expected))
    assert_one_to_one(
        [shingle for shingles in expected for shingle in shingles], hashes.tolist()
    )


def test_chunks_cover_all_texts_with_bounded_size():
    texts = pa.array(["x" * 1000, None, "y" * 50_000, ""] * 20)
    chunks = [texts[row_slice] for row_slice in iter_chunk_slices(texts, 10_000)]
    assert pa.concat_arrays(chunks) == texts
    assert max(chunk.nbytes for chunk in chunks) < 61_000


def test_array_helpers():
    assert concat_ranges(np.array([5, 3, 0]), np.array([7, 1, 2])).tolist() == [
        5,
        6,
        0,
        1,
    ]
    found_mask, indices = lookup_sorted(np.array([2, 4]), np.array([4, 5, 1, 2]))
    assert (found_mask.tolist(), indices.tolist()) == (
        [True, False, False, True],
        [1, 0],
    )
    grouped_indices = group_indices_by_hash(
        mix64(np.array([7, 8, 7, 8, 7], np.uint64))
    ).tolist()
    assert grouped_indices in ([0, 2, 4, 1, 3], [1, 3, 0, 2, 4])
