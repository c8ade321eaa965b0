"""Tests for Order MinHash: parity with a reference implementation, and sensitivity to k-mer order and repetition."""

from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from daybook.llm.arrays import mix64, rolling_hashes
from daybook.llm.fingerprints import (
    OrderMinHash,
    fingerprint_similarity,
    with_fingerprint,
)
from daybook.sources.frames import create_local_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus,
    apply_random_edits,
    get_physical_plan,
    generate_text,
    with_conflicting_columns,
)
from tests.rows import tuples


def reference_fingerprint(text, minhash):
    """Number repeated k-mers, then hash the smallest `tuple_size` k-mers of each permutation in text order."""
    code_points = [ord(character) + 1 for character in text] + [0] * (
        minhash.kmer_length - len(text)
    )
    kmers = rolling_hashes(np.array(code_points, np.uint64), minhash.kmer_length)
    seen = Counter()
    occurrences = []
    for kmer in kmers.tolist():
        occurrences.append(seen[kmer])
        seen[kmer] += 1
    keys = mix64(kmers + np.array(occurrences, np.uint64)).tolist()
    signature = b""
    for multiplier in mix64(np.arange(minhash.tuples, dtype=np.uint64)).tolist():
        min_indices = sorted(
            range(len(keys)), key=lambda i: keys[i] * (multiplier | 1) % 2**32
        )[: minhash.tuple_size]
        signature += (
            rolling_hashes(kmers[sorted(min_indices)], len(min_indices))
            .astype("<u4")
            .tobytes()
        )
    return signature


def compute_similarities(spark, pairs, minhash=OrderMinHash(tuples=512)):
    df = create_local_df(
        spark, [(n, *pair) for n, pair in enumerate(pairs)], "n int, a string, b string"
    )
    df = with_fingerprint(
        with_fingerprint(df, "a", "of_a", minhash), "b", "of_b", minhash
    )
    return [
        similarity
        for _, similarity in tuples(
            df.select("n", fingerprint_similarity("of_a", "of_b"))
        )
    ]


@pytest.mark.parametrize(
    "scheme", [OrderMinHash(), OrderMinHash(kmer_length=3, tuple_size=4, tuples=5)]
)
def test_signatures_match_reference(scheme):
    texts = [
        "",
        "a",
        "12345678",
        "ab" * 40,
        "é😀\x00" * 5,
        generate_text(Random(1), 1500),
    ]
    assert scheme.signatures(pa.array(texts)).to_pylist() == [
        reference_fingerprint(text, scheme) for text in texts
    ]


def test_similarity_decreases_with_edit_count(spark):
    rng = Random(2)
    text = generate_text(rng, 600)
    similarities = compute_similarities(
        spark,
        [(text, apply_random_edits(rng, text, n)) for n in (0, 20, 100, 400)]
        + [(text, "other " * 9)],
    )
    assert similarities == sorted(set(similarities), reverse=True)
    assert (similarities[0], similarities[-1]) == (1, 0)


def test_similarity_is_sensitive_to_kmer_order_and_repetition(spark):
    first, second = (
        "".join(Random(seed).choices("abcdefghij", k=3000)) for seed in (3, 4)
    )
    swapped, repeated = compute_similarities(
        spark, [(first + second, second + first), (first * 2, first * 6)]
    )
    # Half of all k-mer pairs span the two swapped parts; 1/9 fall within the first third of the repeated text.
    assert swapped == pytest.approx(1 / 2, abs=0.08)
    assert repeated == pytest.approx(1 / 9, abs=0.05)


def test_similarity_resolves_input_column_over_same_named_alias(spark):
    df = with_fingerprint(
        with_fingerprint(make_corpus(spark, ["some text"])), into="other"
    )
    assert (
        df.select(
            F.hex("fingerprint").alias("fingerprint"),
            fingerprint_similarity("fingerprint", "other"),
        ).first()[1]
        == 1
    )


def test_long_text_is_not_truncated(spark):
    prefix = generate_text(Random(5), 50_000)
    assert (
        compute_similarities(
            spark, [(prefix + "y" * 200_000, prefix + "z" * 200_000)], OrderMinHash()
        )[0]
        < 0.4
    )


def test_handles_edge_cases_and_duplicate_rows(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "a"), (3, "a")]
    result_df = with_fingerprint(with_conflicting_columns(make_corpus(spark, rows)))
    actual = [(row.text or "", bytes(row.fingerprint)) for row in result_df.collect()]
    assert len(actual) == len(rows)
    assert (
        len(set(actual))
        == len({fingerprint for _, fingerprint in actual})
        == len(EDGE_CASE_TEXTS) - 1
    )
    assert with_fingerprint(make_corpus(spark, [])).collect() == []


def test_invalid_utf8_is_read_as_replacement_characters(spark):
    # The malformed text is synthetic test data.
    texts_df = create_local_df(
        spark, [(b"a\xffb",), (b"a\xef\xbf\xbdb",)], "text binary"
    ).selectExpr("string(text) AS text")
    assert with_fingerprint(texts_df).select("fingerprint").distinct().count() == 1


def test_fingerprinting_does_not_shuffle(spark):
    assert "Exchange" not in get_physical_plan(
        with_fingerprint(spark.range(3).selectExpr("string(id) AS text"))
    )
