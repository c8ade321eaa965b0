"""Tests for the Jaccard join against a brute-force all-pairs comparison."""

from collections import Counter
from dataclasses import replace
from fractions import Fraction
from random import Random

import duckdb
import numpy as np
import pytest

from daybook.llm import jaccard_join
from daybook.llm.arrays import lengths_to_offsets
from daybook.llm.columns import sanitize_text
from daybook.llm.jaccard_join import (
    JaccardJoinConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from daybook.llm.queries import read_table, shingle_components
from daybook.llm.set_relations import SkippingIndex, WeightedSets
from daybook.llm.shingles import ShingleConfig, find_shared_tokens
from daybook.llm.sql import SHINGLE_COMPONENTS_SQL, SHINGLE_LINKS_SQL
from daybook.llm.tiles import join_shards
from daybook.session import temporary_settings
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus,
    apply_random_edits,
    generate_text,
    with_conflicting_columns,
)
from tests.rows import tuples, values

# Limits small enough to force shingle salting, two counting passes, and many tiles (shard pairs) per group.
SMALL_LIMIT_OPTIONS = {
    "shingling": ShingleConfig(
        sampled_one_in=4, hot_from=5, most_hot=40, buckets_per_pass=32
    ),
    "sets_per_shard": 6,
}


def make_weighted_sets(sets, weights):
    """Build WeightedSets from (unshared element count, token set) pairs."""
    tokens = np.array(
        [token for _, token_set in sets for token in sorted(token_set)], np.int64
    )
    sizes = np.array(
        [
            num_unshared + weights[list(token_set)].sum()
            for num_unshared, token_set in sets
        ]
    )
    return WeightedSets(
        sizes,
        lengths_to_offsets([len(token_set) for _, token_set in sets]),
        tokens,
        weights[tokens],
    )


@pytest.mark.parametrize(
    "threshold",
    [Fraction(1, 10), Fraction(1, 2), Fraction(3, 4), Fraction(9, 10), Fraction(1)],
)
def test_skipping_index_matches_brute_force(threshold):
    for rng in map(Random, range(60)):
        weights = np.array(rng.choices([1, 1, 1, 2, 5], k=40))
        bases = [set(rng.sample(range(1, 40), rng.randint(1, 30))) for _ in range(3)]
        variants = [
            {0} | base ^ set(rng.sample(range(40), rng.randrange(5)))
            for base in bases
            for _ in range(12)
        ]
        sets = [(rng.choice([0, 0, 1, 4]), tokens) for tokens in variants]
        indexed_sets = make_weighted_sets(sets[::2], weights)
        probe_sets = make_weighted_sets(sets, weights)
        for probe_id, matches in SkippingIndex(indexed_sets, threshold).answers(
            probe_sets
        ):
            overlaps = np.array(
                [
                    weights[list(sets[probe_id][1] & other)].sum()
                    for _, other in sets[::2]
                ]
            )
            unions = probe_sets.sizes[probe_id] + indexed_sets.sizes - overlaps
            assert (
                matches.tolist()
                == np.flatnonzero(overlaps >= unions * threshold).tolist()
            )


def test_near_duplicates_reuse_single_index_probe(monkeypatch):
    sets = make_weighted_sets(
        [(0, set(range(100)) - {n}) for n in range(50)], np.ones(100, np.int64)
    )
    probe_calls = []
    original_probe = SkippingIndex._candidates
    monkeypatch.setattr(
        SkippingIndex,
        "_candidates",
        lambda *args: probe_calls.append(1) or original_probe(*args),
    )
    assert [
        len(matches) for _, matches in SkippingIndex(sets, Fraction(3, 4)).answers(sets)
    ] == [50] * 50
    assert len(probe_calls) == 1


def shingle_set(text):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def brute_force_clusters(rows, threshold):
    sets = [shingle_set(text) for _, text in rows]
    adjacency = [
        {
            n
            for n, b in enumerate(sets)
            if a & b and len(a & b) >= threshold * len(a | b)
        }
        for a in sets
    ]
    for start, (doc_id, _) in enumerate(rows):
        visited = {start}
        while frontier := set().union(*(adjacency[n] for n in visited)) - visited:
            visited |= frontier
        ids = [rows[n][0] for n in visited if rows[n][0] is not None]
        yield doc_id, len(sets[start]), min(ids, default=None), len(
            adjacency[start] - {start}
        )


def make_adversarial_corpus():
    """Build a corpus of hard cases for the join.

    Includes a large near-duplicate cluster, a heavily repeated text, a long transitive chain,
    a passage shared by many documents, and pairs at the similarity threshold.
    """
    rng = Random(1)
    numbers = [str(n) for n in range(200)]
    original = generate_text(rng, 120)
    passage = generate_text(rng, 60)
    texts = [apply_random_edits(rng, original, rng.randrange(8)) for _ in range(70)] + [
        generate_text(rng, 30)
    ] * 90
    texts += [" ".join(numbers[start : start + 40]) for start in range(0, 160, 4)]
    texts += [f"{generate_text(rng, rng.randrange(25))} {passage}" for _ in range(50)]
    texts += [" ".join(f"w{n}" for n in range(count)) for count in (33, 34, 44)]
    texts += [
        *EDGE_CASE_TEXTS,
        "Short ONE",
        "short\none",
        "É",
        "é",
        "long " * 5,
        *(generate_text(rng, 50) for _ in range(30)),
    ]
    rows = list(zip(rng.sample(range(-50, 1000), len(texts)), texts, strict=True))
    return [
        *rows,
        rows[3],
        (rows[3][0], "same id, other text"),
        (None, original),
        (None, "no id"),
        (None, None),
    ]


@pytest.mark.parametrize("count_links", [False, True])
@pytest.mark.parametrize(
    "join",
    [
        JaccardJoinConfig(),
        JaccardJoinConfig(**SMALL_LIMIT_OPTIONS),
        JaccardJoinConfig(Fraction(2, 5), **SMALL_LIMIT_OPTIONS),
    ],
)
def test_groups_and_link_counts_match_brute_force(spark, join, count_links):
    rows = make_adversarial_corpus()
    # Disable broadcast joins to exercise the join strategies used on large tables.
    with temporary_settings(
        spark,
        (
            {}
            if join == JaccardJoinConfig()
            else {"spark.sql.autoBroadcastJoinThreshold": "-1"}
        ),
    ):
        actual = tuples(
            find_near_duplicate_groups(
                with_conflicting_columns(make_corpus(spark, rows)), join, count_links
            )
        )
    expected = [
        row if count_links else row[:-1]
        for row in brute_force_clusters(rows, join.threshold)
    ]
    assert Counter(actual) == Counter(expected)


def test_multi_pass_shared_tokens_match_single_pass(spark):
    config = replace(SMALL_LIMIT_OPTIONS["shingling"], buckets_per_pass=1)
    texts_df = make_corpus(spark, make_adversarial_corpus()).select(
        sanitize_text().alias("text")
    )
    sets_df = (
        texts_df.select(config.describe(texts_df.text).alias("set"))
        .select("set.*")
        .distinct()
    )
    single_pass, multi_pass = (
        tuples(
            find_shared_tokens(texts_df, sets_df, replace(config, most_passes=passes))
        )
        for passes in (1, 3)
    )
    assert single_pass and single_pass == multi_pass


def test_large_cluster_avoids_joining_all_shard_pairs(spark, monkeypatch):
    text = generate_text(Random(4), 80)
    pair_counts = []

    def spy_join_shards(sharded_sets, shard_pairs, threshold):
        pair_counts.append(shard_pairs.count())
        return join_shards(sharded_sets, shard_pairs, threshold)

    monkeypatch.setattr(jaccard_join, "join_shards", spy_join_shards)
    groups_df = find_near_duplicate_groups(
        make_corpus(spark, [f"{text} {n}" for n in range(2000)]),
        JaccardJoinConfig(sets_per_shard=20),
    )
    assert set(values(groups_df, "component_id")) == {0}
    assert sum(pair_counts) < 4 * 2000 / 20


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    text = generate_text(Random(2), 100)
    other_text = generate_text(Random(3), 100)
    expected_rows = [
        (None, "no id"),
        (1, text),
        (1, other_text),
        (5, None),
        (6, None),
        (7, ""),
    ]
    duplicate_rows = [
        (1, text),
        (None, text),
        (2, f"{text} more"),
        (3, text.replace(" ", "\n")),
        (None, "no id"),
        (5, None),
    ]
    documents_df = with_conflicting_columns(
        make_corpus(spark, duplicate_rows + expected_rows)
    )
    result_df = drop_near_duplicates(documents_df)
    assert result_df.dtypes == documents_df.dtypes
    assert tuples(result_df, "doc_id", "text") == tuples(
        make_corpus(spark, expected_rows)
    )


def test_handles_empty_corpus_and_rejects_invalid_thresholds(spark):
    assert find_near_duplicate_groups(make_corpus(spark, [])).collect() == []
    for threshold in (0.75, Fraction(0)):
        with pytest.raises(ValueError, match="threshold"):
            JaccardJoinConfig(threshold)


def test_sample_corpus_matches_reference_sql(spark, data_dir):
    connection = duckdb.connect()
    connection.read_parquet(f"{data_dir}/documents.parquet").create_view("documents")
    assert tuples(shingle_components(spark, data_dir)) == sorted(
        connection.sql(SHINGLE_COMPONENTS_SQL).fetchall()
    )
    groups_df = find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), count_links=True
    )
    assert tuples(groups_df) == sorted(connection.sql(SHINGLE_LINKS_SQL).fetchall())
