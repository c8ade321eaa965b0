"""Tests for source mixing against iterative target redistribution and block apportionment."""

from collections import Counter, defaultdict
from itertools import cycle
from random import Random

import pytest

from daybook.llm.mixing import (
    MixConfig,
    apportion_blocks,
    mix_sources,
    weights_by_name,
    resample_documents,
    cyclic_weights,
)
from daybook.llm.queries import read_table, source_mix
from daybook.session import temporary_settings
from daybook.sources.frames import create_local_df
from tests.llm.corpora import with_conflicting_columns
from tests.rows import tuples

SIZED_DOCS_SCHEMA = "doc_id long, source string, size long"


def reference_targets(sizes):
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights, targets = dict(zip(names, cycle((5, 2, 1)))), {}
    while True:
        remaining = 1.5 * sum(sizes.values()) - sum(targets.values())
        shares = {
            name: remaining * weight / sum(weights.values())
            for name, weight in weights.items()
        }
        capped = {
            name: 2 * sizes[name] for name in weights if shares[name] > 2 * sizes[name]
        }
        if not capped:
            return targets | shares
        targets, weights = targets | capped, {
            name: weight for name, weight in weights.items() if name not in capped
        }


def assert_on_target(rows, block_size):
    source_sizes, sampled_sizes = Counter(), Counter()
    for row in rows:
        source_sizes[row.source] += max(row.size or 0, 0)
        sampled_sizes[row.source] += row.taken
        assert 0 <= row.taken <= 2 * max(row.size or 0, 0)
    targets = reference_targets(source_sizes)
    assert {row.source: row.source_size for row in rows} == source_sizes
    assert {row.source: row.target for row in rows} == pytest.approx(targets)
    assert sampled_sizes == pytest.approx(targets, abs=block_size)


def test_quotas_match_highest_quotient_apportionment(spark):
    rng = Random(1)
    config = MixConfig(block_size=10, shards=7)
    targets = {
        f"s{n:02}": rng.choice([0.0, 40.0, rng.uniform(1, 3000)]) for n in range(25)
    }
    total_blocks = round(sum(targets.values()) / 10)
    allocated = Counter()
    expected = []
    for shard in range(config.shards):
        previous = allocated.copy()
        while allocated.total() < total_blocks * (shard + 1) // config.shards:
            allocated[
                max(targets, key=lambda name: targets[name] / (2 * allocated[name] + 1))
            ] += 1
        expected += [
            (name, shard, allocated[name], allocated[name] - previous[name])
            for name in targets
        ]
    sources_df = create_local_df(spark, targets.items(), "source string, target double")
    assert tuples(apportion_blocks(sources_df, config)) == sorted(expected)


@pytest.fixture(scope="module")
def odd_sizes(spark):
    rng = Random(2)
    sources = ["hot"] * 6 + ["", "B", "a", "\uffff", "😀", None]
    rows = [
        (n, rng.choice(sources), rng.choice([0, 1, 7, 50, 300])) for n in range(600)
    ]
    rows += [
        (None, "a", 9),
        (1, "huge", 5000),
        (2, "hollow", 0),
        (3, "a", None),
        (4, "a", -5),
        *[(5, "B", 20)] * 3,
    ]
    return with_conflicting_columns(create_local_df(spark, rows, SIZED_DOCS_SCHEMA))


def test_edge_case_rows_are_preserved_and_sampled_evenly(odd_sizes):
    rows = mix_sources(
        odd_sizes, cyclic_weights((5, 2, 1)), MixConfig(block_size=16, shards=4)
    ).collect()
    assert len(rows) == odd_sizes.count()
    assert_on_target(rows, 16)

    draw_counts_by_source = defaultdict(set)
    shard_sizes = Counter()
    partial_doc_counts = Counter()
    for row in rows:
        draws_per_word = Counter(
            word
            for draw in row.draws
            for word in range(draw.start, draw.start + draw.length)
        )
        distinct_counts = {draws_per_word[word] for word in range(row.size or 0)}
        assert (
            draws_per_word.total()
            == sum(draws_per_word[word] for word in range(row.size or 0))
            == row.taken
        )
        draw_counts_by_source[row.source] |= distinct_counts
        partial_doc_counts[row.source] += len(distinct_counts) > 1
        for draw in row.draws:
            shard_sizes[draw.shard] += draw.length
    assert all(
        max(counts) - min(counts) <= 1
        for counts in draw_counts_by_source.values()
        if counts
    )
    assert max(partial_doc_counts.values()) <= 2
    assert max(shard_sizes.values()) - min(shard_sizes.values()) <= 16 * len(
        draw_counts_by_source
    )


def test_sampling_depends_on_seed_but_not_partitioning(spark, odd_sizes):
    def collect_sampled_sizes(df, seed):
        return tuples(
            mix_sources(df, cyclic_weights((5, 2, 1)), MixConfig(seed=seed)),
            "doc_id",
            "taken",
        )

    baseline = collect_sampled_sizes(odd_sizes, 0)
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert (
            baseline
            == collect_sampled_sizes(odd_sizes.repartition(5), 0)
            != collect_sampled_sizes(odd_sizes, 1)
        )


def test_resamples_whole_documents_with_named_weights(spark):
    documents_df = create_local_df(
        spark,
        [(n, ["web", None, "unnamed"][n % 3], 100) for n in range(300)],
        SIZED_DOCS_SCHEMA,
    )
    resampled_df = resample_documents(
        mix_sources(
            documents_df,
            weights_by_name({"web": 1, None: 9}),
            MixConfig(volume=0.8, block_size=100),
        )
    )
    copy_counts = Counter(tuples(resampled_df, "source", "doc_id"))
    assert Counter((source, count) for (source, _), count in copy_counts.items()) == {
        (None, 2): 100,
        ("web", 1): 40,
    }


@pytest.mark.parametrize("rows", [[], [(1, "a", 0)]])
def test_handles_empty_or_zero_size_input(spark, rows):
    mixed_df = mix_sources(
        create_local_df(spark, rows, SIZED_DOCS_SCHEMA), cyclic_weights((1,))
    )
    assert tuples(mixed_df, "target", "taken") == [(0, 0)] * len(rows)


def test_sample_corpus_meets_source_targets(spark, data_dir):
    rows = source_mix(spark, data_dir).collect()
    documents = read_table(spark, data_dir, "documents").collect()
    assert {row.doc_id: row.size for row in rows} == {
        row.doc_id: len(row.text.encode().split()) for row in documents
    }
    assert_on_target(rows, MixConfig.block_size)
