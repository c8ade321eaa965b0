"""Tests comparing skew-aware operators with brute-force results, with splitting of large groups forced on."""

from collections import Counter
from itertools import accumulate, combinations, groupby
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from daybook.operators.baskets import Baskets
from daybook.operators.graph import connected_components, page_rank
from daybook.operators.hot_keys import skew_aware_join
from daybook.operators.ranking import (
    SLICE_COLUMN,
    assign_range_slices,
    running_totals,
    top_per_group,
)
from daybook.operators.sequences import (
    merge_partial_runs,
    find_partial_runs,
    with_previous,
)
from daybook.session import temporary_settings
from daybook.sources.frames import create_local_df
from tests.rows import tuples


@pytest.fixture(autouse=True)
def as_if_large(spark):
    """Disable AQE partition coalescing and automatic broadcast joins to simulate large tables."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with temporary_settings(spark, settings):
        yield


def get_largest_partition_share(df):
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("hot_key", [7, None])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_skew_aware_join_matches_plain_join_and_balances_partitions(
    spark, how, hot_key
):
    skewed_df = spark.range(30_000).withColumn(
        "key", F.when(F.col("id") % 2 == 0, hot_key).otherwise(F.col("id") % 1001)
    )
    lookup_df = spark.range(1000).select(
        (F.col("id") % 900).alias("key"), F.col("id").alias("label")
    )
    joined_df = skew_aware_join(skewed_df, lookup_df, "key", how, spread_by=["id"])
    assert tuples(joined_df) == tuples(skewed_df.join(lookup_df, "key", how))
    assert get_largest_partition_share(joined_df) < 0.3


def test_range_slices_split_rows_with_tied_leading_sort_key(spark):
    sliced_df = assign_range_slices(
        spark.range(8000).withColumn("tied", F.lit(1)), ["tied", "id"]
    )
    bounds = tuples(sliced_df.groupBy(SLICE_COLUMN).agg(F.min("id"), F.max("id")))
    assert len(bounds) == 8
    assert all(
        previous[2] + 1 == current[1]
        for previous, current in zip(bounds, bounds[1:], strict=False)
    )


def test_running_totals_span_slices_and_treat_null_as_a_group(spark):
    rng = Random(1)
    rows = [
        (rng.choice(["a", "a", "b", None]), n, rng.randint(-5, 9)) for n in range(300)
    ]
    df = create_local_df(spark, rows, "team string, n int, points int")
    totals_df = running_totals(df, ["team"], [F.desc("n")], {"total": F.col("points")})

    expected = []
    for team in ("a", "b", None):
        row_ids, points = zip(
            *[(n, value) for name, n, value in reversed(rows) if name == team],
            strict=True,
        )
        expected += [
            (n, total, sum(points))
            for n, total in zip(row_ids, accumulate(points), strict=True)
        ]
    assert tuples(totals_df, "n", "total", "total_overall") == sorted(expected)


@pytest.mark.parametrize("limit", [0, 3, 1200])
def test_top_per_group_below_and_above_window_group_limit_threshold(spark, limit):
    df = spark.range(3000).withColumn("odd", F.col("id") % 2)
    top_df = top_per_group(df, ["odd"], ["id"], limit)
    assert tuples(top_df, "id", "place") == [(n, n // 2 + 1) for n in range(2 * limit)]


@pytest.fixture
def readings(spark):
    """Build a (time, level) series in slices of width ten, including empty slices and multi-slice runs."""
    rng, level, rows = Random(2), 0, []
    for time in sorted(rng.sample([*range(200), *range(260, 400)], 150)):
        level = (
            rng.randrange(3) if rng.random() < (0.6 if time < 100 else 0.1) else level
        )
        rows.append((time, level))
    df = create_local_df(spark, rows, "time int, level int")
    return rows, df.withColumns(
        {"key": F.lit("only"), SLICE_COLUMN: F.floor(F.col("time") / 10)}
    )


def test_lag_values_carry_across_slices(readings):
    rows, df = readings
    expected = [
        (time, rows[index - 1][1] if index else None)
        for index, (time, _) in enumerate(rows)
    ]
    assert (
        tuples(with_previous(df, ["key"], ["time"], "level"), "time", "previous")
        == expected
    )


def test_runs_are_merged_across_slices(readings):
    rows, df = readings
    runs = [
        [time for time, _ in run] for _, run in groupby(rows, key=lambda row: row[1])
    ]
    end_times = [run[0] for run in runs[1:]] + [None]
    merged_df = merge_partial_runs(
        find_partial_runs(df, ["key"], "time", F.col("level"), "time"), ["key"]
    )
    expected = [
        (run[0], run[-1], end, len(run), run[-1])
        for run, end in zip(runs, end_times, strict=True)
    ]
    assert (
        tuples(merged_df, "started_at", "last_seen_at", "ended_at", "samples", "peak")
        == expected
    )


def test_connected_components_on_path_star_and_cycle_graphs(spark):
    path_nodes = Random(3).sample(range(200), 200)
    edges = list(zip(path_nodes, path_nodes[1:], strict=False))
    edges += [(999, leaf) for leaf in range(300, 400)] + [
        (500, 501),
        (501, 502),
        (502, 500),
        (501, 500),
        (600, 600),
    ]
    expected = (
        dict.fromkeys(range(1, 200), 0)
        | dict.fromkeys([*range(301, 400), 999], 300)
        | {501: 500, 502: 500}
    )
    assert tuples(
        connected_components(create_local_df(spark, edges, "a int, b int"))
    ) == sorted(expected.items())


def test_page_rank_handles_sharded_dangling_and_isolated_nodes(spark):
    edges = [(0, target, target) for target in range(1, 9)] + [
        (1, 0, 5),
        (1, 2, 1),
        (3, 0, 1),
        (9, 3, 2),
    ]
    weights = np.zeros((11, 11))
    for source, target, weight in edges:
        weights[source, target] = weight
    weights[weights.sum(axis=1) == 0] = 1
    scores = np.full(11, 1 / 11)
    for _ in range(4):
        scores = 0.15 / 11 + 0.85 * scores @ (
            weights / weights.sum(axis=1, keepdims=True)
        )

    edges_df = create_local_df(
        spark, edges, "source bigint, target bigint, weight bigint"
    )
    ranks_df = page_rank(
        spark.range(11).toDF("node"), edges_df, iterations=4, edges_per_shard=2
    )
    assert [score for _, score in tuples(ranks_df, "node", "score")] == pytest.approx(
        scores, rel=1e-12
    )


@pytest.mark.parametrize("min_buyers", [1, 2, 3])
def test_pair_counts_are_exact_when_large_baskets_are_processed_separately(
    spark, min_buyers
):
    rng = Random(4)
    purchases = {
        f"c{n}": rng.sample(range(40), size)
        for n, size in enumerate([40, 35, 30, 20, 12, 9] + [4, 3, 1] * 8)
    }
    rows = [
        (customer, product)
        for customer, products in purchases.items()
        for product in products * 2
    ]
    baskets = Baskets.of(
        create_local_df(spark, rows, "customer_id string, product_id int")
    )
    pairs_df = baskets.describe(baskets.frequent_pairs(min_buyers, items_per_block=4))

    counts = Counter(
        pair
        for products in purchases.values()
        for pair in combinations(sorted(products), 2)
    )
    actual = [
        (*sorted(pair), count)
        for *pair, count in tuples(pairs_df, "product_a", "product_b", "buyers_both")
    ]
    assert sorted(actual) == sorted(
        (*pair, count) for pair, count in counts.items() if count >= min_buyers
    )


def test_two_full_catalogue_baskets_are_not_expanded_into_pairs(spark):
    # Enumerating the pairs in either basket would produce over ten billion rows.
    products = spark.range(150_000).toDF("product_id")
    per_product_buyer = F.greatest("product_id", F.lit(1)).cast("string")
    orders = products.withColumn(
        "customer_id",
        F.explode(F.array(F.lit("all"), F.lit("also all"), per_product_buyer)),
    )
    baskets = Baskets.of(orders)
    assert tuples(
        baskets.describe(baskets.frequent_pairs(3)),
        "product_a",
        "product_b",
        "buyers_both",
    ) == [(0, 1, 3)]
