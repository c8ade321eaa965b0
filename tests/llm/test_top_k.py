"""Tests for histogram-based top-k selection against a full sort of all scores."""

from random import Random

import duckdb
import pytest

from daybook.llm.queries import nearest_vectors
from daybook.llm.sql import NEAREST_VECTORS_SQL
from daybook.llm.top_k import quantize, top_k
from daybook.sources.frames import create_local_df
from tests.llm.corpora import with_conflicting_columns
from tests.rows import tuples

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(queries, candidates, k):
    rows = []
    for query_id, query in queries:
        scored = [
            (-sum(map(int.__mul__, query, vector)), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        ]
        rows += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scored)[:k], 1)
        ]
    return sorted(rows)


def run_top_k(spark, queries, candidates, *args):
    input_dfs = (
        with_conflicting_columns(
            create_local_df(spark, rows, VECTOR_SCHEMA)
        ).repartition(4)
        for rows in (queries, candidates)
    )
    return tuples(top_k(*input_dfs, *args))


@pytest.mark.parametrize("largest", [1, 1000, 2**28])
def test_matches_brute_force_with_ties_negative_scores_and_skew(spark, largest):
    rng = Random(largest)
    vectors = [[rng.randint(-largest, largest) for _ in range(4)] for _ in range(400)]
    rows = list(
        zip(
            rng.sample(range(-300, 300), 600), vectors + [vectors[0]] * 200, strict=True
        )
    )
    assert run_top_k(spark, rows[::20], rows, 10, 20) == brute_force_top_k(
        rows[::20], rows, 10
    )


def test_handles_few_candidates_duplicate_rows_and_invalid_vectors(spark):
    valid_rows = [
        (1, [3, -1]),
        (1, [3, -1]),
        (2, [0, 0]),
        (3, []),
        (4, [-2, 5, 7]),
        (4, [1]),
    ]
    invalid_rows = [(None, [1, 1]), (5, None), (6, [1, None]), (7, [2**40, 0])]
    assert run_top_k(
        spark, valid_rows + invalid_rows, valid_rows + invalid_rows
    ) == brute_force_top_k(valid_rows, valid_rows, 10)


@pytest.mark.parametrize(
    ("queries", "candidates"),
    [([], [(1, [1])]), ([(1, [1])], []), ([(1, [1])], [(1, [1])])],
)
def test_returns_no_rows_for_empty_input_or_self_match(spark, queries, candidates):
    assert run_top_k(spark, queries, candidates) == []


def test_quantize_floors_finite_values_and_nulls_non_finite_values(spark):
    row = ([0.5, -0.0001, 0.99999, None, float("nan"), float("-inf")],)
    assert create_local_df(spark, [row], "x array<float>").select(
        quantize("x")
    ).first()[0] == [512, -1, 1023, *[None] * 3]


def test_sample_embeddings_match_reference_sql(spark, data_dir):
    connection = duckdb.connect()
    connection.read_parquet(f"{data_dir}/embeddings.parquet").create_view("embeddings")
    assert tuples(nearest_vectors(spark, data_dir)) == sorted(
        connection.sql(NEAREST_VECTORS_SQL).fetchall()
    )
