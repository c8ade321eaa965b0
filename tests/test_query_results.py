"""Tests that each query with an exact result matches the schema and rows of its reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from daybook.queries import sql
from daybook.queries.index import get_all_queries
from daybook.session import temporary_settings
from tests.compare import assert_matches_sql, connect_duckdb

SESSION_SETTINGS = {
    "data_dir": {},
    # Disable automatic broadcast joins to exercise the join strategies used on large tables.
    "odd_dir": {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.session.timeZone": "America/New_York",
    },
}


@pytest.fixture(scope="module", params=SESSION_SETTINGS)
def comparisons(spark, request):
    """Return a completed comparison future per selected query. Small jobs mostly wait, so run them concurrently."""
    dataset_dir = request.getfixturevalue(request.param)
    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    query_names = [
        params["name"]
        for params in selected_params
        if params["comparisons"] == request.param
    ]

    def compare(name):
        assert (
            connect_duckdb(dataset_dir).sql(sql.load_statement(name)).fetchall()
        ), "the tables must give the query work"
        assert_matches_sql(
            get_all_queries()[name](spark, dataset_dir),
            sql.load_statement(name),
            dataset_dir,
        )

    with temporary_settings(spark, SESSION_SETTINGS[request.param]), ThreadPoolExecutor(
        5
    ) as pool:
        return {name: pool.submit(compare, name) for name in query_names}


@pytest.mark.parametrize("name", sql.names())
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()
