"""Helpers for comparing a query's result with its reference SQL, ignoring row order."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from daybook.schemas import INPUTS

_SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Return an in-process DuckDB connection with a view for each input table in `data_dir`."""
    connection = duckdb.connect()
    for name in INPUTS:
        path = Path(data_dir, f"{name}.parquet")
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(name)
    return connection


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that both lists have the same rows, including duplicates, in any order. Floats use a tolerance."""

    def sort_rows(rows: list[tuple]) -> list[tuple]:
        return sorted(
            rows,
            key=lambda row: [
                repr(value) for value in row if not isinstance(value, float)
            ],
        )

    def values_match(left: object, right: object) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
        return left == right

    for actual_row, expected_row in zip(
        sort_rows(actual), sort_rows(expected), strict=False
    ):
        assert all(
            values_match(*pair) for pair in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that `result_df` has the same column names, types and rows as `sql` run in DuckDB."""
    expected = connect_duckdb(data_dir).sql(sql)
    expected_types = [
        _SPARK_TYPES.get(str(dtype).lower(), str(dtype).lower())
        for dtype in expected.types
    ]
    assert result_df.dtypes == list(
        zip(expected.columns, expected_types, strict=True)
    ), (result_df.dtypes, expected_types)
    assert_same_rows([tuple(row) for row in result_df.collect()], expected.fetchall())
