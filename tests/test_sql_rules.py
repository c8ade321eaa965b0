"""Tests for SQL-based data quality rules."""

import pytest

from daybook.operators.sql_rules import run_sql_rules
from daybook.queries.checks import dq_sql_rule
from tests.compare import connect_duckdb
from tests.rows import MONDAY, TUESDAY, record, table, tuples


def run(spark, *statements):
    rules = [
        {"rule_no": n, "rule_name": "same name", "rule_sql": statement}
        for n, statement in enumerate(statements)
    ]
    orders_df = table(
        spark, "order_feed", [record("a"), record("b"), record("c", TUESDAY)]
    )
    return (
        run_sql_rules(
            table(spark, "quality_rules", rules), MONDAY, {"orders": orders_df}
        )
        .orderBy("rule_no")
        .collect()
    )


@pytest.mark.parametrize(
    ("statement", "status", "errors"),
    [
        ("SELECT count(*) FROM orders WHERE order_date = '{{ ds }}'", "FAIL", 2),
        (
            "SELECT count(*) FROM orders WHERE order_date < DATE '{{ds}}'; -- none expected",
            "OK",
            0,
        ),
        ("SELECT 1 FROM orders WHERE id = 'absent'", "OK", 0),
        ("SELECT -4", "OK", 0),
        (
            "SELECT count(*) AS n, order_date FROM orders GROUP BY order_date ORDER BY n",
            "FAIL",
            1,
        ),
        (
            "SELECT count(*) AS n, count(*) AS n FROM orders GROUP BY order_date ORDER BY 1 DESC",
            "FAIL",
            2,
        ),
        (
            "WITH short AS (SELECT * FROM orders WHERE id RLIKE '^.{1}$') SELECT count(*) FROM short",
            "FAIL",
            3,
        ),
        ("SELECT sum(total) FROM orders", "FAIL", 30),
        ("SELECT 2.5", "ERROR", None),
        ("SELECT max(quantity) FROM orders WHERE false", "ERROR", None),
        ("SELECT true", "ERROR", None),
        ("SELECT double('NaN')", "ERROR", None),
        ("SELECT raise_error('made-up failure') FROM orders", "ERROR", None),
        ("SELECT count(*) FROM nowhere", "ERROR", None),
        ("", "ERROR", None),
        ("SELECT 0; -- it's fine", "OK", 0),
        ("SELECT 0; /* ok */", "OK", 0),
        ("SELECT length(';') -- one; then\n + /* two; */ 2;; ", "FAIL", 3),
        ("SELECT 4 -- no end;", "FAIL", 4),
        ("SELECT 0) a, (SELECT 1", "ERROR", None),
        ("SELECT 0; SELECT 1", "ERROR", None),
        ("FROM orders INSERT INTO orders SELECT *", "ERROR", None),
    ],
)
def test_error_count_is_first_column_of_first_row(spark, statement, status, errors):
    (result,) = run(spark, statement)
    assert (result.status, result.errors) == (status, errors)
    assert result.verdict == ("pass" if status == "OK" else "fail")
    assert bool(result.cause) == (status == "ERROR")


def test_all_rules_run_despite_failures_and_errors(spark):
    results = run(spark, "SELECT 5", "nonsense", "SELECT 0")
    assert [(result.status, result.verdict) for result in results] == [
        ("FAIL", "fail"),
        ("ERROR", "fail"),
        ("OK", "fail"),
    ]


def test_rules_cannot_modify_catalog(spark):
    (result,) = run(spark, "CREATE TEMPORARY VIEW planted AS SELECT 1")
    assert result.status == "ERROR"
    assert not spark.catalog.tableExists("planted")
    assert not spark.catalog.tableExists("orders")


def test_sample_rule_error_counts_match_duckdb(spark, data_dir):
    connection = connect_duckdb(data_dir)
    [(run_date,)] = connection.sql(
        "SELECT max(run_date)::VARCHAR FROM order_deliveries"
    ).fetchall()
    expected = []
    for rule_no, statement in connection.sql(
        "SELECT rule_no, rule_sql FROM quality_rules ORDER BY 1"
    ).fetchall():
        count = (
            connection.sql(statement.replace("{{ ds }}", run_date)).fetchall() or [[0]]
        )[0][0]
        expected.append((rule_no, None if count is None else max(count, 0)))
    assert tuples(dq_sql_rule(spark, data_dir), "rule_no", "errors") == expected
