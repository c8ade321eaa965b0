"""User-defined data quality rules, written as SQL queries whose first cell is a violation count."""

import logging
import math
import re
from collections.abc import Mapping, Sequence
from contextlib import suppress
from dataclasses import dataclass
from datetime import date
from decimal import Decimal
from functools import partial
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import ParseException, PySparkException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from daybook.operators.orders import ORDER_COLUMNS
from daybook.operators.quality import RULE_RESULTS_SCHEMA
from daybook.session import run_concurrently
from daybook.sources.frames import create_local_df

log = logging.getLogger(__name__)

_RUN_DATE_PLACEHOLDER = re.compile(r"\{\{\s*ds\s*\}\}")
_REPORT_SCHEMA = "rule_no bigint, rule_name string, status string, errors bigint, cause string, verdict string"
_MAX_COUNT = 2**63 - 1


class RuleOutcome(NamedTuple):
    """The result of a rule: 'FAIL' for a positive count, 'OK' for any other or no rows, or 'ERROR' with a `cause`."""

    status: str
    errors: int | None
    cause: str | None = None


@dataclass(frozen=True)
class SqlRule:
    """A named SQL query that may use joins and aggregations. `{{ ds }}` is replaced with the run date."""

    name: str
    sql: str

    def run(
        self, spark: SparkSession, run_date: date, tables: Mapping[str, DataFrame]
    ) -> RuleOutcome:
        """Run the query, which can reference `tables` by name as well as the session catalog."""
        try:
            first_row = _build_query(
                spark, _RUN_DATE_PLACEHOLDER.sub(run_date.isoformat(), self.sql), tables
            ).first()
            count = 0 if first_row is None else _parse_count(first_row[0])
        except (PySparkException, Py4JJavaError, ValueError) as error:
            cause = (
                str(getattr(error, "java_exception", error)).strip().partition("\n")[0]
            )
            log.warning(
                "quality rule %s gave no count for %s: %s", self.name, run_date, cause
            )
            return RuleOutcome("ERROR", None, cause)
        return RuleOutcome("FAIL", count) if count > 0 else RuleOutcome("OK", 0)


def run_sql_rules(
    rules: DataFrame, run_date: date, tables: Mapping[str, DataFrame] | None = None
) -> DataFrame:
    """Run each rule (`rule_no`, `rule_name`, `rule_sql`) and report its `RuleOutcome`, even if other rules fail.

    All rows share one `verdict`: 'pass' if every rule is 'OK', otherwise 'fail'.
    """
    spark = rules.sparkSession
    rule_rows = rules.collect()
    tasks = [
        partial(
            SqlRule(rule.rule_name, rule.rule_sql).run, spark, run_date, tables or {}
        )
        for rule in rule_rows
    ]
    outcomes = run_concurrently(spark, *tasks)
    verdict = "pass" if all(outcome.status == "OK" for outcome in outcomes) else "fail"
    rows = [
        (rule.rule_no, rule.rule_name, *outcome, verdict)
        for rule, outcome in zip(rule_rows, outcomes, strict=True)
    ]
    return create_local_df(spark, rows, _REPORT_SCHEMA)


def sql_rule_results(
    deliveries: DataFrame,
    orders: DataFrame,
    rules: Sequence[SqlRule],
    tables: Mapping[str, DataFrame],
) -> DataFrame:
    """Compute `sql_results` for each delivery, exposing its orders to the rules as the table `delivery`.

    Arbitrary SQL cannot be combined into a single pass, so this runs one query per rule and delivery.
    Prefer row-level rules where possible.
    """
    spark = deliveries.sparkSession

    def check_delivery(delivery: Row) -> tuple[int, list[dict]]:
        delivery_orders = orders.filter(
            F.col("delivery_id") == delivery.delivery_id
        ).select(ORDER_COLUMNS)
        outcomes = [
            (
                rule.name,
                rule.run(
                    spark, delivery.run_date, {**tables, "delivery": delivery_orders}
                ),
            )
            for rule in rules
        ]
        return delivery.delivery_id, [
            {"rule_name": name, "errors": outcome.errors} for name, outcome in outcomes
        ]

    results = run_concurrently(
        spark, *[partial(check_delivery, delivery) for delivery in deliveries.collect()]
    )
    return create_local_df(
        spark, results, f"delivery_id bigint, sql_results {RULE_RESULTS_SCHEMA}"
    )


def _build_query(
    spark: SparkSession, sql: str, tables: Mapping[str, DataFrame]
) -> DataFrame:
    query = _wrap_as_subquery(spark, sql)
    if not tables:
        return spark.sql(query)
    ctes = ", ".join(f"{name} AS (SELECT * FROM {{{name}}})" for name in tables)
    return spark.sql(
        f"WITH {ctes} " + query.replace("{", "{{").replace("}", "}}"), **tables
    )


def _wrap_as_subquery(spark: SparkSession, sql: str) -> str:
    """Wrap the rule in a subquery so that DDL and DML statements fail to parse.

    The original SQL is parsed first so that wrapping cannot mask a syntax error. The parser also identifies
    the terminating semicolon: truncating inside a string or comment leaves the parenthesis unclosed.
    """
    parse = spark._jsparkSession.sessionState().sqlParser().parsePlan
    parse(sql)
    for semicolon in re.finditer(";", sql):
        with suppress(ParseException):
            parse(wrapped_sql := f"SELECT * FROM ({sql[: semicolon.start()]})")
            return wrapped_sql
    return f"SELECT * FROM ({sql}\n)"


def _parse_count(value: object) -> int:
    is_number = isinstance(value, int | float | Decimal) and not isinstance(value, bool)
    if not (
        is_number
        and math.isfinite(value)
        and value == int(value)
        and value <= _MAX_COUNT
    ):
        raise ValueError(f"the first cell is {value!r}, not a whole number")
    return int(value)
