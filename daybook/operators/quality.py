"""Row-level data quality rules, all evaluated in a single pass over the orders."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RULE_RESULTS_SCHEMA = "array<struct<rule_name: string, errors: bigint>>"


@dataclass(frozen=True)
class Rule:
    """A named SQL condition that is true for an invalid order. A null result is not a violation.

    The condition may reference the staging columns and `today`. By default, a rule checks records whose
    date matches their delivery's run date. A `whole_table` rule checks every staged record instead, so
    one violation also blocks all later deliveries.
    """

    name: str
    condition: str
    whole_table: bool = False

    def violated(self) -> Column:
        is_invalid = F.expr(self.condition).eqNullSafe(True)
        return is_invalid if self.whole_table else F.col("on_date") & is_invalid


# Default quality rules for orders.
ORDER_RULES = (
    Rule("not_null_order_id", "order_id IS NULL"),
    Rule("not_empty_status", "coalesce(trim(status), '') = ''"),
    Rule("no_future_dates", "dt > today", whole_table=True),
    Rule("quantity_positive", "quantity <= 0"),
    Rule("total_amount_positive", "total_amount <= 0"),
)


def build_rule_results(
    rules: Sequence[Rule], count_errors: Callable[[int, Rule], Column]
) -> Column:
    """Build an array with one (`rule_name`, `errors`) struct per rule, using `count_errors(index, rule)`."""
    results = [
        F.struct(F.lit(rule.name), count_errors(index, rule).alias("n"))
        for index, rule in enumerate(rules)
    ]
    return F.array(*results).cast(RULE_RESULTS_SCHEMA)


def violation_counts(rules: Sequence[Rule]) -> dict[str, Column]:
    """Return aggregate expressions that count `records` and each rule's violations. Requires a `today` column."""
    counts = {
        f"_rule_{index}": F.count_if(rule.violated())
        for index, rule in enumerate(rules)
    }
    return {"records": F.count("*")} | counts


def with_rule_results(
    deliveries: DataFrame, counts: DataFrame, rules: Sequence[Rule]
) -> DataFrame:
    """Join `counts` to every delivery, including empty ones, and pack the `violation_counts` into `rule_results`."""
    joined = (
        deliveries.select("delivery_id", "run_date")
        .join(counts, "delivery_id", "left")
        .fillna(0)
    )
    return joined.withColumn(
        "rule_results",
        build_rule_results(rules, lambda index, _: F.col(f"_rule_{index}")),
    )


def check_deliveries(
    deliveries: DataFrame, orders: DataFrame, rules: Sequence[Rule], today: date
) -> DataFrame:
    """Return one row per delivery, including empty ones, with the `rule_results` for its orders."""
    agg_exprs = [expr.alias(name) for name, expr in violation_counts(rules).items()]
    counts = (
        orders.withColumn("today", F.lit(today)).groupBy("delivery_id").agg(*agg_exprs)
    )
    return with_rule_results(deliveries, counts, rules)


def quality_report(checked_deliveries: DataFrame) -> DataFrame:
    """Explode `rule_results` into one row per delivery and rule, with status 'OK', 'FAIL' or 'ERROR'."""
    status = (
        F.when(F.col("errors") == 0, "OK")
        .when(F.col("errors") > 0, "FAIL")
        .otherwise("ERROR")
    )
    results = checked_deliveries.select(
        "delivery_id", "run_date", F.inline("rule_results")
    )
    return results.select(
        "delivery_id", "rule_name", "run_date", status.alias("status"), "errors"
    )


def find_violations(orders: DataFrame, rules: Sequence[Rule], today: date) -> DataFrame:
    """Return one row per order and violated rule, identified by `rule_name`. Supports streaming DataFrames."""
    violated_rules = F.array(
        *[F.when(rule.violated(), rule.name) for rule in rules]
    ).cast("array<string>")
    return (
        orders.withColumn("today", F.lit(today))
        .filter(violates_any(rules))
        .withColumn("rule_name", F.explode(violated_rules))
        .filter(F.col("rule_name").isNotNull())
        .drop("today")
    )


def violates_any(rules: Sequence[Rule]) -> Column:
    """Return a predicate that is true when an order violates at least one rule."""
    return reduce(or_, [rule.violated() for rule in rules], F.lit(False))
