"""Data quality gate that validates deliveries before they are loaded into the fact table.

Each delivery gets a single verdict: 'rejected' if it violates a staging table constraint, 'fail'
if it is staged but violates a quality rule, and 'pass' otherwise. Although each verdict depends on
earlier deliveries, a backfill of any length is validated in one job.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.operators.orders import ORDER_COLUMNS, get_latest_deliveries
from daybook.operators.quality import (
    ORDER_RULES,
    Rule,
    build_rule_results,
    violates_any,
    violation_counts,
    with_rule_results,
)

REJECTED, FAIL, PASS = "rejected", "fail", "pass"

_RECORD_PROBLEMS = ("missing", "too_long", "overflow")
_KEY_PROBLEMS = ("repeated_id", "id_of_other_day")


def profile_orders(
    orders: DataFrame,
    rules: Sequence[Rule],
    today: date,
    *extra_group_cols: Column | str
) -> DataFrame:
    """Profile `get_delivery_orders` output in one pass, covering everything a load needs except individual ids.

    Each delivery's regular orders are aggregated into one row of counts, with `lowest_id` and `highest_id`. The
    few that are misdated or violate a whole-table rule are counted individually and retained in `unusual`.
    Results are also grouped by `extra_group_cols`.
    """
    is_flagged = ~F.col("on_date") | violates_any(
        [rule for rule in rules if rule.whole_table]
    )
    counts = [count.alias(name) for name, count in _count_aggregates(rules).items()]
    return (
        orders.withColumn("today", F.lit(today))
        .groupBy(
            "delivery_id",
            *extra_group_cols,
            F.when(is_flagged, F.struct(*ORDER_COLUMNS, "on_date")).alias("unusual")
        )
        .agg(
            *counts,
            F.min("order_id").alias("lowest_id"),
            F.max("order_id").alias("highest_id")
        )
    )


def get_flagged_orders(order_profiles: DataFrame) -> DataFrame:
    """Return the orders that `profile_orders` flagged as `unusual`."""
    return order_profiles.filter(F.isnotnull("unusual")).select(
        "delivery_id", "unusual.*"
    )


def _count_aggregates(rules: Sequence[Rule]) -> dict[str, Column]:
    problem_counts = {
        problem: F.count_if(F.col("problem") == problem) for problem in _RECORD_PROBLEMS
    }
    return (
        violation_counts(rules)
        | problem_counts
        | {"on_date_records": F.count_if("on_date"), "ids": F.count("order_id")}
    )


def validate_deliveries(
    deliveries: DataFrame,
    order_profiles: DataFrame,
    id_usage: DataFrame,
    today: date,
    rules: Sequence[Rule] = ORDER_RULES,
    prior_blocking_rows: DataFrame | None = None,
    sql_results: DataFrame | None = None,
) -> DataFrame:
    """Assign each delivery a `verdict`, with the supporting counts and `reasons`.

    `order_profiles` and `id_usage` are the outputs of `profile_orders` and `id_uses` for the deliveries' orders.
    `prior_blocking_rows` holds the `blocking_rows` of earlier runs, and `sql_results` adds the results of SQL
    rules. Rules do not apply to a rejected delivery, so its `rule_results` and `rules_passed` are null.
    """
    counts = order_profiles.groupBy("delivery_id").agg(
        *[F.sum(name).alias(name) for name in _count_aggregates(rules)]
    )
    key_counts = id_usage.groupBy("delivery_id").agg(
        F.count("*").alias("distinct_ids"),
        F.count_if("foreign_day").alias("id_of_other_day"),
    )
    violated_constraints = [
        F.when(F.col(name) > 0, name) for name in _RECORD_PROBLEMS + _KEY_PROBLEMS
    ]
    checked = (
        with_rule_results(
            deliveries, counts.join(key_counts, "delivery_id", "left"), rules
        )
        .withColumn("repeated_id", F.col("ids") - F.col("distinct_ids"))
        .withColumn(
            "broken_constraints", F.array_compact(F.array(*violated_constraints))
        )
        .withColumn("staged", F.size("broken_constraints") == 0)
    )
    if prior_blocking_rows is not None:
        checked = checked.unionByName(
            _recheck_blocking_rows(prior_blocking_rows, rules, today),
            allowMissingColumns=True,
        )
    checked = checked.withColumn(
        "rule_results", _cumulative_rule_results(rules)
    ).filter(F.col("run_date").isNotNull())
    if sql_results is not None:
        checked = checked.join(sql_results, "delivery_id")
        checked = checked.withColumn(
            "rule_results", F.concat("rule_results", "sql_results")
        )
    return _assign_verdicts(
        checked.withColumn(
            "rule_results", F.when(F.col("staged"), F.col("rule_results"))
        )
    )


def promote_to_fact(
    verdicts: DataFrame, orders: DataFrame, history: DataFrame
) -> DataFrame:
    """Return the fact table after each date's latest passing delivery overwrites that date in `history`."""
    promoted = get_latest_deliveries(verdicts.filter(F.col("verdict") == PASS))
    retained_orders = history.join(
        promoted, F.col("dt") == F.col("run_date"), "left_anti"
    )
    replacement_orders = orders.filter("on_date").join(
        promoted, "delivery_id", "left_semi"
    )
    return retained_orders.select(ORDER_COLUMNS).union(
        replacement_orders.select(ORDER_COLUMNS)
    )


def blocking_rows(
    staged_orders: DataFrame, rules: Sequence[Rule], today: date
) -> DataFrame:
    """Return staged orders that violate a whole-table rule as of `today` and therefore block later deliveries."""
    has_violation = violates_any([rule for rule in rules if rule.whole_table])
    return (
        staged_orders.withColumn("today", F.lit(today))
        .filter(has_violation)
        .drop("today")
    )


def _recheck_blocking_rows(
    prior_blocking_rows: DataFrame, rules: Sequence[Rule], today: date
) -> DataFrame:
    """Re-evaluate blocking rows from earlier runs, since a future-dated row stops blocking once its date arrives."""
    results = build_rule_results(
        rules,
        lambda _, rule: F.count_if(
            rule.violated() if rule.whole_table else F.lit(False)
        ),
    )
    return (
        prior_blocking_rows.withColumn("today", F.lit(today))
        .groupBy("delivery_id")
        .agg(results.alias("rule_results"), F.lit(True).alias("staged"))
    )


def _cumulative_rule_results(rules: Sequence[Rule]) -> Column:
    """Return `rule_results` with whole-table rule errors accumulated over this and earlier staged deliveries."""
    # This unpartitioned window holds one row per delivery, regardless of order volume.
    cumulative_window = Window.orderBy("delivery_id").rowsBetween(
        Window.unboundedPreceding, 0
    )

    def count_errors(rule_index: int, rule: Rule) -> Column:
        delivery_errors = F.col("rule_results")[rule_index]["errors"]
        return (
            F.sum(F.when(F.col("staged"), delivery_errors)).over(cumulative_window)
            if rule.whole_table
            else delivery_errors
        )

    return build_rule_results(rules, count_errors)


def _assign_verdicts(checked: DataFrame) -> DataFrame:
    is_staged = F.col("staged")
    failed_rules = F.filter(
        "rule_results", lambda result: ~result["errors"].eqNullSafe(0)
    )["rule_name"]
    has_passed = is_staged & (F.array_size(failed_rules) == 0)
    return checked.select(
        "delivery_id",
        "run_date",
        F.when(has_passed, PASS)
        .when(is_staged, FAIL)
        .otherwise(REJECTED)
        .alias("verdict"),
        "records",
        F.when(is_staged, F.col("records")).otherwise(0).alias("staged_rows"),
        F.when(has_passed, F.col("on_date_records"))
        .otherwise(0)
        .alias("promoted_rows"),
        (F.array_size("rule_results") - F.array_size(failed_rules)).alias(
            "rules_passed"
        ),
        F.coalesce(failed_rules, "broken_constraints").alias("reasons"),
        "rule_results",
    )
