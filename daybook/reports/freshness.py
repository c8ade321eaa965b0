"""Fact table completeness and freshness checks that row-level quality rules cannot cover."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions.numbers import cast_total, safe_divide
from daybook.functions.times import seconds_between
from daybook.operators.gate import PASS
from daybook.operators.metrics import aggregate_sales
from daybook.operators.sequences import build_date_spine


def load_timeliness(
    orders: DataFrame, sla: timedelta = timedelta(hours=6)
) -> DataFrame:
    """Return the order count, late order count and maximum load delay for each calendar day.

    An order is late if it was loaded more than `sla` after the end of its order date.
    `state` is 'missing' for a day without orders, 'late' if any order was late, and 'on_time' otherwise.
    """
    delay_seconds = seconds_between(
        F.date_add("dt", 1).cast("timestamp_ntz"), F.col("loaded_at")
    )
    load_stats = orders.groupBy("dt").agg(
        F.count("*").alias("orders_count"),
        F.count_if(delay_seconds > sla.total_seconds()).alias("late_orders"),
        F.count_if(F.isnull("loaded_at")).alias("unstamped_orders"),
        (F.max(delay_seconds) / 3600).alias("hours_to_complete"),
    )
    state = (
        F.when(F.col("orders_count") == 0, "missing")
        .when(F.col("late_orders") > 0, "late")
        .otherwise("on_time")
    )
    daily_stats = build_date_spine(orders).join(load_stats, "dt", "left")
    return daily_stats.fillna(
        0, ["orders_count", "late_orders", "unstamped_orders"]
    ).withColumn("state", state)


def volume_drift(
    deliveries: DataFrame,
    orders: DataFrame,
    history: DataFrame,
    lookback_weeks: int = 4,
    tolerance: float = 0.5,
) -> DataFrame:
    """Compare each delivery's on-date record count with the same-weekday median over the prior `lookback_weeks`.

    An empty or partial payload passes every quality rule but still overwrites its date. A delivery is
    flagged `suspicious` if its relative drift exceeds `tolerance` in either direction. The baseline uses
    the record count of the latest version of each date.
    """
    record_counts = (
        orders.filter("on_date")
        .groupBy("delivery_id")
        .agg(F.count("*").alias("records"))
    )
    delivery_counts = (
        deliveries.select("delivery_id", "run_date")
        .join(record_counts, "delivery_id", "left")
        .fillna(0)
    )
    history_counts = history.groupBy(F.col("dt").alias("run_date")).agg(
        F.count("*").alias("records")
    )
    target_dates = F.explode(
        F.array(
            [F.date_add("run_date", 7 * week) for week in range(1, lookback_weeks + 1)]
        )
    )
    baseline = (
        delivery_counts.unionByName(history_counts, allowMissingColumns=True)
        .groupBy("run_date")
        .agg(F.max_by("records", F.struct("delivery_id")).alias("records"))
        .withColumn("run_date", target_dates)
        .groupBy("run_date")
        .agg(F.median("records").alias("usual_records"))
    )
    drift = safe_divide("records", "usual_records") - 1
    with_baseline = delivery_counts.join(baseline, "run_date", "left").select(
        *delivery_counts.columns, "usual_records"
    )
    return with_baseline.withColumns(
        {"drift": drift, "suspicious": (F.abs(drift) > tolerance).eqNullSafe(True)}
    )


def find_blocked_dates(
    verdicts: DataFrame, orders: DataFrame, history: DataFrame
) -> DataFrame:
    """Find dates that need a corrected replay because their latest delivery failed the quality gate.

    `held_orders` and `held_amount` cover that delivery's on-date records. `shown_orders` and `shown_amount`
    reflect the current fact table, which holds an earlier passing delivery or the order history.
    """
    blocked_dates = (
        verdicts.groupBy("run_date")
        .agg(
            F.max("delivery_id").alias("delivery_id"),
            F.max_by("verdict", "delivery_id").alias("verdict"),
            F.max(F.when(F.col("verdict") == PASS, F.col("delivery_id"))).alias(
                "shown_delivery_id"
            ),
        )
        .filter(F.col("verdict") != PASS)
    )
    delivery_totals = (
        orders.filter("on_date")
        .groupBy("delivery_id")
        .agg(F.count("*"), F.sum("total_amount"))
    )
    history_totals = aggregate_sales(history, "dt")
    return (
        blocked_dates.join(
            delivery_totals.toDF("delivery_id", "held_orders", "held_amount"),
            "delivery_id",
            "left",
        )
        .join(
            delivery_totals.toDF("shown_delivery_id", "shown_orders", "shown_amount"),
            "shown_delivery_id",
            "left",
        )
        .join(
            history_totals,
            (F.col("dt") == F.col("run_date")) & F.isnull("shown_delivery_id"),
            "left",
        )
        .select(
            "run_date",
            "delivery_id",
            "verdict",
            F.zeroifnull("held_orders").alias("held_orders"),
            cast_total("held_amount").alias("held_amount"),
            "shown_delivery_id",
            F.zeroifnull(F.coalesce("shown_orders", "orders_count")).alias(
                "shown_orders"
            ),
            cast_total(F.coalesce("shown_amount", "revenue")).alias("shown_amount"),
        )
    )
