"""Audits of discrepancies caused by replays, misdated records and orphan dimension keys."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions.numbers import sum_amounts, sum_totals
from daybook.operators.constraints import find_orphan_keys
from daybook.operators.dimensions import Dimension
from daybook.operators.metrics import aggregate_sales
from daybook.operators.orders import ORDER_COLUMNS, get_delivery_orders, project_orders
from daybook.scratch import materialize


def replay_changes(
    deliveries: DataFrame, records: DataFrame, history: DataFrame
) -> DataFrame:
    """Return the orders that each replay added, removed or changed, with the revenue delta.

    Each delivery is compared with the previous delivery for the same date, falling back to that
    date's `history`. Orders are compared as sets of distinct rows, so duplicates are ignored.
    """
    history_dates = history.select(
        F.col("dt").alias("run_date"), F.lit(True).alias("stored")
    ).distinct()
    replays = materialize(
        deliveries.select("delivery_id", "run_date")
        .withColumn(
            "previous",
            F.lag("delivery_id").over(
                Window.partitionBy("run_date").orderBy("delivery_id")
            ),
        )
        .join(history_dates, "run_date", "left")
        .filter(F.isnotnull("previous") | F.col("stored"))
        .withColumnRenamed("delivery_id", "replay"),
        "replays",
    )
    compared_ids = replays.select(
        "replay",
        "run_date",
        F.explode(F.array("replay", "previous")).alias("delivery_id"),
    )
    delivery_orders = project_orders(records).join(compared_ids, "delivery_id")
    history_orders = history.join(
        replays.filter(F.isnull("previous")), F.col("dt") == F.col("run_date")
    )
    columns = ["replay", "run_date", *ORDER_COLUMNS]
    order_versions = delivery_orders.select(
        *columns, (F.col("delivery_id") == F.col("replay")).alias("is_new")
    ).union(history_orders.select(*columns, F.lit(False)))

    delta_sign = F.col("in_new").cast("int") - F.col("in_old").cast("int")
    change_type = (
        F.when(~F.bool_or("in_old"), "added")
        .when(~F.bool_or("in_new"), "removed")
        .otherwise("changed")
    )
    return (
        order_versions.dropna(subset="order_id")
        .groupBy(*columns)
        .agg(
            F.bool_or("is_new").alias("in_new"),
            F.bool_or(~F.col("is_new")).alias("in_old"),
        )
        .groupBy(F.col("replay").alias("delivery_id"), "order_id", "run_date")
        .agg(
            change_type.alias("change_type"),
            F.zeroifnull(F.sum(delta_sign * F.col("total_amount")))
            .cast("decimal(26,2)")
            .alias("amount_delta"),
            F.bool_or(delta_sign != 0).alias("differs"),
        )
        .filter("differs")
        .drop("differs")
    )


def off_date_orders(
    deliveries: DataFrame, records: DataFrame, history: DataFrame
) -> DataFrame:
    """Summarize records whose order date differs from their delivery's run date.

    These records are staged but never promoted. `unrecovered` counts those whose order appears
    neither in `history` nor in a delivery for its own date.
    """
    orders = get_delivery_orders(deliveries, records)
    misdated = materialize(
        orders.filter(F.col("dt") != F.col("run_date"))
        .groupBy("order_id", "delivery_id", "dt", "run_date")
        .agg(F.count("*").alias("records"), F.sum("total").alias("total")),
        "misdated",
    )
    known_ids = history.select("order_id").union(
        orders.filter("on_date").select("order_id")
    )
    recovered_ids = (
        known_ids.join(misdated, "order_id", "left_semi")
        .distinct()
        .withColumn("recovered", F.lit(True))
    )
    days_late = F.datediff("run_date", "dt").alias("days_late")
    return (
        misdated.join(recovered_ids, "order_id", "left")
        .groupBy("delivery_id", F.col("dt").alias("order_date"), "run_date", days_late)
        .agg(
            F.sum("records").alias("records"),
            F.zeroifnull(F.sum("total")).cast("decimal(26,4)").alias("total_sum"),
            F.sum(F.when(F.col("recovered"), 0).otherwise(F.col("records"))).alias(
                "unrecovered"
            ),
        )
    )


def unknown_members(
    orders: DataFrame, dimension: Dimension, members: DataFrame
) -> DataFrame:
    """Return the keys in `orders` that are missing from a dimension's `members`, with the affected revenue."""
    measures = {
        "orders_count": F.count("*"),
        "revenue": sum_amounts(),
        "first_dt": F.min("dt"),
        "last_dt": F.max("dt"),
    }
    orphans = find_orphan_keys(
        orders,
        members,
        dimension.key,
        *[measure.alias(name) for name, measure in measures.items()]
    )
    return orphans.select(
        F.lit(dimension.name).alias("dimension"),
        F.col(dimension.key).alias("missing_id"),
        *measures
    )


def revenue_reconciliation(
    orders: DataFrame, sellers: DataFrame, products: DataFrame
) -> DataFrame:
    """Split daily revenue into the amounts included in and excluded from the seller and category metrics."""

    def group_sales_by_day(join_key: str, members: DataFrame):
        return (
            aggregate_sales(orders, "dt", join_key)
            .join(members.withColumn("known", F.lit(True)), join_key, "left")
            .groupBy("dt")
        )

    def sum_revenue_if(condition: Column) -> Column:
        return sum_totals(F.when(condition, F.col("revenue")))

    seller_totals = group_sales_by_day("seller_id", sellers).agg(
        sum_totals("revenue").alias("gmv"),
        sum_revenue_if(F.col("known")).alias("seller_revenue"),
        sum_revenue_if(F.isnull("known")).alias("orphan_seller_revenue"),
    )
    product_totals = group_sales_by_day("product_id", products).agg(
        sum_revenue_if(F.isnotnull("category")).alias("category_revenue"),
        sum_revenue_if(F.col("known") & F.isnull("category")).alias(
            "uncategorised_revenue"
        ),
        sum_revenue_if(F.isnull("known")).alias("orphan_product_revenue"),
    )
    return seller_totals.join(product_totals, "dt")
