"""Revenue reports by time, geography and status. All orders are included, regardless of status."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions.numbers import cast_total, safe_divide, sum_amounts, sum_totals
from daybook.functions.times import calendar_parts, month_start
from daybook.operators.hot_keys import skew_aware_join
from daybook.operators.metrics import roll_up_sales, aggregate_sales
from daybook.operators.sequences import build_date_spine


def revenue_trend(orders: DataFrame) -> DataFrame:
    """Compute revenue per calendar day, with prior-day, prior-week and month-to-date values."""
    daily_gmv = orders.groupBy("dt").agg(sum_amounts().alias("gmv"))
    filled_gmv = (
        build_date_spine(orders)
        .join(daily_gmv, "dt", "left")
        .withColumn("gmv", cast_total("gmv"))
    )
    # These windows stay small: the input has one row per calendar day.
    date_window = Window.orderBy("dt")
    prior_week_gmv = F.lag("gmv", 7).over(date_window)
    return filled_gmv.select(
        "dt",
        "gmv",
        F.lag("gmv").over(date_window).alias("gmv_day_before"),
        prior_week_gmv.alias("gmv_week_before"),
        safe_divide(F.col("gmv") - prior_week_gmv, prior_week_gmv).alias("week_change"),
        cast_total(
            F.sum("gmv").over(date_window.partitionBy(F.trunc("dt", "month")))
        ).alias("gmv_month_to_date"),
    )


def calendar_rollup(orders: DataFrame) -> DataFrame:
    """Roll up totals and exact distinct buyers by weekday within month, by month, by year and overall.

    Orders are pre-aggregated to one row per buyer at the finest grain, so only those rows are
    expanded across the four rollup levels.
    """
    buyer_totals = orders.groupBy(*calendar_parts(), "customer_id").agg(
        F.count("*").alias("orders_count"),
        F.sum("quantity").alias("total_quantity"),
        sum_amounts().alias("gmv"),
    )
    grain = F.get(
        F.lit(["weekday", "month", "year", "total"]), F.bit_count(F.grouping_id())
    )
    rollup = buyer_totals.rollup("year", "month", "day_of_week").agg(
        grain.alias("grain"),
        F.sum("orders_count").alias("orders_count"),
        F.sum("total_quantity").alias("total_quantity"),
        sum_totals("gmv").alias("gmv"),
        F.count_distinct("customer_id").alias("active_customers"),
    )
    return rollup.select("grain", *[name for name in rollup.columns if name != "grain"])


def revenue_by_geography(
    orders: DataFrame, sellers: DataFrame, customers: DataFrame
) -> DataFrame:
    """Aggregate monthly sales by seller country and customer city. Unknown locations are grouped under null."""
    orders_with_country = skew_aware_join(
        orders,
        sellers.select("seller_id", "country"),
        "seller_id",
        "left",
        spread_by=["order_id"],
    )
    return (
        aggregate_sales(orders_with_country, month_start(), "country", "customer_id")
        .join(customers.select("customer_id", "city"), "customer_id", "left")
        .groupBy("month_start", "country", "city")
        .agg(
            F.sum("orders_count").alias("orders_count"),
            sum_totals("revenue").alias("revenue"),
            F.count("*").alias("buyers"),
        )
    )


def status_mix(orders: DataFrame) -> DataFrame:
    """Compute daily revenue by normalized (trimmed, lowercase) status, with its share of the daily total."""
    sales_by_raw_status = aggregate_sales(orders, "dt", "status")
    sales_by_status = roll_up_sales(
        sales_by_raw_status, "dt", F.lower(F.trim("status")).alias("status")
    )
    daily_totals = sales_by_raw_status.groupBy("dt").agg(
        F.sum("revenue").alias("day_revenue")
    )
    return (
        sales_by_status.join(daily_totals, "dt")
        .withColumn("revenue_share", safe_divide("revenue", "day_revenue"))
        .drop("day_revenue")
    )
