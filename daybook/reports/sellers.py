"""Seller reports: rolling revenue and revenue concentration."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions.numbers import cast_total, safe_divide, sum_amounts
from daybook.functions.times import month_start
from daybook.operators.ranking import running_totals


def rolling_revenue(orders: DataFrame) -> DataFrame:
    """Compute each seller's daily, trailing 7-day, trailing 28-day and cumulative revenue on days with sales.

    Each window partition has one row per day, regardless of the seller's order volume.
    """
    seller_window = Window.partitionBy("seller_id").orderBy("day")

    def sum_revenue_since(start_offset: int) -> Column:
        return cast_total(
            F.sum("revenue").over(seller_window.rangeBetween(start_offset, 0))
        )

    daily_revenue = orders.groupBy("seller_id", "dt").agg(
        sum_amounts().alias("revenue")
    )
    return daily_revenue.withColumn("day", F.unix_date("dt")).select(
        "seller_id",
        "dt",
        "revenue",
        sum_revenue_since(-6).alias("revenue_7d"),
        sum_revenue_since(-27).alias("revenue_28d"),
        sum_revenue_since(Window.unboundedPreceding).alias("revenue_to_date"),
        (F.col("day") - F.lag("day").over(seller_window)).alias("days_since_sale"),
    )


def concentration(orders: DataFrame) -> DataFrame:
    """Rank sellers by revenue within each month, with their individual and cumulative revenue shares."""
    monthly_revenue = orders.groupBy(month_start(), "seller_id").agg(
        sum_amounts().alias("revenue")
    )
    ranked = running_totals(
        monthly_revenue,
        ["month_start"],
        [F.desc("revenue"), "seller_id"],
        {"place": F.lit(1), "earned": F.col("revenue")},
    )
    return ranked.select(
        "month_start",
        "seller_id",
        "revenue",
        "place",
        safe_divide("revenue", "earned_overall").alias("revenue_share"),
        safe_divide("earned", "earned_overall").alias("cumulative_share"),
    )
