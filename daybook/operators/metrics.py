"""Transformations for the four daily metric tables and related views of the fact table.

Metrics include orders of every status and use the amounts recorded on the orders. Joins use the
current dimension rows, so a replay labels old orders with current names. Orders are aggregated by
key before each dimension join, which reduces a skewed seller or product to one row per day.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.functions.numbers import safe_divide, sum_amounts, sum_totals
from daybook.operators.hot_keys import skew_aware_join
from daybook.operators.ranking import top_per_group


def aggregate_sales(orders: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Compute `orders_count` and `revenue` per group. Supports streaming DataFrames."""
    return orders.groupBy(*group_cols).agg(
        F.count("*").alias("orders_count"), sum_amounts().alias("revenue")
    )


def roll_up_sales(sales: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Roll up the output of `aggregate_sales` to a coarser grain."""
    return sales.groupBy(*group_cols).agg(
        F.sum("orders_count").alias("orders_count"),
        sum_totals("revenue").alias("revenue"),
    )


def daily_metrics(orders: DataFrame) -> DataFrame:
    """Compute order count, quantity, gross merchandise value and unrounded average order value per day with orders."""
    totals = orders.groupBy("dt").agg(
        F.count("*").alias("orders_count"),
        F.sum("quantity").alias("total_quantity"),
        sum_amounts().alias("gmv"),
    )
    return totals.withColumn("avg_order_value", safe_divide("gmv", "orders_count"))


def with_seller_names(sales: DataFrame, sellers: DataFrame) -> DataFrame:
    """Add the current seller name to daily sales per seller, dropping unknown sellers."""
    joined = sales.join(sellers, "seller_id")
    return joined.select(
        "dt", "seller_id", F.col("name").alias("seller_name"), "orders_count", "revenue"
    )


def seller_metrics(orders: DataFrame, sellers: DataFrame) -> DataFrame:
    """Compute order count and revenue per day and known seller."""
    return with_seller_names(aggregate_sales(orders, "dt", "seller_id"), sellers)


def category_metrics(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Compute order count and revenue per day and category for known products. Null categories form their own group."""
    sales = aggregate_sales(orders, "dt", "product_id").join(products, "product_id")
    return roll_up_sales(sales, "dt", "category")


def customer_metrics(orders: DataFrame, run_dates: DataFrame) -> DataFrame:
    """Compute the exact distinct customer count per day, with 0 for any `dt` in `run_dates` without orders."""
    buyers = orders.select("dt", "customer_id").unionByName(
        run_dates.select("dt"), allowMissingColumns=True
    )
    return buyers.groupBy("dt").agg(
        F.count_distinct("customer_id").alias("active_customers")
    )


def top_sellers(seller_metrics_df: DataFrame, limit: int = 5) -> DataFrame:
    """Return each day's top `seller_metrics` rows by revenue, breaking ties by ascending `seller_id`."""
    ranked = top_per_group(
        seller_metrics_df, ["dt"], [F.desc("revenue"), "seller_id"], limit
    )
    return ranked.select(
        "dt", "place", "seller_id", "seller_name", "orders_count", "revenue"
    )


def sales_cards(
    daily_metrics_df: DataFrame, seller_metrics_df: DataFrame, limit: int = 5
) -> DataFrame:
    """Build the sales dashboard rows: each day's total revenue at `place` 0, plus its top sellers."""
    revenue = daily_metrics_df.select(
        "dt", F.lit(0).alias("place"), "orders_count", F.col("gmv").alias("revenue")
    )
    return top_sellers(seller_metrics_df, limit).unionByName(
        revenue, allowMissingColumns=True
    )


def enrich_orders(
    orders: DataFrame, sellers: DataFrame, products: DataFrame
) -> DataFrame:
    """Add seller and product attributes to each order, dropping orders with an unknown seller or product."""
    sellers = sellers.select("seller_id", F.col("name").alias("seller_name"), "country")
    products = products.select(
        "product_id", F.col("name").alias("product_name"), "category", "base_price"
    )
    enriched = skew_aware_join(orders, sellers, "seller_id", spread_by=["order_id"])
    enriched = skew_aware_join(
        enriched, products, "product_id", spread_by=["order_id"], keys_like=orders
    )
    order_cols = [
        "order_id",
        "dt",
        "seller_id",
        "customer_id",
        "product_id",
        "quantity",
        "total_amount",
        "status",
    ]
    return enriched.select(
        *order_cols, "seller_name", "country", "product_name", "category", "base_price"
    )
