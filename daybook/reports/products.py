"""Product reports: top products, pricing, market basket analysis and stock cover."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions.numbers import safe_divide, sum_amounts
from daybook.functions.times import month_start
from daybook.operators.baskets import Baskets
from daybook.operators.dimensions import PRODUCTS
from daybook.operators.graph import page_rank
from daybook.operators.hot_keys import skew_aware_join
from daybook.operators.metrics import roll_up_sales, aggregate_sales
from daybook.operators.ranking import assign_range_slices, top_per_group
from daybook.operators.sequences import with_previous
from daybook.scratch import materialize

SALES_PERIOD_DAYS = 28


def top_products(orders: DataFrame, products: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top products by revenue per month and current category, breaking ties by lowest id."""
    monthly_sales = (
        orders.groupBy(month_start(), "product_id")
        .agg(F.sum("quantity").alias("units"), sum_amounts().alias("revenue"))
        .join(products.dropna(subset="category"), "product_id")
    )
    ranked = top_per_group(
        monthly_sales,
        ["month_start", "category"],
        [F.desc("revenue"), "product_id"],
        limit,
    )
    product_name = F.col("name").alias("product_name")
    return ranked.select(
        "month_start",
        "category",
        "place",
        "product_id",
        product_name,
        "units",
        "revenue",
    )


def _valid_on_order_date() -> Column:
    return (F.col("valid_from") <= F.col("dt")) & (
        F.isnull("valid_to") | (F.col("dt") < F.col("valid_to"))
    )


def relabel_impact(orders: DataFrame, product_records: DataFrame) -> DataFrame:
    """Aggregate monthly revenue by category at order time and by current category, which a replay would assign.

    Products are versioned on category changes only, so each day's sales join to very few versions.
    """
    current_category = F.max_by("category", "version").over(
        Window.partitionBy("product_id")
    )
    versions = PRODUCTS.versions(product_records, ["category"]).withColumn(
        "category_now", current_category
    )
    was_listed = _valid_on_order_date()
    before_listing = (F.col("version") == 1) & (F.col("dt") < F.col("valid_from"))
    return roll_up_sales(
        aggregate_sales(orders, "product_id", "dt")
        .join(versions, "product_id")
        .filter(was_listed | before_listing),
        month_start(),
        was_listed.alias("listed_then"),
        F.when(was_listed, F.col("category")).alias("category_then"),
        "category_now",
    )


def price_realisation(orders: DataFrame, product_records: DataFrame) -> DataFrame:
    """Compare each seller's revenue with its list value, for orders that had a list price on the order date."""
    prices = PRODUCTS.versions(product_records, ["base_price"]).filter(
        F.col("base_price") > 0
    )
    priced_orders = skew_aware_join(
        orders, prices, "product_id", spread_by=["order_id"]
    ).filter(_valid_on_order_date())
    list_value = F.col("quantity") * F.col("base_price")
    seller_totals = priced_orders.groupBy("seller_id").agg(
        F.count("*").alias("orders_count"),
        sum_amounts().alias("revenue"),
        F.sum(list_value).cast("decimal(30,2)").alias("list_value"),
        F.count_if(F.col("total_amount") < list_value).alias("discounted_orders"),
    )
    return seller_totals.withColumn("realisation", safe_divide("revenue", "list_value"))


def stock_cover(orders: DataFrame, product_records: DataFrame) -> DataFrame:
    """Compute days of stock cover for each active product, as of the day after the latest order."""
    report_date = orders.select(F.date_add(F.max("dt"), 1)).scalar()
    period_start = orders.select(
        F.date_add(F.max("dt"), 1 - SALES_PERIOD_DAYS)
    ).scalar()
    products = PRODUCTS.current(
        product_records.filter(F.col("snapshot_date") <= report_date), "stock", "active"
    )
    units_sold = (
        orders.filter(F.col("dt") >= period_start)
        .groupBy("product_id")
        .agg(F.sum("quantity").alias("units"))
    )
    on_hand = F.when(F.col("stock") < 0, 0).otherwise(F.col("stock")).cast("bigint")
    return (
        products.filter("active")
        .join(units_sold, "product_id", "left")
        .select(
            "product_id",
            "category",
            "stock",
            F.zeroifnull("units").alias("units_28d"),
            F.when(
                F.col("units") > 0, safe_divide(on_hand * SALES_PERIOD_DAYS, "units")
            ).alias("cover_days"),
        )
    )


def bought_together(orders: DataFrame, min_buyers: int = 3) -> DataFrame:
    """Find product pairs with at least `min_buyers` buyers in common and compute their lift."""
    baskets = Baskets.of(orders)
    is_sorted = F.col("product_a") < F.col("product_b")
    lift_denominator = F.col("buyers_a").cast("double") * F.col("buyers_b")
    return baskets.describe(baskets.frequent_pairs(min_buyers)).select(
        F.least("product_a", "product_b").alias("product_a"),
        F.greatest("product_a", "product_b").alias("product_b"),
        "buyers_both",
        F.when(is_sorted, F.col("buyers_a"))
        .otherwise(F.col("buyers_b"))
        .alias("buyers_a"),
        F.when(is_sorted, F.col("buyers_b"))
        .otherwise(F.col("buyers_a"))
        .alias("buyers_b"),
        (F.col("buyers_both") * float(baskets.count) / lift_denominator).alias("lift"),
    )


def purchase_transitions(orders: DataFrame) -> DataFrame:
    """Count, as `weight`, how often a customer ordered product `source` and next a different product `target`."""
    sort_columns = ["dt", "order_id"]
    sliced_orders = assign_range_slices(
        orders.select("customer_id", *sort_columns, "product_id"),
        ["customer_id", *sort_columns],
    )
    return (
        with_previous(sliced_orders, ["customer_id"], sort_columns, "product_id")
        .filter(F.col("previous") != F.col("product_id"))
        .groupBy(F.col("previous").alias("source"), F.col("product_id").alias("target"))
        .agg(F.count("*").alias("weight"))
    )


def influence_rank(orders: DataFrame, iterations: int = 20) -> DataFrame:
    """Rank all sold products by PageRank over the purchase transition graph."""
    edges = materialize(purchase_transitions(orders), "transitions")
    ranked = page_rank(
        orders.select(F.col("product_id").alias("node")), edges, iterations
    )
    return ranked.withColumnRenamed("node", "product_id")
