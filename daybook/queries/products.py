"""Reports and models for the product catalogue."""

from pyspark.sql import DataFrame, SparkSession

from daybook.models import categories, recommendations
from daybook.operators.dimensions import PRODUCTS
from daybook.reports import products
from daybook.sources.dataset import Dataset


def product_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 history of each product's name, category and price, with validity dates."""
    return PRODUCTS.versions(Dataset(spark, data_dir)["product_feed"])


def top_products_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by revenue per month and category."""
    dataset = Dataset(spark, data_dir)
    return products.top_products(
        dataset["order_history"], PRODUCTS.current(dataset["product_feed"])
    )


def category_relabel_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the revenue that a replay would move between categories."""
    dataset = Dataset(spark, data_dir)
    return products.relabel_impact(dataset["order_history"], dataset["product_feed"])


def price_realisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each seller's revenue with catalogue prices as of the order date."""
    dataset = Dataset(spark, data_dir)
    return products.price_realisation(dataset["order_history"], dataset["product_feed"])


def product_stock_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days of stock cover for each active product at its recent sales rate."""
    dataset = Dataset(spark, data_dir)
    return products.stock_cover(dataset["order_history"], dataset["product_feed"])


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs with at least three buyers in common, along with their lift."""
    return products.bought_together(Dataset(spark, data_dir)["order_history"])


def product_influence_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by their centrality in the graph of successive purchases."""
    return products.influence_rank(Dataset(spark, data_dir)["order_history"])


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten new products per customer, holding out the latest two weeks from training."""
    return recommendations.backtest(Dataset(spark, data_dir)["order_history"])


def product_category_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted and current category of each product."""
    return categories.impute_categories(
        PRODUCTS.current(Dataset(spark, data_dir)["product_feed"])
    )
