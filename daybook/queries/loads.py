"""Queries that run the warehouse jobs against an empty warehouse and return the results."""

import uuid
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.functions.times import date_range, utc_now
from daybook.operators.dimensions import (
    CUSTOMERS,
    SNAPSHOT_DIMENSIONS,
    PRODUCTS,
    SELLERS,
    Dimension,
)
from daybook.operators.gate import validate_deliveries
from daybook.operators.orders import ORDER_COLUMNS, get_delivery_orders
from daybook.operators.ownership import history_claims
from daybook.plans import aggregates, dimensions, drill, ingest, refresh, setup
from daybook.queries import REPORTING_PERIOD, TODAY, create_temp_warehouse
from daybook.scratch import materialize
from daybook.session import run_concurrently
from daybook.sources.dataset import Dataset
from daybook.sources.frames import collect_distinct_dates, union_by_name


def create_warehouse_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the tables, load the order history, rerun table creation, and return the catalog's table sizes."""
    warehouse = create_temp_warehouse(spark, catalog_prefix=_generate_catalog_prefix())
    setup.create_tables(warehouse)
    setup.load_history(warehouse, Dataset(spark, data_dir)["order_history"])
    setup.create_tables(warehouse)
    return setup.get_table_sizes(warehouse)


def load_staging_orders(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Load every delivery that satisfies the staging constraints and return the staging table."""
    dataset = Dataset(spark, data_dir)
    warehouse = create_temp_warehouse(spark)
    now = utc_now()
    orders = get_delivery_orders(dataset["order_deliveries"], dataset["order_feed"])
    stats = ingest.DeliveryStats.of(
        orders, history_claims(dataset["order_history"]), today
    )
    verdicts = materialize(
        validate_deliveries(
            dataset["order_deliveries"], stats.tallies, stats.uses, today
        ),
        "verdicts",
    )
    ingest.load_staging(warehouse, verdicts, orders, stats, now)
    ingest.log_deliveries(warehouse, verdicts, now)
    return warehouse.staging.read().select(*ORDER_COLUMNS, "delivery_id")


def orders_ingest_daily(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Load the order history, ingest all deliveries through the quality gate, and return the fact table."""
    dataset = Dataset(spark, data_dir)
    warehouse = create_temp_warehouse(spark)
    setup.load_history(warehouse, dataset["order_history"])
    ingest.ingest_orders(
        warehouse, dataset["order_deliveries"], dataset["order_feed"], today=today
    )
    return warehouse.fact.read().select(ORDER_COLUMNS)


def dimensions_build_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all four dimensions from every snapshot and run date, and return their members."""
    dataset = Dataset(spark, data_dir)
    warehouse = create_temp_warehouse(spark)
    dimensions.build_dimensions(
        warehouse,
        dataset,
        dataset["order_deliveries"].select(F.col("run_date").alias("dt")),
    )

    def read_members(name: str, key: str) -> DataFrame:
        member_id = F.col(key).cast("string").alias("member_id")
        return (
            warehouse.dimension(name)
            .read()
            .select(F.lit(name).alias("dimension"), member_id, "*")
            .drop(key)
        )

    return union_by_name(
        [read_members(dim.name, dim.key) for dim in SNAPSHOT_DIMENSIONS]
        + [read_members("date", "dt")]
    )


def analytics_aggregate_daily(
    spark: SparkSession, data_dir: str, period: tuple[date, date] = REPORTING_PERIOD
) -> DataFrame:
    """Build and union all four metric tables for every date that has orders or falls within `period`."""
    dataset = Dataset(spark, data_dir)
    warehouse = create_temp_warehouse(spark)
    orders = dataset["order_history"]
    run_dates = {*collect_distinct_dates(orders), *date_range(*period)}
    sellers = SELLERS.current(dataset["seller_feed"])
    products = PRODUCTS.current(dataset["product_feed"])
    aggregates.write_metrics(warehouse, run_dates, orders, sellers, products)

    member_cols = {
        "daily": F.lit(""),
        "seller": F.col("seller_id"),
        "category": F.col("category"),
        "customer": F.lit(""),
    }
    tables = [
        warehouse.metrics(name)
        .read()
        .withColumns({"metrics_table": F.lit(name), "member": member_col})
        for name, member_col in member_cols.items()
    ]
    all_metrics = union_by_name(
        table.withColumnRenamed("gmv", "revenue") for table in tables
    )
    measures = [
        "orders_count",
        "total_quantity",
        "revenue",
        "avg_order_value",
        "active_customers",
    ]
    return all_metrics.select("metrics_table", "dt", "member", "seller_name", *measures)


def refresh_warehouse(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Backfill the full pipeline and summarize the warehouse tables for each refreshed date."""
    dataset = Dataset(spark, data_dir)
    warehouse = create_temp_warehouse(spark)
    setup.load_history(warehouse, dataset["order_history"])
    refresh.refresh_warehouse(
        warehouse,
        dataset["order_deliveries"],
        dataset["order_feed"],
        dataset,
        today=today,
    )
    return refresh.build_refresh_summary(warehouse)


def atomic_table_publish(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Report a SQL client's view of the fact and dimension tables before a refresh, at an interruption, and after."""
    dataset = Dataset(spark, data_dir)
    warehouse = create_temp_warehouse(spark, catalog_prefix=_generate_catalog_prefix())
    setup.create_tables(warehouse)

    def load_first_snapshot(dimension: Dimension) -> None:
        records = dataset[dimension.feed]
        earliest_date = records.select(F.min("snapshot_date")).first()[0]
        dimensions.upsert_dimension(
            warehouse,
            dimension,
            records.filter(F.col("snapshot_date") == earliest_date),
        )

    initial_loads = [
        partial(load_first_snapshot, dimension) for dimension in SNAPSHOT_DIMENSIONS
    ]
    run_concurrently(
        spark,
        partial(setup.load_history, warehouse, dataset["order_history"]),
        *initial_loads,
    )
    return drill.simulate_interrupted_refresh(
        warehouse, dataset["order_deliveries"], dataset["order_feed"], dataset, today
    )


def _generate_catalog_prefix() -> str:
    return f"trial_{uuid.uuid4().hex[:12]}_"


def _merge_latest_snapshot(
    spark: SparkSession, data_dir: str, dimension: Dimension
) -> DataFrame:
    records = Dataset(spark, data_dir)[dimension.feed]
    warehouse = create_temp_warehouse(spark)
    latest_date = records.select(F.max("snapshot_date")).first()[0]
    dimensions.upsert_dimension(
        warehouse, dimension, records.filter(F.col("snapshot_date") < latest_date)
    )
    return dimensions.upsert_dimension(
        warehouse, dimension, records.filter(F.col("snapshot_date") == latest_date)
    ).members


def upsert_dim_seller(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest snapshot over the earlier ones and return each seller with its merge action."""
    return _merge_latest_snapshot(spark, data_dir, SELLERS)


def upsert_dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest snapshot over the earlier ones and return each customer with its merge action."""
    return _merge_latest_snapshot(spark, data_dir, CUSTOMERS)


def upsert_dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest snapshot over the earlier ones and return each product with its merge action."""
    return _merge_latest_snapshot(spark, data_dir, PRODUCTS)


def insert_dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension from the order history, then insert the delivery run dates."""
    dataset = Dataset(spark, data_dir)
    warehouse = create_temp_warehouse(spark)
    dimensions.add_dates(warehouse, dataset["order_history"])
    return dimensions.add_dates(
        warehouse, dataset["order_deliveries"].select(F.col("run_date").alias("dt"))
    )
