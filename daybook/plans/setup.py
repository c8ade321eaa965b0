"""Warehouse setup: create the tables and load historical orders."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.operators.ownership import history_claims
from daybook.session import run_concurrently
from daybook.sources import files
from daybook.sources.frames import union_by_name
from daybook.sources.tables import PublishedTable
from daybook.sources.writing import should_repartition
from daybook.warehouse import Warehouse

log = logging.getLogger(__name__)


def create_tables(warehouse: Warehouse) -> None:
    """Create the three layers and their ten tables if they do not exist. Existing rows are never modified.

    If the warehouse has a catalog prefix, its tables are also registered in the session catalog.
    """
    for (layer, _), table in warehouse.published_tables().items():
        location = files.make_dir(warehouse.spark, table.path)
        if table.catalog_name:
            warehouse.spark.sql(
                "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name) LOCATION :path",
                {
                    "name": warehouse.catalog_prefix + layer,
                    "path": location.rpartition("/")[0],
                },
            )
            table.declare()


def get_table_sizes(warehouse: Warehouse) -> DataFrame:
    """Return column and row counts for the ten tables, reading through the catalog if there is one."""

    def get_size(layer: str, name: str, table: PublishedTable) -> DataFrame:
        df = (
            warehouse.spark.table(table.catalog_name)
            if table.catalog_name
            else table.read()
        )
        counts = df.select(
            F.lit(layer), F.lit(name), F.lit(len(df.columns)), F.count("*")
        )
        return counts.toDF("layer", "table_name", "column_count", "row_count")

    return union_by_name(
        get_size(*table_key, table)
        for table_key, table in warehouse.published_tables().items()
    )


def load_history(warehouse: Warehouse, history: DataFrame) -> int:
    """Load historical orders into the fact table by column name, and return the number loaded.

    Previously loaded dates are skipped, so a rerun neither duplicates orders nor overwrites
    a replay. Order ids are claimed first, so an interrupted load never leaves orders
    whose ids another date could claim.
    """
    new_orders = history.filter(~F.col("dt").isin(warehouse.fact.dates()))
    claims = warehouse.order_claims
    previous_claims = claims.read()
    claims.append(history_claims(new_orders))
    # Count claims instead of orders: there is one per order, and Parquet stores row counts in its metadata.
    _, loaded_count = run_concurrently(
        warehouse.spark,
        lambda: warehouse.fact.replace_dates(
            new_orders, regroup=should_repartition(new_orders, "dt")
        ),
        lambda: claims.read().count() - previous_claims.count(),
    )
    log.info("loaded %d stored orders into the fact", loaded_count)
    return loaded_count
