"""Helpers for building test input rows and inspecting results."""

from datetime import date
from decimal import Decimal
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from daybook.schemas import INPUTS
from daybook.sources.frames import create_local_df

MONDAY, TUESDAY, WEDNESDAY = (date(2025, 1, day) for day in (6, 7, 8))


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame with the named input table's schema; omitted fields are null."""
    columns = StructType.fromDDL(INPUTS[name]).names
    return create_local_df(
        spark, [[row.get(column) for column in columns] for row in rows], INPUTS[name]
    )


def record(
    order_id: str | None, day: date = MONDAY, total: str = "10", **overrides
) -> dict:
    """Build a raw order record whose defaults pass every validation check."""
    foreign_keys = {"seller_id": "S1", "customer_id": "C1", "product_id": "P1"}
    sale_fields = {"quantity": 1, "total": Decimal(total), "status": "completed"}
    return {"id": order_id, "order_date": day} | foreign_keys | sale_fields | overrides


def make_fact_order(
    order_id: str, day: date = MONDAY, total: str = "10", **overrides
) -> dict:
    """Build an order record with the fact table's column names."""
    column_mapping = {"id": "order_id", "order_date": "dt", "total": "total_amount"}
    return {
        column_mapping.get(name, name): value
        for name, value in record(order_id, day, total, **overrides).items()
    }


def make_delivery_dfs(
    spark: SparkSession, payloads: dict[int, tuple[date, list[dict]]]
) -> tuple[DataFrame, DataFrame]:
    """Build the delivery and order feed DataFrames from `{delivery_id: (run_date, records)}`."""
    deliveries = [
        {"delivery_id": delivery_id, "run_date": run_date}
        for delivery_id, (run_date, _) in payloads.items()
    ]
    records = [
        row | {"delivery_id": delivery_id}
        for delivery_id, (_, payload) in payloads.items()
        for row in payload
    ]
    return table(spark, "order_deliveries", deliveries), table(
        spark, "order_feed", records
    )


def make_snapshot(
    spark: SparkSession, feed: str, records: list[dict], day: date = MONDAY
) -> DataFrame:
    """Build one snapshot of a feed, numbering the records in the order given."""
    return table(
        spark,
        feed,
        [{"record_no": n, "snapshot_date": day} | row for n, row in enumerate(records)],
    )


def make_small_feeds(
    spark: SparkSession, second_category: str | None = "garden"
) -> dict[str, DataFrame]:
    """Build dimension feeds with two sellers, one customer and two products."""
    products = [
        {"id": "P1", "name": "Saw", "category": "tools"},
        {"id": "P2", "name": "Hose", "category": second_category},
    ]
    return {
        "seller_feed": make_snapshot(
            spark,
            "seller_feed",
            [{"id": "S1", "name": "North"}, {"id": "S2", "name": "South"}],
        ),
        "customer_feed": make_snapshot(spark, "customer_feed", [{"id": "C1"}]),
        "product_feed": make_snapshot(spark, "product_feed", products),
    }


def tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    rows = [tuple(row) for row in df.select(*columns or "*").collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def values(df: DataFrame, column: str) -> list:
    """Collect one column as a sorted list."""
    return [value for (value,) in tuples(df, column)]


def get_input_paths(df: DataFrame) -> set[str]:
    """Return the paths of the DataFrame's input files."""
    return {unquote(urlsplit(uri).path) for uri in df.inputFiles()}
