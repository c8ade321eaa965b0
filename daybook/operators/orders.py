"""Convert raw order records to warehouse rows and apply deliveries to the staging table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions.numbers import AMOUNT_TYPE
from daybook.operators.constraints import Constraints
from daybook.scratch import materialize

ORDER_COLUMNS = [
    "order_id",
    "seller_id",
    "customer_id",
    "product_id",
    "dt",
    "quantity",
    "total_amount",
    "status",
]

# Constraints a raw order record must satisfy to load into the staging and fact tables.
ORDER_CONSTRAINTS = Constraints(
    required=(
        "id",
        "order_date",
        "seller_id",
        "customer_id",
        "product_id",
        "quantity",
        "total",
        "status",
    ),
    max_length={
        "id": 30,
        "seller_id": 30,
        "customer_id": 30,
        "product_id": 30,
        "status": 20,
    },
)


def project_orders(records: DataFrame) -> DataFrame:
    """Rename raw columns to their warehouse names and set `problem` on records that cannot be loaded.

    `total_amount` is `total` rounded to cents, half away from zero. It keeps a wide type so that
    quality rules also see amounts that are too large to store. No row is dropped or trimmed.
    """
    amount = F.round("total", 2)
    problem = ORDER_CONSTRAINTS.problem().when(
        amount.try_cast(AMOUNT_TYPE).isNull(), "overflow"
    )
    validated = records.withColumns({"total_amount": amount, "problem": problem})
    return validated.withColumnsRenamed({"id": "order_id", "order_date": "dt"})


def conform_orders(records: DataFrame) -> DataFrame:
    """Conform raw records to the staging schema. Amounts that overflow become null."""
    orders = project_orders(records).withColumn(
        "total_amount", F.col("total_amount").try_cast(AMOUNT_TYPE)
    )
    return orders.select("delivery_id", *ORDER_COLUMNS, "problem")


def get_delivery_orders(deliveries: DataFrame, records: DataFrame) -> DataFrame:
    """Return the projected records of the given deliveries, each with its delivery's `run_date`.

    `on_date` is true when the order date matches that `run_date`.
    """
    orders = project_orders(records.drop("run_date")).join(
        deliveries.select("delivery_id", "run_date"), "delivery_id"
    )
    return orders.withColumn("on_date", F.col("dt").eqNullSafe(F.col("run_date")))


def get_latest_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return the highest `delivery_id` per `run_date`, which is the current version of that date."""
    return deliveries.groupBy("run_date").agg(F.max("delivery_id").alias("delivery_id"))


def apply_deliveries(
    staged: DataFrame,
    deliveries: DataFrame,
    on_date_orders: DataFrame,
    misdated_orders: DataFrame,
    id_uses: DataFrame,
) -> DataFrame:
    """Return the result of loading accepted deliveries into `staged` in `delivery_id` order.

    Each load deletes the rows of its run date, then upserts its orders, on-date or misdated, by id
    under their own dates. `id_uses` holds the `delivery_id` and `order_id` of all those orders. All
    loads are applied in a single pass: a row is kept unless a later load cleared its date or wrote
    its id. The gate prevents other dates from writing an on-date order's id, so only the few misdated
    and previously staged rows need a lookup by id.
    """
    latest_deliveries = get_latest_deliveries(deliveries)
    is_superseded = F.isnull("step") | (F.col("step") < F.col("later_step"))

    def drop_superseded(
        df: DataFrame, later_writes: DataFrame, join_key: str
    ) -> DataFrame:
        keys_match = F.col(join_key) == F.col("later_key")
        return df.join(
            later_writes.toDF("later_key", "later_step"),
            keys_match & is_superseded,
            "left_anti",
        )

    candidates = misdated_orders.withColumn("step", F.col("delivery_id")).unionByName(
        staged, allowMissingColumns=True
    )
    candidates = materialize(
        drop_superseded(candidates, latest_deliveries, "dt"), "loose-orders"
    )
    id_writes = id_uses.select("order_id", "delivery_id").join(
        candidates, "order_id", "left_semi"
    )
    latest_orders = on_date_orders.join(
        latest_deliveries, "delivery_id", "left_semi"
    ).select(staged.columns)
    return latest_orders.union(
        drop_superseded(candidates, id_writes, "order_id").select(staged.columns)
    )
