"""Determine which date owns each order id.

Order ids are unique across all dates, but a date may be replayed with its own ids. An id is therefore
permanently owned by the first date to claim it. A claim is a row (`order_id`, `delivery_id`,
`run_date`); historical claims have a null `delivery_id` and take precedence. Later claims on the
same id have no effect.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_HISTORY_DELIVERY_ID = -(2**63)


def history_claims(history: DataFrame) -> DataFrame:
    """Build claims for orders that were stored before the first delivery."""
    null_delivery_id = F.lit(None).cast("bigint").alias("delivery_id")
    return history.select("order_id", null_delivery_id, F.col("dt").alias("run_date"))


def id_uses(orders: DataFrame, claims: DataFrame) -> DataFrame:
    """Return one row per order id and delivery containing it, with the id's `owner_date` before that delivery.

    `foreign_day` flags an owner other than the `run_date`, and the `claims` column flags the row that
    makes the id's first claim. On-date records claim their ids even if they are blocked later. The
    input `claims` must predate all `orders`. Ids are shuffled once, with duplicates combined by
    map-side aggregation.
    """
    incoming = orders.filter(F.isnotnull("order_id")).select(
        "order_id",
        "run_date",
        F.when(F.col("on_date"), F.col("delivery_id")).alias("new_claim"),
        F.struct("delivery_id", "run_date").alias("use"),
    )
    existing = claims.select(
        "order_id",
        "run_date",
        F.coalesce("delivery_id", F.lit(_HISTORY_DELIVERY_ID)).alias("old_claim"),
    )
    owner_date = F.coalesce(
        "old_owner",
        F.when(F.col("new_claim") < F.col("delivery_id"), F.col("new_owner")),
    )
    return (
        incoming.unionByName(existing, allowMissingColumns=True)
        .groupBy("order_id")
        .agg(
            F.min_by("run_date", "old_claim").alias("old_owner"),
            F.min_by("run_date", "new_claim").alias("new_owner"),
            F.min("new_claim").alias("new_claim"),
            F.collect_set("use").alias("uses"),
        )
        .select("order_id", "old_owner", "new_owner", "new_claim", F.inline("uses"))
        .select(
            "delivery_id",
            "order_id",
            "run_date",
            owner_date.alias("owner_date"),
            _is_owned_by_other_date(owner_date).alias("foreign_day"),
            (
                F.isnull("old_owner") & (F.col("new_claim") == F.col("delivery_id"))
            ).alias("claims"),
        )
    )


def key_violations(orders: DataFrame, claims: DataFrame) -> DataFrame:
    """Find ids duplicated in a delivery (`repeated`) or owned by another date (`foreign_day`), with `occurrences`.

    Duplicates are aggregated first, so each id's window holds only its claims and one row per delivery.
    """
    id_counts = (
        orders.filter(F.isnotnull("order_id"))
        .groupBy("order_id", "delivery_id", "run_date")
        .agg(F.count("*").alias("occurrences"), F.bool_or("on_date").alias("on_date"))
    )
    existing = claims.select(
        "order_id", "delivery_id", "run_date", F.lit(True).alias("on_date")
    )
    is_incoming = F.isnotnull("occurrences")
    claimed_date = F.when(F.col("on_date"), F.col("run_date"))
    preceding_window = (
        Window.partitionBy("order_id")
        .orderBy(is_incoming, "delivery_id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        id_counts.unionByName(existing, allowMissingColumns=True)
        .withColumn(
            "owner_date", F.first(claimed_date, ignorenulls=True).over(preceding_window)
        )
        .withColumns(
            {
                "repeated": F.col("occurrences") > 1,
                "foreign_day": _is_owned_by_other_date(F.col("owner_date")),
            }
        )
        .filter(is_incoming & (F.col("repeated") | F.col("foreign_day")))
        .select(
            "delivery_id",
            "order_id",
            "run_date",
            "occurrences",
            "owner_date",
            "repeated",
            "foreign_day",
        )
    )


def _is_owned_by_other_date(owner_date: Column) -> Column:
    return (owner_date != F.col("run_date")).eqNullSafe(True)
