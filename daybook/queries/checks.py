"""Data quality queries: rules, the quality gate, constraint checks and audits."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.functions.times import utc_now
from daybook.operators import quality
from daybook.operators.constraints import count_nulls
from daybook.operators.dimensions import SNAPSHOT_DIMENSIONS, PRODUCTS, SELLERS
from daybook.operators.gate import validate_deliveries, promote_to_fact, profile_orders
from daybook.operators.orders import ORDER_CONSTRAINTS, get_delivery_orders
from daybook.operators.ownership import history_claims, id_uses, key_violations
from daybook.operators.sql_rules import run_sql_rules
from daybook.plans import ingest
from daybook.queries import TODAY, create_temp_warehouse
from daybook.reports import audits, estimates, freshness
from daybook.scratch import materialize
from daybook.sources.dataset import Dataset
from daybook.sources.frames import union_by_name


def _get_delivered_orders(data: Dataset) -> DataFrame:
    return get_delivery_orders(data["order_deliveries"], data["order_feed"])


def validate_all_deliveries(data: Dataset, today: date) -> DataFrame:
    """Return the quality gate verdict for every delivery in a dataset, given its order history."""
    order_counts = profile_orders(
        _get_delivered_orders(data), quality.ORDER_RULES, today
    )
    id_usage = id_uses(
        _get_delivered_orders(data), history_claims(data["order_history"])
    )
    return materialize(
        validate_deliveries(data["order_deliveries"], order_counts, id_usage, today),
        "verdicts",
    )


def build_final_fact(data: Dataset, today: date) -> DataFrame:
    """Return the fact table contents after all deliveries in a dataset have gone through the quality gate."""
    return promote_to_fact(
        validate_all_deliveries(data, today),
        _get_delivered_orders(data),
        data["order_history"],
    )


def dq_report(
    spark: SparkSession,
    data_dir: str,
    today: date = TODAY,
    rules: Sequence[quality.Rule] = quality.ORDER_RULES,
) -> DataFrame:
    """Report every rule's status and violation count, checking each delivery independently."""
    data = Dataset(spark, data_dir)
    return quality.quality_report(
        quality.check_deliveries(
            data["order_deliveries"], _get_delivered_orders(data), rules, today
        )
    )


def dq_gate(spark: SparkSession, data_dir: str, today: date = TODAY) -> DataFrame:
    """Report whether each delivery is rejected, fails or passes, and store the alerts and rule results."""
    warehouse = create_temp_warehouse(spark)
    now = utc_now()
    verdicts = validate_all_deliveries(Dataset(spark, data_dir), today)
    ingest.record_checks(warehouse, verdicts, now)
    ingest.log_deliveries(warehouse, verdicts, now)
    return warehouse.delivery_log.read().select(
        "delivery_id", "run_date", "verdict", "records", "promoted_rows"
    )


def dq_offending_rows(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Return the records that violate each rule, so they can be corrected at the source."""
    violations = quality.find_violations(
        _get_delivered_orders(Dataset(spark, data_dir)), quality.ORDER_RULES, today
    )
    order_columns = [
        "order_id",
        F.col("dt").alias("order_date"),
        "quantity",
        "total",
        "status",
    ]
    return violations.select("delivery_id", "run_date", "rule_name", *order_columns)


def dq_sql_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the user-defined SQL rules for the latest run date and return their results and verdict."""
    data = Dataset(spark, data_dir)
    run_date = data["order_deliveries"].select(F.max("run_date")).first()[0] or TODAY
    tables = {
        name: data[name] for name in ("order_feed", "order_history", "seller_feed")
    }
    return run_sql_rules(data["quality_rules"], run_date, tables).drop("cause")


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each required column of every delivery and snapshot."""
    data = Dataset(spark, data_dir)
    feeds = [("order_feed", "delivery_id", ORDER_CONSTRAINTS)]
    feeds += [
        (dim.feed, "snapshot_date", dim.constraints) for dim in SNAPSHOT_DIMENSIONS
    ]
    return union_by_name(
        count_nulls(data[feed], batch_column, constraints).select(
            F.lit(feed).alias("feed"), "*"
        )
        for feed, batch_column, constraints in feeds
    )


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order ids that are duplicated within a delivery or already belong to another date."""
    data = Dataset(spark, data_dir)
    return key_violations(
        _get_delivered_orders(data), history_claims(data["order_history"])
    )


def check_foreign_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find seller, customer and product ids in the order history that are missing from their dimensions."""
    data = Dataset(spark, data_dir)
    orders = data["order_history"]
    return union_by_name(
        audits.unknown_members(orders, dim, dim.current(data[dim.feed]))
        for dim in SNAPSHOT_DIMENSIONS
    )


def replay_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders added, removed or changed by each replay of a date."""
    data = Dataset(spark, data_dir)
    return audits.replay_changes(
        data["order_deliveries"], data["order_feed"], data["order_history"]
    )


def off_date_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count late and future-dated records per delivery, and how many of them are never recovered."""
    data = Dataset(spark, data_dir)
    return audits.off_date_orders(
        data["order_deliveries"], data["order_feed"], data["order_history"]
    )


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each day's seller and category revenue with its total, breaking down any shortfall."""
    data = Dataset(spark, data_dir)
    sellers = SELLERS.current(data["seller_feed"])
    products = PRODUCTS.current(data["product_feed"])
    return audits.revenue_reconciliation(data["order_history"], sellers, products)


def approx_feed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls and approximate distinct counts for every column of every delivery."""
    return estimates.feed_profile(Dataset(spark, data_dir)["order_feed"])


def fact_load_timeliness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing dates in the fact table and each date's load delay, measured from the end of the day."""
    return freshness.load_timeliness(Dataset(spark, data_dir)["order_history"])


def delivery_volume_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each delivery's volume with the same weekday in the previous four weeks."""
    data = Dataset(spark, data_dir)
    return freshness.volume_drift(
        data["order_deliveries"], _get_delivered_orders(data), data["order_history"]
    )


def held_back_days(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Return the dates whose latest delivery is blocked, with what the fact table contains for them instead."""
    data = Dataset(spark, data_dir)
    return freshness.find_blocked_dates(
        validate_all_deliveries(data, today),
        _get_delivered_orders(data),
        data["order_history"],
    )
