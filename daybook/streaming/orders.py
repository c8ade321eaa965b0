"""Streaming jobs over orders: top sellers, daily active customers, order status and data quality alerts."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.operators.metrics import (
    with_seller_names,
    roll_up_sales,
    aggregate_sales,
    top_sellers,
)
from daybook.operators.orders import get_delivery_orders
from daybook.operators.quality import ORDER_RULES, Rule, find_violations
from daybook.sources.frames import create_dates_df, collect_distinct_dates
from daybook.sources.tables import SnapshotTable
from daybook.streaming.batches import (
    BatchTable,
    LatestTable,
    StreamJob,
    add_counts,
    deduplicate_across_batches,
)

_SALES_SCHEMA = "orders_count bigint, revenue decimal(20,2)"


class TopSellers(StreamJob):
    """Ranks the top sellers per day. Each batch writes partial aggregates and re-ranks only the affected dates."""

    def __init__(
        self, spark: SparkSession, location: str, sellers: DataFrame, limit: int = 5
    ):
        super().__init__(location)
        self.sellers, self.limit = sellers, limit
        sales_schema = f"dt date, seller_id string, {_SALES_SCHEMA}, batch_id bigint"
        self.sales = BatchTable(spark, f"{location}/sales", sales_schema, section="dt")
        ranking_schema = (
            f"dt date, place int, seller_id string, seller_name string, {_SALES_SCHEMA}"
        )
        self.card = SnapshotTable(spark, f"{location}/card", ranking_schema)

    def prepare(self, orders: DataFrame) -> DataFrame:
        return orders.select("dt", "seller_id", "total_amount")

    def apply(self, orders: DataFrame, batch_id: int) -> None:
        self.sales.write(aggregate_sales(orders, "dt", "seller_id"), batch_id)
        dates = collect_distinct_dates(orders)
        totals = roll_up_sales(self.sales.read_sections(dates), "dt", "seller_id")
        ranked_sellers = top_sellers(
            with_seller_names(totals, self.sellers), self.limit
        )
        self.card.upsert(
            ranked_sellers, ["dt"], replacing=create_dates_df(self.card.spark, dates)
        )

    def result(self) -> DataFrame:
        return self.card.read()


class ActiveCustomers(StreamJob):
    """Counts records, distinct orders and distinct customers per order date. Replays only increase `records`."""

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(location)
        seen_schema = "order_date date, kind string, member string, batch_id bigint"
        self.seen = BatchTable(
            spark, f"{location}/seen", seen_schema, section="order_date"
        )
        counts_schema = "order_date date, records bigint, distinct_orders bigint, active_customers bigint, batch_id bigint"
        self.counts = SnapshotTable(spark, f"{location}/counts", counts_schema)

    def prepare(self, records: DataFrame) -> DataFrame:
        return records.select("order_date", "id", "customer_id").dropna(
            subset="order_date"
        )

    def apply(self, records: DataFrame, batch_id: int) -> None:
        keys = records.unpivot(
            "order_date", ["id", "customer_id"], "kind", "member"
        ).dropna()
        new_key_counts = (
            deduplicate_across_batches(self.seen, keys, batch_id)
            .groupBy("order_date")
            .agg(
                F.count_if(F.col("kind") == "id").alias("distinct_orders"),
                F.count_if(F.col("kind") == "customer_id").alias("active_customers"),
            )
        )
        record_counts = records.groupBy("order_date").agg(F.count("*").alias("records"))
        add_counts(
            self.counts,
            record_counts.unionByName(new_key_counts, allowMissingColumns=True),
            ["order_date"],
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.counts.read().drop("batch_id")


class OrderStatus(StreamJob):
    """Tracks each order's status in the first and last deliveries that contain it.

    Spark maintains per-order state. Each batch writes only the orders it updated, so its cost
    does not grow with the number of previously seen orders.
    """

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(location)
        states_schema = """order_id string, first_delivery_id bigint, last_delivery_id bigint, first_status string,
            last_status string, changed boolean, batch_id bigint"""
        self.states = LatestTable(
            spark,
            f"{location}/states",
            states_schema,
            key=["order_id"],
            order=["batch_id"],
        )

    def prepare(self, records: DataFrame) -> DataFrame:
        # Break ties within a delivery by the maximum status, so duplicate records do not affect the result.
        # Bitwise NOT reverses the sort order of the delivery ID.
        first_status = F.max(F.struct(F.bitwise_not("delivery_id"), "status"))["status"]
        last_status = F.max(F.struct("delivery_id", "status"))["status"]
        return (
            records.dropna(subset=["id", "status"])
            .groupBy(F.col("id").alias("order_id"))
            .agg(
                F.min("delivery_id").alias("first_delivery_id"),
                F.max("delivery_id").alias("last_delivery_id"),
                first_status.alias("first_status"),
                last_status.alias("last_status"),
                (first_status != last_status).alias("changed"),
            )
        )

    def apply(self, states: DataFrame, batch_id: int) -> None:
        self.states.merge(states.withColumn("batch_id", F.lit(batch_id)))

    def result(self) -> DataFrame:
        return self.states.read().drop("batch_id")


class QualityAlerts(StreamJob):
    """Maintains running violation counts per delivery and rule, alerting in the batch with the first violation.

    `deliveries` and `today` are fixed while the stream runs. Records from other deliveries are ignored.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        deliveries: DataFrame,
        today: date,
        rules: Sequence[Rule] = ORDER_RULES,
    ):
        super().__init__(location)
        self.deliveries = deliveries
        self.today = today
        self.rules = rules
        alerts_schema = "delivery_id bigint, rule_name string, run_date date, errors bigint, raised_in_batch bigint"
        self.alerts = SnapshotTable(spark, f"{location}/alerts", alerts_schema)

    def prepare(self, records: DataFrame) -> DataFrame:
        violations = find_violations(
            get_delivery_orders(self.deliveries, records), self.rules, self.today
        )
        return violations.groupBy("delivery_id", "rule_name", "run_date").agg(
            F.count("*").alias("errors")
        )

    def apply(self, counts: DataFrame, batch_id: int) -> None:
        self.alerts.update(
            lambda existing_alerts: existing_alerts.unionByName(
                counts.withColumn("raised_in_batch", F.lit(batch_id))
            )
            .groupBy("delivery_id", "rule_name", "run_date")
            .agg(
                F.max("errors").alias("errors"),
                F.min("raised_in_batch").alias("raised_in_batch"),
            )
        )

    def result(self) -> DataFrame:
        return self.alerts.read().drop("raised_in_batch")
