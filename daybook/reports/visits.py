"""Clickstream reports: engagement, sessions, the purchase funnel and event source reconciliation."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions.numbers import safe_divide, sum_totals
from daybook.functions.times import time_bucket_index
from daybook.operators.events import flatten_payloads
from daybook.operators.metrics import aggregate_sales
from daybook.scratch import materialize

_PRODUCT_PAGE_PREFIX = "/p/"


def _event_date() -> Column:
    return F.col("created_at").cast("date").alias("event_date")


def daily_engagement(events: DataFrame) -> DataFrame:
    """Compute event count, distinct users, distinct pages and mean duration per day, event type and device."""
    return (
        flatten_payloads(events.dropna(subset="created_at"))
        .groupBy(_event_date(), "event_type", F.lower("device").alias("device"))
        .agg(
            F.count("*").alias("event_count"),
            F.count_distinct("user_id").alias("users"),
            F.count_distinct("page").alias("distinct_pages"),
            F.avg("duration_ms").alias("avg_duration_ms"),
        )
    )


def sessionize_events(
    events: DataFrame, session_gap: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Split each user's events into sessions separated by at least `session_gap` of inactivity.

    Events in the same time bucket of that length always share a session, so they are aggregated before
    the shuffle. The window then has one row per bucket, even for a continuously active user.
    """
    sort_key = F.struct("created_at", "id", "event_type")
    buckets = (
        events.dropna(subset=["user_id", "created_at"])
        .groupBy(
            "user_id", time_bucket_index(F.col("created_at"), session_gap).alias("slot")
        )
        .agg(
            F.min(sort_key).alias("first"),
            F.max(sort_key).alias("last"),
            F.count("*").alias("event_count"),
            F.count_if(F.col("event_type") == "purchase").alias("purchases"),
        )
    )
    user_window = Window.partitionBy("user_id").orderBy("slot")
    return (
        buckets.withColumn(
            "silence",
            F.col("first.created_at") - F.lag("last.created_at").over(user_window),
        )
        .withColumn(
            "visit", F.count_if(F.col("silence") >= session_gap).over(user_window)
        )
        .groupBy("user_id", "visit")
        .agg(
            F.min("first")["created_at"].alias("started_at"),
            F.max("last")["created_at"].alias("ended_at"),
            F.sum("event_count").alias("event_count"),
            F.sum("purchases").alias("purchases"),
            F.min("first")["event_type"].alias("first_type"),
            F.max("last")["event_type"].alias("last_type"),
        )
        .drop("visit")
    )


def purchase_funnel(events: DataFrame) -> DataFrame:
    """Count the users per day who view a page, then click, then purchase.

    A user completes the funnel if and only if a click falls between their first view and last purchase
    of the day. Including the hour in the join key spreads a very active user across many tasks.
    """
    events = events.dropna(subset=["user_id", "created_at"])

    def get_event_time(event_type: str) -> Column:
        return F.when(F.col("event_type") == event_type, F.col("created_at"))

    def to_hour_bucket(timestamp_column: str) -> Column:
        return time_bucket_index(F.col(timestamp_column), timedelta(hours=1))

    viewers = (
        events.groupBy("user_id", _event_date())
        .agg(
            F.min(get_event_time("page_view")).alias("first_view"),
            F.max(get_event_time("click")).alias("last_click"),
            F.max(get_event_time("purchase")).alias("last_purchase"),
        )
        .dropna(subset="first_view")
    )
    intervals_by_hour = viewers.filter(
        F.col("first_view") < F.col("last_purchase")
    ).withColumn(
        "hour",
        F.explode(
            F.sequence(to_hour_bucket("first_view"), to_hour_bucket("last_purchase"))
        ),
    )
    clicks = (
        events.filter(F.col("event_type") == "click")
        .select("user_id", "created_at")
        .distinct()
    )
    purchasers = (
        intervals_by_hour.join(
            clicks.withColumn("hour", to_hour_bucket("created_at")), ["user_id", "hour"]
        )
        .filter(
            (F.col("first_view") < F.col("created_at"))
            & (F.col("created_at") < F.col("last_purchase"))
        )
        .groupBy("event_date")
        .agg(F.count_distinct("user_id").alias("purchasers"))
    )
    return (
        viewers.groupBy("event_date")
        .agg(
            F.count("*").alias("viewers"),
            F.count_if(F.col("last_click") > F.col("first_view")).alias("clickers"),
        )
        .join(purchasers, "event_date", "left")
        .fillna({"purchasers": 0})
        .withColumn("conversion", safe_divide("purchasers", "viewers"))
    )


def product_conversion(
    events: DataFrame, orders: DataFrame, products: DataFrame
) -> DataFrame:
    """Compare each product's monthly page `views` and `viewers` with its orders to identify low conversion.

    Only dates with both views and orders are included, so that a gap in either source does not skew the ratio.
    """
    page_views = flatten_payloads(
        events.filter(F.col("event_type") == "page_view").dropna(subset="created_at")
    )
    product_id = F.when(
        F.col("page").startswith(_PRODUCT_PAGE_PREFIX),
        F.substr("page", F.lit(len(_PRODUCT_PAGE_PREFIX) + 1)),
    )
    product_views = (
        # Exploding a single-element array blocks filter pushdown, which would parse each payload twice.
        page_views.withColumn("product_id", F.explode(F.array(product_id)))
        .filter(F.col("product_id") != "")
        .groupBy(_event_date().alias("dt"), "product_id", "user_id")
        .agg(F.count("*").alias("views"))
    )
    daily_activity = materialize(
        product_views.unionByName(
            aggregate_sales(orders, "dt", "product_id"), allowMissingColumns=True
        ),
        "days",
    )
    has_views_and_orders = (F.count("views") > 0) & (F.count("orders_count") > 0)
    measures = {
        "views": F.zeroifnull(F.sum("views")),
        "viewers": F.count_distinct("user_id"),
        "orders_count": F.zeroifnull(F.sum("orders_count")),
        "revenue": sum_totals("revenue"),
    }
    return (
        daily_activity.join(
            daily_activity.groupBy("dt")
            .agg(has_views_and_orders.alias("counts"))
            .filter("counts"),
            "dt",
            "left_semi",
        )
        .groupBy(F.trunc("dt", "month").alias("month"), "product_id")
        .agg(*[measure.alias(name) for name, measure in measures.items()])
        .join(products, "product_id", "left")
        .select(
            "month",
            "product_id",
            "category",
            *measures,
            safe_divide("orders_count", "views").alias("orders_per_view")
        )
    )


def reconcile_event_sources(
    file_events: DataFrame, logged_events: DataFrame
) -> DataFrame:
    """Find events that are missing from the landed files or the operational log, or that differ between them.

    The files cover fewer days than the log, so discrepancies are reported only for dates present in the files.
    """
    second = time_bucket_index(F.col("created_at"), timedelta(seconds=1))
    compared_fields = F.struct(
        "user_id", "event_type", second.alias("second"), _event_date()
    )
    file_record = F.col("in_file")
    log_record = F.col("in_log")
    finding = (
        F.when(log_record.isNull(), "file_only")
        .when(file_record.isNull(), "database_only")
        .otherwise("different")
    )
    return (
        file_events.select("id", compared_fields.alias("in_file"))
        .join(logged_events.select("id", compared_fields.alias("in_log")), "id", "full")
        .filter(~file_record.eqNullSafe(log_record))
        .select(
            "id",
            finding.alias("finding"),
            F.coalesce(file_record, log_record)["event_date"].alias("event_date"),
        )
        .join(file_events.select(_event_date()).distinct(), "event_date", "left_semi")
        .select("id", "finding", "event_date")
    )
