"""The scheduled run: fetch from the API and bring the whole warehouse up to date."""

import logging
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from datetime import date, datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.functions.times import timestamp_literal, utc_now
from daybook.operators.dimensions import CUSTOMERS, SNAPSHOT_DIMENSIONS, Dimension
from daybook.operators.gate import PASS
from daybook.operators.orders import get_delivery_orders, get_latest_deliveries
from daybook.operators.quality import ORDER_RULES
from daybook.plans.aggregates import write_category_metrics
from daybook.plans.ingest import Rules, ingest_orders, allocate_deliveries
from daybook.plans.refresh import (
    RefreshReport,
    get_stale_dates,
    refresh_stale_dates,
    build_refresh_summary,
)
from daybook.plans.setup import create_tables
from daybook.scratch import materialize
from daybook.session import run_concurrently
from daybook.sources.api import Responses, fetch_orders, fetch_snapshot
from daybook.sources.frames import collect_distinct_dates
from daybook.sources.http import ApiClient, RequestFailed
from daybook.sources.raw_zone import RawZone
from daybook.sources.writing import COMPRESSION_OPTIONS
from daybook.warehouse import Warehouse

log = logging.getLogger(__name__)

# Maximum number of customers the API returns. Without an explicit limit, it returns only 100.
CUSTOMER_LIMIT = 500
FETCH_FAILED = "unfetched"


@dataclass(frozen=True)
class DailyReport(RefreshReport):
    """A `RefreshReport` plus any fetch error and whether the customer feed hit its limit and may be truncated."""

    customers_cut_short: bool
    fetch_error: RequestFailed | None

    @property
    def needs_attention(self) -> bool:
        return super().needs_attention or self.fetch_error is not None

    def __str__(self) -> str:
        return super().__str__() + (
            ", customers possibly cut short" if self.customers_cut_short else ""
        )


def run_daily(
    warehouse: Warehouse,
    api: ApiClient,
    run_dates: Iterable[date] | None = None,
    *,
    today: date | None = None,
    rules: Rules = ORDER_RULES,
    customer_limit: int = CUSTOMER_LIMIT,
    now: datetime | None = None,
) -> DailyReport:
    """Fetch each run date (default: today) as a new delivery, ingest it and refresh downstream tables.

    If some dates cannot be fetched, the remaining dates are still loaded and `RequestFailed` is
    raised at the end.
    """
    now = now or utc_now()
    deliveries = allocate_deliveries(
        warehouse, [today or now.date()] if run_dates is None else run_dates
    )
    report = run_deliveries(
        warehouse,
        api,
        deliveries,
        now,
        today=today,
        rules=rules,
        customer_limit=customer_limit,
    )
    if report.fetch_error:
        raise report.fetch_error
    return report


def run_deliveries(
    warehouse: Warehouse,
    api: ApiClient,
    deliveries: DataFrame,
    now: datetime,
    *,
    today: date | None = None,
    rules: Rules = ORDER_RULES,
    customer_limit: int = CUSTOMER_LIMIT,
    order_params: Mapping[str, Column] | None = None,
) -> DailyReport:
    """Run the daily pipeline for deliveries that already have ids, adding `order_params` to their requests.

    A failed order fetch records an alert and is otherwise skipped. Snapshots are fetched only if
    a date needs refreshing, and use the date of `now` as their snapshot date.
    """
    create_tables(warehouse)
    responses = fetch_orders(api, deliveries, **order_params or {})
    fetch_error = _alert_failed_fetches(warehouse, responses, now)
    fetched = responses.outcomes.filter("fetched")
    records = materialize(
        responses.records.drop("received", "record_no"),
        "orders",
        **COMPRESSION_OPTIONS["parquet"],
    )
    options = {"today": today or now.date(), "rules": rules, "now": now}
    ingest_report = ingest_orders(
        warehouse, fetched, records, as_received=responses.records, **options
    )
    if get_stale_dates(warehouse).isEmpty():
        return DailyReport(ingest_report, [], [], False, fetch_error)

    feeds = extract_snapshots(warehouse.raw, api, now.date(), customer_limit)
    if limit_reached := feeds[CUSTOMERS.feed].count() >= customer_limit:
        log.warning(
            "the API sent all %d customers that were asked for; there may be more",
            customer_limit,
        )
    refreshed_dates, rejected_dates = refresh_stale_dates(warehouse, feeds, now)
    if rejected_dates:
        _backfill_category_metrics(
            warehouse,
            fetched.filter(F.col("run_date").isin(rejected_dates)),
            records,
            now,
        )
    return DailyReport(
        ingest_report, refreshed_dates, rejected_dates, limit_reached, fetch_error
    )


def extract_snapshots(
    raw_zone: RawZone,
    api: ApiClient,
    snapshot_date: date,
    customer_limit: int = CUSTOMER_LIMIT,
) -> dict[str, DataFrame]:
    """Land seller, customer and product snapshots in the raw zone under `snapshot_date` and return them by feed."""

    def extract(dimension: Dimension) -> tuple[str, DataFrame]:
        limit = customer_limit if dimension is CUSTOMERS else None
        responses = fetch_snapshot(
            raw_zone.spark, api, dimension.name, snapshot_date, limit
        )
        responses.raise_if_failed()
        raw_zone.archive_snapshot(dimension.name, responses.records, snapshot_date)
        return dimension.feed, raw_zone.snapshots(dimension.name).read_dates(
            [snapshot_date]
        )

    return dict(
        run_concurrently(
            raw_zone.spark,
            *[partial(extract, dimension) for dimension in SNAPSHOT_DIMENSIONS],
        )
    )


def build_run_summary(warehouse: Warehouse) -> DataFrame:
    """Return one row per run date ever requested, with its failed fetch count (`gave_up`) and stored metrics.

    `known_buyers` counts the date's distinct customers in the fact table that exist in the customer dimension.
    """
    failed_fetches = warehouse.alerts.read().filter(F.col("verdict") == FETCH_FAILED)
    run_dates = (
        warehouse.delivery_log.read()
        .unionByName(failed_fetches, allowMissingColumns=True)
        .groupBy(F.col("run_date").alias("dt"))
        .agg(F.count_if(F.col("verdict") == FETCH_FAILED).alias("gave_up"))
    )
    buyer_counts = (
        warehouse.fact.read_dates(collect_distinct_dates(run_dates))
        .select("dt", "customer_id")
        .distinct()
        .join(warehouse.dimension("customer").read(), "customer_id", "left_semi")
        .groupBy("dt")
        .agg(F.count("*").alias("known_buyers"))
    )
    measures = ["orders_count", "gmv", "seller_revenue", "category_revenue"]
    for table in (
        build_refresh_summary(warehouse),
        warehouse.refresh_log.read().select("dt", "category_refused"),
        buyer_counts,
    ):
        run_dates = run_dates.join(table, "dt", "left")
    summary = run_dates.select(
        "dt", "gave_up", "delivery_id", *measures, "category_refused", "known_buyers"
    )
    return summary.fillna(0, [*measures, "known_buyers"]).fillna(False)


def _alert_failed_fetches(
    warehouse: Warehouse, responses: Responses, now: datetime
) -> RequestFailed | None:
    if error := responses.failure():
        alert_cols = {
            "verdict": F.lit(FETCH_FAILED),
            "reasons": F.array("message"),
            "raised_at": timestamp_literal(now),
        }
        warehouse.alerts.upsert(
            responses.outcomes.filter(~F.col("fetched")).withColumns(alert_cols),
            ["delivery_id"],
        )
    return error


def _backfill_category_metrics(
    warehouse: Warehouse, deliveries: DataFrame, records: DataFrame, now: datetime
) -> None:
    """Backfill category metrics for rejected dates from superseded `deliveries`, as if each had run separately."""
    passed = warehouse.delivery_log.read().filter(F.col("verdict") == PASS)
    superseded = passed.join(get_latest_deliveries(passed), "delivery_id", "left_anti")
    superseded = superseded.join(deliveries, "delivery_id", "left_semi")
    if superseded.isEmpty():
        return
    orders = get_delivery_orders(superseded, records).filter("on_date")
    products = warehouse.dimension("product").read()
    sold_products = orders.select("delivery_id", "product_id").distinct()
    uncategorised = sold_products.join(
        products.filter(F.isnull("category")), "product_id", "left_semi"
    )
    latest_valid = materialize(
        get_latest_deliveries(
            superseded.join(uncategorised, "delivery_id", "left_anti")
        ),
        "deliveries",
    )
    orders = orders.join(latest_valid, "delivery_id", "left_semi")
    write_category_metrics(
        warehouse,
        collect_distinct_dates(latest_valid, "run_date"),
        orders,
        products,
        now=now,
    )
