"""The end-to-end pipeline as one restartable job: validated ingestion, then dimensions, then metrics."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions.numbers import sum_totals
from daybook.functions.times import timestamp_literal, utc_now
from daybook.operators.gate import PASS
from daybook.operators.orders import get_latest_deliveries
from daybook.operators.quality import ORDER_RULES
from daybook.plans.aggregates import aggregate_metrics, write_category_metrics
from daybook.plans.dimensions import build_dimensions
from daybook.plans.ingest import IngestReport, Rules, ingest_orders
from daybook.plans.setup import create_tables
from daybook.session import background
from daybook.sources.frames import create_dates_df, collect_distinct_dates
from daybook.warehouse import Warehouse


@dataclass(frozen=True)
class RefreshReport:
    """The ingest report, the dates whose metrics were rebuilt, and the dates rejected by the category table."""

    ingest: IngestReport
    refreshed_dates: list[date]
    refused_dates: list[date]

    @property
    def needs_attention(self) -> bool:
        return self.ingest.needs_attention or bool(self.refused_dates)

    def __str__(self) -> str:
        return f"{self.ingest}, {len(self.refreshed_dates)} dates refreshed, {len(self.refused_dates)} refused"


def refresh_warehouse(
    warehouse: Warehouse,
    deliveries: DataFrame,
    records: DataFrame,
    feeds: Mapping[str, DataFrame],
    *,
    today: date | None = None,
    run_dates: Iterable[date] | None = None,
    rules: Rules = ORDER_RULES,
    now: datetime | None = None,
) -> RefreshReport:
    """Ingest new deliveries and, if any pass, refresh the dimensions and the metrics for their dates.

    All stages share one timestamp, and the dimensions are built while the passing orders are written.
    Stale dates are found by comparing the delivery log with the refresh log, so a run also
    completes any work left unfinished by an earlier run.
    """
    now = now or utc_now()
    create_tables(warehouse)
    options = {
        "today": today or now.date(),
        "run_dates": run_dates,
        "rules": rules,
        "now": now,
    }
    with background(warehouse.spark) as submit:

        def submit_dimension_build(dates: list[date]) -> None:
            submit(
                lambda: build_dimensions(
                    warehouse, feeds, create_dates_df(warehouse.spark, dates), now
                )
            )

        ingest_report = ingest_orders(
            warehouse, deliveries, records, **options, on_pass=submit_dimension_build
        )
    return RefreshReport(
        ingest_report,
        *refresh_stale_dates(
            warehouse, feeds, now, dimensioned=ingest_report.promoted_dates
        ),
    )


def get_stale_dates(warehouse: Warehouse) -> DataFrame:
    """Return `dt` and `delivery_id` for the dates whose metrics are older than their orders in the fact table."""
    promoted = get_latest_deliveries(
        warehouse.delivery_log.read().filter(F.col("verdict") == PASS)
    ).toDF("dt", "delivery_id")
    return promoted.join(
        warehouse.refresh_log.read(), ["dt", "delivery_id"], "left_anti"
    )


def refresh_stale_dates(
    warehouse: Warehouse,
    feeds: Mapping[str, DataFrame],
    now: datetime,
    dimensioned: Iterable[date] = (),
) -> tuple[list[date], list[date]]:
    """Refresh dimensions, then metrics, if any dates are stale. Return those dates and all dates still rejected.

    `dimensioned` lists the dates for which the dimensions have just been built.
    """
    stale = get_stale_dates(warehouse)
    dates = collect_distinct_dates(stale)
    if not dates:
        return [], []
    if set(dates).difference(dimensioned):
        build_dimensions(warehouse, feeds, create_dates_df(warehouse.spark, dates), now)
    still_rejected = retry_rejected_dates(warehouse, now, skipping=dates)
    rejected = aggregate_metrics(warehouse, dates, now=now)
    log_entries = stale.withColumns(
        {
            "category_refused": F.col("dt").isin(rejected),
            "refreshed_at": timestamp_literal(now),
        }
    )
    warehouse.refresh_log.upsert(log_entries, ["dt"])
    return dates, sorted(still_rejected + rejected)


def refused_dates(warehouse: Warehouse) -> list[date]:
    """Return the dates whose category metrics are missing or stale because an uncategorized product was sold."""
    return collect_distinct_dates(
        warehouse.refresh_log.read().filter("category_refused")
    )


def retry_rejected_dates(
    warehouse: Warehouse, now: datetime, skipping: Iterable[date] = ()
) -> list[date]:
    """Rebuild category metrics for rejected dates using the current products. Return the dates rejected again."""
    dates = set(refused_dates(warehouse)).difference(skipping)
    if not dates:
        return []
    orders = warehouse.fact.read_dates(dates)
    products = warehouse.dimension("product").read()
    rejected = write_category_metrics(warehouse, dates, orders, products, now=now)
    if resolved := dates.difference(rejected):
        still_rejected = F.col("category_refused") & ~F.col("dt").isin(resolved)
        warehouse.refresh_log.update(
            lambda df: df.withColumn("category_refused", still_rejected)
        )
    return rejected


def build_refresh_summary(warehouse: Warehouse) -> DataFrame:
    """Return one row per refreshed date with its source delivery and a summary of each stored table."""

    def summarize_sales(name: str) -> DataFrame:
        by_date = warehouse.metrics(name).read().groupBy("dt")
        return by_date.agg(
            F.count("*").alias(f"{name}_rows"),
            sum_totals("revenue").alias(f"{name}_revenue"),
        )

    summary = warehouse.refresh_log.read().select("dt", "delivery_id")
    for table in (
        warehouse.dimension("date").read().select("dt", "day_of_week"),
        warehouse.metrics("daily").read().select("dt", "orders_count", "gmv"),
        warehouse.metrics("customer").read(),
        summarize_sales("seller"),
        summarize_sales("category"),
    ):
        summary = summary.join(table, "dt", "left")
    return summary.fillna(
        0,
        [
            "active_customers",
            "seller_rows",
            "seller_revenue",
            "category_rows",
            "category_revenue",
        ],
    )
