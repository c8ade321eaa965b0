"""The analytics job: rebuild selected dates in the four metric tables, leaving other dates unchanged."""

import logging
from collections.abc import Collection
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions.numbers import AMOUNT_TYPE
from daybook.functions.times import is_in_dates, timestamp_literal, utc_now
from daybook.operators import metrics
from daybook.scratch import materialize
from daybook.session import run_concurrently
from daybook.sources.frames import create_dates_df, collect_distinct_dates
from daybook.warehouse import Warehouse

log = logging.getLogger(__name__)


def aggregate_metrics(
    warehouse: Warehouse,
    run_dates: Collection[date],
    *,
    now: datetime | None = None,
    fill_averages: bool = False,
) -> list[date]:
    """Rebuild metrics for `run_dates` from the warehouse's fact and dimension tables. See `write_metrics`."""
    orders = warehouse.fact.read_dates(run_dates)
    sellers = warehouse.dimension("seller").read()
    products = warehouse.dimension("product").read()
    return write_metrics(
        warehouse,
        run_dates,
        orders,
        sellers,
        products,
        now=now,
        fill_averages=fill_averages,
    )


def write_metrics(
    warehouse: Warehouse,
    run_dates: Collection[date],
    orders: DataFrame,
    sellers: DataFrame,
    products: DataFrame,
    *,
    now: datetime | None = None,
    fill_averages: bool = False,
) -> list[date]:
    """Overwrite `run_dates` in the four metric tables and return the dates rejected for category metrics.

    Dates that produce no rows are cleared.
    `avg_order_value` stays null in the seller and category tables unless `fill_averages` is set.
    """
    now = now or utc_now()
    orders = orders.filter(is_in_dates(run_dates))
    seller_metrics_df = _add_avg_and_loaded_at(
        metrics.seller_metrics(orders, sellers), now, fill_averages
    )
    customer_metrics_df = metrics.customer_metrics(
        orders, create_dates_df(warehouse.spark, run_dates)
    )
    rejected_dates, *_ = run_concurrently(
        warehouse.spark,
        lambda: write_category_metrics(
            warehouse, run_dates, orders, products, now=now, fill_averages=fill_averages
        ),
        lambda: warehouse.metrics("daily").replace_dates(
            metrics.daily_metrics(orders), run_dates
        ),
        lambda: warehouse.metrics("seller").replace_dates(seller_metrics_df, run_dates),
        lambda: warehouse.metrics("customer").replace_dates(
            customer_metrics_df, run_dates
        ),
    )
    return rejected_dates


def write_category_metrics(
    warehouse: Warehouse,
    run_dates: Collection[date],
    orders: DataFrame,
    products: DataFrame,
    *,
    now: datetime,
    fill_averages: bool = False,
) -> list[date]:
    """Overwrite `run_dates` in the category metrics table and return the rejected dates.

    The category is part of the table's key. A date with sales of an uncategorised product is rejected
    entirely and keeps its existing rows, to avoid reporting revenue that does not reconcile.
    """
    sales = metrics.category_metrics(orders.filter(is_in_dates(run_dates)), products)
    metrics_df = materialize(
        _add_avg_and_loaded_at(sales, now, fill_averages), "category-metrics"
    )
    rejected_dates = collect_distinct_dates(metrics_df.filter(F.isnull("category")))
    if rejected_dates:
        log.warning(
            "category metrics refused, uncategorised products sold on: %s",
            ", ".join(map(str, rejected_dates)),
        )
    warehouse.metrics("category").replace_dates(
        metrics_df.filter(~is_in_dates(rejected_dates)),
        set(run_dates) - set(rejected_dates),
    )
    return rejected_dates


def _add_avg_and_loaded_at(
    sales: DataFrame, now: datetime, fill_averages: bool
) -> DataFrame:
    average = F.col("revenue") / F.col("orders_count") if fill_averages else F.lit(None)
    return sales.withColumns(
        {
            "avg_order_value": average.cast(AMOUNT_TYPE),
            "loaded_at": timestamp_literal(now),
        }
    )
