"""Tests for the metric tables and end-to-end refresh, using a warehouse small enough to verify by hand."""

from datetime import datetime
from decimal import Decimal

import pytest

from daybook.plans import refresh
from daybook.plans.aggregates import aggregate_metrics
from daybook.plans.refresh import refresh_warehouse, refused_dates, retry_rejected_dates
from tests.rows import (
    MONDAY,
    TUESDAY,
    WEDNESDAY,
    make_delivery_dfs,
    record,
    make_small_feeds,
    tuples,
    values,
)

NOW = datetime(2025, 1, 8, 1, 30)
MONDAY_ORDERS = [
    record("1", total="20.00", quantity=2),
    record("2", total="15.51", customer_id="C2", product_id="P2", status="pending"),
    record("3", total="30.00", quantity=3, seller_id="S2"),
    record(
        "4", total="4.50", seller_id="unknown", customer_id="C3", product_id="unknown"
    ),
]
PAYLOADS = {
    1: (MONDAY, MONDAY_ORDERS),
    2: (TUESDAY, [record("5", TUESDAY, "62.00")]),
    3: (WEDNESDAY, []),
}


def run(warehouse, payloads, feeds=None):
    feeds = feeds or make_small_feeds(warehouse.spark)
    return refresh_warehouse(
        warehouse, *make_delivery_dfs(warehouse.spark, payloads), feeds, now=NOW
    )


def test_refresh_populates_all_metric_tables(warehouse):
    report = run(warehouse, PAYLOADS)
    assert (report.refreshed_dates, report.needs_attention) == (
        [MONDAY, TUESDAY, WEDNESDAY],
        False,
    )
    assert tuples(warehouse.metrics("daily").read()) == [
        (MONDAY, 4, 7, Decimal("70.01"), 17.5025),
        (TUESDAY, 1, 1, Decimal("62.00"), 62.0),
    ]
    assert tuples(warehouse.metrics("seller").read_dates([MONDAY])) == [
        (MONDAY, "S1", "North", 2, Decimal("35.51"), None, NOW),
        (MONDAY, "S2", "South", 1, Decimal("30.00"), None, NOW),
    ]
    assert tuples(warehouse.metrics("category").read_dates([MONDAY])) == [
        (MONDAY, "garden", 1, Decimal("15.51"), None, NOW),
        (MONDAY, "tools", 2, Decimal("50.00"), None, NOW),
    ]
    assert tuples(warehouse.metrics("customer").read()) == [
        (MONDAY, 3),
        (TUESDAY, 1),
        (WEDNESDAY, 0),
    ]

    aggregate_metrics(warehouse, [MONDAY], fill_averages=True)
    assert values(warehouse.metrics("seller").read(), "avg_order_value") == [
        None,
        Decimal("17.76"),
        Decimal("30.00"),
    ]


def test_empty_replay_clears_date_and_rejected_date_retains_category_metrics(
    spark, warehouse
):
    run(warehouse, PAYLOADS)
    replays = {4: (MONDAY, MONDAY_ORDERS[:2]), 5: (TUESDAY, [])}
    report = run(
        warehouse, PAYLOADS | replays, make_small_feeds(spark, second_category=None)
    )

    assert (report.refreshed_dates, report.refused_dates) == (
        [MONDAY, TUESDAY],
        [MONDAY],
    )
    assert tuples(warehouse.metrics("daily").read(), "dt", "orders_count") == [
        (MONDAY, 2)
    ]
    assert tuples(warehouse.metrics("seller").read(), "dt", "seller_id") == [
        (MONDAY, "S1")
    ]
    assert tuples(warehouse.metrics("category").read(), "dt", "orders_count") == [
        (MONDAY, 1),
        (MONDAY, 2),
    ]


def test_rejected_date_is_backfilled_once_product_has_category(spark, warehouse):
    assert run(
        warehouse, {1: PAYLOADS[1]}, make_small_feeds(spark, second_category=None)
    ).refused_dates == [MONDAY]
    assert retry_rejected_dates(warehouse, NOW) == [MONDAY]
    assert warehouse.metrics("category").read().isEmpty()

    report = run(warehouse, {3: PAYLOADS[3]})
    assert (report.refreshed_dates, report.refused_dates, refused_dates(warehouse)) == (
        [WEDNESDAY],
        [],
        [],
    )
    assert tuples(warehouse.metrics("category").read(), "dt", "category") == [
        (MONDAY, "garden"),
        (MONDAY, "tools"),
    ]


def test_downstream_stages_are_skipped_when_no_delivery_passes(warehouse):
    assert (
        run(warehouse, {1: (MONDAY, [record("1", quantity=0)])}).refreshed_dates == []
    )
    assert warehouse.dimension("seller").read().isEmpty()
    assert warehouse.metrics("customer").read().isEmpty()


@pytest.mark.parametrize("stage", ["build_dimensions", "aggregate_metrics"])
def test_refresh_resumes_after_stage_failure(warehouse, monkeypatch, stage):
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(refresh, stage, lambda *_, **__: 1 / 0)
        run(warehouse, PAYLOADS)

    report = run(warehouse, PAYLOADS)
    assert (report.ingest.promoted_dates, report.refreshed_dates) == (
        [],
        [MONDAY, TUESDAY, WEDNESDAY],
    )
    assert values(warehouse.metrics("daily").read(), "orders_count") == [1, 4]
    assert run(warehouse, PAYLOADS).refreshed_dates == []
