"""Tests for reports, using inputs small enough to verify by hand."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from daybook.operators.dimensions import CUSTOMERS, PRODUCTS, SELLERS
from daybook.operators.orders import get_delivery_orders
from daybook.reports import audits, customers, freshness, monitoring, visits
from daybook.sources.frames import create_local_df
from tests.rows import (
    MONDAY,
    TUESDAY,
    WEDNESDAY,
    make_delivery_dfs,
    record,
    make_small_feeds,
    make_snapshot,
    make_fact_order,
    table,
    tuples,
)


def at(minutes, day=MONDAY):
    return datetime(day.year, day.month, day.day) + timedelta(minutes=minutes)


@pytest.fixture
def events(spark):
    def make_events_df(*rows):
        columns = ["user_id", "event_type", "created_at", "event_data"]
        return table(
            spark,
            "app_events",
            [dict(zip(columns, row, strict=False), id=n) for n, row in enumerate(rows)],
        )

    return make_events_df


@pytest.fixture
def samples(spark):
    def make_samples_df(readings_by_metric):
        rows = [
            {
                "metric": metric,
                "series": "a",
                "sampled_at": at(minute),
                "sample_value": value,
            }
            for metric, readings in readings_by_metric.items()
            for minute, value in readings.items()
        ]
        return table(spark, "monitor_samples", rows * 2)

    return make_samples_df


def test_session_ends_after_exactly_thirty_minutes_of_inactivity(events):
    first_user_events = [
        (1, "page_view", at(10)),
        (1, "purchase", at(39)),
        (1, "click", at(69)),
    ]
    events_df = events(*first_user_events, (2, "click", at(11)), (None, "click", at(1)))
    assert tuples(visits.sessionize_events(events_df)) == [
        (1, at(10), at(39), 2, 1, "page_view", "purchase"),
        (1, at(69), at(69), 1, 0, "click", "click"),
        (2, at(11), at(11), 1, 0, "click", "click"),
    ]


def test_funnel_counts_only_in_order_same_day_steps(events):
    step_minutes_by_user = {
        1: (0, 100, 200),
        2: (0, 300, 200),
        3: (50, 0, 200),
        4: (0, 0, 200),
        5: (0, 1, 1440),
    }
    steps = [
        (user, step, at(minute))
        for user, minutes in step_minutes_by_user.items()
        for step, minute in zip(
            ("page_view", "click", "purchase"), minutes, strict=True
        )
    ]
    assert tuples(visits.purchase_funnel(events(*steps))) == [(MONDAY, 5, 3, 1, 0.2)]


def test_product_conversion_uses_only_dates_with_views_and_orders(spark, events):
    page_views = [
        *[(1, MONDAY, "/p/P1")] * 2,
        (None, MONDAY, "/p/p1"),
        (2, MONDAY, "/p/"),
        (2, TUESDAY, "/p/P1"),
    ]
    events_df = events(
        *[
            (user, "page_view", at(0, day), f'{{"page": "{page}"}}')
            for user, day, page in page_views
        ]
    )
    orders = [
        make_fact_order("a"),
        make_fact_order("b", product_id="P2"),
        make_fact_order("c", WEDNESDAY),
    ]
    products_df = PRODUCTS.current(make_small_feeds(spark)["product_feed"])
    assert tuples(
        visits.product_conversion(
            events_df, table(spark, "order_history", orders), products_df
        )
    ) == [
        (date(2025, 1, 1), "P1", "tools", 2, 1, 1, 10, 0.5),
        (date(2025, 1, 1), "P2", "garden", 0, 0, 1, 10, None),
        (date(2025, 1, 1), "p1", None, 1, 0, 0, 0, 0.0),
    ]


def test_mean_task_duration_handles_counter_resets_and_window_bounds(samples):
    duration_sums = {0: 0, 1: 1e17, 2: 8, 4: 10, 7: 14, 8: 18, 11: 3}
    task_counts = {0: 0, 1: 4, 2: 8, 4: 10, 7: 14, 8: 18, 9: 19, 11: 20}
    counters_df = samples(
        {monitoring.DURATION_SUM: duration_sums, monitoring.DURATION_COUNT: task_counts}
    )
    stats_by_time = {
        row[1]: row[2:] for row in tuples(monitoring.mean_task_duration(counters_df))
    }
    assert stats_by_time.keys() == set(map(at, duration_sums))
    assert [stats_by_time[at(n)] for n in (0, 7, 8, 11)] == [
        (1, 0, 0, None),
        (2, 4, 4, 1),
        (3, 8, 8, 1),
        (3, 7, 6, 7 / 6),
    ]


def test_dashboard_panels_and_latest_values(samples):
    samples_df = samples(
        {
            monitoring.HEARTBEAT: {0: 1, 30: 2, 90: 3},
            monitoring.IMPORT_ERRORS: {40: 0, 80: 2, 95: None},
        }
    )
    assert tuples(monitoring.dashboard_panels(samples_df).drop("series")) == [
        (monitoring.IMPORT_ERRORS, at(80), 2, True),
        (monitoring.HEARTBEAT, at(30), 2, False),
        (monitoring.HEARTBEAT, at(90), 3, False),
    ]
    latest = tuples(
        monitoring.latest_values(samples_df), "sample_value", "age_seconds", "alarm"
    )
    assert latest == [(2, 600, True), (3, 0, False)]


def test_hourly_task_counts_handle_gaps_and_counter_resets(samples):
    counters_df = samples(
        {
            monitoring.SUCCESSES: {0: 10, 50: 13, 130: 2, 140: 9},
            monitoring.FAILURES: {0: 1, 59: 2},
        }
    )
    hourly_counts = tuples(monitoring.hourly_task_counts(counters_df).drop("series"))
    assert hourly_counts == [(at(0), 3, 1, 0, 0.25), (at(120), 9, 0, 1, 0)]


def test_detects_stalls_when_heartbeat_is_unchanged_or_missing(samples):
    heartbeats_df = samples(
        {monitoring.HEARTBEAT: {0: 1, 1: 2, 14: 2, 16: 3, 30: 4, 33: 4}}
    )
    assert tuples(monitoring.heartbeat_stalls(heartbeats_df).drop("series")) == [
        (at(1), at(16), 900, 1, True),
        (at(16), at(30), 840, 0, True),
        (at(30), at(33), 180, 1, False),
    ]


def test_replay_is_compared_with_previous_version(spark):
    history_df = table(
        spark,
        "order_history",
        [make_fact_order("same"), make_fact_order("dearer"), make_fact_order("gone")],
    )
    replay = [
        record("same"),
        record("same"),
        record("dearer", total="12.5"),
        record("new", total="3"),
    ]
    payloads = {
        1: (MONDAY, replay),
        2: (TUESDAY, [record("first", TUESDAY)]),
        3: (MONDAY, replay[:3]),
    }
    changes_df = audits.replay_changes(*make_delivery_dfs(spark, payloads), history_df)
    assert tuples(
        changes_df, "delivery_id", "order_id", "change_type", "amount_delta"
    ) == [
        (1, "dearer", "changed", Decimal("2.5")),
        (1, "gone", "removed", -10),
        (1, "new", "added", 3),
        (3, "new", "removed", -3),
    ]


def test_off_date_orders_are_matched_against_history_and_order_date_deliveries(spark):
    off_date_records = [
        record("stored"),
        record("replayed"),
        record("lost"),
        record("early", WEDNESDAY),
    ]
    deliveries_df, records_df = make_delivery_dfs(
        spark, {1: (TUESDAY, off_date_records), 2: (MONDAY, [record("replayed")])}
    )
    result_df = audits.off_date_orders(
        deliveries_df,
        records_df,
        table(spark, "order_history", [make_fact_order("stored")]),
    )
    assert tuples(result_df) == [
        (1, MONDAY, TUESDAY, 1, 3, 30, 1),
        (1, WEDNESDAY, TUESDAY, -1, 1, 10, 1),
    ]


def test_revenue_is_attributed_to_unknown_and_uncategorised_dimension_members(spark):
    feeds = make_small_feeds(spark, second_category=None)
    sellers_df = SELLERS.current(feeds["seller_feed"])
    products_df = PRODUCTS.current(feeds["product_feed"])
    unmatched_orders = [
        make_fact_order("b", total="2", seller_id="S9", product_id="P2"),
        make_fact_order("c", total="4", product_id="P9"),
    ]
    orders_df = table(
        spark, "order_history", [make_fact_order("a", total="1"), *unmatched_orders]
    )
    assert tuples(
        audits.revenue_reconciliation(orders_df, sellers_df, products_df)
    ) == [(MONDAY, 7, 5, 2, 1, 2, 4)]
    assert tuples(audits.unknown_members(orders_df, SELLERS, sellers_df)) == [
        ("seller", "S9", 1, 2, MONDAY, MONDAY)
    ]


def test_load_timeliness_classifies_dates_as_late_missing_or_on_time(spark):
    loads = [(MONDAY, at(360, TUESDAY)), (MONDAY, at(450, TUESDAY)), (WEDNESDAY, None)]
    orders_df = table(
        spark,
        "order_history",
        [make_fact_order("a", day, loaded_at=loaded_at) for day, loaded_at in loads],
    )
    assert tuples(freshness.load_timeliness(orders_df)) == [
        (MONDAY, 2, 1, 0, 7.5, "late"),
        (TUESDAY, 0, 0, 0, None, "missing"),
        (WEDNESDAY, 1, 0, 1, None, "on_time"),
    ]


def test_volume_drift_uses_same_weekday_baseline(spark):
    counts_by_weeks_ago = {1: 4, 2: 3, 3: 9, 5: 50}
    history = [
        make_fact_order("a", MONDAY - timedelta(weeks=weeks_ago))
        for weeks_ago, count in counts_by_weeks_ago.items()
        for _ in range(count)
    ]
    payloads = {
        1: (MONDAY, [record("a"), record("late", TUESDAY)]),
        2: (MONDAY, [record("a")] * 6),
        3: (TUESDAY, []),
    }
    deliveries_df, records_df = make_delivery_dfs(spark, payloads)
    orders_df = get_delivery_orders(deliveries_df, records_df)
    history_df = table(spark, "order_history", history)
    assert tuples(freshness.volume_drift(deliveries_df, orders_df, history_df)) == [
        (1, MONDAY, 1, 4, -0.75, True),
        (2, MONDAY, 6, 4, 0.5, False),
        (3, TUESDAY, 0, None, None, False),
    ]


def test_blocked_date_falls_back_to_last_passing_delivery_or_history(spark):
    verdict_rows = [
        (1, MONDAY, "pass"),
        (2, MONDAY, "fail"),
        (3, TUESDAY, "rejected"),
        (4, WEDNESDAY, "pass"),
    ]
    orders_df = get_delivery_orders(
        *make_delivery_dfs(
            spark, {n: (day, [record("a", day)] * n) for n, day, _ in verdict_rows}
        )
    )
    history_df = table(
        spark,
        "order_history",
        [make_fact_order("m", total="5"), make_fact_order("t", TUESDAY, "7")],
    )
    verdicts_df = create_local_df(
        spark, verdict_rows, "delivery_id long, run_date date, verdict string"
    )
    assert tuples(freshness.find_blocked_dates(verdicts_df, orders_df, history_df)) == [
        (MONDAY, 2, "fail", 2, 20, 1, 1, 10),
        (TUESDAY, 3, "rejected", 3, 30, None, 1, 7),
    ]


def test_site_users_match_all_customers_with_same_email(spark):
    # The email addresses are synthetic.
    emails = {"C1": "Ann@shop.example", "C2": "ann@shop.example", "C3": ""}
    customers_df = CUSTOMERS.current(
        make_snapshot(
            spark,
            "customer_feed",
            [
                {"id": customer_id, "email": email}
                for customer_id, email in emails.items()
            ],
        )
    )
    users_df = table(
        spark,
        "app_users",
        [{"id": 1, "email": "ANN@shop.example"}, {"id": 2, "email": ""}],
    )
    orders_df = table(
        spark,
        "order_history",
        [
            make_fact_order(customer_id, customer_id=customer_id)
            for customer_id in emails
        ],
    )
    assert tuples(customers.match_site_users(users_df, customers_df, orders_df)) == [
        (1, "C1", 2, 2, 20),
        (2, None, 0, 0, 0),
    ]
