"""Tests that approximate queries stay within their error bounds of the exact results."""

from bisect import bisect_left, bisect_right

import pytest

from daybook.queries import checks, customers, sales, sql
from tests.compare import connect_duckdb


@pytest.fixture(params=["sample", "odd"])
def folder(request, data_root, odd_dir):
    return str(data_root / "sf0.1") if request.param == "sample" else odd_dir


def pair_with_exact_results(approx_df, exact_result):
    return list(
        zip(sorted(approx_df.collect()), sorted(exact_result.fetchall()), strict=True)
    )


def assert_close_counts(pairs):
    """Assert that at least 95% of the (estimate, exact) pairs are within 5% or 2, and all are within 15% or 5."""
    assert all(
        abs(estimate - exact) <= max(0.15 * exact, 5) for estimate, exact in pairs
    )
    assert (
        sum(abs(estimate - exact) <= max(0.05 * exact, 2) for estimate, exact in pairs)
        >= 0.95 * len(pairs)
        > 0
    )


def test_active_customers(spark, folder):
    exact_result = connect_duckdb(folder).sql("""
        SELECT w.dt, days, count(*), count(DISTINCT customer_id)
        FROM (SELECT DISTINCT dt, unnest([1, 7, 30]) AS days FROM order_history) w
        JOIN order_history o ON o.dt <= w.dt AND o.dt > w.dt - days GROUP BY ALL
    """)
    row_pairs = pair_with_exact_results(
        customers.approx_active_customers(spark, folder), exact_result
    )
    assert all(
        approx[:3] == exact[:3] and 1 <= approx.active_customers <= approx.orders_count
        for approx, exact in row_pairs
    )
    assert_close_counts([(approx[3], exact[3]) for approx, exact in row_pairs])


def test_feed_profile(spark, folder):
    exact_result = connect_duckdb(folder).sql("""
        SELECT delivery_id, name, count(*), count(*) - count(cell), count(DISTINCT cell)
        FROM (SELECT delivery_id, COLUMNS(* EXCLUDE (delivery_id))::VARCHAR FROM order_feed)
        UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(* EXCLUDE (delivery_id)))) GROUP BY ALL
    """)
    row_pairs = pair_with_exact_results(
        checks.approx_feed_profile(spark, folder), exact_result
    )
    assert all(
        approx[:4] == exact[:4] and (approx[4] == 0) == (exact[4] == 0)
        for approx, exact in row_pairs
    )
    assert_close_counts([(approx[4], exact[4]) for approx, exact in row_pairs])


def test_heavy_hitters(spark, folder):
    exact_result = connect_duckdb(folder).sql("""
        SELECT (replace(name, '_id', ''), id), count(*)
        FROM order_history UNPIVOT (id FOR name IN (seller_id, product_id, customer_id)) GROUP BY ALL
    """)
    exact_counts = dict(exact_result.fetchall())
    total_orders = sum(exact_counts.values()) / 3
    estimates = {
        row[:2]: row.estimated_orders
        for row in sales.approx_heavy_hitters(spark, folder).collect()
    }
    assert {
        key for key, count in exact_counts.items() if count >= 0.005 * total_orders
    } <= estimates.keys()
    assert all(exact_counts[key] >= 0.004 * total_orders for key in estimates)
    assert all(
        abs(estimate - exact_counts[key]) <= 0.001 * total_orders
        for key, estimate in estimates.items()
    )


def test_order_value_quantiles(spark, folder):
    query = sql.expand_subqueries("""
        SELECT (date_trunc('month', dt)::DATE, category), list(total_amount ORDER BY total_amount)
        FROM order_history LEFT JOIN ($products) USING (product_id) GROUP BY ALL
    """)
    amounts_by_group = dict(connect_duckdb(folder).sql(query).fetchall())
    rows = sales.approx_order_value_quantiles(spark, folder).collect()
    assert len(rows) == len(amounts_by_group)
    for month, category, count, *estimates in rows:
        amounts = amounts_by_group[month, category]
        assert count == len(amounts) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            min_rank = bisect_left(amounts, estimate) + 1
            max_rank = bisect_right(amounts, estimate)
            tolerance = 0.005 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * count <= max_rank + tolerance
            )
