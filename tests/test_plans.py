"""Tests for the physical plan properties that let queries scale to large tables."""

import re

import pytest

from daybook.operators.orders import get_delivery_orders
from daybook.operators.ownership import history_claims, id_uses
from daybook.plans.setup import load_history
from daybook.queries import checks, extracts, monitoring, sales, site
from daybook.queries.index import get_all_queries
from daybook.sources.dataset import Dataset
from tests.rows import MONDAY, TUESDAY, make_fact_order, table

REPORTS = [
    name
    for name in get_all_queries()
    if any(hasattr(module, name) for module in (sales, site, monitoring))
]


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", REPORTS)
def test_reports_avoid_python_udfs_and_non_equi_joins(spark, data_root, plan_of, name):
    plan = plan_of(get_all_queries()[name](spark, str(data_root / "sf0.001")))
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython|InPandas|InArrow|collect_list", plan
    )


def test_seller_metrics_use_column_pruning_and_partial_aggregation(
    spark, data_dir, plan_of
):
    plan = plan_of(sales.seller_metrics(spark, data_dir))
    assert (
        "ReadSchema: struct<seller_id:string,dt:date,total_amount:decimal(10,2)>"
        in plan
    )
    assert "partial_sum" in plan


def test_all_quality_rules_share_one_scan(spark, data_dir, plan_of):
    assert plan_of(checks.dq_report(spark, data_dir)).count("order_feed.parquet") == 1


def test_claims_and_violations_share_one_shuffle_on_order_id(spark, data_dir, plan_of):
    dataset = Dataset(spark, data_dir)
    orders = get_delivery_orders(dataset["order_deliveries"], dataset["order_feed"])
    id_uses_df = id_uses(orders, history_claims(dataset["order_history"]))
    assert plan_of(id_uses_df).count("hashpartitioning(order_id") == 1


def test_window_group_limit_is_applied_before_shuffle(spark, data_dir, plan_of):
    assert re.search(
        r"row_number\(\), 500, Partial",
        plan_of(extracts.limit_customers(spark, data_dir)),
    )


def test_dashboard_pushes_down_time_filter_to_every_scan(spark, data_dir, plan_of):
    pushed_filters = re.findall(
        "PushedFilters: .*", plan_of(monitoring.monitoring_dashboard(spark, data_dir))
    )
    assert pushed_filters and all(
        re.search(r"GreaterThan\w*\(sampled_at", filters) for filters in pushed_filters
    )


def test_event_payload_is_parsed_once(spark, data_dir, plan_of):
    assert plan_of(site.event_daily_engagement(spark, data_dir)).count("from_json") == 1


def test_daily_run_prunes_partitions_and_pushes_down_key_range(
    spark, warehouse, plan_of
):
    load_history(
        warehouse,
        table(
            spark,
            "order_history",
            [make_fact_order("a"), make_fact_order("b", TUESDAY)],
        ),
    )
    monday_df = warehouse.fact.read_dates([MONDAY])
    assert all(f"dt={MONDAY}" in path for path in monday_df.inputFiles())
    assert "LessThanOrEqual(order_id,a)" in plan_of(
        warehouse.order_claims.read_key_range(monday_df, "order_id")
    )
