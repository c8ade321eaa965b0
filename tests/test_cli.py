"""Tests for the CLI, run in the shared test Spark session."""

import json
import re

import pytest

from daybook.cli import main
from daybook.plans.site import SiteLake
from daybook.sources.landing import LandingZone
from tests.odd_tables import write_tables
from tests.rows import (
    MONDAY,
    TUESDAY,
    WEDNESDAY,
    make_delivery_dfs,
    record,
    make_fact_order,
    tuples,
    values,
)


@pytest.fixture
def shop(spark, tmp_path):
    snapshot_metadata = {"record_no": 1, "snapshot_date": MONDAY}
    tables = {
        "order_history": [make_fact_order("a")],
        "order_deliveries": [
            {"delivery_id": 1, "run_date": TUESDAY},
            {"delivery_id": 2, "run_date": WEDNESDAY},
        ],
        "order_feed": [
            record("b", TUESDAY, delivery_id=1),
            record("c", WEDNESDAY, delivery_id=2, quantity=50),
        ],
        "seller_feed": [snapshot_metadata | {"id": "S1", "name": "North"}],
    }
    (tmp_path / "shop").mkdir()
    return write_tables(tmp_path / "shop", tables)


def test_job_commands_build_warehouse_queryable_in_sql(spark, shop, tmp_path):
    def run_cli(command, *options):
        return main(
            [
                command,
                "--warehouse",
                str(tmp_path / "warehouse"),
                "--catalog-prefix",
                "cli_",
                *options,
            ]
        )

    assert run_cli("init", "--history", f"{shop}/order_history.parquet") == 0
    assert run_cli("ingest", "--data", shop, "--dates", str(TUESDAY)) == 0
    assert run_cli("dimensions", "--data", shop, "--dates", str(TUESDAY)) == 0
    assert run_cli("aggregate", "--dates", f"{MONDAY}..{TUESDAY}") == 0
    assert values(
        spark.table("cli_analytics.seller_metrics").filter("seller_name = 'North'"),
        "dt",
    ) == [MONDAY, TUESDAY]

    assert run_cli("refresh", "--data", shop, "--rule", "no_bulk=quantity >= 50") == 1
    rule_sql = (
        "SELECT count(*) FROM cli_staging.orders WHERE quantity > 1 AND dt = '{{ ds }}'"
    )
    rules_path = tmp_path / "rules.json"
    rules_path.write_text(
        json.dumps([{"rule_no": 1, "rule_name": "singles", "rule_sql": rule_sql}])
    )
    assert (
        run_cli("check", "--sql-rules", str(rules_path), "--dates", str(TUESDAY)) == 0
    )
    assert (
        run_cli("check", "--sql-rules", str(rules_path), "--dates", str(WEDNESDAY)) == 1
    )
    assert run_cli("reload", "--dates", str(WEDNESDAY)) == 0
    assert values(spark.table("cli_dwh.fact_orders"), "order_id") == ["a", "b", "c"]

    assert run_cli("release", "2") == 0
    LandingZone(spark, str(tmp_path / "landing")).land(
        *make_delivery_dfs(spark, {4: (WEDNESDAY, [record("d", WEDNESDAY)])})
    )
    assert run_cli("watch", "--data", shop, "--landing", str(tmp_path / "landing")) == 0
    assert values(spark.table("cli_dwh.fact_orders"), "order_id") == ["a", "b", "d"]


def test_drift_command_reports_schema_drift_in_archived_payloads(
    spark, warehouse, capsys
):
    payloads = {
        1: (MONDAY, [record("a")]),
        2: (TUESDAY, [record("b", TUESDAY, status=None)]),
    }
    warehouse.raw.archive_orders(*make_delivery_dfs(spark, payloads))
    command = ["drift", "--warehouse", warehouse.location, "--catalog-prefix", "drift_"]
    assert main([*command, "--dates", str(MONDAY)]) == 0
    assert main(command) == 1
    assert re.search(
        rf"{TUESDAY}\W+status\W+absent\W+1\W+missing", capsys.readouterr().out
    )


def test_event_files_are_loaded_into_a_lake(spark, tmp_path):
    (tmp_path / "events_2025-06-09.csv").write_text("1,,click,,,,2025-06-09T10:00:00\n")
    assert (
        main(
            [
                "load-events",
                "--event-files",
                str(tmp_path),
                "--lake",
                str(tmp_path / "lake"),
            ]
        )
        == 0
    )
    assert tuples(
        SiteLake(spark, str(tmp_path / "lake")).file_events.read(), "id", "event_type"
    ) == [(1, "click")]


def test_query_command_prints_or_writes_results(spark, shop, tmp_path, capsys):
    assert main(["query", "seller_metrics", "--data", shop]) == 0
    assert "North" in capsys.readouterr().out
    assert (
        main(
            [
                "query",
                "daily_metrics",
                "--data",
                shop,
                "--output",
                str(tmp_path / "result"),
            ]
        )
        == 0
    )
    assert values(spark.read.parquet(str(tmp_path / "result")), "dt") == [MONDAY]


@pytest.mark.parametrize("dates", ["yesterday", "2025-01-07..2025-01-06"])
def test_invalid_dates_are_rejected_before_job_starts(tmp_path, dates):
    with pytest.raises(SystemExit):
        main(
            ["aggregate", "--warehouse", str(tmp_path / "warehouse"), "--dates", dates]
        )
    assert not (tmp_path / "warehouse").exists()
