"""Tests for daily order ingestion: validation, staging, promotion, replays and restarts."""

import json
from collections import Counter
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal
from pathlib import Path
from random import Random

import pytest

from daybook.operators.quality import ORDER_RULES, Rule
from daybook.operators.sql_rules import SqlRule
from daybook.plans import ingest
from daybook.plans.ingest import ingest_orders, release_delivery
from daybook.plans.reload import reload_payloads, read_uploaded_payloads
from daybook.plans.setup import load_history
from daybook.sources.frames import create_local_df
from daybook.warehouse import Warehouse
from tests.odd_tables import generate_deliveries, generate_order_history
from tests.rows import (
    MONDAY,
    TUESDAY,
    WEDNESDAY,
    make_delivery_dfs,
    get_input_paths,
    record,
    make_fact_order,
    table,
    tuples,
    values,
)

NEXT_MONTH = date(2025, 2, 1)


def run(warehouse, payloads, today=WEDNESDAY, **options):
    return ingest_orders(
        warehouse, *make_delivery_dfs(warehouse.spark, payloads), today=today, **options
    )


def get_delivery_verdicts(warehouse):
    return dict(tuples(warehouse.delivery_log.read(), "delivery_id", "verdict"))


def test_invalid_deliveries_are_blocked_and_alerts_list_reasons(warehouse):
    report = run(
        warehouse,
        {
            1: (MONDAY, [record("a", total="0.005")]),
            2: (
                MONDAY,
                [
                    record("a", status="  "),
                    record("b", quantity=0),
                    record("c", total="0.004"),
                ],
            ),
            3: (
                MONDAY,
                [record(None), record("a" * 31), record("b", total="99999999.995")],
            ),
            4: (MONDAY, [record("b"), record("b")]),
            5: (TUESDAY, [record("c", TUESDAY)]),
        },
    )
    assert (
        report.promoted_dates,
        report.blocked_deliveries,
        report.needs_attention,
    ) == ([MONDAY], 4, True)
    assert tuples(warehouse.alerts.read(), "delivery_id", "verdict", "reasons") == [
        (2, "fail", ["not_empty_status", "quantity_positive", "total_amount_positive"]),
        (3, "rejected", ["missing", "too_long", "overflow"]),
        (4, "rejected", ["repeated_id"]),
        (5, "rejected", ["id_of_other_day"]),
    ]
    assert tuples(
        warehouse.delivery_log.read(), "delivery_id", "rules_passed", "staged_rows"
    )[:3] == [
        (1, 5, 1),
        (2, 2, 3),
        (3, None, 0),
    ]
    assert Counter(values(warehouse.quality_report.read(), "status")) == {
        "OK": 7,
        "FAIL": 3,
    }
    assert tuples(warehouse.fact.read(), "order_id", "total_amount") == [
        ("a", Decimal("0.01"))
    ]
    assert values(warehouse.staging.read(), "order_id") == ["a", "b", "c"]
    assert values(warehouse.raw.read_orders([MONDAY]), "id") == ["b", "b"]


def test_empty_replay_clears_only_its_own_partition(spark, warehouse):
    history_loaded_at = datetime(2025, 1, 7, 1)
    now = datetime(2025, 1, 8, 2)
    history = table(
        spark,
        "order_history",
        [
            make_fact_order("a"),
            make_fact_order("b", TUESDAY, loaded_at=history_loaded_at),
        ],
    )
    assert load_history(warehouse, history) == 2
    run(
        warehouse,
        {1: (MONDAY, [record("a")]), 2: (WEDNESDAY, [record("c", WEDNESDAY)])},
        now=now,
    )
    run(warehouse, {3: (MONDAY, [])})

    assert load_history(warehouse, history) == 0
    assert tuples(warehouse.fact.read(), "order_id", "loaded_at") == [
        ("b", history_loaded_at),
        ("c", now),
    ]
    assert tuples(warehouse.staging.read(), "order_id", "loaded_at") == [("c", now)]
    assert values(warehouse.raw.read_orders(), "id") == ["c"]


def test_future_dated_order_blocks_later_runs_until_due_or_released(warehouse):
    run(warehouse, {1: (MONDAY, [record("a"), record("ahead", NEXT_MONTH)])})
    run(warehouse, {2: (TUESDAY, [record("b", TUESDAY)])})
    run(warehouse, {3: (TUESDAY, [record("b", TUESDAY)])}, today=NEXT_MONTH)
    release_delivery(warehouse, 1)
    run(warehouse, {4: (MONDAY, [record("a")])})
    assert get_delivery_verdicts(warehouse) == {
        1: "fail",
        2: "fail",
        3: "pass",
        4: "pass",
    }
    assert values(warehouse.fact.read(), "order_id") == ["a", "b"]


def test_out_of_order_runs_keep_unique_ids_and_latest_version(warehouse):
    payloads = {1: (MONDAY, [record("a")]), 3: (TUESDAY, [record("a", TUESDAY)])}
    run(warehouse, payloads, run_dates=[TUESDAY])
    assert get_delivery_verdicts(warehouse) == {3: "pass"}
    run(warehouse, payloads | {2: (TUESDAY, [record("older", TUESDAY)])})
    assert get_delivery_verdicts(warehouse) == {1: "rejected", 2: "pass", 3: "pass"}
    assert tuples(warehouse.fact.read(), "order_id", "dt") == [("a", TUESDAY)]
    assert values(warehouse.raw.read_orders([TUESDAY]), "id") == ["a"]


def test_delivery_id_cannot_be_reused_for_another_date(warehouse):
    log_entry = (1, MONDAY, "pass", 0, 0, 0, 5, [], None)
    warehouse.delivery_log.upsert(
        create_local_df(warehouse.spark, [log_entry], warehouse.delivery_log.schema),
        ["delivery_id"],
    )
    with pytest.raises(ValueError, match="delivery 1 has been loaded before"):
        run(warehouse, {1: (TUESDAY, [])})


@pytest.mark.parametrize(
    ("rules", "quantity", "verdict"),
    [((), 0, "pass"), ((*ORDER_RULES, Rule("no_bulk", "quantity > 100")), 101, "fail")],
)
def test_quality_rules_are_configurable(warehouse, rules, quantity, verdict):
    run(warehouse, {1: (MONDAY, [record("a", quantity=quantity)])}, rules=rules)
    assert get_delivery_verdicts(warehouse) == {1: verdict}


def test_sql_rules_can_block_delivery(spark, warehouse):
    load_history(
        warehouse,
        table(spark, "order_history", [make_fact_order("a"), make_fact_order("b")]),
    )
    row_count_drop_sql = "SELECT count(*) - (SELECT count(*) FROM delivery) FROM fact_orders WHERE dt = '{{ ds }}'"
    rules = [
        *ORDER_RULES,
        SqlRule("never_shrinks", row_count_drop_sql),
        SqlRule("units", "SELECT -sum(quantity) FROM delivery"),
    ]
    run(
        warehouse,
        {
            1: (MONDAY, [record("a")]),
            2: (TUESDAY, [record("c", TUESDAY)]),
            3: (WEDNESDAY, []),
        },
        rules=rules,
    )

    assert get_delivery_verdicts(warehouse) == {1: "fail", 2: "pass", 3: "fail"}
    failures = tuples(
        warehouse.quality_report.read().filter("status != 'OK'"),
        "delivery_id",
        "rule_name",
        "status",
    )
    assert failures == [(1, "never_shrinks", "FAIL"), (3, "units", "ERROR")]
    assert values(warehouse.fact.read(), "order_id") == ["a", "b", "c"]


def test_archive_failure_is_reported_without_failing_load(spark, tmp_path):
    (tmp_path / "not-a-folder").touch()
    warehouse = Warehouse(
        spark, str(tmp_path / "warehouse"), raw_location=str(tmp_path / "not-a-folder")
    )
    report = run(warehouse, {1: (MONDAY, [record("a")])})
    assert "not-a-folder" in report.archive_error
    assert values(warehouse.fact.read(), "order_id") == ["a"]


def test_rerun_is_idempotent_after_failure_before_delivery_log_write(
    warehouse, monkeypatch
):
    payloads = {
        1: (MONDAY, [record("a"), record("late", TUESDAY)]),
        2: (TUESDAY, [record("late", TUESDAY)]),
    }
    payloads[3] = (WEDNESDAY, [record("ahead", NEXT_MONTH)])
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(ingest, "log_deliveries", lambda *_: 1 / 0)
        run(warehouse, payloads)

    assert run(warehouse, payloads).promoted_dates == [MONDAY, TUESDAY]
    assert run(warehouse, payloads).promoted_dates == []
    assert values(warehouse.fact.read(), "order_id") == ["a", "late"]
    assert values(warehouse.staging.read(), "order_id") == ["a", "ahead", "late"]
    assert tuples(
        warehouse.quality_report.read().filter("errors > 0"), "delivery_id", "errors"
    ) == [(3, 1)]


def test_interrupted_write_preserves_existing_staging_rows(spark, warehouse):
    run(warehouse, {1: (MONDAY, [record("a")])})
    late_payloads = {2: (TUESDAY, [record("b", TUESDAY), record("late", MONDAY)])}
    with pytest.raises(ZeroDivisionError):
        run(
            Warehouse(spark, warehouse.location, before_publish=lambda _: 1 / 0),
            late_payloads,
        )
    # Also simulate corruption of the uncommitted files left by the interrupted write.
    for path in set(
        map(str, Path(warehouse.staging.path).rglob("part-*"))
    ) - get_input_paths(warehouse.staging.read()):
        Path(path).write_bytes(b"torn")
    assert values(warehouse.staging.read(), "order_id") == ["a"]
    run(warehouse, late_payloads)
    assert values(warehouse.staging.read(), "order_id") == ["a", "b", "late"]


def test_source_records_are_scanned_at_most_five_times(spark, warehouse):
    run(warehouse, {1: (MONDAY, [record("a")])})
    deliveries, records = make_delivery_dfs(
        spark, {2: (TUESDAY, [record("b", TUESDAY), record("late", MONDAY)])}
    )
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    ingest_orders(
        warehouse,
        deliveries,
        records.mapInArrow(count_rows, records.schema),
        today=WEDNESDAY,
    )
    assert values(warehouse.staging.read(), "order_id") == ["a", "b", "late"]
    assert 0 < rows_read.value <= 5 * records.count()


def test_reload_uses_latest_valid_upload_per_date(spark, warehouse, tmp_path):
    def make_payload(order_id):
        return json.dumps(
            [record(order_id) | {"order_date": None, "date": str(MONDAY), "total": 10}]
        )

    load_history(
        warehouse,
        table(
            spark,
            "order_history",
            [make_fact_order("t", TUESDAY), make_fact_order("w", WEDNESDAY)],
        ),
    )
    # The malformed uploads are synthetic.
    uploads = {
        (MONDAY, 9): make_payload("old"),
        (MONDAY, 10): make_payload("new"),
        (MONDAY, 11): make_payload("broken")[:-1],
    }
    for (day, name), text in (
        uploads | {(TUESDAY, "orders"): "[]", (WEDNESDAY, "orders"): "["}
    ).items():
        (tmp_path / "orders" / f"dt={day}").mkdir(parents=True, exist_ok=True)
        (tmp_path / "orders" / f"dt={day}" / f"{name}.json").write_text(text)

    report = reload_payloads(
        warehouse, read_uploaded_payloads(spark, str(tmp_path)), today=WEDNESDAY
    )
    assert report.promoted_dates == [MONDAY, TUESDAY]
    assert values(warehouse.fact.read(), "order_id") == ["new", "w"]


def simulate_sequential_load(history, deliveries, records, today):
    """Return the verdicts, staging rows and fact rows expected from loading one delivery at a time."""
    fact = {
        order["order_id"]: (order["dt"], order["total_amount"]) for order in history
    }
    owner_dates = {order["order_id"]: order["dt"] for order in history}
    staging, verdicts, has_future_orders = {}, {}, False

    def round_total(order):
        return order["total"].quantize(Decimal("0.01"), ROUND_HALF_UP)

    def conforms_to_schema(order):
        if any(
            value is None
            for name, value in order.items()
            if name not in ("product", "unit_price")
        ):
            return False
        max_id_length = max(
            len(order[name])
            for name in ("id", "seller_id", "customer_id", "product_id")
        )
        return (
            max_id_length <= 30
            and len(order["status"]) <= 20
            and abs(round_total(order)) < 10**8
        )

    for delivery in deliveries:
        delivery_id, run_date = delivery["delivery_id"], delivery["run_date"]
        payload = [order for order in records if order["delivery_id"] == delivery_id]
        run_date_orders = [
            order for order in payload if order["order_date"] == run_date
        ]
        ids = [order["id"] for order in payload]
        keys_are_valid = len(set(ids)) == len(ids) and all(
            owner_dates.get(order_id, run_date) == run_date for order_id in ids
        )
        owner_dates = {order["id"]: run_date for order in run_date_orders} | owner_dates
        if not (keys_are_valid and all(map(conforms_to_schema, payload))):
            verdicts[delivery_id] = "rejected"
            continue
        staging = {key: row for key, row in staging.items() if row[0] != run_date}
        staging |= {
            order["id"]: (order["order_date"], round_total(order)) for order in payload
        }
        has_future_orders |= any(order["order_date"] > today for order in payload)
        passes_rules = all(
            order["quantity"] > 0
            and round_total(order) > 0
            and order["status"].strip(" ")
            for order in run_date_orders
        )
        verdicts[delivery_id] = (
            "pass" if passes_rules and not has_future_orders else "fail"
        )
        if verdicts[delivery_id] == "pass":
            fact = {key: row for key, row in fact.items() if row[0] != run_date}
            fact |= {key: row for key, row in staging.items() if row[0] == run_date}
    return verdicts, staging, fact


@pytest.mark.parametrize(("seed", "deliveries_per_run"), [(2, 60), (3, 15)])
def test_batched_ingestion_matches_sequential_load(
    spark, warehouse, seed, deliveries_per_run
):
    rng, today = Random(seed), date(2025, 6, 30)
    history = generate_order_history(rng)
    deliveries, records = generate_deliveries(rng, history, count=60)
    load_history(warehouse, table(spark, "order_history", history))
    for received_count in range(deliveries_per_run, 61, deliveries_per_run):
        received_deliveries = table(
            spark, "order_deliveries", deliveries[:received_count]
        )
        ingest_orders(
            warehouse,
            received_deliveries,
            table(spark, "order_feed", records),
            today=today,
        )

    verdicts, staging, fact = simulate_sequential_load(
        history, deliveries, records, today
    )
    assert set(verdicts.values()) == {"rejected", "fail", "pass"}
    assert get_delivery_verdicts(warehouse) == verdicts
    for target_table, expected in (
        (warehouse.staging, staging),
        (warehouse.fact, fact),
    ):
        rows = tuples(target_table.read(), "order_id", "dt", "total_amount")
        assert rows == sorted((key, *row) for key, row in expected.items())
