"""Tests for resolving which run date owns an order ID, using hand-computed expected results."""

from datetime import date

import pytest

from daybook.operators.ownership import id_uses, key_violations
from daybook.sources.frames import create_local_df
from tests.rows import MONDAY, TUESDAY, tuples

PAST_DATE = date(2025, 1, 1)


@pytest.fixture(scope="module")
def orders(spark):
    rows = [
        *[("replayed", delivery_id, MONDAY, True) for delivery_id in (1, 3)],
        *[("thrice", 1, MONDAY, True)] * 3,
        *[(None, 1, MONDAY, True)] * 2,
        ("taken", 1, MONDAY, True),
        ("taken", 2, TUESDAY, True),
        ("taken", 3, MONDAY, True),
        ("misdated first", 1, MONDAY, False),
        ("misdated first", 2, TUESDAY, True),
        ("misdated first", 3, MONDAY, True),
        ("stored", 2, TUESDAY, True),
        ("claimed by a higher id", 1, MONDAY, True),
    ]
    return create_local_df(
        spark,
        rows,
        "order_id string, delivery_id bigint, run_date date, on_date boolean",
    )


@pytest.fixture(scope="module")
def claims(spark):
    rows = [
        ("stored", None, PAST_DATE),
        ("stored", 0, TUESDAY),
        ("claimed by a higher id", 9, TUESDAY),
    ]
    return create_local_df(
        spark, rows, "order_id string, delivery_id bigint, run_date date"
    )


def test_order_id_is_owned_by_date_of_first_claim(orders, claims):
    assert tuples(key_violations(orders, claims)) == [
        (1, "claimed by a higher id", MONDAY, 1, TUESDAY, False, True),
        (1, "thrice", MONDAY, 3, None, True, False),
        (2, "stored", TUESDAY, 1, PAST_DATE, False, True),
        (2, "taken", TUESDAY, 1, MONDAY, False, True),
        (3, "misdated first", MONDAY, 1, TUESDAY, False, True),
    ]


def test_violation_report_matches_ids_rejected_by_validation(orders, claims):
    reported, rejected = (
        check(orders, claims).filter("foreign_day")
        for check in (key_violations, id_uses)
    )
    columns = "delivery_id", "order_id", "owner_date"
    assert tuples(reported, *columns) == tuples(rejected, *columns)
