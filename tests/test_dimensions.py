"""Tests for the dimension load job."""

import json
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from daybook.operators.dimensions import SELLERS
from daybook.plans.dimensions import add_dates, build_dimensions, upsert_dimension
from daybook.sources.frames import create_dates_df
from tests.rows import (
    MONDAY,
    TUESDAY,
    WEDNESDAY,
    make_small_feeds,
    make_snapshot,
    tuples,
    values,
)


def test_upsert_applies_latest_record_including_nulls_and_never_deletes(
    spark, warehouse
):
    first_batch = [{"id": f"S{n}", "name": "North", "country": "FR"} for n in (1, 2, 3)]
    upsert_dimension(
        warehouse, SELLERS, make_snapshot(spark, "seller_feed", first_batch)
    )
    second_batch = [
        first_batch[0],
        {"id": "S1", "name": "North"},
        first_batch[2],
        {"id": "S4", "name": "West"},
    ]
    second_batch = make_snapshot(spark, "seller_feed", second_batch, TUESDAY)

    assert tuples(
        upsert_dimension(warehouse, SELLERS, second_batch).members,
        "seller_id",
        "country",
        "action",
    ) == [
        ("S1", None, "updated"),
        ("S2", "FR", "kept"),
        ("S3", "FR", "unchanged"),
        ("S4", None, "inserted"),
    ]
    assert set(
        values(upsert_dimension(warehouse, SELLERS, second_batch).members, "action")
    ) == {"kept", "unchanged"}
    assert warehouse.dimension("seller").read().columns == [
        "seller_id",
        "name",
        "country",
        "joined_date",
    ]


def test_older_snapshot_does_not_overwrite_but_corrected_snapshot_does(
    spark, warehouse
):
    def upsert_sellers(snapshot_date, **names_by_id):
        snapshot_df = make_snapshot(
            spark,
            "seller_feed",
            [
                {"id": seller_id, "name": name}
                for seller_id, name in names_by_id.items()
            ],
            snapshot_date,
        )
        return tuples(
            upsert_dimension(warehouse, SELLERS, snapshot_df).members,
            "seller_id",
            "name",
            "action",
        )

    upsert_sellers(TUESDAY, S2="South", S1="New")
    rows_after_backfill = upsert_sellers(MONDAY, S1="Old", S3="Gone")
    assert rows_after_backfill == [
        ("S1", "New", "kept"),
        ("S2", "South", "kept"),
        ("S3", "Gone", "inserted"),
    ]
    assert upsert_sellers(TUESDAY, S1="Corrected")[0] == ("S1", "Corrected", "updated")


def test_invalid_records_are_quarantined_until_snapshot_is_corrected(spark, warehouse):
    records = [
        {"id": "S1", "name": "North"},
        {"id": "S1"},
        {"id": "S2", "name": "n" * 101},
    ]
    report = upsert_dimension(
        warehouse, SELLERS, make_snapshot(spark, "seller_feed", records)
    )
    assert (report.records, report.quarantined) == (3, 2)
    assert tuples(report.members, "seller_id", "name") == [("S1", "North")]
    quarantined_by_reason = {
        row.reason: json.loads(row.record)
        for row in warehouse.quarantine("seller").read().collect()
    }
    assert quarantined_by_reason == {"missing": records[1], "too_long": records[2]}

    upsert_dimension(
        warehouse, SELLERS, make_snapshot(spark, "seller_feed", records[:1])
    )
    assert warehouse.quarantine("seller").read().isEmpty()


def test_add_dates_does_not_overwrite_existing_rows(spark, warehouse):
    add_dates(warehouse, create_dates_df(spark, [MONDAY]))
    warehouse.dimension("date").update(
        lambda existing_df: existing_df.withColumn("year", F.lit(1999))
    )
    dates_df = add_dates(warehouse, create_dates_df(spark, [MONDAY, WEDNESDAY]))
    assert tuples(dates_df) == [
        (MONDAY, 1999, 1, 0, False),
        (WEDNESDAY, 2025, 1, 2, True),
    ]


def test_readiness_is_logged_only_after_all_dimensions_load(spark, warehouse):
    feeds = make_small_feeds(spark)
    run_dates_df = create_dates_df(spark, [MONDAY])
    now = datetime(2025, 1, 7, 3)
    failing_df = feeds["product_feed"].withColumn(
        "name", F.raise_error("made-up outage").cast("string")
    )
    with pytest.raises(Exception, match="made-up outage"):
        build_dimensions(
            warehouse, feeds | {"product_feed": failing_df}, run_dates_df, now
        )
    assert warehouse.dimension_log.read().isEmpty()

    build_dimensions(warehouse, feeds, run_dates_df, now)
    log_rows = tuples(warehouse.dimension_log.read())
    assert log_rows == [
        ("customer", 1, 0, now),
        ("product", 2, 0, now),
        ("seller", 2, 0, now),
    ]
    assert values(warehouse.dimension("seller").read(), "seller_id") == ["S1", "S2"]
