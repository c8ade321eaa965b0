"""Tests for repeated loads of event files, operational tables and hourly metrics."""

from datetime import date, datetime

import pytest

from daybook.functions.events import CSV_HEADER
from daybook.operators.events import flatten_payloads
from daybook.plans.site import (
    SiteLake,
    build_site_events,
    copy_source_tables,
    load_event_files,
    load_hourly_metrics,
)
from tests.rows import MONDAY, TUESDAY, table, tuples, values


@pytest.fixture
def lake(spark, tmp_path):
    return SiteLake(spark, str(tmp_path))


def make_csv_lines(spark, file_name, first_line_no, *lines):
    rows = [
        {"line_no": n, "file_name": file_name, "line_text": line}
        for n, line in enumerate(lines, first_line_no)
    ]
    return table(spark, "event_csv_lines", rows)


def test_corrected_event_moves_to_new_partition_and_is_not_reverted_by_replay(
    spark, lake
):
    original_df = make_csv_lines(
        spark, "a.csv", 1, CSV_HEADER, "", "1,,click,,,,2025-06-09T10:00:00", "too,few"
    )
    load_event_files(lake, original_df)
    load_event_files(
        lake, make_csv_lines(spark, "b.csv", 10, "01,7,purchase,,,,2025-06-10T10:00:00")
    )
    load_event_files(lake, original_df)
    assert tuples(lake.file_events.read(), "id", "event_type", "dt") == [
        (1, "purchase", date(2025, 6, 10))
    ]
    assert tuples(lake.bad_lines.read().drop("dt")) == [(4, "a.csv", "too,few")]


def test_long_quoted_field_is_not_truncated(spark, lake):
    page = 'a,"b' * 100_000
    escaped_page = page.replace('"', '""')
    load_event_files(
        lake,
        make_csv_lines(
            spark, "a.csv", 1, f'1,,click,"{escaped_page}",,,2025-06-09T10:00:00'
        ),
    )
    assert values(lake.file_events.read(), "page") == [page]


def test_copy_source_tables_is_idempotent(spark, lake):
    users_df = table(spark, "app_users", [{"id": 1, "username": "ann"}])
    events_df = table(
        spark,
        "app_events",
        [{"id": 5, "user_id": 1, "event_data": '{"page": "/a"}'}, {"id": 6}],
    )
    for _ in range(2):
        copy_source_tables(lake, users_df, events_df)
    assert tuples(lake.users.read()) == tuples(users_df)
    assert tuples(lake.events.read(), "event_id", "page", "username") == [
        (5, "/a", "ann"),
        (6, None, None),
    ]


def test_hourly_metrics_keep_latest_fetch_in_any_load_order_and_report_unknown_readings(
    spark, lake
):
    def load_metrics(fetch_day, *readings):
        columns = ["metric_date", "hour_of_day", "metric_type", "metric_value"]
        rows = [
            dict(
                zip(columns, row, strict=True), fetched_at=datetime(2025, 1, fetch_day)
            )
            for row in readings
        ]
        return load_hourly_metrics(lake, table(spark, "hourly_metrics", rows))

    assert (
        load_metrics(
            9,
            (MONDAY, 0, "errors", 1),
            (TUESDAY, 0, "errors", 2),
            (TUESDAY, 0, "api_calls", 10),
        )
        == 0
    )
    assert (
        load_metrics(
            10,
            (TUESDAY, 0, "errors", 3),
            (TUESDAY, 24, "errors", 4),
            (MONDAY, 1, "x", 5),
        )
        == 2
    )
    assert load_metrics(8, (TUESDAY, 0, "errors", 99)) == 0
    assert lake.hourly.read().count() == 48
    assert tuples(
        lake.hourly.read().dropna(subset="errors"), "errors", "error_rate"
    ) == [(1, None), (3, 0.3)]
    assert values(lake.unknown_readings.read(), "metric_value") == [4, 5]


def test_payload_fields_are_extracted_only_from_a_single_valid_json_object(spark):
    # The malformed payloads are synthetic.
    invalid = [
        '{"page":"/a"}]}',
        '{"page":"/a","duration_ms":5}] junk {}',
        '{"page":"/a"},{"seal":"0"}]',
        "",
        None,
    ]
    invalid += [
        '{"page":"/a"},{}',
        '[{"page":"/a"}]',
        '{"page":"/a"} x',
        '{"page":"/a"',
        '{"page":"/a","b":[1',
    ]
    valid = [
        ' {"page":"/a","duration_ms":5}\n',
        '{"seal":{"page":"]"},"duration_ms":"5","page":"\\/a"}',
    ]
    events_df = table(
        spark,
        "app_events",
        [{"id": n, "event_data": payload} for n, payload in enumerate(invalid + valid)],
    )
    parsed_fields = [
        row[1:]
        for row in tuples(flatten_payloads(events_df), "id", "page", "duration_ms")
    ]
    assert parsed_fields == [(None, None)] * len(invalid) + [("/a", 5)] * len(valid)


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 1, 0, 1)])
def test_site_events_merge_is_independent_of_load_order(spark, lake, order):
    noon = datetime(2025, 6, 9, 12)
    next_day = datetime(2025, 6, 10, 12)
    click = {
        "user_id": 7,
        "event_type": "click",
        "event_data": '{"page": "/a"}',
        "created_at": noon,
    }
    first_lines = [
        "2,7,click,,,tv,2025-06-09T12:00:00",
        "5,,old,,,,2025-06-08T12:00:00",
    ]
    loads = [
        ([click | {"id": 2}, click | {"id": 3}], 1, first_lines),
        (
            [click | {"id": 1}, click | {"id": 4, "created_at": None}],
            10,
            ["3,7,click,,,,2025-06-11T12:00:00"],
        ),
        ([], 20, [f"{n},8,signup,/b,9,phone,2025-06-10T12:00:00" for n in (1, 4, 5)]),
    ]
    for app_events, first_line_no, lines in (loads[n] for n in order):
        build_site_events(
            lake,
            table(spark, "app_events", app_events),
            make_csv_lines(spark, "a.csv", first_line_no, *lines),
        )
    assert tuples(lake.site_events.read().drop("dt")) == [
        (1, 7, "click", "/a", "phone", 9, noon, "both", 3),
        (4, 7, "click", "/a", "phone", 9, next_day, "both", 1),
        (5, 8, "signup", "/b", "phone", 9, next_day, "file", 1),
    ]
