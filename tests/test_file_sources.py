"""Tests for uploaded payload files, event files and the JDBC source."""

import json
import re
from datetime import datetime
from decimal import Decimal

import pytest

from daybook.functions.events import CSV_HEADER
from daybook.scratch import materialize
from daybook.session import temporary_settings
from daybook.sources import array_files
from daybook.sources.array_files import inspect_array_files, read_array_files
from daybook.sources.database import append_database_table, read_database_table
from daybook.sources.event_files import read_event_files
from daybook.sources.task_files import can_open
from tests.rows import MONDAY, table, tuples


def test_array_file_reads_are_all_or_nothing(spark, tmp_path, caplog):
    partition_dir = tmp_path / "raw zone" / "orders" / f"dt={MONDAY}"
    partition_dir.mkdir(parents=True)
    valid_json = json.dumps(
        [
            {"id": "é", "date": str(MONDAY), "total": 1.2345},
            {"id": "é", "total": 1},
            {},
        ],
        indent=2,
    )
    # The malformed uploads are synthetic test data.
    uploads = {
        "1.json": valid_json,
        "2.json": " [ ]\n",
        "3.json": valid_json[:-1],
        "4.json": "",
        "5.json": "{}",
        "6.json": "[",
    }
    for name, text in (uploads | {".keep": "{}"}).items():
        (partition_dir / name).write_text(text)

    raw_dir = str(tmp_path / "raw zone")
    files_df = inspect_array_files(spark, raw_dir)
    assert tuples(files_df.drop("path")) == [
        (1, MONDAY, True, 3, 1, Decimal("2.2345")),
        (2, MONDAY, True, 0, 0, Decimal(0)),
        *[
            (file_number, MONDAY, False, None, None, None)
            for file_number in (3, 4, 5, 6)
        ],
    ]
    assert f"dt={MONDAY}/3.json" in caplog.text
    assert tuples(read_array_files(files_df), "id", "order_date") == [
        (None, None),
        ("é", None),
        ("é", MONDAY),
    ]


def test_type_mismatch_yields_null_without_dropping_records(spark, tmp_path):
    partition_dir = tmp_path / "orders" / f"dt={MONDAY}"
    partition_dir.mkdir(parents=True)
    (partition_dir / "1.json").write_text(
        json.dumps([{"id": "a", "quantity": "two"}, {"id": "b", "quantity": 2}])
    )
    records_df = read_array_files(inspect_array_files(spark, str(tmp_path)))
    assert tuples(records_df, "dt", "id", "quantity") == [
        (MONDAY, "a", None),
        (MONDAY, "b", 2),
    ]


@pytest.mark.parametrize(
    ("size", "streamed"), [(1000, True), (1_500_000, True), (1000, False)]
)
def test_file_validation_is_consistent_across_sizes_and_filesystems(
    spark, tmp_path, monkeypatch, size, streamed
):
    record = json.dumps({"id": "a", "total": 1, "product": "x" * size})
    padding = " " * size
    # The malformed uploads are synthetic test data.
    unreadable = [
        record,
        f"[{record}] junk",
        f"[{record}]{padding}junk",
        f"[{record}][{record}",
        f"[{record}][]",
        "",
    ]
    readable = {
        f"[{padding}]": (0, 0, 0),
        f'[{{"id": "b", "total": "abc"}},{padding}{record}]': (2, 2, 1),
        f"[{record}, null, 5, [{record}]]": (4, 1, 1),
    }
    partition_dir = tmp_path / "100% raw" / "orders" / f"dt={MONDAY}"
    partition_dir.mkdir(parents=True)
    for file_number, text in enumerate([*unreadable, *readable]):
        (partition_dir / f"{file_number}.json").write_text(text)
    assert can_open(f"file:{partition_dir}/0.json") and not can_open(
        "viewfs://store/0.json"
    )
    monkeypatch.setattr(array_files, "can_open", lambda _: streamed)

    actual = [
        row[2:]
        for row in tuples(
            inspect_array_files(spark, str(tmp_path / "100% raw")).drop("path")
        )
    ]
    assert actual == [(False, None, None, None)] * len(unreadable) + [
        (True, *counts) for counts in readable.values()
    ]


def test_distinct_id_count_parallelism_scales_with_file_size(
    spark, tmp_path, monkeypatch, capsys
):
    partition_dir = tmp_path / "orders" / f"dt={MONDAY}"
    partition_dir.mkdir(parents=True)
    file_size = (partition_dir / "1.json").write_text(
        json.dumps([{"id": str(n % 700), "total": 1} for n in range(3000)] + [{}])
    )

    def explain_and_materialize(df, label):
        df.explain()
        return materialize(df, label)

    monkeypatch.setattr(array_files, "materialize", explain_and_materialize)
    monkeypatch.setattr(array_files, "_BYTES_PER_TASK", 256)
    assert tuples(inspect_array_files(spark, str(tmp_path)).drop("path")) == [
        (1, MONDAY, True, 3001, 700, 3000)
    ]
    _, pre_shuffle_plan = re.split(
        rf"hashpartitioning\(path#\d+, id#\d+, {file_size // 256}\)",
        capsys.readouterr().out,
    )
    assert "Aggregate" not in pre_shuffle_plan


def test_event_line_numbers_are_independent_of_file_splits(spark, tmp_path):
    lines_by_day = {
        day: [CSV_HEADER, "", *[f"line {n} of {day}" for n in range(300)]]
        for day in ("2025-06-09", "2025-06-10")
    }
    for day, lines in lines_by_day.items():
        (tmp_path / f"events_{day}.csv").write_text("\r\n".join(lines))
    (tmp_path / "notes.txt").write_text("no event file")

    unsplit_rows = tuples(read_event_files(spark, str(tmp_path)))
    assert [text for _, _, text in unsplit_rows] == lines_by_day[
        "2025-06-09"
    ] + lines_by_day["2025-06-10"]
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        assert tuples(read_event_files(spark, str(tmp_path))) == unsplit_rows


def test_jdbc_read_is_partitioned_by_key_range(spark, tmp_path):
    # Derby ships with Spark and runs embedded in memory, so it needs no server or port.
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    url = "jdbc:derby:memory:site;create=true"
    click_event = {"user_id": 1, "event_type": "click", "event_data": "{}"}
    events_df = table(
        spark,
        "app_events",
        [
            click_event | {"id": n, "created_at": datetime(2025, 6, n)}
            for n in range(1, 21)
        ],
    )
    uppercase_df = events_df.toDF(*[name.upper() for name in events_df.columns])

    append_database_table(uppercase_df.limit(0), url, "events")
    assert read_database_table(spark, url, "events").isEmpty()
    append_database_table(uppercase_df, url, "events", connections=2)
    jdbc_df = read_database_table(spark, url, "events", connections=4)
    assert (jdbc_df.dtypes, tuples(jdbc_df)) == (events_df.dtypes, tuples(events_df))
    assert jdbc_df.rdd.getNumPartitions() == 4
