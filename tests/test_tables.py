"""The write modes of stored tables, and the scratch space."""

from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from daybook.scratch import (
    materialize,
    create_scratch_dir,
    scratch_scope,
    get_checkpoint_dir,
)
from daybook.session import run_concurrently, temporary_settings
from daybook.sources import files
from daybook.sources.dataset import Dataset
from daybook.sources.frames import create_local_df
from daybook.sources.tables import DatedTable, DateFolders, SnapshotTable
from daybook.sources.versions import VERSION_SLOTS
from tests.rows import MONDAY, TUESDAY, WEDNESDAY, get_input_paths, tuples, values

SCHEMA = "dt date, name string"


@pytest.fixture
def rows(spark):
    return lambda *cells: create_local_df(spark, cells, SCHEMA)


@pytest.fixture(params=[(DatedTable, "parquet"), (DateFolders, "json")])
def dated(spark, tmp_path, rows, request):
    kind, file_format = request.param
    table = kind(spark, str(tmp_path / "dated"), SCHEMA, file_format)
    table.replace_dates(rows((MONDAY, "a"), (TUESDAY, "b")))
    return table


@pytest.fixture
def whole(spark, tmp_path, rows):
    table = SnapshotTable(spark, str(tmp_path / "whole"), SCHEMA)
    table.upsert(rows((MONDAY, "a"), (TUESDAY, "b")), ["dt"])
    return table


@pytest.mark.parametrize("kind", [DatedTable, SnapshotTable])
def test_an_unwritten_table_is_empty_but_typed(spark, tmp_path, kind):
    stored = kind(spark, str(tmp_path / "absent"), SCHEMA).read()
    assert stored.dtypes == [("dt", "date"), ("name", "string")]
    assert stored.isEmpty()


def test_replacing_a_date_leaves_the_files_of_others_alone(dated, rows):
    monday_files = set(Path(dated.path).glob(f"**/dt={MONDAY}/*"))
    dated.replace_dates(rows((TUESDAY, "c")).select("name", "dt"), [TUESDAY])
    assert tuples(dated.read()) == [(MONDAY, "a"), (TUESDAY, "c")]
    assert (
        monday_files and set(Path(dated.path).glob(f"**/dt={MONDAY}/*")) == monday_files
    )


def test_a_date_can_be_emptied_and_filled_again(dated, rows):
    dated.replace_dates(rows(), [TUESDAY, WEDNESDAY])
    assert tuples(dated.read()) == [(MONDAY, "a")]
    dated.replace_dates(rows((TUESDAY, "c")), [TUESDAY])
    assert tuples(dated.read_dates([TUESDAY, WEDNESDAY])) == [(TUESDAY, "c")]


def test_a_date_can_be_rewritten_from_its_own_rows(dated):
    dated.replace_dates(
        dated.read_dates([MONDAY]).withColumn("name", F.concat("name", F.lit("!"))),
        [MONDAY],
    )
    assert values(dated.read(), "name") == ["a!", "b"]


def test_a_large_date_is_written_by_several_tasks(spark, dated):
    large = spark.range(0, 100_000, numPartitions=8).select(
        F.lit(MONDAY).alias("dt"), F.col("id").alias("name")
    )
    with temporary_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k"}
    ):
        dated.replace_dates(large)
    assert len(dated.read_dates([MONDAY]).inputFiles()) >= 4


def test_upsert_replaces_by_key(whole, rows):
    whole.upsert(rows((TUESDAY, "c"), (WEDNESDAY, "d")), ["dt"])
    assert values(whole.read(), "name") == ["a", "c", "d"]
    whole.upsert(rows(), ["dt"], replacing=rows((MONDAY, None)))
    assert values(whole.read(), "name") == ["c", "d"]


def test_a_failed_update_loses_no_row(whole):
    with pytest.raises(Exception, match="made-up failure"):
        whole.update(
            lambda stored: stored.withColumn("name", F.raise_error("made-up failure"))
        )
    assert values(whole.read(), "name") == ["a", "b"]


def test_an_update_writes_its_rows_once_and_old_ones_do_not_pile_up(whole, rows):
    assert set(map(str, Path(whole.path).rglob("part-*"))) == get_input_paths(
        whole.read()
    )
    for name in "cdefg":
        whole.upsert(rows((MONDAY, name)), ["dt"])
    assert len(list(Path(whole.path).glob("slot=*"))) == VERSION_SLOTS


@pytest.mark.parametrize("kind", [DatedTable, SnapshotTable])
def test_readers_see_a_write_whole_or_not_at_all(spark, tmp_path, rows, kind):
    name, seen = f"published_{kind.__name__}", []

    def look(table):
        seen.append((values(spark.table(name), "name"), values(table.read(), "name")))
        if len(seen) == 3:
            raise RuntimeError("made-up stop")

    table = kind(
        spark, str(tmp_path / "a table"), SCHEMA, catalog_name=name, before_publish=look
    )
    table.declare()
    table.upsert(rows((MONDAY, "a"), (TUESDAY, "b")), ["name"])
    begun_earlier = table.read()
    table.upsert(rows((MONDAY, "c")), ["name"])
    with pytest.raises(RuntimeError, match="made-up stop"):
        table.upsert(rows((MONDAY, "lost"), (WEDNESDAY, "lost")), ["name"])
    table.upsert(rows((MONDAY, "d")), ["name"])

    assert seen == [(list(names), list(names)) for names in ("", "ab", "abc", "abc")]
    assert values(spark.table(name), "name") == ["a", "b", "c", "d"]
    assert values(begun_earlier, "name") == ["a", "b"]


def test_the_catalog_catches_up_with_writes_that_it_missed(spark, tmp_path, rows):
    table = DatedTable(spark, str(tmp_path / "table"), SCHEMA, catalog_name="caught_up")
    table.replace_dates(rows((MONDAY, "a"), (TUESDAY, "b")))
    table.declare()
    for name in "cdef":
        replace(table, catalog_name=None).replace_dates(
            rows((MONDAY, name), (WEDNESDAY, "w")), [TUESDAY]
        )
    table.declare()
    assert tuples(spark.table("caught_up"), "dt", "name") == [
        (MONDAY, "f"),
        (WEDNESDAY, "w"),
    ]


def test_a_second_writer_cannot_publish_over_the_first(whole, rows):
    overtaken = replace(whole, before_publish=lambda _: whole.clear())
    with pytest.raises(FileExistsError):
        overtaken.upsert(rows((MONDAY, "c")), ["dt"])
    assert whole.read().isEmpty()


def test_scratch_tables_lie_in_the_shared_folder(spark):
    stored = materialize(spark.range(3), "numbers")
    assert values(stored, "id") == [0, 1, 2]
    assert all(
        get_checkpoint_dir(spark).removeprefix("file:") in path
        for path in stored.inputFiles()
    )


def test_a_scope_removes_only_the_scratch_folders_made_within_it(spark):
    outside = create_scratch_dir(spark, "outside")
    with scratch_scope(spark):
        inside = [
            create_scratch_dir(spark, "inside"),
            *run_concurrently(spark, lambda: create_scratch_dir(spark, "thread")),
        ]
        assert all(files.exists(spark, folder) for folder in inside)
    assert [files.exists(spark, folder) for folder in (outside, *inside)] == [
        True,
        False,
        False,
    ]


def test_a_cluster_never_falls_back_to_a_local_folder():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_concurrent_steps_all_finish_before_a_failure_is_raised(spark):
    finished = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: finished.append(spark.range(5).count())
        )
    assert finished == [5]


def test_streaming_a_missing_table_is_an_error(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Dataset(spark, str(tmp_path)).stream("order_feed")
