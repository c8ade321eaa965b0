"""Tests for compressed writes and writes that avoid a shuffle or sort, using synthetic orders and a fake API."""

import json
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.operators.ownership import history_claims
from daybook.plans.daily import run_daily
from daybook.plans.drill import simulate_interrupted_refresh
from daybook.plans.setup import create_tables, load_history
from daybook.reports.payloads import field_drift
from daybook.session import temporary_settings
from daybook.sources.landing import LandingZone
from daybook.sources.tables import DatedTable, DateFolders
from daybook.sources.writing import MAX_OPEN_FILES, should_repartition, unsorted
from daybook.streaming.refresh import LiveRefresh
from daybook.warehouse import Warehouse
from tests.rows import (
    MONDAY,
    WEDNESDAY,
    make_delivery_dfs,
    get_input_paths,
    record,
    make_small_feeds,
    make_fact_order,
    table,
    tuples,
)
from tests.test_api import NOW, make_orders_body, make_shop_api

# Lower the broadcast threshold so only tables with a few rows count as small.
LOW_BROADCAST_THRESHOLD_CONF = {"spark.sql.autoBroadcastJoinThreshold": "16k"}


def get_stored_bytes(directory: str) -> int:
    return sum(file.stat().st_size for file in Path(directory).rglob("part-*"))


def replicate_across_three_partitions(
    spark: SparkSession, template_df: DataFrame, key_col: str, prefix: str
) -> DataFrame:
    """Return 6,000 copies of the first row, each with a unique `key_col`. A shuffle by date would put them in one file."""
    value_field_pairs = zip(template_df.first(), template_df.schema, strict=True)
    column_exprs = {
        field.name: F.lit(value).cast(field.dataType)
        for value, field in value_field_pairs
    }
    column_exprs[key_col] = F.concat(F.lit(prefix), F.col("id"))
    return (
        spark.range(6000, numPartitions=3)
        .withColumns(column_exprs)
        .select(template_df.columns)
    )


def make_large_delivery(spark: SparkSession) -> tuple[DataFrame, DataFrame]:
    deliveries_df, records_df = make_delivery_dfs(spark, {1: (MONDAY, [record("a")])})
    return deliveries_df, replicate_across_three_partitions(
        spark, records_df, "id", "new-"
    )


def test_daily_run_archives_responses_with_lossless_compression(warehouse):
    body = make_orders_body(MONDAY, *map(str, range(2000)))
    run_daily(warehouse, make_shop_api(400, body), [MONDAY], now=NOW)
    assert b"".join(warehouse.raw.restore_response(MONDAY)) == body.encode()
    assert warehouse.fact.read().count() == 2000
    assert get_stored_bytes(f"{warehouse.raw.location}/orders") < len(body) / 3
    customers = [
        row.asDict()
        for row in warehouse.raw.snapshots("customer")
        .read()
        .select("record_no", "id")
        .collect()
    ]
    assert len(customers) == 400
    assert get_stored_bytes(f"{warehouse.raw.location}/customers") < len(
        json.dumps(customers)
    )


@pytest.mark.parametrize(
    ("rows", "day", "scattered"),
    [
        (80_000, "id div 2000", False),
        (80_000, "id % 10", True),
        (80_000, "id div 100", True),
        (800_000, "id % 2", False),
    ],
)
def test_repartitions_only_for_small_files_or_many_output_partitions_per_task(
    spark, rows, day, scattered
):
    with temporary_settings(spark, LOW_BROADCAST_THRESHOLD_CONF):
        assert (
            should_repartition(
                spark.range(rows, numPartitions=8).select(F.expr(day).alias("day")),
                "day",
            )
            == scattered
        )


@pytest.mark.parametrize(
    ("kind", "file_format"), [(DatedTable, "parquet"), (DateFolders, "json")]
)
def test_write_without_repartition_preserves_all_rows_with_interleaved_dates(
    spark, tmp_path, kind, file_format
):
    target_table = kind(
        spark, str(tmp_path / "table"), "id bigint, dt date", file_format, compact=True
    )
    cleared_date = MONDAY - timedelta(1)
    target_table.replace_dates(
        spark.range(1).withColumn("dt", F.lit(cleared_date)), regroup=False
    )
    date_expr = F.date_add(
        F.lit(MONDAY), (F.col("id") % (MAX_OPEN_FILES + 3)).cast("int")
    )
    df = spark.range(200, numPartitions=2).withColumn("dt", date_expr)
    target_table.replace_dates(df, [cleared_date], regroup=False)
    assert tuples(target_table.read()) == tuples(df)


def test_unsorted_write_inherits_session_config_without_modifying_it(spark):
    with temporary_settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        original_conf = spark.conf.getAll
        with unsorted(spark.range(1)) as df:
            assert (
                df.sparkSession.conf.get("spark.sql.session.timeZone") == "Asia/Tokyo"
            )
            assert spark.conf.getAll == original_conf
    assert not [
        view
        for view in spark.catalog.listTables("global_temp")
        if view.database == "global_temp"
    ]


def test_field_drift_reads_archive_written_without_shuffle(spark, warehouse):
    with temporary_settings(spark, LOW_BROADCAST_THRESHOLD_CONF):
        warehouse.raw.archive_orders(*make_large_delivery(spark))
    assert len(get_input_paths(warehouse.raw.read_orders())) == 3
    drift_df = field_drift(warehouse.raw.order_texts()).filter("field_name = 'id'")
    assert tuples(drift_df) == [(MONDAY, "id", "string", 6000, "ok")]


def test_deliveries_land_compressed_and_load_without_data_loss(
    spark, warehouse, tmp_path
):
    landing = LandingZone(spark, str(tmp_path / "landing"))
    landing.land(*make_large_delivery(spark))
    lines_df = spark.read.text(landing.location, recursiveFileLookup=True)
    assert (
        get_stored_bytes(landing.location)
        < lines_df.select(F.sum(F.length("value"))).first()[0] / 5
    )
    result_df = LiveRefresh(warehouse, make_small_feeds(spark), WEDNESDAY).catch_up(
        landing.stream()
    )
    assert tuples(result_df, "dt", "delivery_id", "orders_count") == [(MONDAY, 1, 6000)]


def test_interrupted_refresh_and_rerun_publish_partitions_atomically_without_shuffle(
    spark, tmp_path
):
    warehouse = Warehouse(
        spark, str(tmp_path / "warehouse"), catalog_prefix="unshuffled_"
    )
    history_df = replicate_across_three_partitions(
        spark,
        table(spark, "order_history", [make_fact_order("a", total="1")]),
        "order_id",
        "old-",
    )
    create_tables(warehouse)
    with temporary_settings(spark, LOW_BROADCAST_THRESHOLD_CONF):
        load_history(warehouse, history_df)
        assert len(get_input_paths(warehouse.fact.read())) == 3
        table_states_df = simulate_interrupted_refresh(
            warehouse, *make_large_delivery(spark), make_small_feeds(spark), WEDNESDAY
        )
    assert tuples(
        table_states_df.filter("table_name = 'fact_orders'"),
        "moment",
        "row_count",
        "amount",
    ) == [
        ("after", 6000, 60000),
        ("before", 6000, 6000),
        ("stopped", 6000, 6000),
    ]
    for df in (
        warehouse.fact.read(),
        warehouse.staging.read(),
        warehouse.raw.read_orders(),
    ):
        assert (len(get_input_paths(df)), df.count()) == (3, 6000)


def test_skips_repartition_when_tasks_write_large_files_to_many_partitions(spark):
    df = spark.range(2 * (MAX_OPEN_FILES + 1) * 60_000, numPartitions=2).select(
        F.expr("id div 60000").alias("day")
    )
    with temporary_settings(spark, LOW_BROADCAST_THRESHOLD_CONF):
        assert not should_repartition(df, "day")


def test_single_task_with_many_dates_does_not_trigger_full_history_shuffle(
    spark, warehouse
):
    large_day_df = replicate_across_three_partitions(
        spark, table(spark, "order_history", [make_fact_order("a")]), "order_id", "old-"
    )
    sparse_orders = [
        make_fact_order(f"late-{days}", MONDAY + timedelta(days))
        for days in range(1, MAX_OPEN_FILES + 4)
    ]
    history_df = large_day_df.union(
        table(spark, "order_history", sparse_orders).coalesce(1)
    )
    with temporary_settings(spark, LOW_BROADCAST_THRESHOLD_CONF):
        load_history(warehouse, history_df)
    assert tuples(warehouse.fact.read(), "order_id", "dt") == tuples(
        history_df, "order_id", "dt"
    )
    assert len(get_input_paths(warehouse.fact.read_dates([MONDAY]))) == 3


def test_order_claims_are_compressed_and_appended_to_earlier_loads(spark, warehouse):
    history_df = replicate_across_three_partitions(
        spark, table(spark, "order_history", [make_fact_order("a")]), "order_id", "old-"
    )
    claims_table = warehouse.order_claims
    history_claims(history_df).write.parquet(claims_table.path, compression="snappy")
    baseline_bytes = get_stored_bytes(claims_table.path)
    load_history(warehouse, history_df)
    assert claims_table.read().count() == 12_000
    assert get_stored_bytes(claims_table.path) - baseline_bytes < baseline_bytes / 2
