"""Tests that streaming jobs match batch results regardless of input order, batch boundaries and restarts."""

from datetime import datetime
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from daybook.operators.dimensions import CUSTOMERS, SELLERS
from daybook.queries import TODAY, sql
from daybook.sources.dataset import Dataset
from daybook.sources.landing import LANDED_LINE_SCHEMA, LandingZone
from daybook.streaming.batches import LatestTable
from daybook.streaming.dimensions import LiveDimension
from daybook.streaming.events import EventWindows
from daybook.streaming.monitoring import ImportErrorAlerts
from daybook.streaming.orders import (
    ActiveCustomers,
    OrderStatus,
    QualityAlerts,
    TopSellers,
)
from daybook.streaming.refresh import LiveRefresh
from tests.compare import assert_matches_sql
from tests.rows import (
    MONDAY,
    TUESDAY,
    WEDNESDAY,
    make_delivery_dfs,
    get_input_paths,
    record,
    make_small_feeds,
    table,
    tuples,
    values,
)

JOBS = {
    "stream_top_sellers": (
        "order_history",
        lambda dataset, path: TopSellers(
            dataset.spark, path, SELLERS.current(dataset["seller_feed"])
        ),
    ),
    "stream_active_customers": (
        "order_feed",
        lambda dataset, path: ActiveCustomers(dataset.spark, path),
    ),
    "stream_order_status": (
        "order_feed",
        lambda dataset, path: OrderStatus(dataset.spark, path),
    ),
    "stream_dq_alerts": (
        "order_feed",
        lambda dataset, path: QualityAlerts(
            dataset.spark, path, dataset["order_deliveries"], TODAY
        ),
    ),
    "stream_dim_customer_upsert": (
        "customer_feed",
        lambda dataset, path: LiveDimension(dataset.spark, path, CUSTOMERS),
    ),
    "stream_event_windows": (
        "event_csv_lines",
        lambda dataset, path: EventWindows(dataset.spark, path),
    ),
    "stream_import_error_alerts": (
        "monitor_samples",
        lambda dataset, path: ImportErrorAlerts(dataset.spark, path),
    ),
}


def stop_before_checkpoint_commit(job, stream_df, last_batch):
    """Run the job until `last_batch` is written, then fail before Spark commits it to the checkpoint."""
    original_apply = job.apply

    def apply_then_fail(batch_df, batch_id):
        original_apply(batch_df, batch_id)
        if batch_id == last_batch:
            raise RuntimeError("made-up stop")

    job.apply = apply_then_fail
    with pytest.raises(StreamingQueryException, match="made-up stop"):
        job.catch_up(stream_df)


@pytest.mark.parametrize("name", JOBS)
def test_stream_matches_batch_result_with_out_of_order_input_and_restart(
    spark, odd_dir, tmp_path, name
):
    source, make_job = JOBS[name]
    source_table = pq.read_table(Path(odd_dir, f"{source}.parquet"))
    shuffled_indices = Random(0).sample(range(len(source_table)), len(source_table))
    (tmp_path / f"{source}.parquet").mkdir()
    for part in range(3):
        pq.write_table(
            source_table.take(shuffled_indices[part::3]),
            tmp_path / f"{source}.parquet" / f"{part}.parquet",
        )
    stream_df = Dataset(spark, str(tmp_path)).stream(source, bytes_per_batch=1)

    interrupted_job, resumed_job = (
        make_job(Dataset(spark, odd_dir), str(tmp_path / "job")) for _ in range(2)
    )
    stop_before_checkpoint_commit(interrupted_job, stream_df, last_batch=1)
    assert not interrupted_job.result().isEmpty()
    assert_matches_sql(
        resumed_job.catch_up(stream_df), sql.load_statement(name), odd_dir
    )


@pytest.mark.parametrize("name", ["stream_dim_customer_upsert", "stream_order_status"])
def test_single_row_batches_do_not_rewrite_base_files(spark, data_dir, tmp_path, name):
    source, make_job = JOBS[name]
    source_table = pq.read_table(Path(data_dir, f"{source}.parquet"))
    job = make_job(Dataset(spark, data_dir), str(tmp_path))
    (tmp_path / f"{source}.parquet").mkdir()

    def ingest_and_list_files(batch_id, batch):
        pq.write_table(batch, tmp_path / f"{source}.parquet" / f"{batch_id}.parquet")
        return get_input_paths(
            job.catch_up(Dataset(spark, str(tmp_path)).stream(source))
        )

    base_files = ingest_and_list_files(0, source_table)
    base_count = job.result().count()
    for batch_id in (1, 2, 3):
        current_files = ingest_and_list_files(
            batch_id,
            source_table.drop_null()[:1]
            .drop_columns("id")
            .append_column("id", [[f"new {batch_id}"]]),
        )
        assert (
            current_files > base_files
            and sum(
                pq.read_metadata(path).num_rows for path in current_files - base_files
            )
            == batch_id
        )
    assert job.result().count() == base_count + 3


def test_full_tiers_are_compacted_into_larger_tiers(spark, tmp_path):
    latest_table = LatestTable(
        spark, str(tmp_path / "t"), "id long, turn long", key=["id"], order=["turn"]
    )
    expected = {}
    for version, (start, end) in enumerate(
        [(0, 200), (100, 300), (0, 0), (0, 5), (250, 4500), (3, 4)]
    ):
        latest_table.merge(spark.range(start, end).withColumn("turn", F.lit(version)))
        expected |= dict.fromkeys(range(start, end), version)
    latest_table.merge(spark.range(9).withColumn("turn", F.lit(0)))
    assert tuples(latest_table.read()) == sorted(expected.items())
    assert {
        Path(path).parents[1].name for path in get_input_paths(latest_table.read())
    } == {"tier-0", "tier-2"}


def test_alert_episodes_merge_across_dates_without_reprocessing_earlier_episodes(
    spark, tmp_path
):
    job = ImportErrorAlerts(spark, str(tmp_path))

    def noon_on(day):
        return datetime(2025, 6, day, 12)

    def apply_batch(batch_id, readings, series="a"):
        gauge = {"metric": "import_errors", "series": series}
        samples = [
            gauge | {"sampled_at": noon_on(day), "sample_value": value}
            for day, value in readings.items()
        ]
        job.apply(job.prepare(table(spark, "monitor_samples", samples)), batch_id)
        return tuples(job.result().filter("series = 'a'").drop("series"))

    first_episode = (noon_on(1), noon_on(2), 1, 1)
    assert apply_batch(0, {1: 1, 2: 0, 4: 5, 6: 1, 8: 2}) == [
        first_episode,
        (noon_on(4), None, 3, 5),
    ]
    # Deliberately corrupt the first episode's intermediate files so that rereading them would fail.
    for path in get_input_paths(
        job.pieces.read_dates([noon_on(1).date(), noon_on(2).date()])
    ):
        Path(path).write_bytes(b"torn")
    first_episode_files = get_input_paths(job.episodes.read_dates([noon_on(2).date()]))

    assert apply_batch(1, {9: 0}) == [first_episode, (noon_on(4), noon_on(9), 3, 5)]
    assert apply_batch(2, {7: 0}) == [
        first_episode,
        (noon_on(4), noon_on(7), 2, 5),
        (noon_on(8), noon_on(9), 1, 2),
    ]
    assert apply_batch(3, {3: 9}) == [
        first_episode,
        (noon_on(3), noon_on(7), 3, 9),
        (noon_on(8), noon_on(9), 1, 2),
    ]
    assert apply_batch(4, {5: 1}, "b") == [
        first_episode,
        (noon_on(3), noon_on(7), 3, 9),
        (noon_on(8), noon_on(9), 1, 2),
    ]
    assert first_episode_files and get_input_paths(job.result()) > first_episode_files


def test_alert_records_batch_id_of_first_violation(spark, tmp_path):
    dataset = Dataset(spark, str(tmp_path))
    for overrides in ({}, {"quantity": 0}, {"quantity": 0, "status": ""}):
        deliveries_df, records_df = make_delivery_dfs(
            spark, {1: (MONDAY, [record("a", **overrides)])}
        )
        records_df.write.parquet(str(tmp_path / "order_feed.parquet"), "append")
        job = QualityAlerts(spark, str(tmp_path / "job"), deliveries_df, WEDNESDAY)
        job.catch_up(dataset.stream("order_feed"))
    alerts = tuples(job.alerts.read(), "rule_name", "errors", "raised_in_batch")
    assert alerts == [("not_empty_status", 1, 2), ("quantity_positive", 2, 1)]


def test_live_refresh_applies_replays_and_empty_payloads_after_restart(
    spark, warehouse, tmp_path
):
    landing = LandingZone(spark, str(tmp_path / "landing"))
    feeds = make_small_feeds(spark)
    landing.land(
        *make_delivery_dfs(
            spark,
            {
                1: (MONDAY, [record("a"), record("b")]),
                2: (TUESDAY, [record("c", TUESDAY)]),
            },
        )
    )
    stop_before_checkpoint_commit(
        LiveRefresh(warehouse, feeds, WEDNESDAY), landing.stream(), last_batch=0
    )

    replay_dfs = make_delivery_dfs(
        spark,
        {
            3: (MONDAY, [record("a")]),
            4: (MONDAY, [record("a", quantity=0)]),
            5: (TUESDAY, []),
        },
    )
    for _ in range(2):
        landing.land(*replay_dfs)
    result_df = LiveRefresh(warehouse, feeds, WEDNESDAY).catch_up(landing.stream())
    assert tuples(result_df, "dt", "delivery_id", "orders_count") == [(MONDAY, 3, 1)]
    assert values(warehouse.fact.read(), "order_id") == ["a"]
    assert values(warehouse.alerts.read(), "delivery_id") == [4]


def test_delivery_is_deferred_until_it_and_earlier_deliveries_are_complete(
    spark, warehouse, tmp_path
):
    payloads = {
        1: (MONDAY, [record("a"), record("b")]),
        2: (TUESDAY, [record("c", TUESDAY)]),
    }
    LandingZone(spark, str(tmp_path / "landing")).land(
        *make_delivery_dfs(spark, payloads)
    )
    landed_df = spark.read.json(
        str(tmp_path / "landing"), LANDED_LINE_SCHEMA, recursiveFileLookup=True
    )
    job = LiveRefresh(warehouse, make_small_feeds(spark), WEDNESDAY)
    is_late = F.col("id").eqNullSafe("b")

    job.apply(landed_df.filter(~is_late), 0)
    assert warehouse.delivery_log.read().isEmpty()
    job.apply(landed_df.filter(is_late), 1)
    assert values(warehouse.fact.read(), "order_id") == ["a", "b", "c"]
