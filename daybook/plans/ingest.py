"""Daily order ingestion: archive, stage and validate deliveries, and promote the dates that pass.

A backfill of many deliveries runs the same few Spark jobs as a single day, and gives the same result
as loading them sequentially. The delivery log is written last. Until a delivery is logged, every
step is idempotent, so an interrupted run can simply be restarted.

The records are scanned five times: twice for profiling, and once each for the archive, the staging
table and the fact table. Those three are written without a shuffle if profiling shows that the records
are already clustered by date.
"""

import logging
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import Future
from dataclasses import dataclass, field
from datetime import date, datetime
from typing import Self

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook import schemas
from daybook.functions.times import timestamp_literal, utc_now
from daybook.operators.gate import (
    PASS,
    REJECTED,
    blocking_rows,
    validate_deliveries,
    profile_orders,
    get_flagged_orders,
)
from daybook.operators.hot_keys import is_broadcastable
from daybook.operators.orders import apply_deliveries, get_delivery_orders
from daybook.operators.ownership import id_uses
from daybook.operators.quality import ORDER_RULES, Rule, quality_report
from daybook.operators.sql_rules import SqlRule, sql_rule_results
from daybook.scratch import materialize
from daybook.session import background, run_concurrently
from daybook.sources.frames import collect_distinct_dates, create_local_df
from daybook.sources.writing import COMPRESSION_OPTIONS, should_repartition_from_counts
from daybook.warehouse import Warehouse

log = logging.getLogger(__name__)

Rules = Sequence[Rule | SqlRule]


@dataclass(frozen=True)
class IngestReport:
    """The dates overwritten in the fact table, the number of blocked deliveries, and any archive error."""

    promoted_dates: list[date] = field(default_factory=list)
    blocked_deliveries: int = 0
    archive_error: str | None = None

    @property
    def needs_attention(self) -> bool:
        return self.blocked_deliveries > 0 or self.archive_error is not None

    def __str__(self) -> str:
        archive_note = "" if self.archive_error is None else ", archive not written"
        return f"{len(self.promoted_dates)} dates promoted, {self.blocked_deliveries} deliveries blocked{archive_note}"


@dataclass(frozen=True)
class DeliveryStats:
    """Materialized `profile_orders` and `id_uses` results, so that later steps need not rescan the orders."""

    tallies: DataFrame
    uses: DataFrame

    @classmethod
    def of(
        cls,
        orders: DataFrame,
        claims: DataFrame,
        today: date,
        rules: Rules = ORDER_RULES,
    ) -> Self:
        """Profile the orders while concurrently looking up their ids in the existing `claims`."""
        with background(orders.sparkSession) as submit:
            return cls.beside(
                submit(lambda: _compute_order_counts(orders, today, rules)),
                orders,
                claims,
            )

    @classmethod
    def beside(
        cls, counts_future: Future[DataFrame], orders: DataFrame, claims: DataFrame
    ) -> Self:
        """Combine id usage with the pending counts. Large `claims` are first filtered to the orders' id range."""
        if not is_broadcastable(claims):
            min_id, max_id = (
                counts_future.result()
                .select(F.min("lowest_id"), F.max("highest_id"))
                .first()
            )
            claims = claims.filter(F.col("order_id").between(min_id, max_id))
        id_usage = materialize(
            id_uses(orders, claims).drop("owner_date"),
            "ids",
            **COMPRESSION_OPTIONS["parquet"],
        )
        return cls(counts_future.result(), id_usage)


def ingest_orders(
    warehouse: Warehouse,
    deliveries: DataFrame,
    records: DataFrame,
    *,
    today: date,
    run_dates: Iterable[date] | None = None,
    rules: Rules = ORDER_RULES,
    now: datetime | None = None,
    on_pass: Callable[[list[date]], object] | None = None,
    as_received: DataFrame | None = None,
) -> IngestReport:
    """Ingest the deliveries for `run_dates` (default: all) that have not been processed yet.

    A blocked delivery raises an alert and leaves its fact table partition unchanged. Neither that nor
    an archive failure stops the job. SQL rules can query a delivery's orders as the table `delivery`,
    along with `fact_orders` and the dimensions as of the start of the run. `on_pass` is called with the
    dates to be promoted, if any, as soon as they are known. `as_received` holds the same records with their
    raw text, which only the archive needs; if given, it is archived instead of `records`.
    """
    now = now or utc_now()
    delivery_log = warehouse.delivery_log.read()
    pending = _get_pending_deliveries(deliveries, delivery_log, run_dates)
    first_id, last_id, reused_id = pending.select(
        F.min("delivery_id"), F.max("delivery_id"), F.min("reused")
    ).first()
    if reused_id is not None:
        raise ValueError(
            f"delivery {reused_id} has been loaded before, for another run date"
        )
    if first_id is None:
        return IngestReport()
    records = records.filter(F.col("delivery_id").between(first_id, last_id))
    orders = get_delivery_orders(pending, records).withColumn(
        "loaded_at", timestamp_literal(now)
    )

    def archive() -> str | None:
        latest_by_date = _get_latest_delivery_per_date(pending, delivery_log)
        if as_received is None:
            return _archive_payloads(
                warehouse, latest_by_date, records, repartition_future.result()
            )
        return _archive_payloads(warehouse, latest_by_date, as_received)

    with background(warehouse.spark) as submit:
        counts_future = submit(lambda: _compute_order_counts(orders, today, rules))
        repartition_future = submit(
            lambda: _should_repartition_records(records, counts_future)
        )
        archive_future = submit(archive)
        stats, verdicts = _validate_deliveries(
            warehouse, pending, orders, counts_future, today, rules
        )
    passed = F.col("verdict") == PASS
    needs_repartition = repartition_future.result()
    blocking = blocking_rows(
        _build_staging_rows(get_flagged_orders(stats.tallies), verdicts, now),
        _get_row_rules(rules),
        today,
    )

    def promote() -> list[date]:
        latest_by_date = _get_latest_delivery_per_date(
            verdicts.filter(passed), delivery_log.filter(passed)
        )
        if latest_by_date and on_pass:
            on_pass(list(latest_by_date))
        promote_orders(warehouse, latest_by_date, orders, needs_repartition)
        return list(latest_by_date)

    promoted_dates, blocked_count, *_ = run_concurrently(
        warehouse.spark,
        promote,
        lambda: record_checks(warehouse, verdicts, now),
        lambda: load_staging(
            warehouse, verdicts, orders, stats, now, needs_repartition
        ),
        lambda: warehouse.order_claims.append(stats.uses.filter("claims")),
        lambda: warehouse.blocking_rows.upsert(
            blocking, ["delivery_id"], replacing=pending
        ),
    )
    log_deliveries(warehouse, verdicts, now)
    return IngestReport(promoted_dates, blocked_count, archive_future.result())


def allocate_deliveries(warehouse: Warehouse, run_dates: Iterable[date]) -> DataFrame:
    """Create one delivery per run date, with ids continuing from the highest one in the warehouse.

    A warehouse has a single delivery id sequence. Any other source of deliveries must continue it too.
    """
    # A failed fetch is recorded only in the alerts table.
    used_ids = (
        warehouse.delivery_log.read()
        .select("delivery_id")
        .union(warehouse.alerts.read().select("delivery_id"))
    )
    last_id = used_ids.select(F.zeroifnull(F.max("delivery_id"))).first()[0]
    return create_local_df(
        warehouse.spark,
        enumerate(sorted(set(run_dates)), start=last_id + 1),
        schemas.DELIVERY,
    )


def load_staging(
    warehouse: Warehouse,
    verdicts: DataFrame,
    orders: DataFrame,
    stats: DeliveryStats,
    now: datetime,
    regroup: bool = True,
) -> None:
    """Apply non-rejected deliveries to the staging table, rewriting only the affected date partitions."""
    staging = warehouse.staging
    accepted = _filter_accepted(verdicts)
    on_date = orders.filter("on_date").withColumn("loaded_at", timestamp_literal(now))
    off_date = _build_staging_rows(
        get_flagged_orders(stats.tallies).filter(~F.col("on_date")), verdicts, now
    )
    id_usage = _build_staging_rows(stats.uses, verdicts, now)
    incoming_dates = collect_distinct_dates(
        off_date.select("dt").union(accepted.select("run_date"))
    )
    affected_dates = {*incoming_dates, *staging.dates_holding(id_usage, "order_id")}
    staged = apply_deliveries(
        staging.read_dates(affected_dates), accepted, on_date, off_date, id_usage
    )
    staging.replace_dates(staged, affected_dates, regroup)


def promote_orders(
    warehouse: Warehouse,
    delivery_by_date: Mapping[date, int],
    orders: DataFrame,
    regroup: bool = True,
) -> None:
    """Overwrite each run date's fact partition with its delivery's on-date orders, even if there are none."""
    promoted = orders.filter(
        F.col("on_date") & F.col("delivery_id").isin(list(delivery_by_date.values()))
    )
    warehouse.fact.replace_dates(promoted, delivery_by_date, regroup)
    log.info("replaced %d dates in the fact", len(delivery_by_date))


def record_checks(warehouse: Warehouse, verdicts: DataFrame, now: datetime) -> int:
    """Store the rule results, raise an alert for each blocked delivery, and return the number blocked."""
    alerts = verdicts.filter(F.col("verdict") != PASS).withColumn(
        "raised_at", timestamp_literal(now)
    )
    warehouse.quality_report.upsert(
        quality_report(verdicts), ["delivery_id"], replacing=verdicts
    )
    warehouse.alerts.upsert(alerts, ["delivery_id"], replacing=verdicts)
    blocked = alerts.select("delivery_id", "run_date", "verdict", "reasons").collect()
    for alert in blocked:
        reasons = ", ".join(alert.reasons)
        log.warning(
            "delivery %d for %s is blocked (%s): %s",
            alert.delivery_id,
            alert.run_date,
            alert.verdict,
            reasons,
        )
    return len(blocked)


def log_deliveries(warehouse: Warehouse, verdicts: DataFrame, now: datetime) -> None:
    """Log each delivery's loaded rows, passed rules and blocking reasons. This marks it as processed."""
    warehouse.delivery_log.upsert(
        verdicts.withColumn("loaded_at", timestamp_literal(now)), ["delivery_id"]
    )


def release_delivery(warehouse: Warehouse, delivery_id: int) -> None:
    """Stop a delivery's violations of table-level rules, such as a mistyped year, from blocking later deliveries."""
    warehouse.blocking_rows.update(
        lambda df: df.filter(F.col("delivery_id") != delivery_id)
    )


def _get_pending_deliveries(
    deliveries: DataFrame, delivery_log: DataFrame, run_dates: Iterable[date] | None
) -> DataFrame:
    """Return the deliveries not yet logged. `reused` is set if the id is already logged for another date."""
    logged = delivery_log.select(
        "delivery_id",
        F.col("run_date").alias("logged_date"),
        F.col("delivery_id").alias("reused"),
    )
    pending = deliveries.select("delivery_id", "run_date").join(
        logged, "delivery_id", "left"
    )
    pending = pending.filter(~F.col("run_date").eqNullSafe(F.col("logged_date"))).drop(
        "logged_date"
    )
    if run_dates is not None:
        pending = pending.filter(F.col("run_date").isin(list(run_dates)))
    return materialize(pending, "deliveries")


def _filter_accepted(verdicts: DataFrame) -> DataFrame:
    return verdicts.filter(F.col("verdict") != REJECTED)


def _build_staging_rows(df: DataFrame, verdicts: DataFrame, now: datetime) -> DataFrame:
    return df.join(_filter_accepted(verdicts), "delivery_id", "left_semi").withColumn(
        "loaded_at", timestamp_literal(now)
    )


def _get_latest_delivery_per_date(
    deliveries: DataFrame, delivery_log: DataFrame
) -> dict[date, int]:
    """Map each run date to its latest id in `deliveries`, omitting dates with a newer logged delivery."""
    combined = deliveries.withColumn("new_id", F.col("delivery_id")).unionByName(
        delivery_log, allowMissingColumns=True
    )
    latest = combined.groupBy("run_date").agg(F.max_by("new_id", "delivery_id"))
    return dict(sorted(latest.dropna().collect()))


def _compute_order_counts(orders: DataFrame, today: date, rules: Rules) -> DataFrame:
    partition_id = F.spark_partition_id().alias("task")
    return materialize(
        profile_orders(orders, _get_row_rules(rules), today, "run_date", partition_id),
        "tallies",
    )


def _should_repartition_records(
    records: DataFrame, counts_future: Future[DataFrame]
) -> bool:
    # The records must still be archived if profiling fails.
    return (
        is_broadcastable(records)
        or counts_future.exception() is not None
        or should_repartition_from_counts(counts_future.result(), "run_date")
    )


def _validate_deliveries(
    warehouse: Warehouse,
    deliveries: DataFrame,
    orders: DataFrame,
    counts_future: Future,
    today: date,
    rules: Rules,
) -> tuple[DeliveryStats, DataFrame]:
    # An interrupted run may have written rows for these deliveries. Exclude them to avoid double counting.
    claims, still_blocking = (
        table.read().join(deliveries, "delivery_id", "left_anti")
        for table in (warehouse.order_claims, warehouse.blocking_rows)
    )
    stats = DeliveryStats.beside(counts_future, orders, claims)
    sql_results = None
    if sql_rules := [rule for rule in rules if isinstance(rule, SqlRule)]:
        dwh_tables = {
            name: table.read()
            for (layer, name), table in warehouse.published_tables().items()
            if layer == "dwh"
        }
        sql_results = sql_rule_results(deliveries, orders, sql_rules, dwh_tables)
    row_rules = _get_row_rules(rules)
    verdicts = validate_deliveries(
        deliveries,
        stats.tallies,
        stats.uses,
        today,
        row_rules,
        still_blocking,
        sql_results,
    )
    return stats, materialize(verdicts, "verdicts")


def _get_row_rules(rules: Rules) -> list[Rule]:
    return [rule for rule in rules if isinstance(rule, Rule)]


def _archive_payloads(
    warehouse: Warehouse,
    latest_by_date: Mapping[date, int],
    records: DataFrame,
    regroup: bool | None = None,
) -> str | None:
    deliveries = create_local_df(
        warehouse.spark, latest_by_date.items(), "run_date date, delivery_id bigint"
    )
    try:
        warehouse.raw.archive_orders(deliveries, records, regroup)
    except (PySparkException, Py4JJavaError) as error:
        log.error("the raw archive was not written; the load goes on: %s", error)
        return str(error)
    return None
