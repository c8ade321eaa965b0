"""Run the warehouse jobs and reports. Exits with status 1 if manual review is needed."""

import logging
import os
import re
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from datetime import date

from pyspark.sql import SparkSession

from daybook import schemas
from daybook.functions.times import date_range, utc_now
from daybook.operators.quality import ORDER_RULES, Rule
from daybook.operators.sql_rules import SqlRule, run_sql_rules
from daybook.plans.aggregates import aggregate_metrics
from daybook.plans.daily import CUSTOMER_LIMIT, run_daily
from daybook.plans.dimensions import build_dimensions
from daybook.plans.ingest import ingest_orders, release_delivery
from daybook.plans.refresh import refresh_warehouse, retry_rejected_dates
from daybook.plans.reload import (
    read_archived_payloads,
    reload_payloads,
    read_uploaded_payloads,
)
from daybook.plans.setup import create_tables, load_history, get_table_sizes
from daybook.plans.site import (
    SiteLake,
    build_site_events,
    copy_source_tables,
    load_event_files,
    load_hourly_metrics,
)
from daybook.queries.index import get_all_queries
from daybook.reports.payloads import field_drift
from daybook.scratch import materialize
from daybook.session import build_session
from daybook.sources.api import fetch_hourly_metrics
from daybook.sources.database import read_database_table
from daybook.sources.dataset import Dataset
from daybook.sources.event_files import read_event_files
from daybook.sources.frames import create_dates_df
from daybook.sources.http import ApiClient
from daybook.sources.landing import LandingZone
from daybook.streaming.refresh import LiveRefresh
from daybook.warehouse import Warehouse

TOKEN_ENV_VAR = "DAYBOOK_API_TOKEN"


def _init(warehouse: Warehouse, args: Namespace) -> None:
    """Create any missing tables and optionally load historical orders."""
    if args.history:
        load_history(
            warehouse,
            warehouse.spark.read.schema(schemas.STORED_ORDER).parquet(args.history),
        )
    get_table_sizes(warehouse).show(truncate=False)


def _daily(warehouse: Warehouse, args: Namespace) -> bool:
    """Fetch API data for the run dates and refresh the whole warehouse."""
    report = run_daily(
        warehouse,
        _create_api_client(args),
        args.dates,
        today=args.today,
        rules=args.rule,
        customer_limit=args.customer_limit,
    )
    print(report)
    return report.needs_attention


def _refresh(warehouse: Warehouse, args: Namespace) -> bool:
    """Ingest a dataset's new deliveries, then refresh the dimensions and metrics."""
    dataset = Dataset(warehouse.spark, args.data)
    deliveries = dataset["order_deliveries"]
    records = dataset["order_feed"]
    report = refresh_warehouse(
        warehouse,
        deliveries,
        records,
        dataset,
        today=args.today,
        run_dates=args.dates,
        rules=args.rule,
    )
    print(report)
    return report.needs_attention


def _ingest(warehouse: Warehouse, args: Namespace) -> bool:
    """Archive, stage, validate and promote a dataset's new deliveries."""
    dataset = Dataset(warehouse.spark, args.data)
    deliveries = dataset["order_deliveries"]
    records = dataset["order_feed"]
    report = ingest_orders(
        warehouse,
        deliveries,
        records,
        today=args.today,
        run_dates=args.dates,
        rules=args.rule,
    )
    print(report)
    return report.needs_attention


def _reload(warehouse: Warehouse, args: Namespace) -> bool:
    """Replay raw payloads from the archive or uploaded JSON array files through the quality gate."""
    payloads = (
        read_uploaded_payloads(warehouse.spark, args.uploads)
        if args.uploads
        else read_archived_payloads(warehouse.raw)
    )
    report = reload_payloads(
        warehouse, payloads, today=args.today, run_dates=args.dates, rules=args.rule
    )
    print(report)
    return report.needs_attention


def _dimensions(warehouse: Warehouse, args: Namespace) -> bool:
    """Upsert a dataset's snapshots, add the run dates to the date dimension, and retry rejected category dates."""
    run_dates = create_dates_df(warehouse.spark, args.dates or [args.today])
    build_dimensions(warehouse, Dataset(warehouse.spark, args.data), run_dates)
    return bool(retry_rejected_dates(warehouse, utc_now()))


def _aggregate(warehouse: Warehouse, args: Namespace) -> bool:
    """Rebuild the four metric tables for the run dates."""
    rejected_dates = aggregate_metrics(warehouse, args.dates or [args.today])
    return bool(rejected_dates)


def _watch(warehouse: Warehouse, args: Namespace) -> None:
    """Refresh the warehouse as deliveries arrive in a landing zone."""
    job = LiveRefresh(warehouse, Dataset(warehouse.spark, args.data), rules=args.rule)
    job.start(
        LandingZone(warehouse.spark, args.landing).stream(), args.every
    ).awaitTermination()


def _check(warehouse: Warehouse, args: Namespace) -> bool:
    """Run SQL rules on the tables, as in `SELECT count(*) FROM staging.orders WHERE dt = '{{ ds }}'`."""
    rules = warehouse.spark.read.json(
        args.sql_rules, schemas.INPUTS["quality_rules"], multiLine=True, mode="FAILFAST"
    )
    failed = False
    for run_date in args.dates or [args.today]:
        report = run_sql_rules(rules, run_date)
        report.show(report.count(), truncate=False)
        failed |= not report.filter("verdict = 'fail'").isEmpty()
    return failed


def _drift(warehouse: Warehouse, args: Namespace) -> bool:
    """Report schema drift in the archived order payloads: unknown fields, missing fields and type mismatches."""
    payloads = warehouse.raw.order_texts()
    findings = field_drift(
        payloads.filter(payloads.dt.isin(args.dates)) if args.dates else payloads
    ).filter("finding != 'ok'")
    findings = materialize(findings, "findings")
    findings.orderBy("dt", "field_name").show(findings.count(), truncate=False)
    return not findings.isEmpty()


def _release(warehouse: Warehouse, args: Namespace) -> None:
    """Stop a delivery's future-dated rows from blocking later deliveries."""
    release_delivery(warehouse, args.delivery_id)


def _load_events(spark: SparkSession, args: Namespace) -> None:
    """Load a folder of daily event files into a lake."""
    load_event_files(
        SiteLake(spark, args.lake), read_event_files(spark, args.event_files)
    )


def _copy_database(spark: SparkSession, args: Namespace) -> None:
    """Copy the users and events tables from the operational database into a lake."""
    users, events = (
        read_database_table(spark, args.jdbc_url, f"{args.schema}.{name}")
        for name in ("users", "events")
    )
    copy_source_tables(SiteLake(spark, args.lake), users, events)


def _merge_events(spark: SparkSession, args: Namespace) -> None:
    """Merge events from the operational database and a folder of event files into a lake's site events."""
    db_events = read_database_table(spark, args.jdbc_url, f"{args.schema}.events")
    build_site_events(
        SiteLake(spark, args.lake), db_events, read_event_files(spark, args.event_files)
    )


def _load_hourly(spark: SparkSession, args: Namespace) -> bool:
    """Load hourly site metrics for the run dates from the API into a lake."""
    responses = fetch_hourly_metrics(
        spark, _create_api_client(args), args.dates or [args.today], utc_now()
    )
    responses.raise_if_failed()
    return load_hourly_metrics(SiteLake(spark, args.lake), responses.records) > 0


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query on a dataset."""
    result = get_all_queries()[args.name](spark, args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)


def _create_api_client(args: Namespace) -> ApiClient:
    return ApiClient(args.api, os.environ.get(TOKEN_ENV_VAR))


def _parse_date_range(text: str) -> list[date]:
    start, _, end = text.partition("..")
    dates = date_range(date.fromisoformat(start), date.fromisoformat(end or start))
    if not dates:
        raise ValueError(text)
    return dates


def _parse_rule(text: str) -> Rule | SqlRule:
    name, sql = text.split("=", 1)
    return (
        SqlRule(name, sql)
        if re.match(r"(?i)\s*(select|with)\b", sql)
        else Rule(name, sql)
    )


def _option_specs() -> dict[str, dict]:
    return {
        "--warehouse": {"required": True, "help": "location of the warehouse"},
        "--raw": {"help": "location of the raw zone (default: inside the warehouse)"},
        "--catalog-prefix": {
            "default": "",
            "help": "prefix of the three databases in Spark's catalog",
        },
        "--data": {"required": True, "help": "folder of input tables"},
        "--history": {"help": "Parquet table of the orders stored so far"},
        "--api": {
            "required": True,
            "help": f"base URL of the API; the token is read from {TOKEN_ENV_VAR}",
        },
        "--customer-limit": {
            "type": int,
            "default": CUSTOMER_LIMIT,
            "help": "customers to ask for (%(default)s)",
        },
        "--dates": {
            "type": _parse_date_range,
            "metavar": "FIRST[..LAST]",
            "help": "run dates",
        },
        "--today": {
            "type": date.fromisoformat,
            "default": utc_now().date(),
            "help": "default: the UTC date",
        },
        "--rule": {
            "type": _parse_rule,
            "action": "append",
            "default": list(ORDER_RULES),
            "metavar": "NAME=SQL",
            "help": "a further quality rule: a condition that is true for a bad order, or a query that counts them",
        },
        "--sql-rules": {
            "required": True,
            "help": "JSON array of objects with rule_no, rule_name and rule_sql",
        },
        "--uploads": {
            "help": "raw zone of JSON array files to read instead of the warehouse's own archive"
        },
        "--landing": {"required": True, "help": "location of the landing zone"},
        "--every": {
            "help": "keep running and look at this interval, such as '1 minute'"
        },
        "--lake": {"required": True, "help": "location of the site tables"},
        "--event-files": {
            "required": True,
            "help": "folder of files named events_<yyyy-MM-dd>.csv",
        },
        "--jdbc-url": {"required": True, "help": "the operational database"},
        "--schema": {
            "default": "source",
            "help": "its schema that holds the tables users and events",
        },
        "--output": {
            "help": "new folder for the result as Parquet (default: print the first rows)"
        },
        "delivery_id": {"type": int},
        "name": {
            "choices": sorted(get_all_queries()),
            "metavar": "NAME",
            "help": "one of %(choices)s",
        },
    }


_WAREHOUSE_OPTIONS = ["--warehouse", "--raw", "--catalog-prefix"]
_COMMANDS = {
    "init": (_init, [*_WAREHOUSE_OPTIONS, "--history"]),
    "daily": (
        _daily,
        [
            *_WAREHOUSE_OPTIONS,
            "--api",
            "--dates",
            "--today",
            "--rule",
            "--customer-limit",
        ],
    ),
    "refresh": (
        _refresh,
        [*_WAREHOUSE_OPTIONS, "--data", "--dates", "--today", "--rule"],
    ),
    "ingest": (
        _ingest,
        [*_WAREHOUSE_OPTIONS, "--data", "--dates", "--today", "--rule"],
    ),
    "reload": (
        _reload,
        [*_WAREHOUSE_OPTIONS, "--uploads", "--dates", "--today", "--rule"],
    ),
    "dimensions": (_dimensions, [*_WAREHOUSE_OPTIONS, "--data", "--dates", "--today"]),
    "aggregate": (_aggregate, [*_WAREHOUSE_OPTIONS, "--dates", "--today"]),
    "watch": (
        _watch,
        [*_WAREHOUSE_OPTIONS, "--data", "--landing", "--every", "--rule"],
    ),
    "check": (_check, [*_WAREHOUSE_OPTIONS, "--sql-rules", "--dates", "--today"]),
    "drift": (_drift, [*_WAREHOUSE_OPTIONS, "--dates"]),
    "release": (_release, [*_WAREHOUSE_OPTIONS, "delivery_id"]),
    "load-events": (_load_events, ["--lake", "--event-files"]),
    "copy-database": (_copy_database, ["--lake", "--jdbc-url", "--schema"]),
    "merge-events": (
        _merge_events,
        ["--lake", "--event-files", "--jdbc-url", "--schema"],
    ),
    "load-hourly": (_load_hourly, ["--lake", "--api", "--dates", "--today"]),
    "query": (_query, ["name", "--data", "--output"]),
}


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="daybook", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    options = _option_specs()
    for name, (handler, flags) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for flag in flags:
            subparser.add_argument(flag, **options[flag])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("daybook").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    if "warehouse" not in args:
        return 1 if args.run(spark, args) else 0
    warehouse = Warehouse(spark, args.warehouse, args.raw, args.catalog_prefix)
    create_tables(warehouse)
    return 1 if args.run(warehouse, args) else 0
