"""Read the shop's REST API into DataFrames. Each request is a row, and executors send them in parallel."""

import logging
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, replace
from datetime import date, datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook import schemas
from daybook.functions.times import timestamp_literal
from daybook.scratch import materialize
from daybook.sources.frames import ddl_to_arrow_schema, create_dates_df
from daybook.sources.http import ApiClient, RequestFailed
from daybook.sources.writing import COMPRESSION_OPTIONS

log = logging.getLogger(__name__)

_OUTCOME_COLUMNS = ["fetched", "last_error", "message"]
_RESPONSE_CHUNK_SCHEMA = f"""url string, attempt int, offset bigint, records {schemas.ELEMENTS},
    fetched boolean, last_error int, message string"""
_SNAPSHOT_SCHEMAS = {
    "seller": schemas.SELLER_RECORD,
    "customer": schemas.CUSTOMER_RECORD,
    "product": schemas.PRODUCT_RECORD,
}
_HOURLY_PAYLOAD_SCHEMA = "date date, hour int, value int"


@dataclass(frozen=True)
class Responses:
    """The results of a batch of requests. Both DataFrames retain the original request columns.

    `outcomes` has one row per request: `attempts`, `fetched`, and `last_error` with its `message` if
    the request failed. `records` has the parsed records, numbered within their response by
    `record_no`, with the raw form of each in `received`.
    """

    outcomes: DataFrame
    records: DataFrame

    def failure(self) -> RequestFailed | None:
        """Return the last error of one failed request, or None if all succeeded."""
        outcome = self.outcomes.filter(~F.col("fetched")).first()
        return outcome and RequestFailed(outcome.last_error, outcome.message)

    def raise_if_failed(self) -> None:
        if failure := self.failure():
            raise failure


def fetch(
    api: ApiClient,
    requests: DataFrame,
    endpoint: str,
    params: Mapping[str, Column],
    schema: str,
) -> Responses:
    """Eagerly call an endpoint for each row of `requests`, materializing the responses to avoid re-fetching.

    The task that receives a response only splits it into records. Parsing is distributed across all tasks.
    """
    query_params = [
        F.concat(F.lit(f"{name}="), F.url_encode(value.cast("string")))
        for name, value in params.items()
    ]
    url_prefix = F.lit(f"{api.base_url.rstrip('/')}/{endpoint}{'?' if params else ''}")
    requests_with_url = requests.withColumn(
        "url", F.concat(url_prefix, F.concat_ws("&", *query_params))
    )
    responses = materialize(
        _fetch_urls(api, requests_with_url.select("url").distinct()),
        "responses",
        **COMPRESSION_OPTIONS["parquet"],
    )

    final_attempts = responses.filter(F.col("fetched").isNotNull()).select(
        "url", "attempt", *_OUTCOME_COLUMNS
    )
    outcomes = materialize(requests_with_url.join(final_attempts, "url"), "outcomes")
    for failure in outcomes.filter(~F.col("fetched")).toLocalIterator():
        log.warning(
            "gave up on %s after %d attempts: %s",
            failure.url,
            failure.attempt,
            failure.message,
        )
    raw_records = (
        responses.filter(F.col("fetched").isNull())
        .drop(*_OUTCOME_COLUMNS)
        .join(outcomes.filter("fetched"), ["url", "attempt"])
    )
    raw_element = F.col("element").withField("record_no", F.col("record_no"))
    parsed_records = raw_records.withColumns(
        {"record": F.from_json("element.text", schema), "received": raw_element}
    )
    return Responses(
        outcomes=outcomes.select(
            *requests.columns, F.col("attempt").alias("attempts"), *_OUTCOME_COLUMNS
        ),
        records=parsed_records.select(
            *requests.columns, "record_no", "record.*", "received"
        ),
    )


def _fetch_urls(api: ApiClient, urls: DataFrame) -> DataFrame:
    chunk_schema = ddl_to_arrow_schema(_RESPONSE_CHUNK_SCHEMA)

    def fetch_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for url in batch["url"].to_pylist():
                for chunk in api.get(url):
                    yield pa.RecordBatch.from_pylist([chunk], chunk_schema)

    return (
        urls.repartition(api.parallel_requests, "url")
        .mapInArrow(fetch_partition, _RESPONSE_CHUNK_SCHEMA)
        .select(
            "url",
            "attempt",
            *_OUTCOME_COLUMNS,
            "offset",
            F.posexplode_outer("records").alias("position", "element"),
        )
        .withColumn("record_no", F.col("offset") + F.col("position") + 1)
        .drop("offset", "position")
    )


def fetch_orders(
    api: ApiClient, deliveries: DataFrame, **extra_params: Column
) -> Responses:
    """Fetch the orders for each delivery's `run_date`. The records follow the order feed schema."""
    responses = fetch(
        api,
        deliveries,
        "orders",
        {"date": F.col("run_date")} | extra_params,
        schemas.ORDER_PAYLOAD,
    )
    return replace(
        responses, records=responses.records.withColumnRenamed("date", "order_date")
    )


def fetch_snapshot(
    spark: SparkSession,
    api: ApiClient,
    dimension: str,
    snapshot_date: date,
    limit: int | None = None,
) -> Responses:
    """Fetch all sellers, customers or products, or the first `limit`, as the snapshot for `snapshot_date`."""
    request = create_dates_df(spark, [snapshot_date]).toDF("snapshot_date")
    params = {} if limit is None else {"limit": F.lit(limit)}
    return fetch(api, request, f"{dimension}s", params, _SNAPSHOT_SCHEMAS[dimension])


def fetch_hourly_metrics(
    spark: SparkSession, api: ApiClient, dates: Iterable[date], fetched_at: datetime
) -> Responses:
    """Fetch the hourly site metrics of every type for each date, timestamped with `fetched_at`."""
    metric_type = F.explode(F.lit(schemas.METRIC_TYPES)).alias("metric_type")
    requests = create_dates_df(spark, dates).select("dt", metric_type)
    params = {"date": F.col("dt"), "metric_type": F.col("metric_type")}
    responses = fetch(api, requests, "metrics", params, _HOURLY_PAYLOAD_SCHEMA)
    readings = responses.records.select(
        F.col("date").alias("metric_date"),
        F.col("hour").alias("hour_of_day"),
        "metric_type",
        F.col("value").alias("metric_value"),
        timestamp_literal(fetched_at).alias("fetched_at"),
    )
    return replace(responses, records=readings)


def order_fetch_report(responses: Responses) -> DataFrame:
    """Report the outcome of each order fetch, with its record count and sum of order totals."""
    delivery_totals = responses.records.groupBy("delivery_id").agg(
        F.count("*").alias("records"), F.sum("total").alias("total_sum")
    )
    measures = [
        F.when(F.col("fetched"), F.zeroifnull(name)).alias(name)
        for name in ("records", "total_sum")
    ]
    report = responses.outcomes.join(delivery_totals, "delivery_id", "left")
    return report.select(
        "delivery_id", "run_date", "attempts", "fetched", "last_error", *measures
    )
