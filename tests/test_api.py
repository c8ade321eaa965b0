"""Tests for the REST source and the scheduled daily run. The API, token and responses are fakes."""

import io
import json
from collections import Counter
from datetime import datetime
from decimal import Decimal
from urllib.error import HTTPError
from urllib.parse import parse_qsl, urlsplit

import pytest

from daybook.plans.daily import run_daily
from daybook.plans.reload import read_archived_payloads, reload_payloads
from daybook.reports.payloads import field_drift
from daybook.schemas import METRIC_TYPES
from daybook.sources import http
from daybook.sources.api import fetch_hourly_metrics, fetch_orders, order_fetch_report
from daybook.sources.http import (
    NO_RESPONSE,
    ApiClient,
    RequestFailed,
    iter_response_objects,
    http_get,
)
from tests.rows import MONDAY, TUESDAY, WEDNESDAY, make_delivery_dfs, tuples, values

NOW = datetime(2025, 1, 8, 1)


def make_scripted_api(responses_by_path: dict[str, list]) -> ApiClient:
    """Create a stubbed API client that serves each path's responses in order, each an error status or a body."""
    request_counts = Counter()

    def transport(url, headers, timeout):
        path = url.removeprefix("https://shop.invalid/")
        response = (
            responses_by_path[path][request_counts[path]]
            if headers["Authorization"] == "Bearer made-up"
            else 403
        )
        request_counts[path] += 1
        if isinstance(response, int):
            raise RequestFailed(response, f"status {response}")
        return [response.encode()]

    return ApiClient(
        "https://shop.invalid/",
        "made-up",
        pause=0,
        parallel_requests=2,
        transport=transport,
    )


def make_orders_body(day, *order_ids):
    defaults = {
        "seller_id": "S1",
        "customer_id": "C1",
        "product_id": "P1",
        "quantity": 1,
        "total": 10.005,
        "status": "new",
    }
    return json.dumps(
        [
            {"id": order_id, "date": str(day), "unknown_field": [1]} | defaults
            for order_id in order_ids
        ]
    )


@pytest.mark.parametrize(
    "body",
    ["", "[", "[{}", "[{},]", "[{}] x", "{}", "[1]", "[{}{}]", "[[{}]]", "<html>"],
)
def test_response_must_be_complete_array_of_objects(body):
    with pytest.raises(RequestFailed):
        list(iter_response_objects([body.encode()]))


def test_client_uses_default_retries_and_timeout_and_hides_token(monkeypatch):
    retry_delays, requests = [], []
    monkeypatch.setattr(http.time, "sleep", retry_delays.append)

    def reject_request(url, headers, timeout):
        requests.append((headers.get("Authorization"), timeout))
        raise RequestFailed(400 + len(requests), "refused")

    (result,) = ApiClient("https://shop.invalid", transport=reject_request).get(
        "https://shop.invalid/sellers"
    )
    assert (result["attempt"], result["last_error"]) == (3, 403)
    assert (requests, retry_delays) == ([(None, 30)] * 3, [2, 2])
    assert "made-up" not in repr(ApiClient("https://shop.invalid", "made-up"))


@pytest.mark.parametrize(
    ("error", "status"),
    [(HTTPError("u", 503, "busy", {}, None), 503), (TimeoutError(), NO_RESPONSE)],
)
def test_http_errors_and_timeouts_map_to_status_codes(monkeypatch, error, status):
    def failing_urlopen(request, timeout):
        raise error

    monkeypatch.setattr(http, "urlopen", failing_urlopen)
    with pytest.raises(RequestFailed) as exc_info:
        list(http_get("https://shop.invalid", {}, 1))
    assert exc_info.value.status == status


def test_http_get_sends_headers_and_streams_body(monkeypatch):
    monkeypatch.setattr(
        http,
        "urlopen",
        lambda request, timeout: io.BytesIO(request.get_header("Accept").encode()),
    )
    assert list(http_get("https://shop.invalid", {"Accept": "echo"}, 1)) == [b"echo"]


def test_retries_do_not_duplicate_records(spark):
    truncated_body = make_orders_body(MONDAY, *map(str, range(6000)))[:-40]
    api = make_scripted_api(
        {
            f"orders?date={MONDAY}": [
                404,
                truncated_body,
                make_orders_body(MONDAY, "a", "b"),
            ],
            f"orders?date={TUESDAY}": ["[]"],
            f"orders?date={WEDNESDAY}": [
                500,
                429,
                NO_RESPONSE,
                make_orders_body(WEDNESDAY, "too late"),
            ],
        }
    )
    deliveries_df, _ = make_delivery_dfs(
        spark, {1: (MONDAY, []), 2: (TUESDAY, []), 3: (WEDNESDAY, [])}
    )
    responses = fetch_orders(api, deliveries_df)
    fetched_rows = tuples(
        responses.records, "delivery_id", "record_no", "id", "order_date"
    )
    assert fetched_rows == [(1, 1, "a", MONDAY), (1, 2, "b", MONDAY)]
    assert tuples(order_fetch_report(responses)) == [
        (1, MONDAY, 3, True, None, 2, Decimal("20.0100")),
        (2, TUESDAY, 1, True, None, 0, Decimal(0)),
        (3, WEDNESDAY, 3, False, NO_RESPONSE, None, None),
    ]


def test_hourly_metrics_are_fetched_per_date_and_type(spark):
    body = json.dumps([{"date": str(MONDAY), "hour": 5, "value": 9}])
    api = make_scripted_api(
        {
            f"metrics?date={MONDAY}&metric_type={metric_type}": [body]
            for metric_type in METRIC_TYPES
        }
    )
    metrics_df = fetch_hourly_metrics(spark, api, [MONDAY], NOW).records
    assert tuples(metrics_df) == [
        (MONDAY, 5, metric_type, 9, NOW) for metric_type in sorted(METRIC_TYPES)
    ]


def test_daily_run_loads_successful_fetches_and_replays_as_new_delivery(warehouse):
    snapshots = {
        "sellers": [
            json.dumps(
                [{"id": "S1", "name": "Old name"}, {"id": "S1", "name": "North"}]
            )
        ],
        "products": [
            json.dumps(
                [{"id": "P1", "name": "Saw", "category": "tools", "price": 9.99}]
            )
        ],
        "customers?limit=500": ["[]"],
    }
    initial_responses = {
        f"orders?date={MONDAY}": [make_orders_body(MONDAY, "a", "b")],
        f"orders?date={TUESDAY}": [500, 500, 502],
    }
    with pytest.raises(RequestFailed, match="502"):
        run_daily(
            warehouse,
            make_scripted_api(snapshots | initial_responses),
            [MONDAY, TUESDAY],
            now=NOW,
        )
    sales = tuples(warehouse.metrics("seller").read(), "dt", "seller_name", "revenue")
    assert sales == [(MONDAY, "North", Decimal("20.02"))]

    replay_responses = {f"orders?date={MONDAY}": [make_orders_body(MONDAY, "b")]}
    run_daily(
        warehouse, make_scripted_api(snapshots | replay_responses), [MONDAY], now=NOW
    )
    assert values(warehouse.metrics("category").read(), "revenue") == [Decimal("10.01")]
    assert values(warehouse.delivery_log.read(), "delivery_id") == [1, 3]
    assert tuples(warehouse.alerts.read()) == [
        (2, TUESDAY, "unfetched", ["status 502"], NOW)
    ]


def make_shop_api(customer_count: int, orders_body: str) -> ApiClient:
    """Create a stubbed API client whose customers endpoint has a default limit of 100."""

    def transport(url, headers, timeout):
        limit = int(dict(parse_qsl(urlsplit(url).query)).get("limit", 100))
        customers = [
            {"id": f"C{n}", "tier": "gold"} for n in range(min(limit, customer_count))
        ]
        return [
            {"/orders": orders_body, "/customers": json.dumps(customers)}
            .get(urlsplit(url).path, "[]")
            .encode()
        ]

    return ApiClient("https://shop.invalid", parallel_requests=1, transport=transport)


@pytest.mark.parametrize(
    ("options", "loaded", "cut_short"),
    [({}, 320, False), ({"customer_limit": 300}, 300, True)],
)
def test_daily_run_requests_all_customers_and_reports_truncation_at_limit(
    warehouse, options, loaded, cut_short
):
    report = run_daily(
        warehouse,
        make_shop_api(320, make_orders_body(MONDAY, "a")),
        [MONDAY],
        now=NOW,
        **options,
    )
    assert warehouse.dimension("customer").read().count() == loaded
    assert report.customers_cut_short == ("cut short" in str(report)) == cut_short


def test_archive_preserves_rejected_response_byte_for_byte(warehouse):
    body = """ [ {"id": "é", "coupon": "SAVE", "quantity": "two", "date": "06/01/2025", "unit_price": 1.005,
        "total": null}, {"id": 7, "id": 7, "Id": [], "quantity": 1, "extra": {"id": true}, "product": false}\r\n]\n"""
    assert run_daily(
        warehouse, make_shop_api(0, body), [MONDAY], now=NOW
    ).needs_attention
    reload_payloads(warehouse, read_archived_payloads(warehouse.raw), today=WEDNESDAY)
    assert b"".join(warehouse.raw.restore_response(MONDAY)) == body.encode()

    drift_df = field_drift(warehouse.raw.order_texts()).filter(
        "finding != 'ok' AND json_type != 'absent'"
    )
    assert tuples(drift_df, "field_name", "json_type", "records", "finding") == [
        ("Id", "array", 1, "unknown"),
        ("coupon", "string", 1, "unknown"),
        ("extra", "object", 1, "unknown"),
        ("id", "number", 1, "wrong_type"),
        ("product", "boolean", 1, "wrong_type"),
        ("quantity", "string", 1, "wrong_type"),
        ("total", "null", 1, "missing"),
    ]
