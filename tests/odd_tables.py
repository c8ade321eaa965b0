"""Generators for small synthetic input tables with frequent edge cases.

Values are drawn from small pools, so ties, duplicates, hot keys and nulls are common. Timestamps
fall on window boundaries and in the New York daylight saving time gap.
"""

import json
from datetime import date, datetime, time, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

import duckdb
import pyarrow as pa

from daybook.schemas import INPUTS, METRIC_TYPES

DST_TRANSITION_TIME = datetime(2025, 3, 9, 1, 30)
HISTORY_DAYS = [
    date(2024, 12, 20) + timedelta(days=n)
    for n in (0, 1, 7, 12, 13, 30, 31, 42, 43, 61, 74, 104)
]
RUN_DATES = HISTORY_DAYS[-2:] + [date(2025, 6, day) for day in range(25, 31)]
SNAPSHOT_DATES = [
    date(2024, 12, 21),
    date(2025, 1, 20),
    date(2025, 4, 4),
    date(2025, 6, 1),
]

SELLER_IDS = ["S1"] * 4 + [
    "S2",
    "S3",
    "s3",
    "S3 ",
    "S4",
    "S5",
    "S\uffff",
    "S😀",
    "S" * 30,
    "",
]
PRODUCT_IDS = ["P1"] * 6 + [f"P{n}" for n in range(2, 16)] + ["p2", "P😀", "P\uffff"]
CUSTOMER_IDS = ["C1"] * 12 + [f"C{n}" for n in range(2, 26)] + ["c2", " C2"]
AMOUNTS = [
    Decimal(text)
    for text in ("10.00", "10.00", "20.00", "0.01", "33.33", "99999999.99")
]
STATUSES = ["completed", "pending", " Shipped ", "SHIPPED", "\t", "annulée", "ANNULÉE"]
EMAILS = [
    None,
    "",
    " ",
    "none@x.invalid",
    "no-at-sign",
    "x" * 200 + "@x.test",
    " A1@X.TEST ",
] + [f"a{n}@x.test" for n in range(70)]

ORDER_DEFECTS = [
    {"id": None},
    {"id": "O" * 31},
    {"id": "H0"},
    {"seller_id": None},
    {"customer_id": "😀" * 31},
    {"customer_id": "😀" * 30},
    {"order_date": None},
    {"quantity": 0},
    {"quantity": None},
    {"total": Decimal("0.0049")},
    {"total": Decimal("0.0050")},
    {"total": Decimal("-1.0050")},
    {"total": Decimal("99999999.9950")},
    {"total": Decimal("-99999999999.0000")},
    {"total": None},
    {"status": "  "},
    {"status": None},
    {"status": "s" * 21},
]
PAYLOADS = [
    None,
    "",
    "null",
    "[]",
    "{}",
    '[{"page": "/a"}]',
    '{"page": "/a"} x',
    '{"page": "/a"',
    "{'page': '/a'}",
]
PAYLOADS += [
    '{"page": "/a"},{"page": "/b"}',
    '{"Page": "/a", "from": {"device": "tv"}}',
    ' {"page": "\\u00e9\\n"} ',
]
CSV_FIELDS = {
    "user_id": ["1", "2", "", '"2"', "-1", " 1"],
    "event_type": ["click", "click", "Click", '"a,b"', "", '""', " "],
    "page": [
        "/a",
        "",
        '""',
        '"say ""hi"""',
        '""""',
        " /é😀 ",
        "\\",
        '"\\"',
        "#",
        'a"b',
        '"a"b',
        "a,b",
        '"open',
    ],
    "duration_ms": ["5", "", "007", "9" * 18, "9" * 19, "1.5", "٣"],
    "device": ["mobile", "", "null", "\uffff", "\0", '"two\nlines"'],
}
INVALID_CSV_TIMESTAMPS = [
    "2025-02-30T00:00:00",
    "2025-03-09T24:00:00",
    "2025-03-09 02:00:00",
    "2025-3-9T02:00:00",
    "",
]


def write_edge_case_tables(output_dir: Path, seed: int) -> str:
    """Generate all input tables, write them to `output_dir` and return its path."""
    rng = Random(seed)
    history = generate_order_history(rng)
    deliveries, records = generate_deliveries(rng, history)
    tables = {
        "order_history": history,
        "order_deliveries": deliveries,
        "order_feed": records,
        "quality_rules": [],
        **_generate_snapshots(rng),
        **_generate_site_tables(rng),
        "hourly_metrics": _generate_hourly_metrics(rng),
        "monitor_samples": _generate_monitor_samples(rng),
    }
    return write_tables(output_dir, tables)


def write_tables(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write every input table as Parquet; tables missing from `tables` are written empty."""
    connection = duckdb.connect()
    for name, schema in INPUTS.items():
        columns = schema.replace("timestamp_ntz", "timestamp").replace(
            "array<int>", "int[]"
        )
        connection.execute(f"CREATE TABLE {name} ({columns})")
        if tables.get(name):
            connection.register("made_up", pa.Table.from_pylist(tables[name]))
            connection.execute(f"INSERT INTO {name} BY NAME FROM made_up")
        connection.table(name).write_parquet(str(output_dir / f"{name}.parquet"))
    return str(output_dir)


def generate_order_history(rng: Random) -> list[dict]:
    return [
        {
            "order_id": f"H{n}",
            "seller_id": rng.choice(SELLER_IDS + ["unknown"]),
            "customer_id": rng.choice(CUSTOMER_IDS + ["unknown"]),
            "product_id": rng.choice(PRODUCT_IDS + ["unknown"]),
            "dt": (day := rng.choice(HISTORY_DAYS)),
            "quantity": rng.choice([1, 2, 3, 0, -2, 2**31 - 1]),
            "total_amount": rng.choice(AMOUNTS) * rng.choice([1, 1, 1, -1, 0]),
            "status": rng.choice(STATUSES + [""]),
            "loaded_at": rng.choice(
                [
                    None,
                    *[datetime.combine(day + timedelta(1), time(h)) for h in (1, 6, 7)],
                ]
            ),
        }
        for n in range(200)
    ]


def generate_deliveries(
    rng: Random, history: list[dict], count: int = 40
) -> tuple[list[dict], list[dict]]:
    """Generate deliveries with replays, empty payloads, misdated records, ID conflicts and a future date near the end."""
    deliveries, records = [], []
    for delivery_id in range(1, count + 1):
        run_date = rng.choice(RUN_DATES)
        faults = rng.choice([None, [], [], [500], [0, 429], [403, 503, 0], [500] * 4])
        deliveries.append(
            {
                "delivery_id": delivery_id,
                "run_date": run_date,
                "fetched_at": DST_TRANSITION_TIME,
                "faults": faults,
            }
        )
        candidate_ids = [
            order["order_id"] for order in history if order["dt"] == run_date
        ][:4]
        candidate_ids += [f"{run_date}/{n}" for n in range(12)]
        sampled_ids = rng.sample(candidate_ids, rng.choice([0, 3, 5, 6]))
        payload = [
            _generate_order(rng, delivery_id, order_id, run_date)
            for order_id in sampled_ids
        ]
        if rng.random() < 0.4:
            other_date = rng.choice(RUN_DATES)
            misdated_id = rng.choice(
                [f"{other_date}/{rng.randrange(12)}", "stray 1", "stray 2"]
            )
            payload.append(_generate_order(rng, delivery_id, misdated_id, other_date))
        if payload and rng.random() < 0.35:
            rng.choice(payload).update(rng.choice(ORDER_DEFECTS))
        if payload and rng.random() < 0.1:
            payload.append(payload[0] | rng.choice([{}, {"status": "pending"}]))
        if delivery_id == count // 2:
            payload = [
                _generate_order(rng, delivery_id, "flawed", run_date) | defect
                for defect in ORDER_DEFECTS * 2
            ]
        if delivery_id == count - 4:
            payload = [_generate_order(rng, delivery_id, "ahead", date(2025, 7, 1))]
        records += payload
    return deliveries, records + [
        _generate_order(rng, 999, "of no delivery", RUN_DATES[-1])
    ]


def _generate_order(
    rng: Random, delivery_id: int, order_id: str, order_date: date
) -> dict:
    return {
        "delivery_id": delivery_id,
        "id": order_id,
        "order_date": order_date,
        "seller_id": rng.choice(["S1", "S1", "S2", "unknown"]),
        "customer_id": rng.choice(["C1", "C2"]),
        "product_id": rng.choice(["P1", "P1", "P2", "P3", "unknown"]),
        "product": rng.choice([None, "", 'a "b"\n\\😀\u2028']),
        "quantity": 1,
        "unit_price": rng.choice([None, Decimal("1.10")]),
        "total": rng.choice(
            [Decimal("10.0000"), Decimal("10.0049"), Decimal("10.0050")]
        ),
        "status": rng.choice(["completed", "completed", "\t"]),
    }


def _generate_snapshots(rng: Random) -> dict[str, list[dict]]:
    def generate_feed(ids: list[str], **pools: list) -> list[dict]:
        pools |= {"id": ids + [None, "X" * 31], "snapshot_date": SNAPSHOT_DATES}
        record_numbers = range(len(ids) * 4)
        return [
            {"record_no": n} | {name: rng.choice(pool) for name, pool in pools.items()}
            for n in record_numbers
        ]

    names = ["North", "North", "North", "north", "😀" * 100, "n" * 101, None]
    dates = [date(2024, 11, 30), date(2025, 1, 1), date(2025, 1, 31), None]
    flags = [True, True, False, None]
    return {
        "seller_feed": generate_feed(
            SELLER_IDS,
            name=names,
            country=["FR", "FR", "fr", None, "c" * 101],
            joined_date=dates[2:],
        ),
        "customer_feed": generate_feed(
            CUSTOMER_IDS,
            name=names,
            email=EMAILS,
            city=["Lyon", "", None],
            registered_date=dates,
            active=flags,
        ),
        "product_feed": generate_feed(
            PRODUCT_IDS,
            name=names,
            category=["tools"] * 12 + ["Tools", "", None, "c" * 51],
            price=[
                Decimal("10.00"),
                Decimal("10.00"),
                Decimal("99999999.99"),
                Decimal("0.00"),
                None,
            ],
            stock=[5, 0, -3, 2**31 - 1, None],
            active=flags,
        ),
    }


def _generate_site_tables(rng: Random) -> dict[str, list[dict]]:
    def generate_timestamp() -> datetime:
        return DST_TRANSITION_TIME + timedelta(
            days=rng.choice([0, 0, 1, 5]), minutes=rng.randrange(-150, 150, 15)
        )

    def generate_payload() -> str | None:
        fields = {
            "page": rng.choice(["/a", "/b", 'q="x"', "", None, 7, True]),
            "device": rng.choice(["mobile", "Mobile", "TÉLÉ", None]),
            "duration_ms": rng.choice(
                [5, "12", "007", 1.5, -1, "n/a", "12\n", 10**18 - 1, 10**18, None]
            ),
        }
        return rng.choice([json.dumps(fields), rng.choice(PAYLOADS)])

    def generate_csv_line(event: dict) -> str:
        timestamp = (event["created_at"] or DST_TRANSITION_TIME).isoformat(
            timespec="seconds"
        )
        fields = {
            "id": rng.choice(["", "", "00", "1"]) + str(event["id"]),
            "user_id": str(event["user_id"] or ""),
        }
        fields |= {
            "event_type": event["event_type"],
            "page": "/a",
            "duration_ms": "",
            "device": "",
        }
        fields |= {"created_at": timestamp}
        mutated_field, pool = rng.choice(
            [
                *CSV_FIELDS.items(),
                (
                    "created_at",
                    [*INVALID_CSV_TIMESTAMPS, f'"{timestamp}"', f"{timestamp}\r"],
                ),
            ]
        )
        return ",".join((fields | {mutated_field: rng.choice(pool)}).values())

    events = [
        {
            "id": n,
            "user_id": rng.choice([1, 1, 1, None, *range(2, 10)]),
            "event_type": rng.choice(["page_view", "click", "purchase", "Purchase"]),
            "event_data": generate_payload(),
            "created_at": rng.choice(
                [
                    generate_timestamp(),
                    generate_timestamp(),
                    generate_timestamp(),
                    generate_timestamp() - timedelta(microseconds=1),
                    None,
                ]
            ),
        }
        for n in range(400)
    ]
    csv_lines = [generate_csv_line(event) for event in rng.choices(events, k=400)] + [
        "",
        ",".join(["id", *CSV_FIELDS, "created_at"]),
    ]
    users = [
        {
            "id": n,
            "username": "ann",
            "email": rng.choice(EMAILS[1:]),
            "city": "Lyon",
            "active": n % 2 == 0,
        }
        for n in (1, 2, 3, *range(20, 60))
    ]
    line_records = [
        {"line_no": n, "file_name": f"events_2025-03-1{n % 2}.csv", "line_text": text}
        for n, text in enumerate(csv_lines)
    ]
    pages = [
        "/p/P1",
        "/p/P1",
        "/p/P2",
        "/p/p1",
        "/p/P1 ",
        "/p/",
        "/P/P1",
        "/p/unlisted",
    ]
    events += [
        {
            "id": n,
            "user_id": rng.choice([1, 2, None]),
            "event_type": "page_view",
            "event_data": json.dumps({"page": rng.choice(pages)}),
            "created_at": datetime.fromordinal(rng.choice(RUN_DATES).toordinal()),
        }
        for n in range(5000, 5120)
    ]
    return {"app_events": events, "app_users": users, "event_csv_lines": line_records}


def _generate_hourly_metrics(rng: Random) -> list[dict]:
    readings = {}
    for _ in range(1500):
        day = HISTORY_DAYS[0] + timedelta(days=rng.randrange(32))
        metric_type = rng.choice([*METRIC_TYPES, "Errors"])
        values = (
            [7]
            if metric_type == "latency_ms"
            else [10, 11, 12] * 8 + [0, 500, 2**31 - 1, None]
        )
        fetched_at = DST_TRANSITION_TIME + timedelta(hours=rng.randrange(2))
        readings[day, rng.choice([0, 0, 23, 24]), metric_type, fetched_at] = rng.choice(
            values
        )
    readings |= {
        (HISTORY_DAYS[-1], hour, "page_views", DST_TRANSITION_TIME): hour
        for hour in range(24)
    }
    key_columns = ["metric_date", "hour_of_day", "metric_type", "fetched_at"]
    rows = [
        dict(zip(key_columns, key, strict=True), metric_value=value)
        for key, value in readings.items()
    ]
    return rows + rng.choices(rows, k=100)


def _generate_monitor_samples(rng: Random) -> list[dict]:
    metrics = [
        "scheduler_heartbeat_total",
        "task_successes_total",
        "task_failures_total",
        "task_duration_sum",
    ]
    metrics += [
        "task_duration_count",
        "runs_running",
        "workflows_loaded",
        "import_errors",
        "Import_Errors",
    ]
    rows = []
    for series, change_probability, outlier_interval in [
        ("a", 0.6, 0.5),
        ("A", 0.05, 1800),
        ("", 0.3, 1800),
    ]:
        values = dict.fromkeys(metrics, 1.0)
        sampled_at = DST_TRANSITION_TIME - timedelta(hours=2)
        while sampled_at < DST_TRANSITION_TIME + timedelta(hours=2):
            sampled_at += timedelta(
                seconds=rng.choice([15, 60, 60, 75, 150, 300, outlier_interval])
            )
            for metric in rng.sample(metrics, 8):
                if rng.random() < change_probability:
                    values[metric] = rng.choice(
                        [values[metric] + 1.1, values[metric] + 3, 0.0, -0.0, 0.5, 1.0]
                    )
                value = rng.choice(
                    [values[metric]] * 20
                    + [None, float("nan"), float("inf"), float("-inf")]
                )
                rows.append(
                    {
                        "metric": metric,
                        "series": series,
                        "sampled_at": sampled_at,
                        "sample_value": value,
                    }
                )
    rows += rng.choices(rows, k=100)
    rng.shuffle(rows)
    return rows
