"""Explicit input schemas. No reader uses schema inference."""

ORDER_RECORD = """id string, order_date date, seller_id string, customer_id string, product_id string,
    product string, quantity int, unit_price decimal(10,2), total decimal(16,4), status string"""
SELLER_RECORD = "id string, name string, country string, joined_date date"
PRODUCT_RECORD = "id string, name string, category string, price decimal(10,2), stock int, active boolean"
CUSTOMER_RECORD = "id string, name string, email string, city string, registered_date date, active boolean"

# An order as returned by the API and stored in the raw zone, where the order date is named `date`.
ORDER_PAYLOAD = ORDER_RECORD.replace("order_date", "date")

# Raw JSON array elements with their surrounding delimiters and whitespace. RECEIVED is one stored element.
_ELEMENT = "before: string, text: string, after: string"
ELEMENTS = f"array<struct<{_ELEMENT}>>"
RECEIVED = f"received struct<{_ELEMENT}, record_no: bigint>"

# A delivery is one fetch of one day's orders. Delivery ids increase in arrival order.
DELIVERY = "delivery_id bigint, run_date date"

# A record's position across all snapshots of its feed. Later records take precedence.
SNAPSHOT_POSITION = "record_no bigint, snapshot_date date"

STORED_ORDER = """order_id string, seller_id string, customer_id string, product_id string, dt date,
    quantity int, total_amount decimal(10,2), status string, loaded_at timestamp_ntz"""

# The hourly site metric types that the API serves.
METRIC_TYPES = ["page_views", "api_calls", "errors", "latency_ms"]

INPUTS = {
    "order_deliveries": f"{DELIVERY}, fetched_at timestamp_ntz, faults array<int>",
    "order_feed": f"delivery_id bigint, {ORDER_RECORD}",
    "order_history": STORED_ORDER,
    "seller_feed": f"{SNAPSHOT_POSITION}, {SELLER_RECORD}",
    "product_feed": f"{SNAPSHOT_POSITION}, {PRODUCT_RECORD}",
    "customer_feed": f"{SNAPSHOT_POSITION}, {CUSTOMER_RECORD}",
    "quality_rules": "rule_no bigint, rule_name string, rule_sql string",
    "app_users": """id bigint, username string, email string, city string, created_at timestamp_ntz,
        active boolean""",
    "app_events": "id bigint, user_id bigint, event_type string, event_data string, created_at timestamp_ntz",
    "event_csv_lines": "line_no bigint, file_name string, line_text string",
    "hourly_metrics": """metric_date date, hour_of_day int, metric_type string, metric_value int,
        fetched_at timestamp_ntz""",
    "monitor_samples": "metric string, series string, sampled_at timestamp_ntz, sample_value double",
}
