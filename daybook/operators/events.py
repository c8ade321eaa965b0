"""Parse site events from landed files and the operational event log into typed columns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions.events import (
    CSV_FIELDS,
    CSV_HEADER,
    parse_payload_objects,
    extract_single_object,
    split_event_line,
    cast_event_fields,
    parse_bigint,
)
from daybook.operators.hot_keys import skew_aware_join
from daybook.operators.ranking import latest_per_key


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add the seven typed event fields and a `valid` flag, dropping headers and empty lines. Supports streaming."""
    return (
        lines.filter(~F.col("line_text").isin("", CSV_HEADER))
        # Explode a single-element array so that downstream filters do not split each line again.
        .withColumn("fields", F.explode(F.array(split_event_line(F.col("line_text")))))
        .withColumns(cast_event_fields(F.col("fields")))
        .withColumn("valid", F.col("created_at").isNotNull())
        .drop("fields")
    )


def file_events(parsed: DataFrame) -> DataFrame:
    """Deduplicate the output of `parse_lines`, keeping the last valid line for each event id."""
    return latest_per_key(
        parsed.filter("valid").drop("valid", "line_text"), ["id"], ["line_no"]
    )


def flatten_payloads(events: DataFrame) -> DataFrame:
    """Replace the JSON `event_data` with its `page`, `device` and `duration_ms` fields."""
    payload = extract_single_object(F.col("objects"), F.col("event_data"))
    payload_cols = {
        "page": payload["page"],
        "device": payload["device"],
        "duration_ms": parse_bigint(payload["duration_ms"]),
    }
    parsed = events.withColumn("objects", parse_payload_objects(F.col("event_data")))
    return parsed.withColumns(payload_cols).drop("objects", "event_data")


def merge_events(log_df: DataFrame, file_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Merge and deduplicate log and file events, adding each event's `origin` and number of `copies` in the log.

    Log events with a non-null user and timestamp that match on every field except id are duplicates.
    The smallest id is kept, and the others are dropped from both sources. Each field, including
    `extra_cols`, takes the log value and falls back to the file value if that is null.
    """
    fields = [name for name in CSV_FIELDS if name != "id"]
    can_deduplicate = F.isnotnull("user_id") & F.isnotnull("created_at")
    deduplicated = (
        log_df.filter(can_deduplicate)
        .groupBy(fields)
        .agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    )
    event_struct = F.struct(*fields, *extra_cols)
    log_record = F.col("in_log")
    file_record = F.col("in_file")
    return (
        log_df.select(
            "id", event_struct.alias("in_log"), can_deduplicate.alias("may_repeat")
        )
        .join(deduplicated.select("id", "copies"), "id", "left")
        .join(file_df.select("id", event_struct.alias("in_file")), "id", "full")
        .filter(F.isnotnull("copies") | ~F.col("may_repeat").eqNullSafe(True))
        .select(
            F.col("id").alias("event_id"),
            *[
                F.coalesce(log_record[name], file_record[name]).alias(name)
                for name in (*fields, *extra_cols)
            ],
            F.when(file_record.isNull(), "database")
            .when(log_record.isNull(), "file")
            .otherwise("both")
            .alias("origin"),
            F.coalesce("copies", F.lit(1)).alias("copies"),
        )
    )


def with_users(events: DataFrame, users: DataFrame) -> DataFrame:
    """Add `username`, `user_city` and `user_active`, which are null for guests and unknown users."""
    users = users.select(
        F.col("id").alias("user_id"),
        "username",
        F.col("city").alias("user_city"),
        F.col("active").alias("user_active"),
    )
    return skew_aware_join(events, users, "user_id", "left", spread_by=["id"])
