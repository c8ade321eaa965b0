"""Strict parsing of site events from JSON payloads and CSV lines."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Event CSV field names and types, in column order.
CSV_FIELDS = {
    "id": "bigint",
    "user_id": "bigint",
    "event_type": "string",
    "page": "string",
    "duration_ms": "bigint",
    "device": "string",
    "created_at": "timestamp_ntz",
}
CSV_HEADER = ",".join(CSV_FIELDS)
CSV_SCHEMA = ", ".join(f"{name} {data_type}" for name, data_type in CSV_FIELDS.items())

# Patterns for a valid RFC 4180 line. Possessive quantifiers keep matching time linear on long lines.
_DIGITS_PATTERN = "[0-9]{1,18}"
_TIMESTAMP_PATTERN = (
    "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
)
_NUMBER_PATTERN = f'(?:{_DIGITS_PATTERN}|"{_DIGITS_PATTERN}")'
_TEXT_PATTERN = r'(?:[^",\r\n]++|"(?:[^"]++|"")++")'
_OPTIONAL_NUMBER_PATTERN = f'(?:{_NUMBER_PATTERN}|""|)'
_OPTIONAL_TEXT_PATTERN = f'(?:{_TEXT_PATTERN}|""|)'
_CSV_LINE_PATTERN = ",".join(
    [
        _NUMBER_PATTERN,
        _OPTIONAL_NUMBER_PATTERN,
        _TEXT_PATTERN,
        _OPTIONAL_TEXT_PATTERN,
        _OPTIONAL_NUMBER_PATTERN,
        _OPTIONAL_TEXT_PATTERN,
        f'("?){_TIMESTAMP_PATTERN}\\1',
    ]
)

_PAYLOAD_SCHEMA = (
    "struct<page: string, device: string, duration_ms: string, seal: string>"
)
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def split_event_line(line: Column) -> Column:
    """Split an event line into its seven fields, preserving quotes. Return null for a malformed line.

    Spark's `from_csv` is unsuitable: it accepts stray quotes and wrong field counts, and a line
    containing U+FFFF corrupts the lines parsed after it.
    """
    valid_line = F.when(
        line.rlike(rf"\A{_CSV_LINE_PATTERN}\z"), F.concat(line, F.lit(","))
    )
    return F.regexp_extract_all(valid_line, F.lit(f"({_OPTIONAL_TEXT_PATTERN}),"), 1)


def cast_event_fields(fields: Column) -> dict[str, Column]:
    """Unquote and cast the fields from `split_event_line`. Empty fields and invalid dates become null."""

    def cast_field(field: Column, data_type: str) -> Column:
        unquoted = F.replace(
            field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return (
            F.when(field.isin("", '""'), None)
            .when(field.startswith('"'), unquoted)
            .otherwise(field)
            .try_cast(data_type)
        )

    return {
        name: cast_field(F.get(fields, index), data_type)
        for index, (name, data_type) in enumerate(CSV_FIELDS.items())
    }


def parse_payload_objects(payload: Column) -> Column:
    """Parse a payload for `extract_single_object`, with `page`, `device` and `duration_ms` as strings.

    Spark stops reading after the first JSON value, so the payload is wrapped in an array and followed by a
    sentinel. The sentinel is the second element only if the payload has no trailing content and does not
    close the array itself.
    """
    wrapped = F.concat(
        F.lit("["),
        payload,
        F.lit(',{"seal":"'),
        _payload_sentinel(payload),
        F.lit('"}]'),
    )
    return F.from_json(wrapped, f"array<{_PAYLOAD_SCHEMA}>", _STRICT_JSON_OPTIONS)


def extract_single_object(objects: Column, payload: Column) -> Column:
    """Return the payload struct from `parse_payload_objects`, or null unless the payload is exactly one valid object."""
    return F.when(
        (F.size(objects) == 2)
        & (F.get(objects, 1)["seal"] == _payload_sentinel(payload)),
        F.get(objects, 0),
    )


def _payload_sentinel(payload: Column) -> Column:
    """Hash the payload to get a sentinel. To forge it, a payload would have to contain its own hash."""
    return F.xxhash64(payload).cast("string")


def parse_bigint(text: Column) -> Column:
    """Parse a string of 1 to 18 ASCII digits as a bigint. Return null for any other input."""
    return F.when(text.rlike(rf"\A{_DIGITS_PATTERN}\z"), text).cast("bigint")
