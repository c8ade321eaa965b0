"""Date and `timestamp_ntz` helpers, all independent of the session time zone."""

from collections.abc import Iterable
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_SECONDS_TYPE = "decimal(18,6)"


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime. Jobs call this once and pass the value on."""
    return datetime.now(UTC).replace(tzinfo=None)


def date_range(start: date, end: date) -> list[date]:
    """Return all dates from `start` to `end`, inclusive."""
    return [start + timedelta(days=offset) for offset in range((end - start).days + 1)]


def timestamp_literal(timestamp: datetime) -> Column:
    """Return a `timestamp_ntz` literal in UTC. A naive `timestamp` is assumed to be in UTC."""
    if timestamp.tzinfo is not None:
        timestamp = timestamp.astimezone(UTC).replace(tzinfo=None)
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def month_start(date_column: str = "dt") -> Column:
    """Return the first day of the month, aliased as `month_start`."""
    return F.trunc(date_column, "month").alias("month_start")


def calendar_parts(date_column: str = "dt") -> list[Column]:
    """Return the `year`, `month` and `day_of_week` columns, with Monday as 0."""
    return [
        F.year(date_column).alias("year"),
        F.month(date_column).alias("month"),
        F.weekday(date_column).alias("day_of_week"),
    ]


def seconds_between(start: Column, end: Column) -> Column:
    """Return the elapsed time from `start` to `end` in fractional seconds."""
    return (end - start).cast(_SECONDS_TYPE).cast("double")


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def epoch_micros(timestamp: Column) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return ((timestamp - F.expr(_EPOCH)).cast(_SECONDS_TYPE) * 1_000_000).cast("bigint")


def time_bucket_index(timestamp: Column, interval: timedelta) -> Column:
    """Return the index of a timestamp's tumbling window, from 0 at the Unix epoch. `interval` must be whole seconds."""
    day = timestamp.cast("date")
    seconds_into_day = (timestamp - day.cast("timestamp_ntz")).cast("bigint")
    epoch_seconds = F.unix_date(day).cast("bigint") * 86_400 + seconds_into_day
    return F.floor(epoch_seconds / interval.total_seconds())


def time_bucket_start(timestamp: Column, interval: timedelta) -> Column:
    """Truncate a timestamp to the start of its time bucket, such as the hour or second."""
    return F.expr(_EPOCH) + F.lit(interval) * time_bucket_index(timestamp, interval)


def is_in_dates(dates: Iterable[date | str], date_column: str = "dt") -> Column:
    """Check whether `date_column` is in `dates`. For long lists, one SQL expression builds much faster than `isin`."""
    date_literals = ", ".join(f"DATE '{day}'" for day in dates)
    return (
        F.expr(f"{date_column} IN ({date_literals})") if date_literals else F.lit(False)
    )
