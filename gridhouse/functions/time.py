"""Date and time arithmetic on UTC timestamps stored as `timestamp_ntz`.

Spark's `date_trunc`, `timestamp_diff` and `unix_micros` interpret `timestamp_ntz` values in the
session time zone, which shifts timestamps that fall in a DST transition. These functions avoid
them, so results are independent of the session time zone.
"""

from __future__ import annotations

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
EPOCH = date(1970, 1, 1)

_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def as_column(column: Column | str) -> Column:
    """Convert a column name to a Column, returning Column inputs unchanged."""
    return F.col(column) if isinstance(column, str) else column


def to_naive_utc(value: datetime) -> datetime:
    """Convert a timezone-aware datetime to naive UTC. Naive inputs are assumed to be UTC."""
    return value.astimezone(UTC).replace(tzinfo=None) if value.tzinfo else value


def instant(value: date | datetime) -> Column:
    """Build a UTC `timestamp_ntz` literal from a datetime, or from a date at midnight."""
    if isinstance(value, datetime):
        value = to_naive_utc(value)
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def interval(duration: timedelta) -> Column:
    """Build a day-time interval literal."""
    seconds, microseconds = divmod(abs(duration) // MICROSECOND, 1_000_000)
    sign = "-" if duration < timedelta(0) else ""
    return F.expr(f"INTERVAL '{sign}{seconds}.{microseconds:06d}' SECOND")


def units_between(start: Column | str, end: Column | str, unit: timedelta) -> Column:
    """Return the number of whole units from `start` to `end`, negative if `end` is earlier."""
    return F.call_function("div", as_column(end) - as_column(start), interval(unit))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds from `start` to `end`, including the fractional part."""
    return units_between(start, end, MICROSECOND) / (SECOND / MICROSECOND)


def to_ticks(ts: Column | str, unit: timedelta) -> Column:
    """Return the whole units since `date.min`. Never negative, so integer division floors it."""
    interval_ticks = units_between(instant(date.min), ts, unit)
    if unit % SECOND:
        return interval_ticks
    # Unix seconds are much cheaper than interval arithmetic, but they round up before 1970.
    seconds = F.unix_timestamp(ts) + (EPOCH - date.min) // SECOND
    fast_path_ticks = F.call_function("div", seconds, F.lit(unit // SECOND))
    return F.when(as_column(ts) >= instant(EPOCH), fast_path_ticks).otherwise(
        interval_ticks
    )


def from_ticks(ticks: Column | str, unit: timedelta) -> Column:
    """Convert a tick count from `to_ticks` to the timestamp at the start of that tick."""
    return instant(date.min) + interval(unit) * as_column(ticks)


def hour_start(ts: Column | str = "ts") -> Column:
    """Truncate a timestamp to the UTC hour. Using this drops rows with a null timestamp."""
    return F.window(ts, "1 hour").start


def utc_day(ts: Column | str = "ts") -> Column:
    """Return the UTC date of a timestamp."""
    return as_column(ts).cast("date")


def month_start(ts: Column | str = "ts") -> Column:
    """Return the first day of the UTC month for a timestamp or date."""
    return F.trunc(utc_day(ts), "month")


def midnight(day: Column | str) -> Column:
    """Return the timestamp at the start of a UTC date."""
    return as_column(day).cast("timestamp_ntz")


def to_local_time(ts: Column | str, time_zone: Column | str) -> Column:
    """Convert a UTC timestamp to local time in an IANA time zone."""
    return F.convert_timezone(F.lit("UTC"), as_column(time_zone), ts)


def parse_iso_date(text: Column | str) -> Column:
    """Parse a strict YYYY-MM-DD string, returning null for malformed or invalid dates."""
    text = as_column(text)
    return F.when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))
