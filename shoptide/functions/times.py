"""Timestamp parsing, bucketing and formatting, in UTC regardless of the session time zone."""

from datetime import UTC, date, datetime, timedelta
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from shoptide.functions.columns import ColumnOrName, as_column

TimestampLike = datetime | date | str

EPOCH = date(1970, 1, 1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)

# A full or partial ISO-8601 timestamp. Group 1 is the local date and time, group 2 the zone.
_ISO_TIME = (
    r"^ *(?!0000)(\d{4}(?:-\d\d(?:-\d\d(?:[ T]\d\d(?::\d\d(?::\d\d(?:\.\d+)?)?)?)?)?)?+)"
    r"( ?UTC|Z|(?<=[ T:]\d\d|\.\d{1,18}) ?[+-]\d\d(?::?\d\d)?)? *\z"
)
_START_OF_YEAR = "yyyy-01-01T00:00:00"
_NTZ_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


@cache
def parse_time(column: str) -> Column:
    """Parse an ISO-8601 string column to a timestamp, assuming UTC if it has no time zone.

    A year, month or date resolves to its start. Words, epoch values and invalid dates become null.
    The shop's two common formats take a fast path that skips the regex, which dominates the cost.
    """
    text = F.col(column)
    length = F.octet_length(text)
    is_utc = ((length == 23) & text.endswith(" UTC")) | (
        (length == 20) & text.endswith("Z")
    )
    is_common_format = is_utc & (F.instr(text, "-") == 5) & (text >= "0001")
    since_epoch = F.substring(text, 1, 19).try_cast("timestamp_ntz") - F.expr(
        _NTZ_EPOCH
    )

    wall_clock = F.overlay(
        F.lit(_START_OF_YEAR), F.regexp_extract(text, _ISO_TIME, 1), 1
    )
    zone = F.overlay(F.lit("Z"), F.regexp_extract(text, _ISO_TIME, 2), 1)
    return F.when(
        is_common_format, F.timestamp_seconds(since_epoch.cast("bigint"))
    ).otherwise(F.concat(wall_clock, zone).try_cast("timestamp"))


def format_iso_timestamp(timestamp: ColumnOrName) -> Column:
    """The instant to the second, written like ``2024-03-01T10:00:00Z``."""
    since_epoch = F.unix_seconds(as_column(timestamp)).cast("interval second")
    wall_clock = (F.expr(_NTZ_EPOCH) + since_epoch).cast("string")
    return F.concat(F.replace(wall_clock, F.lit(" "), F.lit("T")), F.lit("Z"))


def to_utc(moment: TimestampLike) -> datetime:
    """Convert to an aware UTC datetime. Dates become midnight and naive values are read as UTC."""
    parsed = (
        moment if isinstance(moment, datetime) else datetime.fromisoformat(str(moment))
    )
    return parsed.astimezone(UTC) if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def timestamp_literal(moment: TimestampLike) -> Column:
    """Convert ``moment`` to a timestamp literal."""
    return F.lit(to_utc(moment).isoformat()).cast("timestamp")


def window_boundary(moment: TimestampLike, size: timedelta) -> Column:
    """Like ``timestamp_literal``, but raise unless ``moment`` aligns with windows of ``size``."""
    if (to_utc(moment) - to_utc(EPOCH)) % size:
        raise ValueError(f"{moment} lies inside a window of {size}")
    return timestamp_literal(moment)


def in_time_range(
    timestamp: ColumnOrName, start: TimestampLike, end: TimestampLike
) -> Column:
    """Return whether the timestamp is in ``[start, end)``."""
    timestamp = as_column(timestamp)
    return (timestamp >= timestamp_literal(start)) & (
        timestamp < timestamp_literal(end)
    )


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def format_interval(duration: timedelta) -> str:
    """Format a duration as an interval string for Spark windows, watermarks and triggers."""
    return f"{to_micros(duration)} microseconds"


def shift_timestamp(timestamp: ColumnOrName, duration: timedelta) -> Column:
    """Add a fixed ``duration``. Adding an interval would be affected by daylight saving time."""
    return F.timestamp_micros(F.unix_micros(as_column(timestamp)) + to_micros(duration))


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed seconds, including the fractional part."""
    return (F.unix_micros(as_column(end)) - F.unix_micros(as_column(start))) / 1e6


def floor_time(timestamp: ColumnOrName, size: timedelta) -> Column:
    """Round a timestamp down to the start of its epoch-aligned window of ``size``."""
    if size <= timedelta(0):
        raise ValueError(f"A window must have a positive size, not {size}")
    epoch_micros = F.unix_micros(as_column(timestamp))
    return F.timestamp_micros(
        epoch_micros - F.pmod(epoch_micros, F.lit(to_micros(size)))
    )


def utc_date(timestamp: ColumnOrName) -> Column:
    days = F.floor(F.unix_seconds(as_column(timestamp)) / DAY.total_seconds())
    return F.date_from_unix_date(days.cast("int"))


def utc_hour(timestamp: ColumnOrName) -> Column:
    """Return the UTC hour of the day, from 0 to 23."""
    hours = F.floor(F.unix_seconds(as_column(timestamp)) / HOUR.total_seconds())
    return F.pmod(hours, F.lit(24)).cast("int")


def start_of_day(day: ColumnOrName) -> Column:
    """Return the timestamp of midnight UTC on the given date."""
    return F.timestamp_micros(F.unix_date(as_column(day)) * to_micros(DAY))
