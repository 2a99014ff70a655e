"""Timestamp parsing and bucketing in UTC, independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

_LOCAL_TIME = r"^(?!0000)\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(?:\.\d{1,6})?"
_LAST_SECOND_OF_9999 = 253_402_300_799


def parse_time(text: Column) -> Column:
    """Parse `yyyy-MM-dd[ T]HH:mm:ss[.ffffff][Z|+HH:mm]`, defaulting to UTC; null if invalid."""
    with_offset = F.when(
        text.rlike(_LOCAL_TIME + r"\z"), F.concat(text, F.lit("Z"))
    ).when(text.rlike(_LOCAL_TIME + r"(?:Z|[+-]\d\d:\d\d)\z"), text)
    return with_offset.try_cast("timestamp")


def format_time(timestamp: Column) -> Column:
    """Format as ISO 8601 in UTC with microseconds. The result round-trips through `parse_time`."""
    micros = F.unix_micros(timestamp)
    seconds = _periods_since_epoch(timestamp, timedelta(seconds=1))
    return F.format_string(
        "%sT%02d:%02d:%02d.%06d+00:00",
        utc_date(timestamp).cast("string"),
        F.pmod(_periods_since_epoch(timestamp, HOUR), F.lit(24)),
        F.pmod(_periods_since_epoch(timestamp, MINUTE), F.lit(60)),
        F.pmod(seconds, F.lit(60)),
        F.pmod(micros, F.lit(1_000_000)),
    )


def period_start(timestamp: Column, period: timedelta) -> Column:
    """Truncate a timestamp to the start of its UTC minute, hour or other fixed period."""
    return F.timestamp_seconds(
        _periods_since_epoch(timestamp, period) * int(period.total_seconds())
    )


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(_periods_since_epoch(timestamp, DAY).cast("int"))


def epoch_year(seconds: Column) -> Column:
    """Return the UTC year of epoch seconds, or null outside 1970-9999 (e.g. for milliseconds)."""
    in_range = seconds.between(0, _LAST_SECOND_OF_9999)
    return F.year(utc_date(F.timestamp_seconds(F.when(in_range, seconds))))


def _periods_since_epoch(timestamp: Column, period: timedelta) -> Column:
    return F.floor(F.unix_seconds(timestamp) / period.total_seconds())
