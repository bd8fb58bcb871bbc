"""Timestamp arithmetic. All functions use UTC and ignore the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

_DATETIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d+)?"
_TIMEZONE_PATTERN = r"(?:Z|[+-]\d\d:\d\d)"


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def parse_iso_timestamp(text: Column | str) -> Column:
    """Parse an ISO-8601 timestamp, assuming UTC if it has no offset. Return null for invalid input.

    The regexes reject incomplete formats that Spark's cast would accept, such as a date with no time.
    The cast rejects dates and times that do not exist.
    """
    trimmed = F.trim(text)
    with_timezone = F.when(
        trimmed.rlike(rf"{_DATETIME_PATTERN}{_TIMEZONE_PATTERN}\z"), trimmed
    ).when(trimmed.rlike(rf"{_DATETIME_PATTERN}\z"), F.concat(trimmed, F.lit("Z")))
    return with_timezone.try_cast("timestamp")


def floor_time(timestamp: Column | str, period: timedelta) -> Column:
    """Truncate a timestamp to the start of its period."""
    epoch_micros = F.unix_micros(timestamp)
    return F.timestamp_micros(
        epoch_micros - F.pmod(epoch_micros, F.lit(to_micros(period)))
    )


def period_number(timestamp: Column | str, period: timedelta) -> Column:
    """Return the number of whole periods between the Unix epoch and the timestamp."""
    return F.call_function(
        "div", F.unix_micros(floor_time(timestamp, period)), F.lit(to_micros(period))
    )


def period_start(period_col: str, period: timedelta) -> Column:
    """Convert a period number to its start timestamp. Inverse of `period_number`."""
    return F.timestamp_micros(F.col(period_col).cast("long") * to_micros(period))


def epoch_hour(timestamp: Column | str) -> Column:
    """Return hours since the Unix epoch, the time partition key of stored tables."""
    return period_number(timestamp, HOUR).cast("int")


def utc_date(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(period_number(timestamp, DAY).cast("int"))


def shift_timestamp(timestamp: Column | str, offset: timedelta) -> Column:
    return F.timestamp_micros(F.unix_micros(timestamp) + to_micros(offset))


def micros_between(start: Column | str, end: Column | str) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def time_between(
    start: Column | str, end: Column | str, unit: timedelta = SECOND
) -> Column:
    """Return the elapsed time from `start` to `end` as a fractional number of the given unit."""
    return micros_between(start, end) / to_micros(unit)


def compute_watermark(max_event_time: Column | str, delay: timedelta) -> Column:
    """Compute the event-time watermark at millisecond precision, matching Structured Streaming."""
    return shift_timestamp(
        floor_time(max_event_time, timedelta(milliseconds=1)), -delay
    )
