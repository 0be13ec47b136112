"""Event timestamp helpers. All results are in UTC, regardless of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

# The feed's timestamp format. A plain cast would also accept bare dates, a T separator and time zones.
_EVENT_TIME_PATTERN = (
    r"\A *+(?!0000)\d{4}-\d\d?-\d\d? \d\d?:\d\d?:\d\d?(?:\.\d{1,9})? *+\z"
)
_ISO_TIME_PATTERN = r"\A *+(?!0000)\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d{1,9})?(Z|[+-]\d\d:\d\d)? *+\z"


def parse_event_time(text: Column) -> Column:
    """Parse text like ``2025-08-03 14:05:09.25`` as UTC, truncated to microseconds. Return null if malformed."""
    return F.when(
        text.rlike(_EVENT_TIME_PATTERN),
        F.concat(F.trim(text), F.lit("Z")).try_cast("timestamp"),
    )


def parse_iso_time(text: Column) -> Column:
    """Parse text like ``2025-08-03T14:05:09+02:00``, defaulting to UTC. Return null if ambiguous or malformed."""
    with_zone = F.when(
        F.regexp_extract(text, _ISO_TIME_PATTERN, 1) == "",
        F.concat(F.trim(text), F.lit("Z")),
    ).otherwise(text)
    return F.when(text.rlike(_ISO_TIME_PATTERN), with_zone.try_cast("timestamp"))


def format_event_time(timestamp: Column) -> Column:
    """Format a timestamp as a feed string. Inverse of ``parse_event_time``."""
    since_epoch = F.expr("INTERVAL 1 MICROSECOND") * F.unix_micros(timestamp)
    return (F.lit("1970-01-01").cast("timestamp_ntz") + since_epoch).cast("string")


def is_malformed_time(text: Column) -> Column:
    """Check whether a timestamp string is present but unparseable. Null is not considered malformed."""
    return text.isNotNull() & parse_event_time(text).isNull()


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def shift_timestamp(timestamp: Column, duration: timedelta) -> Column:
    return F.timestamp_micros(F.unix_micros(timestamp) + to_micros(duration))


def time_bucket(timestamp: Column, duration: timedelta) -> Column:
    """Return the index of a timestamp's fixed-width bucket, counted from the Unix epoch (negative before it)."""
    epoch_micros = F.unix_micros(timestamp)
    width = F.lit(to_micros(duration))
    return F.call_function("div", epoch_micros - F.pmod(epoch_micros, width), width)


def time_bucket_start(bucket: Column, duration: timedelta) -> Column:
    """Return the start timestamp for a bucket index from ``time_bucket``."""
    return F.timestamp_micros(bucket * to_micros(duration))


def utc_day(timestamp: Column) -> Column:
    return F.date_from_unix_date(time_bucket(timestamp, timedelta(days=1)).cast("int"))


def micros_between(start: Column, end: Column) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def date_key(day: Column) -> Column:
    """Convert a date to an integer key in YYYYMMDD format."""
    return (F.year(day).cast("bigint") * 100 + F.month(day)) * 100 + F.dayofmonth(day)
