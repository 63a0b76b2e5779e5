"""Arithmetic on UTC ``TIMESTAMP_NTZ`` values, independent of the session time zone."""

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import expr, floor, lit, unix_micros, when

# Timestamp output format. Spark's default would truncate to milliseconds.
ISO_MICROSECONDS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

# ISO 8601 in UTC. The time, seconds and fractional seconds are each optional.
_ISO_UTC_PATTERN = r"^\d{4}-\d\d-\d\d([T ]\d\d:\d\d(:\d\d(\.\d+)?(Z|[+-]00:?00)?)?)?$"


def today_utc() -> date:
    """Return the current UTC date, which is the default processing date."""
    return datetime.now(UTC).date()


def _origin_timestamp() -> Column:
    return expr("TIMESTAMP_NTZ '0001-01-01 00:00:00'")


def time_bucket(timestamp: Column, width: timedelta) -> Column:
    """Return the bucket index of ``timestamp``. Buckets span whole seconds, from midnight."""
    return floor(
        (timestamp - _origin_timestamp()).cast("long") / int(width.total_seconds())
    )


def time_bucket_start(bucket: Column, width: timedelta) -> Column:
    """Return the start timestamp of a bucket from :func:`time_bucket`."""
    return _origin_timestamp() + lit(width) * bucket


def descending_time_key(timestamp: Column) -> Column:
    """Return a sort key that orders the latest ``timestamp`` first, for use inside a struct."""
    return _origin_timestamp() - timestamp


def seconds_between(start: Column, end: Column) -> Column:
    """Return ``end - start`` in seconds as an exact decimal."""
    return (end - start).cast("decimal(18,6)")


def parse_utc(text: Column) -> Column:
    """Parse an ISO 8601 UTC string to ``TIMESTAMP_NTZ``, or return null for any other input."""
    return when(text.rlike(_ISO_UTC_PATTERN), text.try_cast("timestamp_ntz"))


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a timezone-aware timestamp to ``TIMESTAMP_NTZ`` in UTC."""
    since_epoch = lit(timedelta(microseconds=1)) * unix_micros(timestamp)
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + since_epoch
