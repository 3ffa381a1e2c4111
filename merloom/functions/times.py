"""Date and time expressions in UTC, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    timestamp_seconds,
    trunc,
    unix_micros,
    unix_seconds,
)

_SECONDS_PER_HOUR = 3600
_SECONDS_PER_DAY = 86400


def utc_hour(timestamp: Column) -> Column:
    """Truncate ``timestamp`` to the start of its UTC hour."""
    return timestamp_seconds(
        floor(unix_seconds(timestamp) / _SECONDS_PER_HOUR) * _SECONDS_PER_HOUR
    )


def utc_month(timestamp: Column) -> Column:
    """Return the first day of the UTC month containing ``timestamp``, as a date."""
    epoch_day = floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    return trunc(date_from_unix_date(epoch_day), "month")


def hours_between(start: Column, end: Column) -> Column:
    """Return the elapsed hours from ``start`` to ``end``, unaffected by DST transitions."""
    return (unix_micros(end) - unix_micros(start)) / (_SECONDS_PER_HOUR * 1_000_000)
