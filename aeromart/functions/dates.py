"""Arithmetic on date and ``timestamp_ntz`` columns.

Spark's ``timestamp_diff`` and ``date_trunc`` convert these timestamps through the session time zone, which
gives wrong results around daylight saving transitions. This module uses interval arithmetic instead.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    dayofmonth,
    floor,
    hour,
    lit,
    make_date,
    month,
    trunc,
    weekday,
    year,
)

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def timestamp_ntz_lit(value: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def to_date(timestamp: Column | str) -> Column:
    return _to_column(timestamp).cast("date")


def date_key(timestamp: Column | str) -> Column:
    """Convert a date or timestamp to an integer ``yyyyMMdd`` date key."""
    day = to_date(timestamp)
    return year(day) * 10000 + month(day) * 100 + dayofmonth(day)


def date_from_key(key: Column | str) -> Column:
    key_col = _to_column(key)
    return make_date(floor(key_col / 10000), floor(key_col / 100) % 100, key_col % 100)


def is_weekend(timestamp: Column | str) -> Column:
    return weekday(to_date(timestamp)) >= 5


def month_start(timestamp: Column | str) -> Column:
    return trunc(to_date(timestamp), "month")


def day_start(timestamp: Column | str) -> Column:
    """Truncate a timestamp to midnight at the start of its day."""
    return to_date(timestamp).cast("timestamp_ntz")


def hour_start(timestamp: Column | str) -> Column:
    return day_start(timestamp) + lit(HOUR) * hour(timestamp)


def elapsed_units(start: Column | str, end: Column | str, unit: timedelta) -> Column:
    """Return the number of whole units from ``start`` to ``end``, truncated toward zero."""
    return call_function("div", _to_column(end) - _to_column(start), lit(unit))


def to_ticks(timestamp: Column | str, unit: timedelta) -> Column:
    """Convert a timestamp to whole units since 0001-01-01, for ordering or bucketing."""
    return elapsed_units(timestamp_ntz_lit(datetime.min), timestamp, unit)


def from_ticks(ticks: Column, unit: timedelta) -> Column:
    """Convert ticks back to a timestamp; the inverse of :func:`to_ticks`."""
    return timestamp_ntz_lit(datetime.min) + lit(unit) * ticks


def closed_at(business_day: Column | str, delay_hours: int) -> Column:
    """Return the cutoff timestamp at which a business day closes."""
    return day_start(business_day) + lit(timedelta(days=1, hours=delay_hours))


def is_late_arriving(business_day: Column | str, delay_hours: int) -> Column:
    """Return whether a row's ``received_at`` is at or after its business day's cutoff."""
    return col("received_at") >= closed_at(business_day, delay_hours)
