"""Date ranges and business day cutoff rules.

A flight's business day is its departure date. The day closes at the following midnight plus a safety
delay, which gives late-arriving rows time to reach the source. A day is closed at or after this cutoff.
"""

from __future__ import annotations

from calendar import monthrange
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, date_add, lit

ONE_DAY = timedelta(days=1)
SAFETY_DELAY_HOURS = 3


@dataclass(frozen=True)
class Days:
    """An inclusive date range, optionally restricted to the dates in ``only``. Empty if ``first > last``."""

    first: date
    last: date
    only: frozenset[date] | None = None

    @classmethod
    def of(cls, dates: Iterable[date]) -> Days:
        """Create a range containing exactly the given dates, which need not be consecutive."""
        date_set = frozenset(dates)
        return (
            cls(min(date_set), max(date_set), date_set)
            if date_set
            else EMPTY_DATE_RANGE
        )

    @classmethod
    def months_from(cls, first: date, months: int) -> Days:
        """Create a range of ``months`` months from ``first``, clamping the exclusive end date to month end."""
        year, month_index = divmod(first.year * 12 + first.month - 1 + months, 12)
        day = min(first.day, monthrange(year, month_index + 1)[1])
        return cls(first, date(year, month_index + 1, day) - ONE_DAY)

    @classmethod
    def spanning(cls, rows: DataFrame, *columns: str) -> Days:
        """Return the smallest range that covers every date or timestamp in the columns."""
        min_max_exprs = [
            agg_fn(name).cast("date") for name in columns for agg_fn in (F.min, F.max)
        ]
        bounds = [day for day in rows.agg(*min_max_exprs).first() if day is not None]
        return cls(min(bounds), max(bounds)) if bounds else EMPTY_DATE_RANGE

    @classmethod
    def occurring(cls, rows: DataFrame, column: str) -> Days:
        """Return the distinct dates in a date or timestamp column."""
        return cls.of(rows.agg(collect_set(col(column).cast("date"))).first()[0])

    @property
    def span(self) -> Days:
        """The contiguous range from ``first`` through ``last``, ignoring ``only``."""
        return Days(self.first, self.last)

    def __len__(self) -> int:
        return (
            max((self.last - self.first).days + 1, 0)
            if self.only is None
            else len(self.only)
        )

    def __iter__(self) -> Iterator[date]:
        if self.only is not None:
            return iter(sorted(self.only))
        return (self.first + offset * ONE_DAY for offset in range(len(self)))

    def __contains__(self, day: date | None) -> bool:
        if self.only is not None:
            return day in self.only
        return day is not None and self.first <= day <= self.last

    def head(self, num_days: int) -> Days:
        """Return up to ``num_days`` days from the start of a contiguous range."""
        return Days(self.first, self.first + (min(num_days, len(self)) - 1) * ONE_DAY)

    def including(self, dates: Iterable[date]) -> Days:
        """Return this range extended to include ``dates``. A contiguous range stays contiguous."""
        if self.only is not None:
            return Days.of(self.only.union(dates))
        candidate_bounds = [self.first, self.last, *dates]
        return Days(min(candidate_bounds), max(candidate_bounds))

    def covers(self, column: str) -> Column:
        """Return a predicate testing whether a date or timestamp column is in this range."""
        day = col(column).cast("date")
        in_range = day.between(self.first, self.last)
        return in_range if self.only is None else in_range & day.isin(*self)

    def covers_key(self, column: str) -> Column:
        """Return a predicate testing whether a ``yyyyMMdd`` date key column is in this range."""
        in_range = col(column).between(key_of(self.first), key_of(self.last))
        return (
            in_range
            if self.only is None
            else in_range & col(column).isin(*map(key_of, self))
        )

    def to_frame(self, spark: SparkSession, column: str) -> DataFrame:
        """Return a DataFrame with one row per date."""
        offsets_df = spark.range(0, (self.last - self.first).days + 1, numPartitions=1)
        dates_df = offsets_df.select(
            date_add(lit(self.first), col("id").cast("int")).alias(column)
        )
        return dates_df.filter(self.covers(column))


EMPTY_DATE_RANGE = Days(date(1970, 1, 2), date(1970, 1, 1))


def key_of(day: date) -> int:
    """Convert a date to an integer ``yyyyMMdd`` date key."""
    return day.year * 10000 + day.month * 100 + day.day


def closing_time(day: date, delay_hours: int) -> datetime:
    """Return the cutoff timestamp at which ``day`` closes."""
    return datetime.combine(day + ONE_DAY, time()) + timedelta(hours=delay_hours)


def last_closed_day(as_of: datetime, delay_hours: int) -> date:
    """Return the latest business day that is closed at ``as_of``."""
    return (as_of - timedelta(hours=delay_hours)).date() - ONE_DAY
