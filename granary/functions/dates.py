"""Calendar keys, time windows and date ranges."""

from dataclasses import dataclass
from datetime import date, datetime, timedelta
from typing import Literal

from pyspark.sql import Column
from pyspark.sql.functions import (
    dayofmonth,
    floor,
    hour,
    lit,
    make_date,
    minute,
    month,
    substring_index,
    timestamp_diff,
    year,
)

from granary.functions.columns import ColumnOrName, all_of, any_of, as_column

MICROSECONDS_PER_HOUR = 3_600_000_000

Closed = Literal["left", "right", "both", "neither"]


def timestamp_ntz_literal(value: date | datetime) -> Column:
    """Create a ``timestamp_ntz`` literal. Plain ``lit`` would interpret the value in the system time zone."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def date_key(day: ColumnOrName) -> Column:
    """Convert a date to an integer key in yyyyMMdd format."""
    return year(day) * 10_000 + month(day) * 100 + dayofmonth(day)


def date_from_key(key: ColumnOrName) -> Column:
    """Convert a :func:`date_key` back to a date."""
    key_col = as_column(key)
    return make_date(floor(key_col / 10_000), floor(key_col / 100) % 100, key_col % 100)


def month_key(day: ColumnOrName) -> Column:
    """Convert a date to an integer key in yyyyMM format."""
    return year(day) * 100 + month(day)


def month_label(day: ColumnOrName) -> Column:
    """Format a date as a yyyy-MM string."""
    return substring_index(as_column(day).cast("string"), "-", 2)


def month_key_of(day: date) -> int:
    """Return the :func:`month_key` for a Python date."""
    return day.year * 100 + day.month


def time_key(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to an integer time-of-day key: 100 * hour + minute."""
    return hour(timestamp) * 100 + minute(timestamp)


def hours_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the fractional hours from ``start`` to ``end``, without rounding."""
    return timestamp_diff("MICROSECOND", start, end) / MICROSECONDS_PER_HOUR


def in_window(
    time_col: ColumnOrName,
    start: date | datetime | None,
    end: date | datetime | None,
    closed: Closed = "left",
) -> Column:
    """Check whether a date or timestamp is in a window. ``closed`` selects the inclusive bounds.

    A bound of None is unbounded. The column is compared directly to allow predicate pushdown to Parquet or JDBC.
    """
    if closed not in ("left", "right", "both", "neither"):
        raise ValueError(f"closed must be left, right, both or neither, not {closed!r}")

    def to_literal(value: date | datetime) -> Column:
        return (
            timestamp_ntz_literal(value)
            if isinstance(value, datetime)
            else lit(value.isoformat()).cast("date")
        )

    column, conditions = as_column(time_col), []
    if start is not None:
        conditions.append(
            column >= to_literal(start)
            if closed in ("left", "both")
            else column > to_literal(start)
        )
    if end is not None:
        conditions.append(
            column <= to_literal(end)
            if closed in ("right", "both")
            else column < to_literal(end)
        )
    return all_of(conditions)


@dataclass(frozen=True)
class DayRange:
    """An inclusive date range plus optional ``extra`` dates. An unbounded range matches all values, including null."""

    first: date | None = None
    last: date | None = None
    extra: tuple[date, ...] = ()

    def __post_init__(self) -> None:
        if self.first and self.last and self.first > self.last:
            raise ValueError(
                f"The first day {self.first} is after the last day {self.last}"
            )

    def __contains__(self, day: date) -> bool:
        return (self.first or date.min) <= day <= (
            self.last or date.max
        ) or day in self.extra

    @property
    def is_bounded(self) -> bool:
        """Whether the range has a lower or upper bound."""
        return self.first is not None or self.last is not None

    @property
    def earliest(self) -> date:
        """The earliest date, including ``extra`` dates, or ``date.min`` if there is no lower bound."""
        return min([self.first or date.min, *self.extra])

    def holds(self, time_col: ColumnOrName) -> Column:
        """Check whether a date or timestamp column falls within the range or on an ``extra`` date."""
        end = None if self.last in (None, date.max) else self.last + timedelta(days=1)
        return any_of(
            [
                in_window(time_col, self.first, end),
                *(DayRange(day, day).holds(time_col) for day in self.extra),
            ]
        )
