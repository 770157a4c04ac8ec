"""Source filters and high-water marks for initial and incremental loads."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicdesk.defaults import WINDOW_DAYS
from civicdesk.functions.dates import (
    calendar_bounds,
    parse_timestamp,
    trailing_bounds,
    wall_clock,
)
from civicdesk.schema import CREATED_DATE, RESOLUTION_DATE

HIGH_WATER_MARK_COLUMNS = (CREATED_DATE, RESOLUTION_DATE)

HighWaterMarks = Mapping[str, datetime | None]


@dataclass(frozen=True)
class DateRange:
    """An inclusive range over the date strings in ``column``. One bound may be omitted."""

    column: str
    start: datetime | None = None
    end: datetime | None = None

    def holds_text(self) -> Column:
        """Return a lexicographic range predicate, which every valid in-range date satisfies."""
        start = (self.start or datetime.min).isoformat(timespec="seconds")
        end = (self.end or datetime.max).isoformat(timespec="microseconds")
        return F.col(self.column).between(start, end)

    def holds_time(self) -> Column:
        """Return a predicate for strings that parse to a timestamp within the range."""
        start = wall_clock(self.start or datetime.min)
        end = wall_clock(self.end or datetime.max)
        return F.call_function("between", parse_timestamp(self.column), start, end)

    def __str__(self) -> str:
        if self.start and self.end:
            return f"{self.column} between '{self.start.isoformat()}' and '{self.end.isoformat()}'"
        operator, bound = (">=", self.start) if self.start else ("<=", self.end)
        return f"{self.column} {operator} '{bound.isoformat()}'"


@dataclass(frozen=True)
class FetchFilter:
    """Matches rows in any of the date ranges. ``str()`` renders the filter for a remote source."""

    ranges: tuple[DateRange, ...]

    def condition(self) -> Column:
        """Return a predicate that is true for rows to fetch, and false or null otherwise.

        The timestamp predicate implies the string predicate, but only the latter is pushed down to
        the scan to skip row groups. It also avoids parsing most of the other non-matching rows.
        """
        string_predicate = F.lit(False)
        timestamp_predicate = F.lit(False)
        for date_range in self.ranges:
            string_predicate |= date_range.holds_text()
            timestamp_predicate |= date_range.holds_time()
        return string_predicate & timestamp_predicate

    def apply(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` that match the filter."""
        return df.filter(self.condition())

    def __bool__(self) -> bool:
        return bool(self.ranges)

    def __str__(self) -> str:
        return " OR ".join(map(str, self.ranges))


def created_between(start: datetime | None, end: datetime | None) -> FetchFilter:
    """Build a filter for requests created between ``start`` and ``end``, inclusive."""
    return FetchFilter((DateRange(CREATED_DATE, start, end),))


def created_before(cutoff: datetime) -> FetchFilter:
    """Build a filter for requests created strictly before ``cutoff``."""
    return created_between(None, cutoff - timedelta(microseconds=1))


def bootstrap_window(as_of: date, days: int = WINDOW_DAYS) -> FetchFilter:
    """Build the initial load filter: requests created in the trailing ``days`` days."""
    return created_between(*trailing_bounds(as_of, days))


def calendar_window(as_of: date, months: int = 12) -> FetchFilter:
    """Build a filter for requests created in the current or previous ``months`` calendar months."""
    return created_between(*calendar_bounds(as_of, months))


def changed_since(
    marks: HighWaterMarks, lookback: timedelta = timedelta()
) -> FetchFilter:
    """Build a filter for rows with any date at or after its high-water mark minus ``lookback``.

    The filter is falsy if no high-water mark is set.
    """
    return FetchFilter(
        tuple(
            DateRange(column, max(mark, datetime.min + lookback) - lookback)
            for column, mark in marks.items()
            if mark is not None
        )
    )


def high_water_marks(
    requests: DataFrame,
    columns: Sequence[str] = HIGH_WATER_MARK_COLUMNS,
    not_after: datetime | None = None,
) -> DataFrame:
    """Return one row with each column's maximum timestamp, ignoring values past ``not_after``."""

    def max_timestamp(column: str) -> Column:
        parsed = parse_timestamp(column)
        if not_after is not None:
            parsed = F.when(
                F.col(column) <= not_after.isoformat(timespec="microseconds"), parsed
            )
        return F.max(parsed).alias(column)

    return requests.agg(*map(max_timestamp, columns))


def read_high_water_marks(
    requests: DataFrame, not_after: datetime | None = None
) -> HighWaterMarks:
    """Collect the store's high-water marks for the created and resolution dates."""
    return high_water_marks(requests, not_after=not_after).first().asDict()
