"""Helpers for timezone-naive dates and timestamps.

Source timestamps have no time zone. These helpers use ``timestamp_ntz`` throughout, so values are
unaffected by the session time zone and daylight-saving transitions.
"""

from datetime import date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from civicdesk.defaults import WINDOW_DAYS
from civicdesk.functions.columns import ColumnOrName, as_column

SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = SECONDS_PER_DAY * MICROS_PER_SECOND

# yyyy-MM-ddTHH:mm:ss with an optional fraction of up to six digits.
_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{1,6})?\z"
_EPOCH = datetime(1970, 1, 1)


def parse_timestamp(text: ColumnOrName) -> Column:
    """Parse a timestamp string strictly, returning null if the format or value is invalid."""
    text = as_column(text)
    return F.when(
        _matches_common_format(text) | text.rlike(_TIMESTAMP_PATTERN),
        text.try_cast("timestamp_ntz"),
    )


def _matches_common_format(text: Column) -> Column:
    """Check for the ``.000`` format used by nearly all timestamps, avoiding the far slower regex.

    The cast allows at most two digits in each field after the year. If a string of this length
    has an unsigned four-digit year and casts successfully, every field must be fully padded.
    """
    has_unsigned_year = text.between("0001", "9999.") & (F.instr(text, "-") == 5)
    has_millis = (F.octet_length(text) == 23) & text.endswith(".000")
    return has_millis & has_unsigned_year & text.contains("T")


def wall_clock(moment: datetime | None) -> Column:
    """Build a ``timestamp_ntz`` literal. ``lit(datetime)`` would apply the system time zone."""
    return F.lit(moment.isoformat() if moment else None).cast("timestamp_ntz")


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the signed number of whole microseconds from ``start`` to ``end``."""
    elapsed = as_column(end) - as_column(start)
    return F.call_function("div", elapsed, F.expr("INTERVAL '0.000001' SECOND"))


def epoch_micros(moment: ColumnOrName) -> Column:
    """Convert a timestamp to microseconds since the epoch, preserving order and intervals."""
    return micros_between(wall_clock(_EPOCH), moment)


def micros_to_days(micros: ColumnOrName) -> Column:
    """Convert microseconds to fractional days."""
    return as_column(micros) / MICROS_PER_SECOND / SECONDS_PER_DAY


def days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the signed fractional days from ``start`` to ``end``."""
    return micros_to_days(micros_between(start, end))


def month_label(moment: ColumnOrName) -> Column:
    """Format a timestamp or date as ``yyyy-MM``."""
    return F.substring(as_column(moment).cast("date").cast("string"), 1, 7)


def parse_month(text: ColumnOrName) -> Column:
    """Extract ``yyyy-MM`` from a timestamp string, or null if invalid. Cheaper than formatting."""
    return F.when(parse_timestamp(text).isNotNull(), F.substring(text, 1, 7))


def parse_date(text: ColumnOrName) -> Column:
    """Parse a timestamp string to a date, returning null if it is invalid."""
    return parse_timestamp(text).cast("date")


def month_number(month: ColumnOrName) -> Column:
    """Convert ``yyyy-MM`` to a month index, where consecutive months differ by one."""
    return F.substring(month, 1, 4).cast("int") * 12 + F.substring(month, 6, 2).cast(
        "int"
    )


def date_sequence(start: date, end: date) -> Column:
    """Return an array of all dates from ``start`` to ``end``, inclusive."""
    offsets = F.sequence(F.lit(0), F.lit((end - start).days))
    return F.transform(offsets, lambda offset: F.date_add(F.lit(start), offset))


def start_of_day(day: date) -> datetime:
    """Return 00:00:00 on ``day``."""
    return datetime.combine(day, time.min)


def end_of_day(day: date) -> datetime:
    """Return 23:59:59 on ``day``."""
    return datetime.combine(day, time(23, 59, 59))


def first_of_month(day: date, month_offset: int = 0) -> date:
    """Return the first day of the month ``month_offset`` months after ``day``."""
    year, month = divmod(day.year * 12 + day.month - 1 + month_offset, 12)
    return date(year, month + 1, 1)


def trailing_bounds(as_of: date, days: int = WINDOW_DAYS) -> tuple[datetime, datetime]:
    """Return inclusive window bounds from ``days`` days before ``as_of`` through ``as_of``."""
    return start_of_day(as_of - timedelta(days)), end_of_day(as_of)


def calendar_bounds(as_of: date, months: int = 12) -> tuple[datetime, datetime]:
    """Return inclusive bounds for ``months`` full calendar months plus the month to ``as_of``."""
    return start_of_day(first_of_month(as_of, -months)), end_of_day(as_of)
