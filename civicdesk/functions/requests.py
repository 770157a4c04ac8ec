"""Business rules for service requests.

String comparisons are exact: 'closed' and 'Closed ' do not match 'Closed', so they count as open.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from civicdesk.functions.dates import days_between, parse_timestamp
from civicdesk.schema import CLOSED_DATE, CREATED_DATE, RESOLUTION_DATE

CLOSED = "Closed"
OPEN = "Open"
UNSPECIFIED = "Unspecified"


def is_closed() -> Column:
    """Return whether the status is 'Closed', or null if the status is null."""
    return F.col("status") == CLOSED


def is_non_closed() -> Column:
    """Return whether the status is not 'Closed', or null if the status is null."""
    return F.col("status") != CLOSED


def contradicts_status(
    date_col: str, status_col: str = "status", closed_value: str = CLOSED
) -> Column:
    """Return true if ``date_col`` is null for a closed request or set for a non-closed request.

    Any non-null string counts as set, even an invalid date. Returns null if the status is null.
    """
    return (F.col(status_col) == closed_value) == F.col(date_col).isNull()


def fails_status_audit() -> Column:
    """Return whether the resolution date or closed date is inconsistent with the status."""
    return contradicts_status(RESOLUTION_DATE) | contradicts_status(CLOSED_DATE)


def has_borough() -> Column:
    """Return whether the borough is neither null nor 'Unspecified'. Never returns null."""
    return F.col("borough").isNotNull() & (F.col("borough") != UNSPECIFIED)


def has_valid_coordinates() -> Column:
    """Return whether the coordinates are in range and are not the (0, 0) placeholder."""
    latitude = F.col("latitude")
    longitude = F.col("longitude")
    in_range = latitude.between(-90, 90) & longitude.between(-180, 180)
    return in_range & ((latitude != 0) | (longitude != 0))


def elapsed_days() -> Column:
    """Return signed fractional days from creation to closure, or null unless both dates parse."""
    return days_between(parse_timestamp(CREATED_DATE), parse_timestamp(CLOSED_DATE))


def recency(pulled_at_col: str = "pulled_at", seq_col: str = "seq") -> Column:
    """Build a sort key that is greatest for the latest pull, then for its earliest row."""
    return F.struct(
        F.col(pulled_at_col).alias("pull"), F.bitwise_not(seq_col).alias("earliness")
    )
