"""Row filters."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicdesk.functions.requests import CLOSED, contradicts_status
from civicdesk.operators.percentiles import exact_percentile


def filter_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any of ``columns``.

    Unlike ``dropna``, this supports predicate pushdown.
    """
    for name in columns:
        df = df.filter(F.col(name).isNotNull())
    return df


def exclude_value(df: DataFrame, column: str, value: str) -> DataFrame:
    """Drop rows where ``column`` is ``value`` or null."""
    return df.filter(F.col(column) != value)


def filter_non_negative(df: DataFrame, column: str) -> DataFrame:
    """Drop rows where ``column`` is negative or null, keeping zeros."""
    return df.filter(F.col(column) >= 0)


def filter_status_mismatches(
    df: DataFrame,
    evidence_col: str,
    status_col: str = "status",
    closed_status: str = CLOSED,
) -> DataFrame:
    """Keep rows that are closed without closure evidence, or have evidence but another status."""
    return df.filter(contradicts_status(evidence_col, status_col, closed_status))


def trim_upper_percentile(df: DataFrame, column: str, fraction: float) -> DataFrame:
    """Keep rows strictly below the exact percentile; all rows at the maximum are always dropped."""
    threshold = exact_percentile(df, column, fraction)
    return df.filter(F.col(column) < F.lit(threshold).cast("double"))
