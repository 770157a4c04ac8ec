"""Helpers for parsing, rounding and formatting numbers."""

from collections.abc import Mapping
from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F

from civicdesk.functions.columns import ColumnOrName, as_column, map_lookup

_DECIMAL_PATTERN = r"\A *+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *+\z"


def parse_decimal(text: ColumnOrName) -> Column:
    """Parse a decimal string to a double, or null. A plain cast also accepts 'inf' and '1d'."""
    text = as_column(text)
    return F.when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))


def percent_of(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return ``part / total * 100`` without rounding, or null if the total is null or zero."""
    return F.try_divide(part, total) * 100


def round_scaled(value: ColumnOrName, digits: int = 2) -> Column:
    """Scale up, round half to even and scale down, matching NumPy and pandas rounding."""
    scale = 10**digits
    return F.rint(as_column(value) * scale) / scale


def format_double(value: ColumnOrName) -> Column:
    """Format a double to 15 significant digits and at least one decimal: 20.0, 0.0005, 5.0e-05."""
    value = as_column(value)
    padded = F.format_string("%.15g", value)
    trimmed = F.regexp_replace(padded, r"(\.\d+?)0+(e|\z)", "$1$2")
    return F.when(value.isNotNull(), F.regexp_replace(trimmed, r"\A(-?\d+)\z", "$1.0"))


def per_capita(
    count: ColumnOrName,
    area: ColumnOrName,
    populations: Mapping[str, int],
    fallback: Literal["raw", "null"] = "raw",
) -> Column:
    """Divide ``count`` by the population of ``area``. Unknown areas get the raw count or null."""
    population = map_lookup(area, populations)
    return F.try_divide(
        count, F.coalesce(population, F.lit(1)) if fallback == "raw" else population
    )
