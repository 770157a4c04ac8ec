"""Helpers for building column expressions."""

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def array_literal(values: Iterable[str | int], element_type: str) -> Column:
    """Build a constant array, passing all values to Spark in one call regardless of length."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def map_lookup(
    key: ColumnOrName, mapping: Mapping[str, int] | Mapping[int, int]
) -> Column:
    """Look up ``key`` in a constant ``mapping``, returning null if it is missing."""
    if not mapping:
        return F.lit(None).cast("bigint")
    key_type = "string" if isinstance(next(iter(mapping)), str) else "bigint"
    keys = array_literal(mapping, key_type)
    values = array_literal(mapping.values(), "bigint")
    return F.try_element_at(F.map_from_arrays(keys, values), as_column(key))


def join_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the true conditions, in input order."""
    return F.concat_ws(
        ",", *[F.when(condition, name) for name, condition in conditions.items()]
    )


def label_when(condition: Column, true_label: str, false_label: str) -> Column:
    """Return ``true_label`` if ``condition`` is true, or ``false_label`` if it is false or null."""
    return F.when(condition, true_label).otherwise(false_label)
