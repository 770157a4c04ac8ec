"""Column selection, casting and derivation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from civicdesk.functions.numbers import parse_decimal


def project(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select ``columns`` in the given order. Raise ``ValueError`` listing any that are missing."""
    existing_cols = set(df.columns)
    if missing := [name for name in columns if name not in existing_cols]:
        raise ValueError(f"Missing columns: {', '.join(missing)}")
    return df if df.columns == list(columns) else df.select(*columns)


def conform(df: DataFrame, schema: StructType, keep: Sequence[str] = ()) -> DataFrame:
    """Select the ``keep`` columns, then the ``schema`` columns by name, cast to the schema's types.

    Other columns are dropped, and values that cannot be cast become null.
    """
    projected = project(df, [*keep, *schema.names])
    source_schema = projected.schema

    def cast_field(field: StructField) -> Column:
        if (source_schema[field.name].dataType, field.dataType) == (
            StringType(),
            DoubleType(),
        ):
            return parse_decimal(field.name)
        return F.col(field.name).try_cast(field.dataType)

    mismatched_fields = [
        field
        for field in schema
        if source_schema[field.name].dataType != field.dataType
    ]
    return projected.withColumns(
        {field.name: cast_field(field) for field in mismatched_fields}
    )


def compute_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated only once per row.

    Catalyst pushes a filter through a projection by inlining the projected expression, which would,
    for example, reparse a date for every predicate on it. A generator prevents this inlining, while
    filters on the other columns are still pushed down to the scan.
    """
    return df.select("*", explode_rows(columns))


def explode_rows(*rows: dict[str, Column]) -> Column:
    """Build a generator that explodes each input row into ``rows``, which must share a schema."""
    return F.inline(
        F.array(
            *[
                F.struct(*[value.alias(name) for name, value in row.items()])
                for row in rows
            ]
        )
    )
