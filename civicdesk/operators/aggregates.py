"""Aggregation and reshaping. All operators use map-side aggregation, so they tolerate key skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicdesk.functions.columns import ColumnOrName
from civicdesk.functions.numbers import percent_of


def count_by(
    df: DataFrame, keys: Sequence[ColumnOrName], output_col: str = "requests"
) -> DataFrame:
    """Count rows grouped by ``keys``, including groups with null keys."""
    return df.groupBy(*keys).agg(F.count("*").alias(output_col))


def count_loaded(df: DataFrame, key: str) -> DataFrame:
    """Return one row of counts: ``fetched`` (before deduplication) and ``keyless`` (null key)."""
    return df.agg(
        F.count("*").alias("fetched"), F.count_if(F.col(key).isNull()).alias("keyless")
    )


def count_share_by(
    counts: DataFrame,
    labels: Sequence[ColumnOrName],
    code_col: str,
    total_col: str,
    percent_col: str,
) -> DataFrame:
    """Sum ``count`` by ``labels`` and add its percentage of the per-code total in ``total_col``.

    If a group contains several codes, the total for the lowest non-null code is used, so the
    percentage can exceed 100.
    """
    groups = counts.groupBy(*labels).agg(
        F.sum("count").alias("count"), F.min_by(total_col, code_col).alias(total_col)
    )
    return groups.withColumn(percent_col, percent_of("count", total_col))


def group_stats(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute ``mean``, sample ``std`` (null for a single value) and ``count`` for each group."""
    return df.groupBy(*keys).agg(
        F.avg(value_col).alias("mean"),
        F.stddev_samp(value_col).alias("std"),
        F.count(value_col).alias("count"),
    )


def most_frequent(value_col: str, count_col: str) -> Column:
    """Aggregate value counts to the non-null mode, breaking ties by lowest value."""
    sort_key = F.struct(
        (-F.col(count_col)).alias("rarity"), F.col(value_col).alias("value")
    )
    return F.min(F.when(F.col(value_col).isNotNull(), sort_key))["value"]


def densify_axis(
    df: DataFrame, keys: Sequence[str], axis: str, points: Column
) -> DataFrame:
    """Add zero-filled rows so that every key has a row for each of the ``points`` on ``axis``.

    ``df`` must already be aggregated to one row per key and point, which bounds each group by the
    axis length. All other columns are treated as measures.
    """
    measures = [field for field in df.schema if field.name not in (*keys, axis)]
    cell = F.struct(axis, *[measure.name for measure in measures])
    zeros = [
        F.lit(0).cast(measure.dataType).alias(measure.name) for measure in measures
    ]
    grouped = (
        df.groupBy(*keys)
        .agg(F.collect_list(cell).alias("_cells"))
        .withColumn("_absent", F.array_except(points, F.col("_cells")[axis]))
    )
    zero_cells = F.transform(
        "_absent", lambda point: F.struct(point.alias(axis), *zeros)
    )
    return grouped.select(*keys, F.inline(F.concat("_cells", zero_cells)))


def pivot_values(df: DataFrame, column: str) -> list[str]:
    """The sorted non-null values of ``column``; more than ``spark.sql.pivotMaxValues`` raise."""
    max_values = int(df.sparkSession.conf.get("spark.sql.pivotMaxValues"))
    rows = df.select(column).dropna().distinct().take(max_values + 1)
    if len(rows) > max_values:
        raise ValueError(
            f"{column} has over {max_values} values, too many for one column each."
        )
    return sorted(row[0] for row in rows)


def pivot_counts(
    df: DataFrame,
    index_col: str,
    pivot_col: str,
    measure_col: str,
    values: Sequence[str],
) -> DataFrame:
    """Pivot to one row per ``index_col`` and one column per value, filling empty cells with 0.

    Spark column names are case-insensitive, so colliding names get a numeric suffix: 'QUEENS' is
    followed by 'Queens (2)'. The original value is stored in column metadata under ``pivot_col``.
    """
    if not values:
        return df.select(index_col).distinct()
    pivoted = (
        df.groupBy(index_col).pivot(pivot_col, list(values)).agg(F.sum(measure_col))
    )
    renamed = pivoted.toDF(index_col, *[f"_{index}" for index in range(len(values))])
    names = _make_names_unique([index_col, *values])[1:]
    filled_cols = [
        F.zeroifnull(f"_{index}").alias(names[index], metadata={pivot_col: value})
        for index, value in enumerate(values)
    ]
    return renamed.select(index_col, *filled_cols)


def _make_names_unique(names: Sequence[str]) -> list[str]:
    unique_names: dict[str, str] = {}
    for name in names:
        candidate, suffix = name, 1
        while not candidate or candidate.lower() in unique_names:
            suffix += 1
            candidate = f"{name} ({suffix})"
        unique_names[candidate.lower()] = candidate
    return list(unique_names.values())
