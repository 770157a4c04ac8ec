"""Exact percentiles without sorting or collecting the values.

Spark's ``percentile`` collects a group's distinct values in one task. This module instead builds a
log-scale histogram to locate the bucket containing each target rank. Subsequent passes subdivide
only those buckets, until each holds a single value. Only histograms of bounded size are shuffled,
regardless of row count or skew. Two or three passes are typical.

Percentiles are interpolated linearly at the zero-based rank ``(n - 1) * fraction``.
"""

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicdesk.operators.joins import join_null_safe
from civicdesk.storage.scratch import materialize, release

# The natural log of a double is below 710, so there are at most 2 * 710 * 64 log-scale buckets.
_BANDS_PER_LOG = 64
_SLICES = 16_384


class _Bucket(NamedTuple):
    low: float
    high: float
    size: int


def exact_percentile(df: DataFrame, column: str, fraction: float) -> float | None:
    """Return an exact percentile of ``column``, or ``None`` if it has no numeric values."""
    values = _select_numeric_values(df, [], column)
    buckets = _collect_histogram(values, _band())
    if not buckets:
        return None
    rank = (sum(bucket.size for bucket in buckets) - 1) * fraction
    lower, upper = _get_adjacent_values(values, buckets, math.floor(rank))
    return (
        lower if lower == upper else lower + (upper - lower) * (rank - math.floor(rank))
    )


def grouped_percentiles(
    df: DataFrame, keys: Sequence[str], column: str, fractions: Mapping[str, float]
) -> DataFrame:
    """Compute each group's ``count`` and one percentile column per entry in ``fractions``."""
    values = _select_numeric_values(df, keys, column).withColumn("_band", _band())
    ranks = {
        name: (F.col("count") - 1) * fraction for name, fraction in fractions.items()
    }
    has_target_rank = F.lit(False)
    for rank in ranks.values():
        has_target_rank |= _contains_rank(F.floor(rank)) | _contains_rank(F.ceil(rank))

    window = Window.partitionBy(*keys)
    buckets = _histogram(values, [*keys, "_band"]).withColumns(
        {"count": F.sum("_size").over(window), "_below": _sum_before(window)}
    )
    ranges = materialize(buckets.filter(has_target_rank))
    while not ranges.filter(F.col("_low") < F.col("_high")).isEmpty():
        values_in_range = join_null_safe(values, ranges, [*keys, "_band"]).filter(
            F.col("_value").between(F.col("_low"), F.col("_high"))
        )
        range_keys = [*keys, "_band", "count", "_below"]
        sub_buckets = _histogram(
            values_in_range, [*range_keys, _slice(F.col("_low"), F.col("_high"))]
        )
        count_below = F.col("_below") + _sum_before(Window.partitionBy(*range_keys))
        narrowed = materialize(
            sub_buckets.withColumn("_below", count_below)
            .filter(has_target_rank)
            .drop("_slice")
        )
        release(ranges)
        ranges = narrowed

    def interpolate(rank: Column) -> Column:
        lower = F.max(F.when(_contains_rank(F.floor(rank)), F.col("_low")))
        upper = F.max(F.when(_contains_rank(F.ceil(rank)), F.col("_low")))
        weight = F.max(rank - F.floor(rank))
        return F.when(lower == upper, lower).otherwise(lower + (upper - lower) * weight)

    return ranges.groupBy(*keys, "count").agg(
        *[interpolate(rank).alias(name) for name, rank in ranks.items()]
    )


def _get_adjacent_values(
    values: DataFrame, buckets: list[_Bucket], rank: int
) -> tuple[float, float]:
    """Return the values at ``rank`` and ``rank + 1`` within the sorted histogram ``buckets``."""
    index = 0
    while rank >= buckets[index].size:
        rank -= buckets[index].size
        index += 1
    low, high, size = buckets[index]
    if rank == size - 1:
        return high, buckets[index + 1].low if index + 1 < len(buckets) else high
    if low == high:
        return low, high
    values_in_range = values.filter(F.col("_value").between(low, high))
    return _get_adjacent_values(
        values_in_range,
        _collect_histogram(values_in_range, _slice(F.lit(low), F.lit(high))),
        rank,
    )


def _select_numeric_values(
    df: DataFrame, keys: Sequence[str], column: str
) -> DataFrame:
    values = df.select(*keys, F.col(column).cast("double").alias("_value"))
    return values.filter(F.col("_value").isNotNull() & ~F.isnan("_value"))


def _band() -> Column:
    return F.signum("_value") * F.rint(F.log1p(F.abs("_value")) * _BANDS_PER_LOG)


def _slice(low: Column, high: Column) -> Column:
    return F.floor(F.try_divide(F.col("_value") - low, high - low) * _SLICES).alias(
        "_slice"
    )


def _histogram(values: DataFrame, bucket_cols: Sequence[str | Column]) -> DataFrame:
    return values.groupBy(*bucket_cols).agg(
        F.min("_value").alias("_low"),
        F.max("_value").alias("_high"),
        F.count("*").alias("_size"),
    )


def _collect_histogram(values: DataFrame, bucket_col: Column) -> list[_Bucket]:
    histogram = _histogram(values, [bucket_col]).select("_low", "_high", "_size")
    return sorted(_Bucket(*row) for row in histogram.collect())


def _sum_before(window: Window) -> Column:
    return F.sum("_size").over(window.orderBy("_low")) - F.col("_size")


def _contains_rank(rank: Column) -> Column:
    return (F.col("_below") <= rank) & (rank < F.col("_below") + F.col("_size"))
