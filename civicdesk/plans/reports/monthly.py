"""Requests per capita, by creation month and borough."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicdesk.defaults import BOROUGH_POPULATIONS
from civicdesk.functions.columns import array_literal
from civicdesk.functions.numbers import per_capita
from civicdesk.functions.requests import has_borough
from civicdesk.operators.aggregates import (
    count_by,
    densify_axis,
    pivot_counts,
    pivot_values,
)
from civicdesk.operators.ordering import sort_by_keys
from civicdesk.plans.facts import with_month

Populations = Mapping[str, int]


def monthly_counts(requests: DataFrame) -> DataFrame:
    """Count requests per ``month`` and ``borough``, excluding those without a borough.

    The functions below read these counts more than once, so materialize them first.
    """
    return count_by(with_month(requests.filter(has_borough())), ["month", "borough"])


def with_rate(
    counts: DataFrame, populations: Populations = BOROUGH_POPULATIONS
) -> DataFrame:
    """Add ``requests_per_capita``, using the raw count for boroughs not in ``populations``."""
    return counts.withColumn(
        "requests_per_capita", per_capita("requests", "borough", populations)
    )


def rate_series(
    counts: DataFrame, populations: Populations = BOROUGH_POPULATIONS
) -> DataFrame:
    """Return rates for all combinations of observed month and borough, for a stacked bar chart."""
    months = counts.select(F.collect_set("month")).scalar()
    dense_counts = densify_axis(counts, ["borough"], "month", months).select(
        "month", "borough", "requests"
    )
    return sort_by_keys(with_rate(dense_counts, populations), ["month", "borough"])


def pivot_rates(
    counts: DataFrame, populations: Populations = BOROUGH_POPULATIONS
) -> DataFrame:
    """Pivot rates to one row per month and one column per observed borough, both sorted.

    Column names may have a numeric suffix, so the exact ``borough`` is stored in column metadata.
    """
    boroughs = pivot_values(counts, "borough")
    rates = with_rate(counts, populations)
    pivoted = pivot_counts(rates, "month", "borough", "requests_per_capita", boroughs)
    return sort_by_keys(pivoted, ["month"])


def unpivot_rates(pivoted: DataFrame) -> DataFrame:
    """Unpivot :func:`pivot_rates` output to month-borough rows with a 1-based ``column_no``."""
    boroughs = [field.metadata["borough"] for field in pivoted.schema[1:]]
    renamed = pivoted.toDF("month", *[f"_{index}" for index in range(len(boroughs))])
    rates = F.array(*renamed.columns[1:]).cast("array<double>")
    return renamed.select("month", F.posexplode(rates).alias("place", "rate")).select(
        "month",
        F.get(array_literal(boroughs, "string"), "place").alias("borough"),
        (F.col("place") + 1).alias("column_no"),
        F.col("rate").alias("requests_per_capita"),
    )


def pivot_listed_borough_rates(
    counts: DataFrame, populations: Populations = BOROUGH_POPULATIONS
) -> DataFrame:
    """Pivot to a fixed schema: a rate per borough in ``populations`` and one count for all others.

    A listed borough with no requests in any month gets an all-null column.
    """
    borough = F.col("borough")
    is_listed = borough.isin(*populations)
    observed = set(counts.filter(is_listed).agg(F.collect_set(borough)).first()[0])

    def sum_requests_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("requests")).otherwise(0))

    def build_rate_column(name: str) -> Column:
        rate = F.when(
            F.lit(name in observed),
            sum_requests_if(borough == name) / populations[name],
        )
        return rate.alias(column_name(name))

    pivoted = counts.groupBy("month").agg(
        *map(build_rate_column, populations),
        sum_requests_if(~is_listed).alias("unlisted_requests"),
    )
    return sort_by_keys(pivoted, ["month"])


def column_name(borough: str) -> str:
    """Convert a borough name to a snake_case column name."""
    return borough.lower().replace(" ", "_")
