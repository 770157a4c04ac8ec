"""Chi-square tests of whether request volume is proportional to month length or population."""

from collections.abc import Mapping, Sequence
from datetime import date, timedelta
from itertools import pairwise

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicdesk.defaults import BOROUGH_POPULATIONS
from civicdesk.functions.columns import array_literal, map_lookup
from civicdesk.functions.dates import first_of_month
from civicdesk.operators.aggregates import count_by, densify_axis
from civicdesk.plans.facts import with_month
from civicdesk.schema import CREATED_DATE

# The 95th percentile of the chi-square distribution with one degree of freedom.
CRITICAL_VALUE = 3.841


def goodness_of_fit(
    counts: DataFrame,
    keys: Sequence[str],
    category: str,
    weights: Mapping[str, int],
    overall_column: str,
) -> DataFrame:
    """Test each group's ``observed`` counts against expected counts proportional to ``weights``.

    Every category in ``weights`` gets a row, whose ``chi_square`` tests it against all the others
    combined. ``overall_column`` names the output column for the statistic across all of a group's
    categories.
    """
    window = Window.partitionBy(*keys)
    total = F.col("_total")
    expected = F.col("expected")
    squared_residual = (F.col("observed") - expected) ** 2
    chi_square = squared_residual * (1 / expected + 1 / (total - expected))
    return (
        densify_axis(counts, keys, category, array_literal(weights, "string"))
        .withColumn("_total", F.sum("observed").over(window).cast("double"))
        .filter(total > 0)
        .withColumn(
            "expected", total * map_lookup(category, weights) / sum(weights.values())
        )
        .select(
            *keys,
            category,
            "observed",
            "expected",
            chi_square.alias("chi_square"),
            (chi_square > CRITICAL_VALUE).alias("significant"),
            F.sum(squared_residual / expected).over(window).alias(overall_column),
        )
    )


def chi_square_by_month(
    requests: DataFrame, as_of: date, months: int = 12
) -> DataFrame:
    """Test each of the ``months`` full months before ``as_of`` against a uniform daily rate."""
    boundaries = [first_of_month(as_of, offset) for offset in range(-months, 1)]
    days_per_month = {
        start.isoformat()[:7]: (end - start) // timedelta(1)
        for start, end in pairwise(boundaries)
    }
    created = F.col(CREATED_DATE)
    in_range = (created >= boundaries[0].isoformat()) & (
        created < boundaries[-1].isoformat()
    )
    counts = count_by(with_month(requests.filter(in_range)), ["month"], "observed")
    return goodness_of_fit(counts, [], "month", days_per_month, "overall_chi_square")


def chi_square_by_borough(
    requests: DataFrame, populations: Mapping[str, int] = BOROUGH_POPULATIONS
) -> DataFrame:
    """Test each borough against a uniform per-capita rate, per month and overall ('all')."""
    borough_requests = with_month(requests.filter(F.col("borough").isin(*populations)))
    counts = (
        count_by(borough_requests, ["month", "borough"])
        .withColumn("period", F.explode(F.array("month", F.lit("all"))))
        .groupBy("period", "borough")
        .agg(F.sum("requests").alias("observed"))
    )
    return goodness_of_fit(
        counts, ["period"], "borough", populations, "period_chi_square"
    )
