"""Exact and approximate percentiles of days to close."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicdesk.operators.filters import filter_not_null
from civicdesk.operators.percentiles import grouped_percentiles
from civicdesk.plans.facts import durations, durations_with_agency_name

_EXACT_PERCENTILES = {"lower_days": 0.025, "median_days": 0.5, "upper_days": 0.975}
_APPROX_PERCENTILES = {"p50_days": 0.5, "p95_days": 0.95, "p99_days": 0.99}


def compute_exact_bounds(requests: DataFrame, agencies: DataFrame) -> DataFrame:
    """Compute the median duration and central 95 percent interval per agency name."""
    durations_df = durations_with_agency_name(requests, agencies)
    return grouped_percentiles(
        durations_df, ["agency_name"], "days", _EXACT_PERCENTILES
    )


def estimate_percentiles(requests: DataFrame, accuracy: int = 5_000) -> DataFrame:
    """Estimate p50, p95 and p99 durations per agency and complaint type.

    The relative rank error is at most ``1 / accuracy``. A single pass builds mergeable sketches
    map-side, and sketch size does not scale with group size.
    """
    keys = ["agency", "complaint_type"]
    percentiles = F.percentile_approx(
        "days", list(_APPROX_PERCENTILES.values()), accuracy
    )
    grouped = durations(filter_not_null(requests, keys)).groupBy(*keys)
    return grouped.agg(
        F.count("*").alias("durations"),
        *[
            percentiles[index].alias(name)
            for index, name in enumerate(_APPROX_PERCENTILES)
        ],
    )
