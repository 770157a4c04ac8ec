"""The time-to-close report."""

from pyspark.sql import DataFrame

from civicdesk.defaults import TAIL_PERCENTILE
from civicdesk.functions.numbers import round_scaled
from civicdesk.operators.aggregates import group_stats
from civicdesk.operators.filters import trim_upper_percentile
from civicdesk.operators.ordering import sort_by_keys
from civicdesk.plans.facts import durations_with_agency_name


def time_to_close(
    requests: DataFrame, agencies: DataFrame, tail: float = TAIL_PERCENTILE
) -> DataFrame:
    """Compute the mean, standard deviation and count of days to close per agency name.

    Durations at or above the ``tail`` percentile, computed across all agencies, are excluded.
    The result is sorted by agency name.
    """
    trimmed = trim_upper_percentile(
        durations_with_agency_name(requests, agencies), "days", tail
    )
    report = group_stats(trimmed, ["agency_name"], "days").select(
        "agency_name",
        round_scaled("mean").alias("avg_days_to_close"),
        round_scaled("std").alias("std_days_to_close"),
        "count",
    )
    return sort_by_keys(report, ["agency_name"])
