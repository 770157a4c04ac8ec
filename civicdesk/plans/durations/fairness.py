"""Time-to-close disparities between boroughs, adjusted for complaint mix."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicdesk.defaults import TAIL_PERCENTILE
from civicdesk.functions.requests import has_borough
from civicdesk.operators.filters import trim_upper_percentile
from civicdesk.plans.facts import durations_with_agency_name


def service_gaps(
    requests: DataFrame, agencies: DataFrame, tail: float = TAIL_PERCENTILE
) -> DataFrame:
    """Compare actual and expected mean days to close, per agency name and borough.

    A request's expected duration is the agency's mean for its complaint type across all boroughs.
    Requests are pre-aggregated, so each window partition has only one row per borough.
    """
    durations_df = durations_with_agency_name(
        requests, agencies, "borough", "complaint_type"
    )
    group_totals = (
        trim_upper_percentile(durations_df, "days", tail)
        .filter(has_borough())
        .groupBy("agency_name", "complaint_type", "borough")
        .agg(F.count("*").alias("requests"), F.sum("days").alias("days"))
    )
    type_window = Window.partitionBy("agency_name", "complaint_type")
    baseline_days = F.sum("days").over(type_window) / F.sum("requests").over(
        type_window
    )
    return (
        group_totals.withColumn("expected", F.col("requests") * baseline_days)
        .groupBy("agency_name", "borough")
        .agg(
            F.sum("requests").alias("requests"),
            (F.sum("days") / F.sum("requests")).alias("avg_days"),
            (F.sum("expected") / F.sum("requests")).alias("expected_days"),
        )
        .withColumn("wait_ratio", F.try_divide("avg_days", "expected_days"))
    )
