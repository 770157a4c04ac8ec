"""Status transitions and agency handoffs of requests."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicdesk.functions.dates import days_between
from civicdesk.functions.requests import elapsed_days
from civicdesk.operators.filters import filter_not_null
from civicdesk.operators.projection import compute_once
from civicdesk.schema import CLOSED_DATE, CREATED_DATE, KEY
from civicdesk.sources.pulls import sightings


def count_status_transitions(pulls: DataFrame) -> DataFrame:
    """Count transitions per agency and status pair, with the mean days in the previous status."""
    request_window = Window.partitionBy(KEY).orderBy("pulled_at")
    status_periods = (
        filter_not_null(sightings(pulls), ["status"])
        .withColumn("from_status", F.lag("status").over(request_window))
        .filter(~F.col("from_status").eqNullSafe(F.col("status")))
        .withColumn(
            "wait", days_between(F.lag("pulled_at").over(request_window), "pulled_at")
        )
    )
    transitions = filter_not_null(status_periods, ["from_status"])
    return transitions.groupBy(
        "agency", "from_status", F.col("status").alias("to_status")
    ).agg(
        F.count("*").alias("moves"),
        F.count_distinct(KEY).alias("requests"),
        F.avg("wait").alias("avg_wait_days"),
    )


def count_agency_handoffs(pulls: DataFrame) -> DataFrame:
    """Count requests by their first and last agency, with the mean days to close."""
    latest = F.max_by(F.struct("agency", CREATED_DATE, CLOSED_DATE), "pulled_at")
    request_summaries = (
        filter_not_null(sightings(pulls), ["agency"])
        .groupBy(KEY)
        .agg(
            F.min_by("agency", "pulled_at").alias("first_agency"), latest.alias("last")
        )
        .select("first_agency", "last.*")
    )
    duration = F.when(F.col("days") >= 0, F.col("days"))
    handoff_stats = (
        compute_once(request_summaries, days=elapsed_days())
        .groupBy("first_agency", F.col("agency").alias("last_agency"))
        .agg(
            F.count("*").alias("requests"),
            F.count(duration).alias("closed"),
            F.avg(duration).alias("avg_days_to_close"),
        )
    )
    share = F.col("requests") / F.sum("requests").over(
        Window.partitionBy("first_agency")
    )
    return handoff_stats.withColumn("share", share).select(
        "first_agency",
        "last_agency",
        "requests",
        "share",
        "closed",
        "avg_days_to_close",
    )
