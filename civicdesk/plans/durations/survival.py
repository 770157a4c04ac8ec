"""Survival analysis of time to close, treating open requests as right-censored."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicdesk.functions.dates import (
    MICROS_PER_DAY,
    micros_between,
    parse_timestamp,
    wall_clock,
)
from civicdesk.functions.requests import CLOSED
from civicdesk.operators.filters import filter_not_null
from civicdesk.operators.projection import compute_once
from civicdesk.plans.facts import with_created_at
from civicdesk.schema import CLOSED_DATE


def kaplan_meier(requests: DataFrame, as_of: datetime) -> DataFrame:
    """Estimate the fraction ``still_open`` per agency at each whole-day duration with a closure.

    Requests not closed by ``as_of`` are right-censored at that time. Requests closed before their
    creation, or 'Closed' at an unknown time, have no valid duration and are excluded. The windows
    run over one pre-aggregated row per agency and duration, not over individual requests.
    """
    cutoff = wall_clock(as_of)
    created_at = F.col("created_at")
    closed_at = F.col("closed_at")
    cohort = with_created_at(filter_not_null(requests, ["agency"])).filter(
        created_at <= cutoff
    )
    is_valid = F.coalesce(closed_at >= created_at, ~F.col("status").eqNullSafe(CLOSED))
    observations = compute_once(cohort, closed_at=parse_timestamp(CLOSED_DATE)).filter(
        is_valid
    )

    duration_micros = micros_between(created_at, F.least(closed_at, cutoff))
    duration_days = F.call_function(
        "div", duration_micros, F.lit(MICROS_PER_DAY)
    ).alias("days")
    counts = observations.groupBy("agency", duration_days).agg(
        F.count("*").alias("ended"), F.count_if(closed_at <= cutoff).alias("closed")
    )
    agency_window = Window.partitionBy("agency")
    survival = F.product(1 - F.col("closed") / F.col("at_risk")).over(
        agency_window.orderBy("days")
    )
    return (
        counts.withColumn(
            "at_risk", F.sum("ended").over(agency_window.orderBy(F.desc("days")))
        )
        .filter(F.col("closed") > 0)
        .select("agency", "days", "at_risk", "closed", survival.alias("still_open"))
    )
