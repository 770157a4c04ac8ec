"""Point-in-time reports on non-closed requests."""

from datetime import datetime
from itertools import pairwise

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicdesk.functions.dates import days_between, parse_timestamp, wall_clock
from civicdesk.functions.numbers import percent_of
from civicdesk.functions.requests import OPEN, UNSPECIFIED, is_non_closed
from civicdesk.operators.filters import filter_not_null
from civicdesk.operators.joins import join_dimension
from civicdesk.operators.ordering import top_per_group
from civicdesk.operators.projection import compute_once
from civicdesk.plans.facts import with_created_at
from civicdesk.schema import CLOSED_DATE, CREATED_DATE, KEY

# Inclusive lower bound of each age band, in days.
AGE_BANDS = (0, 7, 30, 90, 365)


def rank_agencies(requests: DataFrame, agencies: DataFrame) -> DataFrame:
    """Rank agency codes by non-closed request count; ties share a rank."""
    by_agency = filter_not_null(requests, ["agency"]).groupBy("agency")
    counts = by_agency.agg(
        F.count("*").alias("total"),
        F.count_if(is_non_closed()).alias("non_closed"),
        F.count_if(F.col("status") == OPEN).alias("open_requests"),
        F.count_if(F.col("status") == UNSPECIFIED).alias("unspecified_requests"),
    )
    # The unpartitioned window is safe because its input has only one row per agency.
    rank = F.rank().over(Window.orderBy(F.desc("non_closed")))
    return join_dimension(counts, agencies, "agency").select(
        "agency",
        "agency_name",
        *counts.columns[1:],
        percent_of("non_closed", "total").alias("percent_non_closed"),
        rank.alias("backlog_rank"),
    )


def age_bands(requests: DataFrame, as_of: datetime) -> DataFrame:
    """Count non-closed requests per agency and age band. Null or negative ages are 'unknown'."""
    elapsed = days_between(parse_timestamp(CREATED_DATE), wall_clock(as_of))
    backlog = compute_once(requests.filter(is_non_closed()), age=elapsed)
    age = F.when(F.col("age") >= 0, F.col("age"))
    band = F.when(age.isNull(), "unknown")
    for lower, upper in pairwise(AGE_BANDS):
        band = band.when(age < upper, f"{lower}-{upper}")
    stats = backlog.groupBy(
        "agency", band.otherwise(f"{AGE_BANDS[-1]}+").alias("age_band")
    ).agg(F.count("*").alias("requests"), F.avg(age).alias("avg_age_days"))
    share = F.col("requests") / F.sum("requests").over(Window.partitionBy("agency"))
    return stats.select(
        "agency", "age_band", "requests", share.alias("share"), "avg_age_days"
    )


def oldest_unresolved_requests(
    requests: DataFrame, as_of: datetime, per_group: int
) -> DataFrame:
    """Return the oldest non-closed requests with no closed date, per agency and borough."""
    unresolved = requests.filter(is_non_closed() & F.col(CLOSED_DATE).isNull())
    backlog = with_created_at(unresolved).filter(
        F.col("created_at") <= wall_clock(as_of)
    )
    oldest = top_per_group(
        backlog, ["agency", "borough"], ["created_at", KEY], per_group, "place"
    )
    age = days_between("created_at", wall_clock(as_of)).alias("age_days")
    return oldest.select(
        "agency", "borough", "place", KEY, "status", "complaint_type", age
    )
