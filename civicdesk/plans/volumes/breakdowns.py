"""Request volume breakdowns by location, type and time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicdesk.functions.dates import days_between, parse_timestamp
from civicdesk.functions.requests import has_borough, is_non_closed
from civicdesk.operators.aggregates import count_by, densify_axis
from civicdesk.operators.filters import filter_not_null
from civicdesk.operators.joins import join_dimension
from civicdesk.operators.ordering import top_per_group
from civicdesk.operators.projection import compute_once
from civicdesk.plans.facts import with_created_at, with_month
from civicdesk.schema import CLOSED_DATE, CREATED_DATE

_HOURS_PER_WEEK = 7 * 24


def rank_board_rates(requests: DataFrame, populations: DataFrame) -> DataFrame:
    """Rank community boards by requests per capita within each month."""
    board_requests = with_month(filter_not_null(requests, ["community_board"]))
    counts = count_by(board_requests, ["month", "community_board"])
    rate = F.col("requests_per_capita")
    rank = F.rank().over(Window.partitionBy("month").orderBy(rate.desc_nulls_last()))
    return (
        join_dimension(counts, populations, "community_board")
        .select("month", "community_board", "requests", "population")
        .withColumn(
            "requests_per_capita",
            F.when(F.col("population") > 0, F.col("requests") / F.col("population")),
        )
        .withColumn("rate_rank", F.when(rate.isNotNull(), rank))
    )


def get_top_complaints(requests: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` most frequent complaint types per month and borough, with shares."""
    group_keys = ["month", "borough"]
    complaints = with_month(
        filter_not_null(requests, ["complaint_type"]).filter(has_borough())
    )
    share = F.col("requests") / F.sum("requests").over(Window.partitionBy(*group_keys))
    counts = count_by(complaints, [*group_keys, "complaint_type"]).withColumn(
        "share", share
    )
    order_by = [F.desc("requests"), "complaint_type"]
    top_complaints = top_per_group(counts, group_keys, order_by, top_n, "place")
    return top_complaints.select(
        *group_keys, "place", "complaint_type", "requests", "share"
    )


def count_by_hour_of_week(requests: DataFrame) -> DataFrame:
    """Count requests per channel for all 168 hours of the week; weekday 1 is Monday."""
    channel = F.col("open_data_channel_type").alias("channel")
    hour_of_week = (F.weekday("created_at") * 24 + F.hour("created_at")).alias("slot")
    counts = count_by(with_created_at(requests), [channel, hour_of_week])
    all_hours = F.sequence(F.lit(0), F.lit(_HOURS_PER_WEEK - 1))
    return densify_axis(counts, ["channel"], "slot", all_hours).select(
        "channel",
        (F.col("slot") / 24 + 1).cast("int").alias("weekday"),
        (F.col("slot") % 24).alias("hour"),
        "requests",
        (
            F.col("requests") / F.sum("requests").over(Window.partitionBy("channel"))
        ).alias("share"),
    )


def cube(requests: DataFrame) -> DataFrame:
    """Cube volume, backlog, distinct lots and time to close by month, borough and agency.

    ``level`` is the grouping ID, a bitmask of rolled-up dimensions: 4 for month, 2 for borough and
    1 for agency. Requests are pre-aggregated per lot, so that only the partial aggregates are
    expanded into the eight grouping sets.
    """
    created_at = F.col("created_at")
    enriched = compute_once(
        compute_once(requests, created_at=parse_timestamp(CREATED_DATE)),
        month=F.when(created_at.isNotNull(), F.substring(CREATED_DATE, 1, 7)),
        days=days_between(created_at, parse_timestamp(CLOSED_DATE)),
    )
    dimensions = ["month", "borough", "agency"]
    duration = F.when(F.col("days") >= 0, F.col("days"))
    lot_totals = enriched.groupBy(*dimensions, "bbl").agg(
        F.count("*").alias("requests"),
        F.count_if(is_non_closed()).alias("non_closed"),
        F.sum(duration).alias("days"),
        F.count(duration).alias("durations"),
    )
    measures = {
        "requests": F.sum("requests"),
        "non_closed": F.sum("non_closed"),
        "lots": F.count_distinct("bbl"),
        "avg_days_to_close": F.try_divide(F.sum("days"), F.sum("durations")),
    }
    cubed = lot_totals.cube(*dimensions).agg(
        F.grouping_id().cast("int").alias("level"),
        *[measure.alias(name) for name, measure in measures.items()],
    )
    return cubed.select("level", *dimensions, *measures)
