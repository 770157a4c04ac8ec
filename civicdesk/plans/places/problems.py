"""Recurrence and duplicate detection per problem, i.e. one complaint type at one lot (``bbl``).

The data can be heavily skewed towards a single lot, so this module avoids pairwise self-joins and
never collects all of a problem's requests in one task.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicdesk.functions.dates import epoch_micros, micros_to_days, parse_timestamp
from civicdesk.functions.requests import is_closed, is_non_closed
from civicdesk.operators.filters import filter_not_null
from civicdesk.operators.joins import salted_join
from civicdesk.operators.projection import compute_once, explode_rows
from civicdesk.operators.skew import HotKeys
from civicdesk.operators.timeline import sessionize, aggregate_later_events
from civicdesk.plans.facts import with_created_at
from civicdesk.schema import CLOSED_DATE, CREATED_DATE, KEY

PROBLEM_KEY = ["bbl", "complaint_type"]

# Sentinel in epoch microseconds, later than any parseable date.
_NEVER_MICROS = 2**60


def find_repeat_episodes(
    requests: DataFrame, max_gap: timedelta = timedelta(hours=72)
) -> DataFrame:
    """Find sessions of two or more requests per problem, each within ``max_gap`` of the last."""
    count_conditions = {"requests": F.lit(True), "non_closed": is_non_closed()}
    timestamped_df = with_created_at(filter_not_null(requests, PROBLEM_KEY))
    return sessionize(
        timestamped_df, PROBLEM_KEY, "created_at", max_gap, count_conditions
    ).filter(F.col("requests") > 1)


def compute_recurrence(
    requests: DataFrame, max_gap: timedelta = timedelta(days=30)
) -> DataFrame:
    """Compute the recurrence rate within ``max_gap`` of closure, per agency and complaint type."""
    valid_df = filter_not_null(requests, PROBLEM_KEY)
    created = F.col("created")
    closed = F.col("closed")
    valid_close_time = F.when(is_closed() & (closed >= created), closed)
    create_event = {"at": created, "agency": F.lit(None), "is_closing": F.lit(False)}
    close_event = {
        "at": valid_close_time,
        "agency": F.col("agency"),
        "is_closing": F.lit(True),
    }
    events_df = _with_epoch_micros(valid_df).select(
        *PROBLEM_KEY, explode_rows(create_event, close_event)
    )
    timeline_df = (
        filter_not_null(events_df, ["at"])
        .groupBy(*PROBLEM_KEY, "at", "agency")
        .agg(
            F.count_if("is_closing").alias("closings"),
            F.min(F.when(~F.col("is_closing"), F.col("at"))).alias("filed"),
        )
    )
    aggregations = {"next_filed": (F.min, "filed")}
    next_filed_df = aggregate_later_events(
        timeline_df,
        PROBLEM_KEY,
        "at",
        aggregations,
        HotKeys.measure(valid_df, PROBLEM_KEY),
    )

    gap_micros = F.col("next_filed") - F.col("at")
    recurred_count = F.when(
        gap_micros <= max_gap // timedelta(microseconds=1), F.col("closings")
    ).otherwise(0)
    total_gap_days = F.sum(micros_to_days(gap_micros) * recurred_count)
    grouped = next_filed_df.filter(F.col("closings") > 0).groupBy(
        "agency", "complaint_type"
    )
    return grouped.agg(
        F.sum("closings").alias("closings"),
        F.sum(recurred_count).alias("recurred"),
        (F.sum(recurred_count) / F.sum("closings")).alias("recurrence_rate"),
        F.try_divide(total_gap_days, F.sum(recurred_count)).alias("avg_gap_days"),
    )


def find_duplicate_requests(requests: DataFrame) -> DataFrame:
    """Find requests filed while earlier requests for the same problem were still open.

    Both ``open_predecessors`` and ``original_key`` are derived from subsequent events. The open
    count is the number of requests that end after the filing time, minus those that start at or
    after it. If any are open, the earliest request that ends after that time is one of them and is
    reported as the original.
    """
    valid_df = filter_not_null(requests, PROBLEM_KEY)
    timestamped_df = _with_epoch_micros(valid_df)
    start_time = F.col("created")
    end_time = F.coalesce("closed", F.lit(_NEVER_MICROS))
    was_open = end_time > start_time
    start_event = {
        "at": start_time,
        "step": -was_open.cast("int"),
        "ending": F.lit(None),
    }
    end_event = {
        "at": F.when(was_open, end_time),
        "step": F.lit(1),
        "ending": F.struct(start_time, KEY),
    }
    events_df = timestamped_df.select(
        *PROBLEM_KEY, explode_rows(start_event, end_event)
    )
    timeline_df = (
        filter_not_null(events_df, ["at"])
        .groupBy(*PROBLEM_KEY, "at")
        .agg(
            F.sum("step").alias("steps"),
            F.sum(F.when(F.col("ending").isNull(), F.col("step"))).alias(
                "filing_steps"
            ),
            F.min("ending").alias("ending"),
        )
    )
    aggregations = {"later_steps": (F.sum, "steps"), "original": (F.min, "ending")}
    open_counts_df = aggregate_later_events(
        timeline_df,
        PROBLEM_KEY,
        "at",
        aggregations,
        HotKeys.measure(valid_df, PROBLEM_KEY),
    ).select(
        *PROBLEM_KEY,
        F.col("at").alias("created"),
        (F.col("later_steps") + F.col("filing_steps")).alias("open_predecessors"),
        F.col("original")[KEY].alias("original_key"),
    )
    overlaps_df = open_counts_df.filter(F.col("open_predecessors") > 0)
    duplicates_df = salted_join(
        timestamped_df, overlaps_df, [*PROBLEM_KEY, "created"], KEY
    )
    return duplicates_df.select(KEY, *PROBLEM_KEY, "open_predecessors", "original_key")


def _with_epoch_micros(requests: DataFrame) -> DataFrame:
    """Add ``created`` and ``closed`` in epoch microseconds; drop rows with no valid created date."""
    parsed_df = compute_once(
        requests, created=epoch_micros(parse_timestamp(CREATED_DATE))
    )
    closed = epoch_micros(parse_timestamp(CLOSED_DATE))
    return filter_not_null(parsed_df, ["created"]).withColumn("closed", closed)
