"""Streaming aggregations that incrementally maintain counts and averages."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicdesk.functions.dates import days_between, month_label, parse_timestamp
from civicdesk.functions.numbers import percent_of
from civicdesk.functions.requests import has_borough, is_non_closed
from civicdesk.operators.aggregates import count_by
from civicdesk.operators.dedup import distinct_stream
from civicdesk.operators.filters import filter_not_null
from civicdesk.operators.joins import join_dimension
from civicdesk.operators.projection import compute_once
from civicdesk.plans.facts import with_created_at, with_day
from civicdesk.plans.reports.monthly import with_rate
from civicdesk.schema import CLOSED_DATE, KEY
from civicdesk.storage.versions import Draft
from civicdesk.streaming.runner import PublishedStream
from civicdesk.streaming.sightings import build_request_changelog

DAILY_PER_CAPITA = "daily_per_capita"
ROLLING_TIME_TO_CLOSE = "rolling_time_to_close"
LIVE_BACKLOG = "live_backlog"
_STATUS_COUNTS = "status_counts"


def daily_per_capita_stream(pulls: DataFrame, root: str) -> PublishedStream:
    """Count distinct requests per created day and borough, in ``daily_per_capita``."""
    valid_df = with_day(filter_not_null(pulls, [KEY]).filter(has_borough()))
    counts = count_by(
        distinct_stream(valid_df, [KEY, "day", "borough"]), ["day", "borough"]
    )
    return _build_upsert_stream(
        DAILY_PER_CAPITA, with_rate(counts), root, "day", "borough"
    )


def rolling_time_to_close_stream(
    pulls: DataFrame, root: str, window_days: int = 7
) -> PublishedStream:
    """Aggregate each agency's distinct closings over windows of ``window_days``, sliding daily."""
    requests = with_created_at(filter_not_null(pulls, [KEY, "agency", CLOSED_DATE]))
    parsed_df = compute_once(requests, closed_at=parse_timestamp(CLOSED_DATE))
    valid_df = parsed_df.filter(F.col("closed_at") >= F.col("created_at"))
    closings = distinct_stream(valid_df, [KEY, "agency", "created_at", "closed_at"])
    window_stats = closings.groupBy(
        "agency", F.window("closed_at", f"{window_days} days", "1 day")
    ).agg(
        F.count("*").alias("closings"),
        F.avg(days_between("created_at", "closed_at")).alias("avg_days_to_close"),
    )
    window_start = F.col("window.start").cast("date").alias("window_start")
    result_df = window_stats.select(
        "agency", window_start, "closings", "avg_days_to_close"
    )
    return _build_upsert_stream(
        ROLLING_TIME_TO_CLOSE, result_df, root, "window_start", "agency"
    )


def backlog_stream(pulls: DataFrame, agencies: DataFrame, root: str) -> PublishedStream:
    """Maintain counts of non-closed requests per agency and status in ``live_backlog``.

    A state change increments the request's new group and decrements its previous one, so each
    batch processes only the changed requests and the small counts table.
    """

    def apply_batch(draft: Draft, batch_df: DataFrame) -> None:
        partial_counts = batch_df.select(
            "agency", "status", F.col("sign").alias("requests")
        )
        if _STATUS_COUNTS in draft.tables:
            partial_counts = partial_counts.unionByName(draft.read(_STATUS_COUNTS))
        totals = partial_counts.groupBy("agency", "status").agg(
            F.sum("requests").alias("requests")
        )
        counts = draft.replace(_STATUS_COUNTS, totals.filter(F.col("requests") > 0))
        draft.replace(LIVE_BACKLOG, _build_backlog_report(counts, agencies))

    observations = pulls.select(KEY, "pulled_at", "seq", "agency", "status")
    changelog = build_request_changelog(observations, only_latest=True)
    return PublishedStream(LIVE_BACKLOG, changelog, root, apply_batch)


def _build_backlog_report(counts: DataFrame, agencies: DataFrame) -> DataFrame:
    agency_total = F.sum("requests").over(Window.partitionBy("agency"))
    backlog = counts.withColumn("agency_total", agency_total).filter(is_non_closed())
    return join_dimension(backlog, agencies, "agency").select(
        "agency",
        "status",
        "agency_name",
        "requests",
        "agency_total",
        percent_of("requests", "agency_total").alias("percent_of_total"),
    )


def _build_upsert_stream(
    name: str, aggregated_df: DataFrame, root: str, date_col: str, group_col: str
) -> PublishedStream:
    """Build a stream that upserts each batch's updated aggregates into a month-partitioned table."""

    def apply_batch(draft: Draft, updates: DataFrame) -> None:
        draft.revise(
            name, updates.select(date_col, group_col), updates, month_label(date_col)
        )

    return PublishedStream(name, aggregated_df, root, apply_batch, output_mode="update")
