"""Backlog jobs. ``as_of`` is the timestamp of the store snapshot."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from civicdesk.defaults import SNAPSHOT_AT, WINDOW_DAYS
from civicdesk.plans.backlog import trends, waiting
from civicdesk.sources.tables import read_requests, read_store


def backlog_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank agencies by non-closed requests, including open and unspecified counts."""
    store = read_store(spark, data_dir)
    return waiting.rank_agencies(store.requests, store.agencies)


def backlog_aging(
    spark: SparkSession, data_dir: str, *, as_of: datetime = SNAPSHOT_AT
) -> DataFrame:
    """Count each agency's non-closed requests by age band."""
    return waiting.age_bands(read_requests(spark, data_dir), as_of)


def oldest_open_requests(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = SNAPSHOT_AT,
    per_group: int = 10
) -> DataFrame:
    """Return the oldest unresolved requests per agency and borough."""
    return waiting.oldest_unresolved_requests(
        read_requests(spark, data_dir), as_of, per_group
    )


def daily_backlog(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = SNAPSHOT_AT,
    days: int = WINDOW_DAYS
) -> DataFrame:
    """Compute each agency's daily backlog over a trailing window ending on the last full day."""
    end_date = as_of.date() - timedelta(1)
    requests = read_requests(spark, data_dir)
    return trends.backlog_by_day(requests, end_date - timedelta(days), end_date)


def due_date_compliance(
    spark: SparkSession, data_dir: str, *, as_of: datetime = SNAPSHOT_AT
) -> DataFrame:
    """Count the requests closed by their due date, per agency and month."""
    return trends.due_date_outcomes(read_requests(spark, data_dir), as_of)
