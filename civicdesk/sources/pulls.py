"""Daily pulls, identified by ``pulled_at``. Rows may arrive late or be duplicated."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicdesk.operators.dedup import dedup_first
from civicdesk.operators.filters import filter_not_null
from civicdesk.schema import KEY


def sightings(pulls: DataFrame) -> DataFrame:
    """Deduplicate requests within each pull, keeping the first row.

    Even a heavily duplicated key has at most one row per pull in the result, so windows
    partitioned by request stay small.
    """
    return dedup_first(filter_not_null(pulls, [KEY]), [KEY, "pulled_at"], ["seq"])


def get_latest_pulled_rows(pulls: DataFrame) -> DataFrame:
    """Return each request's current state: its first row in the latest pull that contains it."""
    return dedup_first(
        filter_not_null(pulls, [KEY]), [KEY], [F.desc("pulled_at"), "seq"]
    )


def find_unprocessed_pulls(pulls: DataFrame, processed: DataFrame | None) -> DataFrame:
    """Return the row count and ``seq`` range of pulls that are new or grew since ``processed``."""
    stats = pulls.groupBy("pulled_at").agg(
        F.count("*").alias("rows"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
    )
    return (
        stats
        if processed is None
        else stats.join(processed, stats.columns, "left_anti")
    )
