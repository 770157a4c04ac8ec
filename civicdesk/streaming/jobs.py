"""Jobs that read a table as a stream, process all available data and return the result.

When rerun with the same ``output`` or ``store``, a job resumes and processes only new files. To
run a stream continuously, build it from the sibling modules and call ``start(every)``.
"""

from pyspark.sql import DataFrame, SparkSession

from civicdesk.sources.tables import open_store, read_store, stream_table
from civicdesk.storage.scratch import resolve_output_folder
from civicdesk.storage.store import read_tracked_requests
from civicdesk.streaming import alerts, ingest, tallies


def stream_ingest_csv_pages(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Parse incoming CSV pages and append their records to a raw table exactly once."""
    responses = stream_table(spark, data_dir, "csv_pages")
    stream = ingest.page_stream(
        responses, resolve_output_folder(spark, output, "raw_pages")
    )
    return ingest.build_ingest_report(stream.catch_up())


def stream_upsert_requests(
    spark: SparkSession, data_dir: str, *, store: str | None = None
) -> DataFrame:
    """Upsert pulled rows into the store, handling late-arriving and duplicate rows."""
    stream = ingest.upsert_stream(
        _read_pulls_stream(spark, data_dir), open_store(spark, data_dir, store)
    )
    requests = read_tracked_requests(stream.catch_up())
    return requests.drop("last_pulled_at", "last_fetch_id").withColumnRenamed(
        "last_seq", "seq"
    )


def stream_open_backlog(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Maintain the backlog report, decrementing counts as requests are closed or reassigned."""
    agencies = read_store(spark, data_dir).agencies
    root = resolve_output_folder(spark, output, "backlog")
    stream = tallies.backlog_stream(_read_pulls_stream(spark, data_dir), agencies, root)
    return stream.catch_up().read(tallies.LIVE_BACKLOG)


def stream_daily_per_capita(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Count new requests per capita by day and borough, deduplicating refetched requests."""
    root = resolve_output_folder(spark, output, "daily_per_capita")
    stream = tallies.daily_per_capita_stream(_read_pulls_stream(spark, data_dir), root)
    return stream.catch_up().read(tallies.DAILY_PER_CAPITA)


def stream_rolling_time_to_close(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Track each agency's closings and mean days to close over a sliding seven-day window."""
    root = resolve_output_folder(spark, output, "rolling_time_to_close")
    stream = tallies.rolling_time_to_close_stream(
        _read_pulls_stream(spark, data_dir), root
    )
    return stream.catch_up().read(tallies.ROLLING_TIME_TO_CLOSE)


def stream_mismatch_spells(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Raise an alert when a status contradicts the closed date, and clear it once corrected."""
    stream = alerts.mismatch_stream(
        _read_pulls_stream(spark, data_dir),
        resolve_output_folder(spark, output, "spells"),
    )
    return stream.catch_up().read(alerts.MISMATCH_INTERVALS)


def stream_overdue_alerts(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Flag non-closed requests as they become overdue, even if no new rows arrive for them."""
    stream = alerts.overdue_stream(
        _read_pulls_stream(spark, data_dir),
        resolve_output_folder(spark, output, "overdue"),
    )
    return alerts.overdue_alerts(stream.catch_up())


def _read_pulls_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "pulled_requests")
