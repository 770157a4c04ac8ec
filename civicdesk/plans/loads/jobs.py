"""Jobs that load the store or inspect the inputs of a load.

``store`` is the store's root directory. Until a version is published there, it is seeded from
``stored_requests`` and ``stored_agencies`` in ``data_dir``. Initial loads require a new store.
"""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicdesk.defaults import CATCH_UP_BREAK, RUN_DATE
from civicdesk.functions.columns import label_when
from civicdesk.functions.dates import parse_month, trailing_bounds, wall_clock
from civicdesk.operators.dedup import union_pages
from civicdesk.operators.merge import UNCHANGED
from civicdesk.plans.loads import drift, landed
from civicdesk.plans.loads import refresh as loads
from civicdesk.schema import CREATED_DATE, KEY, RECORD_SCHEMA
from civicdesk.sources.csv_text import is_record
from civicdesk.sources.downloads import (
    Downloads,
    inspect_responses,
    parse_responses,
    is_successful,
    get_response_summaries,
)
from civicdesk.sources.fetch import bootstrap_window, calendar_window
from civicdesk.sources.tables import open_store, read_requests, read_table
from civicdesk.storage.scratch import resolve_output_folder
from civicdesk.storage.store import STAGING, Store, read_tracked_requests
from civicdesk.storage.versions import start_draft


def initial_load(
    spark: SparkSession,
    data_dir: str,
    *,
    store: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Load the trailing 390 days of requests into an empty store, deduplicated by key."""
    target = _create_empty_store(spark, store)
    return loads.load_range(
        target, _read_source(spark, data_dir), bootstrap_window(run_date)
    ).requests


def incremental_load(
    spark: SparkSession,
    data_dir: str,
    *,
    store: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Upsert requests created or resolved since the store's high-water marks."""
    target = open_store(spark, data_dir, store)
    return loads.refresh(target, _read_source(spark, data_dir), run_date).requests


def refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    store: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Run an initial or incremental load as needed, and return the updated agency totals."""
    target = open_store(spark, data_dir, store)
    return loads.refresh(target, _read_source(spark, data_dir), run_date).agency_totals


def incremental_load_with_overlap(
    spark: SparkSession,
    data_dir: str,
    *,
    store: str | None = None,
    run_date: date = RUN_DATE,
    overlap_days: int = 30,
) -> DataFrame:
    """Load incrementally with a lookback for late-arriving rows, and return the applied changes."""
    target = open_store(spark, data_dir, store)
    source = _read_source(spark, data_dir)
    updated_store = loads.refresh_with_overlap(
        target, source, run_date, timedelta(overlap_days)
    )
    changes = updated_store.snapshot.read(STAGING).filter(F.col("action") != UNCHANGED)
    return changes.select(KEY, "seq", "status", "action")


def backfill_older_requests(
    spark: SparkSession,
    data_dir: str,
    *,
    store: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Backfill requests created before the trailing window, and count them by creation month."""
    window_start, _ = trailing_bounds(run_date)
    target = open_store(spark, data_dir, store)
    source = _read_source(spark, data_dir)
    staged = loads.backfill(target, source, window_start).snapshot.read(STAGING)
    return staged.groupBy(parse_month(CREATED_DATE).alias("month")).agg(
        F.count("*").alias("fetched"),
        F.count_if(~F.col("already_stored")).alias("inserted"),
        F.count_if("already_stored").alias("already_stored"),
    )


def calendar_window_load(
    spark: SparkSession,
    data_dir: str,
    *,
    store: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Load 13 calendar months into an empty store, and compare counts with the 390-day window."""
    source = _read_source(spark, data_dir)
    target = _create_empty_store(spark, store)
    calendar_requests = loads.load_range(
        target, source, calendar_window(run_date)
    ).requests
    day_window_requests = loads.deduplicate_requests(source(bootstrap_window(run_date)))
    month = parse_month(CREATED_DATE).alias("month")
    combined = union_pages(
        calendar_requests.select(month, F.lit(True).alias("is_stored")),
        day_window_requests.select(month, F.lit(False).alias("is_stored")),
    )
    return combined.groupBy("month").agg(
        F.count_if("is_stored").alias("calendar_requests"),
        F.count_if(~F.col("is_stored")).alias("day_window_requests"),
    )


def resync_store_with_deletes(
    spark: SparkSession,
    data_dir: str,
    *,
    store: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Resync the store from the full source, and return each remaining request with its action."""
    window_start, _ = trailing_bounds(run_date)
    full_source = read_table(spark, data_dir, "source_requests")
    updated_store = loads.resync(
        open_store(spark, data_dir, store), full_source, window_start
    )
    changes = updated_store.snapshot.read(STAGING).select(KEY, "action")
    return updated_store.requests.join(changes, KEY, "left").fillna(
        UNCHANGED, ["action"]
    )


def load_csv_pages(
    spark: SparkSession, data_dir: str, *, store: str | None = None
) -> DataFrame:
    """Load raw paginated downloads into the store, skipping incomplete downloads entirely."""
    responses = read_table(spark, data_dir, "csv_pages")
    return landed.load_downloads(open_store(spark, data_dir, store), responses).requests


def load_daily_pulls(
    spark: SparkSession, data_dir: str, *, store: str | None = None
) -> DataFrame:
    """Merge unprocessed daily pulls from the landing table into the store."""
    pulls = read_table(spark, data_dir, "pulled_requests")
    updated_store = landed.catch_up(open_store(spark, data_dir, store), pulls)
    return read_tracked_requests(updated_store.snapshot).drop(
        "last_seq", "last_fetch_id"
    )


def resume_daily_loads(
    spark: SparkSession,
    data_dir: str,
    *,
    store: str | None = None,
    stop_at: datetime = CATCH_UP_BREAK,
) -> DataFrame:
    """Load the daily pulls with a simulated failure and restart, to exercise recovery.

    Pulls before ``stop_at`` are published. The rest are written to staging by a run that is
    abandoned before publishing. The restart recovers from the store's directory alone.
    """
    pulls = read_table(spark, data_dir, "pulled_requests")
    is_before_stop = F.col("pulled_at") < wall_clock(stop_at)
    partial_store = landed.catch_up(
        open_store(spark, data_dir, store), pulls.filter(is_before_stop)
    )
    landed.stage_pulls(partial_store.start_load(), pulls.filter(~is_before_stop))
    return load_daily_pulls(spark, data_dir, store=partial_store.snapshot.root)


def decode_csv_pages(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Decode all successful responses into the 41 columns, and record the unreadable ones."""
    parsed = parse_responses(
        read_table(spark, data_dir, "csv_pages").filter(is_successful())
    )
    error_schema = get_response_summaries(parsed).drop("records").schema
    draft = start_draft(spark, output, "decoded_pages")
    draft.split(
        "pages",
        parsed.filter(is_record() | F.col("problem").isNotNull()).drop("body"),
        label_when(is_record(), "records", "unreadable_responses"),
        {"records": RECORD_SCHEMA, "unreadable_responses": error_schema},
    )
    return draft.publish().read("records")


def fetch_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each download's outcome, stop page, row count and failed response count."""
    outcomes = Downloads(
        inspect_responses(read_table(spark, data_dir, "csv_pages"))
    ).outcomes()
    return outcomes.select(
        "fetch_id", "outcome", "stop_page", "rows_read", "failed_responses"
    )


def load_run_summary(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Preview the next incremental load's high-water marks and its fetch and merge counts."""
    source = read_table(spark, data_dir, "source_requests")
    return drift.preview_refresh(source, read_requests(spark, data_dir), run_date)


def reconcile_store_with_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """List differences between store and source, flagging those an incremental load would miss."""
    source = read_table(spark, data_dir, "source_requests")
    return drift.reconcile(source, read_requests(spark, data_dir))


def _create_empty_store(spark: SparkSession, root: str | None) -> Store:
    store = Store.open(spark, resolve_output_folder(spark, root, "store"))
    if store.snapshot.version:
        raise FileExistsError(
            f"{root} already holds a store; refresh it afresh to discard that."
        )
    return store


def _read_source(spark: SparkSession, data_dir: str) -> loads.Source:
    return loads.table_source(read_table(spark, data_dir, "source_requests"))
