"""Loads that fetch a date range from the source.

Within a run, the first row received for each key is kept. Later runs overwrite the entire row.
"""

import logging
from collections.abc import Callable
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicdesk.functions.dates import end_of_day, trailing_bounds
from civicdesk.operators.dedup import dedup_first, distinct_rows
from civicdesk.operators.filters import filter_not_null
from civicdesk.operators.merge import (
    DELETED,
    INSERTED,
    UNCHANGED,
    compare_rows,
    get_latest_attributes,
)
from civicdesk.operators.projection import conform
from civicdesk.schema import KEY, SOURCE_SCHEMA, STORE_COLUMNS
from civicdesk.sources.csv_files import read_request_csv
from civicdesk.sources.fetch import (
    FetchFilter,
    bootstrap_window,
    changed_since,
    created_before,
    created_between,
    read_high_water_marks,
)
from civicdesk.sources.remote import PagedSource
from civicdesk.storage.scratch import materialize
from civicdesk.storage.store import Store

logger = logging.getLogger(__name__)

DELETED_REQUESTS = "deleted_requests"

# Returns the rows matching a filter, with the 41 source columns and ``seq`` (arrival order).
Source = Callable[[FetchFilter], DataFrame]


def table_source(df: DataFrame) -> Source:
    """Create a source backed by a DataFrame."""
    conformed = conform(df, SOURCE_SCHEMA, keep=["seq"])
    return lambda fetch_filter: fetch_filter.apply(conformed)


def remote_source(spark: SparkSession, service: PagedSource) -> Source:
    """Create a source that pushes filters down to a paginated service."""
    return lambda fetch_filter: service.read(spark, fetch_filter).withColumnRenamed(
        "position", "seq"
    )


def csv_source(spark: SparkSession, path: str) -> Source:
    """Create a source backed by saved CSV pages, ordered by file name."""
    df = read_request_csv(spark, path).withColumn("seq", F.struct("file", "record_no"))
    return lambda fetch_filter: materialize(
        fetch_filter.apply(df.drop("file", "record_no"))
    )


def deduplicate_requests(df: DataFrame) -> DataFrame:
    """Keep the first row for each key in arrival order, dropping rows with a null key."""
    return dedup_first(filter_not_null(df, [KEY]), [KEY], ["seq"])


def find_new_requests(source: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the first row for each key not in the store, chosen before shuffling wide rows."""
    new_keys = deduplicate_requests(source.select(KEY, "seq")).join(
        requests, KEY, "left_anti"
    )
    return source.join(materialize(new_keys.select("seq")), "seq", "left_semi").select(
        *STORE_COLUMNS
    )


def get_latest_agency_names(staged: DataFrame) -> DataFrame:
    """Return, for each agency, the name whose first occurrence in ``staged`` is latest."""
    return get_latest_attributes(staged, ["agency"], ["agency_name"], ["seq"])


def classify_fetched_rows(fetched: DataFrame, requests: DataFrame) -> DataFrame:
    """Deduplicate the ``fetched`` rows and label each with its merge ``action``.

    The fetched keys are materialized first. If they fit in a broadcast, the comparison shuffles
    only the matching stored rows instead of the whole store.
    """
    matched = requests.join(
        materialize(distinct_rows(fetched, [KEY])), KEY, "left_semi"
    )
    return compare_rows(
        deduplicate_requests(fetched), matched, KEY, STORE_COLUMNS
    ).drop("stored")


def diff_source_and_store(full_source: DataFrame, requests: DataFrame) -> DataFrame:
    """Return both rows and the ``action`` for each key that differs between source and store."""
    compared = compare_rows(
        deduplicate_requests(full_source), requests, KEY, STORE_COLUMNS, is_whole=True
    )
    return compared.filter(F.col("action") != UNCHANGED)


def build_next_fetch_filter(requests: DataFrame, run_date: date) -> FetchFilter:
    """Build a filter for changes since the high-water marks, or the trailing window if unset."""
    return changed_since(read_high_water_marks(requests)) or bootstrap_window(run_date)


def refresh(store: Store, source: Source, run_date: date) -> Store:
    """Run an initial load if the store is empty, otherwise an incremental load."""
    return load_range(store, source, build_next_fetch_filter(store.requests, run_date))


def load_range(store: Store, source: Source, fetch_filter: FetchFilter) -> Store:
    """Fetch the rows matching ``fetch_filter``, upsert them and publish."""
    logger.info("Fetching rows with %s", fetch_filter)
    fetched = source(fetch_filter)
    load = store.start_load()
    staged = load.write_staging(fetched, deduplicate_requests(fetched))
    load.merge(staged, get_latest_agency_names(staged))
    return load.publish()


def refresh_with_overlap(
    store: Store,
    source: Source,
    run_date: date,
    overlap: timedelta = timedelta(days=30),
) -> Store:
    """Refresh with a lookback for late-arriving rows, recording each row's ``action`` in staging.

    The fetch starts ``overlap`` before the high-water marks. Dates after the run date are excluded
    from the marks, because a future date would mask all updates until that day. Refetched rows
    that are unchanged are not rewritten.
    """
    high_water_marks = read_high_water_marks(
        store.requests, not_after=end_of_day(run_date)
    )
    window_start, _ = trailing_bounds(run_date)
    fetched = source(
        changed_since(high_water_marks, overlap) or created_between(window_start, None)
    )
    load = store.start_load()
    staged = load.write_staging(fetched, classify_fetched_rows(fetched, store.requests))
    load.merge(
        staged.filter(F.col("action") != UNCHANGED), get_latest_agency_names(staged)
    )
    return load.publish()


def backfill(store: Store, source: Source, cutoff: datetime) -> Store:
    """Insert missing requests created before ``cutoff``, leaving existing requests unchanged.

    Existing agency names are also preserved. Each staged row has an ``already_stored`` flag.
    """
    fetched = source(created_before(cutoff))
    stored_keys = store.requests.select(KEY, F.lit(True).alias("already_stored"))
    joined = deduplicate_requests(fetched).join(stored_keys, KEY, "left")
    load = store.start_load()
    staged = load.write_staging(fetched, joined.fillna(False, ["already_stored"]))
    inserts = staged.filter(~F.col("already_stored"))
    new_agencies = get_latest_agency_names(inserts).join(
        store.agencies, "agency", "left_anti"
    )
    load.merge(inserts, new_agencies)
    return load.publish()


def resync(store: Store, full_source: DataFrame, insert_from: datetime) -> Store:
    """Synchronize the store with a full extract of the source.

    Requests deleted from the source move to the ``deleted_requests`` table. Missing requests are
    inserted only if they were created at or after ``insert_from``. Both tables are shuffled once,
    and only the rows that differ are staged, each with its ``action``.
    """
    diff = materialize(diff_source_and_store(full_source, store.requests))
    action = F.col("action")
    is_recent = created_between(insert_from, None).condition().eqNullSafe(True)
    is_too_old = (action == INSERTED) & ~is_recent

    load = store.start_load()
    upserts = diff.filter((action != DELETED) & ~is_too_old).drop("stored")
    staged = load.write_staging(full_source, upserts)
    version = F.lit(load.draft.version).alias("store_version")
    rows_to_delete = diff.filter(action == DELETED).select(version, "stored.*")
    deleted = load.draft.append(DELETED_REQUESTS, rows_to_delete)
    retained = deduplicate_requests(full_source).join(
        diff.filter(is_too_old), KEY, "left_anti"
    )
    load.merge(staged, get_latest_agency_names(retained), deleted=deleted)
    return load.publish()
