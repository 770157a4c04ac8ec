"""Incremental loads of landed data, either raw downloads or daily pulls.

Many runs may be pending. Applying them sequentially would scan the store once per run, so they are
batched into one equivalent merge that keeps the first row of the latest run for each key.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicdesk.functions.dates import wall_clock
from civicdesk.functions.requests import recency
from civicdesk.operators.dedup import dedup_first, distinct_rows
from civicdesk.operators.filters import filter_not_null
from civicdesk.operators.merge import get_latest_attributes, upsert
from civicdesk.schema import KEY
from civicdesk.sources.downloads import (
    COMPLETE,
    Downloads,
    parse_responses,
    get_response_summaries,
)
from civicdesk.sources.pulls import get_latest_pulled_rows, find_unprocessed_pulls
from civicdesk.storage.scratch import materialize, materialized
from civicdesk.storage.store import AGENCIES, Load, Store, read_tracked_requests

DOWNLOADS = "downloads"
PULLS = "pulls"

# Maps pull columns to the tracking columns that identify a stored request's source row.
_TRACKING_COLUMN_MAP = {"pulled_at": "last_pulled_at", "seq": "last_seq"}


def load_downloads(store: Store, responses: DataFrame) -> Store:
    """Merge the complete downloads in ``responses`` in ``fetch_id`` order and publish the result.

    The ``downloads`` table records each download's outcome and any rejection reason. Previously
    loaded downloads are skipped. Rejected downloads are re-evaluated and, once complete, never
    overwrite rows or agency names written by a later download. Nothing is published if there are
    no new or changed download outcomes.
    """
    download_log = store.snapshot.find(DOWNLOADS)
    if download_log is not None:
        loaded_downloads = download_log.filter(F.col("outcome") == COMPLETE)
        responses = responses.join(loaded_downloads, "fetch_id", "left_anti")
    with materialized(parse_responses(responses), responses.sparkSession) as parsed:
        downloads = Downloads(get_response_summaries(parsed))
        if (
            download_log is not None
            and downloads.stops.subtract(download_log).isEmpty()
        ):
            return store
        load = store.start_load()
        _merge_downloads(load, downloads.complete_records(parsed))
    load.draft.replace(DOWNLOADS, upsert(download_log, downloads.stops, ["fetch_id"]))
    return load.publish()


def catch_up(store: Store, pulls: DataFrame) -> Store:
    """Merge unprocessed ``pulls`` into the store. Nothing is published if there are none.

    The ``pulls`` table records the extent of each processed pull. A pull that has since received
    late-arriving rows no longer matches its entry and is reprocessed.
    """
    pull_log = store.snapshot.find(PULLS)
    pending_pulls = materialize(find_unprocessed_pulls(pulls, pull_log))
    min_pulled_at = pending_pulls.agg(F.min("pulled_at")).first()[0]
    if min_pulled_at is None:
        return store

    load = store.start_load()
    recent_pulls = pulls.filter(F.col("pulled_at") >= wall_clock(min_pulled_at))
    merge_pulls(load, recent_pulls.join(pending_pulls, "pulled_at", "left_semi"))
    load.draft.replace(PULLS, upsert(pull_log, pending_pulls, ["pulled_at"]))
    return load.publish()


def merge_pulls(load: Load, pulls: DataFrame) -> None:
    """Stage and merge pulled rows without overwriting newer stored rows or agency names.

    This makes the merge safe for late-arriving, duplicate and out-of-order rows.
    """
    agency_names = (
        _get_latest_agency_names(pulls, "pulled_at", ["seq"])
        .join(load.draft.read(AGENCIES).select("agency", "named_at"), "agency", "left")
        .filter(F.col("named_at").isNull() | (F.col("pulled_at") >= F.col("named_at")))
        .withColumn("named_at", F.col("pulled_at"))
    )
    staged = stage_pulls(load, pulls)
    previous_agencies = filter_not_null(staged, ["stored"]).select("stored.agency")
    load.merge(
        staged.withColumnsRenamed(_TRACKING_COLUMN_MAP),
        agency_names,
        replaced=previous_agencies,
    )


def stage_pulls(load: Load, pulls: DataFrame) -> DataFrame:
    """Stage each request's latest pulled row, unless the same or a newer row is already stored.

    This is the run's only lookup of stored requests, so it also captures each key's current state
    in the ``stored`` column. As long as the pulled keys are small enough to broadcast, only the
    matching rows are shuffled.
    """
    pulled_keys = materialize(distinct_rows(pulls, [KEY]))
    stored_state = F.struct(
        "agency", recency(*_TRACKING_COLUMN_MAP.values()).alias("recency")
    ).alias("stored")
    stored_rows = (
        read_tracked_requests(load.draft)
        .join(pulled_keys, KEY, "left_semi")
        .select(KEY, stored_state)
    )
    is_newer = F.col("stored.recency.pull").isNull() | (
        recency() > F.col("stored.recency")
    )
    joined = get_latest_pulled_rows(pulls).join(stored_rows, KEY, "left")
    return load.write_staging(pulls, joined.filter(is_newer))


def _merge_downloads(load: Load, records: DataFrame) -> None:
    order = ["page_no", "record_no"]
    column_map = {"fetch_id": "last_fetch_id"}
    latest_records = dedup_first(
        filter_not_null(records, [KEY]), [KEY], [F.desc("fetch_id"), *order]
    )
    agency_names = _get_latest_agency_names(records, "fetch_id", order)
    if DOWNLOADS in load.draft.tables:
        # Downloads usually arrive in order, in which case this filter leaves no stored rows to compare.
        may_be_newer = F.col("last_fetch_id") > F.lit(
            records.agg(F.min("fetch_id")).first()[0]
        )
        latest_records = _filter_superseded_rows(
            latest_records, read_tracked_requests(load.draft).filter(may_be_newer), KEY
        )
        agency_names = _filter_superseded_rows(
            agency_names, load.draft.read(AGENCIES), "agency"
        )
    staged = load.write_staging(records, latest_records)
    load.merge(
        staged.withColumnsRenamed(column_map),
        agency_names.withColumnsRenamed(column_map),
    )


def _filter_superseded_rows(
    rows: DataFrame, stored_rows: DataFrame, join_key: str
) -> DataFrame:
    """Drop ``rows`` whose key was written to ``stored_rows`` by a later download."""
    stored_fetch_ids = stored_rows.select(
        F.col(join_key).alias("_key"), "last_fetch_id"
    )
    is_superseded = (F.col(join_key) == F.col("_key")) & (
        F.col("last_fetch_id") > F.col("fetch_id")
    )
    return rows.join(stored_fetch_ids, is_superseded, "left_anti")


def _get_latest_agency_names(
    rows: DataFrame, run_column: str, order: list[str]
) -> DataFrame:
    """Return each agency's name from the latest run that staged it, even if that row was superseded."""
    deduped_per_run = dedup_first(
        filter_not_null(rows, [KEY]), [run_column, KEY], order
    )
    agency_names = get_latest_attributes(
        deduped_per_run, ["agency", run_column], ["agency_name"], order
    )
    return dedup_first(agency_names, ["agency"], [F.desc(run_column)])
