import random
import shutil
from datetime import date, datetime

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F

from civicdesk.functions.dates import wall_clock
from civicdesk.plans.loads import jobs, landed
from civicdesk.plans.loads.refresh import (
    DELETED_REQUESTS,
    backfill,
    refresh,
    remote_source,
    resync,
    table_source,
)
from civicdesk.plans.reports.jobs import open_backlog
from civicdesk.schema import SOURCE_COLUMNS, STORE_COLUMNS
from civicdesk.sources.remote import PagedSource, PageFetchError
from civicdesk.sources.tables import open_store, read_table
from civicdesk.storage.store import (
    KEYLESS,
    RECENT_CHANGES,
    STAGING,
    Load,
    Store,
    agency_totals,
)
from tests import plain_pages
from tests.odd_tables import render_csv_page
from tests.support import (
    assert_matches_definition,
    assert_same_rows,
    configured,
    make_dataframe,
    get_physical_plan,
    table_rows,
)

RUN_DATE = date(2025, 10, 1)


def make_request(key, created, resolved=None, agency="A", name="Alpha", status="Open"):
    return {
        "unique_key": key,
        "created_date": f"{created}T00:00:00",
        "resolution_action_updated_date": resolved and f"{resolved}T00:00:00",
        "agency": agency,
        "agency_name": name,
        "status": status,
    }


def served(spark, *rows):
    return make_dataframe(
        spark, "source_requests", [row | {"seq": seq} for seq, row in enumerate(rows)]
    )


@pytest.fixture
def store(spark, tmp_path) -> Store:
    """Return a store after its initial load, with both watermarks at 2025-09-10."""
    source = served(
        spark,
        make_request("too old", "2024-09-05"),
        make_request("1", "2024-09-06"),
        make_request("2", "2025-01-15", "2025-09-10"),
        make_request("2", "2025-01-15", status="a later copy"),
        make_request("3", "2025-09-10", agency="B", name="Beta"),
        make_request(None, "2025-09-20"),
    )
    return refresh(Store.open(spark, str(tmp_path)), table_source(source), RUN_DATE)


def stop(*_):
    raise OSError("stopped")


def reopen_store(store: Store) -> Store:
    return Store.open(store.snapshot.spark, store.snapshot.root)


def test_initial_and_incremental_loads(spark, store):
    assert store.snapshot.notes["last_load"] == {"fetched": 5, "keyless": 1}
    assert store.snapshot.read(KEYLESS).count() == 1
    assert set(SOURCE_COLUMNS) < set(store.snapshot.read(STAGING).columns)
    assert_same_rows(store.agency_totals, [("A", "Alpha", 2.0), ("B", "Beta", 1.0)])

    source = served(
        spark,
        make_request("1", "2024-09-06", status="edited below both marks"),
        make_request("2", "2025-09-10", status=None, name="Renamed"),
        make_request("too old", "2024-09-05", "2025-09-10", name="Renamed"),
    )
    refreshed = refresh(reopen_store(store), table_source(source), RUN_DATE)
    assert_same_rows(
        reopen_store(refreshed).requests.select(
            "unique_key", "status", "resolution_action_updated_date"
        ),
        [
            ("1", "Open", None),
            ("2", None, None),
            ("3", "Open", None),
            ("too old", "Open", "2025-09-10T00:00:00"),
        ],
    )
    assert_same_rows(
        refreshed.snapshot.read(STAGING).select("unique_key"), [("2",), ("too old",)]
    )
    assert_same_rows(
        refreshed.agency_totals, [("A", "Renamed", 3.0), ("B", "Beta", 1.0)]
    )

    def get_rewritten_months(updated: Store) -> list[str]:
        dropped = set(store.snapshot.parts("requests")) - set(
            updated.snapshot.parts("requests")
        )
        return [part.label for part in dropped]

    compacted = refreshed.compacted()
    assert (get_rewritten_months(refreshed), get_rewritten_months(compacted)) == (
        [],
        ["2025-01"],
    )
    assert RECENT_CHANGES not in reopen_store(compacted).snapshot.tables
    assert_same_rows(compacted.requests, refreshed.requests)


def test_small_loads_are_compacted_periodically(spark, tmp_path):
    rng, store, expected, was_compacted = (
        random.Random(5),
        Store.open(spark, str(tmp_path)),
        {},
        [],
    )
    for run, size in enumerate([40, 6, 6, 6, 6, 6]):
        deleted_key, *keys = map(str, rng.sample(range(45 if run == 0 else 12), size))
        rows = [
            make_request(key, f"2025-0{rng.randint(1, 4)}-01", status=str(run))
            for key in keys
        ]
        load = store.start_load()
        load.merge(
            served(spark, *rows),
            store.agencies,
            served(spark, {"unique_key": deleted_key}),
        )
        store = load.publish()

        expected |= {
            row["unique_key"]: (row["created_date"], row["status"]) for row in rows
        }
        expected.pop(deleted_key, None)
        stored = store.requests.select("unique_key", "created_date", "status")
        assert_same_rows(stored, [(key, *state) for key, state in expected.items()])
        assert_same_rows(store.agency_totals, [("A", None, float(len(expected)))])
        was_compacted.append(RECENT_CHANGES not in store.snapshot.tables)
    assert was_compacted == [True, False, False, False, True, False]


def test_failed_run_publishes_nothing_and_can_be_retried(spark, store, monkeypatch):
    unavailable = PagedSource(
        lambda *_: "<html>Busy</html>", pause_seconds=0, attempts=1
    )
    with pytest.raises(PageFetchError):
        refresh(store, remote_source(spark, unavailable), RUN_DATE)

    source = table_source(
        served(spark, make_request("4", "2025-09-11", name="Renamed"))
    )
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Load, "publish", stop)
        refresh(store, source, RUN_DATE)
    assert reopen_store(store).snapshot == store.snapshot
    assert reopen_store(store).requests.count() == 3
    assert refresh(reopen_store(store), source, RUN_DATE).requests.count() == 4


def test_full_reload_discards_existing_requests_and_agencies(spark, store):
    source = table_source(
        served(spark, make_request("9", "2025-02-01", agency="C", name="Gamma"))
    )
    assert_same_rows(
        refresh(store.emptied(), source, RUN_DATE).agencies, [("C", "Gamma")]
    )
    assert_same_rows(reopen_store(store).requests.select("unique_key"), [("9",)])


def test_initial_load_raises_if_store_exists(spark, store, odd):
    with pytest.raises(FileExistsError):
        jobs.initial_load(spark, odd, store=store.snapshot.root)


def test_store_can_be_copied_to_another_path(spark, store, tmp_path_factory):
    copy_path = shutil.copytree(
        store.snapshot.root, tmp_path_factory.mktemp("copy") / "store"
    )
    requests = Store.open(spark, str(copy_path)).requests
    assert_same_rows(requests, store.requests)
    assert all(str(copy_path) in path for path in requests.inputFiles())


def test_missing_store_is_empty_and_corrupt_store_raises(spark, tmp_path):
    assert open_store(spark, str(tmp_path), None).requests.collect() == []

    # Both files are deliberately corrupted for the test.
    (tmp_path / "stored_requests.parquet").write_text("not Parquet")
    with pytest.raises(Py4JJavaError, match="FAILED_READ_FILE"):
        refresh(
            open_store(spark, str(tmp_path), None),
            table_source(served(spark)),
            RUN_DATE,
        )

    (tmp_path / "_versions").mkdir()
    (tmp_path / "_versions" / "0000000001.json").write_text("{")
    with pytest.raises(ValueError):
        Store.open(spark, str(tmp_path))


def test_backfill_is_insert_only_and_idempotent(spark, store):
    source = served(
        spark,
        make_request("2", "2022-01-01", agency="D"),
        make_request("old", "2022-01-01", name="Former Name"),
        make_request("older", "2021-01-01", agency="C", name="Gamma"),
    )
    once = backfill(store, table_source(source), datetime(2024, 9, 6))
    twice = backfill(once, table_source(source), datetime(2024, 9, 6))
    assert set(store.snapshot.parts("requests")) < set(twice.snapshot.parts("requests"))
    totals = [("A", "Alpha", 3.0), ("B", "Beta", 1.0), ("C", "Gamma", 1.0)]
    assert_same_rows(twice.agency_totals, totals)


def test_resync_archives_deleted_requests(spark, store):
    source_rows = make_request("1", "2020-01-01", name="Renamed"), make_request(
        "0", "2020-01-01"
    )
    resynced = resync(store, served(spark, *source_rows), datetime(2024, 9, 6))
    assert_same_rows(resynced.agency_totals, [("A", "Renamed", 1.0)])
    deleted = resynced.snapshot.read(DELETED_REQUESTS).select(*STORE_COLUMNS)
    assert_same_rows(deleted, store.requests.filter("unique_key <> '1'"))


def apply_runs(data_dir, batches):
    """Upsert batches sequentially in plain Python and return the expected requests and agencies."""
    requests = {
        row["unique_key"]: row for row in table_rows(data_dir, "stored_requests")
    }
    names = {
        row["agency"]: row["agency_name"]
        for row in table_rows(data_dir, "stored_agencies")
    }
    for batch in batches:
        staged = {}
        for row in batch:
            staged.setdefault(row["unique_key"], row)
        staged.pop(None, None)
        requests |= staged
        names |= list(
            dict.fromkeys(
                (row["agency"], row["agency_name"]) for row in staged.values()
            )
        )
    names.pop(None, None)
    return [
        [row[name] for name in STORE_COLUMNS] for row in requests.values()
    ], names.items()


def test_load_csv_pages_matches_sequential_upserts(spark, data_dir, tmp_path):
    downloads = plain_pages.downloads(table_rows(data_dir, "csv_pages"))
    batches = [d.records for d in downloads.values() if d.outcome == "complete"]
    requests, agencies = apply_runs(data_dir, batches)
    for _ in range(2):
        assert_same_rows(
            jobs.load_csv_pages(spark, data_dir, store=str(tmp_path)), requests
        )

    store = Store.open(spark, str(tmp_path))
    assert store.snapshot.version == 1
    assert_same_rows(store.agencies, agencies)
    recorded = store.snapshot.read(landed.DOWNLOADS).select("fetch_id", "outcome")
    assert_same_rows(
        recorded, [(fetch_id, d.outcome) for fetch_id, d in downloads.items()]
    )
    null_key_count = sum(
        row["unique_key"] is None for batch in batches for row in batch
    )
    assert store.snapshot.read(KEYLESS).count() == null_key_count


def test_catch_up_resumes_after_failure_without_reprocessing(
    spark, odd, tmp_path, monkeypatch
):
    pulls = read_table(spark, odd, "pulled_requests")
    early_pulls = pulls.filter(F.col("pulled_at") < wall_clock(datetime(2025, 11, 1)))
    partial_store = landed.catch_up(open_store(spark, odd, str(tmp_path)), early_pulls)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Load, "publish", stop)
        landed.catch_up(partial_store, pulls)
    assert reopen_store(partial_store).snapshot == partial_store.snapshot

    final_store = landed.catch_up(reopen_store(partial_store), pulls)
    assert (
        final_store.snapshot.notes["last_load"]["fetched"]
        == pulls.count() - early_pulls.count()
    )
    assert (
        landed.catch_up(reopen_store(final_store), pulls).snapshot
        == final_store.snapshot
    )

    rows = sorted(table_rows(odd, "pulled_requests"), key=lambda row: row["seq"])
    times = sorted({row["pulled_at"] for row in rows})
    requests, agencies = apply_runs(
        odd, [[r for r in rows if r["pulled_at"] == t] for t in times]
    )
    assert_same_rows(final_store.requests, requests)
    assert_same_rows(final_store.agencies, agencies)


def test_late_arriving_rows_are_merged_without_overwriting_newer_rows(
    spark, odd, tmp_path
):
    is_late = (F.col("seq") % 3 == 0) & (
        F.col("pulled_at") < wall_clock(datetime(2025, 11, 15))
    )
    on_time_rows = read_table(spark, odd, "pulled_requests").filter(~is_late)
    landed.catch_up(open_store(spark, odd, str(tmp_path)), on_time_rows)
    result = jobs.load_daily_pulls(spark, odd, store=str(tmp_path))
    assert_matches_definition(result, "resume_daily_loads", odd)

    store = Store.open(spark, str(tmp_path))
    assert_same_rows(store.agency_totals, agency_totals(store.requests, store.agencies))
    null_key_seqs = {
        (r["seq"],)
        for r in table_rows(odd, "pulled_requests")
        if r["unique_key"] is None
    }
    assert_same_rows(store.snapshot.read(KEYLESS).select("seq"), null_key_seqs)


def test_late_completed_download_does_not_overwrite_newer_downloads(spark, tmp_path):
    def make_page(response_id: int, fetch_id: int, page_no: int, *rows: dict) -> dict:
        ids = {"response_id": response_id, "fetch_id": fetch_id, "page_no": page_no}
        return ids | {"http_status": 200, "body": render_csv_page(list(rows))}

    def load_pages(root: str, pages: list[dict]) -> Store:
        store = Store.open(spark, str(tmp_path / root))
        return landed.load_downloads(store, make_dataframe(spark, "csv_pages", pages))

    old = make_request("k", "2025-01-01", name="Old"), make_request(
        "only old", "2025-01-01", agency="B"
    )
    new = make_request("k", "2025-01-01", name="New", status="Closed")
    pages = [
        make_page(1, 1, 0, *old),
        make_page(2, 2, 0, new),
        make_page(3, 2, 1),
        make_page(4, 1, 1),
    ]
    load_pages("in two runs", pages[:-1])
    for store in (load_pages("in two runs", pages), load_pages("at once", pages)):
        statuses = store.requests.select("unique_key", "status")
        assert_same_rows(statuses, [("k", "Closed"), ("only old", "Open")])
        assert_same_rows(store.agency_totals, [("A", "New", 1.0), ("B", "Alpha", 1.0)])


@pytest.mark.parametrize(
    "fits", [True, False], ids=["small load", "beyond a broadcast"]
)
def test_reading_refreshed_store_does_not_shuffle_by_key(
    spark, sample, tmp_path, monkeypatch, fits
):
    monkeypatch.setattr(
        "civicdesk.storage.store.MAX_RECENT_KEY_BYTES", 2**20 if fits else 100
    )
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        requests = jobs.incremental_load(spark, sample, store=str(tmp_path))
        plan = get_physical_plan(open_backlog(spark, str(tmp_path)))
    assert "hashpartitioning(unique_key" not in plan and ("LeftAnti" in plan) == fits
    assert_matches_definition(requests, "incremental_load", sample)
