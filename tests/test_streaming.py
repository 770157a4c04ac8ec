"""Tests that streaming results are independent of row arrival order and restarts."""

import random
from collections import Counter
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from civicdesk.schema import SOURCE_COLUMNS
from civicdesk.sources.tables import stream_table
from civicdesk.storage.versions import Draft, Snapshot
from civicdesk.streaming import alerts, ingest, jobs
from tests import plain_pages
from tests.support import (
    make_arrow_table,
    assert_matches_definition,
    assert_same_rows,
    table_rows,
)


def run_with_restarts(
    spark, job, table: str, data_dir: str, work_dir: Path, monkeypatch
):
    """Stream a table in three shuffled batches, failing once before a publish and once after."""
    rows = table_rows(data_dir, table)
    random.Random(4).shuffle(rows)
    landing_dir = work_dir / "data" / f"{table}.parquet"
    landing_dir.mkdir(parents=True)
    for name in ("stored_requests.parquet", "stored_agencies.parquet"):
        (landing_dir.parent / name).symlink_to(f"{data_dir}/{name}")

    def write_batch(index: int) -> None:
        pq.write_table(
            make_arrow_table(table, rows[index::3]), landing_dir / f"{index}.parquet"
        )

    def run_job():
        output_param = "store" if job is jobs.stream_upsert_requests else "output"
        return job(
            spark, str(landing_dir.parent), **{output_param: str(work_dir / "output")}
        )

    original_publish = Draft.publish

    def fail_before_publish(draft):
        raise OSError("stopped")

    def fail_after_publish(draft):
        fail_before_publish(original_publish(draft))

    write_batch(0)
    run_job()
    write_batch(1)
    for failing_publish in (fail_before_publish, fail_after_publish):
        monkeypatch.setattr(Draft, "publish", failing_publish)
        with pytest.raises(StreamingQueryException, match="stopped"):
            run_job()
    monkeypatch.setattr(Draft, "publish", original_publish)
    write_batch(2)
    result = run_job()
    assert Snapshot.latest(spark, str(work_dir / "output")).version == 3
    return result


def test_active_alerts_equal_raised_minus_withdrawn(spark, odd, tmp_path, monkeypatch):
    job = jobs.stream_overdue_alerts
    result = run_with_restarts(
        spark, job, "pulled_requests", odd, tmp_path, monkeypatch
    )
    assert_matches_definition(result, job.__name__, odd)

    net_counts = Counter()
    for row in (
        Snapshot.latest(spark, str(tmp_path / "output"))
        .read(alerts.ALERT_EVENTS)
        .collect()
    ):
        net_counts[row.unique_key] += 1 if row.event == "raised" else -1
    assert 0 in net_counts.values() and net_counts == Counter(
        r.unique_key for r in result.collect()
    )


def expected_ingest(data_dir: str) -> tuple[list[tuple], list[tuple]]:
    """Compute the expected ingest report rows and raw table rows in plain Python."""
    report, raw = [], []
    for response in table_rows(data_dir, "csv_pages"):
        succeeded = response["http_status"] == 200
        records = plain_pages.decode(response["body"]) if succeeded else None
        outcome = "unreadable" if records is None else "loaded" if records else "empty"
        keys = [record["unique_key"] for record in records or []]
        ids = response["response_id"], response["fetch_id"]
        counts = len(keys), keys.count(None), len(set(keys) - {None})
        report.append((*ids, outcome if succeeded else "failed", *counts))
        raw += [(ids[0], *record.values()) for record in records or []]
    return report, raw


def test_ingest_report_matches_reference_implementation(spark, sample):
    assert_same_rows(
        jobs.stream_ingest_csv_pages(spark, sample), expected_ingest(sample)[0]
    )


def test_pages_are_ingested_exactly_once(spark, odd, tmp_path, monkeypatch):
    job = jobs.stream_ingest_csv_pages
    report, raw = expected_ingest(odd)
    assert_same_rows(
        run_with_restarts(spark, job, "csv_pages", odd, tmp_path, monkeypatch), report
    )

    snapshot = Snapshot.latest(spark, str(tmp_path / "output"))
    assert_same_rows(
        snapshot.read(ingest.RAW_RECORDS).select("response_id", *SOURCE_COLUMNS), raw
    )
    quarantined_ids = [row[:1] for row in report if row[2] in ("failed", "unreadable")]
    assert_same_rows(
        snapshot.read(ingest.QUARANTINE).select("response_id"), quarantined_ids
    )


def test_running_stream_flags_overdue_request_without_new_updates(spark, tmp_path):
    landing_dir = tmp_path / "pulled_requests.parquet"
    root = str(tmp_path / "output")
    landing_dir.mkdir()
    open_request = {
        "unique_key": "1",
        "status": "Open",
        "due_date": "2025-09-03T00:00:00",
    }
    pulls = {
        2: open_request,
        3: {},
        5: {},
        6: open_request,
        7: open_request | {"status": "Closed"},
    }
    overdue_by_day = {}
    stream = alerts.overdue_stream(
        stream_table(spark, str(tmp_path), "pulled_requests"), root
    )
    query = stream.start(every="100 milliseconds")
    try:
        for day, row in pulls.items():
            batch = [row | {"seq": day, "pulled_at": datetime(2025, 9, day)}]
            pq.write_table(
                make_arrow_table("pulled_requests", batch), tmp_path / "next"
            )
            (tmp_path / "next").rename(landing_dir / f"{day}.parquet")
            # The first call may return on a directory listing that began before the file arrived.
            query.processAllAvailable()
            query.processAllAvailable()
            active_alerts = alerts.overdue_alerts(
                Snapshot.latest(spark, root)
            ).collect()
            overdue_by_day[day] = [alert.days_overdue for alert in active_alerts]
    finally:
        query.stop()
    assert overdue_by_day == {2: [], 3: [], 5: [2.0], 6: [3.0], 7: []}
    events = (
        Snapshot.latest(spark, root).read(alerts.ALERT_EVENTS).select("event", "clock")
    )
    assert {event_time.day: event for event, event_time in events.collect()} == {
        5: "raised",
        7: "withdrawn",
    }


def test_stream_without_input_files_returns_empty_result(spark, tmp_path):
    (tmp_path / "pulled_requests.parquet").mkdir()
    assert jobs.stream_overdue_alerts(spark, str(tmp_path)).collect() == []
