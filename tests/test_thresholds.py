"""Boundary tests for exact threshold values, which randomly generated data rarely covers."""

from datetime import datetime, timedelta

from civicdesk.plans.loads.jobs import incremental_load_with_overlap
from civicdesk.plans.places.problems import compute_recurrence
from civicdesk.plans.volumes.changes import detect_spikes
from tests.support import assert_same_rows, make_dataframe, write_tables


def test_z_score_of_exactly_three_is_not_a_spike(spark):
    # These 28 days have mean 1 and standard deviation 2/3, so the threshold is exactly 3 requests.
    baseline = [2] * 6 + [0] * 6 + [1] * 16
    days = [datetime(2025, 1, 1) + timedelta(n) for n in range(29)]
    rows = [
        {"complaint_type": complaint_type, "created_date": day.isoformat()}
        for complaint_type, last_day_count in {"on": 3, "above": 4}.items()
        for day, count in zip(days, [*baseline, last_day_count], strict=True)
        for _ in range(count)
    ]
    spikes_df = detect_spikes(make_dataframe(spark, "stored_requests", rows)).filter(
        "day = DATE '2025-01-29'"
    )
    assert_same_rows(spikes_df.select("complaint_type", "z_score"), [("above", 4.5)])


def test_recurrence_window_excludes_close_time_and_includes_thirty_day_bound(spark):
    closed_at = "2025-01-01T00:00:00"
    refiled_dates = {
        "at once": closed_at,
        "last moment": "2025-01-31T00:00:00",
        "too late": "2025-01-31T00:00:00.000001",
    }
    closed_request = {
        "status": "Closed",
        "created_date": "2024-12-01T00:00:00",
        "closed_date": closed_at,
    }
    rows = [
        {"bbl": "1", "complaint_type": complaint_type} | request
        for complaint_type, refiled_at in refiled_dates.items()
        for request in (closed_request, {"created_date": refiled_at})
    ]
    recurrence_df = compute_recurrence(make_dataframe(spark, "stored_requests", rows))
    expected = [("at once", None), ("last moment", 30.0), ("too late", None)]
    assert_same_rows(recurrence_df.select("complaint_type", "avg_gap_days"), expected)


def test_lookback_starts_exactly_thirty_days_before_latest_non_future_date(
    spark, tmp_path
):
    def make_resolved_row(key: str, resolved_at: str) -> dict[str, str]:
        return {"unique_key": key, "resolution_action_updated_date": resolved_at}

    stored_rows = [
        make_resolved_row("past", "2025-10-01T23:59:59"),
        make_resolved_row("future", "2025-10-02T00:00:00"),
    ]
    source_rows = [
        make_resolved_row("caught", "2025-09-01T23:59:59") | {"seq": 1},
        make_resolved_row("missed", "2025-09-01T23:59:58.999999") | {"seq": 2},
    ]
    data_dir = write_tables(
        tmp_path, stored_requests=stored_rows, source_requests=source_rows
    )
    changes_df = incremental_load_with_overlap(spark, data_dir)
    assert_same_rows(changes_df, [("caught", 1, None, "inserted")])
