"""Tests for query plan properties that determine whether a job scales to large tables."""

import re
from unittest.mock import Mock

import pytest

from civicdesk.catalog import all_jobs
from civicdesk.plans.durations import outliers
from civicdesk.plans.exports.pages import iter_page_ranges
from civicdesk.sources.tables import read_store
from tests.support import (
    assert_matches_definition,
    configured,
    make_dataframe,
    get_physical_plan,
    write_tables,
)
from tests.worked_cases import make_row_with_duration

JOBS = all_jobs()

SINGLE_SCAN_JOBS = [
    "status_resolution_audit",
    "status_closed_date_audit",
    "open_backlog",
    "mismatch_concentration",
    "backlog_aging",
    "daily_backlog",
    "closure_survival",
    "borough_chi_square",
    "daily_volume_spikes",
    "hour_of_week_profile",
    "repeat_complaint_episodes",
    "month_end_snapshots",
]


@pytest.fixture
def plan(spark, sample, capsys):
    def explain(job: str) -> str:
        JOBS[job](spark, sample).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("job", SINGLE_SCAN_JOBS)
def test_reports_use_single_pruned_scan_and_no_python_udfs(plan, job):
    plan_text = plan(job)
    (columns,) = re.findall(
        r"stored_requests.parquet\]\n(?:.+\n)*?ReadSchema: struct<(.*)>", plan_text
    )
    assert len(columns.split(",")) <= 4
    assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", plan_text)


@pytest.mark.parametrize(
    "job", ["dedup_first", "oldest_open_requests", "audit_review_sample"]
)
def test_window_group_limit_is_applied_before_shuffle(plan, job):
    assert re.search(r"row_number\(\), \d+, Partial", plan(job))


@pytest.mark.parametrize("job", ["bootstrap_window", "changed_since"])
def test_date_filters_are_pushed_down(plan, job):
    assert re.search(r"PushedFilters:.*GreaterThanOrEqual\(created_date,20", plan(job))


def test_duration_parses_each_date_once(plan):
    assert plan("group_stats").count("RLIKE") == 2


@pytest.mark.parametrize(
    "job",
    [
        "incremental_load",
        "validate_source_rows",
        "duplicate_open_requests",
        "fill_unspecified_borough",
        "time_to_close_bounds",
        "hotspot_regions",
    ],
)
def test_jobs_work_with_auto_broadcast_aqe_and_ansi_disabled(spark, odd, job):
    spark_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.ansi.enabled": "false",
        "spark.sql.shuffle.partitions": "3",
    }
    with configured(spark, spark_conf):
        assert_matches_definition(JOBS[job](spark, odd), job, odd)


def test_complaint_pairs_counts_large_baskets_across_chunks(spark, tmp_path):
    rows = [
        {
            "bbl": bbl,
            "complaint_type": f"type {n}",
            "created_date": "2025-01-01T00:00:00",
        }
        for bbl, type_count in {"a": 100, "b": 97, "c": 33, "d": 1}.items()
        for n in range(type_count)
    ]
    data_dir = write_tables(tmp_path, stored_requests=rows)
    assert_matches_definition(
        JOBS["complaint_pairs"](spark, data_dir), "complaint_pairs", data_dir
    )


@pytest.mark.parametrize(
    ("durations", "passes"), [([1, 2, 3], 0), ([1] * 11 + [13], 1)]
)
def test_sigma_clipping_rescans_only_when_outliers_remain(
    spark, monkeypatch, durations, passes
):
    monkeypatch.setattr(
        outliers, "join_lookup", join_spy := Mock(wraps=outliers.join_lookup)
    )
    requests = make_dataframe(
        spark,
        "stored_requests",
        [make_row_with_duration(days, agency="A") for days in durations],
    )
    assert (
        outliers.sigma_clip_durations(requests).first().rounds
        == join_spy.call_count
        == passes
    )


@pytest.mark.parametrize("job", ["clipped_time_to_close", "export_csv_pages"])
def test_lookups_too_large_to_broadcast_give_the_same_result(
    spark, odd, monkeypatch, job
):
    monkeypatch.setattr("civicdesk.operators.joins.MAX_LOOKUP_BYTES", 0)
    assert_matches_definition(JOBS[job](spark, odd), job, odd)


def test_export_shuffles_full_rows_once(spark, sample):
    store = read_store(spark, sample)
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        (export_df,) = iter_page_ranges(store.requests, store.agencies, 1000)
        assert re.findall(
            r"Exchange \w+partitioning\(([a-z_]+)", get_physical_plan(export_df)
        ) == ["page_offset"]
