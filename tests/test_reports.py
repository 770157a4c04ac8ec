import csv
from pathlib import Path

import pytest

from civicdesk.cli import main
from civicdesk.plans.reports import jobs
from civicdesk.plans.reports.monthly import unpivot_rates
from civicdesk.plans.reports.suite import MATRIX_TABLE, REPORTS
from civicdesk.storage.store import Store
from civicdesk.storage.versions import Snapshot
from tests.odd_tables import render_csv_page
from tests.support import (
    SQL_DEFINITIONS,
    assert_matches_definition,
    assert_same_rows,
    run_sql,
    to_tuples,
    write_tables,
)

# Synthetic requests. Each later row has one data quality issue; the last duplicates the first key.
WORKED_EXAMPLE = """\
unique_key,agency,agency_name,status,created_date,closed_date,resolution_action_updated_date,borough
1,BLD,Buildings,Closed,2025-01-01T00:00:00,2025-01-02T00:00:00,2025-01-02T00:00:00,BRONX
2,BLD,Buildings,Closed,2025-01-05T00:00:00,2025-01-08T00:00:00,,BRONX
3,BLD,Buildings,Open,2025-01-10T00:00:00,2025-01-10T00:00:00,2025-01-10T00:00:00,QUEENS
4,BLD,Buildings,,2025-01-11T00:00:00,,2025-01-12T00:00:00,Unspecified
5,SHL,Shelters,Closed,2025-03-01T00:00:00,,2025-03-02T00:00:00,BRONX
6,SHL,Shelters,Closed,2025-03-09T00:00:00,2025-03-09T03:00:00,2025-03-09T03:00:00,
7,SHL,Shelters,Closed,2025-03-10T00:00:00,2025-03-09T00:00:00,2025-03-10T00:00:00,OTHER
8,SHL,Shelters,Closed,2025-01-01T00:00:00,2025-04-11T00:00:00,2025-04-11T00:00:00,STATEN ISLAND
9,SHL,Shelters,closed,2025-03-15T00:00:00,,,OTHER
10,,,Assigned,2025-03-20T00:00:00,,,QUEENS
11,BLD,Buildings,Closed,2025-03-21T00:00:00,not-a-date,2025-03-22T00:00:00,BRONX
1,BLD,Buildings,Open,2025-01-01T00:00:00,,,BRONX
"""


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory) -> str:
    """Load the worked example from two CSV pages via the CLI and return the store path."""
    pages_dir = tmp_path_factory.mktemp("pages")
    root = str(tmp_path_factory.mktemp("store"))
    rows = list(csv.DictReader(WORKED_EXAMPLE.splitlines()))
    (pages_dir / "0.csv").write_text(render_csv_page(rows[10::-1]), newline="")
    (pages_dir / "1.csv").write_text(render_csv_page(rows[11:]), newline="")
    main(["refresh", root, "--csv", str(pages_dir), "--run-date", "2025-10-01"])
    return root


def test_status_reports_match_worked_example(spark, store):
    expected = {
        "status_resolution_audit": [
            ("Buildings", "Closed", "Unresolved", 1, 5.0, 20.0),
            ("Buildings", "Not Closed", "Resolved", 1, 5.0, 20.0),
        ],
        "status_closed_date_audit": [
            ("Buildings", "Not Closed", "Closed Date Present", 1, 5.0, 20.0),
            ("Shelters", "Closed", "No Closed Date", 1, 5.0, 20.0),
        ],
        "open_backlog": [
            ("Buildings", "Open", 1, 5.0, 20.0),
            ("Shelters", "closed", 1, 5.0, 20.0),
            (None, "Assigned", 1, None, None),
        ],
    }
    snapshot = Snapshot.latest(spark, f"{store}/reports")
    for report, rows in expected.items():
        assert_same_rows(snapshot.read(report), rows)
        assert_same_rows(getattr(jobs, report)(spark, store), rows)
        formatted_rows = [(*row[:-1], row[-1] and "20.0") for row in rows]
        assert_same_rows(
            getattr(jobs, report)(spark, store, percent_as_text=True), formatted_rows
        )


def test_time_to_close_matches_worked_example(spark, store):
    expected = [("Buildings", 1.33, 1.53, 3), ("Shelters", 0.12, None, 1)]
    assert to_tuples(jobs.time_to_close(spark, store)) == expected


def test_monthly_rates_match_worked_example(spark, store, tmp_path):
    bronx = 2 / 1419000
    queens = 1 / 2330000
    staten_island = 1 / 492734
    assert to_tuples(jobs.monthly_per_capita(spark, store, output=str(tmp_path))) == [
        ("2025-01", bronx, None, None, queens, staten_island, 0),
        ("2025-03", bronx, None, None, queens, 0.0, 2),
    ]
    matrix = Snapshot.latest(spark, str(tmp_path)).read("monthly_per_capita")
    assert matrix.columns == ["month", "BRONX", "OTHER", "QUEENS", "STATEN ISLAND"]
    expected = [
        ("2025-01", bronx, 0.0, queens, staten_island),
        ("2025-03", bronx, 2.0, queens, 0.0),
    ]
    assert_same_rows(matrix, expected)

    refresh_matrix = Snapshot.latest(spark, f"{store}/reports").read(MATRIX_TABLE)
    assert (refresh_matrix.columns, to_tuples(refresh_matrix)) == (
        matrix.columns,
        expected,
    )
    unpivoted_rows = to_tuples(unpivot_rates(refresh_matrix))
    assert len(unpivoted_rows) == 8 and ("2025-03", "OTHER", 2, 2.0) in unpivoted_rows


def test_sql_query_accepts_store_as_data_dir(spark, store):
    query = "SELECT count(*) FROM requests JOIN agencies USING (agency)"
    assert to_tuples(jobs.query_store_with_sql(spark, store, query=query)) == [(10,)]


def test_cli_runs_jobs_and_sql_and_lists_tables(spark, store, tmp_path, capsys):
    output_path = str(tmp_path / "oldest")
    main(
        [
            "run",
            "oldest_open_requests",
            store,
            "--as-of",
            "2025-03-17",
            "--save",
            output_path,
        ]
    )
    assert to_tuples(
        spark.read.parquet(output_path).select("unique_key", "age_days")
    ) == [("9", 2.0)]

    main(
        [
            "sql",
            store,
            "SELECT sum(total_count_by_agency) AS everything FROM agency_totals",
        ]
    )
    assert "11.0" in capsys.readouterr().out

    main(["tables", store])
    table_paths = [
        line.split("\t") for line in capsys.readouterr().out.splitlines()[1:]
    ]
    assert {name for name, _ in table_paths} == {
        "requests",
        "agencies",
        "agency_totals",
        "staging",
    }
    assert all(Path(path).is_dir() for _, path in table_paths)


@pytest.mark.parametrize(
    ("job", "width"),
    [
        (jobs.time_to_close, 1),
        (jobs.monthly_per_capita, 1),
        (jobs.monthly_per_capita_series, 2),
    ],
)
def test_reports_are_sorted_by_key(spark, odd, job, width):
    keys = [row[:width] for row in to_tuples(job(spark, odd))]
    assert keys == sorted(keys)


def test_reports_reflect_refreshed_store(spark, data_dir, tmp_path):
    root = str(tmp_path / "store")
    overview = jobs.refresh_and_report(spark, data_dir, store=root)
    store = Store.open(spark, root)
    assert_matches_definition(store.requests, "incremental_load", data_dir)
    assert_matches_definition(store.agency_totals, "refresh", data_dir)

    refreshed_dir = write_tables(
        tmp_path / "refreshed",
        stored_requests=store.requests.toArrow().to_pylist(),
        stored_agencies=store.agencies.toArrow().to_pylist(),
    )
    snapshot = Snapshot.latest(spark, f"{root}/reports")
    expected = []
    for report in REPORTS:
        assert_matches_definition(snapshot.read(report), report, refreshed_dir)
        for row in to_tuples(run_sql(refreshed_dir, SQL_DEFINITIONS[report])):
            if report == "time_to_close":
                expected.append((report, row[0], None, row[3], row[1], row[2]))
            elif report == "monthly_per_capita_series":
                expected.append((report, row[1], row[0], row[2], row[3], None))
            else:
                expected.append((report, row[0], row[1], row[-3], row[-1], None))
    assert_same_rows(overview, expected)
