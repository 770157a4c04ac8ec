"""Tests against hand-computed results, to catch errors shared by a job and its SQL definition."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from civicdesk.catalog import all_jobs
from civicdesk.plans.steps import jobs as steps
from tests.support import assert_same_rows, write_tables
from tests.worked_cases import CASES, row, served, stored

JOBS = all_jobs()


@pytest.fixture(scope="module")
def outcomes(spark, tmp_path_factory) -> Iterator[dict[str, Future]]:
    """Run the cases concurrently, since a single case is too small to keep Spark busy."""
    cases_dir = tmp_path_factory.mktemp("cases")

    def run_case(job: str) -> None:
        tables, expected = CASES[job]()
        assert_same_rows(
            JOBS[job](spark, write_tables(cases_dir / job, **tables)), expected
        )

    pool = ThreadPoolExecutor(6)
    yield {job: pool.submit(run_case, job) for job in CASES}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", CASES)
def test_job_matches_hand_computed_result(outcomes, job):
    outcomes[job].result()


def test_store_without_watermarks_fetches_trailing_window(spark, tmp_path):
    dates = ["2024-09-05T23:59:59", "2024-09-06", "2025-10-01T23:59:59", "2025-10-02"]
    tables = stored(row(created="?")) | served(
        *[row(created=created_at) for created_at in dates]
    )
    fetched_df = steps.changed_since(spark, write_tables(tmp_path, **tables))
    assert_same_rows(fetched_df.select("seq"), [(1,), (2,)])


def test_pivot_counts_columns_match_observed_boroughs(spark, tmp_path):
    month_boroughs = [
        (1, "QUEENS"),
        (1, "QUEENS"),
        (1, "St. Else"),
        (3, "Queens"),
        (4, "Unspecified"),
    ]
    rows = [
        row(created=f"2025-0{month}-01", borough=borough)
        for month, borough in month_boroughs
    ]
    matrix = steps.pivot_counts(spark, write_tables(tmp_path, **stored(*rows)))
    assert matrix.columns == ["month", "QUEENS", "Queens (2)", "St. Else"]
    assert_same_rows(matrix, [("2025-01", 2, 0, 1), ("2025-03", 0, 1, 0)])
