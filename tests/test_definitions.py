"""Check that every job with a SQL definition returns the same result as that SQL."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from civicdesk.catalog import all_jobs
from tests.support import SQL_DEFINITIONS, assert_matches_definition

JOBS = all_jobs()


@pytest.fixture(scope="module", params=["sample", "odd", "empty"])
def comparisons(request, spark) -> Iterator[dict[str, Future]]:
    """Run the selected jobs concurrently, since one job on small tables underutilizes Spark."""
    data_dir = request.getfixturevalue(request.param)
    selected_jobs = [
        item.callspec.params["job"]
        for item in request.session.items
        if "comparisons" in item.fixturenames
        and item.callspec.params["comparisons"] == request.param
    ]

    def compare(job: str) -> None:
        assert_matches_definition(JOBS[job](spark, data_dir), job, data_dir)

    pool = ThreadPoolExecutor(6)
    yield {job: pool.submit(compare, job) for job in selected_jobs}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", SQL_DEFINITIONS)
def test_job_matches_sql_definition(comparisons, job):
    comparisons[job].result()


@pytest.mark.parametrize("job", [job for job in JOBS if job not in SQL_DEFINITIONS])
def test_job_without_sql_definition_returns_no_rows_for_empty_input(spark, empty, job):
    assert JOBS[job](spark, empty).collect() == []
