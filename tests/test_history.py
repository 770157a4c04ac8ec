from datetime import datetime

from pyspark.sql import functions as F

from civicdesk.functions.dates import wall_clock
from civicdesk.plans.history import jobs
from civicdesk.plans.history.versions import HISTORY, merge_pulls_into_history
from civicdesk.schema import SOURCE_COLUMNS
from civicdesk.sources.tables import read_table
from civicdesk.storage.versions import Snapshot
from tests.support import (
    SQL_DEFINITIONS,
    assert_matches_definition,
    assert_same_rows,
    run_sql,
)


def test_history_merges_new_pulls_and_late_arriving_rows(spark, odd, tmp_path):
    pulls = read_table(spark, odd, "pulled_requests")
    pulled_at = F.col("pulled_at")
    is_late = (pulled_at >= wall_clock(datetime(2025, 11, 10))) & (
        F.col("seq") % 4 == 0
    )
    initial_pulls = pulls.filter(
        (pulled_at < wall_clock(datetime(2025, 12, 10))) & ~is_late
    )
    before = merge_pulls_into_history(
        Snapshot.latest(spark, str(tmp_path)), initial_pulls
    )

    result = jobs.request_history(spark, odd, output=str(tmp_path))
    assert_matches_definition(result, "request_history", odd)

    after = Snapshot.latest(spark, str(tmp_path))
    unchanged_parts = set(before.parts(HISTORY)) & set(after.parts(HISTORY))
    assert {part.label for part in unchanged_parts} == {"2025-09", "2025-10"}
    assert merge_pulls_into_history(after, pulls).version == after.version

    versions = after.read(HISTORY).select("seq", *SOURCE_COLUMNS)
    source_rows = pulls.drop("pulled_at").distinct().join(versions, "seq", "left_semi")
    assert_same_rows(versions, source_rows)


def test_incremental_totals_match_full_recount(spark, odd, tmp_path):
    jobs.agency_totals_per_pull(spark, odd, output=str(tmp_path))
    store_sql = SQL_DEFINITIONS["resume_daily_loads"]
    recount = run_sql(
        odd, f"SELECT agency, count(*)::DOUBLE FROM ({store_sql}) GROUP BY agency"
    )
    assert_same_rows(
        Snapshot.latest(spark, str(tmp_path)).read("closing_agency_totals"), recount
    )


def test_history_can_be_built_in_one_step(spark, odd, tmp_path):
    result = jobs.request_history(
        spark, odd, output=str(tmp_path), first_step_until=None
    )
    assert_matches_definition(result, "request_history", odd)
    assert Snapshot.latest(spark, str(tmp_path)).version == 1
