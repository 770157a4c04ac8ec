from collections import Counter

from civicdesk.plans.quality import jobs, repairs
from civicdesk.plans.quality.audits import sample_contradictions
from civicdesk.sources.tables import read_requests, read_table
from civicdesk.storage.versions import Snapshot
from tests.support import (
    SQL_DEFINITIONS,
    assert_same_rows,
    make_dataframe,
    run_sql,
    table_rows,
    to_tuples,
)


def test_union_of_clean_and_quarantined_rows_equals_source(spark, odd, tmp_path):
    failures_df = jobs.validate_source_rows(spark, odd, output=str(tmp_path))
    snapshot = Snapshot.latest(spark, str(tmp_path))
    clean_df = snapshot.read("clean")
    quarantine_df = snapshot.read("quarantine")
    combined_df = clean_df.unionByName(quarantine_df.drop("failed_rules"))
    assert_same_rows(combined_df, read_table(spark, odd, "source_requests"))
    assert 0 < quarantine_df.count() == failures_df.count() < combined_df.count()


def test_audit_sample_has_exact_stratum_sizes_and_only_worklist_rows(spark, data_dir):
    worklist = run_sql(data_dir, SQL_DEFINITIONS["correction_worklist"])
    agency_by_key = dict(to_tuples(worklist.select(["unique_key", "agency"])))
    sampled_rows = to_tuples(jobs.audit_review_sample(spark, data_dir))
    assert len({key for _, _, key, *_ in sampled_rows}) == len(sampled_rows)
    assert all(agency_by_key[key] == agency for agency, _, key, *_ in sampled_rows)
    expected = [
        (agency, rank, size, size / min(size, 25))
        for agency, size in Counter(agency_by_key.values()).items()
        for rank in range(1, min(size, 25) + 1)
    ]
    assert_same_rows([(*row[:2], *row[3:]) for row in sampled_rows], expected)


def test_sample_depends_on_seed_not_row_order(spark, odd):
    requests = read_requests(spark, odd)
    sampled_rows = set(to_tuples(sample_contradictions(requests, 5, seed=1)))
    assert sampled_rows == set(
        to_tuples(sample_contradictions(requests.repartition(7), 5, seed=1))
    )
    assert sampled_rows != set(to_tuples(sample_contradictions(requests, 5, seed=2)))


def test_sample_is_uniform_across_key_ranges(spark):
    rows = [
        {"unique_key": str(n), "agency": str(n % 40), "status": "Closed"}
        for n in range(8000)
    ]
    sampled_rows = sample_contradictions(
        make_dataframe(spark, "stored_requests", rows), 25, seed=0
    ).collect()
    quartile_counts = Counter(int(row.unique_key) // 2000 for row in sampled_rows)
    assert all(200 < quartile_counts[quartile] < 300 for quartile in range(4))


def test_repairs_are_logged_and_idempotent(spark, odd, tmp_path):
    jobs.repair_contradictions(spark, odd, output=str(tmp_path))
    snapshot = Snapshot.latest(spark, str(tmp_path))
    requests = {row["unique_key"]: row for row in table_rows(odd, "stored_requests")}
    changes = snapshot.read("change_log").collect()
    for change in changes:
        assert (
            requests[change.unique_key][change.column]
            == change.old_value
            != change.new_value
        )
        requests[change.unique_key][change.column] = change.new_value
    repaired_df = snapshot.read("repaired_requests")
    assert_same_rows(repaired_df, [row.values() for row in requests.values()])
    assert changes and repairs.change_log(repaired_df).isEmpty()
