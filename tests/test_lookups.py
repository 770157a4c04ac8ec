from civicdesk.definitions import with_shared_relations
from civicdesk.plans.lookups import jobs
from civicdesk.plans.lookups.normalise import COMPLAINT, LOCATION
from civicdesk.schema import KEY, STORE_COLUMNS
from civicdesk.storage.versions import Snapshot
from tests.support import assert_same_rows, run_sql, to_tuples, write_tables
from tests.worked_cases import agencies, row, served

STORED_AND_NEW_SQL = with_shared_relations("""
    SELECT *, false AS is_new FROM stored_requests
    UNION ALL
    SELECT * EXCLUDE (seq, agency_name), true FROM source_requests
    SEMI JOIN first_copies USING (seq) ANTI JOIN stored_requests USING (unique_key)
    """)


def assert_distinct_ids(df, id_column):
    ids = [row[0] for row in to_tuples(df.select(id_column))]
    assert None not in ids and len(set(ids)) == len(ids)


def test_complaint_dimension_round_trips_all_requests(spark, data_dir, tmp_path):
    result = jobs.complaint_dimension(spark, data_dir, output=str(tmp_path))
    counts_sql = (
        "SELECT complaint_type, descriptor, count(*) FROM stored_requests GROUP BY ALL"
    )
    assert_same_rows(result.drop(COMPLAINT.name), run_sql(data_dir, counts_sql))
    assert_distinct_ids(result, COMPLAINT.name)

    snapshot = Snapshot.latest(spark, str(tmp_path))
    encoded = snapshot.read("requests_by_complaint")
    decoded = COMPLAINT.decode(encoded, snapshot.read("complaints"), KEY)
    assert_same_rows(
        decoded.select(*STORE_COLUMNS), run_sql(data_dir, "FROM stored_requests")
    )


def test_location_dimension_round_trips_stored_and_new_requests(
    spark, data_dir, tmp_path
):
    result = jobs.location_dimension(spark, data_dir, output=str(tmp_path))
    counts_sql = f"""
        SELECT {", ".join(LOCATION.columns)}, count(*) FILTER (NOT is_new), count(*) FILTER (is_new)
        FROM ({STORED_AND_NEW_SQL}) GROUP BY ALL
    """
    assert_same_rows(result.drop(LOCATION.name), run_sql(data_dir, counts_sql))
    assert_distinct_ids(result, LOCATION.name)

    snapshot = Snapshot.latest(spark, str(tmp_path))
    decoded = LOCATION.decode(
        snapshot.read("requests_by_location"), snapshot.read("locations"), KEY
    )
    expected = run_sql(data_dir, STORED_AND_NEW_SQL).drop_columns("is_new")
    assert_same_rows(decoded.select(*STORE_COLUMNS), expected)


def test_complaint_dimension_is_append_only(spark, sample, odd, tmp_path):
    entries = []
    for data_dir in (odd, sample):
        jobs.complaint_dimension(spark, data_dir, output=str(tmp_path))
        entries.append(
            to_tuples(Snapshot.latest(spark, str(tmp_path)).read("complaints"))
        )
    assert set(entries[0]) < set(entries[1])
    assert len({entry[:2] for entry in entries[1]}) == len(entries[1])


def test_upsert_agencies_merges_into_published_dimension(spark, tmp_path):
    def run_upsert(code: str):
        tables = agencies(S="Stored") | served(row(key="1", agency=code, name=code * 2))
        data_dir = write_tables(tmp_path / code, **tables)
        return jobs.upsert_agencies(spark, data_dir, output=str(tmp_path / "output"))

    run_upsert("X")
    existing_rows = [("S", "Stored", "unchanged"), ("X", "XX", "unchanged")]
    assert_same_rows(run_upsert("Y"), [*existing_rows, ("Y", "YY", "inserted")])
    assert_same_rows(run_upsert("Y"), [*existing_rows, ("Y", "YY", "unchanged")])
