import csv
import re
from itertools import product
from pathlib import Path

import pytest

from civicdesk.plans.exports import jobs
from civicdesk.plans.steps.jobs import real_to_text
from civicdesk.schema import SOURCE_COLUMNS
from civicdesk.storage.versions import Snapshot
from tests.support import (
    SQL_DEFINITIONS,
    assert_same_rows,
    run_sql,
    table_rows,
    to_tuples,
    write_tables,
)

STATUS_REPORTS = ("status_resolution_audit", "status_closed_date_audit", "open_backlog")


def get_table_dir(spark, output: Path, table: str) -> Path:
    (part,) = Snapshot.latest(spark, str(output)).parts(table)
    return Path(part.path)


def read_csv_rows(path: Path) -> list[dict[str, str]]:
    with path.open(newline="", encoding="utf-8") as file:
        return list(csv.DictReader(file))


def assert_number_formatted(text: str | None, number: float | None) -> None:
    if number is None:
        assert not text
    else:
        assert re.fullmatch(r"\d+\.(0|\d*[1-9])", text)
        assert float(text) == pytest.approx(number, rel=1e-14)


@pytest.mark.parametrize("pages_per_write", [3, 1000])
def test_pages_are_standard_csv_files_in_key_order(
    spark, odd, tmp_path, monkeypatch, pages_per_write
):
    monkeypatch.setattr(
        "civicdesk.plans.exports.pages._PAGES_PER_WRITE", pages_per_write
    )
    result = jobs.export_csv_pages(spark, odd, output=str(tmp_path), page_size=100)
    stored = sorted(
        table_rows(odd, "stored_requests"), key=lambda row: row["unique_key"]
    )
    positions = [
        (row["unique_key"] or None, n - n % 100, n % 100)
        for n, row in enumerate(stored)
    ]
    assert_same_rows(result.select("unique_key", "page_offset", "record_no"), positions)

    for offset in range(0, len(stored), 100):
        (file,) = get_table_dir(spark, tmp_path, "csv_pages").glob(
            f"page_offset={offset}/*.csv"
        )
        records = read_csv_rows(file)
        assert tuple(records[0]) == SOURCE_COLUMNS
        for name in ("unique_key", "resolution_description", "created_date"):
            expected = [row[name] or "" for row in stored[offset : offset + 100]]
            assert [record[name] for record in records] == expected


def test_short_strings_round_trip_through_exported_pages(spark, tmp_path):
    texts = [
        "".join(chars)
        for n in range(1, 5)
        for chars in product('#,"\r\n \\\0', repeat=n)
    ]
    rows = [{"unique_key": text, "resolution_description": text} for text in texts]
    result = jobs.export_csv_pages(spark, write_tables(tmp_path, stored_requests=rows))
    expected = [(record_no, text, text) for record_no, text in enumerate(sorted(texts))]
    assert_same_rows(
        result.select("record_no", "unique_key", "resolution_description"), expected
    )


def test_rerun_replaces_exported_reports(spark, sample, odd, tmp_path):
    for data_dir in (sample, odd):
        actual = to_tuples(
            jobs.export_audit_reports(spark, data_dir, output=str(tmp_path))
        )
        reports = {
            name: to_tuples(run_sql(data_dir, SQL_DEFINITIONS[name]))
            for name in STATUS_REPORTS
        }
        expected = [
            (name, *row[:2], *row[-3:]) for name in reports for row in reports[name]
        ]
        assert_same_rows([row[:-1] for row in actual], expected)
        for *_, percent, text in actual:
            assert_number_formatted(text, percent)

        for name in reports:
            files = get_table_dir(spark, tmp_path, name).glob("*.csv")
            written = [
                row["percent_of_total_count"]
                for file in files
                for row in read_csv_rows(file)
            ]
            assert sorted(written) == sorted(
                row[-1] or "" for row in actual if row[0] == name
            )


def test_standalone_percentage_format_matches_exports(spark, odd):
    for _, percent, text in to_tuples(real_to_text(spark, odd)):
        assert_number_formatted(text, percent)


def test_worklist_is_partitioned_by_agency(spark, odd, tmp_path):
    worklist = jobs.correction_worklist(spark, odd, output=str(tmp_path))
    agency_files = to_tuples(worklist.select("agency", "_metadata.file_path"))
    partitions = {(agency, Path(path).parent) for agency, path in agency_files}
    assert (
        len(partitions)
        == len(dict(partitions))
        == len({directory for _, directory in partitions})
    )
    assert {None, ""} < dict(partitions).keys()
