import csv
import io
from itertools import product

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.types import StructType

from civicdesk.plans.loads import jobs
from civicdesk.schema import SOURCE_COLUMNS
from civicdesk.sources import csv_text
from civicdesk.sources.csv_files import read_request_csv
from civicdesk.sources.csv_text import validate_pages, decode_pages
from civicdesk.storage.versions import Snapshot
from civicdesk.streaming.jobs import stream_ingest_csv_pages
from tests import plain_pages
from tests.odd_tables import render_csv_page
from tests.support import assert_same_rows, table_rows, to_tuples, values

TWO_COLUMN_SCHEMA = StructType().add("a", "string").add("b", "string")


def read_pages(spark, bodies):
    """Return each page body's validation error, or its records if it is valid."""
    pages_df = values(spark, "id int, body string", enumerate(bodies))
    validated = to_tuples(validate_pages(pages_df, TWO_COLUMN_SCHEMA.names))
    results = {page_id: error or [] for page_id, _, error in validated}
    records = to_tuples(decode_pages(pages_df, ["id"], TWO_COLUMN_SCHEMA))
    assert len(records) == sum(count for _, count, _ in validated)
    for page_id, _, *fields in sorted(records, key=lambda record: record[:2]):
        results[page_id].append(tuple(fields))
    return [results[page_id] for page_id in range(len(bodies))]


def test_decodes_valid_pages_and_reports_errors(spark):
    # Synthetic pages, several of them deliberately malformed.
    pages = {
        "a,b\n1,2\n3,4": [("1", "2"), ("3", "4")],
        '\r\n"b",x,"a",b\r\n\r\n1,2,3,4\r\n\n': [("3", "1")],
        'a,b\n"x,\r\n""y""", z \n': [('x,\r\n"y"', " z ")],
        'a,b\nc:\\,"d:\\"\n': [("c:\\", "d:\\")],
        'a,b\n5" pipe,x""y\n': [('5" pipe', 'x""y')],
        'a,b\n"so"on,bare\rreturn\n': [("soon", "bare\rreturn")],
        'a,b\n"",N/A\n"null", N/A\n,\n': [(None, None), (None, " N/A"), (None, None)],
        "a,b\n#1,007\n": [("#1", "007")],
        "a,b": [],
        "a,b\r\n\r\n": [],
        None: "no_body",
        "": "missing_column",
        "a,B\n1,2\n": "missing_column",
        "a,b\n1\n2,3\n": "field_count",
        "a,b\n1,2,\n": "field_count",
        "a,b\n1,2\n \n": "field_count",
        'a,b\n1,"2\n3,4\n': "open_quote",
        'a,b\n1,"2""': "open_quote",
        'a,b,"c\n': "open_quote",
    }
    assert dict(zip(pages, read_pages(spark, list(pages)), strict=True)) == pages


def test_short_strings_round_trip(spark):
    texts = [
        "".join(chars)
        for size in range(1, 5)
        for chars in product('a,"\r\n ', repeat=size)
    ]
    rows = list(zip(texts, reversed(texts), strict=True))
    bodies = []
    for quoting in (csv.QUOTE_MINIMAL, csv.QUOTE_ALL):
        body = io.StringIO(newline="")
        csv.writer(body, quoting=quoting).writerows([("a", "b"), *rows])
        bodies.append(body.getvalue())
    assert read_pages(spark, bodies) == [rows, rows]


def test_large_field_is_not_truncated(spark):
    text = 'say "hi",\r\n🚧' * 100_000
    body = 'a,b\n1,"' + text.replace('"', '""')
    assert read_pages(spark, [body + '"\n', body]) == [[("1", text)], "open_quote"]


def test_decoded_responses_match_reference(spark, data_dir, tmp_path):
    responses = [
        r for r in table_rows(data_dir, "csv_pages") if r["http_status"] == 200
    ]
    pages = {r["response_id"]: plain_pages.decode(r["body"]) for r in responses}
    expected = [
        (response_id, record_no, *record.values())
        for response_id, records in pages.items()
        for record_no, record in enumerate(records or [])
    ]
    assert_same_rows(
        jobs.decode_csv_pages(spark, data_dir, output=str(tmp_path)), expected
    )

    unreadable = (
        Snapshot.latest(spark, str(tmp_path)).read("unreadable_responses").collect()
    )
    assert {row.response_id for row in unreadable} == {
        n for n in pages if pages[n] is None
    }
    assert all(row.problem for row in unreadable)


def test_download_outcomes_match_reference(spark, data_dir):
    expected = [
        (
            fetch_id,
            download.outcome,
            download.stop_page,
            len(download.records),
            download.failed,
        )
        for fetch_id, download in plain_pages.downloads(
            table_rows(data_dir, "csv_pages")
        ).items()
    ]
    assert_same_rows(jobs.fetch_outcomes(spark, data_dir), expected)


def test_resolves_columns_from_each_file_header_ignoring_bom(spark, tmp_path):
    row = {
        "unique_key": "1",
        "incident_zip": "00083",
        "latitude": "north",
        "city": "N/A",
    }
    (tmp_path / "0.csv").write_text(
        "\ufeff" + render_csv_page([row]), "utf-8", newline=""
    )
    (tmp_path / "1.csv").write_text(
        render_csv_page([row], ("x", *SOURCE_COLUMNS[::-1])), newline=""
    )
    df = read_request_csv(spark, str(tmp_path)).select(*row)
    assert to_tuples(df) == [("1", "00083", None, None)] * 2

    (tmp_path / "2.csv").write_text(
        render_csv_page([row], SOURCE_COLUMNS[1:]), newline=""
    )
    with pytest.raises(PySparkException, match="missing_column in .*2.csv"):
        read_request_csv(spark, str(tmp_path)).collect()


def test_chunked_read_matches_whole_file_read(spark, tmp_path, monkeypatch):
    # Synthetic edge-case fields. The long one resembles CSV records and spans input splits.
    fields = [
        '5" pipe',
        '"a,\n\n""b""\r\n"',
        '"x"y"',
        "ü\rz",
        '"\n"',
        '""',
        "\ufeff",
    ] * 500
    fields[1000] = '"' + '1,""2\n' * 20_000 + '"'
    records = [
        f"{n}{',' * 40}{field}" + "\r\n\n"[n % 3 :] for n, field in enumerate(fields)
    ]
    body = f"{','.join(SOURCE_COLUMNS)}\r\n{''.join(records)}last{',' * 40}end\r"
    (tmp_path / "0.csv").write_text(f"\ufeff\n{body}", "utf-8", newline="")
    (tmp_path / "1.csv").write_text(render_csv_page([{"unique_key": "1"}]), newline="")
    reordered = render_csv_page(
        [{"unique_key": str(n)} for n in range(2000)], SOURCE_COLUMNS[::-1]
    )
    (tmp_path / "2.csv").write_text(reordered, newline="")
    expected = to_tuples(read_request_csv(spark, str(tmp_path)))
    assert len(expected) == 3501 + 1 + 2000
    read_page = csv_text.read_page

    def read_page_with_size_check(page, columns):
        assert len(page) < 200_000
        return read_page(page, columns)

    monkeypatch.setattr(csv_text, "read_page", read_page_with_size_check)
    split_session = spark.newSession()
    split_session.conf.set("spark.sql.files.maxPartitionBytes", 50_000)
    assert_same_rows(
        read_request_csv(split_session, str(tmp_path), whole_file_bytes=10_000),
        expected,
    )

    (tmp_path / "2.csv").write_text(f'{reordered}"cut off', newline="")
    with pytest.raises(PySparkException, match="open_quote in .*2.csv"):
        read_request_csv(
            split_session, str(tmp_path / "2.csv"), whole_file_bytes=10_000
        ).collect()


@pytest.mark.parametrize(
    "job", [jobs.decode_csv_pages, jobs.load_csv_pages, stream_ingest_csv_pages]
)
def test_each_successful_response_is_parsed_once(spark, odd, monkeypatch, job):
    parse_count = spark.sparkContext.accumulator(0)
    read_page = csv_text.read_page

    def read_page_with_counter(*args):
        parse_count.add(1)
        return read_page(*args)

    monkeypatch.setattr(csv_text, "read_page", read_page_with_counter)
    job(spark, odd).collect()
    assert parse_count.value == sum(
        row["http_status"] == 200 for row in table_rows(odd, "csv_pages")
    )
