import io
import json
import time
from datetime import date, datetime
from itertools import pairwise
from pathlib import Path
from urllib.parse import parse_qs, urlsplit
from uuid import uuid4

import pytest

from civicdesk.sources import remote
from civicdesk.sources.fetch import bootstrap_window, changed_since
from civicdesk.sources.remote import HttpFetcher, PagedSource, PageFetchError
from tests.odd_tables import render_csv_page
from tests.support import assert_same_rows

WINDOW = bootstrap_window(date(2025, 10, 1))
ROWS = [
    {"unique_key": str(n % 20) if n % 9 else None, "city": f'"{n}",\r\n'}
    for n in range(30)
]
EXPECTED = [(n, row["unique_key"], row["city"]) for n, row in enumerate(ROWS)]


def fetcher(log_dir: Path, faults: dict[int, list[str]] | None = None):
    """Return a fake fetcher that serves ``ROWS`` and logs each request to ``log_dir``.

    ``faults`` maps an offset to the faults to inject on successive attempts.
    """
    header = render_csv_page([])
    lines = [render_csv_page([row]).removeprefix(header) for row in ROWS]

    def fetch(limit: int, offset: int, where: str) -> str:
        attempt = len(list(log_dir.glob(f"{offset}-*")))
        (log_dir / f"{offset}-{uuid4().hex}").write_text(
            json.dumps([time.time(), limit, where])
        )
        fault = [*(faults or {}).get(offset, []), *[None] * 9][attempt]
        if fault == "timeout":
            raise TimeoutError("no answer")
        body = header + "".join(lines[offset : offset + limit - (fault == "short")])
        return body[:-9] if fault == "cut off" else body

    return fetch


def read(spark, source: PagedSource):
    return source.read(spark, WINDOW).select("position", "unique_key", "city")


@pytest.mark.parametrize("page_size", [2, 10, 50])
def test_page_size_does_not_affect_rows(spark, tmp_path, page_size):
    source = PagedSource(fetcher(tmp_path), page_size, pause_seconds=0)
    assert_same_rows(read(spark, source), EXPECTED)


def test_pages_are_fetched_once_with_filter_and_rate_limit(spark, tmp_path):
    df = read(
        spark, PagedSource(fetcher(tmp_path), 10, pause_seconds=0.7, connections=1)
    )
    assert df.count() == df.count() == len(ROWS)
    requests = sorted(json.loads(path.read_text()) for path in tmp_path.iterdir())
    assert [request[1:] for request in requests] == [[10, str(WINDOW)]] * 4
    assert all(later[0] - earlier[0] >= 0.7 for earlier, later in pairwise(requests))


def test_failed_and_truncated_pages_are_retried(spark, tmp_path):
    faults = {
        0: ["cut off"],
        10: ["timeout", "cut off"],
        30: ["timeout"],
        40: ["timeout"] * 9,
    }
    source = PagedSource(fetcher(tmp_path, faults), 10, pause_seconds=0, connections=5)
    assert_same_rows(read(spark, source), EXPECTED)


def test_exhausted_retries_raise_instead_of_ending_pagination(spark, tmp_path):
    source = PagedSource(fetcher(tmp_path, {20: ["timeout"] * 3}), 10, pause_seconds=0)
    with pytest.raises(PageFetchError, match="offset 20 failed 3 times.*no answer"):
        read(spark, source)


def test_short_intermediate_page_raises_instead_of_dropping_rows(spark, tmp_path):
    source = PagedSource(fetcher(tmp_path, {10: ["short"]}), 10, pause_seconds=0)
    with pytest.raises(PageFetchError, match="short by 1 records"):
        read(spark, source)


def test_filters_render_as_api_where_clauses():
    assert (
        str(WINDOW)
        == "created_date between '2024-09-06T00:00:00' and '2025-10-01T23:59:59'"
    )
    watermarks = {
        "a": datetime(2025, 1, 2, 3),
        "b": None,
        "c": datetime(2025, 1, 1, microsecond=5),
    }
    assert str(changed_since(watermarks)) == (
        "a >= '2025-01-02T03:00:00' OR c >= '2025-01-01T00:00:00.000005'"
    )
    assert not changed_since({"a": None})


def test_http_fetcher_sends_limit_offset_filter_and_order(monkeypatch):
    sent_params = []

    def fake_urlopen(request, timeout):
        sent_params.append(parse_qs(urlsplit(request.full_url).query))
        return io.BytesIO("é\r\n".encode())

    monkeypatch.setattr(remote, "urlopen", fake_urlopen)
    assert HttpFetcher("https://example.invalid/rows.csv")(5, 0, "a >= '1'") == "é\r\n"
    assert sent_params == [
        {
            "$limit": ["5"],
            "$offset": ["0"],
            "$where": ["a >= '1'"],
            "$order": ["unique_key"],
        }
    ]
