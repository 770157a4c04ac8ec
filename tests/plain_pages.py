"""Reference implementation for reading CSV pages and downloads, using Python's csv module."""

import csv
import io
import re
from itertools import count
from typing import Any, NamedTuple

from civicdesk.schema import COORDINATES, SOURCE_COLUMNS
from civicdesk.sources.csv_text import MISSING_TOKENS

csv.field_size_limit(2**30)


class Download(NamedTuple):
    outcome: str
    stop_page: int
    records: list[dict[str, Any]]
    failed: int


def decode(body: str | None) -> list[dict[str, Any]] | None:
    """Parse a CSV page into records, or return ``None`` if it is unreadable."""
    try:
        lines = [
            line
            for line in csv.reader(io.StringIO(body, newline=""), strict=True)
            if line
        ]
    except csv.Error:
        return None
    header, *records = lines or [[]]
    if set(SOURCE_COLUMNS) - set(header) or any(
        len(line) != len(header) for line in records
    ):
        return None
    return [
        {name: _value(name, line[header.index(name)]) for name in SOURCE_COLUMNS}
        for line in records
    ]


def downloads(responses: list[dict[str, Any]]) -> dict[int, Download]:
    """Read each download page by page and return the results in fetch ID order."""
    results = {}
    for fetch_id in sorted({response["fetch_id"] for response in responses}):
        attempts = [
            response for response in responses if response["fetch_id"] == fetch_id
        ]
        successful = sorted(
            (r for r in attempts if r["http_status"] == 200),
            key=lambda r: -r["response_id"],
        )
        pages = {
            response["page_no"]: decode(response["body"]) for response in successful
        }
        stop_page = next(page_no for page_no in count() if not pages.get(page_no))
        outcome = "complete" if pages.get(stop_page) == [] else "unreadable_page"
        results[fetch_id] = Download(
            outcome if stop_page in pages else "missing_page",
            stop_page,
            [record for page_no in range(stop_page) for record in pages[page_no]],
            len(attempts) - len(successful),
        )
    return results


def _value(column: str, text: str) -> Any:
    if column in COORDINATES:
        is_number = re.fullmatch(
            r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", text, re.ASCII
        )
        return float(text) if is_number else None
    return None if text in ("", *MISSING_TOKENS) else text
