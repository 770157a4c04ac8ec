"""Reader for a remote CSV API with limit/offset pagination and filtering.

The page count is unknown until an empty page is returned, so executors fetch page ranges that
double in size. Each range is materialized in shared storage, so that executor loss or a second
pass over the rows never refetches from a source that may have changed in the meantime.
"""

from __future__ import annotations

import sys
import time
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from urllib.parse import urlencode
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from civicdesk.defaults import PAGE_SIZE, PAUSE_SECONDS
from civicdesk.operators.dedup import union_pages
from civicdesk.operators.projection import conform
from civicdesk.schema import SOURCE_COLUMNS, SOURCE_SCHEMA
from civicdesk.sources.csv_text import MISSING_TOKENS, read_page, extract_text_columns
from civicdesk.sources.fetch import FetchFilter
from civicdesk.storage.scratch import materialize

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Takes limit, offset and filter, returns the page's text, and raises if the request fails.
PageFetcher = Callable[[int, int, str], str]
Batches = Iterator[pa.RecordBatch]

# An empty or failed page produces one marker row, with ``stop`` set to _END_OF_DATA or the error.
_END_OF_DATA = "end"
_LANDING_SCHEMA = pa.schema(
    {
        "position": pa.int64(),
        "stop": pa.string(),
        **dict.fromkeys(SOURCE_COLUMNS, pa.string()),
    }
)


class PageFetchError(RuntimeError):
    """A page before the end of the data could not be fetched completely."""


@dataclass(frozen=True)
class HttpFetcher:
    """Fetches pages with the query parameters ``$limit``, ``$offset`` and ``$where``.

    Offset pagination requires a stable sort order, so ``order`` is sent as ``$order``.
    """

    url: str
    order: str | None = "unique_key"
    timeout_seconds: float = 300.0
    headers: Mapping[str, str] = field(default_factory=dict)

    def __call__(self, limit: int, offset: int, where: str) -> str:
        query = {
            "$limit": limit,
            "$offset": offset,
            "$where": where,
            "$order": self.order,
        }
        params = {
            name: value for name, value in query.items() if value not in (None, "")
        }
        request = Request(f"{self.url}?{urlencode(params)}", headers=dict(self.headers))
        with urlopen(request, timeout=self.timeout_seconds) as response:
            return response.read().decode("utf-8-sig")


@dataclass(frozen=True)
class PagedSource:
    """A paginated source with rate limiting and retries.

    At most ``connections`` requests run concurrently. Each connection waits ``pause_seconds``
    between requests and doubles the delay on every retry (exponential backoff).
    """

    fetcher: PageFetcher
    page_size: int = PAGE_SIZE
    pause_seconds: float = PAUSE_SECONDS
    attempts: int = 3
    connections: int = 4

    def read(self, spark: SparkSession, wanted: FetchFilter) -> DataFrame:
        """Read up to the first empty page, returning a zero-based ``position`` and the 41 columns.

        Failed or unreadable pages are retried. Raises :class:`PageFetchError` if a page still
        fails after ``attempts`` tries, or if a partial page leaves a gap in the records.
        """
        fetch = self._connection(str(wanted))
        staged_dfs: list[DataFrame] = []
        page_range = range(self.connections)
        first_stop = None
        while first_stop is None:
            page_numbers = spark.range(
                page_range.start, page_range.stop, 1, self.connections
            )
            staged_dfs.append(
                materialize(
                    page_numbers.mapInArrow(fetch, from_arrow_schema(_LANDING_SCHEMA))
                )
            )
            stop_markers = staged_dfs[-1].where(F.col("stop").isNotNull())
            first_stop = stop_markers.agg(F.min(F.struct("position", "stop"))).first()[
                0
            ]
            page_range = range(page_range.stop, page_range.stop + 2 * len(page_range))
        if first_stop.stop != _END_OF_DATA:
            raise PageFetchError(
                f"The page at offset {first_stop.position} failed {self.attempts} times: {first_stop.stop}"
            )
        records = union_pages(*staged_dfs).where(
            F.col("position") < first_stop.position
        )
        if missing_count := records.agg(F.max("position") + 1 - F.count("*")).first()[
            0
        ]:
            raise PageFetchError(
                f"Pages before the last were short by {missing_count} records."
            )
        return conform(records, SOURCE_SCHEMA, keep=["position"])

    def _connection(self, where: str) -> Callable[[Batches], Batches]:
        """Build a partition function that fetches pages in order until one fails or is empty."""
        fetcher = self.fetcher
        limit = self.page_size
        delay = self.pause_seconds
        attempts = range(self.attempts)
        initial_pages = range(self.connections)

        def fetch_page(page_no: int) -> pa.RecordBatch:
            offset, stop = page_no * limit, "never requested"
            for attempt in attempts:
                if attempt or page_no not in initial_pages:
                    time.sleep(delay * 2**attempt)
                try:
                    return _parse_page_to_batch(fetcher(limit, offset, where), offset)
                except Exception as exc:
                    stop = repr(exc)
            return _build_stop_marker(offset, stop)

        def fetch_pages(batches: Batches) -> Batches:
            for page_no in (
                number for batch in batches for number in batch["id"].to_pylist()
            ):
                yield (rows := fetch_page(page_no))
                if rows["stop"][0].is_valid:
                    return

        return fetch_pages


def _parse_page_to_batch(body: str, offset: int) -> pa.RecordBatch:
    records, column_indices = read_page(body, SOURCE_COLUMNS)
    if not records:
        return _build_stop_marker(offset, _END_OF_DATA)
    positions = range(offset, offset + len(records))
    stop_reasons = pa.nulls(len(records), pa.string())
    text_columns = extract_text_columns([(records, column_indices)], MISSING_TOKENS)
    return pa.record_batch(
        [pa.array(positions), stop_reasons, *text_columns], schema=_LANDING_SCHEMA
    )


def _build_stop_marker(offset: int, stop: str) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(
        [{"position": offset, "stop": stop}], _LANDING_SCHEMA
    )
