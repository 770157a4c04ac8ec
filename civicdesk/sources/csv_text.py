"""Parsing of CSV pages stored in a string column.

Spark's CSV reader takes files, resolves columns by position and does not report truncated records.
Each source page has its own header and must be accepted or rejected as a whole, so tasks parse
pages with Python's CSV reader instead, in Arrow batches and without a shuffle.

Lines end in LF or CRLF and empty lines are skipped. Quoted fields may contain commas, line breaks
and doubled quotes. Backslashes, and quotes inside unquoted fields, are treated as literals.
"""

import csv
import io
import re
import sys
from collections.abc import Iterator, Sequence
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from civicdesk.operators.projection import conform
from civicdesk.schema import SOURCE_COLUMNS, SOURCE_SCHEMA

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Field values that are parsed as null.
MISSING_TOKENS = (
    "N/A",
    "n/a",
    "NA",
    "<NA>",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# A page's records and the index of each requested column.
Page = tuple[list[list[str]], list[int]]

_BYTES_PER_BATCH = 2**21

# Lone surrogates can't occur in Spark's UTF-8 strings, so they are safe to use as sentinels.
_BARE_RETURN, _END = "\ud800", "\ud801"


class UnreadablePageError(ValueError):
    """A page failed to parse. The message is no_body, open_quote, field_count or missing_column."""


def read_page(body: str | None, columns: Sequence[str]) -> Page:
    """Parse a page and return its records and the first header index of each of ``columns``."""
    if body is None:
        raise UnreadablePageError("no_body")
    # Without sentinels, csv.reader would end a line at a bare CR and accept an unclosed quote.
    text = re.sub("\r(?!\n)", _BARE_RETURN, body)
    csv.field_size_limit(2**31 - 1)
    *rows, last_row = filter(
        None, csv.reader(io.StringIO(f"{text}\n{_END}", newline=""))
    )
    if last_row != [_END]:
        raise UnreadablePageError("open_quote")
    if len(set(map(len, rows))) > 1:
        raise UnreadablePageError("field_count")
    if not rows or not set(columns).issubset(rows[0]):
        raise UnreadablePageError("missing_column")
    if _BARE_RETURN in text:
        rows = [[field.replace(_BARE_RETURN, "\r") for field in row] for row in rows]
    return rows[1:], [rows[0].index(name) for name in columns]


def extract_text_columns(
    pages: Sequence[Page], missing_tokens: Sequence[str]
) -> list[pa.Array]:
    """Return the requested columns of ``pages`` as string arrays, with missing values as null."""
    fields: list[str] = []
    field_indices = []
    for records, column_indices in pages:
        width = len(records[0]) if records else 0
        field_indices.append(
            np.add.outer(column_indices, len(fields) + width * np.arange(len(records)))
        )
        fields.extend(chain.from_iterable(records))
    values = pa.array(fields, pa.string())
    values = pc.if_else(pc.is_in(values, pa.array(["", *missing_tokens])), None, values)
    return [values.take(indices) for indices in np.concatenate(field_indices, axis=1)]


def validate_pages(
    pages: DataFrame, columns: Sequence[str] = SOURCE_COLUMNS
) -> DataFrame:
    """Replace each ``body`` with its record count (``records``) and any error (``problem``)."""

    def validate_page(body: str | None) -> tuple[int, str | None]:
        try:
            return len(read_page(body, columns)[0]), None
        except UnreadablePageError as exc:
            return 0, str(exc)

    def validate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, errors = zip(
                *[validate_page(body.as_py()) for body in batch["body"]], strict=True
            )
            yield (
                batch.drop_columns("body")
                .append_column("records", pa.array(counts, pa.int64()))
                .append_column("problem", pa.array(errors, pa.string()))
            )

    result_fields = [
        StructField("records", LongType()),
        StructField("problem", StringType()),
    ]
    return pages.mapInArrow(
        validate_batches, StructType([*pages.drop("body").schema, *result_fields])
    )


def parse_pages(
    pages: DataFrame,
    schema: StructType = SOURCE_SCHEMA,
    missing_tokens: Sequence[str] = MISSING_TOKENS,
    strict: bool = False,
) -> DataFrame:
    """Parse each ``body`` in a single pass into one summary row plus one row per record.

    The page's other columns pass through to every row. Record rows have ``record_no`` and the
    ``schema`` columns. Summary rows have a null ``record_no``, a count in ``records`` and, for
    unreadable pages, ``problem`` and ``body``. Pages that already have a ``problem`` are not
    parsed. With ``strict``, any ``problem`` fails the job.
    """
    columns = schema.names
    if "problem" not in pages.columns:
        pages = pages.withColumn("problem", F.lit(None).cast("string"))
    raw_schema = (
        StructType(list(pages.schema)).add("records", "long").add("record_no", "long")
    )
    metadata_columns = list(raw_schema.names)
    for name in columns:
        raw_schema.add(name, "string")

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.binary_length(batch["body"]).fill_null(0).to_numpy()
            _, starts = np.unique(
                (np.cumsum(sizes) - sizes) // _BYTES_PER_BATCH, return_index=True
            )
            for start, end in pairwise([*starts, len(batch)]):
                yield _parse_batch(batch[start:end], columns, missing_tokens, strict)

    return conform(
        pages.mapInArrow(parse_batches, raw_schema), schema, metadata_columns
    )


def is_record() -> Column:
    """Return a predicate that is true for :func:`parse_pages` records and false for summaries."""
    return F.col("record_no").isNotNull()


def decode_pages(
    pages: DataFrame,
    keep: Sequence[str],
    schema: StructType = SOURCE_SCHEMA,
    missing_tokens: Sequence[str] = MISSING_TOKENS,
    strict: bool = False,
) -> DataFrame:
    """Parse each ``body`` into records with the ``keep``, ``record_no`` and ``schema`` columns.

    Empty fields and ``missing_tokens`` become null; other text is preserved exactly. An
    unreadable page produces no rows, or fails the job if ``strict`` is set.
    """
    parsed = parse_pages(pages.select(*keep, "body"), schema, missing_tokens, strict)
    return parsed.filter(is_record()).select(*keep, "record_no", *schema.names)


def _parse_batch(
    batch: pa.RecordBatch,
    columns: Sequence[str],
    missing_tokens: Sequence[str],
    strict: bool,
) -> pa.RecordBatch:
    # An all-null record serves as the placeholder for each summary row.
    summary: Page = [[""]], [0] * len(columns)
    pages = []
    errors = batch["problem"].to_pylist()
    counts = np.zeros(len(batch), np.int64)
    for index, body in enumerate(batch["body"]):
        pages.append(summary)
        try:
            if errors[index] is None:
                pages.append(read_page(body.as_py(), columns))
                counts[index] = len(pages[-1][0])
        except UnreadablePageError as exc:
            errors[index] = str(exc)
        if strict and errors[index]:
            page_metadata = batch.drop_columns(["body", "problem"]).to_pylist()[index]
            raise ValueError(f"{errors[index]} in {page_metadata}")

    page_indices = np.repeat(np.arange(len(batch)), counts + 1)
    record_no = (
        np.arange(len(page_indices)) - np.searchsorted(page_indices, page_indices) - 1
    )
    is_readable = np.array([error is None for error in errors])[page_indices]
    arrays = {
        name: batch[name].take(page_indices)
        for name in batch.drop_columns("body").schema.names
    }
    arrays |= {
        "body": batch["body"].take(pa.array(page_indices, mask=is_readable)),
        "problem": pa.array(errors, pa.string()).take(page_indices),
        "records": pa.array(counts[page_indices], mask=record_no >= 0),
        "record_no": pa.array(record_no, mask=record_no < 0),
    }
    arrays |= zip(columns, extract_text_columns(pages, missing_tokens), strict=True)
    return pa.record_batch(arrays).select(
        [*batch.schema.names, "records", "record_no", *columns]
    )
