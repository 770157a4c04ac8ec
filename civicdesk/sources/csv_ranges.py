"""Parallel splitting of large CSV files into pages at record boundaries.

Spark's input splits start at a line boundary, but that line may be inside a quoted field. Each
chunk of lines is therefore scanned twice, assuming it starts outside and then inside quotes. A
sequential pass over just the scan summaries resolves each chunk's quote state and record offset.
A record that spans multiple chunks is then assigned to the page in which it starts.
"""

import re
import sys
from codecs import BOM_UTF8
from collections.abc import Iterator
from itertools import chain, islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from civicdesk.operators.joins import join_lookup
from civicdesk.operators.projection import explode_rows
from civicdesk.storage.scratch import materialize, release

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BYTES_PER_CHUNK = 2**15
_SPLITS_PER_BATCH = 10_000

# A field is quoted only if its first byte is a quote. Quotes after the closing quote are literal.
_FIELD_PATTERN = rb'(?:"[^"]*+(?:""[^"]*+)*+"|(?!"))[^,\n]*+'
_RECORD_PATTERN = re.compile(_FIELD_PATTERN + rb"(?:," + _FIELD_PATTERN + rb")*+\n")
_EMPTY_LINES_PATTERN = re.compile(rb"(?:\r?\n)*+")

_CHUNK_KEY_FIELDS = {"file": pa.string(), "start": pa.int64(), "chunk": pa.int64()}
_SCAN_RESULT_TYPE = pa.struct(
    [("head", pa.int64()), ("records", pa.int64()), ("open", pa.bool_())]
)
_SIZE_FIELDS = {"file_size": pa.int64(), "size": pa.int64()}
_CHUNK_SCHEMA = pa.schema(
    _CHUNK_KEY_FIELDS
    | _SIZE_FIELDS
    | {"outside": _SCAN_RESULT_TYPE, "inside": _SCAN_RESULT_TYPE, "body": pa.binary()}
)
_SPLIT_SCHEMA = pa.schema(
    _CHUNK_KEY_FIELDS
    | dict.fromkeys(["head", "end", "head_page", "own_page"], pa.int64())
)


def split_into_pages(lines: DataFrame) -> DataFrame:
    """Group text ``lines``, read with LF as the only line separator, into CSV pages.

    Each page has its source ``file``, a ``body`` that starts with the file's header, and the index
    of its ``first_record`` in the file. A file is valid if and only if all of its pages are.
    """
    chunks = materialize(
        lines.select(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("start"),
            F.col("_metadata.file_size").alias("file_size"),
            F.col("value").cast("binary").alias("line"),
        ).mapInArrow(_iter_chunk_batches, from_arrow_schema(_CHUNK_SCHEMA))
    )
    summaries = (
        chunks.drop("body").repartition("file").sortWithinPartitions(*_CHUNK_KEY_FIELDS)
    )
    head_size, end = F.col("head"), F.col("end")
    fragments = explode_rows(
        {"page": F.col("head_page"), "piece": F.substring("body", 1, head_size)},
        {
            "page": F.col("own_page"),
            "piece": F.substring("body", head_size + 1, end - head_size),
        },
    )
    sorted_fragments = F.sort_array(
        F.collect_list(F.struct("start", "chunk", "piece"))
    )["piece"]
    pages = materialize(
        chunks.join(
            summaries.mapInArrow(_iter_split_batches, from_arrow_schema(_SPLIT_SCHEMA)),
            list(_CHUNK_KEY_FIELDS),
        )
        .select(*_CHUNK_KEY_FIELDS, fragments)
        .where(F.col("page").isNotNull())
        .groupBy("file", "page")
        .agg(
            F.array_join(sorted_fragments.cast("array<string>"), "")
            .cast("binary")
            .alias("body")
        )
    )
    release(chunks)

    # A page's number is the count of preceding records, including the header.
    page = F.col("page")
    headers = pages.where(page == 0).mapInArrow(
        _iter_header_batches, "file string, header binary"
    )
    body = F.when(page == 0, F.col("body")).otherwise(F.concat("header", "body"))
    return join_lookup(pages, materialize(headers), "file", "page").select(
        "file",
        F.greatest(page - 1, F.lit(0)).alias("first_record"),
        body.cast("string").alias("body"),
    )


def _scan_chunk(body: bytes, in_quotes: bool) -> dict[str, int | bool]:
    """Scan a chunk for record boundaries, given its initial quote state.

    Return the number of leading bytes that continue an earlier record (``head``), the number of
    ``records`` that start in the chunk, and whether it ends inside quotes (``open``).
    """
    head_size = 0
    if in_quotes:
        if not (match := _RECORD_PATTERN.match(b'"' + body)):
            return {"head": len(body), "records": 0, "open": True}
        head_size = match.end() - 1
    offset, record_count = head_size, 0
    while (offset := _EMPTY_LINES_PATTERN.match(body, offset).end()) < len(body):
        record_count += 1
        if not (match := _RECORD_PATTERN.match(body, offset)):
            break
        offset = match.end()
    return {"head": head_size, "records": record_count, "open": offset < len(body)}


def _iter_chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    chunk_no = 0
    for batch in filter(len, batches):
        sizes = pc.binary_length(batch["line"]).to_numpy() + 1
        buckets = (np.cumsum(sizes) - sizes) // _BYTES_PER_CHUNK
        keys = np.stack(
            [batch["file"].dictionary_encode().indices, batch["start"], buckets]
        )
        chunk_starts = np.flatnonzero(np.diff(keys, prepend=-1).any(axis=0))
        chunks = batch.drop_columns("line").take(chunk_starts).to_pylist()
        for chunk, (start, end) in zip(
            chunks, pairwise([*chunk_starts, len(batch)]), strict=True
        ):
            body = b"\n".join([*batch["line"][start:end].to_pylist(), b""])
            chunk |= {"chunk": chunk_no, "size": len(body), "body": body}
            chunk |= {
                "outside": _scan_chunk(body, False),
                "inside": _scan_chunk(body, True),
            }
            chunk_no += 1
        yield pa.RecordBatch.from_pylist(chunks, _CHUNK_SCHEMA)


def _compute_splits(summaries: Iterator[dict]) -> Iterator[dict]:
    """Assign each chunk's head and remainder to pages. ``summaries`` must be in file order."""
    file = None
    for chunk, next_chunk in pairwise(chain(summaries, [{"file": None}])):
        if is_first_chunk := chunk["file"] != file:
            file = chunk["file"]
            in_quotes = False
            page = 0
            record_count = 0
            size = 0
        scan = chunk["inside" if in_quotes else "outside"]
        end = chunk["size"]
        size += end
        # An LF was appended to every line, but the file may not end in one. Spark skips the BOM.
        if next_chunk["file"] != file and chunk["file_size"] in (
            size - 1,
            size - 1 + len(BOM_UTF8),
        ):
            end -= 1
        split = {name: chunk[name] for name in _CHUNK_KEY_FIELDS} | {
            "head": min(scan["head"], end),
            "end": end,
        }
        split |= {"head_page": page if in_quotes else None, "own_page": None}
        if scan["records"] or is_first_chunk:
            split["own_page"] = page = record_count
        yield split
        in_quotes = scan["open"]
        record_count = record_count + scan["records"]


def _iter_split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    splits = _compute_splits(
        chain.from_iterable(batch.to_pylist() for batch in batches)
    )
    while rows := list(islice(splits, _SPLITS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(rows, _SPLIT_SCHEMA)


def _iter_header_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        bodies = batch["body"].to_pylist()
        matches = [
            _RECORD_PATTERN.match(body, _EMPTY_LINES_PATTERN.match(body).end())
            for body in bodies
        ]
        headers = pa.array(
            [match[0] if match else b"" for match in matches], pa.binary()
        )
        yield batch.select(["file"]).append_column("header", headers)
