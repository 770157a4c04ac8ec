"""Remove long duplicate substrings from a corpus using a partitioned suffix array.

Only the first ``min_bytes`` of each suffix are compared. Suffixes are bucketed by their anchor, the
minimizer (n-gram with the smallest hash) of those bytes, so equal suffixes share a bucket. Adjacent
suffixes usually share an anchor too, and are shuffled together as one run of bytes. Runs whose
anchor occurs only once can't contain duplicates and are filtered out first. The remaining suffixes
are sorted within each bucket, where duplicates show up as equal adjacent entries.

A bucket too large for one task is sorted in blocks. The distinct suffixes of each block then go
through another pass with longer anchors, until only equal suffixes share a bucket.

Duplicate word sequences are found the same way, with word hashes as the symbols instead of bytes
and suffixes starting only at symbol boundaries.
"""

from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicdesk.llm.common.batches import (
    Batches,
    split_batches_by_bytes,
    flatten_bytes,
    slice_by_size,
    run_starts,
    build_output_schema,
    spread,
    align_batches_to_groups,
)
from civicdesk.llm.common.documents import (
    KEY_TYPE,
    document_key,
    settle,
    text_bytes,
    with_findings,
)
from civicdesk.llm.common.expressions import (
    replace_spans,
    merge_spans,
    array_or_empty,
    span,
)
from civicdesk.llm.common.hashing import PolynomialHasher, minimizers, mix_hashes
from civicdesk.llm.suffix_sort import MIN_DEPTH, build_suffix_array
from civicdesk.operators.joins import salted_join
from civicdesk.storage.scratch import release

MIN_BYTES = 400
MIN_WORDS = 50
BLOCK_BYTES = 2**20

_PIECE_TYPE = f"struct<doc: {KEY_TYPE}, start: bigint, size: int>"
_SUFFIXES_PER_CHUNK = 2**15
_SORT_CHUNK_SIZE = 2**19
_HASH_CHUNK_SIZE = 2**17
_MAX_RUN_LENGTH = 1024
_WORD_WIDTH = 8
_IS_WORD_BYTE = np.array([not bytes([byte]).isspace() for byte in range(256)])


def remove_repeated_strings(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    block_bytes: int = BLOCK_BYTES,
    min_words: int | None = None,
) -> DataFrame:
    """Add ``removed_spans`` for duplicate substrings and ``kept_bytes``, the remaining UTF-8 text.

    A byte is removed if it is part of a ``min_bytes`` substring that also occurs elsewhere, in the
    same text or another. All occurrences are removed, so no tie-breaking is needed, and duplicate
    rows count as separate occurrences. Spans are byte offsets and may split a character. Nothing is
    removed from null, empty or short texts. A task sorts about ``block_bytes`` of a bucket at once;
    this setting does not affect the result.

    A duplicate passage can be missed if its words are short or its line breaks differ. If
    ``min_words`` is set, ``repeated_word_spans`` also reports every passage of that many words that
    occurs elsewhere, whether removed or not. These spans are word offsets; words are split on ASCII
    whitespace and compared by 64-bit hash.
    """
    if min_bytes < MIN_DEPTH or block_bytes < 4 * min_bytes:
        raise ValueError(
            f"Strings need {MIN_DEPTH} bytes or more, and a block room for four."
        )
    if min_words is not None and (
        min_words < 2 or block_bytes < 4 * _WORD_WIDTH * min_words
    ):
        raise ValueError("Passages need two words or more, and a block room for four.")
    texts = docs.select(document_key(), text_bytes().alias("bytes"))
    findings = _find_repeated_spans(texts, min_bytes, 1, block_bytes).toDF(
        "doc", "spans"
    )
    if min_words is not None:
        word_hashes = texts.mapInArrow(
            _hash_word_batches, build_output_schema(texts, "doc", "bytes binary")
        )
        word_spans = _find_repeated_spans(
            word_hashes, min_words, _WORD_WIDTH, block_bytes
        )
        findings = findings.join(
            word_spans.toDF("doc", "repeated_word_spans"), "doc", "full"
        )

    return with_findings(
        docs,
        settle(findings),
        lambda finding: {
            "removed_spans": array_or_empty(finding["spans"]),
            "kept_bytes": replace_spans(
                text_bytes(), array_or_empty(finding["spans"])
            ).cast("binary"),
            **{name: array_or_empty(finding[name]) for name in findings.columns[2:]},
        },
    )


def _find_repeated_spans(
    texts: DataFrame, depth: int, width: int, block_bytes: int
) -> DataFrame:
    """Return the spans covered by duplicate ``depth``-symbol sequences, per ``doc`` that has any.

    Each symbol is ``width`` bytes of the ``bytes`` column, and spans are symbol offsets.
    """
    segments = texts.select("doc", F.lit(0).alias("start"), "bytes")
    max_anchor_offset, passes = depth * 3 // 4, []
    while not passes or not segments.isEmpty():
        passes.append(
            _sort_pass(segments, depth, depth - max_anchor_offset, width, block_bytes)
        )
        segments = passes[-1].filter(F.col("bytes").isNotNull()).drop("end")
        max_anchor_offset //= 16

    duplicates = reduce(DataFrame.union, passes).filter(F.col("bytes").isNull())
    spans = merge_spans(
        F.collect_set(span(F.col("start") / width, F.col("end") / width))
    )
    return duplicates.groupBy("doc").agg(spans)


def _sort_pass(
    segments: DataFrame, depth: int, gram: int, width: int, block_bytes: int
) -> DataFrame:
    """Sort the suffixes of ``segments``, each holding ``bytes`` of a ``doc`` from offset ``start``.

    Each output row is a span: a duplicate if ``bytes`` is null, or a segment for the next pass.
    ``depth`` and ``gram`` are measured in symbols, and row offsets in bytes.
    """
    segment_key = (
        F.struct("doc", "start", F.length("bytes")).cast(_PIECE_TYPE).alias("piece")
    )
    keyed = segments.filter(F.length("bytes") >= depth * width).select(
        segment_key, "bytes"
    )
    runs = settle(
        keyed.mapInArrow(
            partial(_anchor_batches, depth=depth, gram=gram, width=width),
            build_output_schema(
                keyed, "piece", "offset long, size long, bucket long, anchors long"
            ),
        )
    )
    buckets = runs.groupBy("bucket").agg(
        F.sum("anchors").alias("all_anchors"),
        F.least(F.ceil(F.sum("size") / block_bytes), F.count("*")).alias("blocks"),
    )
    candidates = settle(
        salted_join(runs, buckets.filter(F.col("all_anchors") > 1), ["bucket"], "piece")
        .groupBy("piece")
        .agg(
            F.collect_set(F.struct("offset", "size", "bucket", "blocks")).alias("runs"),
            F.count("*").alias("asked"),
        )
    )
    release(runs)
    return settle(
        _extract_runs(keyed, candidates)
        .repartition("bucket", "block")
        .sortWithinPartitions("bucket", "block")
        .mapInArrow(
            partial(_sort_batches, depth=depth * width, width=width),
            build_output_schema(segments, "doc", "start long, end long, bytes binary"),
        )
    )


def _extract_runs(segments: DataFrame, candidates: DataFrame) -> DataFrame:
    """Extract each candidate run's bytes. Runs shared by duplicate rows are extracted once."""
    return (
        segments.dropDuplicates(["piece"])
        .join(candidates, "piece")
        .select(
            "piece",
            "bytes",
            (F.col("asked") / F.size("runs")).alias("rows"),
            F.inline("runs"),
        )
        .select(
            "bucket",
            F.pmod(F.xxhash64("piece", "offset"), "blocks").alias("block"),
            "blocks",
            "rows",
            "piece.doc",
            (F.col("piece.start") + F.col("offset")).alias("start"),
            F.substring("bytes", F.col("offset") + 1, F.col("size")).alias("bytes"),
        )
    )


def _hash_word_batches(batches: Batches) -> Batches:
    """Replace each text's ``bytes`` with its concatenated word hashes."""
    hasher = PolynomialHasher()
    for batch in split_batches_by_bytes(batches, "bytes", _HASH_CHUNK_SIZE):
        data, bounds = flatten_bytes(batch["bytes"], b" ")
        word_bounds = np.flatnonzero(np.diff(_IS_WORD_BYTE[data], append=False)) + 1
        starts, ends = word_bounds[::2], word_bounds[1::2]
        # Add 1 to every byte so that trailing zero bytes still affect a word's hash.
        hashes = mix_hashes(hasher.stretches(data + np.uint16(1), starts, ends))
        hashed_texts = [
            doc_hashes.tobytes()
            for doc_hashes in np.split(hashes, starts.searchsorted(bounds[1:-1]))
        ]
        yield pa.record_batch(
            {"doc": batch["doc"], "bytes": pa.array(hashed_texts, pa.binary())}
        )


def _anchor_batches(batches: Batches, depth: int, gram: int, width: int) -> Batches:
    hasher = PolynomialHasher()
    for batch in batches:
        data, bounds = flatten_bytes(batch["bytes"])
        data, bounds = data.view(f"u{width}"), bounds // width
        chunk_runs = [
            _find_anchored_runs(data, bounds, chunk_start, depth, gram, hasher)
            for chunk_start in range(0, len(data) - depth + 1, _SUFFIXES_PER_CHUNK)
        ]
        row, offset, size, bucket, anchor_counts = np.concatenate(chunk_runs, axis=1)
        yield pa.record_batch(
            [
                batch["piece"].take(row),
                offset * width,
                size * width,
                bucket,
                anchor_counts,
            ],
            ["piece", "offset", "size", "bucket", "anchors"],
        )


def _find_anchored_runs(
    data: np.ndarray,
    bounds: np.ndarray,
    chunk_start: int,
    depth: int,
    gram: int,
    hasher: PolynomialHasher,
) -> np.ndarray:
    """Return the row, offset, size, bucket and anchor count of each run in a chunk of ``data``.

    In periodic text the same n-gram is selected as the anchor repeatedly. Such a run has an anchor
    count above one, which indicates that it may contain duplicates within itself.
    """
    hashes = hasher.grams(
        data[chunk_start : chunk_start + _SUFFIXES_PER_CHUNK + depth - 1], gram
    )
    anchors = minimizers(hashes, depth - gram + 1)
    chunk_bounds = bounds[
        bounds.searchsorted(chunk_start) : bounds.searchsorted(
            chunk_start + len(anchors) + depth
        )
    ]
    # Also split runs at the start of each text and where its suffixes become shorter than depth.
    splits = np.concatenate(
        [
            run_starts(anchors),
            chunk_bounds - chunk_start,
            chunk_bounds - chunk_start - depth + 1,
        ]
    )
    splits = np.unique(splits[(splits >= 0) & (splits < len(anchors))])
    bucket = hashes[anchors[splits]].view(np.int64)
    row = bounds.searchsorted(chunk_start + splits, "right") - 1
    in_bounds = chunk_start + splits + depth <= bounds[row + 1]

    run_idx = run_starts(
        row, in_bounds, bucket, (chunk_start + splits - bounds[row]) // _MAX_RUN_LENGTH
    )
    offset = chunk_start + splits[run_idx] - bounds[row[run_idx]]
    size = np.diff(splits[run_idx], append=len(anchors)) + depth - 1
    anchor_counts = np.diff(run_idx, append=len(splits))
    return np.stack([row[run_idx], offset, size, bucket[run_idx], anchor_counts])[
        :, in_bounds[run_idx]
    ]


def _sort_batches(batches: Batches, depth: int, width: int) -> Batches:
    hasher = PolynomialHasher()
    for batch, bounds in align_batches_to_groups(batches, ["bucket", "block"]):
        sizes = np.add.reduceat(
            pc.binary_length(batch["bytes"]).to_numpy(), bounds[:-1]
        )
        for chunk in slice_by_size(sizes, _SORT_CHUNK_SIZE):
            block_ids, _ = spread(np.diff(bounds[chunk.start : chunk.stop + 1]))
            runs = batch[bounds[chunk.start] : bounds[chunk.stop]]
            yield from _sort_blocks(runs, block_ids, depth, width, hasher)


def _sort_blocks(
    runs: pa.RecordBatch,
    block_ids: np.ndarray,
    depth: int,
    width: int,
    hasher: PolynomialHasher,
) -> Batches:
    """Yield the duplicates in each block of ``runs``, and next-pass segments for split buckets.

    A suffix starts every ``width`` bytes, and only its first ``depth`` bytes are compared.
    """
    dedup_keys = (
        block_ids * len(runs) + runs["bytes"].dictionary_encode().indices.to_numpy()
    )
    _, distinct_rows, inverse = np.unique(
        dedup_keys, return_index=True, return_inverse=True
    )
    is_duplicate = np.bincount(inverse, runs["rows"].to_numpy())[inverse] > 1
    duplicate_rows = np.flatnonzero(is_duplicate)
    sizes = pc.binary_length(runs["bytes"]).to_numpy()
    yield _build_span_batch(
        runs, duplicate_rows, np.zeros_like(duplicate_rows), sizes[duplicate_rows]
    )

    is_split = runs["blocks"].to_numpy() > 1
    needs_sort = np.isin(block_ids, block_ids[is_split | ~is_duplicate])
    distinct_rows = distinct_rows[needs_sort[distinct_rows]]
    text, bounds = flatten_bytes(runs["bytes"].take(distinct_rows))
    run_idx, suffix_idx = spread((np.diff(bounds) - depth) // width + 1)
    offset = suffix_idx * width
    starts = bounds[run_idx] + offset
    row = distinct_rows[run_idx]
    suffixes, equals_previous = build_suffix_array(
        text, starts, block_ids[row], depth, hasher
    )

    def merge_into_spans(
        suffix_starts: np.ndarray, row_mask: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        is_selected = np.zeros(len(text), bool)
        is_selected[suffix_starts] = True
        indices = np.flatnonzero(is_selected[starts] & row_mask[row])
        span_starts = run_starts(starts[indices] - np.arange(len(indices)) * width)
        size = (np.diff(span_starts, append=len(indices)) - 1) * width + depth
        return row[indices[span_starts]], offset[indices[span_starts]], size

    yield _build_span_batch(
        runs,
        *merge_into_spans(
            suffixes[equals_previous | np.roll(equals_previous, -1)], ~is_duplicate
        ),
    )
    yield _build_span_batch(
        runs, *merge_into_spans(suffixes[~equals_previous], is_split), with_bytes=True
    )


def _build_span_batch(
    runs: pa.RecordBatch,
    row: np.ndarray,
    offset: np.ndarray,
    size: np.ndarray,
    with_bytes: bool = False,
) -> pa.RecordBatch:
    start = runs["start"].to_numpy()[row] + offset
    content = pa.nulls(len(row), pa.binary())
    if with_bytes:
        data, bounds = flatten_bytes(runs["bytes"])
        byte_ranges = zip((bounds[row] + offset).tolist(), size.tolist(), strict=True)
        content = pa.array(
            [data[pos : pos + length].tobytes() for pos, length in byte_ranges],
            pa.binary(),
        )
    columns = {
        "doc": runs["doc"].take(row),
        "start": start,
        "end": start + size,
        "bytes": content,
    }
    return pa.record_batch(columns)
