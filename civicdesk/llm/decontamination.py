"""Find and remove benchmark text in training documents, using only built-in functions.

The benchmark's word windows (n-grams) are broadcast as a hash table. Every document window probes
it during the scan, and hash matches are verified by comparing the words. Only matches are shuffled.
A benchmark too large for one broadcast is partitioned by hash, with one corpus scan per partition.
"""

import math
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicdesk.llm.common.documents import (
    document_key,
    settle,
    text_or_empty,
    with_findings,
    without_documents,
)
from civicdesk.llm.common.expressions import (
    map_span_gaps,
    let,
    lower_ascii,
    merge_spans,
    array_or_empty,
    span,
)
from civicdesk.llm.common.sieve import join_sparse_findings
from civicdesk.operators.dedup import union_pages

WINDOW_WORDS = 10
BROADCAST_BYTES = 256 * 2**20

# All non-alphanumeric ASCII characters. They are listed individually because Java uses a lookup
# table for listed characters, but tests ranges one by one.
_SEPARATORS = "".join(
    rf"\x{code:02x}" for code in range(128) if not chr(code).isalnum()
)
_WORD = f"[^{_SEPARATORS}]+"
# Upper bounds on Spark's memory overhead per string in an array and per row in a hash table.
_ELEMENT_BYTES, _ROW_BYTES = 16, 96


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Add ``n_words``, the contaminated ``hit_spans`` and the matching ``item_ids`` to each row.

    ``benchmark`` has ``item_id`` and ``text``. Matching ignores ASCII punctuation and ASCII case.
    An item shorter than ``window_words`` is a single window, and an item without words has none.
    Spans are word offsets and are merged where they touch. Item ids are distinct, sorted strings;
    an item with a null id matches but isn't listed. Null and empty texts are clean. Duplicate rows
    get the same values.
    """

    def build_report_columns(finding: Column) -> dict[str, Column]:
        return {
            "hit_spans": array_or_empty(finding["spans"]),
            "item_ids": array_or_empty(finding["item_ids"]),
        }

    # Count words before the join, so a report that omits the text column never shuffles it.
    n_words = F.regexp_count(text_or_empty(), F.lit(_WORD)).cast("bigint")
    return join_sparse_findings(
        docs.withColumn("n_words", n_words),
        _find_contaminated_spans(docs, benchmark, window_words, broadcast_bytes),
        partial(with_findings, derive=build_report_columns),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Drop rows flagged by :func:`find_contamination`. Clean rows, including duplicates, are unchanged."""
    findings = _find_contaminated_spans(docs, benchmark, window_words, BROADCAST_BYTES)
    return join_sparse_findings(docs, findings.select("doc"), without_documents)


def remove_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Remove each contaminated word and its trailing separators from the text, keeping all rows.

    Clean and null texts are unchanged.
    """

    def remove_spans(spans: Column) -> Column:
        leading_separators = F.regexp_extract("text", f"^[{_SEPARATORS}]*", 0)
        clean_segments = let(
            F.regexp_extract_all("text", F.lit(f"{_WORD}[{_SEPARATORS}]*"), 0),
            lambda words: map_span_gaps(
                spans,
                F.size(words),
                lambda start, length: F.slice(words, start, length),
            ),
        )
        return F.concat(leading_separators, F.array_join(F.flatten(clean_segments), ""))

    def clean_text(finding: Column) -> dict[str, Column]:
        return {
            "text": F.when(finding.isNull(), F.col("text")).otherwise(
                remove_spans(finding["spans"])
            )
        }

    findings = _find_contaminated_spans(docs, benchmark, window_words, BROADCAST_BYTES)
    return join_sparse_findings(
        docs, findings.select("doc", "spans"), partial(with_findings, derive=clean_text)
    )


def _words() -> Column:
    return F.regexp_extract_all(lower_ascii(text_or_empty()), F.lit(_WORD), 0).alias(
        "words"
    )


def _find_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, window_words: int, broadcast_bytes: int
) -> DataFrame:
    """Return the ``spans`` and ``item_ids`` of each contaminated ``doc``."""
    windows = _benchmark_windows(benchmark, window_words)
    strings = F.concat("window", "item_ids")
    row_bytes = (
        F.octet_length(F.array_join(strings, "")) + F.size(strings) * _ELEMENT_BYTES
    )
    window_stats = windows.agg(
        F.collect_set(F.size("window")), F.sum(row_bytes + _ROW_BYTES)
    )
    lengths, total_bytes = window_stats.first()
    n_parts = math.ceil((total_bytes or 1) / broadcast_bytes)
    matches = [
        settle(
            _find_window_matches(
                docs,
                windows.filter(F.pmod("hash", F.lit(n_parts)) == part),
                sorted(lengths),
            )
        )
        for part in range(n_parts)
    ]
    item_ids = F.array_sort(F.array_distinct(F.flatten(F.collect_set("item_ids"))))
    return (
        union_pages(*matches)
        .groupBy("doc")
        .agg(
            merge_spans(F.collect_set("span")).alias("spans"),
            item_ids.alias("item_ids"),
        )
    )


def _benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return each distinct word ``window`` with its ``hash`` and the ``item_ids`` containing it."""
    starts = F.sequence(
        F.lit(1), F.greatest(F.size("words") - window_words + 1, F.lit(1))
    )
    return settle(
        benchmark.select(F.col("item_id").cast("string"), _words())
        .filter(F.size("words") > 0)
        .withColumn("start", F.explode(starts))
        .groupBy(F.slice("words", F.col("start"), window_words).alias("window"))
        .agg(F.collect_set("item_id").alias("item_ids"))
        .withColumn("hash", F.xxhash64("window"))
    )


def _find_window_matches(
    docs: DataFrame, windows: DataFrame, lengths: list[int]
) -> DataFrame:
    """Return the ``span`` and ``item_ids`` of each occurrence of a benchmark window.

    Whole-stage codegen fuses the scan, both explodes and the join, so no window is materialised.
    """
    start, length = F.col("start"), F.col("length")
    last_start = F.size("words") - length
    candidate = F.slice("words", start + 1, length)
    # An equality predicate would add the words to the join key and hash them on every probe.
    words_match = F.array_contains(F.array("window"), candidate)
    return (
        docs.select(document_key(), _words())
        .withColumn("length", F.explode(F.lit(lengths).cast("array<int>")))
        .withColumn(
            "start",
            F.explode(F.when(last_start >= 0, F.sequence(F.lit(0), last_start))),
        )
        .join(
            F.broadcast(windows), (F.xxhash64(candidate) == F.col("hash")) & words_match
        )
        .select("doc", span(start, start + length).alias("span"), "item_ids")
    )
