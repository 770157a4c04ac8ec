"""Text and span expressions. A span is a struct of a zero-based ``start`` and exclusive ``end``."""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark would otherwise re-evaluate it for each element wherever a lambda references it.
    """
    return F.transform(F.array(value), lambda x: body(x))[0]


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )


def collapse_whitespace(text: Column) -> Column:
    """Replace each run of ASCII whitespace with a single space."""
    # The pattern skips single spaces, which saves a replacement for nearly every word.
    return F.regexp_replace(text, r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")


def count_words(text: Column) -> Column:
    """Count words delimited by ASCII whitespace."""
    return F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("bigint")


def span(start: Column, end: Column) -> Column:
    """Build a span for the half-open interval ``[start, end)``."""
    return F.struct(start.cast("int").alias("start"), end.cast("int").alias("end"))


def array_or_empty(array: Column) -> Column:
    """Replace null with an empty array."""
    return F.coalesce(array, F.array())


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent ``spans`` and return them in sorted order."""

    def merge_sorted(starts: Column, ends: Column) -> Column:
        # With both arrays sorted, there is a gap wherever a start exceeds the previous end.
        new_starts = F.filter(
            starts, lambda x, i: F.coalesce(x > F.get(ends, i - 1), F.lit(True))
        )
        new_ends = F.filter(
            ends, lambda x, i: F.coalesce(x < F.get(starts, i + 1), F.lit(True))
        )
        return F.zip_with(new_starts, new_ends, span)

    return let(
        F.sort_array(spans["start"]),
        lambda starts: let(
            F.sort_array(spans["end"]), lambda ends: merge_sorted(starts, ends)
        ),
    )


def total_length(spans: Column) -> Column:
    """Sum the lengths of ``spans``."""
    zero = F.lit(0).cast("bigint")
    return F.aggregate(spans, zero, lambda acc, x: acc + x["end"] - x["start"])


def map_span_gaps(
    spans: Column, length: Column, func: Callable[[Column, Column], Column]
) -> Column:
    """Apply ``func(position, length)`` to each gap around the sorted, disjoint ``spans``.

    Positions are 1-based, as ``substring`` and ``slice`` expect.
    """
    starts = F.array_prepend(spans["end"], 0)
    ends = F.array_append(spans["start"], length)
    return F.zip_with(starts, ends, lambda start, end: func(start + 1, end - start))


def replace_spans(data: Column, spans: Column, replacement: str = "") -> Column:
    """Replace sorted, disjoint ``spans`` in a string or binary column and return a string."""

    def extract_gaps(text: Column) -> Column:
        return map_span_gaps(
            spans,
            F.length(text),
            lambda pos, length: F.substring(text, pos, length).cast("string"),
        )

    return F.array_join(let(data, extract_gaps), replacement)
