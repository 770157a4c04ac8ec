"""Language identification using prediction by partial matching (PPM).

Each language has a tree of byte contexts. A byte is encoded in the longest context in which it was
observed, after an escape from every longer one, using method C with exclusions (Moffat, 1990). The
model is static, so a text has an exact code length in each language, and the shortest determines
the prediction (Teahan, 2000). Spark counts the contexts of a bounded sample; scoring needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicdesk.functions.columns import map_lookup
from civicdesk.llm.common.batches import (
    Batches,
    flatten_bytes,
    sliding_view,
    run_starts,
)
from civicdesk.llm.common.documents import text_bytes, text_or_empty, with_struct_fields

UNDETERMINED = "und"
ORDER = 4
SAMPLE_BYTES = 8 * 2**20
MAX_LANGUAGES = 1000
MIN_SCORE = 0.65

# This byte never occurs in UTF-8. It pads the contexts at the start of a text and is not encoded.
_START = 0xFF
_PADDING = bytes([_START]) * 7
_ALPHABET = 255
_CHUNK = 2**21
_SAMPLING_RANGE = 2**40
# Code lengths are summed as fixed-point integers, so results don't depend on batch boundaries.
_UNITS_PER_BIT = 2**24


def train_language_model(
    labelled: DataFrame, order: int = ORDER, sample_bytes: int = SAMPLE_BYTES
) -> LanguageModel:
    """Train on the ``text`` and ``lang`` of ``labelled``, with contexts of up to ``order`` bytes.

    ``sample_bytes`` is split equally between languages. Each quota is filled with whole, distinct
    texts in hash order, and the last text may exceed it. This bounds the size of the model, which
    is broadcast. Rows with a null label or a null or empty text are ignored.
    """
    if not 0 <= order < len(_PADDING):
        raise ValueError(f"The order must lie between 0 and {len(_PADDING) - 1}.")
    texts = labelled.select(F.col("lang").cast("string"), text_bytes().alias("text"))
    valid_texts = texts.where(F.col("lang").isNotNull() & (F.length("text") > 0))
    languages, sample = _sample_training_texts(valid_texts, sample_bytes)
    ngram_counts = (
        sample.mapInArrow(
            partial(_count_ngrams, order=order), "language long, gram long, n long"
        )
        .groupBy("language", "gram")
        .sum("n")
        .toArrow()
    )
    language_ids, ngrams, counts = (
        column.to_numpy() for column in ngram_counts.columns
    )
    masks = [language_ids == language_id for language_id in range(len(languages))]
    return LanguageModel(
        languages,
        order,
        [ContextTree(ngrams[mask], counts[mask], order) for mask in masks],
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, its ``score`` and the code length in ``bits_per_byte`` to each row.

    The score is the text's likelihood in that language, normalised over all languages. Ties go to
    the first language by name. Null, empty and letterless texts get ``und``, score 0 and a null code
    length, as do all texts if the model has no languages. Predictions depend only on the row's text.
    """
    return with_struct_fields(docs, _language_prediction(model))


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Iterable[str] | None = None,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Return the unchanged rows predicted as one of ``languages`` with at least ``min_score``.

    ``languages`` defaults to all trained languages. A text that its best language can't compress
    is dropped regardless of score. If the model has no languages, only letterless texts are dropped.
    """
    if not model.languages:
        return docs.where(_has_letter())
    prediction = _language_prediction(model)
    allowed_languages = list(model.languages if languages is None else languages)
    is_confident = (prediction["score"] >= min_score) & (
        prediction["bits_per_byte"] < 8
    )
    return docs.where(prediction["lang_pred"].isin(allowed_languages) & is_confident)


@dataclass(frozen=True)
class LanguageModel:
    """A PPM model with one context tree per language, sorted by language name."""

    languages: list[str]
    order: int
    trees: list[ContextTree]

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the code length in bits of each of the binary ``texts`` in each language."""
        data, bounds = flatten_bytes(texts, _PADDING)
        scaled_bits = np.zeros((len(texts), len(self.trees)), np.int64)
        for offset, ngrams in _iter_ngram_chunks(data, self.order):
            inverse, unique_ngrams = pd.factorize(ngrams, sort=True)
            chunk_bounds = np.clip(bounds - offset, 0, len(ngrams))
            text_ids = np.flatnonzero(np.diff(chunk_bounds))
            for language_id, tree in enumerate(self.trees):
                cost = np.rint(tree.bits(unique_ngrams) * _UNITS_PER_BIT).astype(
                    np.int64
                )
                scaled_bits[text_ids, language_id] += np.add.reduceat(
                    cost.take(inverse), chunk_bounds[text_ids]
                )
        return scaled_bits / _UNITS_PER_BIT


class ContextTree:
    """One language's contexts, stored by level from the longest to the empty context.

    An n-gram is a context followed by a byte, packed into an integer with that byte least significant.
    """

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray, order: int) -> None:
        self._levels = [
            _ContextLevel(ngrams, counts, depth) for depth in range(order, -1, -1)
        ]
        for level, lower_level in pairwise([*self._levels, None]):
            level.exclude_from(lower_level)

    def bits(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length of each n-gram's last byte, given the preceding bytes."""
        total = np.zeros(len(ngrams))
        escaping = np.flatnonzero(ngrams & 0xFF != _START)
        for level in self._levels:
            suffixes = ngrams[escaping] & level.mask
            indices, found = _search_keys(level.grams, suffixes)
            total[escaping[found]] += level.symbol_bits[indices[found]]
            escaping = escaping[~found]
            indices, found = _search_keys(level.contexts, suffixes[~found] >> 8)
            total[escaping[found]] += level.escape_bits[indices[found]]
        return total


class _ContextLevel:
    """All contexts of one length. A context's escape count is its number of distinct next bytes."""

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray, depth: int) -> None:
        self.mask = 256 ** (depth + 1) - 1
        self.grams, inverse = np.unique(ngrams & self.mask, return_inverse=True)
        counts = np.bincount(inverse, counts)
        self._firsts = run_starts(self.grams >> 8)
        self.contexts = self.grams[self._firsts] >> 8
        n_distinct = np.diff(self._firsts, append=len(self.grams))
        context_totals = np.add.reduceat(counts, self._firsts) + n_distinct
        self.symbol_bits = np.log2(np.repeat(context_totals, n_distinct) / counts)
        self.escape_bits = np.log2(context_totals / n_distinct)

    def exclude_from(self, lower_level: _ContextLevel | None) -> None:
        """Adjust each escape cost for the bytes it excludes at the next lower level.

        Below the empty context, all remaining bytes are equally likely.
        """
        if lower_level is None:
            self.escape_bits += np.log2(max(_ALPHABET - len(self.grams), 1))
        else:
            indices = np.searchsorted(lower_level.grams, self.grams & lower_level.mask)
            excluded_probability = np.add.reduceat(
                np.exp2(-lower_level.symbol_bits[indices]), self._firsts
            )
            self.escape_bits += np.log2(1 - excluded_probability)


def _search_keys(
    keys: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    indices = np.minimum(np.searchsorted(keys, queries), len(keys) - 1)
    return indices, keys[indices] == queries


def _iter_ngram_chunks(
    data: np.ndarray, order: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield ``(offset, ngrams)`` chunks of the n-grams ending at each byte of the padded texts."""
    windows = sliding_view(data, ">i8")
    for start in range(0, len(windows), _CHUNK):
        yield start + len(_PADDING), windows[start : start + _CHUNK] & 256 ** (
            order + 1
        ) - 1


def _sample_training_texts(
    texts: DataFrame, sample_bytes: int
) -> tuple[list[str], DataFrame]:
    """Return the sorted languages and the sampled ``text`` rows with their ``language`` index."""
    size = F.length("text")
    sample_key = F.pmod(F.xxhash64("text"), F.lit(_SAMPLING_RANGE))
    distinct = texts.select(
        "lang", sample_key.alias("draw"), size.alias("size")
    ).distinct()
    totals = (
        distinct.groupBy("lang")
        .agg(F.sum("size"), F.min("draw"))
        .take(MAX_LANGUAGES + 1)
    )
    if len(totals) > MAX_LANGUAGES:
        raise ValueError(f"The labels name more than {MAX_LANGUAGES} languages.")
    languages = sorted(lang for lang, _, _ in totals)
    quota = max(sample_bytes // max(len(languages), 1), 1)
    # Pre-filter to about twice the quota, which bounds each language's window partition below.
    cutoffs = {
        lang: max(min(2 * quota, total) * _SAMPLING_RANGE // total, min_key)
        for lang, total, min_key in totals
    }
    cumulative_bytes = F.sum(size).over(
        Window.partitionBy("lang").orderBy(sample_key, "text")
    )
    language_id = map_lookup(
        "lang", {lang: index for index, lang in enumerate(languages)}
    )
    return languages, (
        texts.where(sample_key <= map_lookup("lang", cutoffs))
        .distinct()
        .withColumn("before", cumulative_bytes - size)
        .where(F.col("before") < quota)
        .select(language_id.alias("language"), "text")
    )


def _count_ngrams(batches: Batches, order: int) -> Batches:
    for batch in batches:
        language_ids = batch["language"].to_numpy()
        for language_id in np.unique(language_ids):
            data, _ = flatten_bytes(
                batch["text"].filter(language_ids == language_id), _PADDING
            )
            for _, ngrams in _iter_ngram_chunks(data, order):
                unique_ngrams, n = np.unique(
                    ngrams[ngrams & 0xFF != _START], return_counts=True
                )
                yield pa.record_batch(
                    {
                        "language": np.full(len(n), language_id),
                        "gram": unique_ngrams,
                        "n": n,
                    }
                )


def _has_letter() -> Column:
    return text_or_empty().rlike(r"\p{L}")


def _language_prediction(model: LanguageModel) -> Column:
    @F.arrow_udf("lang_pred string, score double, bits_per_byte double")
    def identify(texts: pa.Array) -> pa.Array:
        return _predict_batch(model, texts)

    return identify(F.when(_has_letter(), text_bytes()).otherwise(F.lit(b"")))


def _predict_batch(model: LanguageModel, texts: pa.Array) -> pa.Array:
    sizes = np.diff(flatten_bytes(texts)[1])
    is_unknown = (sizes == 0) | (not model.languages)
    bits = model.code_lengths(texts) if model.languages else np.zeros((len(texts), 1))
    min_bits = bits.min(axis=1)
    labels = pa.array([*model.languages, UNDETERMINED])
    return pa.StructArray.from_arrays(
        [
            labels.take(
                np.where(is_unknown, len(model.languages), bits.argmin(axis=1))
            ),
            pa.array(
                np.where(
                    is_unknown, 0.0, 1 / np.exp2(min_bits[:, None] - bits).sum(axis=1)
                )
            ),
            pa.array(min_bits / np.maximum(sizes, 1), mask=is_unknown),
        ],
        ["lang_pred", "score", "bits_per_byte"],
    )
