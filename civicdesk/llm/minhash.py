"""Split texts into passages and compute their MinHash LSH bands and exact Jaccard similarity.

A paragraph is a line of text. Its signature is split into bands, and similar paragraphs match in
at least one band with high probability (Broder, 1997). Text pasted into the middle of other
paragraphs leaves them dissimilar, so texts are also split into excerpts at content-defined
positions. Neighbouring excerpts overlap, so they require an exact match. A run of wrapped lines
is also compared as one paragraph, because its duplicates may have different line breaks.
"""

import math
from collections import defaultdict
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from civicdesk.llm.common.batches import (
    flatten_bytes,
    slice_by_size,
    run_starts,
    spread,
)
from civicdesk.llm.common.hashing import PolynomialHasher, minimizers, mix_hashes

_CHUNK_BYTES = 2**16
_LOWER_CASE = np.frombuffer(bytes(range(256)).lower(), np.uint8)
_IS_WORD_BYTE = np.array([not bytes([byte]).isspace() for byte in range(256)])
_SENTENCE_ENDS = np.frombuffer(b".!?", np.uint8)


@dataclass(frozen=True)
class PassageRules:
    """Configuration for passage extraction and matching.

    Paragraphs of any length match when the Jaccard similarity of their ``shingle_words``-word
    shingles reaches ``threshold``; a shorter paragraph is a single shingle. A pair exactly at the
    threshold is found with probability ``recall``, using at most ``hashes`` hash functions.
    Excerpts have ``min_words`` words, and duplicate spans of ``sure_words`` words always share one.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    recall: float = 0.998
    hashes: int = 64
    min_words: int = 30
    sure_words: int = 50

    def __post_init__(self) -> None:
        if not 0 < self.shingle_words <= self.min_words <= self.sure_words:
            raise ValueError(
                "Shingle, shortest and sure lengths must be positive and ascend."
            )
        if not (0 < self.threshold < 1 and 0 < self.recall < 1):
            raise ValueError("Threshold and recall must lie strictly between 0 and 1.")
        self.banding()

    def banding(self) -> tuple[int, int]:
        """Return the most selective band count and rows per band that meet the target recall."""
        for rows in range(self.hashes, 0, -1):
            bands = math.ceil(
                math.log1p(-self.recall) / math.log1p(-(self.threshold**rows))
            )
            if bands * rows <= self.hashes:
                return bands, rows
        raise ValueError(
            f"{self.hashes} hash functions can't reach a recall of {self.recall}."
        )

    def needs_equal(self, word_counts: np.ndarray) -> np.ndarray:
        """Return whether paragraphs with these ``word_counts`` need identical shingle sets to match."""
        n_shingles = np.maximum(word_counts - self.shingle_words + 1, 0)
        return n_shingles / (n_shingles + 1) < self.threshold

    def similar(self, paragraphs: pa.Array) -> np.ndarray:
        """Return an upper-triangular mask of lower-cased paragraph pairs meeting the Jaccard threshold."""
        shingle_ids: defaultdict[bytes, int] = defaultdict(count().__next__)
        shingle_sets = [
            np.fromiter(
                map(shingle_ids.__getitem__, self._shingles(text.as_py())), np.int64
            )
            for text in paragraphs
        ]
        is_shared = np.bincount(np.concatenate(shingle_sets)) > 1
        bit_positions = np.cumsum(is_shared)
        masks = [_to_bitset(bit_positions[ids[is_shared[ids]]]) for ids in shingle_sets]
        intersections = np.zeros((len(shingle_sets), len(shingle_sets)))
        for i, mask in enumerate(masks):
            intersections[i, i:] = [(mask & other).bit_count() for other in masks[i:]]
        sizes = np.array([len(ids) for ids in shingle_sets])
        return (
            intersections / (sizes[:, None] + sizes - intersections) >= self.threshold
        )

    def _shingles(self, text: bytes) -> set[bytes]:
        words = text.split()
        length = min(self.shingle_words, len(words))
        return set(map(b" ".join, zip(*[words[offset:] for offset in range(length)])))


class TokenizedTexts:
    """A batch of binary texts, split into words on ASCII whitespace, with A to Z lower-cased.

    Passages are represented as half-open ``[start, end)`` ranges of word indices.
    """

    def __init__(
        self, texts: pa.Array, rules: PassageRules, hasher: PolynomialHasher
    ) -> None:
        data, self._bounds = flatten_bytes(texts, b"\n")
        word_bounds = np.flatnonzero(np.diff(_IS_WORD_BYTE[data], append=False)) + 1
        self._starts = word_bounds[::2]
        self._ends = word_bounds[1::2]
        line_breaks = np.flatnonzero(data == ord("\n"))
        self._lines = self._starts.searchsorted(np.append(line_breaks, len(data)))
        self._opens_text = np.isin(line_breaks, self._bounds)
        self._data = data
        self._hashes = np.empty(len(self._starts), np.uint64)
        for chunk in slice_by_size(
            np.diff(self._starts, append=len(data)), _CHUNK_BYTES
        ):
            starts = self._starts[chunk]
            ends = self._ends[chunk]
            lowered = _LOWER_CASE[data[starts[0] : ends[-1]]]
            hashes = hasher.stretches(lowered, starts - starts[0], ends - starts[0])
            self._hashes[chunk] = mix_hashes(hashes)
        self._rules, self._polynomial = rules, hasher

    def paragraphs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the word range of each non-blank line and its LSH buckets, one per band."""
        start, end = self._lines[:-1], self._lines[1:]
        start, end = start[end > start], end[end > start]
        return start, end, self._buckets(self._hashes, end - start)

    def wrapped(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the word range and LSH buckets of each run of wrapped lines, treated as one line.

        Wrapped lines are shorter than an excerpt, and at least one ends mid-sentence. A run ends
        at a blank line or at a line less than half as wide as the next, such as a heading.
        """
        start, end = self._lines[:-1], self._lines[1:]
        is_short = (end > start) & (end - start < self._rules.min_words)
        width = np.zeros(len(start), np.int64)
        ends_mid_sentence = np.zeros(len(start), bool)
        byte_end = self._ends[end[is_short] - 1]
        width[is_short] = byte_end - self._starts[start[is_short]]
        ends_mid_sentence[is_short] = ~np.isin(self._data[byte_end - 1], _SENTENCE_ENDS)
        continues = (
            is_short[:-1]
            & is_short[1:]
            & ~self._opens_text[1:]
            & (2 * width[:-1] >= width[1:])
        )
        first_line, last_line = (
            np.flatnonzero(np.diff(continues, prepend=False, append=False))
            .reshape(-1, 2)
            .T
        )
        n_prior_wraps = np.cumsum(ends_mid_sentence) - ends_mid_sentence
        is_wrapped = n_prior_wraps[last_line] > n_prior_wraps[first_line]
        start = start[first_line[is_wrapped]]
        end = end[last_line[is_wrapped]]
        run_ids, offsets = spread(end - start)
        return (
            start,
            end,
            self._buckets(self._hashes[start[run_ids] + offsets], end - start),
        )

    def excerpts(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the lowest-hash excerpt in each ``sure_words`` window, with its hash as the bucket."""
        length = self._rules.min_words
        window_words = self._rules.sure_words
        hashes = self._polynomial.grams(self._hashes, length)
        anchor = minimizers(hashes, window_words - length + 1)
        text_ids, offsets = spread(np.diff(self._starts.searchsorted(self._bounds)))
        anchor = anchor[text_ids[: len(anchor)] == text_ids[window_words - 1 :]]
        # Periodic text selects the same excerpt repeatedly. Half-overlapping excerpts still cover it.
        start = anchor[
            run_starts(hashes[anchor], text_ids[anchor], 2 * offsets[anchor] // length)
        ]
        return start, start + length, hashes[start, None].view(np.int64)

    def locate(self, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return each passage's text index and byte range in that text, with one trailing separator."""
        row = self._bounds.searchsorted(self._starts[start]) - 1
        byte_end = np.minimum(self._ends[end - 1] + 1, self._bounds[row + 1])
        return (
            row,
            self._starts[start] - self._bounds[row] - 1,
            byte_end - self._bounds[row] - 1,
        )

    def _buckets(self, hashes: np.ndarray, word_counts: np.ndarray) -> np.ndarray:
        """Return a row of LSH buckets per paragraph, splitting the word ``hashes`` by ``word_counts``."""
        length = self._rules.shingle_words
        end = np.cumsum(word_counts)
        start = end - word_counts
        is_short = word_counts < length
        shingles = self._polynomial.grams(
            np.append(hashes, np.zeros(length, np.uint64)), length
        )
        shingles[start[is_short]] = self._polynomial.stretches(
            hashes, start[is_short], end[is_short]
        )
        shingles = mix_hashes(shingles).astype(np.uint32)
        shingle_bounds = np.column_stack(
            [start, np.maximum(end - length, start) + 1]
        ).ravel()

        bands, rows = self._rules.banding()
        seeds = mix_hashes(np.arange(1, bands * rows + 1, dtype=np.uint64)).reshape(
            bands, rows
        )
        buckets = np.repeat(seeds[:, :1], len(start), axis=1)
        for (band, _), factor in np.ndenumerate(seeds.astype(np.uint32) | np.uint32(1)):
            min_hashes = np.minimum.reduceat(shingles * factor, shingle_bounds)[::2]
            buckets[band] = mix_hashes(buckets[band] + min_hashes)
        return buckets.T.view(np.int64)


def normalise_passages(passages: pa.Array) -> pa.Array:
    """Tokenize binary ``passages`` as :class:`TokenizedTexts` does and rejoin with single spaces."""
    texts = pc.ascii_lower(passages.cast(pa.string(), safe=False))
    words = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(texts))
    return pc.binary_join(words, " ").cast(pa.binary())


def _to_bitset(bit_positions: np.ndarray) -> int:
    return int.from_bytes(
        np.packbits(np.bincount(bit_positions), bitorder="little").tobytes(), "little"
    )
