"""Suffix sorting using merge sort with prefix-hash comparisons.

Two suffixes are compared at their first differing byte. A binary search over prefix hashes finds
it in logarithmic time, regardless of the length of the longest common prefix (LCP). The order is
then verified against the raw bytes, so a hash collision affects runtime but not correctness.
"""

from collections.abc import Callable
from functools import partial

import numpy as np

from civicdesk.llm.common.batches import sliding_view, run_starts, spread
from civicdesk.llm.common.hashing import PolynomialHasher

# Returns, for each pair of suffixes, whether the first sorts strictly before the second.
Comparator = Callable[[np.ndarray, np.ndarray], np.ndarray]

MIN_DEPTH = 8

_STRIDE = 16
_PAIRS_PER_CHUNK = 2048


def build_suffix_array(
    text: np.ndarray,
    starts: np.ndarray,
    groups: np.ndarray,
    depth: int,
    hasher: PolynomialHasher,
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes at ``starts`` by group, then by their first ``depth`` bytes.

    Return the sorted offsets and a mask of the suffixes that equal the previous one on both keys.
    """
    leading_bytes = sliding_view(text, ">u8")[starts].astype(np.uint64)
    coarse_order = np.lexsort((leading_bytes, groups))
    segment_starts = run_starts(groups[coarse_order], leading_bytes[coarse_order])
    segment_ends = np.append(segment_starts[1:], len(starts))
    tied = np.delete(np.arange(len(starts)), segment_starts)

    strings = sliding_view(text, f"S{depth}")
    suffixes = _mergesort(
        starts[coarse_order],
        segment_starts,
        segment_ends,
        _make_hash_comparator(text, depth, hasher),
    )
    signs = _compare_bytes(strings, suffixes[tied - 1], suffixes[tied])
    if (signs > 0).any() or np.bincount(suffixes).max(initial=0) > 1:
        suffixes = _mergesort(
            starts[coarse_order],
            segment_starts,
            segment_ends,
            partial(_precedes_by_bytes, strings),
        )
        signs = _compare_bytes(strings, suffixes[tied - 1], suffixes[tied])
    is_duplicate = np.zeros(len(starts), bool)
    is_duplicate[tied] = signs == 0
    return suffixes, is_duplicate


def _make_hash_comparator(
    text: np.ndarray, depth: int, hasher: PolynomialHasher
) -> Comparator:
    prefix_hashes = hasher.prefixes(text)

    def precedes(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        scale_a = hasher.inverse_powers[a]
        scale_b = hasher.inverse_powers[b]
        # Substrings starting at a and b have equal hashes if this delta is the same at their ends.
        delta = prefix_hashes[a] * scale_a - prefix_hashes[b] * scale_b
        lcp = np.zeros(len(a), np.int64)
        for power in reversed(range((depth - 1).bit_length())):
            probe = np.minimum(lcp + (1 << power), depth - 1)
            equal = (
                prefix_hashes[a + probe] * scale_a - prefix_hashes[b + probe] * scale_b
                == delta
            )
            lcp = np.where(equal, probe, lcp)
        return text[a + lcp] < text[b + lcp]

    return precedes


def _precedes_by_bytes(strings: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return _compare_bytes(strings, a, b) < 0


def _compare_bytes(strings: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    signs = np.empty(len(a), np.int8)
    for start in range(0, len(a), _PAIRS_PER_CHUNK):
        chunk = slice(start, start + _PAIRS_PER_CHUNK)
        left, right = strings[a[chunk]], strings[b[chunk]]
        signs[chunk] = (left > right).view(np.int8) - (left < right).view(np.int8)
    return signs


def _mergesort(
    items: np.ndarray, starts: np.ndarray, ends: np.ndarray, precedes: Comparator
) -> np.ndarray:
    """Sort every segment ``items[start:end]`` with a vectorized bottom-up merge sort."""
    width = 1
    while (unsorted := ends - starts > width).any():
        starts, ends = starts[unsorted], ends[unsorted]
        segment_idx, pair_idx = spread((ends - starts + width - 1) // (2 * width))
        left = starts[segment_idx] + 2 * width * pair_idx
        right = np.minimum(left + 2 * width, ends[segment_idx])
        items = _merge(items, left, left + width, right, precedes)
        width *= 2
    return items


def _merge(
    items: np.ndarray,
    left: np.ndarray,
    middle: np.ndarray,
    right: np.ndarray,
    precedes: Comparator,
) -> np.ndarray:
    """Merge each pair of sorted runs ``items[left:middle]`` and ``items[middle:right]``.

    Long merges are partitioned into short, independent ones. A binary search finds how many items
    of the left run precede each split point (Odeh et al., "Merge path", 2012).
    """
    pair_idx, chunk_idx = spread((right - left + _STRIDE - 1) // _STRIDE)
    left = left[pair_idx]
    middle = middle[pair_idx]
    right = right[pair_idx]
    offset = chunk_idx * _STRIDE
    low = np.maximum(offset - (right - middle), 0)
    high = np.minimum(offset, middle - left)
    while len(pending := np.flatnonzero(low < high)):
        probe = (low[pending] + high[pending]) // 2
        search_lower = precedes(
            items[middle[pending] + offset[pending] - probe - 1],
            items[left[pending] + probe],
        )
        high[pending[search_lower]], low[pending[~search_lower]] = (
            probe[search_lower],
            probe[~search_lower] + 1,
        )

    merged = items.copy()
    i = left + low
    j = middle + offset - low
    for _ in range(min(_STRIDE, (right - left).max())):
        from_right = i == middle
        to_compare = np.flatnonzero(~from_right & (j < right))
        from_right[to_compare] = precedes(items[j[to_compare]], items[i[to_compare]])
        merged[i + j - middle] = items[np.where(from_right, j, i)]
        i, j = i + ~from_right, j + from_right
        active = (i < middle) | (j < right)
        i = i[active]
        j = j[active]
        middle = middle[active]
        right = right[active]
    return merged
