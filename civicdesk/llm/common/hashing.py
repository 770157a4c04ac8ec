"""Polynomial rolling hashes and content-defined anchors (minimizers)."""

import numpy as np

_BASE = 0x9E3779B97F4A7C13
_POSITION_BITS = np.uint64(0xFFFFFFFF)


class PolynomialHasher:
    """Hashes a slice as the sum of ``symbol * base ** position``, modulo ``2 ** 64``.

    Once a sequence's prefix hashes are computed, any slice can be hashed in constant time.
    """

    def __init__(self, base: int = _BASE) -> None:
        self._base = base
        self._powers = self.inverse_powers = np.empty(0, np.uint64)

    def prefixes(self, symbols: np.ndarray) -> np.ndarray:
        """Return the hash of every prefix of ``symbols``, starting with the empty prefix."""
        self._extend_to(len(symbols) + 1)
        hashes = np.zeros(len(symbols) + 1, np.uint64)
        np.cumsum(symbols * self._powers[1 : len(hashes)], out=hashes[1:])
        return hashes

    def stretches(
        self, symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return the hash of ``symbols[start:end]`` for each (start, end) pair."""
        prefixes = self.prefixes(symbols)
        return (prefixes[ends] - prefixes[starts]) * self.inverse_powers[starts]

    def grams(self, symbols: np.ndarray, length: int) -> np.ndarray:
        """Return the hash of every n-gram of ``length`` symbols."""
        prefixes = self.prefixes(symbols)
        differences = prefixes[length:] - prefixes[:-length]
        return differences * self.inverse_powers[: len(differences)]

    def _extend_to(self, count: int) -> None:
        if count > len(self._powers):
            self._powers = _powers(self._base, count + count // 4)
            self.inverse_powers = _powers(
                pow(self._base, -1, 2**64), count + count // 4
            )


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply avalanche bit mixing so that hashes do not cancel out when summed."""
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(_BASE)
    return hashes ^ (hashes >> np.uint64(29))


def minimizers(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the leftmost minimum in each sliding window of ``width`` hashes.

    Identical windows select the same relative offset (Schleimer, Wilkerson and Aiken, "Winnowing",
    2003). Only the upper 32 bits of each hash are used; the lower 32 bits store the index.
    """
    minima = (hashes & ~_POSITION_BITS) | np.arange(len(hashes), dtype=np.uint64)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        minima = np.minimum(minima[:-step], minima[step:])
        current_width += step
    return (minima & _POSITION_BITS).view(np.int64)


def _powers(base: int, count: int) -> np.ndarray:
    factors = np.full(count, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors, out=factors)
