"""URL allowlist and blocklist filtering with glob rules, using a bit-parallel automaton.

Each rule symbol maps to one bit in an array of 64-bit words. For each input byte, the state is
shifted and masked with the symbols that accept that byte, while wildcards keep their bits set (the
Shift-And algorithm of Baeza-Yates and Gonnet, 1992). A single pass over a URL therefore evaluates
all rules without backtracking. No shuffle is required.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicdesk.llm.common.batches import flatten_bytes
from civicdesk.llm.common.documents import with_struct_fields
from civicdesk.llm.common.expressions import lower_ascii

Verdict = Literal["allow", "block"]

# The masks take 64 bytes per rule symbol, so this caps the broadcast at 64 MB.
MAX_SYMBOLS = 2**20

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
# Delimiter between host and path; neither can contain this character.
_END_OF_HOST = "#"
_WORDS_PER_CHUNK = 2**17


@dataclass(frozen=True)
class UrlRule:
    """A rule that matches a host and its subdomains when the URL path starts with ``path``.

    In both ``host`` and ``path``, ``*`` matches any sequence of characters and ``?`` matches one.
    """

    verdict: Verdict
    host: str
    path: str = ""

    @property
    def name(self) -> str:
        """The rule's display name in the output."""
        return self.host + self.path


def classify_urls(
    pages: DataFrame, rules: Sequence[UrlRule], default: Verdict = "allow"
) -> DataFrame:
    """Add the ``host`` and ``path`` of each ``url``, the matched ``rule`` and the ``verdict``.

    The host follows the first ``://`` and is ASCII-lowercased; the path ends before ``?`` or ``#``.
    Both are empty if the URL is null or has no ``://``. The longest matching rule takes precedence,
    with ties resolved in favor of block rules, then by list order. If none matches, ``rule`` is
    null and the verdict is ``default``. Each row is classified independently, regardless of its
    length or ID.
    """
    ranked_rules = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != "block")
    )
    decisions = [{"rule": rule.name, "verdict": rule.verdict} for rule in ranked_rules]
    decision_type = pa.struct({"rule": pa.string(), "verdict": pa.string()})
    outcomes = pa.array([*decisions, {"verdict": default}], decision_type)
    automaton = GlobAutomaton(ranked_rules)

    @F.arrow_udf("rule string, verdict string")
    def classify_batch(urls: pa.Array) -> pa.Array:
        return outcomes.take(automaton.first_match(urls))

    url = F.coalesce(F.col("url"), F.lit(""))
    host, path = (F.regexp_extract(url, _HOST_AND_PATH, group) for group in (1, 2))
    parsed = pages.withColumns({"host": lower_ascii(host), "path": path})
    canonical_url = F.concat(F.lit("."), "host", F.lit(_END_OF_HOST), "path")
    return with_struct_fields(parsed, classify_batch(canonical_url.cast("binary")))


def filter_allowed_pages(
    pages: DataFrame, rules: Sequence[UrlRule], default: Verdict = "allow"
) -> DataFrame:
    """Return the rows that :func:`classify_urls` allows, unchanged."""
    classified = classify_urls(
        pages.select(F.struct("*").alias("page"), "url"), rules, default
    )
    return classified.filter(F.col("verdict") == "allow").select("page.*")


class GlobAutomaton:
    """Matches ``.host#path`` against all rules at once."""

    def __init__(self, rules: Sequence[UrlRule]) -> None:
        patterns = [_rule_to_glob(rule) for rule in rules]
        num_symbols = sum(map(len, patterns))
        if num_symbols > MAX_SYMBOLS:
            raise ValueError(
                f"The rules have {num_symbols} symbols; at most {MAX_SYMBOLS} fit."
            )
        num_words = num_symbols // 64 + 1
        self._enter, self._stay = np.zeros((2, 256, num_words), np.uint64)
        self._initial, self._final = np.zeros((2, num_words), np.uint64)
        self._rules = len(rules)
        self._rule_of_bit = np.zeros(64 * num_words, np.int64)
        bit = 0
        for rule_idx, pattern in enumerate(patterns):
            self._initial[bit // 64] |= _bit_mask(bit)
            for entry_bytes, loop_bytes in _states(pattern):
                self._enter[entry_bytes, bit // 64] |= _bit_mask(bit)
                self._stay[loop_bytes, bit // 64] |= _bit_mask(bit)
                bit += 1
            self._final[(bit - 1) // 64] |= _bit_mask(bit - 1)
            self._rule_of_bit[bit - 1] = rule_idx

    def first_match(self, urls: pa.Array) -> np.ndarray:
        """Return the index of each URL's first matching rule, or the rule count if none matches."""
        data, offsets = flatten_bytes(urls)
        lengths = np.diff(offsets)
        longest_first = np.argsort(-lengths)
        matches = np.full(len(urls), self._rules)
        chunk_size = max(_WORDS_PER_CHUNK // len(self._final), 1)
        for start in range(0, len(urls), chunk_size):
            chunk = longest_first[start : start + chunk_size]
            accepted = self._run(data, offsets[chunk], lengths[chunk]) & self._final
            matched_rows = np.flatnonzero(accepted.any(axis=1))
            word_idx = (accepted[matched_rows] != 0).argmax(axis=1)
            bits = accepted[matched_rows, word_idx]
            lowest_set_bit = np.bitwise_count(~bits & (bits - np.uint64(1)))
            matches[chunk[matched_rows]] = self._rule_of_bit[
                64 * word_idx + lowest_set_bit
            ]
        return matches

    def _run(
        self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Scan all URLs in lockstep and return their final states.

        ``lengths`` must be sorted in descending order.
        """
        states = np.tile(self._initial, (len(starts), 1))
        active_counts = np.searchsorted(-lengths, -np.arange(lengths[0]))
        for position, count in enumerate(active_counts.tolist()):
            state = states[:count]
            byte = data[starts[:count] + position]
            shifted = state << np.uint64(1)
            shifted[:, 1:] |= state[:, :-1] >> np.uint64(63)
            state &= self._stay[byte]
            state |= shifted & self._enter[byte]
        return states


def _rule_to_glob(rule: UrlRule) -> bytes:
    return b"*." + rule.host.encode().lower() + f"{_END_OF_HOST}{rule.path}*".encode()


def _bit_mask(bit: int) -> np.uint64:
    return np.uint64(1 << bit % 64)


def _states(pattern: bytes) -> Iterator[tuple[list[int], list[int]]]:
    """Yield the incoming-transition bytes and self-loop bytes for each state of a pattern."""
    wildcard_bytes = [byte for byte in range(256) if byte != ord(_END_OF_HOST)]
    entry_bytes, loop_bytes = [], []
    for symbol in pattern:
        if symbol == ord("*"):
            loop_bytes = wildcard_bytes
            continue
        yield entry_bytes, loop_bytes
        if symbol == ord("?"):
            # Match one UTF-8 character: a leading byte followed by any continuation bytes.
            entry_bytes = [byte for byte in wildcard_bytes if not 0x80 <= byte < 0xC0]
            loop_bytes = list(range(0x80, 0xC0))
        else:
            entry_bytes, loop_bytes = [symbol], []
    yield entry_bytes, loop_bytes
