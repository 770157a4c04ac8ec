"""Detect credentials in text using one deterministic finite automaton (DFA) for all rules.

The combined DFA scans each batch once in reverse to find every offset where a match of any rule
starts. The cost of this scan is independent of the number of rules. Only the matches are rescanned,
to find their end offsets. No shuffle is required.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicdesk.llm.automaton import SEPARATOR, Automaton
from civicdesk.llm.common.batches import flatten_bytes
from civicdesk.llm.common.documents import unique_column_name, text_bytes
from civicdesk.llm.common.expressions import replace_spans, merge_spans


@dataclass(frozen=True)
class SecretRule:
    """A rule that detects secrets as leftmost-longest, non-overlapping matches of ``pattern``.

    A match that doesn't also fully match ``confirm`` is discarded, but still consumes its input.
    """

    kind: str
    pattern: str
    confirm: str | None = None


def _build_prefixed_rule(
    kind: str, prefix: str, char_class: str, min_length: int
) -> SecretRule:
    """Build a rule for ``prefix`` plus a value. Length is checked later to limit DFA states."""
    return SecretRule(
        kind, f"{prefix}{char_class}+", confirm=f"{prefix}{char_class}{{{min_length},}}"
    )


_ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?"""
_URL_SAFE = "[A-Za-z0-9_-]"

BASE_RULES = (
    _build_prefixed_rule("assign", _ASSIGNMENT, "[A-Za-z0-9+/_.=-]", 8),
    SecretRule("access", "AKIA[A-Z0-9]{12,}"),
    SecretRule("hex", "[0-9a-f]{32,}"),
)
# Published formats of common keys and tokens.
DEFAULT_RULES = (
    *BASE_RULES,
    _build_prefixed_rule("github", "(gh[oprsu]|github_pat)_", r"\w", 36),
    _build_prefixed_rule("gitlab", "glpat-", _URL_SAFE, 20),
    _build_prefixed_rule("google", "AIza", _URL_SAFE, 35),
    _build_prefixed_rule("slack", "xox[abprs]-", _URL_SAFE, 20),
    _build_prefixed_rule("stripe", "[rs]k_live_", r"\w", 24),
    SecretRule("jwt", rf"eyJ{_URL_SAFE}+\.eyJ{_URL_SAFE}+\.{_URL_SAFE}+"),
    SecretRule(
        "private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----([\r\n]+[A-Za-z0-9+/=]+)*"
    ),
    SecretRule("url_password", r"://[^\s:/@]+:[^\s:/@]+@"),
)


def find_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = DEFAULT_RULES
) -> DataFrame:
    """Add a ``secrets`` column with the ``kind``, ``start`` and ``end`` of every match in the text.

    Offsets are in code points, and the end is exclusive. Matches are sorted by start, then by rule
    order; matches of different rules may overlap. Null and empty texts have no matches.
    Each row is scanned independently, regardless of its length or id.
    """
    return docs.withColumn("secrets", _secret_matches(rules))


def redact_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = DEFAULT_RULES, mask: str = "[SECRET]"
) -> DataFrame:
    """Replace each merged span of secrets with ``mask``. Other texts and nulls are unchanged."""
    secrets_col = unique_column_name(docs, "secrets")
    text, matches = F.col("text"), F.col(secrets_col)
    masked = F.when(
        F.size(matches) > 0, replace_spans(text, merge_spans(matches), mask)
    ).otherwise(text)
    scanned = docs.withColumn(secrets_col, _secret_matches(rules))
    return scanned.withColumn("text", masked).drop(secrets_col)


def _secret_matches(rules: Sequence[SecretRule]) -> Column:
    scanner = SecretScanner(rules)

    @F.arrow_udf("array<struct<kind: string, start: int, end: int>>")
    def scan(texts: pa.Array) -> pa.Array:
        return scanner.scan(texts)

    return scan(text_bytes())


class SecretScanner:
    """Scans Arrow arrays of text against a compiled set of rules."""

    def __init__(self, rules: Sequence[SecretRule]) -> None:
        self._kinds = pa.array([rule.kind for rule in rules], pa.string())
        self._starts = Automaton.compile(
            [r.pattern for r in rules], anywhere=True, backwards=True
        )
        self._ends = [_LongestMatcher(rule.pattern) for rule in rules]
        self._confirmations = [
            rule.confirm and _LongestMatcher(rule.confirm) for rule in rules
        ]

    def scan(self, texts: pa.Array) -> pa.Array:
        """Return the list of secrets for each element of the binary array ``texts``."""
        data, bounds = flatten_bytes(texts, SEPARATOR)
        start, rule_idx, end = (
            np.array(sorted(self._matches(data)), np.int64).reshape(-1, 3).T
        )
        text_start = bounds[np.searchsorted(bounds, start) - 1] + len(SEPARATOR)
        char_base, char_start, char_end = _to_code_point_offsets(
            data, np.stack([text_start, start, end])
        )
        offsets = [
            pa.array(offset - char_base, pa.int32())
            for offset in (char_start, char_end)
        ]
        matches = pa.StructArray.from_arrays(
            [self._kinds.take(rule_idx), *offsets], ["kind", "start", "end"]
        )
        return pa.ListArray.from_arrays(
            pa.array(np.searchsorted(start, bounds), pa.int32()), matches
        )

    def _matches(self, data: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Yield ``(start, rule_idx, end)`` for each match, with offsets in bytes."""
        reverse_offsets, rule_indices = self._starts.matches(data[::-1])
        for rule_idx in np.unique(rule_indices).tolist():
            starts = len(data) - 1 - reverse_offsets[rule_indices == rule_idx][::-1]
            validator, i = self._confirmations[rule_idx], 0
            while i < len(starts):
                start = int(starts[i])
                end = start + self._ends[rule_idx].length(data[start:])
                if not validator or validator.length(data[start:end]) == end - start:
                    yield start, rule_idx, end
                i = starts.searchsorted(end)


class _LongestMatcher:
    """Finds a pattern's longest anchored match by running its DFA until the dead state."""

    def __init__(self, pattern: str) -> None:
        automaton = Automaton.compile([pattern])
        self._next = automaton.transitions[:, automaton.classes].tolist()
        self._accepts = automaton.accepts[:, 0].tolist()
        self._dead = self._next[0][ord(SEPARATOR)]

    def length(self, data: np.ndarray) -> int:
        state = longest = 0
        for bytes_read, byte in enumerate(data.data, 1):
            state = self._next[state][byte]
            if state == self._dead:
                break
            if self._accepts[state]:
                longest = bytes_read
        return longest


def _to_code_point_offsets(data: np.ndarray, byte_offsets: np.ndarray) -> np.ndarray:
    """Convert ``byte_offsets`` in the UTF-8 ``data`` to code point offsets."""
    unique_offsets, inverse = np.unique(byte_offsets, return_inverse=True)
    # Viewed as int8, UTF-8 continuation bytes are the values below -64.
    counts = [
        np.count_nonzero(chunk >= -64)
        for chunk in np.split(data.view(np.int8), unique_offsets)[:-1]
    ]
    return np.cumsum(counts, dtype=np.int64)[inverse].reshape(byte_offsets.shape)
