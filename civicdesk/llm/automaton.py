"""Minimal byte-level deterministic finite automata (DFAs), compiled from regular expressions.

Patterns are parsed with Python's regex parser. Each byte class becomes a position in a Glushkov
NFA, which is converted to a DFA by subset construction and minimised with Moore's algorithm.
Supports literals, character classes, groups, alternation, greedy quantifiers and ASCII ``(?i)``.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from re import _parser as syntax
from typing import Any, NamedTuple

import numpy as np

# This byte never occurs in UTF-8 and no pattern matches it, so it is a safe text delimiter.
SEPARATOR = b"\xff"
# With at most 256 classes of four bytes each, a transition table stays below 64 MB.
MAX_STATES = 2**16

_TEXT_BYTES = frozenset(range(255))
_LANE = 128
_CHUNK = 2**20


@dataclass(frozen=True)
class Automaton:
    """A DFA with initial state 0 and next state ``transitions[state, classes[byte]]``.

    ``accepts[state, n]`` is true if ``state`` is an accepting state for pattern ``n``.
    """

    classes: np.ndarray
    transitions: np.ndarray
    accepts: np.ndarray

    @staticmethod
    def compile(
        patterns: Sequence[str], anywhere: bool = False, backwards: bool = False
    ) -> Automaton:
        """Compile ``patterns`` into a single minimal DFA.

        Matches are anchored at the start unless ``anywhere``. Set ``backwards`` for reversed input.
        """
        builder = _GlushkovBuilder(backwards)
        final_masks = [builder.add_pattern(pattern) for pattern in patterns]
        return builder.determinise(final_masks, anywhere).minimised()

    def minimised(self) -> Automaton:
        """Return the minimal DFA obtained by merging equivalent states."""
        labels = _factorize_rows(self.accepts)
        while True:
            refined_labels = _factorize_rows(
                np.column_stack([labels, labels[self.transitions]])
            )
            if refined_labels.max() == labels.max():
                break
            labels = refined_labels
        states = np.unique(labels, return_index=True)[1]
        return Automaton(
            self.classes, labels[self.transitions[states]], self.accepts[states]
        )

    def matches(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the inclusive end offset and pattern index of every match in ``data``."""
        accepting, state = self.accepts.any(axis=1), 0
        end_offsets = [np.empty(0, np.int64)]
        pattern_ids = [np.empty(0, np.int64)]
        for start in range(0, len(data), _CHUNK):
            states = self._states(data[start : start + _CHUNK], state)
            offsets = np.flatnonzero(accepting.take(states))
            match_indices, chunk_pattern_ids = np.nonzero(self.accepts[states[offsets]])
            end_offsets.append(start + offsets[match_indices])
            pattern_ids.append(chunk_pattern_ids)
            state = states[-1]
        return np.concatenate(end_offsets), np.concatenate(pattern_ids)

    def _states(self, data: np.ndarray, initial_state: int) -> np.ndarray:
        """Return the DFA state after each byte.

        The input is split into lanes that run in lockstep from speculative start states. Each lane
        is then replayed from its actual start state until it converges with the speculative run.
        """
        symbols = self.classes.take(data)
        columns = np.pad(symbols, (0, -len(data) % _LANE)).reshape(-1, _LANE).T.copy()
        table = self.transitions.ravel()
        num_classes = self.transitions.shape[1]
        lane_states = np.empty(columns.shape, table.dtype)
        current = np.zeros(columns.shape[1], table.dtype)
        current[0] = initial_state
        for step, column in enumerate(columns):
            current = lane_states[step] = table.take(current * num_classes + column)
        states = lane_states.T.ravel()[: len(data)]
        offsets = np.arange(_LANE, len(data), _LANE)
        while len(offsets):
            corrected = self.transitions[states[offsets - 1], symbols[offsets]]
            mismatched = corrected != states[offsets]
            states[offsets] = corrected
            offsets = offsets[mismatched & (offsets + 1 < len(data))] + 1
        return states


class _Fragment(NamedTuple):
    """A regex fragment: whether it can be empty, and bitmasks of its first and last positions."""

    optional: bool = True
    first: int = 0
    last: int = 0


class _GlushkovBuilder:
    """Builds a Glushkov NFA. Position 0 is the initial state."""

    def __init__(self, backwards: bool) -> None:
        self._backwards = backwards
        self._follow = [0]
        self._reading = [0] * 256

    def add_pattern(self, pattern: str) -> int:
        """Add a pattern and return a bitmask of its accepting positions."""
        tree = syntax.parse(pattern.encode())
        fragment = self._sequence(tree, tree.state.flags)
        if fragment.optional:
            raise ValueError(f"{pattern!r} matches the empty text.")
        self._follow[0] |= fragment.first
        return fragment.last

    def determinise(self, final_masks: Sequence[int], anywhere: bool) -> Automaton:
        """Build a DFA by subset construction. Bytes matched by the same positions share a class."""
        class_masks = list(dict.fromkeys(self._reading))
        subsets, state_ids, transitions = [1], {1: 0}, []
        for subset in subsets:
            reachable = reduce(
                int.__or__, (self._follow[pos] for pos in _iter_set_bits(subset)), 0
            )
            targets = [reachable & mask | anywhere for mask in class_masks]
            for target in targets:
                if state_ids.setdefault(target, len(subsets)) == len(subsets):
                    subsets.append(target)
            if len(subsets) > MAX_STATES:
                raise ValueError(f"The expressions need more than {MAX_STATES} states.")
            transitions.append([state_ids[target] for target in targets])
        return Automaton(
            np.array([class_masks.index(mask) for mask in self._reading], np.uint8),
            np.array(transitions, np.int32),
            np.array(
                [[bool(subset & mask) for mask in final_masks] for subset in subsets],
                bool,
            ),
        )

    def _sequence(self, nodes: Iterable[tuple[Any, Any]], flags: int) -> _Fragment:
        fragments = [self._node(opcode, value, flags) for opcode, value in nodes]
        return reduce(
            self._chain, fragments[:: -1 if self._backwards else 1], _Fragment()
        )

    def _node(self, opcode: Any, value: Any, flags: int) -> _Fragment:
        if opcode is syntax.SUBPATTERN:
            _, add_flags, del_flags, nodes = value
            return self._sequence(nodes, (flags | add_flags) & ~del_flags)
        if opcode is syntax.BRANCH:
            optional, first, last = zip(
                *[self._sequence(nodes, flags) for nodes in value[1]]
            )
            return _Fragment(any(optional), sum(first), sum(last))
        if opcode is syntax.MAX_REPEAT:
            return self._repeat(*value, flags)
        position_mask = 1 << len(self._follow)
        self._follow.append(0)
        for byte in _byte_class(opcode, value, flags) & _TEXT_BYTES:
            self._reading[byte] |= position_mask
        return _Fragment(False, position_mask, position_mask)

    def _repeat(
        self, min_count: int, max_count: int, nodes: Any, flags: int
    ) -> _Fragment:
        unbounded = max_count is syntax.MAXREPEAT
        copies = [
            self._sequence(nodes, flags)
            for _ in range(max(min_count, 1) if unbounded else max_count)
        ]
        if unbounded:
            self._chain(copies[0], copies[0])
        optional_copies = [copy._replace(optional=True) for copy in copies[min_count:]]
        return reduce(self._chain, copies[:min_count] + optional_copies, _Fragment())

    def _chain(self, left: _Fragment, right: _Fragment) -> _Fragment:
        for pos in _iter_set_bits(left.last):
            self._follow[pos] |= right.first
        return _Fragment(
            left.optional and right.optional,
            left.first | (right.first if left.optional else 0),
            right.last | (left.last if right.optional else 0),
        )


def _byte_class(opcode: Any, value: Any, flags: int) -> frozenset[int]:
    """Return the set of bytes matched by a single-byte syntax tree node."""
    if opcode is syntax.LITERAL or opcode is syntax.RANGE:
        low, high = value if opcode is syntax.RANGE else (value, value)
        chars = bytes(range(low, high + 1))
        return frozenset(chars + chars.swapcase() if flags & re.IGNORECASE else chars)
    if opcode is syntax.NOT_LITERAL:
        return _TEXT_BYTES - _byte_class(syntax.LITERAL, value, flags)
    if opcode is syntax.ANY:
        return _TEXT_BYTES if flags & re.DOTALL else _TEXT_BYTES - frozenset(b"\n")
    if opcode is syntax.CATEGORY:
        escape = next(
            e for e, (_, item) in syntax.CATEGORIES.items() if item == [(opcode, value)]
        )
        return frozenset(b"".join(re.findall(escape.encode(), bytes(_TEXT_BYTES))))
    if opcode is syntax.IN and value[0][0] is syntax.NEGATE:
        return _TEXT_BYTES - _byte_class(opcode, value[1:], flags)
    if opcode is syntax.IN:
        return frozenset().union(*[_byte_class(*item, flags) for item in value])
    raise ValueError(f"A deterministic automaton can't express {opcode}.")


def _iter_set_bits(mask: int) -> Iterator[int]:
    while mask:
        yield mask.bit_length() - 1
        mask ^= 1 << mask.bit_length() - 1


def _factorize_rows(rows: np.ndarray) -> np.ndarray:
    """Encode each distinct row as an integer, in order of first appearance."""
    codes: dict[bytes, int] = {}
    return np.array(
        [codes.setdefault(row.tobytes(), len(codes)) for row in rows], np.int32
    )
