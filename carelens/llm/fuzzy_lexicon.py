"""Fuzzy-match terms using the product of a lexicon trie and a Levenshtein automaton.

Each state is the set of trie nodes reachable from the input so far, each with its minimum edit
distance. The DFA is built lazily (Schulz and Mihov, 2002). Once transitions are cached, matching a
word costs one table lookup per character, regardless of the lexicon's size.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from carelens.llm.batches import run_offsets, to_string_array

# A trailing wildcard marks a term as a stem, which matches any word with that exact prefix.
WILDCARD = "*"

# Minimum term lengths for allowing one edit and two edits, respectively.
EDIT_LENGTH_THRESHOLDS = (4, 8)
MAX_EDITS = len(EDIT_LENGTH_THRESHOLDS)

NO_TERM = -1

_DEAD, _START, _UNKNOWN = 0, 1, -1


def edits_allowed(term: str) -> int:
    if term.endswith(WILDCARD):
        return 0
    return sum(len(term) >= length for length in EDIT_LENGTH_THRESHOLDS)


class FuzzyLexicon:
    """Match words to terms, preferring fewer edits, then whole words over stems, then longer terms."""

    def __init__(self, terms: Sequence[str]):
        self._terms = terms
        chars = sorted({char for term in terms for char in term.removesuffix(WILDCARD)})
        self._alphabet = np.array([ord(char) for char in chars] or [0], np.uint32)
        self._children: list[dict[int, int]] = [{}]
        self._edits_below = [0]
        self._words: dict[int, int] = {}
        self._stems: dict[int, int] = {}
        symbols = {char: symbol for symbol, char in enumerate(chars)}
        for term_id, term in enumerate(terms):
            node = self._insert(
                [symbols[char] for char in term.removesuffix(WILDCARD)], term
            )
            (self._stems if term.endswith(WILDCARD) else self._words).setdefault(
                node, term_id
            )

        self._numbers: dict[tuple, int] = {}
        self._states: list[tuple] = []
        # The last column of the transition table handles characters outside the alphabet.
        self._moves = np.full((2, len(self._alphabet) + 1), _UNKNOWN, np.int32)
        self._matches = np.zeros((2, 2), np.int32)
        self._state({}, NO_TERM)
        self._state({0: 0}, NO_TERM)

    def match(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's matching term index (or `NO_TERM`) and its edit distance."""
        lengths = pc.utf8_length(words).to_numpy()
        code_points = np.frombuffer(
            "".join(to_string_array(words)).encode("utf-32-le"), "<u4"
        )
        offsets = run_offsets(lengths)
        states = np.full(len(words), _START, np.int32)
        active, position = np.flatnonzero(lengths), 0
        while len(active):
            prev_states = states[active]
            states[active] = self._step(
                prev_states, code_points[offsets[active] + position]
            )
            position += 1
            # A state only transitions to itself once it has left the trie, so it is a sink state.
            can_advance = (states[active] != prev_states) & (states[active] != _DEAD)
            active = active[can_advance & (lengths[active] > position)]
        return self._matches[states, 0], self._matches[states, 1]

    def _insert(self, symbols: list[int], term: str) -> int:
        path = [0]
        for symbol in symbols:
            path.append(
                self._children[path[-1]].setdefault(symbol, len(self._children))
            )
            if path[-1] == len(self._children):
                self._children.append({})
                self._edits_below.append(0)
        for node in path:
            self._edits_below[node] = max(self._edits_below[node], edits_allowed(term))
        return path[-1]

    def _step(self, states: np.ndarray, code_points: np.ndarray) -> np.ndarray:
        symbols = np.searchsorted(self._alphabet, code_points)
        symbols[self._alphabet.take(symbols, mode="clip") != code_points] = len(
            self._alphabet
        )
        uncached = self._moves[states, symbols] == _UNKNOWN
        for state, symbol in set(
            zip(states[uncached].tolist(), symbols[uncached].tolist(), strict=True)
        ):
            next_state = self._follow(state, symbol)
            self._moves[state, symbol] = next_state
        return self._moves[states, symbols]

    def _follow(self, state: int, symbol: int) -> int:
        positions, stem_id = self._states[state]
        distances: dict[int, int] = {}
        for node, edits in positions:
            self._reach(distances, node, edits + 1)
            for expected, child in self._children[node].items():
                self._reach(distances, child, edits + (expected != symbol))
        return self._state(distances, stem_id)

    def _reach(self, distances: dict[int, int], node: int, edits: int) -> bool:
        improved = edits < distances.get(node, self._edits_below[node] + 1)
        if improved:
            distances[node] = edits
        return improved

    def _state(self, distances: dict[int, int], stem_id: int) -> int:
        """Get or create the state id for these nodes' epsilon closure (skipped term characters)."""
        stack = list(distances)
        while stack:
            node = stack.pop()
            if distances[node] == 0:
                stem_id = self._stems.get(node, stem_id)
            for child in self._children[node].values():
                if self._reach(distances, child, distances[node] + 1):
                    stack.append(child)
        key = (tuple(sorted(distances.items())), stem_id)
        if key not in self._numbers:
            if len(self._states) == len(self._moves):
                self._moves = np.vstack(
                    [self._moves, np.full_like(self._moves, _UNKNOWN)]
                )
                self._matches = np.vstack([self._matches, self._matches])
            self._matches[len(self._states)] = self._best_match(distances, stem_id)
            self._numbers[key] = len(self._states)
            self._states.append(key)
        return self._numbers[key]

    def _best_match(self, distances: dict[int, int], stem_id: int) -> tuple[int, int]:
        terminals = (
            (distances[node], self._words[node])
            for node in distances.keys() & self._words.keys()
        )
        candidates = [
            (edits, -len(self._terms[term_id]), term_id)
            for edits, term_id in terminals
            if edits <= edits_allowed(self._terms[term_id])
        ]
        if stem_id != NO_TERM:
            candidates.append((0, 1, stem_id))
        edits, _, term_id = min(candidates, default=(0, 0, NO_TERM))
        return term_id, edits
