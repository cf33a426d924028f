"""Vectorized fuzzy matching using a lexicon trie intersected with Levenshtein automata."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import NamedTuple

import numpy as np

NO_TERM = -1
MASK_SIGNS = "*@$"

_DEAD, _START, _UNKNOWN = 0, 1, -1
_ROOT, _STRICT_ROOT = 0, 1
_SUBSTITUTE_CHARS = "0123456789" + MASK_SIGNS


class Term(NamedTuple):
    """A word, or a prefix if `is_stem` is set, matched within an edit distance of `max_edits`.

    With `is_strict`, the only allowed edit is replacing a letter with a digit or mask character.
    """

    text: str
    max_edits: int = 0
    is_stem: bool = False
    is_strict: bool = False


class FuzzyLexicon:
    """Matches each word to the nearest term within that term's allowed Levenshtein distance.

    A state of the product automaton is the set of trie nodes reachable from the input so far, each
    with its minimum edit count. States and transitions are built lazily and cached in a table, so a
    word costs one lookup per character until it reaches the dead state. The first character must
    match or be a digit or mask character, since a different letter usually means a different word.
    """

    def __init__(self, terms: Sequence[Term]) -> None:
        self._terms = terms
        alphabet = sorted(
            map(ord, set(_SUBSTITUTE_CHARS).union(*(term.text for term in terms)))
        )
        self._symbols = np.zeros(max(alphabet) + 2, np.int32)
        self._symbols[alphabet] = np.arange(1, len(alphabet) + 1)
        self._stand_ins = set(self._symbols[list(map(ord, _SUBSTITUTE_CHARS))].tolist())

        self._children: list[dict[int, int]] = [{}, {}]
        self._allowed = [0, 0]
        self._ending = [[], []]
        self._takes_any_edit = [False, False]
        for term_id, term in enumerate(terms):
            self._insert(term_id, term)

        self._states: list[tuple] = []
        self._numbers: dict[tuple, int] = {}
        self._moves = np.full((64, len(alphabet) + 1), _UNKNOWN, np.int32)
        self._outcomes = np.zeros((64, 2), np.int32)
        self._state({}, ())
        self._state({_ROOT: 0, _STRICT_ROOT: 0}, ())

    def match(
        self, code_points: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the matching term index (or `NO_TERM`) and edit distance for each word.

        Words are the non-empty slices `code_points[start:end]`. Ties resolve to the first term.
        """
        final_states = np.full(len(starts), _DEAD, np.int32)
        active = np.arange(len(starts))
        positions = starts
        states = np.full(len(starts), _START)
        # Past the longest term only a stem can match, so further characters cannot affect the result.
        for _ in range(
            max((len(t.text) + t.max_edits for t in self._terms), default=0) + 1
        ):
            states = self._step(
                states, self._symbols.take(code_points[positions], mode="clip")
            )
            final_states[active] = states
            pending = np.flatnonzero((states != _DEAD) & (positions + 1 < ends[active]))
            active = active[pending]
            positions = positions[pending] + 1
            states = states[pending]
        return self._outcomes[final_states, 1], self._outcomes[final_states, 0]

    def _insert(self, term_id: int, term: Term) -> None:
        node = _STRICT_ROOT if term.is_strict else _ROOT
        self._allowed[node] = max(self._allowed[node], term.max_edits)
        for char in term.text:
            node = self._children[node].setdefault(
                self._symbols[ord(char)], len(self._children)
            )
            if node == len(self._children):
                self._children.append({})
                self._allowed.append(0)
                self._ending.append([])
                self._takes_any_edit.append(not term.is_strict)
            self._allowed[node] = max(self._allowed[node], term.max_edits)
        self._ending[node].append(term_id)

    def _step(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        next_states = self._moves[states, symbols]
        cache_misses = np.flatnonzero(next_states == _UNKNOWN)
        states = states[cache_misses]
        symbols = symbols[cache_misses]
        for state, symbol in set(zip(states.tolist(), symbols.tolist())):
            next_state = self._follow(*self._states[state], symbol)
            self._moves[state, symbol] = next_state
        next_states[cache_misses] = self._moves[states, symbols]
        return next_states

    def _follow(
        self,
        nodes: Iterable[tuple[int, int]],
        stems: Iterable[tuple[int, int]],
        symbol: int,
    ) -> int:
        edits_by_node: dict[int, int] = {}
        is_substitute = symbol in self._stand_ins

        def visit(node: int, edits: int) -> None:
            if edits < edits_by_node.get(node, self._allowed[node] + 1):
                edits_by_node[node] = edits
                if self._takes_any_edit[node]:
                    for skipped_child in self._children[node].values():
                        visit(skipped_child, edits + 1)

        for node, edits in nodes:
            if self._takes_any_edit[node] or (
                node == _ROOT and (is_substitute or edits)
            ):
                visit(node, edits + 1)
            for expected, child in self._children[node].items():
                masks_letter = is_substitute and expected not in self._stand_ins
                if self._takes_any_edit[node] or masks_letter or expected == symbol:
                    visit(child, edits + int(expected != symbol))
        return self._state(edits_by_node, stems)

    def _state(self, nodes: dict[int, int], stems: Iterable[tuple[int, int]]) -> int:
        matches = [
            (edits, term_id)
            for node, edits in nodes.items()
            for term_id in self._ending[node]
            if edits <= self._terms[term_id].max_edits
        ]
        stems = {
            *stems,
            *((edits, i) for edits, i in matches if self._terms[i].is_stem),
        }
        key = (frozenset(nodes.items()), frozenset(stems))
        if key not in self._numbers:
            state = self._numbers[key] = len(self._states)
            self._states.append(key)
            if state == len(self._moves):
                self._moves = np.vstack(
                    (self._moves, np.full_like(self._moves, _UNKNOWN))
                )
                self._outcomes = np.vstack((self._outcomes, self._outcomes))
            self._outcomes[state] = min([*matches, *stems], default=(0, NO_TERM))
        return self._numbers[key]
