"""Text templates with optional and variable parts, compiled into one word-level automaton.

In the markup, `[...]` is optional, `{...|...}` matches one of its alternatives, and `<name:8>`
matches any one to eight words. Groups may nest. All other words are required and must match
exactly, ignoring ASCII case, punctuation and whitespace.
"""

import re
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from macrofeeds.llm.texts import TokenizedTexts

_MARKUP_TOKEN_PATTERN = re.compile(
    r"<[\w ]+:(\d+)>|[\[\]{}|]|[0-9A-Za-z\x80-\U0010ffff]+"
)
_CLOSING_BRACKETS = {"[": "]", "{": "}"}
_UNKNOWN_WORD_ID = 0
_DEAD_STATE = 0


class _NfaState(NamedTuple):
    """An NFA state that consumes `word` (any word if None) and moves to the states in `then`."""

    word: int | None
    then: frozenset[int]


class Matches(NamedTuple):
    """Parallel arrays of each match's template index and [start, end) range in the word array."""

    templates: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


class Automaton:
    """A lazy DFA that matches any of `templates`, built on demand by subset construction.

    The first `len(templates)` NFA states are the accepting states, one per template.
    """

    def __init__(self, templates: Sequence[str]) -> None:
        self._n_templates = len(templates)
        self._vocabulary: dict[str, int] = {"": _UNKNOWN_WORD_ID}
        self._steps = [_NfaState(None, frozenset())] * len(templates)
        start_states = [
            self._compile(markup, index) for index, markup in enumerate(templates)
        ]
        self._subsets: list[frozenset[int]] = [frozenset()]
        self._subset_numbers = {frozenset(): _DEAD_STATE}
        self._moves: dict[tuple[int, int], int] = {}
        self._start = self._number(frozenset().union(*start_states))

    def find(self, words: TokenizedTexts) -> Matches:
        """Return the longest match of each template at each word, sorted by start position.

        Matches never cross text boundaries. A match attempt starts at every word, and all active
        attempts advance together.
        """
        vocab = pa.array(list(self._vocabulary), words.strings.type)
        word_ids = (
            pc.index_in(words.strings, vocab).fill_null(_UNKNOWN_WORD_ID).to_numpy()
        )
        first_states = np.array(
            [self._move(self._start, word_id) for word_id in range(len(vocab))]
        )
        starts = np.flatnonzero((first_states != _DEAD_STATE)[word_ids])
        text_ends = words.bounds[np.searchsorted(words.bounds, starts, "right")]
        states, length = first_states[word_ids[starts]], 1
        ends: dict[tuple[int, int], int] = {}
        while len(starts):
            for state in np.unique(states).tolist():
                for template in self._subsets[state].intersection(
                    range(self._n_templates)
                ):
                    ends.update(
                        {
                            (pos, template): pos + length
                            for pos in starts[states == state]
                        }
                    )
            is_active = (states != _DEAD_STATE) & (starts + length < text_ends)
            starts, text_ends = starts[is_active], text_ends[is_active]
            transition_keys, inverse = np.unique(
                states[is_active] * len(vocab) + word_ids[starts + length],
                return_inverse=True,
            )
            next_states = [
                self._move(*divmod(key, len(vocab))) for key in transition_keys.tolist()
            ]
            states, length = np.array(next_states, np.int64)[inverse], length + 1
        rows = [
            (template, start, end) for (start, template), end in sorted(ends.items())
        ]
        return Matches(*np.array(rows, np.int64).reshape(-1, 3).T)

    def _compile(self, markup: str, accept_state: int) -> frozenset[int]:
        """Compile a template into NFA states from right to left and return its start states."""
        frontier = frozenset([accept_state])
        stack: list[tuple[str, frozenset[int], frozenset[int]]] = []
        for match in reversed(list(_MARKUP_TOKEN_PATTERN.finditer(markup))):
            token, max_words = match[0], match[1]
            if token in ("]", "}"):
                stack.append(
                    (token, frontier, frontier if token == "]" else frozenset())
                )
            elif token in ("|", "[", "{"):
                if not stack or stack[-1][0] != _CLOSING_BRACKETS.get(
                    token, stack[-1][0]
                ):
                    raise ValueError(f"Misplaced {token} in the template {markup!r}")
                closing_bracket, exit_states, entry_states = stack.pop()
                if token == "|":
                    stack.append(
                        (closing_bracket, exit_states, entry_states | frontier)
                    )
                frontier = exit_states if token == "|" else entry_states | frontier
            elif max_words:
                exit_states, frontier = frontier, frozenset()
                for _ in range(int(max_words)):
                    frontier = self._add(_NfaState(None, frontier | exit_states))
            else:
                word_id = self._vocabulary.setdefault(
                    token.encode().lower().decode(), len(self._vocabulary)
                )
                frontier = self._add(_NfaState(word_id, frontier))
        if stack or accept_state in frontier:
            raise ValueError(
                f"An unopened region or no mandatory word in the template {markup!r}"
            )
        return frontier

    def _add(self, nfa_state: _NfaState) -> frozenset[int]:
        self._steps.append(nfa_state)
        return frozenset([len(self._steps) - 1])

    def _number(self, subset: frozenset[int]) -> int:
        if subset not in self._subset_numbers:
            self._subset_numbers[subset] = len(self._subsets)
            self._subsets.append(subset)
        return self._subset_numbers[subset]

    def _move(self, state: int, word_id: int) -> int:
        if (state, word_id) not in self._moves:
            nfa_states = (self._steps[index] for index in self._subsets[state])
            successors = [s.then for s in nfa_states if s.word in (word_id, None)]
            self._moves[state, word_id] = self._number(frozenset().union(*successors))
        return self._moves[state, word_id]
