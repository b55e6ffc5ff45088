"""Compile marked-up templates into a single word-level automaton and run it on batches of text.

Markup, which may be nested:

- ``[[a b]]`` is optional, and ``[[a|b c]]`` matches at most one of the alternatives;
- ``{{a|b c}}`` matches exactly one of the alternatives;
- ``<<name:6>>`` is a placeholder that matches one to six arbitrary words.

All other words are mandatory. The automaton has one state per word of a template, and a state's
successors are the words that can follow it (Glushkov's construction).
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from smogmill.llm.arrays import expand_ranges, lengths_to_offsets
from smogmill.llm.words import TokenizedTexts, split_words

ANY_WORD = -1

_MARKUP_PATTERN = re.compile(r"(\[\[|\]\]|\{\{|\}\}|\||<<\w+:[1-9]\d*>>)")
_CLOSING_DELIMITERS = {"[[": "]]", "{{": "}}"}


class TokenAutomaton(NamedTuple):
    """An array-backed NFA. Stores each state's word ID, template, accepting flag and successors,
    and the initial states for each vocabulary word."""

    vocabulary: pa.Array
    word: np.ndarray
    template: np.ndarray
    accepts: np.ndarray
    successor_offsets: np.ndarray
    successors: np.ndarray
    entry_offsets: np.ndarray
    entries: np.ndarray

    def matches(
        self, words: TokenizedTexts
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return (start, template, end) for the longest match per template and starting word.

        All candidates advance together, one word per step, and never cross a text boundary.
        """
        word_ids = words.ids(self.vocabulary)
        start, state = _follow_transitions(
            np.arange(len(word_ids)), word_ids, self.entry_offsets, self.entries
        )
        matches, length = [np.zeros((3, 0), np.int64)], 1
        while len(start):
            accepted = self.accepts[state]
            matches.append(
                np.stack(
                    [
                        start[accepted],
                        self.template[state[accepted]],
                        start[accepted] + length,
                    ]
                )
            )
            in_bounds = start + length < words.offsets[1:][words.places.row[start]]
            start, state = start[in_bounds], state[in_bounds]
            start, state = _follow_transitions(
                start, state, self.successor_offsets, self.successors
            )
            is_match = (self.word[state] == word_ids[start + length]) | (
                self.word[state] == ANY_WORD
            )
            start, state = np.divmod(
                np.unique(start[is_match] << 32 | state[is_match]), 2**32
            )
            length += 1
        start, template, end = np.concatenate(matches[::-1], axis=1)
        _, longest = np.unique(start << 32 | template, return_index=True)
        return start[longest], template[longest], end[longest]


def compile_templates(templates: Sequence[str]) -> TokenAutomaton:
    """Compile ``templates`` into a single automaton.

    Raises ``ValueError`` for unbalanced markup or a template that matches the empty sequence.
    """
    builder, template_ids, accepting_states, initial_states = (
        _AutomatonBuilder(),
        [],
        set(),
        set(),
    )
    for template_id, template in enumerate(templates):
        fragment = builder.alternatives(
            iter(_MARKUP_PATTERN.split(template)), closer=None
        )
        if fragment.optional:
            raise ValueError(f"the template has no mandatory wording: {template!r}")
        template_ids += [template_id] * (len(builder.words) - len(template_ids))
        accepting_states, initial_states = (
            accepting_states | fragment.last,
            initial_states | fragment.first,
        )

    vocabulary = sorted(set(builder.words) - {None})
    word_to_id = {
        None: ANY_WORD,
        **{word: word_id for word_id, word in enumerate(vocabulary, 1)},
    }
    word_ids = [word_to_id[word] for word in builder.words]
    entries = [
        {s for s in initial_states if word_ids[s] in (i, ANY_WORD)}
        for i in range(len(word_to_id))
    ]
    return TokenAutomaton(
        pa.array(vocabulary, pa.binary()),
        np.array(word_ids, np.int64),
        np.array(template_ids, np.int64),
        np.isin(np.arange(len(word_ids)), list(accepting_states)),
        *_to_ragged_array(builder.successors),
        *_to_ragged_array(entries),
    )


class _Fragment(NamedTuple):
    """The first and last state sets of a template subexpression, and whether it can be empty."""

    first: frozenset[int] = frozenset()
    last: frozenset[int] = frozenset()
    optional: bool = True


class _AutomatonBuilder:
    def __init__(self) -> None:
        self.words: list[bytes | None] = []
        self.successors: list[set[int]] = []

    def alternatives(self, tokens: Iterator[str], closer: str | None) -> _Fragment:
        """Parse alternatives up to the delimiter ``closer``, or to the end of input if it is None."""
        branches = [_Fragment()]
        while (piece := next(tokens, None)) != closer:
            if piece is None or piece in _CLOSING_DELIMITERS.values():
                raise ValueError(
                    f"unbalanced template markup: expected {closer}, found {piece}"
                )
            if piece == "|":
                branches.append(_Fragment())
            else:
                branches[-1] = self._joined(branches[-1], self._piece(piece, tokens))
        first_sets, last_sets, optional = zip(*branches)
        return _Fragment(
            frozenset().union(*first_sets), frozenset().union(*last_sets), any(optional)
        )

    def _piece(self, piece: str, tokens: Iterator[str]) -> _Fragment:
        if piece in _CLOSING_DELIMITERS:
            fragment = self.alternatives(tokens, _CLOSING_DELIMITERS[piece])
            return fragment._replace(optional=fragment.optional or piece == "[[")
        if _MARKUP_PATTERN.fullmatch(piece):
            first_state = len(self.words)
            fragment = self._chain([None] * int(piece[:-2].partition(":")[2]))
            return fragment._replace(
                last=frozenset(range(first_state, len(self.words)))
            )
        return self._chain(split_words(pa.array([piece])).values.to_pylist())

    def _chain(self, words: list[bytes | None]) -> _Fragment:
        fragment = _Fragment()
        for word in words:
            state = frozenset([len(self.words)])
            self.words.append(word)
            self.successors.append(set())
            fragment = self._joined(fragment, _Fragment(state, state, optional=False))
        return fragment

    def _joined(self, left: _Fragment, right: _Fragment) -> _Fragment:
        for state in left.last:
            self.successors[state] |= right.first
        return _Fragment(
            left.first | right.first if left.optional else left.first,
            left.last | right.last if right.optional else right.last,
            left.optional and right.optional,
        )


def _to_ragged_array(state_sets: list[set[int]]) -> tuple[np.ndarray, np.ndarray]:
    values = np.array(
        [state for states in state_sets for state in sorted(states)], np.int64
    )
    return (
        lengths_to_offsets(np.array([len(states) for states in state_sets], np.int64)),
        values,
    )


def _follow_transitions(
    starts: np.ndarray, keys: np.ndarray, offsets: np.ndarray, states: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Pair each start position with every target state for its key."""
    counts = np.diff(offsets)[keys]
    return np.repeat(starts, counts), states[expand_ranges(offsets[keys], counts)]
