"""Normalize leetspeak, spaced-out letters and elongated words with a noisy-channel model.

Each input character has a few candidate outputs, each with a channel cost: the character itself,
a letter it may stand for, or a deletion. These form one lattice per word. Viterbi decoding finds
the path that minimizes the channel cost plus the cost under a character language model trained
on the corpus.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smogmill.llm.arrays import (
    build_binary_array,
    iter_chunks,
    expand_ranges,
    lengths_to_offsets,
    lengths_to_row_indices,
    run_offsets,
)
from smogmill.llm.batches import (
    Batches,
    map_text_batches,
    iter_text_slices,
    with_computed_columns,
)
from smogmill.llm.tables import sanitize_text
from smogmill.llm.words import NON_WHITESPACE_BYTES, split_words

# Maps digits, special characters and Cyrillic homoglyphs to the Latin letters they may stand for.
CHAR_SUBSTITUTIONS = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "g",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "i",
    "|": "il",
    "+": "t",
    "*": "aeiou",
    "€": "e",
    "а": "a",
    "е": "e",
    "і": "i",
    "о": "o",
    "р": "p",
    "с": "c",
    "ѕ": "s",
    "у": "y",
    "х": "x",
}

# Characters inserted between letters to obfuscate a word.
SEPARATORS = " .-_*~/\N{SOFT HYPHEN}\N{ZERO WIDTH SPACE}"

# Channel costs, as negative natural logarithms. Double letters are common, but triples are rare.
SUBSTITUTION_COST = 2.5
SEPARATOR_COST = 1.0
DOUBLED_CHAR_COST = 6.0
ELONGATION_COST = 0.3

# The alphabet has 40 symbols: a to z, the three classes below, and 11 shared by all other letters.
BOUNDARY, CIPHER, MARK = 0, 1, 2
ALPHABET_SIZE = 40
NGRAM_ORDER = 4
MAX_SYMBOL_COST = 12.0

# Maximum lattice length. Longer runs without whitespace are decoded in chunks of this size.
LATTICE_CHARS = 64

_ARCS_PER_BLOCK = 2**17
_FIRST_LETTER = 3
_NUM_CONTEXTS = ALPHABET_SIZE ** (NGRAM_ORDER - 1)
_EPSILON = -1


class CharacterModel(NamedTuple):
    """Character n-gram language model whose context is limited to the current word.

    ``symbols`` maps code points to symbols. ``costs`` is indexed by
    ``context * ALPHABET_SIZE + symbol``.
    """

    symbols: np.ndarray
    costs: np.ndarray

    def restore(self, texts: pa.Array) -> pa.Array:
        """Return the most likely deobfuscated form of each text, lowercased and single-spaced."""
        units, offsets = _split_units(pc.utf8_lower(texts))
        encoded = units.dictionary_encode()
        restored = self._restore_units(encoded.dictionary).take(encoded.indices)
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets.astype(np.int32), restored), " "
        )

    def _restore_units(self, units: pa.Array) -> pa.Array:
        """Decode the units that have an alternative arc, leaving the others unchanged."""
        code_points = _to_code_points(units)
        lengths = pc.utf8_length(units).to_numpy() + 1
        unit_ids = lengths_to_row_indices(lengths)
        arcs = _build_alternative_arcs(code_points, self.symbols[code_points], unit_ids)
        is_ambiguous = np.zeros(len(units), bool)
        is_ambiguous[unit_ids[arcs.at]] = True
        pos = np.flatnonzero(is_ambiguous[unit_ids])
        if not len(pos):
            return units

        offset_in_unit = (
            np.arange(len(code_points)) - lengths_to_offsets(lengths)[unit_ids]
        )
        is_unit_end = offset_in_unit == lengths[unit_ids] - 1
        identity_arcs = _LatticeArcs(
            pos, np.where(is_unit_end, ord("\n"), code_points)[pos], np.zeros(len(pos))
        )
        decoded = self._decode(
            identity_arcs.joined_by(arcs),
            starts=pos[offset_in_unit[pos] % LATTICE_CHARS == 0],
            is_last=is_unit_end | (offset_in_unit % LATTICE_CHARS == LATTICE_CHARS - 1),
        )
        return pc.replace_with_mask(
            units, pa.array(is_ambiguous), pa.array(decoded.split("\n")[:-1])
        )

    def _decode(
        self, arcs: _LatticeArcs, starts: np.ndarray, is_last: np.ndarray
    ) -> str:
        """Decode the lattices that begin at ``starts`` and concatenate their output."""
        decoded = np.full(len(is_last), _EPSILON)
        arc_offsets = lengths_to_offsets(np.bincount(arcs.at, minlength=len(is_last)))
        for block in iter_chunks(
            np.diff(arc_offsets[starts], append=len(arcs.at)), _ARCS_PER_BLOCK
        ):
            path = self._viterbi(arcs, arc_offsets, starts[block], is_last)
            decoded[arcs.at[path]] = arcs.point[path]
        return decoded[decoded != _EPSILON].astype("<u4").tobytes().decode("utf-32-le")

    def _viterbi(
        self,
        arcs: _LatticeArcs,
        arc_offsets: np.ndarray,
        starts: np.ndarray,
        is_last: np.ndarray,
    ) -> np.ndarray:
        """Return the arc indices of each lattice's lowest-cost path, vectorized across lattices."""
        arc_positions, code_points, channel_costs = arcs
        position = starts
        context = np.zeros(len(starts), np.int64)
        cost = np.zeros(len(starts))
        active, backpointers = np.arange(len(starts)), []
        while len(active):
            first_arc = arc_offsets[position[active]]
            out_degree = arc_offsets[position[active] + 1] - first_arc
            parent = np.repeat(active, out_degree)
            arc = expand_ranges(first_arc, out_degree)
            symbol = self.symbols[code_points[arc]]
            is_epsilon = code_points[arc] == _EPSILON
            ngram = context[parent] * ALPHABET_SIZE + symbol
            cost = (
                cost[parent]
                + channel_costs[arc]
                + np.where(is_epsilon, 0, self.costs[ngram])
            )
            context = np.where(
                is_epsilon,
                context[parent],
                ngram % _NUM_CONTEXTS * (symbol != BOUNDARY),
            )
            context[is_last[arc_positions[arc]]] = 0
            best = _argmin_per_state(arc_positions[arc] * _NUM_CONTEXTS + context, cost)
            arc = arc[best]
            context = context[best]
            cost = cost[best]
            backpointers.append((parent[best], arc))
            position = arc_positions[arc] + 1
            active = np.flatnonzero(~is_last[arc_positions[arc]])

        path, best_states = [], np.zeros(0, np.int64)
        for parent, arc in reversed(backpointers):
            best_states = np.r_[
                best_states, np.flatnonzero(is_last[arc_positions[arc]])
            ]
            path.append(arc[best_states])
            best_states = parent[best_states]
        return np.concatenate(path)


def fit_character_model(documents: DataFrame) -> CharacterModel:
    """Fit a character n-gram model on ``text``. The count table has a fixed size of 10 MB."""
    counts = (
        map_text_batches(
            documents.select(sanitize_text().alias("text")),
            _count_ngrams,
            "gram int, count bigint",
        )
        .groupBy("gram")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    dense_counts = np.zeros(ALPHABET_SIZE**NGRAM_ORDER, np.float32)
    dense_counts[counts["gram"].to_numpy()] = counts["count"].to_numpy()
    probabilities = _smooth_witten_bell(
        _clean_ngram_counts(dense_counts.reshape([ALPHABET_SIZE] * NGRAM_ORDER))
    )
    costs = -np.log(np.maximum(probabilities, np.exp(-MAX_SYMBOL_COST)))
    return CharacterModel(_build_symbol_table(), costs.ravel().astype(np.float16))


def with_restored_text(documents: DataFrame, model: CharacterModel) -> DataFrame:
    """Add or replace ``restored``, the deobfuscated ``text``. Null text gives an empty string."""
    kernel = partial(_restore_column, model)
    return with_computed_columns(
        documents, kernel, [sanitize_text()], "restored string"
    )


class _LatticeArcs(NamedTuple):
    """Weighted arcs mapping the character at ``at`` to code point ``point``, or to a deletion."""

    at: np.ndarray
    point: np.ndarray
    cost: np.ndarray

    def joined_by(self, other: _LatticeArcs) -> _LatticeArcs:
        """Return these arcs combined with ``other``, sorted by position."""
        combined = _LatticeArcs(*map(np.concatenate, zip(self, other)))
        order = np.argsort(combined.at, kind="stable")
        return _LatticeArcs(*(values[order] for values in combined))


def _argmin_per_state(states: np.ndarray, costs: np.ndarray) -> np.ndarray:
    """Return the index of each state's lowest-cost path, taking the first on ties.

    ``states`` is typically nearly sorted.
    """
    order = np.argsort(states, kind="stable")
    offsets = run_offsets(states[order])
    costs = costs[order]
    min_indices = order[
        costs == np.repeat(np.minimum.reduceat(costs, offsets[:-1]), np.diff(offsets))
    ]
    return min_indices[run_offsets(states[min_indices])[:-1]]


def _restore_column(model: CharacterModel, texts: pa.Array) -> tuple[pa.Array]:
    return (model.restore(texts),)


def _build_symbol_table() -> np.ndarray:
    other_letters = np.arange(_FIRST_LETTER + 26, ALPHABET_SIZE, dtype=np.uint8)
    table = np.resize(other_letters, 0x110000)
    table[:0xC0] = table[0x2000:0x3040] = table[0x1F000:0x20000] = MARK
    table[ord("a") : ord("z") + 1] = _FIRST_LETTER + np.arange(26)
    table[[ord(char) for char in CHAR_SUBSTITUTIONS if not char.isalpha()]] = CIPHER
    table[: ord(" ") + 1] = BOUNDARY
    return table


def _to_code_points(texts: pa.Array) -> np.ndarray:
    """Return the concatenated code points of all texts, with a space after each text."""
    joined = " ".join([*texts.to_numpy(zero_copy_only=False), ""])
    return np.frombuffer(joined.encode("utf-32-le"), "<i4")


def _count_ngrams(batches: Batches) -> Batches:
    symbol_table = _build_symbol_table()
    counts = np.zeros(ALPHABET_SIZE**NGRAM_ORDER, np.int64)
    for batch in batches:
        for row_slice in iter_text_slices(batch["text"]):
            symbols = symbol_table[
                _to_code_points(pc.utf8_lower(batch["text"][row_slice]))
            ].astype(np.int32)
            ngrams = symbols.copy()
            for lag in range(1, NGRAM_ORDER):
                ngrams[lag:] += symbols[:-lag] * ALPHABET_SIZE**lag
            np.add.at(counts, ngrams, 1)
    observed = np.flatnonzero(counts)
    yield pa.record_batch(
        {"gram": observed.astype(np.int32), "count": counts[observed]}
    )


def _clean_ngram_counts(counts: np.ndarray) -> np.ndarray:
    """Marginalize out context before a word boundary and zero the counts of obfuscated n-grams."""
    for position in range(1, NGRAM_ORDER - 1):
        after_boundary = counts[(slice(None),) * position + (BOUNDARY,)]
        total = after_boundary.sum(axis=tuple(range(position)))
        after_boundary[...] = 0
        after_boundary[(BOUNDARY,) * position] = total
    for position in range(NGRAM_ORDER - 1):
        counts[(slice(None),) * position + (CIPHER, slice(_FIRST_LETTER, None))] = 0
    return counts


def _smooth_witten_bell(counts: np.ndarray) -> np.ndarray:
    """Apply Witten-Bell smoothing, interpolating each n-gram order with the next lower order."""
    lower_order = (
        _smooth_witten_bell(counts.sum(axis=0))
        if counts.ndim > 1
        else np.float32(1 / ALPHABET_SIZE)
    )
    num_types = np.maximum(
        (counts > 0).sum(axis=-1, keepdims=True, dtype=np.float32), 1
    )
    return (counts + num_types * lower_order) / (
        counts.sum(axis=-1, keepdims=True) + num_types
    )


def _split_units(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into decoding units and return them with their per-text offsets.

    A unit is a word, or a run of three or more single-character words.
    """
    words = split_words(texts, NON_WHITESPACE_BYTES)
    stripped = pc.ascii_rtrim(words.values.view(pa.string()), ".,;:?")
    is_single = pc.utf8_length(stripped).to_numpy() == 1
    starts_triple = (
        is_single[:-2]
        & is_single[1:-1]
        & is_single[2:]
        & (words.places.row[:-2] == words.places.row[2:])
    )
    has_punctuation = (
        pc.binary_length(stripped).to_numpy() < words.places.end - words.places.start
    )
    starts_triple &= has_punctuation[:-2] == has_punctuation[1:-1]
    is_unit_start = np.ones(len(is_single) + 1, bool)
    is_unit_start[1:-2] &= ~starts_triple
    is_unit_start[2:-1] &= ~starts_triple
    unit_starts = np.flatnonzero(is_unit_start)
    data, space_offsets = words.spaced()
    units = pc.binary_slice(
        build_binary_array(data, space_offsets[unit_starts]), 1, 2**31 - 1
    ).view(pa.string())
    return units, np.searchsorted(unit_starts, words.offsets)


def _build_alternative_arcs(
    code_points: np.ndarray, symbols: np.ndarray, unit_ids: np.ndarray
) -> _LatticeArcs:
    """Build substitution and deletion arcs, skipping units with no Latin letter (e.g. numbers)."""
    is_latin = (code_points >= ord("a")) & (code_points <= ord("z"))
    unit_has_latin = (np.bincount(unit_ids[is_latin], minlength=len(unit_ids)) > 0)[
        unit_ids
    ]
    is_editable = unit_has_latin & (np.diff(unit_ids, append=-1) == 0)
    run_lengths = np.diff(run_offsets(code_points))
    char_run_length = np.repeat(run_lengths, run_lengths)
    is_repeat = (
        is_editable & (np.diff(code_points, prepend=-1) == 0) & (symbols != MARK)
    )
    non_latin_pos = np.flatnonzero(is_editable & ~is_latin)
    separator_pos = non_latin_pos[
        np.isin(code_points[non_latin_pos], list(map(ord, SEPARATORS)))
    ]
    alternatives = [
        (
            np.flatnonzero(is_repeat & (char_run_length == 2)),
            _EPSILON,
            DOUBLED_CHAR_COST,
        ),
        (np.flatnonzero(is_repeat & (char_run_length > 2)), _EPSILON, ELONGATION_COST),
        (separator_pos[is_editable[separator_pos + 1]], _EPSILON, SEPARATOR_COST),
    ]
    # No word has the same letter three times in a row, so only substitute the first two of a run.
    candidate_pos = non_latin_pos[
        ~(is_repeat[non_latin_pos] & is_repeat[non_latin_pos - 1])
    ]
    for char, letters in CHAR_SUBSTITUTIONS.items():
        pos = candidate_pos[code_points[candidate_pos] == ord(char)]
        alternatives += [(pos, ord(letter), SUBSTITUTION_COST) for letter in letters]
    positions, outputs, costs = zip(*alternatives)
    counts = list(map(len, positions))
    return _LatticeArcs(
        np.concatenate(positions), np.repeat(outputs, counts), np.repeat(costs, counts)
    )
