"""Exact token counts, updated incrementally after edits without re-encoding whole documents.

Each document has a segment tree. Its leaves are runs of pre-tokens, and every node stores the
character and token counts of its subtree. An edit re-encodes only the affected leaves and updates
the counts of their ancestors.

A tree is stored as two arrays in heap order: node 1 is the root, the children of node ``i`` are
``2 * i`` and ``2 * i + 1``, and the second half holds the leaves, some of which may be empty.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, sort_array, struct

from smogmill.llm.arrays import (
    expand_ranges,
    build_list_array,
    lengths_to_offsets,
    lengths_to_row_indices,
)
from smogmill.llm.batches import with_computed_columns
from smogmill.llm.tables import sanitize_text
from smogmill.llm.tokenizer import ENCODER_SLICE_BYTES, EncodedSegments, SegmentEncoder

SEGMENTS_PER_LEAF = 16

# Insertions can grow a leaf to this many segments; beyond that, it is split into more leaves.
MAX_SEGMENTS_PER_LEAF = 64

EDITS_TYPE = "array<struct<start: bigint, end: bigint, replacement: string>>"
_TREE_SCHEMA = "n_tokens bigint, tree_chars array<int>, tree_tokens array<int>"


def with_token_trees(documents_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add or replace ``n_tokens`` and the tree (``tree_chars``, ``tree_tokens``) for ``text``.

    No special tokens are added. Rows are counted independently, and null text has zero tokens.
    """
    kernel = partial(_build_trees, SegmentEncoder(tokenizer_path))
    return with_computed_columns(
        documents_df, kernel, [sanitize_text()], _TREE_SCHEMA, ENCODER_SLICE_BYTES
    )


def with_edits(documents_df: DataFrame, edits: DataFrame) -> DataFrame:
    """Collect (doc_id, start, end, replacement) rows into an ``edits`` array on each document.

    Edits are deduplicated. Those with a null or unmatched ``doc_id`` are dropped.
    """
    edit = struct("start", "end", "replacement")
    grouped_df = edits.groupBy("doc_id").agg(
        sort_array(collect_set(edit)).alias("edits")
    )
    return documents_df.drop("edits").join(grouped_df, "doc_id", "left")


def apply_edits(
    documents_df: DataFrame, tokenizer_path: str, edits: str = "edits"
) -> DataFrame:
    """Apply a column of ``EDITS_TYPE`` to rows from :func:`with_token_trees` or from this function.

    Updates ``text``, ``n_tokens`` and the tree, and adds ``n_reencoded``, the number of re-encoded
    characters. An edit replaces the code points in ``[start, end)`` of the input text. Edits are
    applied by position, with ties in list order. An edit that overlaps an earlier one starts where
    that one ends, and out-of-range positions are clamped to the text bounds.

    A null list, edit or ``start`` is a no-op, a null ``end`` inserts, and a null ``replacement``
    deletes. Null text is edited and returned as an empty string. A row without a tree is fully
    re-encoded.
    """
    inputs = [
        sanitize_text(),
        col("tree_chars"),
        col("tree_tokens"),
        col(edits).cast(EDITS_TYPE),
    ]
    kernel = partial(_edit_documents, SegmentEncoder(tokenizer_path))
    schema = f"text string, {_TREE_SCHEMA}, n_reencoded bigint"
    return with_computed_columns(documents_df, kernel, inputs, schema)


@dataclass
class SegmentTree:
    """A segment tree of character and token counts for one document."""

    chars: list[int]
    tokens: list[int]

    @property
    def width(self) -> int:
        """The number of leaves."""
        return len(self.chars) // 2

    def leaf_at(self, position: int) -> tuple[int, int, int]:
        """Return (index, start, end) of the leaf at, or nearest to, a character position."""
        node, start = 1, 0
        position = max(0, min(position, self.chars[1] - 1))
        while node < self.width:
            node *= 2
            if position >= start + self.chars[node]:
                start, node = start + self.chars[node], node + 1
        return node - self.width, start, start + self.chars[node]

    def replace(
        self, leaves: range, char_counts: list[int], token_counts: list[int]
    ) -> None:
        """Replace the counts of ``leaves``, growing the tree if given more values than leaves."""
        for sums, values in ((self.chars, char_counts), (self.tokens, token_counts)):
            width = len(sums) // 2
            low = width + leaves.start
            high = width + leaves.stop - 1
            sums[low : high + 1] = values
            if len(values) > len(leaves):
                leaf_sums = sums[width:]
                width = _next_power_of_two(len(leaf_sums))
                sums[:] = [0] * width + leaf_sums + [0] * (width - len(leaf_sums))
                low, high = width, 2 * width - 1
            while low > 1:
                low, high = low // 2, high // 2
                for node in range(low, high + 1):
                    sums[node] = sums[2 * node] + sums[2 * node + 1]

    def trim(self) -> None:
        """Shrink the tree to its left subtree while the right subtree is empty."""
        while self.width > 1 and not self.chars[3]:
            level_starts = (2**level for level in range(1, self.width.bit_length()))
            left = [
                0,
                *(
                    node
                    for start in level_starts
                    for node in range(start, start + start // 2)
                ),
            ]
            self.chars, self.tokens = [self.chars[i] for i in left], [
                self.tokens[i] for i in left
            ]


@dataclass
class _EditRegion:
    """A contiguous range of affected leaves, their original character span, and their edits."""

    leaves: range
    start: int
    end: int
    edits: list[tuple[int, int, str]]


def _next_power_of_two(count: int) -> int:
    return 1 << max(count - 1, 0).bit_length()


def _compute_prefix_sums(encoded: EncodedSegments) -> tuple[np.ndarray, np.ndarray]:
    """Return prefix sums of the per-segment character and token counts."""
    char_counts = pc.utf8_length(encoded.segments)
    id_bytes = pc.binary_length(encoded.ids)
    return lengths_to_offsets(char_counts.to_numpy()), lengths_to_offsets(
        id_bytes.to_numpy() // 4
    )


def _build_trees(encoder: SegmentEncoder, texts: pa.Array) -> tuple:
    """Build all trees in one vectorized pass, computing each node from prefix sums."""
    encoded = encoder.encode(texts)
    leaf_counts = -(-np.diff(encoded.offsets) // SEGMENTS_PER_LEAF)
    widths = np.array([_next_power_of_two(count) for count in leaf_counts.tolist()])
    row = lengths_to_row_indices(2 * widths)
    node = expand_ranges(0 * widths, 2 * widths)
    level = np.maximum(np.frexp(node)[1] - 1, 0)
    segments_per_node = (widths[row] >> level) * SEGMENTS_PER_LEAF * (node > 0)
    start = encoded.offsets[row] + (node - (1 << level)) * segments_per_node
    start, end = np.minimum(
        [start, start + segments_per_node], encoded.offsets[1:][row]
    )
    char_offsets, token_offsets = _compute_prefix_sums(encoded)
    trees = (
        pa.array(sums[end] - sums[start], pa.int32())
        for sums in (char_offsets, token_offsets)
    )
    return np.diff(token_offsets[encoded.offsets]), *(
        build_list_array(row, len(texts), tree) for tree in trees
    )


def _edit_documents(
    encoder: SegmentEncoder,
    texts: pa.Array,
    tree_chars: pa.Array,
    tree_tokens: pa.Array,
    edits: pa.Array,
) -> tuple:
    texts = texts.to_pylist()
    tree_sums = zip(
        tree_chars.to_numpy(zero_copy_only=False),
        tree_tokens.to_numpy(zero_copy_only=False),
    )
    trees = []
    affected_leaves = []
    region_texts = []
    n_reencoded = [0] * len(texts)
    for row, (raw_edits, (char_sums, token_sums)) in enumerate(
        zip(edits.to_pylist(), tree_sums)
    ):
        normalized_edits = _normalize_edits(raw_edits or [], len(texts[row]))
        if char_sums is None or token_sums is None:
            # Use one leaf for the whole text, so even an empty edit forces a full re-encode.
            trees.append(SegmentTree([0, len(texts[row])], [0, 0]))
            normalized_edits = normalized_edits or [(0, 0, "")]
        else:
            trees.append(SegmentTree(char_sums.tolist(), token_sums.tolist()))
        # Process right to left, so adding leaves doesn't shift the indices of remaining regions.
        for region in reversed(_find_affected_regions(trees[row], normalized_edits)):
            affected_leaves.append((row, region.leaves))
            region_texts.append(
                _apply_text_edits(texts[row], region.edits, region.start, region.end)
            )
            n_reencoded[row] += len(region_texts[-1])
        texts[row] = _apply_text_edits(texts[row], normalized_edits, 0, len(texts[row]))

    encoded = encoder.encode(pa.array(region_texts, pa.string()))
    prefix_sums = [values.tolist() for values in _compute_prefix_sums(encoded)]
    for (row, leaves), (start, end) in zip(
        affected_leaves, pairwise(encoded.offsets.tolist())
    ):
        n_segments, n_leaves = end - start, len(leaves)
        if n_segments > n_leaves * MAX_SEGMENTS_PER_LEAF:
            n_leaves = n_segments // SEGMENTS_PER_LEAF
        bounds = list(
            pairwise(
                start + n_segments * leaf // n_leaves for leaf in range(n_leaves + 1)
            )
        )
        char_counts, token_counts = (
            [sums[b] - sums[a] for a, b in bounds] for sums in prefix_sums
        )
        trees[row].replace(leaves, char_counts, token_counts)
    for tree in trees:
        tree.trim()
    columns = zip(*((tree.tokens[1], tree.chars, tree.tokens) for tree in trees))
    return texts, *columns, n_reencoded


def _normalize_edits(
    edits: list[dict | None], text_length: int
) -> list[tuple[int, int, str]]:
    """Drop null edits, sort the rest, clamp them to the text bounds and trim overlaps."""
    valid_edits = [edit for edit in edits if edit and edit["start"] is not None]
    normalized_edits, end = [], 0
    for edit in sorted(valid_edits, key=lambda edit: edit["start"]):
        start = min(max(edit["start"], end), text_length)
        end = min(max(edit["end"] or 0, start), text_length)
        normalized_edits.append((start, end, edit["replacement"] or ""))
    return normalized_edits


def _find_affected_regions(
    tree: SegmentTree, edits: list[tuple[int, int, str]]
) -> list[_EditRegion]:
    """Group edits by the ranges of leaves they affect.

    Each edit includes one character of context on each side, so region boundaries stay valid.
    """
    regions: list[_EditRegion] = []
    for edit in edits:
        (first_leaf, start, _), (last_leaf, _, end) = tree.leaf_at(
            edit[0] - 1
        ), tree.leaf_at(edit[1])
        if not regions or first_leaf >= regions[-1].leaves.stop:
            regions.append(_EditRegion(range(first_leaf, first_leaf), start, start, []))
        region = regions[-1]
        region.leaves, region.end = range(region.leaves.start, last_leaf + 1), end
        region.edits.append(edit)
    return regions


def _apply_text_edits(
    text: str, edits: list[tuple[int, int, str]], start: int, end: int
) -> str:
    parts = []
    for edit_start, edit_end, replacement in edits:
        parts += text[start:edit_start], replacement
        start = edit_end
    return "".join([*parts, text[start:end]])
