"""Deep-shallow suffix sorting, vectorized across all groups in a batch.

Multikey quicksort orders suffixes up to a shallow depth, where most already differ. Groups that
share a longer prefix go into blind tries, which read each suffix in full only once (Manzini and
Ferragina, "Engineering a lightweight suffix array construction algorithm", 2004).
"""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from smogmill.llm.arrays import (
    sliding_uint64,
    expand_ranges,
    lengths_to_offsets,
    lengths_to_row_indices,
)

SHALLOW_DEPTH = 16

# Quicksort keeps partitioning groups larger than this, so that a trie path fits in 64 bits.
MAX_TRIE_SIZE = 64


def sort_suffixes(
    data: np.ndarray,
    starts: np.ndarray,
    bucket_sizes: np.ndarray,
    prefix_length: int,
    shallow_depth: int = SHALLOW_DEPTH,
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes of ``data`` at ``starts`` by their first ``prefix_length`` (>= 8) bytes.

    ``starts`` is split into buckets of ``bucket_sizes``, each sorted independently. Returns the
    sort order as indices into ``starts``, and a mask of the suffixes tied with their predecessor.
    """
    order = np.arange(len(starts))
    tied = np.zeros(len(starts), bool)
    keys_at = sliding_uint64(data, ">")
    rng = np.random.default_rng(0)
    offsets, sizes = lengths_to_offsets(bucket_sizes)[:-1], bucket_sizes
    depths, deep_groups = np.zeros(len(sizes), np.int64), []
    while True:
        is_equal = (sizes > 1) & (depths >= prefix_length)
        tied[expand_ranges(offsets[is_equal] + 1, sizes[is_equal] - 1)] = True
        is_unsorted = (sizes > 1) & ~is_equal
        is_deep = is_unsorted & (depths >= shallow_depth) & (sizes <= MAX_TRIE_SIZE)
        deep_groups.append((offsets[is_deep], sizes[is_deep]))
        offsets, sizes, depths = (
            values[is_unsorted & ~is_deep] for values in (offsets, sizes, depths)
        )
        if not len(sizes):
            break

        # Three-way partition each group. Only keys equal to the pivot advance to the next 8 bytes.
        positions = expand_ranges(offsets, sizes)
        group_ids = lengths_to_row_indices(sizes)
        suffixes = order[positions]
        keys = keys_at[
            starts[suffixes] + np.minimum(depths, prefix_length - 8)[group_ids]
        ].astype(np.uint64)
        pivots = keys[lengths_to_offsets(sizes)[:-1] + rng.integers(sizes)][group_ids]
        partition_ids = 3 * group_ids + (keys >= pivots) + (keys > pivots)
        order[positions] = suffixes[np.argsort(partition_ids, kind="stable")]
        partition_sizes = np.bincount(partition_ids, minlength=3 * len(sizes)).reshape(
            -1, 3
        )
        offsets = (
            offsets[:, None] + np.cumsum(partition_sizes, axis=1) - partition_sizes
        ).ravel()
        sizes, depths = partition_sizes.ravel(), (depths[:, None] + [0, 8, 0]).ravel()

    offsets, sizes = map(np.concatenate, zip(*deep_groups))
    if len(sizes):
        positions = expand_ranges(offsets, sizes)
        leaf_order, tied[positions] = _BlindTries(
            data, starts[order[positions]], sizes, prefix_length
        ).leaf_order()
        order[positions] = order[positions][leaf_order]
    return order, tied


class _BlindTries:
    """One binary Patricia trie per group. A node stores only the bit at which its subtrees differ.

    Inserting suffix ``i`` creates node ``i``, whose children are ``links[2 * i]`` and
    ``links[2 * i + 1]``; the group roots are stored last. Link ``~i`` is the leaf of suffix ``i``.
    """

    def __init__(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        sizes: np.ndarray,
        prefix_length: int,
    ):
        self.data = data
        self.starts = starts
        self.length = prefix_length
        self.group = lengths_to_row_indices(sizes)
        self.bits = np.zeros(len(starts), np.int64)
        offsets = lengths_to_offsets(sizes)[:-1]
        self.links = np.r_[np.zeros(2 * len(starts), np.int64), ~offsets]
        for i in range(1, sizes.max()):
            self._insert(offsets[sizes > i] + i)

    def leaf_order(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the suffix indices in leaf order, and whether each shares the previous leaf."""
        _, paths = self._descend(np.arange(len(self.starts)), 8 * self.length)
        order = np.lexsort((paths, self.group))
        same_leaf = (np.diff(paths[order]) == 0) & (np.diff(self.group) == 0)
        return order, np.r_[False, same_leaf]

    def _insert(self, suffixes: np.ndarray) -> None:
        """Insert each suffix: blind-search to a leaf, then branch at the first differing bit."""
        prefixes = sliding_window_view(self.data, self.length)
        leaves = ~self.links[self._descend(suffixes, 8 * self.length)[0]]
        diffs = prefixes[self.starts[suffixes]] ^ prefixes[self.starts[leaves]]
        byte_index = (diffs != 0).argmax(axis=1)
        first_diff = diffs[np.arange(len(suffixes)), byte_index]
        _, bit_length = np.frexp(first_diff.astype(np.float32))
        suffixes = suffixes[first_diff != 0]
        bits = (8 * byte_index + 8 - bit_length)[first_diff != 0]
        link = self._descend(suffixes, bits)[0]
        branch = self._bit(suffixes, bits)
        self.bits[suffixes] = bits
        self.links[2 * suffixes + branch] = ~suffixes
        self.links[2 * suffixes + 1 - branch] = self.links[link]
        self.links[link] = suffixes

    def _descend(
        self, suffixes: np.ndarray, stop_bit: np.ndarray | int
    ) -> tuple[np.ndarray, ...]:
        """Traverse nodes that test bits before ``stop_bit``; return the final links and paths."""
        link = 2 * len(self.starts) + self.group[suffixes]
        stop_bit = np.broadcast_to(stop_bit, len(suffixes))
        paths = np.zeros(len(suffixes), np.int64)
        active, path_bit = np.arange(len(suffixes)), 2**62
        while len(active):
            node = self.links[link[active]]
            can_descend = (node >= 0) & (self.bits[node] < stop_bit[active])
            active = active[can_descend]
            node = node[can_descend]
            branch = self._bit(suffixes[active], self.bits[node])
            link[active] = 2 * node + branch
            paths[active] += path_bit * branch
            path_bit //= 2
        return link, paths

    def _bit(self, suffixes: np.ndarray, bits: np.ndarray) -> np.ndarray:
        return self.data[self.starts[suffixes] + (bits >> 3)] >> (7 - (bits & 7)) & 1
