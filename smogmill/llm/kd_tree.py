"""A balanced kd-tree with vectorized lookups and range searches."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# Margin between a split and the median point, so rounding can't move the point across the split.
_CLEARANCE = 1e-9


class KdTree(NamedTuple):
    """Array-backed kd-tree rooted at node 1.

    Node ``i`` routes points below ``cuts[i]`` on ``axes[i]`` to child ``2 * i`` and the rest to
    ``2 * i + 1``. The leaves partition the entire space and are numbered from 0.
    """

    axes: np.ndarray
    cuts: np.ndarray

    @classmethod
    def fit(cls, points: np.ndarray, min_leaves: int) -> KdTree:
        """Build at least ``min_leaves`` leaves by median splits on the highest-variance axis."""
        num_leaves = 1 << max(min_leaves - 1, 0).bit_length()
        tree = cls(np.zeros(num_leaves, np.int64), np.zeros(num_leaves))
        points_by_node = {1: points}
        for node in range(1, num_leaves):
            node_points = points_by_node.pop(node)
            if len(node_points):
                tree.axes[node] = node_points.var(axis=0).argmax()
                tree.cuts[node] = (
                    np.median(node_points[:, tree.axes[node]]) - _CLEARANCE
                )
            is_left = node_points[:, tree.axes[node]] < tree.cuts[node]
            points_by_node[2 * node], points_by_node[2 * node + 1] = (
                node_points[is_left],
                node_points[~is_left],
            )
        return tree

    @property
    def leaves(self) -> int:
        """The number of leaves."""
        return len(self.axes)

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        """Return the index of the leaf that contains each point."""
        node = np.ones(len(points), np.int64)
        rows = np.arange(len(points))
        for _ in range(self.leaves.bit_length() - 1):
            node = 2 * node + (points[rows, self.axes[node]] >= self.cuts[node])
        return node - self.leaves

    def within(
        self, queries: np.ndarray, squared_radii: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each leaf in range with the indices of the query points in range of it.

        A leaf is in range of query ``i`` if their squared distance is at most ``squared_radii[i]``.
        """
        stack = [(1, np.arange(len(queries)), np.zeros_like(queries))]
        while stack:
            node, rows, axis_distances = stack.pop()
            if node >= self.leaves:
                yield node - self.leaves, rows
                continue
            axis = self.axes[node]
            signed_distance = queries[rows, axis] - self.cuts[node]
            for child, distance in (
                (2 * node, signed_distance),
                (2 * node + 1, -signed_distance),
            ):
                child_distances = axis_distances.copy()
                child_distances[:, axis] = np.maximum(axis_distances[:, axis], distance)
                in_range = (
                    np.einsum("ij,ij->i", child_distances, child_distances)
                    <= squared_radii[rows]
                )
                if in_range.any():
                    stack.append((child, rows[in_range], child_distances[in_range]))
