"""Executor-side nearest neighbour search: vector projection, routing and per-partition search."""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from smogmill.llm.arrays import expand_ranges, build_list_array, lengths_to_offsets
from smogmill.llm.batches import to_numpy_columns
from smogmill.llm.kd_tree import KdTree

# Leaf count and leaf size limits for a partition's tree. Each search step scores about as many
# points as one leaf holds.
MOST_LEAVES, FEWEST_PER_LEAF = 128, 64

_ROUNDING_SLACK = 1e-9


def chi_square_quantile(probability: float, degrees_of_freedom: int) -> float:
    """Return the chi-square quantile for even degrees of freedom, where the CDF is a finite sum."""
    low, high = 0.0, 100.0 + 10.0 * degrees_of_freedom
    for _ in range(100):
        middle = (low + high) / 2
        terms = (
            (middle / 2) ** i / math.factorial(i)
            for i in range(degrees_of_freedom // 2)
        )
        is_below = 1 - math.exp(-middle / 2) * sum(terms) < probability
        low, high = (middle, high) if is_below else (low, middle)
    return high


class ProjectionSpace(NamedTuple):
    """The projection matrix, maximum indexed vector norm, and chi-square quantile for pruning."""

    directions: np.ndarray
    longest: float
    quantile: float

    def dense(self, vectors: pa.Array) -> np.ndarray:
        """Convert vectors to a dense matrix with one zero-padded row per vector."""
        lengths = pc.list_value_length(vectors).to_numpy()
        matrix = np.zeros((len(vectors), len(self.directions) - 1))
        matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = (
            vectors.flatten().to_numpy()
        )
        return matrix

    def project_points(self, matrix: np.ndarray) -> np.ndarray:
        """Scale indexed vectors, append a component that gives them unit norm, and project them."""
        scaled = matrix / self.longest
        extra_component = np.sqrt(
            np.maximum(1 - np.einsum("ij,ij->i", scaled, scaled), 0)
        )
        return np.column_stack([scaled, extra_component]) @ self.directions

    def project_queries(self, matrix: np.ndarray) -> np.ndarray:
        """Normalize and project queries; their extra component is zero."""
        return (
            matrix
            / np.linalg.norm(matrix, axis=1, keepdims=True)
            @ self.directions[:-1]
        )

    def project_column(self, vectors: pa.Array) -> tuple[list]:
        """Apply :meth:`project_points` to an Arrow array and return the result as a column."""
        return (list(self.project_points(self.dense(vectors))),)

    def reach(self, queries: np.ndarray, min_scores: np.ndarray) -> np.ndarray:
        """Return each query's squared search radius in the projected space.

        Beyond this radius, the chi-square test rules out scores above ``min_scores``.
        """
        cosines = min_scores / (np.linalg.norm(queries, axis=1) * self.longest)
        return self.quantile * (2 - 2 * cosines + _ROUNDING_SLACK)


def cell_column(
    space: ProjectionSpace, top: KdTree, vectors: pa.Array
) -> tuple[np.ndarray]:
    """Return the leaf of the top-level tree that contains each indexed vector."""
    return (top.leaf_of(space.project_points(space.dense(vectors))),)


class PartitionRouter(NamedTuple):
    """Routes vectors to a top-level leaf, then by hash across as many partitions as it needs."""

    space: ProjectionSpace
    top: KdTree
    first_part: np.ndarray

    def part_of_point(
        self, vectors: pa.Array, salts: pa.Array, _: pa.Array
    ) -> tuple[list]:
        """Return the single partition that stores each indexed vector."""
        return (
            self._part(*cell_column(self.space, self.top, vectors), salts)[
                :, None
            ].tolist(),
        )

    def home_of_query(
        self, vectors: pa.Array, salts: pa.Array, _: pa.Array
    ) -> tuple[list]:
        """Return each query's primary partition, which is searched first."""
        leaves = self.top.leaf_of(self.space.project_queries(self.space.dense(vectors)))
        return (self._part(leaves, salts)[:, None].tolist(),)

    def other_parts(
        self, vectors: pa.Array, salts: pa.Array, min_scores: pa.Array
    ) -> tuple[pa.Array]:
        """Return the non-primary partitions where a match may reach each query's minimum score."""
        queries = self.space.dense(vectors)
        projected_queries = self.space.project_queries(queries)
        in_radius = np.zeros((len(queries), self.top.leaves), bool)
        for leaf, rows in self.top.within(
            projected_queries, self.space.reach(queries, min_scores.to_numpy())
        ):
            in_radius[rows, leaf] = True
        rows, leaves = np.nonzero(in_radius)
        partition_counts = np.diff(self.first_part)[leaves]
        rows = np.repeat(rows, partition_counts)
        partitions = expand_ranges(self.first_part[leaves], partition_counts)
        is_secondary = (
            partitions != self._part(self.top.leaf_of(projected_queries), salts)[rows]
        )
        return (
            build_list_array(
                rows[is_secondary], len(queries), pa.array(partitions[is_secondary])
            ),
        )

    def _part(self, leaves: np.ndarray, salts: pa.Array) -> np.ndarray:
        partition_counts = np.maximum(np.diff(self.first_part)[leaves], 1)
        return self.first_part[leaves] + salts.to_numpy() % partition_counts


class IndexPartition:
    """The points in one index partition and a kd-tree over their projections."""

    def __init__(self, space: ProjectionSpace, points: pa.RecordBatch):
        vectors = space.dense(points["vector"])
        projected = space.project_points(vectors)
        self.step = max(len(points) // MOST_LEAVES, FEWEST_PER_LEAF)
        self.space, self.tree = space, KdTree.fit(projected, len(points) // self.step)
        leaves = self.tree.leaf_of(projected)
        order = np.argsort(leaves, kind="stable")
        self.leaf_offsets = lengths_to_offsets(
            np.bincount(leaves, minlength=self.tree.leaves)
        )
        self.ids = points["id"].to_numpy()[order]
        self.vectors = vectors[order]
        self.projected = projected[order]

    def search(self, query_batch: pa.RecordBatch, k: int) -> pa.RecordBatch:
        """Return up to ``k`` best matches per query.

        Candidates are scored in order of projected distance until the stopping condition is met.
        """
        query_ids, min_scores = to_numpy_columns(query_batch, "id", "floor")
        queries = self.space.dense(query_batch["vector"])
        squared_radii = self.space.reach(queries, min_scores)
        distances = self._projected_distances(
            self.space.project_queries(queries), squared_radii
        )
        distance_order = np.argsort(distances, axis=1)
        scores = np.full(distances.shape, -np.inf)
        top_scores = np.full((len(query_ids), k), -np.inf)
        active = np.arange(len(query_ids))
        step = max(k, self.step)
        for start in range(0, len(self.ids), step):
            active = active[
                distances[active, distance_order[active, start]]
                <= squared_radii[active]
            ]
            if not len(active):
                break
            candidates = distance_order[active, start : start + step]
            candidate_scores = np.einsum(
                "qnd,qd->qn", self.vectors[candidates], queries[active]
            )
            candidate_scores[self.ids[candidates] == query_ids[active, None]] = -np.inf
            scores[active[:, None], candidates] = candidate_scores
            top_scores[active] = np.sort(
                np.hstack([top_scores[active], candidate_scores]), axis=1
            )[:, -k:]
            squared_radii = self.space.reach(
                queries, np.maximum(top_scores[:, 0], min_scores)
            )

        thresholds = np.maximum(top_scores[:, 0], min_scores)[:, None]
        query_indices, point_indices = np.nonzero(
            (scores >= thresholds) & (scores > -np.inf)
        )
        order = np.lexsort(
            (
                self.ids[point_indices],
                -scores[query_indices, point_indices],
                query_indices,
            )
        )
        match_counts = np.bincount(query_indices, minlength=len(query_ids))
        top_k = order[
            expand_ranges(
                lengths_to_offsets(match_counts)[:-1], np.minimum(match_counts, k)
            )
        ]
        query_indices = query_indices[top_k]
        point_indices = point_indices[top_k]
        return pa.record_batch(
            {
                "query_id": query_ids[query_indices],
                "vec_id": self.ids[point_indices],
                "score": scores[query_indices, point_indices],
            }
        )

    def _projected_distances(
        self, projected_queries: np.ndarray, squared_radii: np.ndarray
    ) -> np.ndarray:
        """Return squared distances to points in leaves within the search radius, else infinity."""
        distances = np.full((len(projected_queries), len(self.ids)), np.inf)
        for leaf, rows in self.tree.within(projected_queries, squared_radii):
            leaf_slice = slice(*self.leaf_offsets[leaf : leaf + 2])
            queries = projected_queries[rows]
            points = self.projected[leaf_slice]
            squared_norm_sums = np.square(queries).sum(axis=1)[:, None] + np.square(
                points
            ).sum(axis=1)
            distances[rows, leaf_slice] = squared_norm_sums - 2 * queries @ points.T
        return distances
