"""Tests for nearest-neighbour search against a brute-force reference."""

import math

import numpy as np
import pytest

from smogmill.llm import queries
from smogmill.llm.kd_tree import KdTree
from smogmill.llm.neighbours import find_nearest_neighbours
from smogmill.llm.projected_index import chi_square_quantile
from tests.llm.corpora import read_table_rows, with_conflicting_columns
from tests.support import create_df, group_rows

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def validate_and_compute_recall(results, vectors, query_ids, k):
    """Validate scores and ranks, and return recall@k against the exact neighbours."""
    rows_by_query = group_rows(sorted(results), "query_id")
    hits = 0
    assert {query_id for query_id, in rows_by_query} == set(query_ids)
    for (query_id,), rows in rows_by_query.items():
        scores = {
            i: float(np.dot(vectors[query_id], v))
            for i, v in vectors.items()
            if i != query_id
        }
        assert [row["rank"] for row in rows] == list(range(1, k + 1))
        assert [row.score for row in rows] == pytest.approx(
            [scores[r.vec_id] for r in rows], 1e-12
        )
        assert rows == sorted(rows, key=lambda row: (-row.score, row.vec_id))
        hits += len(
            {r.vec_id for r in rows}
            & set(sorted(scores, key=lambda i: (-scores[i], i))[:k])
        )
    return hits / (k * len(query_ids))


def test_similar_vectors_meets_recall_target(spark, medium_dir):
    vectors = dict(read_table_rows(medium_dir, "embeddings", "vec_id", "embedding"))
    results = queries.similar_vectors(spark, medium_dir).collect()
    assert (
        validate_and_compute_recall(
            results, vectors, [i for i in vectors if i % 20 == 0], 20
        )
        >= 0.95
    )


def test_recall_with_many_partitions_varying_norms_and_duplicate_vectors(
    spark, tiny_batches
):
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(30, 24))[rng.integers(30, size=3_000)]
    matrix = (matrix + 0.3 * rng.normal(size=matrix.shape)) * rng.uniform(
        0.5, 2, (3_000, 1)
    )
    matrix[::3] = 2 * matrix[0]
    vectors_df = create_df(
        spark, VECTORS_SCHEMA, enumerate(matrix.tolist())
    ).repartition(3)
    result_df = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id % 25 = 0"), k=10, rows_per_part=300
    )
    assert (
        validate_and_compute_recall(
            result_df.collect(), dict(enumerate(matrix)), range(0, 3_000, 25), 10
        )
        >= 0.95
    )


def test_early_termination_threshold_controls_recall(spark):
    matrix = np.random.default_rng(1).normal(size=(4_000, 48))
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    vectors_df = create_df(spark, VECTORS_SCHEMA, enumerate(matrix.tolist()))
    result_dfs = (
        find_nearest_neighbours(vectors_df, vectors_df.filter("vec_id < 60"), 10, p)
        for p in (0.3, 0.97)
    )
    low_recall, high_recall = (
        validate_and_compute_recall(
            df.collect(), dict(enumerate(matrix)), range(60), 10
        )
        for df in result_dfs
    )
    assert 0.3 <= low_recall < 0.8 and high_recall >= 0.95


def test_handles_edge_case_vectors_ties_and_duplicate_rows(spark):
    rows = [
        (1, [1, 0]),
        (1, [1, 0]),
        (3, [2, 5]),
        (2, [2, -5]),
        (4, [-1]),
        (None, [9, 9]),
    ]
    rows += enumerate(
        [None, [], [0, 0], [1, None], [math.nan, 1], [math.inf, 1]], start=10
    )
    vectors_df = with_conflicting_columns(
        create_df(spark, VECTORS_SCHEMA, rows), "id", "vector", "score"
    )
    result_df = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id = 1 OR vec_id >= 10")
    )
    assert sorted(result_df.collect()) == [
        (1, 1, 2, 2.0),
        (1, 2, 3, 2.0),
        (1, 3, 4, -1.0),
    ]


def test_range_search_prunes_leaves_without_missing_points_within_radius():
    rng = np.random.default_rng(2)
    points = rng.normal(size=(2_000, 3)).round(1)
    centres = rng.normal(size=(50, 3))
    tree = KdTree.fit(points, 50)
    visited = np.zeros((50, 64), bool)
    for leaf, rows in tree.within(centres, np.full(50, 0.25)):
        visited[rows, leaf] = True
    centre_idx, point_idx = np.nonzero(
        np.square(centres[:, None] - points).sum(axis=2) <= 0.25
    )
    assert (
        visited[centre_idx, tree.leaf_of(points)[point_idx]].all()
        and visited.mean() < 0.25
    )


@pytest.mark.parametrize("degrees, tabulated", [(2, 5.991), (12, 21.026)])
def test_chi_square_quantiles(degrees, tabulated):
    assert chi_square_quantile(0.95, degrees) == pytest.approx(tabulated, abs=1e-3)
