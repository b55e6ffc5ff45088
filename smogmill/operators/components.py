"""Connected components by iterative graph contraction.

In each pass, every task merges the nodes connected by its own slice of the edges. A node that
appears in several tasks creates edges between its roots, and those edges form the much smaller
graph of the next pass. Roots are chosen by a hash that is reseeded on each pass, which shrinks even
a long chain by a constant factor per pass (Bögeholz, Brand and Todor, "In-database connected
component analysis", 2020).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, min_by, when, xxhash64

from smogmill.operators.sizing import materialize_lookup
from smogmill.session import materialize

EDGES_PER_SLICE = 2_000_000

Batches = Iterator[pa.RecordBatch]


def connected_components(
    edges: DataFrame, links_per_slice: int = EDGES_PER_SLICE
) -> DataFrame:
    """Label each ``node`` of the bigint edges ``(a, b)`` with a representative of its ``component``."""
    parents_by_pass = []
    while True:
        seed = len(parents_by_pass)
        local_roots = materialize(_contract_slices(edges, seed, links_per_slice))
        parents = local_roots.groupBy("node").agg(
            min_by("root", _hash_rank("root", seed)).alias("parent")
        )
        parents_by_pass.append(parents)
        root_edges = local_roots.join(parents, "node").filter(
            col("root") != col("parent")
        )
        edges = materialize(
            root_edges.select("root", "parent").distinct().toDF("a", "b")
        )
        if edges.isEmpty():
            break

    labels = parents_by_pass.pop().toDF("node", "component")
    for parents in reversed(parents_by_pass):
        merged_roots = materialize_lookup(labels.toDF("parent", "component"))
        labels = parents.join(merged_roots, "parent", "left").select(
            "node", coalesce("component", "parent").alias("component")
        )
    return labels


def with_component(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add the ``component`` of each row's ``node``; an isolated node is its own component."""
    labelled = nodes.join(connected_components(edges), "node", "left")
    return labelled.withColumn("component", coalesce("component", "node"))


def find_min_reachable_nodes(edges: np.ndarray, num_nodes: int) -> np.ndarray:
    """Return the smallest node reachable from each node. Each column of ``edges`` is one edge."""
    root = np.arange(num_nodes)
    while edges.size:
        np.minimum.at(root, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(root[root], root):
            root = root[root]
        edges = root[edges]
        edges = edges[:, edges[0] != edges[1]]
    return root


def _hash_rank(node_col: str, seed: int) -> Column:
    return xxhash64(lit(seed), node_col)


def _contract_slices(edges: DataFrame, seed: int, links_per_slice: int) -> DataFrame:
    """Return each node's local root for every slice that contains the node."""
    ranks = {"rank_a": _hash_rank("a", seed), "rank_b": _hash_rank("b", seed)}
    ranked = edges.select("a", "b").withColumns(ranks)
    max_rank_node = when(col("rank_a") > col("rank_b"), col("a")).otherwise(col("b"))
    return (
        ranked.withColumn("later_end", max_rank_node)
        .hint("rebalance", "later_end")
        .drop("later_end")
        .mapInArrow(_make_slice_contractor(links_per_slice), "node bigint, root bigint")
    )


def _make_slice_contractor(links_per_slice: int) -> Callable[[Batches], Batches]:
    def contract_slice(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        a, b, rank_a, rank_b = (
            column.to_numpy() for column in pa.Table.from_batches(batches)
        )
        nodes, first_indices, edges = np.unique(
            np.r_[a, b], return_index=True, return_inverse=True
        )
        rank_order = np.argsort(np.r_[rank_a, rank_b][first_indices], kind="stable")
        nodes = nodes[rank_order]
        edges = np.argsort(rank_order)[edges].reshape(2, -1)
        return pa.record_batch(
            {"node": nodes, "root": nodes[find_min_reachable_nodes(edges, len(nodes))]}
        )

    def contract_partition(batches: Batches) -> Batches:
        buffer, num_edges = [], 0
        for batch in batches:
            buffer.append(batch)
            num_edges += len(batch)
            if num_edges >= links_per_slice:
                yield contract_slice(buffer)
                buffer, num_edges = [], 0
        if num_edges:
            yield contract_slice(buffer)

    return contract_partition
