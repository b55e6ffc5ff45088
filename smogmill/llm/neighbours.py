"""Approximate maximum inner product search using stable random projections and kd-trees.

Vectors are lifted onto the unit sphere, where a larger inner product means a smaller distance, and
projected onto a few Gaussian directions. The ratio of squared projected distance to squared true
distance is then chi-square distributed. Candidates are scored in order of projected distance, and
the search stops once any vector closer than the k-th best would have been found with the chosen
confidence (Sun, Wang, Qin, Zhang and Lin, "SRS: solving c-approximate nearest neighbor queries in
high dimensional Euclidean space with a tiny index", 2014).

A top-level kd-tree splits the index into partitions of bounded size, and each task builds the
subtree for its partition. A query searches its primary partition first, and then only the
partitions that the chi-square test can't prune.
"""

from __future__ import annotations

import math
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    desc,
    explode,
    lit,
    row_number,
    size,
    sqrt,
    when,
    xxhash64,
)

from smogmill.llm.arrays import iter_chunks, lengths_to_offsets, run_offsets
from smogmill.llm.batches import Batches, Kernel, with_computed_columns
from smogmill.llm.kd_tree import KdTree
from smogmill.llm.projected_index import (
    IndexPartition,
    PartitionRouter,
    ProjectionSpace,
    cell_column,
    chi_square_quantile,
)
from smogmill.llm.tables import get_shuffle_partitions
from smogmill.session import materialize

NUM_NEIGHBOURS = 20
NUM_PROJECTIONS = 12
CONFIDENCE = 0.97

# A query is replicated to every partition within its search radius, so partition size grows with
# the square root of the index size.
FEWEST_PER_PART, MOST_PER_PART = 2**13, 2**17

# Maximum number of projected vectors used to fit the top-level tree.
MAX_SAMPLE_SIZE = 32_768

_CELLS_PER_BLOCK = 2**21
_RESULT_SCHEMA = "query_id bigint, vec_id bigint, score double"


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = NUM_NEIGHBOURS,
    confidence: float = CONFIDENCE,
    num_projections: int = NUM_PROJECTIONS,
    rows_per_part: int | None = None,
    max_sample_size: int = MAX_SAMPLE_SIZE,
) -> DataFrame:
    """Find the approximate top ``k`` of ``vectors`` by inner product for each of ``queries``.

    Both inputs have ``vec_id`` and ``embedding``; a query never matches its own id. Returns
    ``query_id``, ``rank`` (1-based; ties go to the smaller id), ``vec_id`` and ``score``, the
    double-precision inner product. Each true neighbour is found with probability at least
    ``confidence``.

    Rows with a null id are ignored, as are vectors that are null, zero or contain a null or
    non-finite component. Rows are deduplicated by id, keeping the lexicographically smallest
    vector, and shorter vectors are zero-padded.
    """
    if not 0 < confidence < 1 or num_projections < 2 or num_projections % 2:
        raise ValueError(
            "confidence must be between 0 and 1, and projections even and positive"
        )
    points = materialize(_limit_duplicate_vectors(_filter_valid_vectors(vectors), k))
    queries = materialize(_filter_valid_vectors(queries))
    max_norm, num_points = points.agg(F.max("norm"), count("*")).first()
    (num_dims,) = points.unionByName(queries).agg(F.max(size("vector"))).first()
    directions = np.random.default_rng(0).normal(
        size=((num_dims or 0) + 1, num_projections)
    )
    space = ProjectionSpace(
        directions, max_norm or 1.0, chi_square_quantile(confidence, num_projections)
    )
    if rows_per_part is None:
        rows_per_part = min(
            max(32 * math.isqrt(num_points), FEWEST_PER_PART), MOST_PER_PART
        )
    router = _fit_router(points, num_points, space, rows_per_part, max_sample_size)

    def assign_partitions(df: DataFrame, route: Kernel) -> DataFrame:
        inputs = [col("vector"), xxhash64("id"), col("floor")]
        df = with_computed_columns(df, route, inputs, "parts array<bigint>", 2**16)
        return df.select(explode("parts").alias("part"), "id", "vector", "floor")

    index = assign_partitions(
        points.withColumn("floor", lit(None).cast("double")), router.part_of_point
    )
    unbounded_queries = queries.withColumn("floor", lit(-math.inf))
    primary_matches = materialize(
        _search(
            index, assign_partitions(unbounded_queries, router.home_of_query), space, k
        )
    )
    min_scores = primary_matches.groupBy(col("query_id").alias("id")).agg(
        when(count("*") == k, F.min("score")).alias("floor")
    )
    bounded_queries = queries.join(min_scores, "id", "left").fillna(
        -math.inf, ["floor"]
    )
    candidates = primary_matches.unionByName(
        _search(index, assign_partitions(bounded_queries, router.other_parts), space, k)
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    norm = sqrt(aggregate("vector", lit(0.0), lambda acc, x: acc + x * x))
    return (
        df.select(col("vec_id").cast("bigint"), col("embedding").cast("array<double>"))
        .toDF("id", "vector")
        .filter(col("id").isNotNull() & (norm > 0) & (norm < math.inf))
        .groupBy("id")
        .agg(F.min("vector").alias("vector"))
        .withColumn("norm", norm)
    )


def _limit_duplicate_vectors(points: DataFrame, k: int) -> DataFrame:
    """Keep the ``k + 1`` smallest ids for each distinct vector.

    Duplicates tie on score, so the remaining ids can never be in a query's top ``k``. Spark also
    applies this limit before the shuffle, so a very common vector doesn't cause skew.
    """
    duplicate_rank = row_number().over(Window.partitionBy("vector").orderBy("id"))
    return (
        points.withColumn("copy", duplicate_rank)
        .filter(col("copy") <= k + 1)
        .drop("copy")
    )


def _fit_router(
    points: DataFrame,
    num_points: int,
    space: ProjectionSpace,
    rows_per_part: int,
    max_sample_size: int,
) -> PartitionRouter:
    """Fit the top-level tree on a sample, then allocate partitions by each leaf's full row count."""
    sample_df = points.orderBy(xxhash64("id")).limit(max_sample_size)
    sample_df = with_computed_columns(
        sample_df, space.project_column, [col("vector")], "at array<double>"
    )
    sample = pc.list_flatten(sample_df.select("at").toArrow()["at"]).to_numpy()
    sample = sample.reshape(-1, space.directions.shape[1])
    top_tree = KdTree.fit(
        sample, min(math.ceil(num_points / rows_per_part), len(sample) // 8)
    )
    assign_leaves = partial(cell_column, space, top_tree)
    points = with_computed_columns(
        points, assign_leaves, [col("vector")], "cell bigint"
    )
    partitions_per_leaf = np.zeros(top_tree.leaves, np.int64)
    for leaf, num_rows in points.groupBy("cell").count().collect():
        partitions_per_leaf[leaf] = math.ceil(num_rows / rows_per_part)
    return PartitionRouter(space, top_tree, lengths_to_offsets(partitions_per_leaf))


def _search(
    index: DataFrame, queries: DataFrame, space: ProjectionSpace, k: int
) -> DataFrame:
    """Search each partition, sorting its points (null ``floor``) first so queries can be streamed."""
    return (
        index.unionByName(queries)
        .withColumn("turn", 2 * col("part") + col("floor").isNotNull().cast("int"))
        .repartitionById(get_shuffle_partitions(index), col("part").cast("int"))
        .sortWithinPartitions("turn", "id")
        .mapInArrow(partial(_search_partitions, space, k), _RESULT_SCHEMA)
    )


def _search_partitions(space: ProjectionSpace, k: int, batches: Batches) -> Batches:
    runs = (
        batch[start:end]
        for batch in batches
        for start, end in pairwise(run_offsets(batch["turn"].to_numpy()).tolist())
    )
    partition, query_sort_key = None, None
    for sort_key, key_runs in groupby(runs, lambda run: run["turn"][0].as_py()):
        if sort_key % 2 == 0:
            partition = IndexPartition(space, pa.concat_batches(list(key_runs)))
            query_sort_key = sort_key + 1
        elif sort_key == query_sort_key:
            for run in key_runs:
                for chunk in iter_chunks(
                    np.full(len(run), len(partition.ids)), _CELLS_PER_BLOCK
                ):
                    yield partition.search(run[chunk], k)
