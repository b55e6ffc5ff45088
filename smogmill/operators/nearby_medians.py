"""Exact medians of the points within a radius of each point, without a pairwise join.

Given a bounding box of query centres, most points are within range of either all the centres or
none. Only boundary points differ between centres, and each can shift the median by just half a
rank. So of the shared points (those in range of every centre), only a narrow band around their
median matters; the rest collapse into two weights. Recursively bisecting the boxes takes about
n ** 1.5 steps, compared with n ** 2 for all pairs.

Spark subdivides the boxes until each fits in one task, and NumPy continues from there.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    floor,
    greatest,
    inline,
    least,
    lit,
    struct,
    when,
)

from smogmill.functions.geo import (
    AXES,
    box_within_radius,
    boxes_within_distance,
    chord_km,
    build_axis_struct,
)
from smogmill.operators.keyed import join_on_keys
from smogmill.operators.proximity import bounding_box, grid_cell, explode_nearby_cells
from smogmill.operators.quantiles import get_values_at_ranks
from smogmill.operators.sizing import (
    MAX_ROWS_PER_GROUP,
    materialize_lookup,
    split_skewed_groups,
)
from smogmill.session import materialize

# Maximum number of centre-point pairs for which a box is computed by brute force.
MOST_DIRECT_PAIRS = 20_000

_VALUE, _WEIGHT = 3, 4


def middles_within(
    points: DataFrame,
    scope: Sequence[str],
    radius_km: float,
    most_rows: int = MAX_ROWS_PER_GROUP,
) -> DataFrame:
    """Return, per ``scope`` and ``position``, the ``total`` weight within the radius (including
    its own) and ``middles``, the values at the 1-based rank ``total // 2`` and the next two ranks.

    ``points`` has ``position``, a finite ``value`` and an integer ``weight``, and is read twice.
    An out-of-range rank yields an arbitrary value.
    """
    tile_keys = [*scope, "_box"]
    position = col("position")
    chord_radius = chord_km(radius_km)
    centres = points.select(
        *scope, position, grid_cell(position, 2 * chord_radius).alias("_cell")
    )
    candidates = points.withColumn(
        "_parent", explode_nearby_cells(position, chord_radius)
    )
    centres = centres.distinct().withColumn("_parent", col("_cell"))
    rows = _assign_to_boxes(centres, candidates, scope, radius_km)
    leaf_dfs = []
    while rows is not None:
        regular_df, skewed_df = split_skewed_groups(
            materialize(rows), tile_keys, max(most_rows, 8)
        )
        leaf_dfs.append(regular_df)
        rows = (
            None
            if skewed_df is None
            else _clamp_to_median_bounds(
                _subdivide_boxes(skewed_df, scope, radius_km), tile_keys
            )
        )

    def compute_medians(tiles: pa.Array) -> pa.Array:
        return _compute_tile_medians(tiles, chord_radius**2)

    schema_prefix = (
        "array<struct<position struct<x double, y double, z double>, total bigint,"
    )
    medians_udf = arrow_udf(compute_medians, f"{schema_prefix} middles array<double>>>")
    members = collect_list(struct("position.*", "value", "weight"))
    tiles = (
        reduce(DataFrame.unionByName, leaf_dfs)
        .groupBy(tile_keys)
        .agg(members.alias("_members"))
    )
    return tiles.select(*scope, inline(medians_udf("_members")))


def _assign_to_boxes(
    centres: DataFrame, candidates: DataFrame, scope: Sequence[str], radius_km: float
) -> DataFrame:
    """Group centres into boxes by ``_cell`` and join each box to in-range candidates on ``_parent``.

    Centre rows have a null value. Candidates in range of the whole box get a null position.
    """
    position = col("position")
    box = (col("_box._low"), col("_box._high"))
    cell_keys = [*scope, "_parent", "_cell"]
    boxes = materialize_lookup(
        centres.groupBy(cell_keys).agg(struct(*bounding_box(position)).alias("_box"))
    )
    boundary_position = when(
        ~box_within_radius(box, position, radius_km), position
    ).alias("position")
    box_candidates = (
        candidates.join(boxes, [*scope, "_parent"])
        .filter(
            position.isNull()
            | boxes_within_distance(box, (position, position), radius_km)
        )
        .select(*scope, "_box", boundary_position, "value", "weight")
    )
    box_centres = centres.join(boxes, cell_keys).select(*scope, "_box", position)
    return box_candidates.unionByName(box_centres, allowMissingColumns=True)


def _subdivide_boxes(
    rows: DataFrame, scope: Sequence[str], radius_km: float
) -> DataFrame:
    def is_in_upper_half(axis: str) -> Column:
        coord = col("position")[axis]
        return coord - col("_parent._low")[axis] > col("_parent._high")[axis] - coord

    rows = rows.withColumnRenamed("_box", "_parent")
    is_centre = col("value").isNull()
    centres = rows.filter(is_centre).withColumn(
        "_cell", build_axis_struct(is_in_upper_half)
    )
    return materialize(
        _assign_to_boxes(centres, rows.filter(~is_centre), scope, radius_km)
    )


def _clamp_to_median_bounds(rows: DataFrame, tile_keys: Sequence[str]) -> DataFrame:
    """Clamp the values of each box's shared points to the interval that can contain a median."""
    is_shared = col("position").isNull()
    boundary_weight = col("_rim")
    boundary_weight_sum = coalesce(F.sum(when(~is_shared, col("weight"))), lit(0))
    boundary_totals = materialize_lookup(
        rows.groupBy(tile_keys).agg(boundary_weight_sum.alias("_rim"))
    )
    shared = rows.filter(is_shared).join(boundary_totals, tile_keys)
    bounds = get_values_at_ranks(
        shared,
        [*tile_keys, "_rim"],
        _least=lambda total: greatest(floor((total - boundary_weight) / 2), lit(1)),
        _most=lambda total: least(floor((total + boundary_weight) / 2) + 2, total),
    )
    clamped = (
        join_on_keys(shared, materialize_lookup(bounds.drop("_rim")), tile_keys)
        .groupBy(*tile_keys, least(greatest("value", "_least"), "_most").alias("value"))
        .agg(F.sum("weight").alias("weight"))
    )
    return rows.filter(~is_shared).unionByName(clamped, allowMissingColumns=True)


def _compute_tile_medians(tiles: pa.Array, limit: float) -> pa.Array:
    """Compute the total weight and middle values for every centre in each tile.

    Tile rows are x, y, z, value and weight, with nulls read as NaN. ``limit`` is the squared
    chord radius.
    """
    fields = tiles.flatten().flatten()
    members = np.column_stack(
        [field.to_numpy(zero_copy_only=False) for field in fields]
    )
    offsets = np.r_[0, np.cumsum(tiles.value_lengths().to_numpy())]
    is_centre = np.isnan(members[:, _VALUE])
    results = []
    for start, end in pairwise(offsets):
        tile = members[start:end]
        centres = is_centre[start:end]
        candidates = tile[~centres]
        results.append(
            _settle(
                tile[centres, :3], candidates[np.argsort(candidates[:, _VALUE])], limit
            )
        )
    results = np.concatenate(results)
    columns = [
        pa.StructArray.from_arrays(list(members[is_centre, :3].T), AXES),
        results[:, 0].astype(np.int64),
        pa.ListArray.from_arrays(
            np.arange(0, 3 * len(results) + 1, 3), results[:, 1:].ravel()
        ),
    ]
    centres = pa.StructArray.from_arrays(columns, ["position", "total", "middles"])
    return pa.ListArray.from_arrays(np.r_[0, np.cumsum(is_centre)][offsets], centres)


def _settle(centres: np.ndarray, candidates: np.ndarray, limit: float) -> np.ndarray:
    """Return each centre's total weight and three middle values, given candidates sorted by value."""
    if len(centres) == 1 or len(centres) * len(candidates) <= MOST_DIRECT_PAIRS:
        out_of_range = (
            np.square(centres[:, None] - candidates[:, :3]).sum(axis=2) > limit
        )
        cum_weights = np.cumsum(
            np.where(out_of_range, 0, candidates[:, _WEIGHT]), axis=1
        )
        ranks = cum_weights[:, -1:] // 2 + np.arange(3)
        indices = (cum_weights[:, None, :-1] < ranks[:, :, None]).sum(axis=2)
        return np.column_stack([cum_weights[:, -1], candidates[indices, _VALUE]])
    results = np.empty((len(centres), 4))
    for half in np.array_split(
        np.argsort(centres[:, np.ptp(centres, axis=0).argmax()]), 2
    ):
        results[half] = _settle(
            centres[half], _prune_candidates(centres[half], candidates, limit), limit
        )
    return results


def _prune_candidates(
    centres: np.ndarray, candidates: np.ndarray, limit: float
) -> np.ndarray:
    """Drop out-of-range candidates and clamp shared ones for the bounding box of ``centres``.

    This is the NumPy equivalent of :func:`_assign_to_boxes` and :func:`_clamp_to_median_bounds`.
    """
    below = centres.min(axis=0) - candidates[:, :3]
    above = candidates[:, :3] - centres.max(axis=0)
    out_of_range = (
        np.square(np.maximum(np.maximum(below, above), 0)).sum(axis=1) > limit
    )
    is_boundary = (np.square(np.minimum(below, above)).sum(axis=1) > limit)[
        ~out_of_range
    ]
    candidates = candidates[~out_of_range]
    shared = np.flatnonzero(~is_boundary)
    if not len(shared):
        return candidates
    candidates[shared, :3] = np.nan
    cum_weights = np.cumsum(candidates[shared, _WEIGHT])
    boundary_weight = candidates[is_boundary, _WEIGHT].sum()
    bounds = np.searchsorted(
        cum_weights[:-1],
        [
            (cum_weights[-1] - boundary_weight) // 2,
            (cum_weights[-1] + boundary_weight) // 2 + 2,
        ],
    )
    clamped_indices = np.clip(np.arange(len(shared)), *bounds)
    candidates[shared, _WEIGHT] = np.bincount(
        clamped_indices, candidates[shared, _WEIGHT], len(shared)
    )
    return candidates[candidates[:, _WEIGHT] > 0]
