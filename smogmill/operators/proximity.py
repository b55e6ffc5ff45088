"""Spatial proximity search using equi-joins on grid cells."""

from __future__ import annotations

import itertools
import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    lit,
    struct,
    when,
)

from smogmill.functions.geo import (
    AXES,
    boxes_within_distance,
    chord_km,
    build_axis_struct,
    within,
)
from smogmill.session import materialize, materialize_with_metrics

# When two boxes each have at most this many positions, their positions are compared pairwise.
MOST_COMPARED = 64

# Unresolved boxes are split into cells this many times smaller, but not below about a micrometre.
REFINEMENT_FACTOR = 4
MIN_CELL_SIZE_KM = 1e-9


def build_proximity_edges(
    points: DataFrame, radius_km: float, scope: Sequence[str] = ()
) -> DataFrame:
    """Build edges ``(a, b)`` with the same connected components as all pairs within ``radius_km``.

    ``points`` has ``node`` and ``position``; only points with equal ``scope`` columns are connected.
    Cells are small enough that all their points are within range of each other, so each point
    connects only to its cell's representative node, and two cells need at most one edge. Bounding
    boxes usually determine whether that edge exists. Dense boxes that remain unresolved are
    subdivided, and only small boxes have their positions compared pairwise.
    """
    side = chord_km(radius_km) / math.sqrt(len(AXES))
    cell = col("_key._cell")
    keyed_points = points.withColumn("_key", _cell_key(scope, side))
    cells = materialize(
        _aggregate_bounding_boxes(keyed_points, ["_key"], F.min("node").alias("a"))
    )
    edge_dfs = [keyed_points.join(cells, "_key").select("a", col("node").alias("b"))]

    # Points within the radius are at most two cells apart on each axis.
    scoped_cells = cells.select("*", *(f"_key.{name}" for name in scope))
    other_cells = _add_other_prefix(
        scoped_cells.withColumn("_block", grid_cell(cell, 4))
    ).withColumnRenamed("a", "b")
    pairs = (
        scoped_cells.withColumn("_block", explode_nearby_cells(cell, 2))
        .join(other_cells, [*scope, "_block"])
        .filter(cell < col("_other_key._cell"))
    )
    positions = keyed_points.select("_key", "position").distinct()
    while pairs is not None:
        side /= REFINEMENT_FACTOR
        new_edges, unresolved = _classify_box_pairs(
            pairs, positions, radius_km, side >= MIN_CELL_SIZE_KM
        )
        edge_dfs.append(new_edges)
        pairs, positions = (
            (None, None)
            if unresolved is None
            else _refine_box_pairs(unresolved, positions, scope, side)
        )
    return (
        reduce(DataFrame.unionByName, edge_dfs).filter(col("a") != col("b")).distinct()
    )


def bounding_box(position: Column) -> tuple[Column, Column]:
    """Return aggregate expressions for the low and high corners of a group's bounding box."""
    return (
        build_axis_struct(lambda axis: F.min(position[axis])).alias("_low"),
        build_axis_struct(lambda axis: F.max(position[axis])).alias("_high"),
    )


def grid_cell(point: Column, side: float) -> Column:
    """Return the cubic grid cell that contains the point."""
    return build_axis_struct(lambda axis: floor(point[axis] / side))


def explode_nearby_cells(point: Column, radius: float) -> Column:
    """Explode a point into the eight cells of side ``2 * radius`` that may lie within ``radius``."""
    min_cell = {axis: floor((point[axis] - radius) / (2 * radius)) for axis in AXES}
    axis_indices = (
        [(min_cell[axis] + offset).alias(axis) for offset in (0, 1)] for axis in AXES
    )
    return explode(array(*(struct(*cell) for cell in itertools.product(*axis_indices))))


def _cell_key(scope: Sequence[str], side: float) -> Column:
    return struct(*scope, grid_cell(col("position"), side).alias("_cell"))


def _aggregate_bounding_boxes(
    positions: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Compute each group's ``_box``: its corners, row count and a sample position."""
    position = col("position")
    box = struct(
        *bounding_box(position),
        count("*").alias("size"),
        F.min(position).alias("sample"),
    )
    return positions.groupBy(*keys).agg(box.alias("_box"), *aggregates)


def _add_other_prefix(rows: DataFrame) -> DataFrame:
    names = ("_key", "_box", "_parent", "position")
    return rows.withColumnsRenamed(
        {name: f"_other_{name.lstrip('_')}" for name in names}
    )


def _classify_box_pairs(
    pairs: DataFrame, positions: DataFrame, radius_km: float, can_refine: bool
) -> tuple[DataFrame, DataFrame | None]:
    """Return the confirmed edges and the dense box pairs that still need refinement, if any."""
    box = col("_box")
    other_box = col("_other_box")
    is_small = (greatest(box["size"], other_box["size"]) <= MOST_COMPARED) | lit(
        not can_refine
    )
    state = (
        when(within(box["sample"], other_box["sample"], radius_km), "linked")
        .when(is_small, "small")
        .otherwise("crowded")
    )
    in_range = boxes_within_distance(
        (box["_low"], box["_high"]), (other_box["_low"], other_box["_high"]), radius_km
    )
    pairs, (dense_count,) = materialize_with_metrics(
        pairs.filter(in_range).select(
            "a", "b", "_key", "_other_key", state.alias("state")
        ),
        count_if(col("state") == "crowded"),
    )
    sample_edges = pairs.filter(col("state") == "linked").select("a", "b")
    remaining_pairs = (
        pairs.join(sample_edges, ["a", "b"], "left_anti") if dense_count else pairs
    )
    pairwise_matches = (
        remaining_pairs.filter(col("state") == "small")
        .join(positions, "_key")
        .join(_add_other_prefix(positions), "_other_key")
        .filter(within(col("position"), col("_other_position"), radius_km))
    )
    unresolved = (
        remaining_pairs.filter(col("state") == "crowded") if dense_count else None
    )
    return sample_edges.unionByName(pairwise_matches.select("a", "b")), unresolved


def _refine_box_pairs(
    pairs: DataFrame, positions: DataFrame, scope: Sequence[str], side: float
) -> tuple[DataFrame, DataFrame]:
    """Split boxes into cells of size ``side`` and return the child box pairs and their positions."""
    parent_keys = pairs.select(explode(array("_key", "_other_key")).alias("_key"))
    child_key_columns = {
        "_parent": col("_key"),
        "_key": _cell_key([f"_key.{name}" for name in scope], side),
    }
    positions = materialize(
        positions.join(parent_keys.distinct(), "_key", "left_semi").withColumns(
            child_key_columns
        )
    )
    child_boxes = _aggregate_bounding_boxes(positions, ["_parent", "_key"])
    child_pairs = (
        pairs.withColumnsRenamed({"_key": "_parent", "_other_key": "_other_parent"})
        .join(child_boxes, "_parent")
        .join(_add_other_prefix(child_boxes), "_other_parent")
    )
    return child_pairs, positions.drop("_parent")
