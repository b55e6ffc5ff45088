"""Tests for generic operators against brute force, with low thresholds to cover every code path."""

import itertools
import random
import statistics
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, floor, lit, sequence, when

from smogmill.functions.geo import to_cartesian
from smogmill.operators import nearby_medians, proximity, sizing
from smogmill.operators.clipping import sigma_clip
from smogmill.operators.components import connected_components
from smogmill.operators.keyed import join_on_keys, get_latest_per_key, merge_records
from smogmill.operators.ordering import with_row_number, with_preceding_aggregates
from smogmill.operators.outliers import find_mad_outliers
from smogmill.operators.quantiles import compute_medians, value_counts
from smogmill.operators.regression import fit_least_squares
from smogmill.operators.rows import explode_nested
from smogmill.operators.sizing import (
    materialize_lookup,
    split_skewed_groups,
    repartition_if_few_splits,
)
from smogmill.operators.timeseries import find_constant_runs
from tests import brute_force
from tests.support import (
    as_dicts,
    as_tuples,
    assert_same_rows,
    at,
    create_df,
    group_rows,
    get_physical_plan,
)

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture
def skewed_values():
    rng = random.Random(2)
    return {
        "wide": [rng.lognormvariate(2, 0.7) for _ in range(300)],
        None: [float(rng.randrange(-3, 4)) for _ in range(200)]
        + [500.0, -90.0, 1e-300],
        "small": [1.0, 2.0] * 10 + [3.0, 99.0],
        "constant": [0.5] * 150,
        "narrow": [-500 - rng.expovariate(1) / 1000 for _ in range(140)],
        "single": [7.0],
    }


def create_values_df(spark, groups):
    rows = [(key, value) for key, values in groups.items() for value in values]
    return create_df(spark, "key string, value double", rows)


def test_join_on_keys_is_null_safe(spark):
    left_df = create_df(spark, "key string, a int", [(None, 1), ("x", 2)])
    right_df = create_df(spark, "key string, b int", [(None, 3), ("y", 4)])
    joined_df = join_on_keys(left_df, right_df, ["key"], "full")
    assert as_tuples(joined_df, "key", "a", "b") == [
        (None, 1, 3),
        ("x", 2, None),
        ("y", None, 4),
    ]


def test_get_latest_per_key_keeps_entire_row_including_nulls(spark):
    df = create_df(
        spark,
        "key int, rank int, a string",
        [(1, None, "x"), (1, 1, "y"), (1, 2, None)],
    )
    latest_df = get_latest_per_key(df, ["key"], ["rank"], rows=count("*"))
    assert as_dicts(latest_df) == [{"key": 1, "rank": 2, "a": None, "rows": 3}]


@pytest.mark.parametrize(
    "recursive, place", [(False, {"x": None, "y": 3}), (True, {"x": 1, "y": 3})]
)
def test_records_merge_field_by_field(spark, recursive, place):
    rows = [
        (1, 1, "old", {"x": 1, "y": 2}),
        (1, 2, None, {"x": None, "y": 3}),
        (2, 1, None, None),
    ]
    df = create_df(
        spark, "id int, age int, name string, place struct<x: int, y: int>", rows
    )
    assert_same_rows(
        merge_records(df, ["id"], ["age"], recursive),
        [
            {"id": 1, "name": "old", "place": place},
            {"id": 2, "name": None, "place": None},
        ],
    )


def test_merge_records_applies_list_mode_to_nested_arrays(spark):
    rows = [
        (1, 2, {"tags": ["b", "c"]}),
        (1, 1, {"tags": ["b", "a"]}),
        (1, 3, {"tags": None}),
    ]
    df = create_df(spark, "id int, age int, site struct<tags: array<string>>", rows)
    merged_df = merge_records(
        df, ["id"], ["age"], recursive=True, list_mode="append_rp"
    )
    assert merged_df.first().site.tags == ["a", "b", "c"]
    with pytest.raises(ValueError, match="unknown list mode"):
        merge_records(df, ["id"], ["age"], list_mode="shuffle")


def test_explode_nested_orders_map_entries_by_key(spark):
    sensors = expr("map('pm10', array(1), 'no2', array(3, 2))")
    exploded_df = explode_nested(
        spark.range(1), sensor=sensors, month=col("sensor.value")
    )
    assert as_tuples(exploded_df, "sensor_no", "month_no", "month") == [
        (1, 1, 3),
        (1, 2, 2),
        (2, 1, 1),
    ]


def test_explode_nested_can_reference_previously_exploded_columns(spark):
    exploded_df = explode_nested(
        spark.range(1), a=lit([2, 3]), b=sequence(lit(2), col("a"))
    )
    assert as_tuples(exploded_df, "a_no", "a", "b_no", "b") == [
        (1, 2, 1, 2),
        (2, 3, 1, 2),
        (2, 3, 2, 3),
    ]
    with pytest.raises(ValueError, match="already taken"):
        explode_nested(exploded_df, a=lit([1]))


def test_rows_are_numbered_across_partitions(spark):
    df = with_row_number(spark.range(1000), [desc("id")], "place")
    assert as_tuples(df, "place", "id") == [
        (rank, 1000 - rank) for rank in range(1, 1001)
    ]


@pytest.mark.parametrize("block_size", [None, 64])
def test_running_aggregates_carry_across_blocks(spark, block_size):
    df = spark.range(900).withColumn("key", when(col("id") % 3 > 0, col("id") % 7))
    block = block_size and floor(col("id") / block_size)
    result_df = with_preceding_aggregates(
        df, ["key"], ["id"], block, total=(F.sum, col("id")), last=(F.max, col("id"))
    )
    expected = []
    for group in group_rows(as_dicts(df), "key").values():
        ids = [row["id"] for row in group]
        expected += zip(ids, [None, *itertools.accumulate(ids)], [None, *ids])
    assert as_tuples(result_df, "id", "total", "last") == sorted(expected)


def test_lookup_is_broadcast_only_within_size_threshold(spark):
    large_df = spark.range(10**9)
    lookup_df = spark.range(2_000_000).filter("id % 100000 = 0").distinct()
    assert "Broadcast" in get_physical_plan(
        large_df.join(materialize_lookup(lookup_df), "id")
    )
    assert "Broadcast" not in get_physical_plan(
        large_df.join(materialize_lookup(lookup_df, most_bytes=50), "id")
    )


def test_only_inputs_with_few_splits_are_repartitioned(spark):
    parallelism = spark.sparkContext.defaultParallelism
    partitioned_df = spark.range(100, numPartitions=parallelism)
    assert repartition_if_few_splits(partitioned_df) is partitioned_df
    assert (
        repartition_if_few_splits(
            spark.range(100, numPartitions=1)
        ).rdd.getNumPartitions()
        == parallelism
    )


@pytest.mark.parametrize("keys_in_filter", [1, 16], ids=["by_join", "by_filter"])
def test_split_skewed_groups_preserves_all_rows(
    spark, skewed_values, monkeypatch, keys_in_filter
):
    monkeypatch.setattr(sizing, "MOST_KEYS_IN_FILTER", keys_in_filter)
    df = create_values_df(spark, skewed_values)
    regular_df, skewed_df = split_skewed_groups(df, ["key"], most_rows=150)
    assert {row.key for row in skewed_df.collect()} == {"wide", None}
    assert_same_rows(regular_df.unionByName(skewed_df), df)
    assert split_skewed_groups(df, ["key"])[1] is None


def test_medians_are_exact(spark, skewed_values):
    counts_df = value_counts(
        create_values_df(spark, skewed_values), ["key"], col("value")
    )
    expected = [
        {"key": key, "total": len(values), "median": statistics.median(values)}
        for key, values in skewed_values.items()
    ]
    assert_same_rows(compute_medians(counts_df, ["key"]), expected, tolerance=0)


@pytest.mark.parametrize("limit", [100, 1000])
def test_mad_outliers_match_brute_force_for_skewed_and_regular_groups(
    spark, skewed_values, limit
):
    expected = []
    for key, values in skewed_values.items():
        median = statistics.median(values)
        mad = statistics.median(abs(value - median) for value in values)
        outliers = [value for value in values if 0 < 4 * mad < abs(value - median)]
        expected += [
            {"key": key, "value": x, "median_value": median, "mad": mad}
            for x in outliers
        ]
    df = create_values_df(spark, skewed_values)
    assert_same_rows(
        find_mad_outliers(df, ["key"], 4, most_rows_in_task=limit), expected
    )


@pytest.mark.parametrize("limit, bands", [(1000, 1024), (100, 1024), (100, 4), (0, 1)])
def test_sigma_clip_matches_brute_force_for_skewed_and_regular_groups(
    spark, skewed_values, limit, bands
):
    columns = ("key", "total", "kept", "steps", "mean", "greatest")
    expected = [
        dict(zip(columns, (key, *brute_force.sigma_clip(values))))
        for key, values in skewed_values.items()
    ]
    df = create_values_df(spark, skewed_values)
    clipped_df = sigma_clip(
        df, ["key"], most_rows_in_task=limit, bands_per_doubling=bands
    )
    assert_same_rows(clipped_df, expected, tolerance=1e-12)


@pytest.mark.parametrize("min_length", [1, 2, 6])
def test_constant_runs_span_day_boundaries(spark, min_length):
    rng = random.Random(3)
    lengths = rng.choices([1, 1, 2, 9], k=150)
    values = [value for length in lengths for value in [rng.randrange(3)] * length]
    hours = itertools.accumulate(rng.choice([1, 5, 5, 40]) for _ in values)
    rows = [
        (at("2024-01-01") + timedelta(hours=hour), value)
        for hour, value in zip(hours, values)
    ]
    runs = [list(run) for _, run in itertools.groupby(rows, key=lambda row: row[1])]
    runs_df = find_constant_runs(
        create_df(spark, "time timestamp, v int", rows), [], "time", "v", min_length
    )
    assert as_tuples(runs_df, "first_instant", "v", "last_instant", "length") == [
        (*run[0], run[-1][0], len(run)) for run in runs if len(run) >= min_length
    ]


def test_connected_components_handles_long_chains_and_star_graphs(spark):
    nodes = random.Random(4).sample(range(-(10**12), 10**12), 700)
    edges = [
        *itertools.pairwise(nodes[:400]),
        *((nodes[400], leaf) for leaf in nodes[401:698]),
    ]
    edges += [(nodes[698], nodes[699])] * 3
    labels_df = connected_components(
        create_df(spark, "a bigint, b bigint", edges), links_per_slice=40
    )
    component_rows = group_rows(as_dicts(labels_df), "component").values()
    components = [{row["node"] for row in rows} for rows in component_rows]
    assert sorted(components, key=len) == [
        set(nodes[698:]),
        set(nodes[400:698]),
        set(nodes[:400]),
    ]


@pytest.fixture
def places():
    """Return (lat, lon) points in degrees: dense, sparse, near the pole and across the antimeridian."""
    rng = random.Random(5)
    areas = [(50, 19, 0.002), (50, 19, 0.1), (89.98, 0, 0.02), (0, 180, 0.05)]
    return [
        (
            lat + rng.uniform(-jitter, jitter),
            (lon + rng.uniform(-jitter, jitter) + 180) % 360 - 180,
        )
        for lat, lon, jitter in areas
        for _ in range(60)
    ]


def create_positions_df(spark, coordinates):
    rows = [(node, *point) for node, point in enumerate(coordinates)]
    points_df = create_df(spark, "node bigint, north double, east double", rows)
    return points_df.select(
        "node", to_cartesian(col("north"), col("east")).alias("position")
    )


def find_close_pairs(coordinates, radius_km):
    pairs = itertools.product(enumerate(coordinates), repeat=2)
    return [
        (a, b)
        for (a, p), (b, q) in pairs
        if brute_force.great_circle_km(p, q) <= radius_km
    ]


@pytest.mark.parametrize(
    "most_rows", [10_000, 150], ids=["halved in numpy", "and in spark"]
)
def test_middle_values_within_radius_match_brute_force(
    spark, places, monkeypatch, most_rows
):
    monkeypatch.setattr(nearby_medians, "MOST_DIRECT_PAIRS", 50)
    rng = random.Random(7)
    places += [
        (50 + rng.uniform(-0.02, 0.02), 19 + rng.uniform(-0.03, 0.03))
        for _ in range(300)
    ]
    weighted_values = [
        (node, float(rng.randint(0, 200)), rng.randint(1, 3))
        for node in range(len(places))
    ]
    points_df = create_positions_df(spark, places).join(
        create_df(spark, "node bigint, value double, weight bigint", weighted_values),
        "node",
    )
    result_df = nearby_medians.middles_within(points_df, [], 1.5, most_rows).join(
        points_df, "position"
    )
    nearby_values_by_node = [[] for _ in places]
    for a, b in find_close_pairs(places, 1.5):
        nearby_values_by_node[a] += [weighted_values[b][1]] * weighted_values[b][2]
    for (_, total, middle_values), nearby_values in zip(
        as_tuples(result_df, "node", "total", "middles"),
        nearby_values_by_node,
        strict=True,
    ):
        assert total == len(nearby_values)
        assert total < 3 or middle_values == sorted(nearby_values)[total // 2 - 1 :][:3]


def test_nearby_medians_scale_subquadratically(monkeypatch):
    original_settle = nearby_medians._settle
    rng = np.random.default_rng(0)
    op_counts = []

    def settle_spy(centres, candidates, limit):
        is_direct = len(centres) * len(candidates) <= nearby_medians.MOST_DIRECT_PAIRS
        op_counts[-1] += len(candidates) * (len(centres) if is_direct else 1)
        return original_settle(centres, candidates, limit)

    monkeypatch.setattr(nearby_medians, "_settle", settle_spy)
    for num_points in (2_000, 8_000):
        candidates = rng.uniform(0, [20, 20, 0, 0, 0], (num_points, 5)) + [
            0,
            0,
            0,
            0,
            1,
        ]
        candidates[:, 3] = np.arange(num_points)
        op_counts.append(0)
        settle_spy(candidates[:, :3].copy(), candidates, 100)
    assert op_counts[1] < 8.5 * op_counts[0]


@pytest.mark.parametrize("most_compared", [64, 1])
def test_proximity_edges_are_sparse_and_preserve_connectivity(
    spark, places, monkeypatch, most_compared
):
    monkeypatch.setattr(proximity, "MOST_COMPARED", most_compared)
    edges = as_tuples(
        proximity.build_proximity_edges(create_positions_df(spark, places), 1.5),
        "a",
        "b",
    )
    nodes = range(len(places))
    assert brute_force.find_connected_components(
        nodes, edges
    ) == brute_force.find_connected_components(nodes, find_close_pairs(places, 1.5))
    assert len(edges) < 2 * len(places)


@pytest.mark.parametrize("bridge, groups", [([], 2), ([(0.00101, 0.00099)], 1)])
def test_clusters_with_close_bounding_boxes_connect_only_if_a_pair_is_within_radius(
    spark, bridge, groups
):
    # Two parallel diagonal lines of points 1.501 km apart; the bridge point is 1.6 m off its line.
    shift = 1.501 / 111.19493 / 2**0.5
    steps = [n * 1e-6 for n in range(3_000)]
    coordinates = [
        *((d, d) for d in steps),
        *((d + shift, d - shift) for d in steps),
        *bridge,
    ]
    edges = as_tuples(
        proximity.build_proximity_edges(create_positions_df(spark, coordinates), 1.5),
        "a",
        "b",
    )
    assert (
        len(brute_force.find_connected_components(range(len(coordinates)), edges))
        == groups
    )


def test_least_squares_matches_numpy(spark):
    samples = np.random.default_rng(6).normal(size=(50, 3))
    df = create_df(spark, "a double, b double, y double", map(tuple, samples.tolist()))
    design_matrix = np.column_stack([np.ones(50), samples[:, :2]])
    (intercept, a, b), (rss,), *_ = np.linalg.lstsq(
        design_matrix, samples[:, 2], rcond=None
    )
    expected_fit = {
        "intercept": intercept,
        "slope_a": a,
        "slope_b": b,
        "rmse": (rss / 50) ** 0.5,
    }
    assert_same_rows(
        fit_least_squares(df, [], "y", ["a", "b"]), [{"samples": 50} | expected_fit]
    )
