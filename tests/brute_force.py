"""Single-machine reference implementations shared by several tests."""

from __future__ import annotations

import math
import statistics
from collections.abc import Hashable, Iterable


def sigma_clip(values: list[float]) -> tuple[int, int, int, float, float]:
    """Clip at 3 sigma; return counts before and after, clipping iterations, final mean and max."""
    inliers, iterations = values, 0
    while len(inliers) > 1:
        mean, stddev = statistics.fmean(inliers), statistics.stdev(inliers)
        remaining = [value for value in inliers if abs(value - mean) <= 3 * stddev]
        if len(remaining) == len(inliers):
            break
        inliers, iterations = remaining, iterations + 1
    return (
        len(values),
        len(inliers),
        iterations,
        statistics.fmean(inliers),
        max(inliers),
    )


def great_circle_km(point1: tuple[float, float], point2: tuple[float, float]) -> float:
    """Return the haversine distance between two (latitude, longitude) points given in degrees."""
    lat1, lon1, lat2, lon2 = map(math.radians, (*point1, *point2))
    lon_term = math.cos(lat1) * math.cos(lat2) * math.sin((lon1 - lon2) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(math.sin((lat1 - lat2) / 2) ** 2 + lon_term))


def find_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> set[frozenset]:
    """Return the connected components of an undirected graph as sets of nodes."""
    component_by_node = {node: {node} for node in nodes}
    for a, b in edges:
        smaller, larger = sorted((component_by_node[a], component_by_node[b]), key=len)
        if smaller is not larger:
            larger |= smaller
            component_by_node.update(dict.fromkeys(smaller, larger))
    return {frozenset(component) for component in component_by_node.values()}
