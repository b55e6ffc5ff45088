"""Bin packing of a length histogram by linear grouping.

Large lengths are rounded up within groups of equal cardinality, leaving few enough distinct sizes
to solve a linear program over bin configurations. The actual lengths then replace the rounded
ones, and the remaining items are packed into the free space by best fit (Fernandez de la Vega and
Lueker, "Bin packing can be solved within 1 + epsilon in linear time", 1981).

Bins with identical contents are processed as a group, so the running time depends on the capacity
rather than the number of items.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np

# An item is large if its length exceeds this fraction of the bin capacity.
LARGE_ITEM_FRACTION = 0.25
NUM_SIZE_GROUPS = 256

# Every basis is a valid packing, so stopping early only reduces packing density.
_PIVOTS_PER_SIZE = 30
_TOLERANCE = 1e-7


class BinGroup(NamedTuple):
    """``count`` bins with identical ``(length, repeats)`` contents and ``free`` capacity each."""

    free: int
    contents: tuple[tuple[int, int], ...]
    count: int

    def adding(self, length: int, repeats: int, count: int) -> BinGroup:
        """Return ``count`` of these bins with ``repeats`` items of ``length`` added to each."""
        return BinGroup(
            self.free - length * repeats, (*self.contents, (length, repeats)), count
        )


def plan_bins(
    histogram: Mapping[int, int],
    capacity: int,
    groups: int = NUM_SIZE_GROUPS,
    large_share: float = LARGE_ITEM_FRACTION,
) -> list[BinGroup]:
    """Pack ``histogram[length]`` items of each length, from 1 to ``capacity``, into few bins."""
    large_items = {
        n: count
        for n, count in histogram.items()
        if large_share * capacity < n < capacity
    }
    groups_by_size = build_linear_groups(large_items, groups)
    sizes = sorted(groups_by_size, reverse=True)
    demands = [groups_by_size[size].total() for size in sizes]
    bins = []
    for configuration, count in solve_configuration_lp(sizes, demands, capacity):
        bins += _fill_slots(
            [groups_by_size[size] for size in configuration], count, capacity
        )

    ungrouped_items = Counter(
        {n: count for n, count in histogram.items() if n not in large_items}
    )
    return _pack_best_fit_decreasing(
        bins, sum(groups_by_size.values(), ungrouped_items), capacity
    )


def build_linear_groups(
    histogram: Mapping[int, int], groups: int
) -> dict[int, Counter]:
    """Split items, longest first, into equal-count groups; return length counts by rounded size."""
    items_per_group = -(-sum(histogram.values()) // groups)
    groups_by_size: dict[int, Counter] = {}
    remaining_in_group = 0
    for length, count in sorted(histogram.items(), reverse=True):
        while count:
            if not remaining_in_group:
                group = groups_by_size.setdefault(length, Counter())
                remaining_in_group = items_per_group
            num_assigned = min(count, remaining_in_group)
            group[length] += num_assigned
            count = count - num_assigned
            remaining_in_group = remaining_in_group - num_assigned
    return groups_by_size


def solve_configuration_lp(
    sizes: list[int], demands: list[int], capacity: int
) -> list[tuple[list[int], int]]:
    """Return the item sizes and the bin count, rounded down, of each selected bin configuration.

    Uses the revised simplex method with column generation: a knapsack subproblem finds the
    highest-value configuration at the current dual prices (Gilmore and Gomory, 1961).
    """
    if not sizes:
        return []
    sizes = np.array(sizes)
    basis = np.diag(capacity // sizes)
    inverse = np.diag(1 / (capacity // sizes))
    # Equal demands would make most pivots degenerate, so perturb them; rounding removes the noise.
    solution = inverse @ (
        demands + np.random.default_rng(0).uniform(0.001, 0.01, len(sizes))
    )
    for _ in range(_PIVOTS_PER_SIZE * len(sizes)):
        prices = inverse.sum(axis=0)
        entering = _solve_knapsack(sizes, prices, capacity)
        if prices @ entering <= 1 + _TOLERANCE:
            break
        direction = inverse @ entering
        candidate_rows = np.flatnonzero(direction > _TOLERANCE)
        leaving = candidate_rows[
            np.argmin(solution[candidate_rows] / direction[candidate_rows])
        ]
        step = solution[leaving] / direction[leaving]
        pivot_row = inverse[leaving] / direction[leaving]
        solution -= step * direction
        inverse -= np.outer(direction, pivot_row)
        basis[leaving], solution[leaving], inverse[leaving] = entering, step, pivot_row
    bin_counts = np.floor(solution).astype(np.int64).tolist()
    return [
        (np.repeat(sizes, item_counts).tolist(), n)
        for item_counts, n in zip(basis, bin_counts)
        if n > 0
    ]


def _solve_knapsack(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """Solve the unbounded knapsack over descending ``sizes`` and return the count of each size."""
    # Skip dominated sizes: a size is only useful if its price exceeds that of every smaller one.
    max_smaller_price = np.maximum.accumulate(np.r_[0, prices[:0:-1]])[::-1]
    candidates = np.flatnonzero(prices > max_smaller_price + _TOLERANCE)
    best_value = np.zeros(capacity + 1)
    last_item = np.zeros(capacity + 1, np.int64)
    min_size = sizes[candidates[-1]]
    for start in range(min_size, capacity + 1, min_size):
        capacities = np.arange(start, min(start + min_size, capacity + 1))
        residuals = capacities[:, None] - sizes[candidates]
        values = np.where(residuals >= 0, best_value[residuals] + prices[candidates], 0)
        best_value[capacities], last_item[capacities] = (
            values.max(axis=1),
            candidates[values.argmax(axis=1)],
        )
    item_counts = np.zeros(len(sizes), np.int64)
    remaining = capacity
    while remaining >= min_size:
        item_counts[last_item[remaining]] += 1
        remaining -= sizes[last_item[remaining]]
    return item_counts


def _fill_slots(slots: list[Counter], num_bins: int, capacity: int) -> list[BinGroup]:
    """Fill each slot of ``num_bins`` bins with actual lengths, removing them from the slot's group.

    The emptiest bins get the shortest items, which consolidates the free space left by rounding.
    """
    bins = [BinGroup(capacity, (), min(num_bins, *(group.total() for group in slots)))]
    for group in slots:
        updated_bins = []
        for bin_group in sorted(bins):
            remaining = bin_group.count
            for length in sorted(+group, reverse=True):
                if num_assigned := min(remaining, group[length]):
                    updated_bins.append(bin_group.adding(length, 1, num_assigned))
                    group[length] -= num_assigned
                    remaining -= num_assigned
            if remaining:
                updated_bins.append(bin_group._replace(count=remaining))
        bins = updated_bins
    return bins


def _pack_best_fit_decreasing(
    bins: list[BinGroup], items: Counter, capacity: int
) -> list[BinGroup]:
    """Place each item, longest first, in the fullest bin it fits in, opening a new bin if needed."""
    bins = sorted([*bins, BinGroup(capacity, (), items.total())])
    for length, remaining in sorted(items.items(), reverse=True):
        while remaining:
            best_fit = bins.pop(bisect_left(bins, (length,)))
            # Adding an item only reduces free space, so a bin stays the best fit while items fit.
            repeats = min(best_fit.free // length, remaining)
            num_bins = min(best_fit.count, remaining // repeats)
            insort(bins, best_fit.adding(length, repeats, num_bins))
            if num_bins < best_fit.count:
                insort(bins, best_fit._replace(count=best_fit.count - num_bins))
            remaining -= repeats * num_bins
    return [bin_group for bin_group in bins if bin_group.contents]
