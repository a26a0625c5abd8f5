"""Plan a bin packing from a length histogram using linear grouping.

Large items are sorted into groups of equal cardinality and rounded up to the maximum length in
their group. This leaves few distinct sizes, so a linear programme can find the best configurations.
The actual items then replace the rounded ones, and the remaining items are packed with best-fit
decreasing (Fernandez de la Vega and Lueker, "Bin packing can be solved within 1 + ε in linear
time", 1981).

Identical bins are stored once with a count, so the running time and plan size depend on the
capacity rather than the number of items.
"""

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

DEFAULT_NUM_GROUPS = 192

_TOLERANCE = 1e-6
# Column generation stops once at most this fraction of the bins could still be saved.
_CONVERGENCE_THRESHOLD = 1e-4
_MAX_PRICING_ROUNDS = 300


class Bins(NamedTuple):
    """`count` identical bins, each with `free` space and ordered (length, quantity) `contents`."""

    free: int
    count: int
    contents: tuple[tuple[int, int], ...] = ()

    def holding(self, length: int, items_per_bin: int, count: int) -> "Bins":
        """Return `count` of these bins with `items_per_bin` items of `length` added to each."""
        return Bins(
            self.free - length * items_per_bin,
            count,
            (*self.contents, (length, items_per_bin)),
        )


def plan_bins(
    histogram: Mapping[int, int],
    capacity: int,
    *,
    groups: int = DEFAULT_NUM_GROUPS,
    small_item_ratio: float = 1 / 8,
) -> list[Bins]:
    """Return bins that hold exactly the items in a histogram of lengths from 1 to `capacity`.

    Items longer than `small_item_ratio` times the capacity are considered large and are split into
    `groups` groups. Items that fill an entire bin are excluded from the configuration LP.
    """
    unassigned = Counter(histogram)
    small_threshold = small_item_ratio * capacity
    large_lengths = sorted(
        length for length in unassigned if small_threshold < length < capacity
    )
    rounded = apply_linear_grouping(
        {length: unassigned[length] for length in large_lengths}, groups
    )
    sizes = np.array(list(rounded), int)
    demand = np.array(list(rounded.values()), float)

    planned, underfilled = [], []
    for configuration, count in sorted(
        solve_configuration_lp(sizes, demand, capacity), reverse=True
    ):
        config_bins = [Bins(capacity, count)]
        for slot in range(len(configuration)):
            reserved = sum(configuration[slot + 1 :])
            config_bins = [
                part
                for bins in config_bins
                for part in _assign_large_items(
                    bins, reserved, large_lengths, unassigned
                )
            ]
        for bins in config_bins:
            is_underfilled = (
                len(bins.contents) < len(configuration) and bins.free > small_threshold
            )
            (underfilled if is_underfilled else planned).append(bins)

    # The last configurations run out of items. Release their contents, which best fit packs better.
    for bins in underfilled:
        for length, items_per_bin in bins.contents:
            unassigned[length] += items_per_bin * bins.count
    return best_fit_decreasing(planned, unassigned, capacity)


def apply_linear_grouping(histogram: Mapping[int, int], groups: int) -> Counter:
    """Return the histogram with each length rounded up to the maximum in its group."""
    cardinality = -(-sum(histogram.values()) // groups)
    rounded = Counter()
    rounded_length = free_slots = 0
    for length, count in sorted(histogram.items(), reverse=True):
        while count:
            if not free_slots:
                rounded_length, free_slots = length, cardinality
            num_assigned = min(count, free_slots)
            rounded[rounded_length] += num_assigned
            count = count - num_assigned
            free_slots = free_slots - num_assigned
    return rounded


def solve_configuration_lp(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> list[tuple[list[int], int]]:
    """Solve the configuration LP and return (item sizes, bin count) pairs, rounding counts down.

    Uses the simplex method with delayed column generation (Gilmore and Gomory, 1961). Every
    intermediate basis is a feasible packing.
    """
    if not len(sizes):
        return []
    # Perturb each demand by a different small amount so the simplex does not stall on degeneracy.
    demand = demand + np.random.default_rng(0).uniform(1e-5, 1e-4, len(sizes))
    basis = np.diag(capacity // sizes)
    basis_inverse = np.diag(1 / np.diag(basis))
    for _ in range(_MAX_PRICING_ROUNDS):
        candidates = _solve_pricing_knapsack(sizes, basis_inverse.sum(axis=0), capacity)
        if not _pivot_into_basis(candidates, basis, basis_inverse, demand):
            break
    counts = (
        np.floor(_single_threaded_matvec(basis_inverse, demand) + 1e-2)
        .astype(int)
        .tolist()
    )
    return [
        (np.repeat(sizes, item_counts).tolist(), n)
        for item_counts, n in zip(basis, counts)
        if n > 0
    ]


def best_fit_decreasing(
    open_bins: list[Bins], histogram: Mapping[int, int], capacity: int
) -> list[Bins]:
    """Place each item, longest first, in the fullest bin that fits it, or else in a new bin."""
    bins_by_free_space = sorted(open_bins)
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            best_index = bisect_left(bins_by_free_space, (length,))
            bins = (
                bins_by_free_space.pop(best_index)
                if best_index < len(bins_by_free_space)
                else Bins(capacity, remaining)
            )
            # A bin remains the best fit after taking an item, so add as many as fit at once.
            items_per_bin = min(bins.free // length, remaining)
            bins_used = min(bins.count, remaining // items_per_bin)
            insort(bins_by_free_space, bins.holding(length, items_per_bin, bins_used))
            if bins.contents and bins_used < bins.count:
                insort(bins_by_free_space, bins._replace(count=bins.count - bins_used))
            remaining -= items_per_bin * bins_used
    return bins_by_free_space


def _pivot_into_basis(
    candidates: np.ndarray,
    basis: np.ndarray,
    basis_inverse: np.ndarray,
    demand: np.ndarray,
) -> int:
    """Pivot improving configurations into the basis in place and return the number of pivots."""
    for num_pivots in range(len(candidates)):
        dual_values = _single_threaded_matvec(candidates, basis_inverse.sum(axis=0))
        if dual_values.max() <= 1 + _CONVERGENCE_THRESHOLD:
            return num_pivots
        entering = candidates[dual_values.argmax()]
        direction = _single_threaded_matvec(basis_inverse, entering)
        basic_solution = _single_threaded_matvec(basis_inverse, demand).clip(
            _TOLERANCE**2
        )
        eligible_rows = np.flatnonzero(direction > _TOLERANCE * direction.max())
        leaving = eligible_rows[
            (basic_solution[eligible_rows] / direction[eligible_rows]).argmin()
        ]
        pivot_row = basis_inverse[leaving] / direction[leaving]
        basis_inverse -= np.outer(direction, pivot_row)
        basis_inverse[leaving], basis[leaving] = pivot_row, entering
    return len(candidates)


def _single_threaded_matvec(matrix: np.ndarray, vector: np.ndarray) -> np.ndarray:
    """Multiply a matrix by a vector on one thread. At this size, thread overhead dominates `@`."""
    return np.einsum("ij,j", matrix, vector)


def _solve_pricing_knapsack(
    sizes: np.ndarray, prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Return the highest-value configuration containing each size, using one unbounded knapsack."""
    best_value = np.zeros(capacity + 1)
    last_item = np.zeros(capacity + 1, int)
    min_size = sizes.min()
    for block_start in range(min_size, capacity + 1, min_size):
        capacities = np.arange(block_start, min(block_start + min_size, capacity + 1))
        residual = capacities[:, None] - sizes
        values = np.where(residual >= 0, best_value[residual] + prices, 0)
        best_value[capacities], last_item[capacities] = values.max(axis=1).clip(
            0
        ), values.argmax(axis=1)

    configurations = np.eye(len(sizes))
    free_space = capacity - sizes
    while len(unfilled := np.flatnonzero(best_value[free_space] > 0)):
        added_items = last_item[free_space[unfilled]]
        configurations[unfilled, added_items] += 1
        free_space[unfilled] -= sizes[added_items]
    return configurations


def _assign_large_items(
    bins: Bins, reserved: int, large_lengths: list[int], unassigned: Counter
) -> Iterator[Bins]:
    """Add to each bin the longest unassigned large item that leaves `reserved` space, if any.

    The chosen item is at least as long as one from the slot's own group, so every item still gets a
    slot and the slack from rounding up is used. Updates `large_lengths` and `unassigned` in place.
    """
    remaining_bins = bins.count
    while remaining_bins and (
        num_fitting := bisect_right(large_lengths, bins.free - reserved)
    ):
        length = large_lengths[num_fitting - 1]
        num_assigned = min(remaining_bins, unassigned[length])
        unassigned[length] -= num_assigned
        remaining_bins -= num_assigned
        if not unassigned[length]:
            del large_lengths[num_fitting - 1]
        yield bins.holding(length, 1, num_assigned)
    if remaining_bins:
        yield bins._replace(count=remaining_bins)
