"""Plans bin packing from a histogram of piece lengths, by linear grouping (Fernandez de la Vega and Lueker, 1981).

Large pieces are sorted, split into groups of equal cardinality and rounded up to their group's maximum length. This
leaves few enough sizes for a linear program to choose how often to use each sequence configuration. Actual lengths then
replace the rounded ones, and small pieces fill the remaining space by best-fit decreasing.

Identically filled sequences are processed together, so running time and plan size depend only on the capacity.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Mapping
from itertools import pairwise
from typing import NamedTuple

import numpy as np

# Relative optimality gap for the linear program. Stopping earlier wastes space but never drops a piece.
_TOLERANCE = 2e-4
_MAX_PRICING_ROUNDS = 200


class Placement(NamedTuple):
    """Places ``count`` pieces of ``length`` from ``sequence`` onward, ``each`` per sequence starting at ``offset``."""

    length: int
    count: int
    sequence: int
    each: int
    offset: int


class _SequenceRange(NamedTuple):
    """``count`` consecutively numbered sequences with the same free space (``room``)."""

    room: int
    first: int
    count: int


def plan_packing(
    counts: Mapping[int, int], capacity: int, n_groups: int, small_share: float
) -> list[Placement]:
    """Place ``counts[length]`` pieces of each length. Pieces up to ``small_share`` of the capacity count as small."""
    large = {
        length: count
        for length, count in counts.items()
        if small_share * capacity < length < capacity
    }
    groups = linear_groups(large, n_groups)
    sizes = np.array([max(group) for group in groups])
    demand = np.array([group.total() for group in groups])

    placements, open_ranges, n_sequences = [], [], 0
    for configuration, copies in (
        best_configurations(sizes, demand, capacity) if groups else ()
    ):
        ranges = [_SequenceRange(capacity, n_sequences, copies)]
        for group in np.repeat(np.arange(len(groups)), configuration):
            ranges = [
                subrange
                for sequences in ranges
                for subrange in _assign_group_pieces(
                    sequences, groups[group], capacity, placements
                )
            ]
        open_ranges += ranges
        n_sequences += copies

    remaining = sum(
        groups,
        Counter(
            {length: count for length, count in counts.items() if length not in large}
        ),
    )
    unused_range = _SequenceRange(capacity, n_sequences, remaining.total())
    return placements + _best_fit_decreasing(
        remaining, sorted([*open_ranges, unused_range]), capacity
    )


def plan_size(placements: list[Placement]) -> int:
    """Return the number of sequences that a plan uses."""
    return sum(
        placement.count // placement.each
        for placement in placements
        if placement.offset == 0
    )


def linear_groups(counts: Mapping[int, int], n_groups: int) -> list[Counter]:
    """Split pieces, longest first, into groups of equal cardinality, merging groups that round to the same size."""
    lengths = sorted(counts, reverse=True)
    offsets = np.cumsum([0, *(counts[length] for length in lengths)])
    by_size = {}
    for start, end in pairwise(
        sorted({int(offsets[-1]) * index // n_groups for index in range(n_groups + 1)})
    ):
        group_counts = np.diff(np.clip(offsets, start, end))
        group = Counter(
            {
                lengths[index]: int(group_counts[index])
                for index in np.flatnonzero(group_counts)
            }
        )
        by_size.setdefault(max(group), Counter()).update(group)
    return list(by_size.values())


def best_configurations(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> list[tuple[np.ndarray, int]]:
    """Return sequence configurations (piece counts per size) and how often to use each, rounded down.

    Uses the revised simplex method with column generation and knapsack pricing (Gilmore and Gomory, 1961).
    """
    basis = np.diag(capacity // sizes)
    inverse = np.diag(1 / np.diag(basis))
    # Equal demands cause degenerate pivots and stalling, so add a small random perturbation to each.
    solution = inverse @ (
        demand + np.random.default_rng(0).uniform(0, 1e-4, len(sizes))
    )
    lower_bound = sizes @ demand / capacity
    for _ in range(_MAX_PRICING_ROUNDS):
        prices = inverse.sum(axis=0)
        candidates = _solve_pricing_knapsack(sizes, prices, capacity)
        lower_bound = max(lower_bound, solution.sum() / (candidates @ prices).max())
        if solution.sum() <= lower_bound * (1 + _TOLERANCE):
            break
        for _ in range(len(sizes)):
            gains = candidates @ prices - 1
            if gains.max() < _TOLERANCE / 2:
                break
            entering = candidates[gains.argmax()]
            nonzero_indices = np.flatnonzero(entering)
            direction = inverse[:, nonzero_indices] @ entering[nonzero_indices]
            leaving = np.divide(
                solution,
                direction,
                out=np.full(len(solution), np.inf),
                where=direction > 1e-7,
            ).argmin()
            pivot_row = inverse[leaving] / direction[leaving]
            step = solution[leaving] / direction[leaving]
            affected_rows = np.flatnonzero(np.abs(direction) > 1e-12)
            inverse[affected_rows] -= np.outer(direction[affected_rows], pivot_row)
            solution, prices = (
                np.maximum(solution - step * direction, 0),
                prices - gains.max() * pivot_row,
            )
            basis[leaving], inverse[leaving], solution[leaving] = (
                entering,
                pivot_row,
                step,
            )
    return [
        (configuration, int(copies))
        for configuration, copies in zip(basis, solution + 0.01)
        if copies >= 1
    ]


def _solve_pricing_knapsack(
    sizes: np.ndarray, prices: np.ndarray, capacity: int
) -> np.ndarray:
    """For each size, return the configuration that contains it and has the highest total dual price."""
    best_value = np.zeros(capacity + 1)
    best_item = np.full(capacity + 1, -1)
    for start in range(sizes.min(), capacity + 1, sizes.min()):
        capacities = np.arange(start, min(start + sizes.min(), capacity + 1))
        remaining = capacities[:, None] - sizes
        values = np.where(
            remaining >= 0, best_value[np.maximum(remaining, 0)] + prices, 0
        )
        best_value[capacities] = np.maximum(values.max(axis=1), 0)
        best_item[capacities] = np.where(
            best_value[capacities] > 0, values.argmax(axis=1), -1
        )
    candidates = np.eye(len(sizes))
    capacities = capacity - sizes
    while len(active := np.flatnonzero(best_item[capacities] >= 0)):
        items = best_item[capacities[active]]
        candidates[active, items] += 1
        capacities[active] -= sizes[items]
    return candidates


def _assign_group_pieces(
    sequences: _SequenceRange,
    group: Counter,
    capacity: int,
    placements: list[Placement],
) -> list[_SequenceRange]:
    """Move one piece from ``group`` into each of the ``sequences``, splitting the range by the actual piece length."""
    free_space, first, remaining = sequences
    subranges = []
    for length in group:
        if count := min(remaining, group[length]):
            placements.append(Placement(length, count, first, 1, capacity - free_space))
            subranges.append(_SequenceRange(free_space - length, first, count))
            group[length] -= count
            first = first + count
            remaining = remaining - count
    return (
        [*subranges, _SequenceRange(free_space, first, remaining)]
        if remaining
        else subranges
    )


def _best_fit_decreasing(
    counts: Mapping[int, int], sorted_ranges: list[_SequenceRange], capacity: int
) -> list[Placement]:
    """Place each piece, longest first, in the sequence where it leaves the least free space."""
    placements = []
    for length, remaining in sorted(counts.items(), reverse=True):
        while remaining:
            free_space, first, available = sorted_ranges.pop(
                bisect_left(sorted_ranges, (length,))
            )
            per_sequence = min(free_space // length, remaining)
            count = min(available, remaining // per_sequence)
            placements.append(
                Placement(
                    length,
                    count * per_sequence,
                    first,
                    per_sequence,
                    capacity - free_space,
                )
            )
            insort(
                sorted_ranges,
                _SequenceRange(free_space - per_sequence * length, first, count),
            )
            if count < available:
                insort(
                    sorted_ranges,
                    _SequenceRange(free_space, first + count, available - count),
                )
            remaining -= count * per_sequence
    return placements
