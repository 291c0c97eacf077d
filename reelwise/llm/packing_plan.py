"""Sequence packing plans, computed from only the histogram of piece lengths.

The configuration linear program (LP) chooses how often to use each way of filling a sequence, so
that the fewest sequences cover all pieces. It is solved over a bounded number of length classes
and then rounded to whole sequences of actual lengths. No step depends on the number of pieces.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np

MAX_CLASSES = 64

# Largest fraction of a demand covered per step. Full coverage lowers a log price by _LEARNING_RATE.
_MAX_STEP = 1 / 48
_LEARNING_RATE = 3.0
# Rounding is tried once per value, reserving pieces up to that fraction of capacity to fill gaps.
_FILLER_SHARES = (0, 1 / 4)


class PackingPattern(NamedTuple):
    """A layout with ``pieces[length]`` pieces of each length, repeated ``sequences`` times."""

    pieces: Mapping[int, int]
    sequences: int


def best_configuration(
    sizes: np.ndarray, prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Solve the unbounded knapsack problem, returning the optimal item count for each size."""
    values = np.zeros(capacity + 1)
    for size, price in zip(sizes.tolist(), prices.tolist()):
        if price > values[size]:
            # Binary splitting: bundles of 1, 2, 4, ... copies can add up to any item count.
            while size <= capacity:
                np.maximum(values[size:], values[:-size] + price, out=values[size:])
                size, price = 2 * size, 2 * price
    counts = np.zeros(len(sizes), np.int64)
    remaining = capacity
    while values[remaining] > 0:
        candidates = np.flatnonzero((sizes <= remaining) & (prices > 0))
        item = candidates[
            np.argmax(values[remaining - sizes[candidates]] + prices[candidates])
        ]
        # Take as many copies of the item as possible while the total stays optimal.
        residual = values[remaining :: -sizes[item]]
        is_optimal = residual + prices[item] * np.arange(len(residual)) >= values[
            remaining
        ] * (1 - 1e-12)
        copies = max(np.flatnonzero(is_optimal)[-1], 1)
        counts[item] += copies
        remaining -= copies * sizes[item]
    return counts


def solve_configuration_lp(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> dict[tuple[int, ...], float]:
    """Map configurations (counts per size) to fractional usage counts that cover the demand.

    Uses the multiplicative weights method for covering LPs. Each step adds a small amount of the
    most valuable configuration at the current prices, then decays the price of each size according
    to the fraction of its demand that the step covered.
    """
    usage, uncovered = Counter(), np.ones(len(sizes))
    while (has_demand := uncovered > 1e-9).any():
        prices = sizes * np.exp(_LEARNING_RATE * uncovered) * has_demand
        counts = best_configuration(sizes, prices, capacity)
        coverage = counts / demand
        step = np.min(uncovered.clip(max=_MAX_STEP)[counts > 0] / coverage[counts > 0])
        usage[tuple(counts.tolist())] += float(step)
        uncovered -= step * coverage
    return usage


def plan_packing(histogram: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Return patterns that exactly cover ``histogram``, a map of positive length to piece count.

    The LP solution is rounded down. Each slot of a configuration takes the longest piece that fits,
    up to its class's maximum length; the last slot and any remaining space are filled by best fit
    across all classes. Pieces left over after rounding are also packed by best fit.
    """
    if not histogram:
        return []
    lengths = np.array(sorted(histogram))
    classes = np.array_split(lengths, min(len(lengths), MAX_CLASSES))
    counts = [
        np.array([histogram[length] for length in members]) for members in classes
    ]
    sizes = np.array([round(np.average(m, weights=c)) for m, c in zip(classes, counts)])
    usage = solve_configuration_lp(sizes, np.array([c.sum() for c in counts]), capacity)

    max_lengths = [members[-1] for members in classes]
    layouts = [
        (np.repeat(max_lengths, config)[::-1].tolist(), int(n))
        for config, n in usage.items()
    ]

    def round_solution(filler_share: float) -> list[PackingPattern]:
        remaining = _RemainingPieces(histogram, capacity)
        patterns = []
        for limits, num_sequences in sorted(layouts, reverse=True):
            fixed = [
                limit
                for limit in limits[:-1] or limits
                if limit > filler_share * capacity
            ]
            patterns += remaining.fill(fixed, num_sequences)
        return patterns + remaining.fill([], sum(histogram.values()))

    return min(
        map(round_solution, _FILLER_SHARES),
        key=lambda plan: sum(p.sequences for p in plan),
    )


class _RemainingPieces:
    """Tracks the pieces that have not been packed yet."""

    def __init__(self, histogram: Mapping[int, int], capacity: int):
        self._counts = dict(histogram)
        self._lengths = sorted(histogram)
        self._capacity = capacity

    def fill(self, limits: Sequence[int], num_sequences: int) -> list[PackingPattern]:
        """Fill up to ``num_sequences`` sequences; ``limits`` caps their leading piece lengths."""
        patterns = []
        while num_sequences and self._lengths:
            pieces = self._choose(limits)
            repeats = min(
                num_sequences,
                *(self._counts[length] // n for length, n in pieces.items()),
            )
            for length, count in pieces.items():
                self._counts[length] -= count * repeats
                if not self._counts[length]:
                    self._lengths.remove(length)
            patterns.append(PackingPattern(pieces, repeats))
            num_sequences -= repeats
        return patterns

    def _choose(self, limits: Sequence[int]) -> Counter[int]:
        pieces, free_space = Counter(), self._capacity

        def add_longest(limit: int) -> int:
            for index in reversed(range(bisect_right(self._lengths, limit))):
                length = self._lengths[index]
                if pieces[length] < self._counts[length]:
                    pieces[length] += 1
                    return length
            return 0

        for limit in limits:
            free_space -= add_longest(min(limit, free_space))
        while length := add_longest(free_space):
            free_space -= length
        return pieces
