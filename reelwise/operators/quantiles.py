"""Exact quantiles for columns of any size, without sorting or shuffling their values.

Spark's ``percentile`` collects all distinct values of a column in one task. Here, each pass counts
values in a fixed number of equal-width bins and narrows the search to the bin containing the target
position, until that bin has one distinct value. A pass shrinks the range by a factor of
``NUM_BINS``, so ratings take one pass and timestamps two or three. All columns and positions share
the same passes.

The optional ``weight`` argument names a column of positive integer frequency weights.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwise.functions.numbers import finite_or_null
from reelwise.operators.frames import column, quote_identifier

NUM_BINS = 16_384


@dataclass(frozen=True)
class ColumnStats:
    """Single-pass summary statistics for a column's finite values."""

    count: int
    mean: float | None
    deviation: float | None
    low: float | None
    high: float | None


class _Range(NamedTuple):
    name: str
    low: float
    high: float


def finite_values(name: str) -> Column:
    """Cast a numeric column to double, replacing NaN and infinite values with null."""
    return finite_or_null(column(name).cast("double"))


def row_weight(weight: str | None) -> Column:
    """Return the weight column, or a literal 1 if none is given."""
    return column(weight) if weight else F.lit(1)


def count_where(condition: Column, weight: str | None) -> Column:
    """Build an aggregate for the weighted count of rows matching ``condition``."""
    return F.zeroifnull(F.sum(F.when(condition, row_weight(weight))))


def compute_column_stats(
    df: DataFrame, names: Sequence[str], weight: str | None = None
) -> dict[str, ColumnStats]:
    """Compute each column's count, mean, sample standard deviation, min and max in one pass."""
    agg_exprs = []
    for value in map(finite_values, names):
        count = count_where(value.isNotNull(), weight)
        mean = F.try_divide(F.sum(value * row_weight(weight)), count)
        low, high = F.min(value), F.max(value)
        # Co-moments give the weighted squared deviations without subtracting sums of squares.
        squared_deviations = F.regr_sxy(value * row_weight(weight), value)
        if weight:
            squared_deviations -= mean * F.regr_sxy(column(weight), value)
        stddev = F.sqrt(F.try_divide(F.abs(squared_deviations), count - 1))
        exact_mean = F.when(low == high, low).otherwise(mean)
        agg_exprs.append(F.struct(count, exact_mean, stddev, low, high))
    return {
        name: ColumnStats(*stats)
        for name, stats in zip(names, df.agg(*agg_exprs).first())
    }


def _compute_bin_stats(
    df: DataFrame, ranges: Sequence[_Range], weight: str | None, slots: int
) -> dict[_Range, np.ndarray]:
    """Return the count, min and max of each non-empty bin in order, up to ``slots + 1`` per range."""
    cases: dict[str, list[str]] = {}
    for range_idx, (name, low, high) in enumerate(ranges):
        value, scale = f"double({quote_identifier(name)})", (
            0.5 if math.isinf(high - low) else 1.0
        )
        fraction = (
            f"({value} * {scale}D - {low * scale}D) / {high * scale - low * scale}D"
        )
        bin_key = f"{range_idx * (slots + 1)} + floor({fraction} * {slots})"
        cases.setdefault(value, []).append(
            f"WHEN {value} BETWEEN {low}D AND {high}D THEN {bin_key}"
        )
    # A column's ranges never overlap, so each value falls in at most one bin.
    bin_exprs = [
        F.expr(f"struct(CASE {' '.join(when_clauses)} END AS slot, {value} AS value)")
        for value, when_clauses in cases.items()
    ]
    bin_stats = (
        df.select(F.inline(F.array(bin_exprs)), row_weight(weight).alias("n"))
        .where(F.col("slot").isNotNull())
        .groupBy("slot")
        .agg(
            F.sum("n").alias("n"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
        )
        .toArrow()
        .sort_by("slot")
        .to_pandas()
        .to_records(index=False)
    )
    return {
        bounds: bin_stats[bin_stats["slot"] // (slots + 1) == i]
        for i, bounds in enumerate(ranges)
    }


def order_statistics(
    df: DataFrame,
    column_stats: Mapping[str, ColumnStats],
    targets: Iterable[tuple[str, int]],
    weight: str | None = None,
    slots: int = NUM_BINS,
) -> dict[tuple[str, int], float]:
    """Return the value at each ``(column, position)``, with 0-based positions in ascending order."""
    searches = {
        (name, position): (
            _Range(name, column_stats[name].low, column_stats[name].high),
            position,
        )
        for name, position in targets
    }
    while ranges := sorted(
        {bounds for bounds, _ in searches.values() if bounds.low < bounds.high}
    ):
        bins_by_range = _compute_bin_stats(df, ranges, weight, slots)
        for target, (bounds, offset) in searches.items():
            if bounds in bins_by_range:
                cumulative_counts = bins_by_range[bounds]["n"].cumsum()
                bin_idx = np.searchsorted(cumulative_counts, offset, side="right")
                target_bin = bins_by_range[bounds][bin_idx]
                narrowed = _Range(
                    bounds.name, float(target_bin["low"]), float(target_bin["high"])
                )
                searches[target] = narrowed, int(
                    offset - cumulative_counts[bin_idx] + target_bin["n"]
                )
    return {target: bounds.low for target, (bounds, _) in searches.items()}


def exact_quantiles(
    df: DataFrame,
    column_stats: Mapping[str, ColumnStats],
    probabilities: Sequence[float],
    weight: str | None = None,
) -> dict[str, list[float]]:
    """Compute linearly interpolated quantiles of non-empty columns, matching NumPy and pandas."""
    positions = {
        name: [probability * (stats.count - 1) for probability in probabilities]
        for name, stats in column_stats.items()
        if stats.count
    }
    targets = [
        (name, round_fn(position))
        for name in positions
        for position in positions[name]
        for round_fn in (math.floor, math.ceil)
    ]
    values = order_statistics(df, column_stats, targets, weight)

    def interpolate(name: str, position: float) -> float:
        lower = values[name, math.floor(position)]
        upper = values[name, math.ceil(position)]
        return lower + (upper - lower) * (position % 1)

    return {name: [interpolate(name, p) for p in positions[name]] for name in positions}
