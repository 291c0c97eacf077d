"""Numeric checks, strict number parsing and the dot product."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The rating scale: one to five stars in half-star steps.
MIN_RATING = 1.0
MAX_RATING = 5.0
RATING_STEP = 0.5

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR

_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
_DECIMAL_PATTERN = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def is_finite(value: Column) -> Column:
    """Return true for finite values and false (never null) for null, NaN and +/-infinity."""
    # Spark orders NaN above infinity, so two comparisons suffice and allow predicate pushdown.
    return value.isNotNull() & (value > float("-inf")) & (value < float("inf"))


def finite_or_null(value: Column) -> Column:
    """Replace non-finite values with null so that aggregates skip them."""
    return F.when(is_finite(value), value)


def on_scale(
    rating: Column,
    low: float = MIN_RATING,
    high: float = MAX_RATING,
    step: float = RATING_STEP,
) -> Column:
    """Return whether the rating is in range and exactly on a step; false for null and NaN."""
    return rating.isNotNull() & rating.between(low, high) & ((rating - low) % step == 0)


def parse_integer(text: Column) -> Column:
    """Parse a base-10 bigint, or return null. Unlike a cast, rejects surrounding whitespace."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def parse_decimal(text: Column) -> Column:
    """Parse a finite double, or return null. Unlike a cast, rejects ``NaN``, ``4d`` and hex."""
    return finite_or_null(F.when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double")))


def period_start(epoch_seconds: Column, period_seconds: int) -> Column:
    """Truncate ``epoch_seconds`` to the start of its UTC period of length ``period_seconds``."""
    return F.try_subtract(epoch_seconds, F.pmod(epoch_seconds, F.lit(period_seconds)))


def dot(left: str, right: str, rank: int) -> Column:
    """Compute the double-precision dot product of two array columns of length ``rank``.

    The sum is unrolled because higher-order array functions don't support codegen.
    """
    return F.expr(
        " + ".join(f"double({left}[{i}]) * {right}[{i}]" for i in range(rank))
    )


def root_mean_square(error: Column) -> Column:
    """Return an aggregate expression for the root mean square of the non-null errors."""
    return F.sqrt(F.avg(error * error))
