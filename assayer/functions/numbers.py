"""Numeric expressions that handle null, NaN and infinite values."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, isnan, lit, stddev_samp, when

# Tukey's fences lie this many interquartile ranges beyond the quartiles.
IQR_MULTIPLIER = 1.5
# Prevents floating-point error from flagging a value exactly on a fence as an outlier.
FENCE_TOLERANCE = 1e-9
# Dividing finite doubles by this factor keeps their squares and sums of squares from overflowing.
_OVERFLOW_SCALE = 2.0**600


def is_finite(number: Column) -> Column:
    """Return whether the number is finite, or null for null input. Spark sorts NaN above infinity, so NaN is false."""
    return F.abs(number.cast("double")) < math.inf


def finite_or_null_sql(number: str) -> str:
    """Return the SQL equivalent of :func:`finite_or_null`, with the result cast to double."""
    return f"IF(abs(CAST({number} AS DOUBLE)) < CAST('inf' AS DOUBLE), CAST({number} AS DOUBLE), NULL)"


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(number), number)


def non_negative(number: Column) -> Column:
    """Replace negative, NaN and infinite values with null."""
    return when(is_finite(number) & (number >= 0), number)


def sample_deviation(number: Column) -> Column:
    """Return the sample standard deviation aggregate (divisor n-1), exactly 0 when all values are equal.

    It is also computed on scaled values in the same pass, as a fallback for groups whose squares overflow.
    """
    is_constant = (F.min(number) == F.max(number)) & (count(number) > 1)
    stddev = coalesce(
        finite_or_null(stddev_samp(number)),
        stddev_samp(number / _OVERFLOW_SCALE) * _OVERFLOW_SCALE,
    )
    return when(is_constant, 0.0).otherwise(stddev)


def iqr_fences(first_quartile: Column, third_quartile: Column) -> tuple[Column, Column]:
    """Return the lower and upper Tukey fences for outlier detection."""
    margin = IQR_MULTIPLIER * (third_quartile - first_quartile)
    return first_quartile - margin, third_quartile + margin


def is_outlier(number: Column, lower: Column, upper: Column) -> Column:
    """Return whether the number is finite and outside the fences. Nothing is flagged when the fences are equal."""
    is_outside = (number < lower - FENCE_TOLERANCE) | (number > upper + FENCE_TOLERANCE)
    return is_finite(number) & (upper > lower) & is_outside


@dataclass(frozen=True)
class Bounds:
    """An inclusive numeric range. A bound of None leaves that side unbounded."""

    low: float | None = None
    high: float | None = None

    def below(self, number: Column) -> Column:
        return lit(False) if self.low is None else number < self.low

    def above(self, number: Column) -> Column:
        return lit(False) if self.high is None else number > self.high

    def outside(self, number: Column) -> Column:
        """Return whether the number is out of range. Always true for NaN, even if the range is unbounded."""
        return isnan(number) | self.below(number) | self.above(number)

    def __contains__(self, number: float | None) -> bool:
        low = -math.inf if self.low is None else self.low
        high = math.inf if self.high is None else self.high
        return number is not None and low <= number <= high
