"""Numeric column expressions that safely handle zeros, nulls, NaN and infinities."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

CLASS_THRESHOLD = 0.5


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or 0 for a zero denominator or a null input."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def is_finite(value: Column) -> Column:
    """Return whether the value is finite. False for NaN, which Spark orders above infinity."""
    return (value > -math.inf) & (value < math.inf)


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinities with null."""
    return F.when(is_finite(value), value)


def finite_or_zero(value: Column) -> Column:
    """Replace null, NaN and infinities with 0."""
    return F.when(is_finite(value), value).otherwise(0)


def round_to_hundredths(value: Column) -> Column:
    """Round the exact binary value of a double to two decimals, with ties away from zero.

    Spark's ``round`` uses the shortest decimal representation, so it treats the double just below
    0.975 as a tie. To avoid rounding error, this multiplies by 100 as ``64x + 32x + 4x``. Each term
    is exact, as is the difference from the nearby midpoint, whose sign sets the rounding direction.
    """
    magnitude = F.abs(value)
    lower = F.rint(magnitude * 100 - 0.5)
    midpoint_diff = magnitude * 64 - (lower + 0.5) + magnitude * 32 + magnitude * 4
    hundredths = lower + (midpoint_diff >= 0).cast("double")
    return F.signum(value) * hundredths / 100 + 0.0


def sigmoid(margin: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1 / (1 + F.exp(-margin))


def softplus(margin: Column) -> Column:
    """Compute ``log(1 + exp(margin))`` without overflow."""
    return F.greatest(margin, F.lit(0.0)) + F.log1p(F.exp(-F.abs(margin)))


def threshold_label(score: Column, threshold: float = CLASS_THRESHOLD) -> Column:
    """Return 1 for a score strictly above the threshold, else 0."""
    return (score > threshold).cast("int")
