"""Numeric column helpers shared by the aggregations."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(c: Column, digits: int) -> Column:
    """Half-even rounding of a double to ``digits`` places: rint(x * 10^d) / 10^d.

    Rounding the scaled binary value (as NumPy does) avoids the decimal
    re-interpretation that ``bround`` applies to doubles.
    """
    scale = float(10 ** digits)
    return F.rint(c.cast("double") * F.lit(scale)) / F.lit(scale)


def pct(part: Column, whole: Column, digits: int = 2) -> Column:
    """part / whole x 100 rounded half-even; NULL on a zero or NULL denominator."""
    return round_half_even(F.try_divide(part.cast("double"), whole.cast("double")) * 100.0, digits)


def nan_to_null(c: Column) -> Column:
    """NaN becomes NULL; other values pass through."""
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def safe_ratio_minus_one(num: Column, den: Column) -> Column:
    """num / den - 1, NULL when either is NULL or the denominator is 0."""
    return F.when(den != 0, num / den - 1.0)
