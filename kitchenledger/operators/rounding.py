"""Exact half-up rounding of ratios to hundredths.

Means and speeds are reported to two places, rounded half up from the exact
value. Computing them as decimal division rounds once at the division's own
scale and again to two places, which can move a value that sits just below a
half. These helpers round once, in integer arithmetic.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def hundredths(amount: Column) -> Column:
    """A non-negative decimal with at most two places as a whole number of hundredths."""
    return (amount * 100).cast(T.LongType())


def ratio_in_hundredths(numerator: Column, denominator: Column,
                        dtype: T.DecimalType) -> Column:
    """``numerator / denominator`` rounded half up, for non-negative whole numbers.

    ``numerator`` is in hundredths of the result unit; the result is a decimal
    with two places, NULL when the denominator is NULL or zero, or the result does not fit.
    """
    n = numerator.cast(T.LongType())
    d = denominator.cast(T.LongType())
    top = n * 2 + d
    bottom = d * 2
    # (top - top mod bottom) is a multiple of bottom, so this division is exact.
    whole = (top - F.pmod(top, bottom)).cast(T.DecimalType(38, 0)) / bottom
    return F.when(d > 0, (whole.cast(T.LongType()).cast(T.DecimalType(38, 0)) / 100)
                  .try_cast(dtype))
