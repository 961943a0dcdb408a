"""Numeric column expressions.

Measures are stored as fixed-point decimals. Summing them as decimals is exact
and independent of the order in which partitions are combined, so results do
not drift between runs or cluster sizes. Means divide the exact sum once, in
double precision.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_even(c: str | Column, digits: int = 2) -> Column:
    """Round a double to ``digits`` places, ties to even, as NumPy does.

    The value is scaled, rounded to the nearest integer with ties to even
    (``rint``) and scaled back. Spark's ``round`` rounds ties away from zero and
    ``bround`` works on the exact decimal expansion of the double; both differ
    from the scale-and-rint rule on values such as 0.125 or 2.675.
    """
    scale = float(10**digits)
    return F.rint(_col(c).cast("double") * F.lit(scale)) / F.lit(scale)


def exact_sum(c: str | Column) -> Column:
    """Sum of a decimal column, exact, as double. NULL when there are no values."""
    return F.sum(_col(c)).cast("double")


def sum_or_zero(c: str | Column) -> Column:
    """Exact sum as double, 0 when the group has no non-NULL value."""
    return F.coalesce(exact_sum(c), F.lit(0.0))


def exact_mean(c: str | Column) -> Column:
    """Mean of the non-NULL values: exact sum divided once by the count.

    NULL when the group has no value. Works for decimal and integer columns.
    """
    return F.try_divide(F.sum(_col(c)).cast("double"), F.count(_col(c)).cast("double"))


def safe_ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """numerator / denominator in double; NULL when either is NULL or the divisor is 0."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))
