"""Exact decimal handling of sentiment confidences.

Means are computed on integer ten-thousandths, so the result is the exact
mean rounded half-up once, never a float or a pre-rounded decimal average.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fixed_score(c: Column | str) -> Column:
    """Float confidence to decimal(6,4): half-up to six places, then to four."""
    return _col(c).cast("decimal(20,6)").cast("decimal(6,4)")


def score_units(c: Column | str) -> Column:
    """A decimal(6,4) score as a whole number of ten-thousandths."""
    return (_col(c) * F.lit(10000)).cast("long")


def rounded_mean_from_units(total_units: Column, n: Column, places: int) -> Column:
    """Exact mean of scores summed in ten-thousandths, rounded half-up to ``places``.

    ``total_units`` is the sum of score_units over the ``n`` non-NULL scores;
    scores are non-negative.  NULL when n is 0.
    """
    if not 0 <= places <= 4:
        raise ValueError("places must be between 0 and 4")
    scale = 10 ** (4 - places)
    # floor((2S + scale*n) / (2*scale*n)) is S / (scale*n) rounded half-up.
    # decimal(20,0) operands give an 18-place quotient, far finer than 1/(2n).
    numerator = (F.lit(2) * total_units + F.lit(scale) * n).cast("decimal(20,0)")
    denominator = (F.lit(2 * scale) * n).cast("decimal(20,0)")
    quotient = F.floor(numerator / denominator).cast("decimal(20,0)")
    value = quotient * F.lit(Decimal(1).scaleb(-places))
    return F.when(n > 0, value.cast(f"decimal(6,{places})"))


def rounded_mean(c: Column | str, places: int) -> tuple[Column, Column]:
    """Aggregate pieces for the exact rounded mean of a decimal(6,4) column.

    Returns (sum of units, count of non-NULL); combine them with
    ``rounded_mean_from_units`` after the aggregation.
    """
    units = score_units(c)
    return F.sum(units), F.count(units)
