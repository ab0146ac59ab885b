"""Exact decimal arithmetic for money and rates.

Money is ``decimal`` end to end; nothing passes through ``double``. Averages and
ratios are computed as one exact decimal division with 18 fractional digits and
then rounded half away from zero, so the result equals rounding the true
quotient (a quotient of integers with a denominator below 10^15 can never sit
within 10^-18 of a rounding boundary without being on it).
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY = DecimalType(18, 2)
RATE = DecimalType(18, 6)
_WIDE = DecimalType(38, 18)


def dec(value: str | int | Decimal) -> Column:
    """A decimal literal (``1.2`` written as a Python float would become a double)."""
    return F.lit(Decimal(str(value)))


def ratio(numerator: Column, denominator: Column, scale: int, out: DecimalType | None = None) -> Column:
    """``numerator / denominator`` rounded half away from zero to ``scale`` places.

    NULL when either side is NULL or the denominator is 0.
    """
    out = out or DecimalType(18, scale)
    quotient = F.try_divide(numerator.cast(_WIDE), denominator)
    return F.round(quotient, scale).cast(out)


def mean(col: Column, scale: int = 2, out: DecimalType | None = None) -> Column:
    """Aggregate: mean of the non-NULL values, exactly rounded; NULL for no value."""
    return ratio(F.sum(col), F.count(col), scale, out)


def money(col: Column, out: DecimalType = MONEY) -> Column:
    """Cast to a money type; Spark's decimal cast rounds half away from zero."""
    return col.cast(out)


def sum_or_zero(col: Column, out: DecimalType = MONEY) -> Column:
    """Aggregate: sum of the non-NULL values, 0.00 when there are none."""
    return F.coalesce(F.sum(col), F.lit(0)).cast(out)
