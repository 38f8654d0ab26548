"""Exact money arithmetic.

Feeds deliver amounts and rates as doubles. Every amount stored in a mart is
``decimal(23,8)`` and every rate ``decimal(14,8)``, so sums do not depend on
how Spark splits the data. A product of the two is ``decimal(38,16)``, which
is exact; it is rounded half up to 8 places and narrowed back to money.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY = DecimalType(23, 8)
RATE = DecimalType(14, 8)
# Wide types for sums of many money values, so no total overflows.
MONEY_SUM = DecimalType(33, 8)
MONEY_WIDE = DecimalType(38, 8)


def to_money(col: Column | str) -> Column:
    """Amount from a feed value, taken to 8 decimals (null stays null)."""
    return F.col(col).cast(MONEY) if isinstance(col, str) else col.cast(MONEY)


def to_rate(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return c.cast(RATE)


def money_sum(col: Column | str) -> Column:
    """Sum of money values narrowed back to money (nulls skipped)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.sum(c).cast(MONEY)


def convert(amount: Column, rate: Column) -> Column:
    """``amount`` (money) times ``rate`` (rate type, or null meaning 1).

    The product is exact in ``decimal(38,16)``; it is rounded half up to 8
    places, as a stored money value is.
    """
    product = amount.cast(MONEY) * F.coalesce(rate.cast(RATE), F.lit(1).cast(RATE))
    return F.round(product, 8).cast(MONEY)


def convert_sum(total: Column, rate: Column) -> Column:
    """A sum of many money values times ``rate``, which may be negative; null where either is.

    A product has 38 digits at most, too few for a wide sum at a full rate, so
    the whole and the broken part of the rate are applied apart.
    """
    whole = F.when(rate < 0, F.ceil(rate)).otherwise(F.floor(rate))
    broken = (rate - whole).cast(DecimalType(8, 8))
    # Terms of 37 digits, as a sum takes one more and 39 would cost a decimal place.
    term = lambda product: F.round(product, 8).cast(DecimalType(37, 8))
    return term(total.cast(DecimalType(31, 8)) * whole.cast(DecimalType(6, 0))) + term(total.cast(DecimalType(29, 8)) * broken)
