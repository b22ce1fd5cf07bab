"""Column expressions with the exact semantics the sales models need.

All helpers return ``Column`` expressions built from Spark's own functions,
so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Staged money: naira with kobo, an exact decimal.
MONEY = T.DecimalType(18, 2)
# Sums and derived figures of money.
TOTAL = T.DecimalType(38, 2)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: Column | str) -> Column:
    """Strip leading and trailing U+0020 spaces only; tabs and no-break spaces stay."""
    return F.trim(_col(c))


def money(c: Column | str) -> Column:
    """Take a raw amount as an exact decimal at two places, halves away from zero.

    The double is read through its shortest decimal text, so 2.675 becomes
    2.68.  NaN and infinities have no decimal value and become NULL.
    """
    return _col(c).try_cast(MONEY)


def calendar_day(c: Column | str) -> Column:
    """The calendar day of a timestamp (the time of day is dropped)."""
    return _col(c).cast(T.DateType())


def exact_sum(c: Column | str) -> Column:
    """Exact decimal sum, widened to decimal(38,2)."""
    return F.sum(_col(c)).cast(TOTAL)


def rounded_ratio(numerator: Column | str, denominator: Column | str, factor: int = 100) -> Column:
    """``numerator * factor / denominator`` rounded to two places, halves away from zero.

    The quotient is taken exactly: with ``a = 200 * factor * |n| + |d|`` and
    ``b = 2 * |d|`` the rounded value in hundredths is ``floor(a / b)``, and
    ``a - a % b`` is an exact multiple of ``b``.  No intermediate rounding can
    move a value across a half.  NULL when either input is NULL or the
    denominator is zero.
    """
    n = _col(numerator).cast(TOTAL)
    d = _col(denominator).cast(TOTAL)
    a = F.abs(n) * F.lit(200 * factor) + F.abs(d)
    b = F.abs(d) * F.lit(2)
    hundredths = ((a - a % b) / b).cast(T.DecimalType(38, 0))
    negative = (n < 0) != (d < 0)
    signed = F.when(negative, -hundredths).otherwise(hundredths)
    return F.when(d != 0, (signed / F.lit(100)).cast(TOTAL))
