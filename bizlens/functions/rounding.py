"""Exact ratios and half-away-from-zero rounding.

Reports round like a ledger does: half away from zero, on exact values.
Doubles are never rounded (``round(1.005, 2)`` is not 1.01 on a double), and
integer ratios are rounded with integer arithmetic so that no intermediate
rounding can move a value across a half.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

WIDE = DecimalType(38, 0)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _int_div(a: Column, b: Column) -> Column:
    """Exact floor division of non-negative decimal(38,0) integers."""
    return ((a - F.pmod(a, b)) / b).cast(WIDE)


def _round_ratio_wide(num: Column, den: Column, scale: int, factor: int) -> Column:
    n = num.cast(WIDE) * F.lit(factor * 10**scale).cast(WIDE)
    d = den.cast(WIDE)
    an, ad = F.abs(n).cast(WIDE), F.abs(d).cast(WIDE)
    # |n|/|d| rounded half up is floor((2|n| + |d|) / 2|d|).
    twice = (ad * 2).cast(WIDE)
    quotient = F.when(ad != 0, _int_div((an * 2 + ad).cast(WIDE), twice))
    return F.when(F.signum(n) * F.signum(d) < 0, -quotient).otherwise(quotient)


def _round_ratio_long(num: Column, den: Column, scale: int, factor: int) -> Column:
    """The same quotient in 64-bit integers; NULL if any step would overflow."""
    limit = F.lit(2**62)
    n = F.try_multiply(num.try_cast("bigint"), F.lit(factor * 10**scale))
    d = den.try_cast("bigint")
    safe = n.between(-limit, limit) & d.between(-limit, limit) & (d != 0)
    an, ad = F.abs(n), F.abs(d)
    top = F.try_add(F.try_multiply(an, F.lit(2)), ad)
    quotient = F.call_function("div", top, ad * 2)
    signed = F.when((n < 0) != (d < 0), -quotient).otherwise(quotient)
    return F.when(safe & top.isNotNull(), signed)


def round_ratio(num: Column | str, den: Column | str, scale: int, factor: int = 1) -> Column:
    """``round(factor * num / den, scale)`` for integer inputs, exactly.

    Half away from zero; NULL when ``den`` is 0 or either side is NULL. The
    result type is ``decimal(20, scale)``. The quotient is computed in 64-bit
    integers and only falls back to 38-digit decimals for values that would
    overflow them, which keeps the common case fast.
    """
    n, d = _col(num), _col(den)
    fast = _round_ratio_long(n, d, scale, factor)
    quotient = F.when(fast.isNotNull(), fast.cast(WIDE)).otherwise(_round_ratio_wide(n, d, scale, factor))
    return (quotient / F.lit(10**scale).cast(WIDE)).cast(DecimalType(20, scale))


def round_decimal(value: Column | str, scale: int) -> Column:
    """Round an exact (decimal) value half away from zero to ``decimal(20, scale)``."""
    return F.round(_col(value), scale).cast(DecimalType(20, scale))


def exact(value: Column | str, scale: int = 18) -> Column:
    """Cast to a wide decimal so arithmetic stays exact."""
    return _col(value).cast(DecimalType(38, scale))


def pct_change(before: Column | str, after: Column | str) -> Column:
    """``round(100 * after / before - 100, 2)``; NULL if a side is NULL or before is 0."""
    b, a = _col(before), _col(after)
    return round_ratio(a.cast(WIDE) - b.cast(WIDE), b, 2, factor=100)


def truncating_div(num: Column | str, den: Column | str) -> Column:
    """Integer division truncated toward zero, NULL for a zero divisor."""
    n, d = _col(num).cast(WIDE), _col(den).cast(WIDE)
    an, ad = F.abs(n).cast(WIDE), F.abs(d).cast(WIDE)
    q = F.when(ad != 0, _int_div(an, ad))
    return F.when(F.signum(n) * F.signum(d) < 0, -q).otherwise(q).cast("bigint")
