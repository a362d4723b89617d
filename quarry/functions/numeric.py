"""Numeric expressions: money sums, price bins and strict whole-number reads."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from quarry.functions.text import trimmed


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money_sum(price: Column | str) -> Column:
    """Sum of prices with two decimals, exact and independent of row order.

    Summing doubles gives results that move with partitioning; summing as
    ``decimal(20,2)`` is exact, and the total is cast back to double. Nulls are
    ignored; a group of only nulls sums to null.
    """
    return F.sum(_col(price).cast("decimal(20,2)")).cast("double")


def price_bin(price: Column | str) -> Column:
    """Price rounded half away from zero to a multiple of ten.

    4.99 gives 0, 5.0 and 14.99 give 10, 25.0 gives 30; null stays null.
    """
    return F.round(_col(price), -1).cast("double")


def whole_number(text: Column | str, type_name: str = "bigint") -> Column:
    """Read trimmed text as a whole number, or null if it is not one."""
    t = trimmed(text)
    return F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast(type_name))


def exact_mean(value: Column | str, digits: int = 2) -> Column:
    """Mean of the non-null values, rounded half up to ``digits`` decimals.

    The sum is taken in decimal, so it is exact and independent of row order
    for values with up to ten decimals below 100 million; the division keeps about
    20 decimals before the final rounding. A double average instead lands on
    either side of a rounding midpoint (0.115 may come out as 0.11 or 0.12)
    depending on how rows were split. Null when there are no values.
    """
    v = _col(value)
    total = F.sum(v.cast("decimal(18,10)"))
    return F.round(F.try_divide(total, F.count(v).cast("decimal(20,0)")), digits).cast("double")


def exact_ratio(numerator: Column | str, denominator: Column | str, digits: int = 2) -> Column:
    """``numerator / denominator`` rounded half up, in decimal arithmetic.

    Null when either side is null or the denominator is zero.
    """
    num = _col(numerator).cast("decimal(18,10)")
    den = _col(denominator).cast("decimal(18,10)")
    return F.round(F.try_divide(num, den), digits).cast("double")
