"""Decimal money arithmetic and exact rounded rates."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, functions as F


def dec(value: Decimal | str, precision: int = 28, scale: int = 2) -> Column:
    """A decimal literal; thresholds must never pass through a double."""
    return F.lit(Decimal(str(value))).cast(f"decimal({precision},{scale})")


def amount_variance(a: str | Column, b: str | Column) -> Column:
    """Absolute decimal difference of two amounts."""
    a = F.col(a) if isinstance(a, str) else a
    b = F.col(b) if isinstance(b, str) else b
    return F.abs(a - b)


def percentage(part: str | Column, whole: str | Column) -> Column:
    """100 * part / whole rounded half up to two decimals, as a double.

    Works on the exact rational value with integer arithmetic, so no binary
    rounding of the quotient can move a tie; NULL when ``whole`` is 0 or NULL.
    Both arguments are non-negative counts.
    """
    p = (F.col(part) if isinstance(part, str) else part).cast("long")
    w = (F.col(whole) if isinstance(whole, str) else whole).cast("long")
    num = F.lit(20000) * p + w
    den = F.lit(2) * w
    # Floor division in integers: num - (num mod den) is an exact multiple of den.
    hundredths = (num - F.pmod(num, den)) / den
    return F.when(w > 0, hundredths / F.lit(100.0))
