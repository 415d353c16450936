"""Exact money and rate expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from emporium.schemas import MONEY, RATE


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def order_value(quantity: Column | str, unit_price: Column | str) -> Column:
    """quantity × unit_price, exact."""
    return _c(quantity).cast("decimal(10,0)") * _c(unit_price)


def net_revenue(quantity: Column | str, unit_price: Column | str,
                discount: Column | str) -> Column:
    """Order value less an absolute discount, floored at zero, as decimal(12,2)."""
    gross = order_value(quantity, unit_price) - _c(discount)
    return F.greatest(gross, F.lit(0).cast("decimal(1,0)")).cast(MONEY)


def to_money(c: Column | str) -> Column:
    """Round half away from zero to two places (fails on overflow in ANSI mode)."""
    return _c(c).cast(MONEY)


def ratio(numerator: Column | str, denominator: Column | str, scale: int = 4) -> Column:
    """numerator / denominator rounded half away from zero to ``scale`` places.

    Null when the denominator is zero or null.  Counts are widened to
    decimal(20,0) first so the quotient keeps 18 places before rounding.
    """
    num = _c(numerator).cast("decimal(20,0)")
    den = _c(denominator).cast("decimal(20,0)")
    q = F.try_divide(num, F.when(den != 0, den))
    return q.cast(RATE if scale == 4 else f"decimal(12,{scale})")


def decimal_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Ratio of two money values rounded half away from zero to four places."""
    den = _c(denominator)
    q = F.try_divide(_c(numerator).cast("decimal(24,2)"), F.when(den != 0, den.cast("decimal(24,2)")))
    return q.cast(RATE)


def zero_money() -> Column:
    return F.lit(0).cast(MONEY)
