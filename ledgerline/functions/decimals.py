"""Exact decimal arithmetic helpers.

Money and quantities stay in ``DecimalType`` end to end. Spark caps decimal
precision at 38 digits and trims the scale of products and quotients that would
exceed it, so every helper here fixes operand types first to keep the scale the
output needs.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

QUANTITY = "decimal(18,8)"
PRICE = "decimal(18,8)"
NOTIONAL = "decimal(37,16)"
NOTIONAL_SUM = "decimal(38,16)"
QUANTITY_SUM = "decimal(28,8)"
CASH_SUM = "decimal(28,2)"
MONEY = "decimal(38,2)"


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def notional(quantity: str | Column = "quantity", price: str | Column = "price") -> Column:
    """Quantity times price, exact: decimal(18,8) x decimal(18,8) is decimal(37,16)."""
    return _c(quantity).cast(QUANTITY) * _c(price).cast(PRICE)


def exact_mean(total: str | Column, count: str | Column, scale: int) -> Column:
    """``total / count`` rounded half away from zero to ``scale`` places (scale >= 6).

    The numerator is widened to decimal(38, scale) so that Spark's quotient type
    has exactly ``scale`` places; the quotient is then rounded once, from 38
    digits, which is exact for any count below 10**22. A zero count gives NULL.
    """
    if scale < 6:
        raise ValueError("exact_mean needs scale >= 6; round the result afterwards")
    n = _c(count)
    q = _c(total).cast(f"decimal(38,{scale})") / n.cast("decimal(20,0)")
    return F.when(n > 0, q)


def round_half_up(col: str | Column, places: int, as_type: str | None = None) -> Column:
    """Round a decimal half away from zero (``F.round`` on decimals is HALF_UP)."""
    out = F.round(_c(col), places)
    return out.cast(as_type) if as_type else out


def money(col: str | Column) -> Column:
    """Round to cents, as decimal(38,2)."""
    return round_half_up(col, 2, MONEY)


def exact_difference(left: str | Column, right: str | Column, as_type: str = NOTIONAL) -> Column:
    """``left - right`` without the scale loss of subtracting two decimal(38,s) values.

    Both sides are narrowed to ``as_type`` (one digit less) first, so the
    difference keeps the full scale.
    """
    return _c(left).cast(as_type) - _c(right).cast(as_type)


def exact_product(quantity: str | Column, price: str | Column) -> tuple[Column, Column]:
    """A summed quantity, decimal(28,8), times a price, in two parts whose sum is exact at 16 places.

    One product would need more than 38 digits, and Spark would drop places. So whole hundred thousands are
    multiplied apart from the rest. The parts can be summed over rows before they are added.
    """
    unit = F.lit(Decimal(100000))
    rest = (_c(quantity) % unit).cast("decimal(14,8)")
    units = ((_c(quantity) - rest) / unit).cast("decimal(15,0)")
    return (units * (_c(price) * unit).cast("decimal(18,3)")).cast(NOTIONAL_SUM), rest * _c(price)
