"""Exact money arithmetic.

Claim amounts arrive as ``bigint`` cents and leave as ``decimal(18,2)`` dollars. Every step
stays decimal: ``round`` is half-up and ``bround`` half-even, as each report specifies.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"


def cents(col: str | Column) -> Column:
    """A cents column with null as 0."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c, F.lit(0).cast("bigint"))


def dollars(col: str | Column) -> Column:
    """Cents (null as 0) to exact dollars, ``decimal(18,2)``."""
    return (cents(col).cast("decimal(20,0)") * F.lit(Decimal("0.01"))).cast(MONEY)


def fee_dollars(tpr: str | Column = "total_paid_response") -> Column:
    """Administration fee owed to the card: ``-total_paid_response / 100``, null as 0."""
    c = F.col(tpr) if isinstance(tpr, str) else tpr
    return dollars(-cents(c))


def money(col: Column, scale: int = 2) -> Column:
    """Cast to a decimal with 18 digits and ``scale`` places (no rounding implied)."""
    return col.cast(f"decimal(18,{scale})")


def round_half_up(col: Column, scale: int = 2) -> Column:
    return F.round(col, scale).cast(f"decimal(18,{scale})")


def round_half_even(col: Column, scale: int = 2) -> Column:
    return F.bround(col, scale).cast(f"decimal(18,{scale})")


def dec(value: str | int) -> Column:
    """A decimal literal from its text, e.g. ``dec('4.50')``."""
    return F.lit(Decimal(str(value)))


def total(col: Column, scale: int = 2) -> Column:
    """Sum of a decimal column, 0 when there are no rows, cast to ``decimal(18,scale)``."""
    return F.coalesce(F.sum(col), F.lit(0)).cast(f"decimal(18,{scale})")
