"""Exact contract pricing of claims.

``full`` is the list unit price of a basis times the quantity; ``contracted`` is the same
unrounded product less the contract's percentage discount. Both round half-up to cents once.
Operands are cast to narrow decimals so no product exceeds 38 digits and Spark never has to
drop scale.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyrx.functions.money import dollars
from tallyrx.functions.rules import has_nadac

UNIT = "decimal(12,4)"


def unit_price(basis: Column) -> Column:
    """List unit price for a basis name; NADAC falls back to the group NADAC when missing or 0."""
    nadac = F.when(has_nadac("nadac"), F.col("nadac")).otherwise(F.col("gpi_nadac"))
    return (F.when(basis == "NADAC", nadac)
            .when(basis == "AWP", F.col("awp"))
            .when(basis == "WAC", F.col("wac")))


def extended(basis: Column, qty: str = "quantity_dispensed") -> Column:
    """Unrounded ``unit * quantity`` (missing price or quantity count as 0), ``decimal(25,8)``."""
    unit = F.coalesce(unit_price(basis), F.lit(0)).cast(UNIT)
    return unit * F.coalesce(F.col(qty), F.lit(0)).cast("decimal(12,4)")


def full_cost(basis: Column, qty: str = "quantity_dispensed") -> Column:
    unc = dollars("usual_and_customary_charge")
    return F.when(basis == "UNC", unc).otherwise(F.round(extended(basis, qty), 2)).cast("decimal(18,2)")


def contracted_cost(basis: Column, rate: str = "target_rate", qty: str = "quantity_dispensed") -> Column:
    """``unit * qty * (1 - rate/100)`` rounded half-up once; the cash price for UNC."""
    unc = dollars("usual_and_customary_charge")
    keep = F.lit(Decimal(100)) - F.coalesce(F.col(rate), F.lit(0)).cast("decimal(7,3)")
    raw = extended(basis, qty) * keep / F.lit(Decimal(100))
    return F.when(basis == "UNC", unc).otherwise(F.round(raw, 2)).cast("decimal(18,2)")


def actual_rate(full: Column, paid: Column) -> Column:
    """Achieved discount ``100 * (full - paid) / full`` at 4 places half-even; 0 when full is 0."""
    raw = (full - paid) * F.lit(Decimal(100)) / F.when(full == 0, F.lit(None)).otherwise(full)
    return F.coalesce(F.bround(raw, 4), F.lit(0)).cast("decimal(12,4)")


def priced(df: DataFrame, basis: str = "recon_basis") -> DataFrame:
    b = F.col(basis)
    return df.withColumn("full_cost", full_cost(b)).withColumn("contracted_cost", contracted_cost(b))
