"""Claim code mappings and classification rules, each a ``Column`` expression.

Codes compare exactly as text: ``'4'`` is not ``'04'``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyrx.functions.dates import date_lit

CODE = "basis_of_reimbursement_determination_resp"
UNC_CODE = "04"

# Response basis codes and the price basis each names.
BASIS_NAMES = {"03": "AWP", "04": "UNC", "07": "MAC", "13": "WAC", "20": "NADAC"}
# Some invoices bill MAC claims under NADAC.
BASIS_NAMES_MAC_AS_NADAC = {"03": "AWP", "04": "UNC", "07": "NADAC", "13": "WAC", "20": "NADAC"}

# BIN roles.
DIRECT_BIN = "610415"
PORTAL_BIN = "004872"
MARKETPLACE_BIN = "017133"
DTC_BIN = "610592"
DTC_NETWORK = "2931"

# Networks routed to the integrated and legacy-rental contracts from the routing change on.
INTEGRATED_NETWORKS = ("INTPX", "INTQR", "610415")
LEGACY_RENTAL_NETWORK = "LEGACY7"
ROUTING_CHANGE = dt.date(2025, 6, 12)


def code(df_col: str = CODE) -> Column:
    return F.col(df_col)


def is_unc(col: str | Column = CODE) -> Column:
    """Billed at the pharmacy's cash price; a null code is not UNC."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c == F.lit(UNC_CODE), F.lit(False))


def basis_name(col: str | Column = CODE, names: dict[str, str] = BASIS_NAMES,
               other: str | None = None) -> Column:
    """Name a response basis code; unknown, blank or unpadded codes give ``other``."""
    c = F.col(col) if isinstance(col, str) else col
    expr = None
    for key, name in names.items():
        expr = F.when(c == F.lit(key), F.lit(name)) if expr is None else expr.when(c == F.lit(key), F.lit(name))
    return expr.otherwise(F.lit(other).cast("string"))


def transaction_type(code_col: str = CODE, tpr: str = "total_paid_response") -> Column:
    return (F.when(is_unc(code_col), F.lit("unc"))
            .when(F.col(tpr) < 0, F.lit("non_unc_remunerative"))
            .otherwise(F.lit("non_unc_non_remunerative")))


def days_supply(col: str = "days_supply") -> Column:
    """Days supply with null as 30."""
    return F.coalesce(F.col(col), F.lit(30))


def band_two(ds: Column) -> Column:
    return F.when(ds <= 83, F.lit("0-83")).otherwise(F.lit("84+"))


def band_three(ds: Column) -> Column:
    return (F.when((ds >= 1) & (ds <= 30), F.lit("1-30"))
            .when((ds >= 31) & (ds <= 90), F.lit("31-90"))
            .otherwise(F.lit("90+")))


def band_legacy(ds: Column) -> Column:
    return (F.when(ds <= 60, F.lit("0-60"))
            .when(ds <= 120, F.lit("61-120"))
            .otherwise(F.lit("121+")))


def line_of_business(bin_col: str = "bin_number", network: str = "network_reimbursement_id") -> Column:
    b, n = F.col(bin_col), F.col(network)
    return (F.when(b == PORTAL_BIN, F.lit("PORTAL"))
            .when((b == DTC_BIN) | ((b == DIRECT_BIN) & n.eqNullSafe(F.lit(DTC_NETWORK))), F.lit("DTC"))
            .when(b == DIRECT_BIN, F.lit("INTEGRATION"))
            .otherwise(F.lit("UNKNOWN")))


def contract_name(dos: str = "claim_date_of_service", bin_col: str = "bin_number",
                  network: str = "network_reimbursement_id") -> Column:
    """The contract that prices a claim, by service date, BIN and network."""
    d, b, n = F.col(dos), F.col(bin_col), F.col(network)
    legacy = (F.when(b == DIRECT_BIN, F.lit("legacy_direct"))
              .when(b == MARKETPLACE_BIN, F.lit("legacy_marketplace"))
              .otherwise(F.lit("base")))
    current = (F.when(b == MARKETPLACE_BIN, F.lit("finder"))
               .when(F.coalesce(n.isin(*INTEGRATED_NETWORKS), F.lit(False)), F.lit("integrated"))
               .when(F.coalesce(n == LEGACY_RENTAL_NETWORK, F.lit(False)), F.lit("legacy rental"))
               .otherwise(F.lit("base")))
    return F.when(d < date_lit(ROUTING_CHANGE), legacy).otherwise(current)


def _zero(col: str) -> Column:
    return F.coalesce(F.col(col), F.lit(0))


def is_penny(unc: str = "usual_and_customary_charge", ic: str = "ingredient_cost_paid_resp",
             dfee: str = "dispensing_fee_paid_resp", tpr: str = "total_paid_response") -> Column:
    """Penny fill: cash price minus (ingredient + dispensing - paid) is exactly one cent."""
    return F.coalesce(F.col(unc) - (_zero(ic) + _zero(dfee) - _zero(tpr)) == 1, F.lit(False))


def is_partially_paid(unc: str = "usual_and_customary_charge", patient_pay: str = "patient_pay_resp") -> Column:
    """Partially paid: the cash price is at most one cent above what the patient paid."""
    return F.coalesce(F.col(unc) - F.coalesce(F.col(patient_pay), F.lit(0)) <= 1, F.lit(False))


def is_test_claim(auth: str = "authorization_number") -> Column:
    """Test claims have authorization numbers starting with U in either case."""
    return F.lower(F.col(auth)).startswith("u")


def norm_name(col: str | Column) -> Column:
    """Trimmed, lower-case text for case-insensitive name matching."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.trim(c))
