"""Contract rules: drug type, reconciliation basis and exclusion reasons.

Each rule is a ``Column`` over enriched claim columns (drug attributes, list prices, codes).
Where a rule names a value that comes from a join that found nothing, the value is null and
the rule falls through to its default.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyrx.functions.codes import PORTAL_BIN, is_unc
from tallyrx.functions.dates import date_lit

MSC, NTC, NIG, DAW = "multi_source_code", "name_type_code", "nadac_is_generic", "dispense_as_written"
PORTAL_NAME_TYPE_START = dt.date(2024, 4, 1)


def _eq(col: str, value: str) -> Column:
    return F.coalesce(F.col(col) == F.lit(value), F.lit(False))


def _true(col: str) -> Column:
    return F.coalesce(F.col(col), F.lit(False))


def brand_or_generic(generic: Column) -> Column:
    return F.when(generic, F.lit("generic")).otherwise(F.lit("brand"))


def generic_by_msc() -> Column:
    """Generic when the drug is multi-source (``Y``)."""
    return _eq(MSC, "Y")


def generic_by_daw_or_msc() -> Column:
    """Generic when dispensed as generic (DAW 5) or multi-source."""
    return _eq(DAW, "5") | _eq(MSC, "Y")


def generic_main_invoice() -> Column:
    """Main invoice rule: DAW 5, multi-source, or from 2024-04-01 a portal claim with name type G."""
    portal = ((F.col("claim_date_of_service") >= date_lit(PORTAL_NAME_TYPE_START))
              & _eq("bin_number", PORTAL_BIN) & _eq(NTC, "G"))
    return generic_by_daw_or_msc() | portal


def generic_by_msc_or_daw_3_to_6() -> Column:
    """Multi-source, or ``O`` (originator) dispensed under DAW 3 to 6."""
    return _eq(MSC, "Y") | (_eq(MSC, "O") & F.coalesce(F.col(DAW).isin("3", "4", "5", "6"), F.lit(False)))


def generic_by_nadac_flag() -> Column:
    """``nadac_is_generic`` true; or unknown and multi-source."""
    return _true(NIG) | (F.col(NIG).isNull() & _eq(MSC, "Y"))


def has_nadac(nadac: str = "nadac") -> Column:
    """A usable NADAC price: present and not zero."""
    return F.coalesce((F.col(nadac).isNotNull()) & (F.col(nadac) != 0), F.lit(False))


def recon_basis_nadac_or_awp(code_col: str = "basis_of_reimbursement_determination_resp") -> Column:
    """UNC if billed UNC or no NADAC and no AWP; else NADAC if priced (non-zero); else AWP."""
    return (F.when(is_unc(code_col) | (F.col("nadac").isNull() & F.col("awp").isNull()), F.lit("UNC"))
            .when(has_nadac(), F.lit("NADAC"))
            .otherwise(F.lit("AWP")))
