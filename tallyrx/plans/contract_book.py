"""Invoices of all contracted chains in one pass, with every chain's rules held as data.

A contract is one row: its chain, the first date of service that counts, and two SQL texts over the
enriched claim, one that says when a drug is generic and one that names the price basis. The rows are
compiled into one expression per column, so a claim is priced under its own chain's rules wherever it
is, and a new chain is a new row.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyrx.functions.codes import basis_name
from tallyrx.functions.dates import Period, date_lit
from tallyrx.functions.money import dollars, fee_dollars, total
from tallyrx.functions.rules import brand_or_generic, recon_basis_nadac_or_awp
from tallyrx.operators import ledger as L
from tallyrx.operators.enrich import attach_drug, attach_partner, attach_pharmacy, attach_prices, pharmacy_segments
from tallyrx.operators.pricing import priced
from tallyrx.operators.rates import best_rate, highest_rate_first
from tallyrx.sources.tables import Catalog

BILLED_BASES = {"03": "AWP", "04": "UNC", "07": "MAC", "13": "WAC", "20": "NADAC"}


class Contract(NamedTuple):
    """``generic_if`` and ``basis`` may use the claim's own columns, the drug's and its prices', and
    ``billed_basis`` and ``standard_basis``; ``basis`` may also use ``is_generic``."""

    chain_code: str
    first_service: dt.date
    generic_if: str = "multi_source_code = 'Y'"
    basis: str = "standard_basis"


CONTRACTS = (
    Contract("A14", dt.date(2021, 4, 1), "multi_source_code = 'Y' or dispense_as_written = '5'", "billed_basis"),
    Contract("C22", dt.date(2024, 9, 3), "(nadac_is_generic and nadac is not null) or (multi_source_code = 'Y' and nadac is null)"),
    Contract("G40", dt.date(2024, 8, 1), basis="""
        case when billed_basis = 'UNC' then 'UNC' when not is_generic then 'AWP'
             when nadac <> 0 then 'NADAC' when wac <> 0 then 'WAC' else 'UNC' end"""),
    Contract("H09", dt.date(2025, 1, 1)),
    Contract("J63", dt.date(2025, 4, 1), "nadac_is_generic or (nadac_is_generic is null and multi_source_code = 'Y')"),
)


def per_chain(contracts: Sequence[Contract], value) -> Column:
    """``value(contract)`` of the claim's own chain."""
    out = F.lit(None)
    for contract in contracts:
        out = F.when(F.col("chain_code") == contract.chain_code, value(contract)).otherwise(out)
    return out


def book_ledger(catalog: Catalog, period: Period, bin_number: str, contracts: Sequence[Contract] = CONTRACTS) -> DataFrame:
    """The signed ledger of every contracted chain, each claim with its ``drug_type``, ``recon_basis`` and
    costs. Claims that the rate card does not cover stay, with a false ``is_rated``."""
    chains = [contract.chain_code for contract in contracts]
    claims = catalog.claims.filter((F.col("bin_number") == bin_number)
                                   & (F.col("claim_date_of_service") >= date_lit(min(c.first_service for c in contracts))))
    segments = pharmacy_segments(catalog, ("chain_code", "chain_name")).filter(F.col("chain_code").isin(chains))
    ledger = attach_pharmacy(L.signed_ledger(claims, period, dedupe=False), catalog, ("chain_code", "chain_name"), how="inner", segments=segments)
    ledger = L.distinct_claims(ledger.filter(F.col("claim_date_of_service") >= per_chain(contracts, lambda c: date_lit(c.first_service))))
    ledger = attach_prices(attach_drug(ledger, catalog, ("multi_source_code", "nadac_is_generic")), catalog, bin_number)
    ledger = (attach_partner(ledger, catalog)
              .withColumns({"billed_basis": basis_name(names=BILLED_BASES), "standard_basis": recon_basis_nadac_or_awp()})
              .withColumn("is_generic", F.coalesce(per_chain(contracts, lambda c: F.expr(c.generic_if)), F.lit(False)))
              .withColumns({"drug_type": brand_or_generic(F.col("is_generic")), "recon_basis": per_chain(contracts, lambda c: F.expr(c.basis))}))
    rated = best_rate(ledger, catalog, highest_rate_first, basis="recon_basis", keep_unmatched=True)
    cash = F.coalesce(F.col("recon_basis") == "UNC", F.lit(False))
    rate = F.when(cash, 0).otherwise(F.col("r_best.r_target_rate")).cast("decimal(7,3)")
    return priced(rated.withColumns({"target_rate": rate, "is_rated": cash | F.col("r_best").isNotNull()}))


def contract_book_invoice(catalog: Catalog, period: Period, bin_number: str, contracts: Sequence[Contract] = CONTRACTS) -> DataFrame:
    """Net claims, amounts paid and contract costs per chain, drug type and price basis."""
    sign = F.col("sign")
    return (book_ledger(catalog, period, bin_number, contracts).filter("is_rated")
            .groupBy("chain_code", "drug_type", "recon_basis")
            .agg(F.sum(sign).cast("bigint").alias("net_claims"),
                 total(sign * dollars("ingredient_cost_paid_resp")).alias("ingredient_cost"), total(sign * fee_dollars()).alias("fee"),
                 total(sign * F.col("full_cost")).alias("full_cost"), total(sign * F.col("contracted_cost")).alias("contracted_cost")))


def contract_book_unrated(catalog: Catalog, period: Period, bin_number: str, contracts: Sequence[Contract] = CONTRACTS) -> DataFrame:
    """The claims that the invoices leave out because no rate covers them."""
    return book_ledger(catalog, period, bin_number, contracts).filter("not is_rated").select(
        "chain_code", "correlation_id", "authorization_number", "sign", "drug_type", "recon_basis")
