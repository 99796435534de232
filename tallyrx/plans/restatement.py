"""All invoices again after billing mistakes are corrected, and the amounts to credit.

Two corrections take claims off the invoices, with their reversals: claims that were billed twice
under one authorization number, and claims of one chain and day that were billed on a wrong basis.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyrx.functions.dates import OPEN_END, date_lit, ts_lit
from tallyrx.functions.money import total
from tallyrx.operators.ledger import fill_rows, without_test_claims
from tallyrx.plans.common import at_chain, distinct_claims
from tallyrx.plans.invoices import MAIN_INVOICE_BINS, with_invoice_amounts
from tallyrx.sources.tables import Catalog

WRONG_BASIS = ("G40", "07", dt.date(2024, 8, 1))


def billed_claims(catalog: Catalog, bins: Sequence[str] = MAIN_INVOICE_BINS, wrong_basis: tuple[str, str, dt.date] = WRONG_BASIS) -> DataFrame:
    """Every claim of every chain that invoices can hold, with the ``reason`` that takes it off, if any.

    Of one authorization number's fills that were never reversed, on any BIN, the earliest stays.
    """
    fills = fill_rows(catalog.claims)
    paid = F.struct("valid_from", "correlation_id")
    # Few numbers have several such fills, and copies of a row are equal in both columns.
    repeated = (fills.filter(F.col("valid_to") == ts_lit(OPEN_END)).groupBy(F.col("authorization_number").alias("number"))
                .agg(F.min(paid).alias("first"), F.max(paid).alias("last")).filter("first <> last").select("number", "first"))
    claims = distinct_claims(at_chain(without_test_claims(fills).filter(F.col("bin_number").isin(*bins)), catalog))
    claims = claims.filter("chain_code is not null").join(repeated, F.col("authorization_number") == F.col("number"), "left")
    chain, basis, day = wrong_basis
    twice = (F.col("valid_to") == ts_lit(OPEN_END)) & (paid != F.col("first"))
    wrong = ((F.col("chain_code") == chain) & (F.col("basis_of_reimbursement_determination_resp") == basis)
             & (F.col("claim_date_of_service") == date_lit(day)))
    return claims.withColumn("reason", F.when(twice, "billed twice").when(wrong, "wrong basis")).drop("number", "first")


def claims_taken_off(catalog: Catalog) -> DataFrame:
    """The claims that the corrections take off the invoices; one that was billed twice is listed as such."""
    return billed_claims(catalog).filter("reason is not null").select("correlation_id", "authorization_number", "chain_code", "reason")


def invoice_restatement(catalog: Catalog) -> DataFrame:
    """The lines of all chains' monthly invoices that change, as billed and as corrected.

    One pass bills all months: a claim that outlives its month counts there, and against the month of its reversal.
    """
    month = lambda time: F.to_date(F.trunc(time, "month"))
    event = lambda time, sign: F.struct(month(time).alias("month_start"), F.lit(sign).alias("sign"))
    events = F.when(F.col("valid_to") == ts_lit(OPEN_END), F.array(event("valid_from", 1))).otherwise(F.array(event("valid_from", 1), event("valid_to", -1)))
    claims = billed_claims(catalog).filter(month("valid_from") < month("valid_to"))
    ledger = with_invoice_amounts(claims.select("*", F.inline(events)), catalog)
    stays = F.col("reason").isNull()
    lines = ledger.groupBy("month_start", "chain_code", "drug_type").agg(
        F.sum("sign").alias("claims_billed"), F.sum(F.when(stays, F.col("sign")).otherwise(0)).alias("claims_corrected"),
        total(F.col("fee")).alias("fee_billed"), total(F.when(stays, F.col("fee"))).alias("fee_corrected"))
    return (lines.filter("claims_billed <> claims_corrected or fee_billed <> fee_corrected")
            .withColumn("fee_change", (F.col("fee_corrected") - F.col("fee_billed")).cast("decimal(18,2)")))
