"""The discount off list price per drug category, with one partner's claims carved out."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyrx.functions.codes import DIRECT_BIN, PORTAL_BIN, norm_name
from tallyrx.functions.dates import Period, date_lit
from tallyrx.functions.money import dollars, round_half_even, total
from tallyrx.operators import ledger as L
from tallyrx.operators.enrich import attach_drug, attach_list_flag, attach_partner, attach_prices, price_list_of
from tallyrx.operators.pricing import full_cost
from tallyrx.plans.common import at_chain
from tallyrx.sources.tables import Catalog

#: Until this date a carved-out partner's services count in the rest as well.
CARVED_ALONE_FROM = dt.date(2023, 1, 21)


def drug_category() -> Column:
    """Exempt drugs first, then by over-the-counter, specialty and multi-source status; an unknown
    over-the-counter status is neither."""
    generic = F.coalesce(F.col("multi_source_code") == "Y", F.lit(False))
    otc, prescription = (F.coalesce(F.col("is_otc") == value, F.lit(False)) for value in (True, False))
    return (F.when(F.col("is_exempt"), "exempt generic")
            .when(generic & otc & ~F.col("is_specialty"), "OTC generic")
            .when(F.col("dispense_as_written") == "5", "generic")
            .when(generic & prescription & ~F.col("is_specialty"), "generic")
            .when(generic & F.col("is_specialty"), "specialty generic")
            .when(~generic & otc & ~F.col("is_specialty"), "OTC brand")
            .otherwise("brand"))


def partner_groups(partner: str) -> Column:
    """The groups that a claim counts in: 'carved', 'rest' or, for early services, both."""
    own = F.coalesce((F.col("bin_number") == DIRECT_BIN) & (norm_name("cardholder_partner") == partner.strip().lower()), F.lit(False))
    early = F.col("claim_date_of_service") < date_lit(CARVED_ALONE_FROM)
    return F.when(own & early, F.array(F.lit("carved"), F.lit("rest"))).when(own, F.array(F.lit("carved"))).otherwise(F.array(F.lit("rest")))


def drug_category_discount(catalog: Catalog, period: Period, chain_code: str, bins: Sequence[str], partner: str, as_of: dt.datetime) -> DataFrame:
    """Claims billed off AWP and still valid at ``as_of``: list cost, cost paid and the discount between them."""
    claims = catalog.claims.filter(F.col("bin_number").isin(*bins) & (F.col("basis_of_reimbursement_determination_resp") == "03"))
    fills = attach_drug(at_chain(L.still_valid_fills(claims, period, as_of), catalog, chain_code=chain_code), catalog, ("multi_source_code", "is_otc"))
    fills = attach_list_flag(fills, catalog, "exempt", "is_exempt", gate=F.col("bin_number") == DIRECT_BIN)
    fills = attach_list_flag(fills, catalog, "specialty", "is_specialty", gate=F.col("bin_number") == PORTAL_BIN)
    fills = attach_partner(attach_prices(fills, catalog, price_list_of(), ("awp", "wac", "nadac", "gpi_nadac")), catalog)
    lines = (fills.select("bin_number", drug_category().alias("drug_category"), F.explode(partner_groups(partner)).alias("partner_group"),
                          full_cost(F.lit("AWP")).alias("list_cost"), dollars("ingredient_cost_paid_resp").alias("ingredient_cost"))
             .groupBy("bin_number", "partner_group", "drug_category")
             .agg(F.count("*").alias("claims"), total(F.col("list_cost")).alias("list_cost"), total(F.col("ingredient_cost")).alias("ingredient_cost")))
    discount = F.try_divide(F.col("list_cost") - F.col("ingredient_cost"), F.col("list_cost"))
    return lines.withColumn("discount", round_half_even(discount, 4))
