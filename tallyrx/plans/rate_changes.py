"""What a new rate card changes for each chain."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyrx.functions.codes import DIRECT_BIN
from tallyrx.functions.dates import Period, ts_lit
from tallyrx.functions.money import round_half_up, total
from tallyrx.functions.rules import recon_basis_nadac_or_awp
from tallyrx.operators.enrich import attach_prices
from tallyrx.operators.ledger import still_valid_fills
from tallyrx.operators.pricing import contracted_cost
from tallyrx.operators.rates import best_rate, highest_rate_first
from tallyrx.plans.pricing import rate_input
from tallyrx.sources.tables import Catalog


def rate_card_change_impact(catalog: Catalog, period: Period, as_of: dt.datetime, old_card: dt.date, new_card: dt.date) -> DataFrame:
    """The period's fills priced under the rates of two dates: per chain, drug type and basis, new less old.

    Claims that either card does not rate are counted but add nothing to the amounts. Cash-price claims are left out.
    """
    claims = attach_prices(still_valid_fills(catalog.claims, period, as_of), catalog, DIRECT_BIN)
    claims = rate_input(claims, catalog).withColumn("basis", recon_basis_nadac_or_awp()).filter("basis <> 'UNC'")
    for name, day in (("old", old_card), ("new", new_card)):
        claims = best_rate(claims, catalog, highest_rate_first, drug_type="rate_drug_type", basis="basis", keep_unmatched=True, alias=name, card_date=ts_lit(day))
    rated = F.col("old").isNotNull() & F.col("new").isNotNull()

    def change(amount) -> Column:
        return F.when(rated, amount("new") - amount("old"))

    ingredient = change(lambda card: contracted_cost(F.col("basis"), f"{card}.r_target_rate"))
    dispensing = change(lambda card: F.coalesce(F.col(f"{card}.r_dfer_target_rate"), F.lit(0)))
    return (claims.groupBy("chain_code", F.col("rate_drug_type").alias("drug_type"), "basis")
            .agg(F.count("*").alias("claims"), F.count_if(~rated).alias("unrated_claims"), total(ingredient).alias("ingredient_change"),
                 round_half_up(F.coalesce(F.sum(dispensing), F.lit(0))).alias("dispensing_change"))
            .withColumn("total_change", (F.col("ingredient_change") + F.col("dispensing_change")).cast("decimal(18,2)")))
