"""Cards by partner and quarter of issue: how many are used, and what they have earned."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyrx.functions.codes import norm_name
from tallyrx.functions.dates import quarter_start
from tallyrx.functions.money import fee_dollars, round_half_up, total
from tallyrx.operators.enrich import attach_partner
from tallyrx.operators.ledger import distinct_claims, fill_rows, without_test_claims
from tallyrx.sources.tables import Catalog


def quarters_between(start: Column, end: Column) -> Column:
    return ((F.year(end) - F.year(start)) * 4 + F.quarter(end) - F.quarter(start)).cast("int")


def partner_card_cohorts(catalog: Catalog, last_quarter: dt.date) -> DataFrame:
    """One row per partner, quarter of issue and age in quarters, up to the quarter that starts on ``last_quarter``.

    Fees count in the quarter of payment and are taken off in the quarter of reversal. A card is active in a
    quarter that paid a fill and did not reverse it. Cards without a date of issue belong to no cohort.
    """
    last = F.lit(last_quarter)
    cohort = [norm_name("partner").alias("partner"), quarter_start(F.col("created_date")).alias("cohort_quarter")]
    issued = (catalog.cardholders.distinct().groupBy(*cohort).agg(F.count("*").alias("cards_issued")).filter(F.col("cohort_quarter") <= last))
    ages = F.explode(F.sequence(F.lit(0), quarters_between(F.col("cohort_quarter"), last))).alias("age")
    nothing = F.lit(0).cast("decimal(18,2)")
    calendar = issued.select("partner", "cohort_quarter", ages, "cards_issued", F.lit(0).cast("bigint").alias("active_cards"), nothing.alias("fee"))

    fills = catalog.claims.select("correlation_id", "authorization_number", "cardholder_id", "fill_status", "valid_from", "valid_to", "total_paid_response")
    fills = attach_partner(distinct_claims(without_test_claims(fill_rows(fills))), catalog.with_table("cardholders", catalog.cardholders.distinct()), "inner")
    paid, undone = quarter_start(F.col("valid_from")), quarter_start(F.col("valid_to"))
    event = lambda quarter, fee, active: F.struct(quarter.alias("quarter"), fee.cast("decimal(18,2)").alias("fee"), active.alias("active"))
    events = (fills.filter(F.to_date("valid_from") >= F.col("card_created"))
              .select("cardholder_id", F.col("cardholder_partner").alias("partner"), F.col("card_created").alias("created_date"),
                      F.inline(F.array(event(paid, fee_dollars(), paid != undone), event(undone, -fee_dollars(), F.lit(False)))))
              .filter(F.col("quarter") <= last))
    # First per card, so that a busy card is one row a quarter.
    cards = events.groupBy("cardholder_id", "partner", "created_date", "quarter").agg(F.sum("fee").alias("fee"), F.max("active").alias("active"))
    used = cards.groupBy(*cohort, "quarter").agg(F.count_if("active").alias("active_cards"), total(F.col("fee")).alias("fee"))
    used = used.select("partner", "cohort_quarter", quarters_between(F.col("cohort_quarter"), F.col("quarter")).alias("age"),
                       F.lit(0).cast("bigint").alias("cards_issued"), "active_cards", "fee")

    keys = ["partner", "cohort_quarter", "age"]
    rows = calendar.unionByName(used).groupBy(*keys).agg(F.sum("cards_issued").alias("cards_issued"), F.sum("active_cards").alias("active_cards"),
                                                         total(F.col("fee")).alias("net_fee"))
    so_far = F.sum("net_fee").over(Window.partitionBy("partner", "cohort_quarter").orderBy("age"))
    return rows.withColumn("fee_per_card", round_half_up(so_far / F.col("cards_issued"), 4))
