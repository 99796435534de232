"""Partner payouts by month: closed months as they were paid, live months as the claims now stand.

A month is closed by storing its payouts. Later reversals and corrections of its claims no longer change
it; what they take back counts in the months that are still live.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyrx.functions.codes import norm_name
from tallyrx.functions.dates import date_lit
from tallyrx.operators.enrich import attach_partner
from tallyrx.plans.payouts import greater_of_share_or_minimum
from tallyrx.session import checkpoint_dir
from tallyrx.sources.sinks import write_partitions, written_rows
from tallyrx.sources.tables import Catalog

HISTORY = ("partner string, fills bigint, net_fee decimal(18,2), share decimal(18,2), minimum decimal(18,2), method string, "
           "reversals bigint, clawback decimal(18,2), payout decimal(18,2), month_start date")


def live_payouts(catalog: Catalog) -> DataFrame:
    """Every partner's payout of every month, from the claims as they stand. Claims without a known partner earn nothing."""
    claims = attach_partner(catalog.claims, catalog, "inner").withColumn("partner", norm_name("cardholder_partner")).filter("partner is not null")
    return greater_of_share_or_minimum(catalog.with_table("claims", claims), by=("partner",))


def months_not_stored(live: DataFrame, stored: DataFrame) -> DataFrame:
    return live.join(F.broadcast(stored.select("month_start").distinct()), "month_start", "left_anti")  # one row per closed month


def close_months(catalog: Catalog, root: str, through: dt.date) -> None:
    """Store the payouts of the months up to ``through`` that are not closed yet."""
    stored = written_rows(catalog.spark, root, HISTORY)
    checkpoint_dir(catalog.spark)
    closing = months_not_stored(live_payouts(catalog), stored).filter(F.col("month_start") <= date_lit(through)).checkpoint()
    write_partitions(closing, root, ["month_start"])


def partner_payout_history(catalog: Catalog, root: str) -> DataFrame:
    """The closed months under ``root``, followed by all other months as they stand; ``closed`` tells them apart."""
    stored = written_rows(catalog.spark, root, HISTORY)
    return (stored.withColumn("closed", F.lit(True))
            .unionByName(months_not_stored(live_payouts(catalog), stored).withColumn("closed", F.lit(False))))
