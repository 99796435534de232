"""One month's settlement with all marketing partners."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyrx.functions.dates import Period, date_lit, in_period
from tallyrx.plans import payouts as Y
from tallyrx.plans.claims import invoice_terms
from tallyrx.session import checkpoint_dir
from tallyrx.sources.sinks import write_reports
from tallyrx.sources.tables import Catalog

DIRECT = "610415"


class Statement(NamedTuple):
    """``summary`` and ``claims`` take (catalog, period); ``whole`` picks the summary's row for the whole month."""

    name: str
    summary: Callable[[Catalog, Period], DataFrame]
    claims: Callable[[Catalog, Period], DataFrame]
    net_days: int
    seed: int
    whole: str = "true"
    days_after_end: int = 0


STATEMENTS = (
    Statement("flat_fee_statement", lambda c, p: Y.flat_fee_statement(c, p, DIRECT),
              lambda c, p: Y.flat_fee_claims(c, p, DIRECT).filter("not is_excluded"), 45, 31030),
    Statement("paying_claim_fee_statement", lambda c, p: Y.paying_claim_fee_statement(c, p, DIRECT, dt.date(2024, 10, 1)),
              lambda c, p: Y.paying_claim_events(c, p, DIRECT, dt.date(2024, 10, 1)).filter("total_paid_response < 0"), 60, 30104),
    Statement("licensee_fee_statement", lambda c, p: Y.licensee_fee_statement(c, p, DIRECT),
              lambda c, p: Y.licensee_claim_explanation(c, p, DIRECT).withColumnRenamed("counted", "sign").filter("sign <> 0"), 60, 64231, "rate_group = 'Total'"),
    Statement("percentage_share_statement", lambda c, p: Y.percentage_share_statement(c, p, dt.date(2023, 1, 2)),
              lambda c, p: Y.percentage_share_claims(c, p, dt.date(2023, 1, 2)), 60, 19901),
    Statement("flat_or_share_statement", lambda c, p: Y.flat_or_share_statement(c, p, DIRECT),
              lambda c, p: Y.flat_or_share_claims(c, p, DIRECT), 45, 61324, "flag = 'Total'", 1),
)


def month_of_claims(catalog: Catalog, period: Period) -> Catalog:
    """The catalog with only the claims that were paid or reversed in ``period``, written once to the
    checkpoint folder, so that all statements rest on the same rows and none reads the history again."""
    checkpoint_dir(catalog.spark)
    touched = in_period(F.col("valid_from"), period) | in_period(F.col("valid_to"), period)
    return catalog.with_table("claims", catalog.claims.filter(touched).checkpoint())


def partner_settlement_run(catalog: Catalog, period: Period, root: str) -> DataFrame:
    """Each statement's net claims, payout, number and dates, and a 'Total' row.

    Every partner's statement and the claims that count in it go to the partner's own folder under ``root``.
    """
    catalog = month_of_claims(catalog, period)
    rows = None
    for each in STATEMENTS:
        summary = each.summary(catalog, period)
        detail = each.claims(catalog, period).select("authorization_number", "correlation_id", "sign")
        write_reports({"statement": summary, "claim_detail": detail}, root, each.name, period)
        dated = F.date_add(date_lit(period.end), each.days_after_end)
        row = summary.filter(each.whole).select(
            F.lit(each.name).alias("statement"), "net_claims", "payout", dated.alias("statement_date"),
            F.date_add(dated, each.net_days).alias("due_date"), invoice_terms(date_lit(period.end), seed=each.seed)[2])
        rows = row if rows is None else rows.unionByName(row)
    rows = rows.checkpoint()  # one row per statement
    nothing = [F.lit(None).cast(kind).alias(name) for name, kind in rows.dtypes[3:]]
    return rows.unionByName(rows.agg(F.lit("Total").alias("statement"), F.sum("net_claims").alias("net_claims"),
                                     F.sum("payout").cast("decimal(18,2)").alias("payout")).select("*", *nothing))
