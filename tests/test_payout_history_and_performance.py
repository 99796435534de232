"""Closed payouts stay as they were paid, and reports per line of business hold all their rows."""

import datetime as dt

from pyspark.sql import functions as F

from tallyrx.functions.dates import Period
from tallyrx.plans import payout_history, payouts, reconcile
from tallyrx.sources.tables import Catalog


def test_closed_months_stay_as_paid(spark, sf01, tmp_path):
    cat, root = Catalog(spark, sf01), str(tmp_path / "history")
    key = lambda r: (r.partner, r.month_start)
    before = {key(r): r for r in payout_history.live_payouts(cat).collect()}
    payout_history.close_months(cat, root, dt.date(2024, 6, 1))
    # Made up for the test: all fees double afterwards.
    corrected = cat.with_table("claims", cat.claims.withColumn("total_paid_response", F.col("total_paid_response") * 2))
    after = {key(r): r for r in payout_history.live_payouts(corrected).collect()}
    payout_history.close_months(corrected, root, dt.date(2024, 9, 1))
    history = payout_history.partner_payout_history(corrected, root).collect()
    assert len(history) == len(before) and {key(r) for r in history} == before.keys()
    for r in history:
        source = before if r.month_start <= dt.date(2024, 6, 1) else after
        assert r.payout == source[key(r)].payout and r.closed == (r.month_start <= dt.date(2024, 9, 1))
    assert any(before[k].payout != after[k].payout for k in before)


def test_partners_of_one_name_are_one_group_and_add_up(spark, sf01):
    cat = Catalog(spark, sf01)
    everyone = cat.with_table("cardholders", cat.cardholders.withColumn("partner", F.lit(" One ")))
    known = cat.with_table("claims", cat.claims.join(cat.cardholders, "cardholder_id", "left_semi"))
    assert ({r[1:] for r in payout_history.live_payouts(everyone).collect()}
            == {tuple(r) for r in payouts.greater_of_share_or_minimum(known).collect()})


def test_reports_per_line_of_business(spark, sf01, tmp_path):
    period = Period.quarter(2024, 1)
    summary = reconcile.write_performance(Catalog(spark, sf01), period, "A14", dt.datetime(2026, 1, 1), str(tmp_path)).collect()
    folder = tmp_path / "A14"
    of = {r.line_of_business for r in summary} - {"Total"}
    assert of and {p.name for p in (folder / "summary" / "2024-01-01_2024-03-31").glob("line*")} == {f"line_of_business={x}" for x in of}
    detail = spark.read.option("header", True).csv(str(folder / "detail" / "2024-01-01_2024-03-31"))
    counts = {r[0]: r[1] for r in detail.groupBy("line_of_business").count().collect()}
    assert counts == {x: sum(r.claims for r in summary if r.line_of_business == x) for x in of}
