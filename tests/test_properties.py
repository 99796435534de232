"""Properties of the ledger and jobs that hold whatever the data, plus plan checks."""

import contextlib
import io
import os
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from tallyrx import jobs
from tallyrx.functions.dates import Period
from tallyrx.operators import ledger as L
from tallyrx.plans import payouts
from tallyrx.plans.invoices import monthly_net_invoice
from tallyrx.sources.tables import Catalog
from tests.compare import assert_same_rows, rows_of_spark


def test_a_fill_reversed_later_nets_to_zero_over_its_periods(spark, sf01):
    cat = Catalog(spark, sf01)
    months = [Period.month(2024, m) for m in (1, 2, 3, 4)]
    legs = None
    for p in months:
        part = L.signed_ledger(cat.claims, p).select("correlation_id", "sign", "valid_from", "valid_to")
        legs = part if legs is None else legs.unionByName(part)
    net = legs.groupBy("correlation_id", "valid_from", "valid_to").agg(F.sum("sign").alias("net"))
    jan_paid_reversed_by_april = net.filter((F.col("valid_from") >= F.lit("2024-01-01").cast("timestamp_ntz"))
                                            & (F.col("valid_from") < F.lit("2024-02-01").cast("timestamp_ntz"))
                                            & (F.col("valid_to") >= F.lit("2024-02-01").cast("timestamp_ntz"))
                                            & (F.col("valid_to") < F.lit("2024-05-01").cast("timestamp_ntz")))
    assert jan_paid_reversed_by_april.count() > 0
    assert jan_paid_reversed_by_april.filter(F.col("net") != 0).count() == 0


def test_point_in_time_join_keeps_every_claim_once(spark, odd):
    cat = Catalog(spark, odd)
    fills = L.distinct_claims(L.fill_rows(cat.claims))
    out = jobs.point_in_time_pharmacy(spark, odd)
    assert out.count() == fills.count() == out.select("correlation_id").distinct().count()


def test_invoice_does_not_depend_on_partitioning(spark, sf01):
    cat = Catalog(spark, sf01)
    before = rows_of_spark(monthly_net_invoice(cat, Period.month(2024, 3), "A14"))
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        shuffled = Catalog(spark, sf01, {"claims": cat.claims.repartition(5)})
        after = rows_of_spark(monthly_net_invoice(shuffled, Period.month(2024, 3), "A14"))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert_same_rows(after, before)


def test_volume_tier_beyond_the_tier_matches_a_brute_force(spark, sf01):
    cat = Catalog(spark, sf01)
    period, tier = Period.month(2024, 3), 40
    got = payouts.volume_tier_payout(cat, period, "610415", tier=tier).first()
    led = L.signed_ledger(cat.claims.filter(F.col("bin_number") == "610415"), period).select(
        "correlation_id", "sign", "valid_from", "rx_id", "basis_of_reimbursement_determination_resp",
        "usual_and_customary_charge", "ingredient_cost_paid_resp", "dispensing_fee_paid_resp",
        "total_paid_response").toPandas()
    fees = cat.processing_fees.groupBy("rx_id", "valid_from").agg(F.max("processor_fee").alias("proc")).toPandas()
    led = led[led["basis_of_reimbursement_determination_resp"] != "04"].merge(fees, on=["rx_id", "valid_from"], how="left")
    def z(c):
        return led[c].fillna(0).astype(int)

    led["penny"] = (led["usual_and_customary_charge"].notna()
                    & (led["usual_and_customary_charge"].fillna(0).astype(int)
                       - (z("ingredient_cost_paid_resp") + z("dispensing_fee_paid_resp") - z("total_paid_response")) == 1))
    led["profit"] = [Decimal(-int(t or 0)) / 100 - (p if isinstance(p, Decimal) else Decimal(0))
                     for t, p in zip(led["total_paid_response"], led["proc"])]
    n = int(led.loc[~led.penny, "sign"].sum())
    assert n > tier
    fills = led[(~led.penny) & (led.sign == 1)].sort_values(["valid_from", "correlation_id"])
    past = sum(fills["profit"].iloc[tier:], Decimal(0))
    rev = sum(led.loc[(~led.penny) & (led.sign == -1), "profit"], Decimal(0))
    penny_profit = sum((s * p for s, p in zip(led.loc[led.penny, "sign"], led.loc[led.penny, "profit"])), Decimal(0))
    expected = (Decimal("4.50") * tier + Decimal("0.5") * penny_profit
                + max(Decimal("0.5") * (past - rev), Decimal(3) * (n - tier)))
    assert got.net_claims == n
    assert got.payout == expected.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


BANNED = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


@pytest.mark.parametrize("name", ["monthly_net_invoice", "star_enrichment", "best_rate_match",
                                  "line_of_business_performance", "state_override_variance",
                                  "ytd_exclusion_aware_variance", "running_claim_number", "card_balance_charges",
                                  "pos_schedule_statement", "multi_period_backfill", "margin_share_floor_payout"])
def test_plans_have_no_cartesian_product_or_python(spark, sf001, name):
    df = getattr(jobs, name)(spark, sf001)
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    plan = buf.getvalue()
    assert not [b for b in BANNED if b in plan], plan


def test_period_filters_reach_the_scan(spark, sf01):
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        jobs.signed_period_ledger(spark, sf01).explain()
    plan = buf.getvalue()
    assert "PushedFilters: [IsNotNull(fill_status)" in plan and "valid_from" in plan.split("PushedFilters")[1]


def test_period_end_reaches_the_fee_scan(spark, sf01):
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        jobs.volume_tier_payout(spark, sf01).explain()
    scans = [line for line in buf.getvalue().splitlines() if "processing_fees.parquet" in line]
    assert scans and all("LessThan(valid_from,2024-04-01T00:00)" in line for line in scans)
