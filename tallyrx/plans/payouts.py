"""Partner payout statements.

Each statement reduces a signed ledger to one row (or a few rows) of counts and amounts.
Reference figures such as per-claim fees are plain decimal parameters with the partner
terms as defaults.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyrx.functions import codes
from tallyrx.functions.dates import Period, date_lit, in_period, ts_lit
from tallyrx.functions.money import dec, dollars, fee_dollars, round_half_up, total
from tallyrx.operators import ledger as L
from tallyrx.operators.enrich import (
    attach_drug, attach_pharmacy, attach_processing_fee, is_small, segment_side,
)
from tallyrx.operators.running import ordered_row_number
from tallyrx.operators.temporal import aggregate_versions, as_of_join, resolve_versions
from tallyrx.session import checkpoint_dir
from tallyrx.sources.tables import Catalog


def _ledger(catalog: Catalog, period: Period, bin_number: str | None = None, dos_from=None) -> DataFrame:
    claims = catalog.claims
    if bin_number is not None:
        claims = claims.filter(F.col("bin_number") == bin_number)
    if dos_from is not None:
        claims = claims.filter(F.col("claim_date_of_service") >= date_lit(dos_from))
    return L.signed_ledger(claims, period)


def _net(cond: Column) -> Column:
    return F.sum(F.when(cond, F.col("sign")).otherwise(F.lit(0))).cast("bigint")


def flat_fee_claims(catalog: Catalog, period: Period, bin_number: str) -> DataFrame:
    led = attach_drug(_ledger(catalog, period, bin_number), catalog, ("is_otc",))
    return led.withColumn("is_excluded", codes.is_unc() | F.coalesce(F.col("is_otc"), F.lit(False)))


def flat_fee_statement(catalog: Catalog, period: Period, bin_number: str, per_claim: str = "3.00",
                       net_days: int = 45) -> DataFrame:
    """A flat fee per net claim that is neither cash-price nor over-the-counter."""
    excluded = F.col("is_excluded")
    return (flat_fee_claims(catalog, period, bin_number).agg(_net(~excluded).alias("net_claims"), _net(excluded).alias("excluded_claims"))
            .select(F.coalesce("net_claims", F.lit(0)).cast("bigint").alias("net_claims"),
                    F.coalesce("excluded_claims", F.lit(0)).cast("bigint").alias("excluded_claims"))
            .select("net_claims", "excluded_claims",
                    (dec(per_claim) * F.col("net_claims")).cast("decimal(18,2)").alias("payout"),
                    date_lit(period.end).alias("statement_date"),
                    date_lit(period.end + dt.timedelta(days=net_days)).alias("due_date")))


def paying_claim_events(catalog: Catalog, period: Period, bin_number: str, dos_from) -> DataFrame:
    """Fill events without a reversal event in the period, and reversal events not answered ``S``."""
    rows = catalog.claims.filter((F.col("bin_number") == bin_number)
                                 & (F.col("claim_date_of_service") >= date_lit(dos_from))
                                 & in_period(F.col("valid_from"), period))
    fills = L.distinct_claims(rows.filter(F.col("transaction_code") == "B1"))
    revs = L.distinct_claims(rows.filter(F.col("transaction_code") == "B2"))
    ids = revs.select(F.col("fill_correlation_id").alias("__fid")).filter(F.col("__fid").isNotNull())
    fills = fills.join(ids, fills["correlation_id"] == ids["__fid"], "left_anti").withColumn("sign", F.lit(1))
    revs = revs.filter(~F.col("transaction_response_status").eqNullSafe(F.lit("S"))).withColumn("sign", F.lit(-1))
    return fills.unionByName(revs)


def paying_claim_fee_statement(catalog: Catalog, period: Period, bin_number: str, dos_from,
                               per_claim: str = "1.00") -> DataFrame:
    ev = paying_claim_events(catalog, period, bin_number, dos_from)
    paying = F.coalesce(-F.col("total_paid_response") > 0, F.lit(False))
    out = ev.agg(F.count(F.when(paying & (F.col("sign") == 1), 1)).alias("fills"),
                 F.count(F.when(paying & (F.col("sign") == -1), 1)).alias("reversals"))
    net = F.col("fills") - F.col("reversals")
    return out.select("fills", "reversals", net.cast("bigint").alias("net_claims"),
                      (dec(per_claim) * net).cast("decimal(18,2)").alias("payout"))


def licensee_rate(group: str, licensee_fee: str, other_fee: str) -> Column:
    return F.when(F.col("group_id").eqNullSafe(F.lit(group)), dec(licensee_fee)).otherwise(dec(other_fee))


def licensee_claim_explanation(catalog: Catalog, period: Period, bin_number: str, group: str = "G0007",
                               licensee_fee: str = "4.00", other_fee: str = "3.00") -> DataFrame:
    """Each claim's count toward the statement: +1, -1, or 0 for cash-price claims."""
    led = _ledger(catalog, period, bin_number)
    counted = F.when(codes.is_unc(), F.lit(0)).otherwise(F.col("sign"))
    return led.select("correlation_id", "authorization_number", "group_id", counted.alias("counted"),
                      licensee_rate(group, licensee_fee, other_fee).cast("decimal(18,2)").alias("rate"))


def licensee_fee_statement(catalog: Catalog, period: Period, bin_number: str, group: str = "G0007",
                           licensee_fee: str = "4.00", other_fee: str = "3.00") -> DataFrame:
    ex = licensee_claim_explanation(catalog, period, bin_number, group, licensee_fee, other_fee)
    lines = ex.groupBy("rate").agg(F.sum("counted").cast("bigint").alias("net_claims"))
    lines = lines.select(F.format_number("rate", 2).alias("rate_group"), "net_claims",
                         (F.col("rate") * F.col("net_claims")).cast("decimal(18,2)").alias("payout"))
    tot = lines.agg(F.lit("Total").alias("rate_group"),
                    F.coalesce(F.sum("net_claims"), F.lit(0)).cast("bigint").alias("net_claims"),
                    F.coalesce(F.sum("payout"), F.lit(0)).cast("decimal(18,2)").alias("payout"))
    return lines.unionByName(tot)


def percentage_share_claims(catalog: Catalog, period: Period, dos_from) -> DataFrame:
    led = _ledger(catalog, period, dos_from=dos_from)
    led = attach_pharmacy(led, catalog, ("is_in_network",))
    return led.filter(~(codes.is_unc() | F.coalesce(F.col("is_in_network") == F.lit(False), F.lit(False))))


def percentage_share_statement(catalog: Catalog, period: Period, dos_from, share: str = "0.5") -> DataFrame:
    out = percentage_share_claims(catalog, period, dos_from).agg(F.coalesce(F.sum("sign"), F.lit(0)).cast("bigint").alias("net_claims"),
                 total(F.col("sign") * fee_dollars()).alias("total_fee"))
    return out.select("net_claims", "total_fee", round_half_up(dec(share) * F.col("total_fee"), 2).alias("payout"))


def flat_or_share_claims(catalog: Catalog, period: Period, bin_number: str) -> DataFrame:
    led = _ledger(catalog, period, bin_number).filter(~codes.is_unc())
    return led.withColumn("flag", F.when(codes.is_partially_paid(), F.lit("partial")).otherwise(F.lit("full")))


def flat_or_share_statement(catalog: Catalog, period: Period, bin_number: str, per_claim: str = "4.00",
                            share: str = "0.9") -> DataFrame:
    """A flat fee per fully paid claim plus a share of the fee on partially paid fills."""
    fee = F.col("sign") * fee_dollars()
    lines = (flat_or_share_claims(catalog, period, bin_number).groupBy("flag")
             .agg(F.sum("sign").cast("bigint").alias("net_claims"), total(fee).alias("fee"),
                  total(F.when(F.col("sign") == 1, fee_dollars())).alias("__fill_fee")))
    payout = F.when(F.col("flag") == "full", dec(per_claim) * F.col("net_claims")).otherwise(
        F.round(dec(share) * F.col("__fill_fee"), 2))
    lines = lines.select("flag", "net_claims", "fee", payout.cast("decimal(18,2)").alias("payout"))
    tot = lines.agg(F.lit("Total").alias("flag"), F.coalesce(F.sum("net_claims"), F.lit(0)).cast("bigint").alias("net_claims"),
                    F.coalesce(F.sum("fee"), F.lit(0)).cast("decimal(18,2)").alias("fee"),
                    F.coalesce(F.sum("payout"), F.lit(0)).cast("decimal(18,2)").alias("payout"))
    return lines.unionByName(tot)


def volume_tier_payout(catalog: Catalog, period: Period, bin_number: str, tier: int = 15000,
                       per_claim: str = "4.50", floor_per_claim: str = "3.00", share: str = "0.5") -> DataFrame:
    """A per-claim fee up to the tier; above it a share of profit or a per-claim floor.

    Fills beyond the tier are found by a global running number in payment order
    (:func:`ordered_row_number`, counted second by second), never by gathering the month
    into one task.
    """
    led = _ledger(catalog, period, bin_number).filter(~codes.is_unc())
    led = attach_processing_fee(led, catalog, paid_before=period.hi)
    profit = (fee_dollars() - F.coalesce(F.col("processor_fee"), F.lit(0))).cast("decimal(18,2)")
    led = led.withColumn("profit", profit).withColumn("penny", codes.is_penny())
    # Only fills that count towards the tier share a leg; the others are numbered too, so that one pass has all rows.
    led = led.select("correlation_id", "event_time", "sign", "profit", "penny",
                     F.when((F.col("sign") == 1) & ~F.col("penny"), "fill").otherwise("other").alias("leg"))
    both = ordered_row_number(led, "leg", ["event_time", "correlation_id"], "n").agg(
        _net(~F.col("penny")).alias("net_claims"), _net(F.col("penny")).alias("penny_claims"),
        total(F.when(F.col("penny"), F.col("sign") * F.col("profit"))).alias("penny_profit"),
        total(F.when(~F.col("penny") & (F.col("sign") == -1), F.col("profit"))).alias("reversal_profit"),
        total(F.when((F.col("leg") == "fill") & (F.col("n") > tier), F.col("profit"))).alias("past_fill_profit"))
    n = F.coalesce(F.col("net_claims"), F.lit(0))
    beyond = F.greatest(dec(share) * (F.col("past_fill_profit") - F.col("reversal_profit")),
                        dec(floor_per_claim) * (n - F.lit(tier)))
    payout = F.when(n <= tier, dec(per_claim) * n).otherwise(
        dec(per_claim) * F.lit(tier) + dec(share) * F.col("penny_profit") + beyond)
    return both.select(n.cast("bigint").alias("net_claims"),
                       F.coalesce("penny_claims", F.lit(0)).cast("bigint").alias("penny_claims"),
                       "penny_profit", F.round(payout, 2).cast("decimal(18,2)").alias("payout"))


# --- payouts defined by purpose ------------------------------------------------------------

def off_feed(df: DataFrame, catalog: Catalog) -> DataFrame:
    """``off_feed``: at payment time the pharmacy has no price group, or its group does not list the drug."""
    at_pay = F.col("valid_from")
    groups = resolve_versions(catalog.table("pharmacy_price_groups"), ["npi"], ["price_group"], small=is_small(catalog, "pharmacy_price_groups"))
    groups = groups.withColumnRenamed("price_group", "__group")
    drugs = aggregate_versions(catalog.table("price_group_drugs"), ["price_group", "ndc"], [F.lit(True).alias("__listed")],
                               small=is_small(catalog, "price_group_drugs"))
    df = as_of_join(df, segment_side(catalog, "pharmacy_price_groups", groups), [("npi", "npi")], at_pay)
    df = as_of_join(df, segment_side(catalog, "price_group_drugs", drugs), [("__group", "price_group"), ("product_id", "ndc")], at_pay)
    return df.withColumn("off_feed", F.col("__listed").isNull()).drop("__group", "__listed")


def off_feed_flag(catalog: Catalog) -> DataFrame:
    df = off_feed(L.distinct_claims(L.fill_rows(catalog.claims)), catalog)
    return df.select("correlation_id", "off_feed")


def price_feed_compliance(catalog: Catalog, period: Period) -> DataFrame:
    """What each chain's fills cost against the partner price feed, for claims on and off the feed.

    Group and price are those in force at payment time. Claims off the feed, or without a price there,
    add nothing to the feed's cost or to what was paid above it.
    """
    prices = catalog.table("price_group_drugs")
    groups = resolve_versions(catalog.table("pharmacy_price_groups"), ["npi"], ["price_group"],
                              tie_break=[F.col("price_group").asc_nulls_last()], small=is_small(catalog, "pharmacy_price_groups"))
    entries = resolve_versions(prices.withColumn("is_listed", F.lit(True)), ["price_group", "ndc"], ["mac_price", "is_listed"],
                               tie_break=[F.col("mac_price").asc_nulls_last()], small=is_small(catalog, "price_group_drugs"))
    fills = L.signed_ledger(catalog.claims, period).filter((F.col("sign") == 1) & ~codes.is_unc())
    fills = attach_pharmacy(fills, catalog, ("chain_code",))
    at_pay = F.col("valid_from")
    fills = as_of_join(fills, segment_side(catalog, "pharmacy_price_groups", groups.withColumnRenamed("price_group", "own_group")), [("npi", "npi")], at_pay)
    fills = as_of_join(fills, segment_side(catalog, "price_group_drugs", entries), [("own_group", "price_group"), ("product_id", "ndc")], at_pay)
    status = F.when(F.col("own_group").isNull(), "pharmacy off feed").when(F.col("is_listed").isNull(), "drug off feed").otherwise("listed")
    paid = dollars("ingredient_cost_paid_resp")
    cost = F.round(F.col("mac_price").cast("decimal(12,4)") * F.coalesce("quantity_dispensed", F.lit(0)).cast("decimal(12,4)"), 2)
    return (fills.groupBy("chain_code", status.alias("feed_status"))
            .agg(F.count("*").alias("claims"), total(paid).alias("ingredient_cost"), total(cost).alias("feed_cost"),
                 total(F.when(paid > cost, paid - cost)).alias("above_feed")))


SYNTHETIC_COST_END = dt.date(2024, 9, 1)


def margin_share_floor_payout(catalog: Catalog, period: Period, floor: str = "5.70", share: str = "0.9",
                              flat_share_chains: tuple[str, ...] = (), no_floor_chains: tuple[str, ...] = (),
                              flat_share: str = "0.97", proc_credit: str = "0.12",
                              cost_target: str = "1.41") -> DataFrame:
    """Monthly partner payout: a share of each claim's margin over processing cost, with a floor.

    The processing cost is the claim's own processor fee, or before 2024-09-01 a synthetic
    cost halfway between the month's mean processor cost and ``cost_target`` when that is
    higher. Penny, off-feed and ``no_floor_chains`` claims get no floor; claims at
    ``flat_share_chains`` (from 2024-09-01) get ``flat_share`` of the margin.
    """
    led = L.signed_ledger(catalog.claims, period).filter(~codes.is_unc())
    holders = catalog.cardholders.filter(F.col("created_date") <= date_lit(period.end)).select(
        F.col("cardholder_id").alias("__ch"))
    led = led.join(holders, led["cardholder_id"] == holders["__ch"], "left_semi")
    led = attach_processing_fee(led, catalog, paid_before=period.hi)
    led = attach_pharmacy(led, catalog, ("chain_code",))
    led = off_feed(led, catalog)
    proc = F.coalesce(F.col("processor_fee"), F.lit(0)).cast("decimal(18,2)")
    led = led.withColumn("proc", proc).withColumn("fee", fee_dollars()).withColumn("penny", codes.is_penny())
    # Written once, since both the month's mean processor cost and the payouts rest on it.
    checkpoint_dir(catalog.spark)
    led = led.checkpoint()
    has_proc = F.col("proc") != 0
    mean = led.filter(has_proc).agg(
        (F.sum(F.when(F.col("sign") == 1, F.col("proc")).otherwise(-(F.col("proc") - dec(proc_credit))))
         / F.when(F.sum("sign") == 0, F.lit(None)).otherwise(F.sum("sign"))).alias("actual"))
    # The month's mean is one row of one number; it travels to the driver and back as a literal.
    actual_value = mean.first()["actual"]
    actual = F.lit(actual_value).cast("decimal(38,10)") if actual_value is not None else F.lit(None).cast("decimal(38,10)")
    led = led.withColumn("actual", actual).withColumn(
        "synthetic", F.col("actual") + dec("0.5") * (dec(cost_target) - F.col("actual")))
    early = F.col("claim_date_of_service") < date_lit(SYNTHETIC_COST_END)
    cost = F.when(early & (F.col("synthetic") > F.col("actual")) & has_proc, F.col("synthetic")).otherwise(F.col("proc"))
    m = F.col("fee") - cost
    no_floor = F.greatest(F.lit(0), dec(share) * m)
    with_floor = F.greatest(dec(share) * m, dec(floor))
    chain = F.coalesce(F.col("chain_code"), F.lit(""))
    early_pay = F.when(F.col("penny") | F.col("off_feed") | chain.isin(*no_floor_chains or ("",)) & (chain != ""),
                       no_floor).otherwise(with_floor)
    late_pay = (F.when(F.col("off_feed"), no_floor)
                .when(chain.isin(*flat_share_chains or ("",)) & (chain != ""), dec(flat_share) * m)
                .when(F.col("penny"), no_floor).otherwise(with_floor))
    per_claim = F.when(early, early_pay).otherwise(late_pay)
    led = led.withColumn("payout", F.round(F.col("sign") * per_claim, 2))
    net_fee = F.col("sign") * (F.col("fee") - F.col("proc"))
    return led.agg(
        F.count(F.when(F.col("sign") == 1, 1)).alias("fills"),
        F.count(F.when(F.col("sign") == -1, 1)).alias("reversals"),
        F.coalesce(F.sum("sign"), F.lit(0)).cast("bigint").alias("net_claims"),
        F.count(F.when(F.col("penny") & (F.col("sign") == 1), 1)).alias("penny_fills"),
        total(F.col("sign") * F.col("fee")).alias("fee"),
        total(F.col("sign") * F.col("proc")).alias("processor_cost"),
        total(net_fee).alias("net_fee"),
        F.round(dec(share) * F.coalesce(F.sum(net_fee), F.lit(0)), 2).cast("decimal(18,2)").alias("share_of_net_fee"),
        total(F.col("payout")).alias("payout"))


def greater_of_share_or_minimum(catalog: Catalog, percent: str = "0.50", minimum: str = "2.25", by: tuple[str, ...] = ()) -> DataFrame:
    """Monthly payout (within the claim columns ``by``, never null) of the greater of a fee share or a per-claim minimum.

    Fills count in their payment month when answered P or D, in network and not cash-price,
    and alive past that month. A later reversal is clawed back in its own month by the method
    that won in the fill's month.
    """
    fills = L.distinct_claims(L.fill_rows(catalog.claims)).filter(
        ~codes.is_unc() & F.col("transaction_response_status").isin("P", "D"))
    next_month = F.add_months(F.trunc(F.to_date("valid_from"), "month"), 1)
    fills = fills.filter(F.col("valid_to") >= next_month.cast("timestamp_ntz"))
    fills = attach_pharmacy(fills, catalog, ("is_in_network",)).filter(F.coalesce(F.col("is_in_network"), F.lit(False)))
    fills = attach_processing_fee(fills, catalog)
    fills = fills.withColumn("net", fee_dollars() - F.coalesce(F.col("processor_fee"), F.lit(0))).withColumn(
        "fill_month", F.trunc(F.to_date("valid_from"), "month"))
    months = fills.groupBy(*by, "fill_month").agg(F.count(F.lit(1)).alias("fills"), F.sum("net").alias("net_fee"))
    months = months.withColumn("share", F.round(dec(percent) * F.col("net_fee"), 2)).withColumn(
        "minimum", (dec(minimum) * F.col("fills")).cast("decimal(18,2)"))
    months = months.withColumn("method", F.when(F.col("share") >= F.col("minimum"), F.lit("share")).otherwise(F.lit("minimum")))
    won = months.select(*by, "fill_month", "method")  # one row per month
    revs = fills.filter(F.col("valid_to") < ts_lit(dt.datetime(2300, 1, 1)))
    revs = revs.join(won if by else F.broadcast(won), [*by, "fill_month"])
    claw = F.when(F.col("method") == "share", dec(percent) * F.col("net")).otherwise(dec(minimum))
    backs = (revs.groupBy(*by, F.trunc(F.to_date("valid_to"), "month").alias("month"))
             .agg(F.count(F.lit(1)).alias("reversals"), F.round(F.sum(claw), 2).alias("clawback")))
    m = months.select(*by, F.col("fill_month").alias("month"), "fills", "net_fee", "share", "minimum", "method")
    out = m.join(backs, [*by, "month"], "full")
    zero = F.lit(0)
    earned = F.when(F.col("method") == "share", F.col("share")).otherwise(F.col("minimum"))
    return out.select(
        *by, F.col("month").alias("month_start"), F.coalesce("fills", zero).cast("bigint").alias("fills"),
        F.coalesce("net_fee", zero).cast("decimal(18,2)").alias("net_fee"),
        F.coalesce("share", zero).cast("decimal(18,2)").alias("share"),
        F.coalesce("minimum", zero).cast("decimal(18,2)").alias("minimum"), "method",
        F.coalesce("reversals", zero).cast("bigint").alias("reversals"),
        F.coalesce("clawback", zero).cast("decimal(18,2)").alias("clawback"),
        (F.coalesce(earned, zero) - F.coalesce("clawback", zero)).cast("decimal(18,2)").alias("payout"))


def promotion_balance_clawback(catalog: Catalog, as_of: dt.datetime) -> DataFrame:
    """Per month on promotion cards: users, fills, the balance deduction and the outstanding balance.

    The non-cash-price claims of enrolled cards, from each card's enrolment on, feed the card balance
    steps of :func:`~tallyrx.plans.claims.card_balance_charges`. The month's deduction is what the
    partner payout is reduced by.
    """
    from tallyrx.plans.claims import DEDUCTION_STEPS, OUTSTANDING_STEPS, _step_amount
    from tallyrx.operators.running import keyed_running_sum

    claims = catalog.claims.filter(~codes.is_unc())
    cards = catalog.table("promotion_cards").select(F.col("cardholder_id").alias("__ch"), "enrolled_date")
    claims = claims.join(cards, (claims["cardholder_id"] == cards["__ch"]) & (F.col("claim_date_of_service") >= F.col("enrolled_date")), "left_semi")
    events = L.lifetime_events(claims, as_of)
    bal = keyed_running_sum(events, "cardholder_id", ["event_time", "correlation_id", "delta"], "delta",
                            F.date_trunc("hour", "event_time"), "balance")
    prev = F.col("balance") - F.col("delta")
    bal = bal.withColumn("deduction", _step_amount(prev, F.col("balance"), DEDUCTION_STEPS)).withColumn(
        "outstanding", _step_amount(prev, F.col("balance"), OUTSTANDING_STEPS))
    monthly = (bal.groupBy(F.trunc(F.to_date("event_time"), "month").alias("month_start"))
               .agg(F.count_distinct("cardholder_id").alias("users"),
                    F.count(F.when(F.col("delta") == 1, 1)).alias("fills"),
                    total(F.col("deduction")).alias("deduction"),
                    total(F.col("outstanding")).alias("outstanding_change")))
    # One row per month: a window over the whole month table is trivial.
    w = Window.orderBy("month_start").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.withColumn("outstanding_balance", F.sum("outstanding_change").over(w).cast("decimal(18,2)"))
