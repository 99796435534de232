"""Claim-level jobs: ledgers, classifications, enrichments and per-claim amounts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyrx.functions import codes
from tallyrx.functions.dates import (
    CENTRAL, Period, date_lit, half_end, half_start, in_period, quarter_end, quarter_label,
    quarter_start, ts_lit,
)
from tallyrx.functions.money import dollars, fee_dollars, round_half_up
from tallyrx.functions.rules import (
    brand_or_generic, generic_main_invoice, recon_basis_nadac_or_awp,
)
from tallyrx.operators import ledger as L
from tallyrx.operators.enrich import (
    attach_dea_class, attach_drug, attach_exclusion_reason, attach_list_flag, attach_pharmacy, attach_prices,
    attach_processing_fee, drug_segments, fee_lookup, pharmacy_segments, price_list_of,
    price_segments, service_noon,
)
from tallyrx.operators.running import keyed_running_sum, ordered_row_number
from tallyrx.sources.tables import Catalog


def distinct_fills(catalog: Catalog) -> DataFrame:
    """Fill rows, one per correlation id."""
    return L.distinct_claims(L.fill_rows(catalog.claims))


# --- ledgers -------------------------------------------------------------------------------

def signed_period_ledger(catalog: Catalog, period: Period) -> DataFrame:
    led = L.signed_ledger(catalog.claims, period)
    return led.select("correlation_id", "authorization_number", F.col("sign").cast("int"),
                      "event_time", L.signed_fee().alias("signed_fee"),
                      L.signed_dollars("ingredient_cost_paid_resp").alias("signed_ic"))


def still_valid_fills(catalog: Catalog, period: Period, as_of: dt.datetime) -> DataFrame:
    return (L.still_valid_fills(catalog.claims, period, as_of)
            .select("correlation_id", "authorization_number", "valid_from", "valid_to",
                    "claim_date_of_service"))


def central_time_fills(claims: DataFrame, period: Period) -> DataFrame:
    """Fills paid within ``period`` on US Central wall-clock time and alive after it.

    The local-day bounds are converted to UTC instants once, so the filter stays on the raw
    UTC timestamps and reaches the scan.
    """
    lo, hi = period.local_bounds(CENTRAL)
    df = L.without_test_claims(L.fill_rows(claims))
    df = df.filter((F.col("valid_from") >= ts_lit(lo)) & (F.col("valid_from") < ts_lit(hi))
                   & (F.col("valid_to") >= ts_lit(hi)))
    return df.withColumn("local_paid_time",
                         F.convert_timezone(F.lit("UTC"), F.lit(CENTRAL), F.col("valid_from")))


def central_time_period_fills(catalog: Catalog, period: Period) -> DataFrame:
    return (L.distinct_claims(central_time_fills(catalog.claims, period))
            .select("correlation_id", "authorization_number", "local_paid_time", "claim_date_of_service"))


def first_row_per_authorization(catalog: Catalog) -> DataFrame:
    """The earliest-paid fill row per authorization number (ties: smallest correlation id).

    A struct minimum is a plain aggregate: partial aggregation collapses repeats before the
    shuffle, and no window sorts whole authorization groups.
    """
    best = F.min(F.struct("valid_from", "correlation_id", "rx_id", "valid_to")).alias("b")
    return (L.fill_rows(catalog.claims).groupBy("authorization_number").agg(best)
            .select("authorization_number", "b.correlation_id", "b.rx_id", "b.valid_from", "b.valid_to"))


def lifetime_events(catalog: Catalog, as_of: dt.datetime) -> DataFrame:
    return L.lifetime_events(catalog.claims, as_of).select(
        "correlation_id", "cardholder_id", "event_time", F.col("delta").cast("int"))


def reversal_event_anti_join(catalog: Catalog, period: Period) -> DataFrame:
    """Fills with no reversal event in the period, plus reversal events not answered ``S``."""
    rows = catalog.claims.filter(in_period(F.col("valid_from"), period))
    fills = L.distinct_claims(rows.filter(F.col("transaction_code") == "B1"))
    reversals = L.distinct_claims(rows.filter(F.col("transaction_code") == "B2"))
    reversed_ids = reversals.select(F.col("fill_correlation_id").alias("__fid")).filter(F.col("__fid").isNotNull())
    kept_fills = fills.join(reversed_ids, fills["correlation_id"] == reversed_ids["__fid"], "left_anti")
    kept_reversals = reversals.filter(~F.col("transaction_response_status").eqNullSafe(F.lit("S")))
    cols = ["correlation_id", "authorization_number", "kind", "valid_from"]
    return (kept_fills.withColumn("kind", F.lit("fill")).select(*cols)
            .unionByName(kept_reversals.withColumn("kind", F.lit("reversal")).select(*cols)))


# --- classifications -----------------------------------------------------------------------

def transaction_type(catalog: Catalog) -> DataFrame:
    return distinct_fills(catalog).select("correlation_id", codes.transaction_type().alias("transaction_type"))


def basis_abbreviation(catalog: Catalog) -> DataFrame:
    return distinct_fills(catalog).select("correlation_id", codes.basis_name().alias("basis"))


def days_supply_bands(catalog: Catalog) -> DataFrame:
    ds = codes.days_supply()
    return distinct_fills(catalog).select(
        "correlation_id", ds.alias("days_supply"), codes.band_two(ds).alias("band_two"),
        codes.band_three(ds).alias("band_three"), codes.band_legacy(ds).alias("band_legacy"))


def line_of_business(catalog: Catalog) -> DataFrame:
    return distinct_fills(catalog).select("correlation_id", codes.line_of_business().alias("line_of_business"))


def contract_routing(catalog: Catalog) -> DataFrame:
    return distinct_fills(catalog).select("correlation_id", codes.contract_name().alias("contract_name"))


def drug_type_rule(catalog: Catalog) -> DataFrame:
    df = attach_drug(distinct_fills(catalog), catalog, cols=("multi_source_code", "name_type_code"))
    return df.select("correlation_id", brand_or_generic(generic_main_invoice()).alias("drug_type"))


def reconciliation_basis(catalog: Catalog) -> DataFrame:
    df = attach_prices(distinct_fills(catalog), catalog, codes.DIRECT_BIN, cols=("awp", "nadac"))
    return df.select("correlation_id", recon_basis_nadac_or_awp().alias("recon_basis"))


def exclusion_reason(catalog: Catalog) -> DataFrame:
    df = attach_drug(distinct_fills(catalog), catalog, cols=("is_otc",))
    df = attach_list_flag(df, catalog, "excluded", "on_excluded")
    reason = (F.when(codes.is_unc(), F.lit("UNC"))
              .when(F.coalesce(F.col("is_otc"), F.lit(False)), F.lit("OTC"))
              .when(F.col("on_excluded"), F.lit("LIST")))
    return df.select("correlation_id", reason.alias("reason"), reason.isNotNull().alias("is_excluded"))


def capped_price_flags(catalog: Catalog) -> DataFrame:
    return distinct_fills(catalog).select("correlation_id", codes.is_penny().alias("is_penny"),
                                          codes.is_partially_paid().alias("is_partially_paid"))


def dea_class_split(catalog: Catalog) -> DataFrame:
    """Controlled-substance class per claim at its date of service, and the program it bills under:
    ``schedule_2`` for class 2, else ``regular``, as the rate card's ``program_name`` has it."""
    df = attach_dea_class(distinct_fills(catalog), catalog)
    return df.select("correlation_id", "dea_class", F.when(F.col("dea_class") == "2", F.lit("schedule_2"))
                     .otherwise(F.lit("regular")).alias("program"))


# --- per-claim amounts ---------------------------------------------------------------------

def fee_direction_split(catalog: Catalog, period: Period) -> DataFrame:
    led = L.signed_ledger(catalog.claims, period, drop_tests=False)
    fee = L.signed_fee()
    vendor = F.when(((F.col("sign") == 1) & (fee > 0)) | ((F.col("sign") == -1) & (fee < 0)), fee).otherwise(F.lit(0))
    return led.select("correlation_id", F.col("sign").cast("int"), fee.alias("fee"),
                      vendor.cast("decimal(18,2)").alias("due_vendor"),
                      (fee - vendor).cast("decimal(18,2)").alias("due_pharmacy"))


def revenue_share_amount() -> "F.Column":
    """Signed revenue share: half of the fee beyond five dollars, half-up to cents."""
    fee = fee_dollars()
    share = round_half_up(F.lit(0.5).cast("decimal(2,1)") * F.greatest(F.abs(fee) - F.lit(5), F.lit(0)), 2)
    return (F.col("sign") * share).cast("decimal(18,2)")


def revenue_share(catalog: Catalog, period: Period) -> DataFrame:
    led = L.signed_ledger(catalog.claims, period)
    return led.select("correlation_id", F.col("sign").cast("int"), revenue_share_amount().alias("share"))


def export_text_fields(catalog: Catalog) -> DataFrame:
    fee = fee_dollars()
    return distinct_fills(catalog).select(
        "correlation_id",
        F.concat(F.coalesce(F.col("bin_number"), F.lit("")), F.coalesce(F.col("process_control_number"), F.lit("")),
                 F.coalesce(F.col("group_id"), F.lit(""))).alias("routing_key"),
        F.lpad(F.col("product_id").cast("string"), 11, "0").alias("ndc_text"),
        F.date_format("claim_date_of_service", "MM/dd/yyyy").alias("service_date_text"),
        F.format_number(fee, 2).alias("fee_text"),
        quarter_label(F.col("claim_date_of_service")).alias("quarter_label"))


# --- enrichments ---------------------------------------------------------------------------

def point_in_time_pharmacy(catalog: Catalog) -> DataFrame:
    cols = ("chain_code", "chain_name", "state_abbreviation", "is_in_network")
    return attach_pharmacy(distinct_fills(catalog), catalog, cols).select("correlation_id", "npi", *cols)


def star_enrichment(catalog: Catalog) -> DataFrame:
    df = distinct_fills(catalog)
    df = attach_pharmacy(df, catalog, ("chain_code",))
    df = attach_drug(df, catalog)
    df = attach_prices(df, catalog, price_list_of())
    df = attach_processing_fee(df, catalog)
    return df.select("correlation_id", "chain_code", "multi_source_code", "name_type_code", "is_otc",
                     "nadac_is_generic", "drug_name", "awp", "wac", "nadac", "gpi_nadac", "processor_fee")


def gated_list_join(catalog: Catalog) -> DataFrame:
    df = attach_list_flag(distinct_fills(catalog), catalog, "exempt", "is_exempt",
                          gate=F.col("bin_number") == codes.DIRECT_BIN)
    df = attach_list_flag(df, catalog, "specialty", "is_specialty",
                          gate=F.col("bin_number") == codes.PORTAL_BIN)
    return df.select("correlation_id", "is_exempt", "is_specialty")


def frozen_date_price_join(catalog: Catalog, snapshot: dt.datetime) -> DataFrame:
    """NADAC values frozen at ``snapshot``; AWP and WAC at the service date.

    The snapshot is one instant, so the frozen lookups are plain equi-joins against the
    versions in force then.
    """
    at_snap = (F.col("seg_from") <= ts_lit(snapshot)) & (ts_lit(snapshot) < F.col("seg_to"))
    frozen_prices = (price_segments(catalog, ("nadac", "gpi_nadac"))
                     .filter(at_snap & (F.col("price_bin") == codes.DIRECT_BIN))
                     .select(F.col("ndc").alias("__pn"), "nadac", "gpi_nadac"))
    frozen_drug = (drug_segments(catalog, ("nadac_is_generic",)).filter(at_snap)
                   .select(F.col("ndc").alias("__dn"), "nadac_is_generic"))
    df = attach_prices(distinct_fills(catalog), catalog, codes.DIRECT_BIN, cols=("awp", "wac"))
    df = df.join(frozen_prices, df["product_id"] == frozen_prices["__pn"], "left")
    df = df.join(frozen_drug, df["product_id"] == frozen_drug["__dn"], "left")
    return df.select("correlation_id", "nadac", "gpi_nadac", "nadac_is_generic", "awp", "wac")


def floor_clamped_price_join(catalog: Catalog, floor: dt.date) -> DataFrame:
    """Prices whose version starts by the clamped date and ends after the service time.

    The lower and upper bounds test different instants, so this is a range join on the raw
    versions; the latest start wins per claim. Claims arrive hash-partitioned by
    correlation id, so the per-claim pick adds no shuffle when the price side is broadcast.
    """
    t = service_noon()
    t_low = F.greatest(F.col("claim_date_of_service"), date_lit(floor)).cast("timestamp_ntz") + F.expr("INTERVAL 12 HOURS")
    prices = catalog.price_history.filter(F.col("price_bin") == codes.DIRECT_BIN).select(
        F.col("ndc").alias("__ndc"), F.col("valid_from").alias("__vf"), F.col("valid_to").alias("__vt"),
        "awp", "wac", "nadac")
    claims = distinct_fills(catalog).select("correlation_id", "product_id", "claim_date_of_service")
    cond = (claims["product_id"] == prices["__ndc"]) & (prices["__vf"] <= t_low) & (t < prices["__vt"])
    best = F.max(F.struct(F.col("__vf"), F.col("awp"), F.col("wac"), F.col("nadac"))).alias("b")
    return (claims.join(prices, cond, "left").groupBy("correlation_id").agg(best)
            .select("correlation_id", "b.awp", "b.wac", "b.nadac"))


def list_membership_flags(catalog: Catalog) -> DataFrame:
    df = attach_exclusion_reason(distinct_fills(catalog), catalog)
    df = attach_list_flag(df, catalog, "four_dollar", "on_four_dollar_list")
    return df.select("correlation_id", "exclusion_reason", "on_four_dollar_list")


def processing_fee_semijoin(catalog: Catalog, period: Period, chain_code: str) -> DataFrame:
    """Fee rows of the chain's claims filled or reversed in the period (a left semi-join)."""
    claims = L.fill_rows(catalog.claims).filter(in_period(F.col("valid_from"), period)
                                               | in_period(F.col("valid_to"), period))
    seg = pharmacy_segments(catalog, ("chain_code",)).filter(F.col("chain_code") == chain_code)
    keys = attach_pharmacy(claims, catalog, ("chain_code",), how="inner", segments=seg).select(
        F.col("rx_id").alias("__rx"), F.col("valid_from").alias("__vf"))
    # Every such claim was paid before the period ended, so later payments never match.
    fees = catalog.processing_fees.filter(F.col("valid_from") < ts_lit(period.hi))
    hit = fees.join(keys, (fees["rx_id"] == keys["__rx"]) & (fees["valid_from"] == keys["__vf"]), "left_semi")
    zero = F.lit(0).cast("decimal(10,2)")
    return (hit.distinct().select("rx_id", "valid_from",
                                  F.coalesce("pbm_fee", zero).alias("pbm_fee"),
                                  F.coalesce("erx_fee", zero).alias("erx_fee"),
                                  F.coalesce("processor_fee", zero).alias("processor_fee")))


def lost_gained_authorizations(catalog: Catalog) -> DataFrame:
    """Authorizations present on only one side of the pharmacy enrichment.

    Both sides are tagged and gathered in one aggregation by authorization number instead of
    two distincts and two anti-joins.
    """
    fills = L.fill_rows(catalog.claims)
    before = fills.select("authorization_number", F.lit(True).alias("__b"), F.lit(False).alias("__a"))
    seg = pharmacy_segments(catalog, ("chain_code",))
    after = (attach_pharmacy(fills.select("authorization_number", "npi", "claim_date_of_service"), catalog,
                             ("chain_code",), how="inner", segments=seg)
             .select("authorization_number", F.lit(False).alias("__b"), F.lit(True).alias("__a")))
    sides = before.unionByName(after).groupBy("authorization_number").agg(
        F.max("__b").alias("in_before"), F.max("__a").alias("in_after"))
    return (sides.filter(F.col("in_before") != F.col("in_after"))
            .select("authorization_number",
                    F.when(F.col("in_before"), F.lit("lost")).otherwise(F.lit("gained")).alias("side")))


# --- periods and headers -------------------------------------------------------------------

def billing_calendar(catalog: Catalog) -> DataFrame:
    d = F.col("claim_date_of_service")
    return (catalog.claims.select("claim_date_of_service").distinct()
            .select("claim_date_of_service", half_start(d).alias("half_start"), half_end(d).alias("half_end"),
                    F.trunc(d, "month").alias("month_start"), F.last_day(d).alias("month_end"),
                    quarter_start(d).alias("quarter_start"), quarter_end(d).alias("quarter_end"),
                    F.trunc(d, "year").alias("year_start"), quarter_label(d).alias("quarter_label")))


def previous_periods(run_date: "F.Column") -> "F.Column":
    """The latest complete half-month, month, quarter and year ending before ``run_date``."""
    r = run_date
    month = F.trunc(r, "month")
    prev_month = F.add_months(month, -1)
    half = F.when(F.dayofmonth(r) >= 16, F.struct(month.alias("s"), F.date_add(month, 14).alias("e"))) \
            .otherwise(F.struct(F.date_add(prev_month, 15).alias("s"), F.date_sub(month, 1).alias("e")))
    quarter = F.trunc(r, "quarter")
    year = F.trunc(r, "year")

    def period(kind, start, end):
        return F.struct(F.lit(kind).alias("kind"), start.alias("period_start"), end.alias("period_end"))

    return F.array(period("half", half["s"], half["e"]),
                   period("month", prev_month, F.date_sub(month, 1)),
                   period("quarter", F.add_months(quarter, -3), F.date_sub(quarter, 1)),
                   period("year", F.add_months(year, -12), F.date_sub(year, 1)))


def previous_period_for_run_date(catalog: Catalog) -> DataFrame:
    runs = catalog.claims.select(F.to_date("valid_from").alias("run_date")).distinct()
    return runs.select("run_date", F.inline(previous_periods(F.col("run_date"))))


INVOICE_EPOCH = dt.date(2021, 4, 1)


def invoice_terms(end: "F.Column", net_days: int = 30, seed: int = 21030) -> list["F.Column"]:
    """Invoice date, due date and number of a period that ends on ``end``.

    The invoice number is the seed plus whole weeks from the numbering epoch to the invoice date (the
    day after the period).
    """
    as_of = F.date_add(end, 1)
    weeks = F.floor(F.datediff(as_of, date_lit(INVOICE_EPOCH)) / 7)
    return [as_of.alias("invoice_date"), F.date_add(end, net_days).alias("due_date"),
            (F.lit(seed) + weeks).cast("bigint").cast("string").alias("invoice_number")]


def invoice_header(catalog: Catalog, net_days: int = 30, seed: int = 21030) -> DataFrame:
    """Invoice date, due date and number per chain and billing month.

    Claims collapse to one row per pharmacy, service date and month before they are looked up.
    """
    month = F.trunc(F.to_date("valid_from"), "month").alias("period_start")
    seen = catalog.claims.select("npi", "claim_date_of_service", month).distinct()
    months = attach_pharmacy(seen, catalog, ("chain_code",), how="inner").select("chain_code", "period_start").distinct()
    return months.select("chain_code", "period_start", *invoice_terms(F.last_day("period_start"), net_days, seed))


# --- counts over time ----------------------------------------------------------------------

def _outlives_month() -> "F.Column":
    next_month = F.add_months(F.trunc(F.to_date("valid_from"), "month"), 1).cast("timestamp_ntz")
    return F.col("valid_to") >= next_month


def monthly_distinct_prescriptions(catalog: Catalog) -> DataFrame:
    """Exact distinct prescriptions and cardholders per service month.

    The tuple is counted as one struct so a null part still counts as a value.
    """
    df = L.fill_rows(catalog.claims).filter(_outlives_month())
    rx = F.struct("claim_date_of_service", "npi", "prescription_reference_number", "fill_number")
    return (df.groupBy(F.trunc("claim_date_of_service", "month").alias("month_start"))
            .agg(F.count_distinct(rx).alias("prescriptions"),
                 F.count_distinct("cardholder_id").alias("cardholders")))


def trailing_three_month_fee(catalog: Catalog) -> DataFrame:
    event = lambda time, fee: F.struct(F.trunc(F.to_date(time), "month").alias("m"), fee.cast("decimal(18,2)").alias("f"))
    paid, undone = event("valid_from", fee_dollars()), event("valid_to", -fee_dollars())
    reversed_once = F.coalesce(F.col("valid_to") < ts_lit(dt.datetime(2300, 1, 1)), F.lit(False))
    events = distinct_fills(catalog).select(F.inline(F.when(reversed_once, F.array(paid, undone)).otherwise(F.array(paid))))
    months = events.groupBy("m").agg(F.sum("f").cast("decimal(18,2)").alias("month_fee"))
    idx = (F.year("m") * 12 + F.month("m"))
    # One row per calendar month: a window over the whole (tiny) month table.
    w = Window.orderBy(idx).rangeBetween(-2, 0)
    return months.select(F.col("m").alias("month_start"), "month_fee",
                         F.sum("month_fee").over(w).cast("decimal(18,2)").alias("trailing_fee"))


def running_claim_number(catalog: Catalog, period: Period, bin_number: str, tier: int = 15000) -> DataFrame:
    led = L.signed_ledger(catalog.claims.filter(F.col("bin_number") == bin_number), period)
    led = led.filter(~codes.is_unc() & ~codes.is_penny())
    led = led.select("correlation_id", "event_time",
                     F.when(F.col("sign") == 1, F.lit("fill")).otherwise(F.lit("reversal")).alias("leg"))
    numbered = ordered_row_number(led, "leg", ["event_time", "correlation_id"], "running_number")
    return numbered.select("correlation_id", "leg", "running_number",
                           (F.col("running_number") > tier).alias("past_tier"))


# Balance steps: (previous, new) -> deduction and outstanding charge, in dollars.
DEDUCTION_STEPS = {(0, 1): "4.50", (1, 2): "3.50", (1, 0): "-4.50", (2, 1): "-3.50"}
OUTSTANDING_STEPS = {(0, 1): "4.00", (1, 0): "-4.00"}


def _step_amount(prev, cur, steps) -> "F.Column":
    from decimal import Decimal

    out = F.lit(Decimal("0.00"))
    for (a, b), amount in steps.items():
        out = F.when((prev == a) & (cur == b), F.lit(Decimal(amount))).otherwise(out)
    return out.cast("decimal(10,2)")


def card_balance_charges(catalog: Catalog, as_of: dt.datetime) -> DataFrame:
    events = L.lifetime_events(catalog.claims, as_of)
    order = ["event_time", "correlation_id", "delta"]
    bal = keyed_running_sum(events, "cardholder_id", order, "delta",
                            F.date_trunc("hour", "event_time"), "balance")
    prev = F.col("balance") - F.col("delta")
    return bal.select("cardholder_id", "correlation_id", F.col("delta").cast("int"), "event_time", "balance",
                      _step_amount(prev, F.col("balance"), DEDUCTION_STEPS).alias("deduction"),
                      _step_amount(prev, F.col("balance"), OUTSTANDING_STEPS).alias("outstanding"))
