"""Contract reconciliations: paid amounts against contract prices, per report layout.

Every report starts from one de-duplicated set of fills (or a signed ledger), enriched with
point-in-time joins, priced per claim with exact decimals, then grouped once. Total rows are
computed from the (small) grouped lines, never by a second pass over claims.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyrx.functions import codes
from tallyrx.functions.dates import CENTRAL, Period, date_lit, in_period, ts_lit
from tallyrx.functions.money import dec, dollars, fee_dollars, round_half_even, round_half_up, total
from tallyrx.functions.rules import (
    brand_or_generic, generic_by_daw_or_msc, generic_by_msc, generic_by_msc_or_daw_3_to_6,
    generic_by_nadac_flag, has_nadac, recon_basis_nadac_or_awp,
)
from tallyrx.operators import ledger as L
from tallyrx.operators.enrich import (
    attach_dea_class, attach_drug, attach_exclusion_reason, attach_list_flag, attach_pharmacy, attach_prices,
)
from tallyrx.operators.pricing import actual_rate, contracted_cost, extended, full_cost, priced
from tallyrx.operators.rates import best_rate, partner_rank
from tallyrx.plans.common import at_chain, chain_filter
from tallyrx.plans.pricing import rate_input, state_rate_input, with_best_rate, with_state_rate
from tallyrx.session import checkpoint_dir
from tallyrx.sources.sinks import report_folder
from tallyrx.sources.tables import Catalog


def _zero2() -> Column:
    return F.lit(0).cast("decimal(18,2)")


def _claims(catalog: Catalog, bin_number: str | None = None, dos_from=None, dos_before=None) -> DataFrame:
    c = catalog.claims
    if bin_number is not None:
        c = c.filter(F.col("bin_number") == bin_number)
    if dos_from is not None:
        c = c.filter(F.col("claim_date_of_service") >= date_lit(dos_from))
    if dos_before is not None:
        c = c.filter(F.col("claim_date_of_service") < date_lit(dos_before))
    return c


def unreversed_fills(claims: DataFrame, period: Period, catalog: Catalog, chain_code: str | None = None,
                     chain_name: str | None = None, pharmacy_cols: Sequence[str] = ("chain_code",)) -> DataFrame:
    """Fills paid in the period and not reversed by its end, at one chain, one row per claim.

    Claims whose authorization number starts with U count like any other.
    """
    df = L.fill_rows(claims).filter(L.period_fill(period))
    if chain_code is not None or chain_name is not None:
        df = at_chain(df, catalog, chain_code, chain_name, pharmacy_cols)
    return L.distinct_claims(df)


def with_total_row(lines: DataFrame, label_col: str, sums: Sequence[str], label: str = "Total") -> DataFrame:
    """Append a row labelled ``label`` summing ``sums`` over the lines; other columns null."""
    aggs = []
    for f in lines.schema.fields:
        if f.name == label_col:
            aggs.append(F.lit(label).alias(f.name))
        elif f.name in sums:
            aggs.append(F.coalesce(F.sum(f.name), F.lit(0)).cast(f.dataType).alias(f.name))
        else:
            aggs.append(F.lit(None).cast(f.dataType).alias(f.name))
    return lines.unionByName(lines.agg(*aggs))


def _ic() -> Column:
    return dollars("ingredient_cost_paid_resp")


def _dfee() -> Column:
    return dollars("dispensing_fee_paid_resp")


# --- line of business performance ----------------------------------------------------------

def performance_detail(catalog: Catalog, period: Period, chain_code: str, as_of: dt.datetime) -> DataFrame:
    df = L.still_valid_fills(catalog.claims.filter(~codes.is_unc()), period, as_of)
    df = L.distinct_claims(at_chain(df, catalog, chain_code=chain_code, cols=("chain_code", "state_abbreviation")))
    df = attach_prices(df, catalog, codes.DIRECT_BIN)
    df = with_best_rate(rate_input(df, catalog), catalog)
    b = F.col("rate_basis")
    generic = F.coalesce(F.col("dispense_as_written") == "5", F.lit(False)) | F.coalesce(F.col("rate_msc") == "Y", F.lit(False))
    return (df.withColumn("full_cost", full_cost(b)).withColumn("contracted_cost", contracted_cost(b))
              .withColumn("line_of_business", codes.line_of_business())
              .withColumn("drug_type", brand_or_generic(generic))
              .withColumn("band", codes.band_two(codes.days_supply()))
              .withColumn("basis", codes.basis_name()))


def write_performance(catalog: Catalog, period: Period, chain_code: str, as_of: dt.datetime, root: str) -> DataFrame:
    """Write summary and claim detail as CSV, one folder per line of business each, and return the summary with its total.

    A rerun replaces the folders of the lines of business that it finds.
    """
    checkpoint_dir(catalog.spark)
    detail = performance_detail(catalog, period, chain_code, as_of).select(
        "line_of_business", "correlation_id", "authorization_number", "npi", "claim_date_of_service", "drug_type", "band", "basis", "quantity_dispensed",
        "ingredient_cost_paid_resp", "dispensing_fee_paid_resp", "total_paid_response", "full_cost", "contracted_cost", "dfer_target_rate", "admin_fee_rate").checkpoint()
    summary = performance_lines(detail)
    for name, rows in (("summary", summary.filter("line_of_business <> 'Total'")), ("detail", detail)):
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("header", True)
         .partitionBy("line_of_business").csv(report_folder(root, chain_code, name, period)))
    return summary


def performance_lines(df: DataFrame) -> DataFrame:
    """Claims and gaps to contract per line of business, drug type, band and basis, and a total row."""
    lines = (df.groupBy("line_of_business", "drug_type", "band", "basis")
             .agg(F.count(F.lit(1)).alias("claims"),
                  F.coalesce(F.sum("quantity_dispensed"), F.lit(0)).cast("decimal(22,4)").alias("quantity"),
                  total(_ic() - F.col("contracted_cost")).alias("ic_gap"),
                  total(_dfee() - F.coalesce(F.col("dfer_target_rate"), F.lit(0)), 4).alias("dfee_gap"),
                  total(fee_dollars() - F.coalesce(F.col("admin_fee_rate"), F.lit(0)), 4).alias("fee_gap")))
    return with_total_row(lines, "line_of_business", ["claims", "quantity", "ic_gap", "dfee_gap", "fee_gap"])


# --- partner rate segments -------------------------------------------------------------------

def _segment_rates(df: DataFrame, catalog: Catalog, period: Period) -> DataFrame:
    """One rate per claim by drug type, basis, date and days supply, with the rate's dates clipped
    to the period as the segment. Rows of the cardholder's partner go before blank-partner rows,
    then the highest rate; other partners' rows don't count and claims without a rate drop out."""
    def order(r: Column) -> list[Column]:
        return [partner_rank(r), -F.coalesce(r["r_target_rate"], F.lit(0)), -F.unix_micros(r["r_valid_from"].cast("timestamp"))]

    best = best_rate(df, catalog, order, drug_type="rate_drug_type", inclusive_end=False, extra=lambda r: partner_rank(r) < 2)
    rate = F.col("r_best")
    return best.select(*df.columns, rate["r_target_rate"].alias("target_rate"), rate["r_dfer_target_rate"].alias("dfer_target_rate"),
                       F.greatest(F.to_date(rate["r_valid_from"]), date_lit(period.start)).alias("segment_start"),
                       F.least(F.to_date(rate["r_valid_to"]), date_lit(period.end)).alias("segment_end"))


def partner_rate_rows(catalog: Catalog, period: Period, chain_name: str, bin_number: str, partner: str | None,
                      as_of: dt.datetime, dos_from=None, price_list: str = codes.DIRECT_BIN) -> DataFrame:
    df = L.still_valid_fills(_claims(catalog, bin_number, dos_from), period, as_of)
    df = df.filter(F.col(codes.CODE).isin("03", "07", "13"))
    df = L.distinct_claims(at_chain(df, catalog, chain_name=chain_name, cols=("chain_code", "state_abbreviation")))
    df = rate_input(df, catalog)
    if partner is not None:
        df = df.filter(codes.norm_name("cardholder_partner") == F.lit(partner.strip().lower()))
    df = attach_prices(df, catalog, price_list)
    df = df.withColumn("full_cost", F.round(extended(F.col("rate_basis")), 2).cast("decimal(18,2)"))
    return _segment_rates(df, catalog, period)


def _with_exempt_generic(lines: DataFrame, period: Period) -> DataFrame:
    """``lines`` and, where none is 'exempt generic', a zero line of that type for the whole period."""
    fixed = {"segment_start": date_lit(period.start), "segment_end": date_lit(period.end), "drug_type": F.lit("exempt generic"),
             "basis": F.lit(""), "target_rate": F.lit(None), "actual_rate": F.lit(None)}
    have = lines.agg(F.count_if(F.col("drug_type") == "exempt generic").alias("have")).filter("have = 0")
    return lines.unionByName(have.select(*[fixed.get(f.name, F.lit(0)).cast(f.dataType).alias(f.name) for f in lines.schema.fields]))


def _rate_variance_lines(df: DataFrame) -> DataFrame:
    g = (df.groupBy("segment_start", "segment_end", F.col("rate_drug_type").alias("drug_type"),
                    F.col("rate_basis").alias("basis"), "target_rate")
         .agg(F.count(F.lit(1)).alias("claims"), total(_ic()).alias("ingredient_cost"),
              total(F.col("full_cost")).alias("full_cost"),
              total(F.coalesce(F.col("dfer_target_rate"), F.lit(0)) - _dfee()).alias("__dfee_gap")))
    rate = actual_rate(F.col("full_cost"), F.col("ingredient_cost"))
    return (g.withColumn("actual_rate", rate)
             .withColumn("variance", round_half_up(F.col("full_cost") * (F.col("actual_rate") - F.col("target_rate"))
                                                   / F.lit(Decimal(100)), 2)))


def partner_rate_variance(catalog: Catalog, period: Period, chain_name: str, bin_number: str, partner: str,
                          as_of: dt.datetime, dos_from) -> DataFrame:
    rows = partner_rate_rows(catalog, period, chain_name, bin_number, partner, as_of, dos_from)
    lines = _rate_variance_lines(rows).select(
        "segment_start", "segment_end", "drug_type", "basis", "target_rate", "claims", "ingredient_cost",
        "full_cost", "actual_rate", "variance")
    return _with_exempt_generic(lines, period)


def portal_rate_variance(catalog: Catalog, period: Period, chain_name: str, as_of: dt.datetime) -> DataFrame:
    rows = partner_rate_rows(catalog, period, chain_name, codes.PORTAL_BIN, None, as_of,
                             price_list=codes.PORTAL_BIN)
    lines = _rate_variance_lines(rows)
    dfee_var = round_half_up(F.col("__dfee_gap"), 2)
    lines = lines.select("segment_start", "segment_end", "drug_type", "basis", "target_rate", "claims", "full_cost",
                         "variance", dfee_var.alias("dfee_variance"),
                         (F.col("variance") + dfee_var).cast("decimal(18,2)").alias("combined_variance"))
    return _with_exempt_generic(lines, period)


def annual_net_rate_variance(catalog: Catalog, year: Period, chain_name: str, bin_number: str, partner: str,
                             as_of: dt.datetime) -> DataFrame:
    """Yearly AWP rate report: still-valid fills of the year less reversals of earlier fills
    booked in the year, per rate segment of the partner's rates."""
    claims = _claims(catalog, bin_number).filter(F.col(codes.CODE) == "03")
    fills = L.without_test_claims(L.fill_rows(claims))
    still = fills.filter(in_period(F.col("valid_from"), year) & (F.col("valid_to") > ts_lit(as_of))).withColumn("sign", F.lit(1))
    prior = fills.filter(L.prior_reversal(year)).withColumn("sign", F.lit(-1))
    df = L.distinct_claims(at_chain(still.unionByName(prior), catalog, chain_name=chain_name,
                                    cols=("chain_code", "state_abbreviation")))
    df = rate_input(df, catalog).filter(codes.norm_name("cardholder_partner") == F.lit(partner.strip().lower()))
    df = attach_prices(df, catalog, codes.DIRECT_BIN)
    df = df.withColumn("full_cost", F.round(extended(F.col("rate_basis")), 2).cast("decimal(18,2)"))
    df = _segment_rates(df, catalog, year)
    s = F.col("sign")
    g = (df.groupBy("segment_start", "segment_end", F.col("rate_drug_type").alias("drug_type"), "target_rate")
         .agg(F.sum("sign").cast("bigint").alias("net_claims"), total(s * _ic()).alias("ingredient_cost"),
              total(s * F.col("full_cost")).alias("full_cost")))
    g = g.withColumn("actual_rate", actual_rate(F.col("full_cost"), F.col("ingredient_cost")))
    return g.withColumn("variance", round_half_up(F.col("full_cost") * (F.col("actual_rate") - F.col("target_rate"))
                                                  / F.lit(Decimal(100)), 2))


# --- state-aware quarterly reconciliation ----------------------------------------------------

def state_override_detail(catalog: Catalog, period: Period, chain_code: str) -> DataFrame:
    """Per-claim rows of the state-aware reconciliation (Central-time quarter, non-UNC fills)."""
    lo, hi = period.local_bounds(CENTRAL)
    df = L.fill_rows(catalog.claims).filter(~codes.is_unc() & (F.col("valid_from") >= ts_lit(lo))
                                           & (F.col("valid_from") < ts_lit(hi)) & (F.col("valid_to") >= ts_lit(hi)))
    df = L.distinct_claims(at_chain(df, catalog, chain_code=chain_code, cols=("chain_code", "state_abbreviation", "ncpdp")))
    df = with_state_rate(state_rate_input(df, catalog), catalog)
    df = attach_prices(df, catalog, codes.DIRECT_BIN, cols=("awp",))
    basis = codes.basis_name()
    full = F.when(basis == "AWP", F.round(F.coalesce(F.col("awp"), F.lit(0)).cast("decimal(12,4)")
                                           * F.coalesce(F.col("quantity_dispensed"), F.lit(0)), 2)).otherwise(F.lit(0))
    ic, dfee = _ic(), _dfee()
    t = F.col("target_rate")
    full_c = full.cast("decimal(18,2)")
    rate_var = F.when(t.isNull() | (full_c == 0), _zero2()).otherwise(
        round_half_up(full_c - ic - full_c * t / F.lit(Decimal(100)), 2))
    dfee_var = F.when(F.col("dfer_target_rate").isNull(), _zero2()).otherwise(round_half_up(F.col("dfer_target_rate") - dfee, 2))
    return df.select("*", codes.contract_name().alias("contract_name"), F.col("rate_drug_type").alias("drug_type"),
                     basis.alias("basis"), ic.alias("ingredient_cost"), full_c.alias("full_cost"),
                     rate_var.alias("rate_variance"), dfee_var.alias("dfee_variance"))


def state_override_variance(catalog: Catalog, period: Period, chain_code: str) -> DataFrame:
    det = state_override_detail(catalog, period, chain_code)
    g = (det.groupBy("contract_name", "drug_type", "basis", "target_rate", "dfer_target_rate")
         .agg(F.count(F.lit(1)).alias("claims"), total(F.col("ingredient_cost")).alias("ingredient_cost"),
              total(F.col("full_cost")).alias("full_cost"), total(_dfee()).alias("__dfee")))
    t, full, ic = F.col("target_rate"), F.col("full_cost"), F.col("ingredient_cost")
    rate_var = F.when(t.isNull() | (full == 0), _zero2()).otherwise(round_half_up(full - ic - full * t / F.lit(Decimal(100)), 2))
    dfee_var = F.when(F.col("dfer_target_rate").isNull(), _zero2()).otherwise(
        round_half_up(F.col("dfer_target_rate") * F.col("claims") - F.col("__dfee"), 2))
    return g.select("contract_name", "drug_type", "basis", "target_rate", "dfer_target_rate", "claims",
                    "ingredient_cost", "full_cost", rate_var.alias("rate_variance"), dfee_var.alias("dfee_variance"))


TIE_OUT_TOLERANCE = {"claims": "0", "ingredient_cost": "0.01", "full_cost": "0.01", "rate_variance": "400",
                     "dfee_variance": "0.01"}


def reconciliation_tie_out(summary: DataFrame, detail: DataFrame) -> DataFrame:
    """Summary against detail per measure, within each measure's tolerance (one row each)."""
    measures = list(TIE_OUT_TOLERANCE)
    s = summary.agg(*[F.sum(m).cast("decimal(18,2)").alias(f"s_{m}") for m in measures])
    d = detail.agg(F.count(F.lit(1)).cast("decimal(18,2)").alias("d_claims"),
                   *[F.sum(m).cast("decimal(18,2)").alias(f"d_{m}") for m in measures[1:]])
    zero = {f"d_{m}": _zero2() for m in measures}
    s = s.select(*s.columns, *[v.alias(k) for k, v in zero.items()])
    d = d.select(*[_zero2().alias(f"s_{m}") for m in measures], *d.columns)
    both = s.unionByName(d).agg(*[F.coalesce(F.sum(c), _zero2()).cast("decimal(18,2)").alias(c) for c in s.columns])
    rows = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(f"s_{m}").alias("summary_total"),
                              F.col(f"d_{m}").alias("detail_total")) for m in measures])
    out = both.select(F.inline(rows))
    diff = F.abs(F.col("summary_total") - F.col("detail_total"))
    passed = F.lit(None).cast("boolean")
    for m, tol in TIE_OUT_TOLERANCE.items():
        test = (diff == 0) if m == "claims" else ((diff <= dec(tol)) if m == "rate_variance" else (diff < dec(tol)))
        passed = F.when(F.col("measure") == m, test).otherwise(passed)
    return out.withColumn("passed", passed)


def store_admin_fee_detail(catalog: Catalog, period: Period, chain_code: str) -> DataFrame:
    """One row per claim for the quarterly admin-fee audit: the pharmacy's store number, contract and its
    state-aware rate, what the participant paid and the administration fee."""
    stores = catalog.table("pharmacy_stores")
    det = state_override_detail(catalog, period, chain_code).join(stores, "npi", "left")
    return det.select("correlation_id", "authorization_number", "store_number",
                      "claim_date_of_service", "contract_name", "target_rate", "dfer_target_rate",
                      dollars("patient_pay_resp").alias("participant_pay"), fee_dollars().alias("fee"))


# --- exclusion-aware reports -----------------------------------------------------------------

def first_per_authorization(df: DataFrame) -> DataFrame:
    """The earliest-paid row per authorization number (ties: smallest correlation id).

    A struct minimum is a plain aggregate with a map-side partial step, so an authorization
    repeated on many rows never gathers all of them in one task.
    """
    rest = [c for c in df.columns if c not in ("authorization_number", "valid_from", "correlation_id")]
    best = F.min(F.struct("valid_from", "correlation_id", *rest)).alias("__first")
    return (df.groupBy("authorization_number").agg(best)
              .select(*[F.col("authorization_number") if c == "authorization_number" else F.col(f"__first.{c}")
                        for c in df.columns]))


def with_exclusion_lists(df: DataFrame, catalog: Catalog) -> DataFrame:
    df = attach_list_flag(df, catalog, "four_dollar", "on_four_dollar")
    return attach_exclusion_reason(df, catalog, "excluded_reason").withColumn(
        "on_excluded", F.col("excluded_reason").isNotNull())


def ytd_exclusion_aware_variance(catalog: Catalog, period: Period, chain_code: str, bin_number: str, start) -> DataFrame:
    df = unreversed_fills(_claims(catalog, bin_number, start), period, catalog, chain_code=chain_code,
                          pharmacy_cols=("chain_code", "state_abbreviation"))
    df = first_per_authorization(df)
    df = with_exclusion_lists(df, catalog)
    df = df.filter(~(F.col("on_four_dollar") | codes.is_unc() | F.col("on_excluded")))
    df = attach_drug(df, catalog, ("nadac_is_generic", "multi_source_code"))
    df = attach_prices(df, catalog, codes.DIRECT_BIN)
    generic = (F.coalesce(F.col("nadac_is_generic"), F.lit(False)) & has_nadac()) | (~has_nadac() & generic_by_msc())
    df = df.withColumn("drug_type", brand_or_generic(generic)).withColumn("recon_basis", recon_basis_nadac_or_awp())
    df = priced(with_best_rate(rate_input(df, catalog), catalog))
    keep = (F.lit(Decimal(100)) - F.col("target_rate")) / F.lit(Decimal(100))
    lines = (df.groupBy("drug_type", codes.band_three(codes.days_supply()).alias("band"), "recon_basis", "target_rate")
             .agg(F.count(F.lit(1)).alias("claims"),
                  round_half_up(F.sum(_ic()) - F.sum(F.col("full_cost") * keep), 2).alias("ic_variance"),
                  round_half_up(F.sum(_dfee()) - F.sum(F.coalesce(F.col("dfer_target_rate"), F.lit(0))), 2).alias("dfee_variance")))
    lines = lines.withColumn("total_variance", (F.col("ic_variance") + F.col("dfee_variance")).cast("decimal(18,2)"))
    return with_total_row(lines, "drug_type", ["claims", "ic_variance", "dfee_variance", "total_variance"])


def exclusion_reason_summary(catalog: Catalog, period: Period, chain_code: str) -> DataFrame:
    from tallyrx.plans.common import chain_ledger

    led = with_exclusion_lists(chain_ledger(catalog, period, chain_code=chain_code), catalog)
    reason = (F.when(F.col("on_four_dollar"), F.lit("four_dollar")).when(codes.is_unc(), F.lit("UNC"))
              .otherwise(F.col("excluded_reason")))
    gap = F.col("sign") * (dollars("usual_and_customary_charge")
                           - (dollars("patient_pay_resp") - dollars("percentage_sales_tax_amount_paid")))
    lines = (led.withColumn("reason", reason).filter(F.col("reason").isNotNull()).groupBy("reason")
             .agg(F.sum("sign").cast("bigint").alias("net_claims"), total(gap).alias("unc_gap")))
    return with_total_row(lines, "reason", ["net_claims", "unc_gap"])


def admin_fee_target_gap(catalog: Catalog, period: Period, chain_code: str, target: str = "4.50") -> DataFrame:
    df = with_exclusion_lists(unreversed_fills(catalog.claims, period, catalog, chain_code=chain_code), catalog)
    df = df.filter(~(F.col("on_four_dollar") | F.col("on_excluded") | codes.is_unc()))
    out = df.agg(F.count(F.lit(1)).alias("claims"), total(fee_dollars()).alias("total_fee"))
    fpc = F.bround(F.col("total_fee") / F.when(F.col("claims") == 0, F.lit(None)).otherwise(F.col("claims")), 6)
    out = out.withColumn("fee_per_claim", fpc.cast("decimal(18,6)"))
    out = out.withColumn("gap", (F.col("fee_per_claim") - dec(target)).cast("decimal(18,6)"))
    return out.withColumn("gap_total", F.bround(F.col("gap") * F.col("claims"), 2).cast("decimal(18,2)"))


# Legacy fee schedule: dispensing fee per generic NADAC claim by legacy band, else a flat fee.
LEGACY_NADAC_DFEE = {"0-60": "8.50", "61-120": "15", "121+": "40"}
LEGACY_OTHER_DFEE = "1.01"
# Legacy AWP contract discounts.
LEGACY_AWP_DISCOUNT = {"generic": "0.20", "brand": "0.135"}
LEGACY_END = dt.date(2024, 9, 3)


def legacy_band_matrix(catalog: Catalog, period: Period, chain_code: str) -> DataFrame:
    df = unreversed_fills(_claims(catalog, dos_before=LEGACY_END), period, catalog, chain_code=chain_code)
    df = attach_list_flag(df, catalog, "four_dollar", "on_four_dollar")
    excluded = F.coalesce(F.col("usual_and_customary_charge") <= 400, F.lit(False)) | F.col("on_four_dollar") | codes.is_unc()
    df = df.filter(~excluded)
    df = attach_drug(df, catalog, ("nadac_is_generic", "multi_source_code"))
    df = attach_prices(df, catalog, codes.DIRECT_BIN, cols=("awp", "nadac", "gpi_nadac"))
    generic = generic_by_nadac_flag()
    nadac_claim = generic & (F.col("nadac").isNotNull() | F.col("gpi_nadac").isNotNull())
    band = codes.band_legacy(codes.days_supply())
    qty = F.coalesce(F.col("quantity_dispensed"), F.lit(0)).cast("decimal(12,4)")
    nadac_unit = F.coalesce(F.when(has_nadac(), F.col("nadac")).otherwise(F.col("gpi_nadac")), F.lit(0)).cast("decimal(12,4)")
    awp_ext = F.coalesce(F.col("awp"), F.lit(0)).cast("decimal(12,4)") * qty
    sched = F.lit(Decimal(LEGACY_OTHER_DFEE))
    for b, fee in LEGACY_NADAC_DFEE.items():
        sched = F.when(nadac_claim & (band == b), F.lit(Decimal(fee))).otherwise(sched)
    df = df.select(brand_or_generic(generic).alias("drug_type"), band.alias("band"), nadac_claim.alias("is_nadac"),
                   (nadac_unit * qty).alias("nadac_ext"), awp_ext.alias("awp_ext"), _ic().alias("ic"),
                   _dfee().alias("dfee"), sched.alias("sched"), fee_dollars().alias("fee"))
    g = df.groupBy("drug_type", "band").agg(
        F.count(F.lit(1)).alias("claims"),
        F.coalesce(F.sum(F.when(F.col("is_nadac"), F.col("nadac_ext") - F.col("ic"))), F.lit(0)).alias("__nv"),
        F.coalesce(F.sum(F.when(~F.col("is_nadac"), F.col("awp_ext"))), F.lit(0)).alias("__awp"),
        F.coalesce(F.sum(F.when(~F.col("is_nadac"), F.col("ic"))), F.lit(0)).alias("__awp_ic"),
        F.sum(F.col("sched") - F.col("dfee")).alias("__dv"), F.sum("fee").alias("__fee"))
    contract = F.when(F.col("drug_type") == "generic", dec(LEGACY_AWP_DISCOUNT["generic"])).otherwise(
        dec(LEGACY_AWP_DISCOUNT["brand"]))
    # awp * (actual - contract) with actual = 1 - ic / awp, written without the division.
    awp_var = F.when(F.col("__awp") == 0, F.lit(0)).otherwise(F.col("__awp") - F.col("__awp_ic") - F.col("__awp") * contract)
    out = g.select("drug_type", "band", "claims", round_half_up(F.col("__nv"), 2).alias("nadac_variance"),
                   round_half_up(awp_var, 2).alias("awp_variance"), round_half_up(F.col("__dv"), 2).alias("dfee_variance"),
                   round_half_even(F.col("__fee") / F.col("claims"), 4).alias("afer"))
    return out.select("drug_type", "band", "claims", "nadac_variance", "awp_variance", "dfee_variance",
                      (F.col("nadac_variance") + F.col("awp_variance") + F.col("dfee_variance")).cast("decimal(18,2)")
                      .alias("total_variance"), "afer")


def discount_compliance(catalog: Catalog, period: Period, chain_code: str, bin_number: str,
                        mac_from=dt.date(2025, 1, 1)) -> DataFrame:
    df = unreversed_fills(_claims(catalog, bin_number), period, catalog, chain_code=chain_code)
    df = attach_drug(df, catalog, ("is_otc", "multi_source_code"))
    df = df.filter(~(codes.is_unc() | F.coalesce(F.col("is_otc"), F.lit(False))))
    basis = codes.basis_name(names={"03": "AWP", "20": "NADAC", "07": "MAC"})
    df = df.withColumn("basis", basis).filter(F.col("basis").isNotNull())
    df = df.filter((F.col("basis") != "MAC") | (F.col("claim_date_of_service") >= date_lit(mac_from)))
    df = attach_prices(df, catalog, codes.DIRECT_BIN, cols=("awp", "nadac"))
    qty = F.coalesce(F.col("quantity_dispensed"), F.lit(0)).cast("decimal(12,4)")
    unit = F.when(F.col("basis") == "AWP", F.col("awp")).when(F.col("basis") == "NADAC", F.col("nadac"))
    lst = F.round(unit.cast("decimal(12,4)") * qty, 2)
    g = (df.groupBy(brand_or_generic(generic_by_msc()).alias("drug_type"), "basis")
         .agg(F.count(F.lit(1)).alias("claims"), F.sum(lst).cast("decimal(18,2)").alias("list_total"),
              total(_ic()).alias("ic_total")))
    lt = F.col("list_total")
    disc = F.when(lt.isNull() | (lt == 0), F.lit(None)).otherwise(F.bround((lt - F.col("ic_total")) / lt, 4))
    return g.withColumn("discount", disc.cast("decimal(10,4)"))


# --- variance matrices -----------------------------------------------------------------------

MATRIX_METRICS = ("claims", "full_cost", "contracted_cost", "ingredient_cost", "cost_variance")


def _side(drug_type: str) -> Column:
    return F.coalesce(F.sum(F.when(F.col("drug_type") == drug_type, F.col("value"))), F.lit(0)).cast("decimal(18,2)")


def brand_generic_matrix(lines: DataFrame, block: str, metrics: Sequence[str]) -> DataFrame:
    """Metrics as rows and brand, generic and total as columns, from lines keyed by
    (``block``, ``drug_type``) holding one column per metric. Missing sides are 0."""
    stacked = lines.select(block, "drug_type", F.inline(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).cast("decimal(18,2)").alias("value")) for m in metrics])))
    return (stacked.groupBy(block, "metric")
            .agg(_side("brand").alias("brand"), _side("generic").alias("generic"))
            .withColumn("total", (F.col("brand") + F.col("generic")).cast("decimal(18,2)")))


def direct_bin_variance_matrix(catalog: Catalog, period: Period, chain_code: str, bin_number: str, start) -> DataFrame:
    from tallyrx.plans.common import chain_ledger

    led = chain_ledger(catalog, period, chain_code=chain_code, bins=[bin_number], dos_from=start)
    led = attach_drug(led, catalog, ("is_otc",))
    led = led.filter(~(codes.is_unc() | F.coalesce(F.col("is_otc"), F.lit(False))))
    led = attach_prices(led, catalog, codes.DIRECT_BIN)
    led = with_best_rate(rate_input(led, catalog), catalog)
    generic = F.col("rate_drug_type") == "generic"
    recon = (F.when(~generic, F.lit("AWP")).when(has_nadac(), F.lit("NADAC"))
             .when(F.col("wac").isNotNull(), F.lit("WAC")).otherwise(F.lit("UNC")))
    led = priced(led.withColumn("recon_basis", recon))
    s = F.col("sign")
    lines = (led.groupBy("recon_basis", F.col("rate_drug_type").alias("drug_type"))
             .agg(F.count(F.lit(1)).alias("claims"), total(s * F.col("full_cost")).alias("full_cost"),
                  total(s * F.col("contracted_cost")).alias("contracted_cost"),
                  total(s * _ic()).alias("ingredient_cost")))
    lines = lines.withColumn("cost_variance", F.col("contracted_cost") - F.col("ingredient_cost"))
    return brand_generic_matrix(lines, "recon_basis", MATRIX_METRICS)


def _ratio(num: Column, den: Column) -> Column:
    return F.bround(num / F.when(den == 0, F.lit(None)).otherwise(den), 4)


def ytd_margin_and_fee_metrics(catalog: Catalog, period: Period, chain_code: str, bin_number: str, start,
                               afer_target: str = "5.50", anr_target: str = "7.50") -> DataFrame:
    df = unreversed_fills(_claims(catalog, bin_number, start), period, catalog, chain_code=chain_code)
    df = attach_drug(df, catalog, ("is_otc",))
    df = df.filter(~(codes.is_unc() | F.coalesce(F.col("is_otc"), F.lit(False))))
    df = attach_prices(df, catalog, codes.DIRECT_BIN, cols=("nadac",))
    nadac = has_nadac()
    full = F.round(F.col("nadac").cast("decimal(12,4)") * F.coalesce(F.col("quantity_dispensed"), F.lit(0)), 2)
    agg = df.agg(F.count(F.lit(1)).alias("n"), F.sum(fee_dollars()).alias("fee"),
                 F.count(F.when(nadac, 1)).alias("nn"),
                 F.sum(F.when(nadac, _ic() + _dfee() - full)).alias("margin"))
    afer, anr = _ratio(F.col("fee"), F.col("n")), _ratio(F.col("margin"), F.col("nn"))
    rows = F.array(
        F.struct(F.lit("claims").alias("metric"), F.col("n").cast("decimal(18,4)").alias("value")),
        F.struct(F.lit("afer").alias("metric"), afer.cast("decimal(18,4)").alias("value")),
        F.struct(F.lit("afer_gap").alias("metric"), (afer - dec(afer_target)).cast("decimal(18,4)").alias("value")),
        F.struct(F.lit("anr").alias("metric"), anr.cast("decimal(18,4)").alias("value")),
        F.struct(F.lit("anr_gap").alias("metric"), (anr - dec(anr_target)).cast("decimal(18,4)").alias("value")))
    return agg.select(F.inline(rows))


def cumulative_share_reconciliation(catalog: Catalog, period: Period, chain_code: str, bin_number: str) -> DataFrame:
    from tallyrx.plans.claims import revenue_share_amount
    from tallyrx.plans.common import chain_ledger

    led = chain_ledger(catalog, period, chain_code=chain_code, bins=[bin_number]).filter(~codes.is_unc())
    led = attach_drug(led, catalog, ("nadac_is_generic", "multi_source_code"))
    led = attach_prices(led, catalog, codes.DIRECT_BIN)
    led = led.withColumn("drug_type", brand_or_generic(generic_by_nadac_flag())).withColumn(
        "recon_basis", recon_basis_nadac_or_awp())
    led = priced(with_best_rate(rate_input(led, catalog), catalog))
    s = F.col("sign")
    return (led.groupBy("recon_basis", "drug_type")
            .agg(F.count(F.lit(1)).alias("claims"), total(s * F.col("full_cost")).alias("full_cost"),
                 total(s * F.col("contracted_cost")).alias("contracted_cost"), total(s * _ic()).alias("ingredient_cost"),
                 total(s * _dfee()).alias("dfee_paid"),
                 total(F.coalesce(F.col("dfer_target_rate"), F.lit(0))).alias("dfee_contracted"),
                 total(revenue_share_amount()).alias("share")))


# --- monthly and quarterly basis summaries ---------------------------------------------------

RULE_CHANGE = dt.date(2025, 4, 1)
# Flat AWP contract: the share of AWP paid for generics and brands.
AWP_PAID_SHARE = {"generic": "0.70", "brand": "0.83"}


def basis_split_rows(catalog: Catalog, period: Period, chain_name: str) -> DataFrame:
    df = unreversed_fills(catalog.claims.filter(F.col(codes.CODE).isin("03", "20")), period, catalog,
                          chain_name=chain_name)
    df = attach_drug(df, catalog, ("nadac_is_generic", "multi_source_code", "name_type_code"))
    df = attach_prices(df, catalog, codes.DIRECT_BIN, cols=("awp", "nadac"))
    before = F.col("claim_date_of_service") < date_lit(RULE_CHANGE)
    msc = F.col("multi_source_code")
    old_generic = F.coalesce(F.col("nadac_is_generic"), F.lit(False)) | (
        (F.col(codes.CODE) == "03") & (F.coalesce(msc == "Y", F.lit(False))
                                       | (F.coalesce(msc == "M", F.lit(False)) & F.coalesce(F.col("name_type_code") == "G", F.lit(False)))))
    generic = F.when(before, old_generic).otherwise(generic_by_msc_or_daw_3_to_6())
    basis = F.when(F.col(codes.CODE) == "20", F.lit("NADAC")).otherwise(F.lit("AWP"))
    qty = F.coalesce(F.col("quantity_dispensed"), F.lit(0)).cast("decimal(12,4)")
    nadac_ext = F.coalesce(F.col("nadac"), F.lit(0)).cast("decimal(12,4)") * qty
    awp_ext = F.coalesce(F.col("awp"), F.lit(0)).cast("decimal(12,4)") * qty
    drug_type = brand_or_generic(generic)
    share = F.when(drug_type == "generic", dec(AWP_PAID_SHARE["generic"])).otherwise(dec(AWP_PAID_SHARE["brand"]))
    contract = F.when(basis == "NADAC", F.round(nadac_ext, 2)).otherwise(F.round(awp_ext * share, 2))
    lst = F.when(basis == "NADAC", F.round(nadac_ext, 2)).otherwise(F.round(awp_ext, 2))
    ds = codes.days_supply()
    dfee_contract = F.when(before, F.when(basis == "NADAC", dec("8.00")).otherwise(dec("1.75"))).otherwise(
        F.when(basis == "NADAC", F.when(ds <= 60, dec("8.50")).otherwise(dec("14.50"))).otherwise(dec("1.01")))
    return df.select("correlation_id", basis.alias("basis"), drug_type.alias("drug_type"),
                     contract.cast("decimal(18,2)").alias("contract"), lst.cast("decimal(18,2)").alias("list_cost"),
                     _ic().alias("ic"), _dfee().alias("dfee"), dfee_contract.alias("dfee_contract"),
                     dollars("total_paid_response").alias("tpr"))


def monthly_basis_split_summary(catalog: Catalog, period: Period, chain_name: str) -> DataFrame:
    rows = basis_split_rows(catalog, period, chain_name)
    return (rows.groupBy("basis", "drug_type")
            .agg(F.count(F.lit(1)).alias("claims"),
                 total(F.col("contract") - F.col("ic")).alias("cost_variance"),
                 total(F.col("dfee") - F.col("dfee_contract")).alias("dfee_variance"),
                 round_half_even(F.sum("tpr") / F.count(F.lit(1)), 4).alias("afer")))


def effective_rate_verdict(catalog: Catalog, period: Period, chain_name: str) -> DataFrame:
    rows = basis_split_rows(catalog, period, chain_name)
    group = F.when(F.col("basis") == "NADAC", F.lit("NADAC")).otherwise(F.lit("OTHER"))
    g = (rows.groupBy(group.alias("basis_group"), "drug_type")
         .agg(F.count(F.lit(1)).alias("claims"), F.sum("list_cost").alias("list_total"),
              F.sum("ic").alias("ic_total"), F.sum("contract").alias("contract_total")))
    lt = F.col("list_total")
    actual = F.when(lt == 0, F.lit(None)).otherwise(
        F.round(F.lit(Decimal(100)) * (F.lit(Decimal(1)) - F.col("ic_total") / lt), 2)).cast("decimal(10,2)")
    target = (F.when(F.col("basis_group") == "NADAC", dec("0"))
              .when(F.col("drug_type") == "generic", dec("30")).otherwise(dec("17"))).cast("decimal(10,2)")
    return g.select("basis_group", "drug_type", "claims", actual.alias("actual_rate"), target.alias("target_rate"),
                    F.when(F.coalesce(actual >= target, F.lit(False)), F.lit("met")).otherwise(F.lit("missed")).alias("verdict"),
                    (F.col("contract_total") - F.col("ic_total")).cast("decimal(18,2)").alias("variance"))


# --- program and DEA-class summaries -------------------------------------------------------

DFEE_METRICS = ("dfee_paid", "dfee_contracted", "dfee_variance")


def marketplace_program_matrix(catalog: Catalog, period: Period, chain_code: str, bin_number: str, start) -> DataFrame:
    """Marketplace BIN matrix by program: AWP, default NADAC and Schedule II NADAC blocks with
    a dispensing block. Rates are matched on the claim's program (``schedule_2`` for DEA
    class II drugs, else ``regular``)."""
    df = unreversed_fills(_claims(catalog, bin_number, start), period, catalog, chain_code=chain_code,
                          pharmacy_cols=("chain_code", "state_abbreviation"))
    df = attach_dea_class(attach_drug(df, catalog, ("is_otc", "multi_source_code")), catalog)
    df = df.filter(~(codes.is_unc() | F.coalesce(F.col("is_otc"), F.lit(False))))
    df = df.withColumn("program", F.when(F.col("dea_class") == "2", F.lit("schedule_2")).otherwise(F.lit("regular")))
    df = attach_prices(df, catalog, codes.DIRECT_BIN)
    df = with_best_rate(rate_input(df, catalog), catalog, extra=lambda r: r["r_program"] == F.col("program"))
    generic = F.col("rate_drug_type") == "generic"
    recon = (F.when(~generic, F.when(F.col("awp").isNull(), F.lit("UNC")).otherwise(F.lit("AWP")))
             .when(has_nadac(), F.lit("NADAC")).when(F.col("awp").isNotNull(), F.lit("AWP")).otherwise(F.lit("UNC")))
    df = priced(df.withColumn("recon_basis", recon))
    block = (F.when(F.col("recon_basis") == "NADAC",
                    F.when(F.col("program") == "schedule_2", F.lit("NADAC schedule_2")).otherwise(F.lit("NADAC")))
             .otherwise(F.col("recon_basis")))
    lines = (df.groupBy(block.alias("block"), F.col("rate_drug_type").alias("drug_type"))
             .agg(F.count(F.lit(1)).alias("claims"), total(F.col("full_cost")).alias("full_cost"),
                  total(F.col("contracted_cost")).alias("contracted_cost"), total(_ic()).alias("ingredient_cost"),
                  total(_dfee()).alias("dfee_paid"),
                  total(F.coalesce(F.col("dfer_target_rate"), F.lit(0))).alias("dfee_contracted")))
    lines = (lines.withColumn("cost_variance", F.col("contracted_cost") - F.col("ingredient_cost"))
                  .withColumn("dfee_variance", F.col("dfee_contracted") - F.col("dfee_paid")))
    return brand_generic_matrix(lines, "block", (*MATRIX_METRICS, *DFEE_METRICS))


# AWP contract discounts by drug type.
DEA_AWP_DISCOUNT = {"generic": "0.20", "brand": "0.13"}
ADMIN_TARGET = "4"


def dea_band_summary(catalog: Catalog, period: Period, chain_code: str) -> DataFrame:
    """Yearly summary per BIN, PCN, network, DEA class, band and drug type: counts by basis,
    NADAC and dispensing ``contracted - paid`` (the fee of the claim's rate row), the AWP discount gap times the AWP total, and
    the admin-fee gap ``(target - mean fee) * claims``."""
    df = unreversed_fills(catalog.claims.filter(~codes.is_unc()), period, catalog, chain_code=chain_code,
                          pharmacy_cols=("chain_code", "state_abbreviation"))
    df = attach_dea_class(attach_drug(df, catalog, ("multi_source_code",)), catalog)
    df = attach_prices(df, catalog, codes.DIRECT_BIN)
    df = df.withColumn("program", F.when(F.col("dea_class") == "2", F.lit("schedule_2")).otherwise(F.lit("regular")))
    df = with_best_rate(rate_input(df, catalog), catalog, extra=lambda r: r["r_program"] == F.col("program"))
    drug_type = brand_or_generic(generic_by_msc())
    band = codes.band_two(codes.days_supply())
    basis = codes.basis_name()
    qty = F.coalesce(F.col("quantity_dispensed"), F.lit(0)).cast("decimal(12,4)")
    nadac_ext = F.coalesce(F.when(has_nadac(), F.col("nadac")).otherwise(F.col("gpi_nadac")), F.lit(0)).cast("decimal(12,4)") * qty
    awp_ext = F.coalesce(F.col("awp"), F.lit(0)).cast("decimal(12,4)") * qty
    rows = df.select("bin_number", "process_control_number", "network_reimbursement_id", "dea_class",
                     band.alias("band"), drug_type.alias("drug_type"), basis.alias("basis"), _ic().alias("ic"),
                     _dfee().alias("dfee"), F.col("dfer_target_rate").alias("sched"), nadac_ext.alias("nadac_ext"), awp_ext.alias("awp_ext"),
                     fee_dollars().alias("fee"))
    g = rows.groupBy("bin_number", "process_control_number", "network_reimbursement_id", "dea_class", "band", "drug_type").agg(
        F.count(F.lit(1)).alias("claims"),
        F.count(F.when(F.col("basis") == "AWP", 1)).alias("awp_claims"),
        F.count(F.when(F.col("basis") == "NADAC", 1)).alias("nadac_claims"),
        F.count(F.when(F.col("basis") == "MAC", 1)).alias("mac_claims"),
        total(F.when(F.col("basis") == "NADAC", F.col("nadac_ext") - F.col("ic"))).alias("nadac_variance"),
        total(F.col("sched") - F.col("dfee")).alias("dfee_variance"),
        F.coalesce(F.sum(F.when(F.col("basis") == "AWP", F.col("awp_ext"))), F.lit(0)).alias("__awp"),
        F.coalesce(F.sum(F.when(F.col("basis") == "AWP", F.col("ic"))), F.lit(0)).alias("__awp_ic"),
        F.sum("fee").alias("__fee"))
    target = F.when(F.col("drug_type") == "generic", dec(DEA_AWP_DISCOUNT["generic"])).otherwise(dec(DEA_AWP_DISCOUNT["brand"]))
    actual = F.when(F.col("__awp") == 0, F.lit(None)).otherwise(F.round(F.lit(1) - F.col("__awp_ic") / F.col("__awp"), 3))
    afer = round_half_even(F.col("__fee") / F.col("claims"), 4)
    return g.select("bin_number", "process_control_number", "network_reimbursement_id", "dea_class", "band", "drug_type",
                    "claims", "awp_claims", "nadac_claims", "mac_claims", "nadac_variance", "dfee_variance",
                    round_half_up(F.coalesce((target - actual) * F.col("__awp"), F.lit(0)), 2).alias("awp_variance"),
                    afer.alias("afer"), round_half_up((dec(ADMIN_TARGET) - afer) * F.col("claims"), 2).alias("admin_fee_gap"))


def rate_segment_split(catalog: Catalog, period: Period, chain_name: str, bin_number: str, partner: str) -> DataFrame:
    """A partner's period split where its contract rate changes: one row per segment and rate.

    Claims are the period's still-open fills on the BIN, at the chain, whose card belongs to the partner.
    """
    fills = L.fill_rows(_claims(catalog, bin_number)).filter(
        in_period(F.col("valid_from"), period) & (F.col("valid_to") == ts_lit(dt.datetime(2300, 1, 1))))
    fills = L.distinct_claims(at_chain(fills, catalog, chain_name=chain_name, cols=("chain_code", "state_abbreviation")))
    fills = rate_input(fills, catalog).filter(codes.norm_name("cardholder_partner") == F.lit(partner.strip().lower()))
    return (_segment_rates(fills, catalog, period).groupBy("segment_start", "segment_end", "target_rate")
            .agg(F.count(F.lit(1)).alias("claims"), total(fee_dollars()).alias("total_fee")))
