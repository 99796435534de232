"""Chain invoices and their claim detail.

An invoice groups one chain's signed ledger for a period by drug type (and basis), netting
fills against prior-period reversals in one signed aggregate: no separate fill and reversal
passes and no netting join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyrx.functions.codes import is_unc
from tallyrx.functions.dates import Period
from tallyrx.functions.money import dollars, fee_dollars, total
from tallyrx.functions.rules import brand_or_generic, generic_main_invoice
from tallyrx.operators.enrich import attach_drug
from tallyrx.plans.common import chain_ledger
from tallyrx.sources.sinks import write_reports
from tallyrx.sources.tables import Catalog

MAIN_INVOICE_BINS = ("610415", "004872", "610592")


def main_invoice_ledger(catalog: Catalog, period: Period, chain_code: str | Sequence[str] | None = None,
                        bins: Sequence[str] = MAIN_INVOICE_BINS) -> DataFrame:
    """The signed ledger behind the monthly net invoice, with drug type and zeroed UNC amounts.

    Without a ``chain_code`` it holds all claims, each with the chain it belongs to, if any.
    """
    return with_invoice_amounts(chain_ledger(catalog, period, chain_code=chain_code, bins=bins), catalog)


def with_invoice_amounts(led: DataFrame, catalog: Catalog) -> DataFrame:
    """Signed rows with the drug type and amounts that the monthly net invoice bills."""
    led = attach_drug(led, catalog, cols=("multi_source_code", "name_type_code"))
    unc = is_unc()
    return (led.withColumn("drug_type", brand_or_generic(generic_main_invoice()))
               .withColumn("is_unc", unc)
               .withColumn("ingredient_cost",
                           F.when(unc, F.lit(0)).otherwise(F.col("sign") * dollars("ingredient_cost_paid_resp"))
                           .cast("decimal(18,2)"))
               .withColumn("fee", F.when(unc, F.lit(0)).otherwise(F.col("sign") * fee_dollars())
                           .cast("decimal(18,2)")))


def invoice_lines(ledger: DataFrame, *by: str) -> DataFrame:
    """Net claims and signed amounts per drug type (within ``by``), with the grand total fee on every line."""
    paid = ~F.col("is_unc")
    lines = (ledger.groupBy(*by, "drug_type")
                .agg(F.sum("sign").cast("bigint").alias("net_claims"),
                     F.sum(F.when(paid, F.col("sign")).otherwise(0)).cast("bigint").alias("net_paid_claims"),
                     F.sum(F.when(paid & (F.col("total_paid_response") < 0), F.col("sign")).otherwise(0))
                      .cast("bigint").alias("net_remunerative_claims"),
                     total(F.col("ingredient_cost")).alias("ingredient_cost"),
                     total(F.col("fee")).alias("fee")))
    # The line table is one row per drug type (and ``by``), so a window over it is trivial.
    return lines.select(
        *by, "drug_type", F.lit("AWP").alias("basis"), "net_claims", "net_paid_claims",
        "net_remunerative_claims", "ingredient_cost", "fee",
        F.sum("fee").over(Window.partitionBy(*by)).cast("decimal(18,2)").alias("grand_total_fee"))


def claim_detail(ledger: DataFrame, *by: str) -> DataFrame:
    """One signed row per fill or reversal behind :func:`invoice_lines`."""
    return ledger.select(
        *by, "authorization_number", "correlation_id", "npi",
        F.lpad(F.col("product_id").cast("string"), 11, "0").alias("ndc"),
        "claim_date_of_service",
        F.to_date("valid_from").alias("fill_date"),
        F.when(F.col("sign") == -1, F.to_date("valid_to")).alias("reversal_date"),
        F.when(F.col("sign") == 1, F.lit("B1")).otherwise(F.lit("B2")).alias("transaction_label"),
        "drug_type", "ingredient_cost", "fee")


def monthly_net_invoice(catalog: Catalog, period: Period, chain_code: str,
                        bins: Sequence[str] = MAIN_INVOICE_BINS) -> DataFrame:
    """The invoice lines of one chain."""
    return invoice_lines(main_invoice_ledger(catalog, period, chain_code, bins))


def invoice_claim_detail(catalog: Catalog, period: Period, chain_code: str,
                         bins: Sequence[str] = MAIN_INVOICE_BINS) -> DataFrame:
    """The claim detail behind :func:`monthly_net_invoice`."""
    return claim_detail(main_invoice_ledger(catalog, period, chain_code, bins))


# --- other invoice layouts -----------------------------------------------------------------

def _sum_signed(cond, value=None):
    """``sum(sign)`` (or ``sum(value)``) over rows meeting ``cond``."""
    v = F.col("sign") if value is None else value
    return F.sum(F.when(cond, v).otherwise(F.lit(0)))


def central_time_invoice(catalog: Catalog, period: Period, chain_code: str) -> DataFrame:
    """Fills-only invoice on US Central time; cash-price (UNC) amounts zeroed but counted."""
    from tallyrx.plans.claims import central_time_fills
    from tallyrx.plans.common import at_chain
    from tallyrx.operators.ledger import distinct_claims
    from tallyrx.functions.rules import generic_by_msc

    df = distinct_claims(at_chain(central_time_fills(catalog.claims, period), catalog, chain_code=chain_code))
    df = attach_drug(df, catalog, ("multi_source_code",))
    paid = ~is_unc()
    return (df.groupBy(brand_or_generic(generic_by_msc()).alias("drug_type"))
            .agg(F.count(F.lit(1)).alias("claims"),
                 F.count(F.when(paid, F.lit(1))).alias("paid_claims"),
                 total(F.when(paid, dollars("ingredient_cost_paid_resp"))).alias("ingredient_cost"),
                 total(F.when(paid, fee_dollars())).alias("fee"))
            .select("drug_type", F.lit("AWP").alias("basis"), "claims", "paid_claims", "ingredient_cost", "fee"))


def basis_code_invoice(catalog: Catalog, period: Period, chain_name: str) -> DataFrame:
    """Invoice per drug type and billed basis (MAC billed as NADAC) with reimbursement totals."""
    from tallyrx.functions.codes import BASIS_NAMES_MAC_AS_NADAC, basis_name
    from tallyrx.functions.rules import generic_by_msc_or_daw_3_to_6

    led = chain_ledger(catalog, period, chain_name=chain_name)
    led = attach_drug(led, catalog, ("multi_source_code",))
    paid = ~is_unc()
    reimb = (dollars("ingredient_cost_paid_resp") + dollars("dispensing_fee_paid_resp")
             + dollars("percentage_sales_tax_amount_paid") + dollars("amount_of_copay"))
    return (led.groupBy(brand_or_generic(generic_by_msc_or_daw_3_to_6()).alias("drug_type"),
                        basis_name(names=BASIS_NAMES_MAC_AS_NADAC, other="OTHER").alias("basis"))
            .agg(F.sum("sign").cast("bigint").alias("net_claims"),
                 total(F.when(paid, F.col("sign") * dollars("ingredient_cost_paid_resp"))).alias("ingredient_cost"),
                 total(F.when(paid, F.col("sign") * fee_dollars())).alias("fee"),
                 total(F.col("sign") * reimb).alias("reimbursement")))


def price_availability_invoice(catalog: Catalog, period: Period, chain_code: str) -> DataFrame:
    """Invoice whose basis depends on which NADAC price exists; low cash prices and $4 drugs left out."""
    from tallyrx.operators.enrich import attach_list_flag, attach_prices

    led = chain_ledger(catalog, period, chain_code=chain_code)
    led = attach_drug(led, catalog, ("multi_source_code", "nadac_is_generic"))
    led = attach_prices(led, catalog, "610415", cols=("awp", "nadac", "gpi_nadac"))
    led = attach_list_flag(led, catalog, "four_dollar", "on_four_dollar")
    nig = F.col("nadac_is_generic")
    nadac_basis = ((F.coalesce(nig, F.lit(False)) & F.col("nadac").isNotNull())
                   | (nig.isNull() & F.col("gpi_nadac").isNotNull()))
    basis = F.when(nadac_basis, F.lit("NADAC")).otherwise(F.lit("AWP"))
    generic = nadac_basis | F.coalesce(F.col("multi_source_code") == "Y", F.lit(False))
    excluded = F.coalesce(F.col("usual_and_customary_charge") <= 400, F.lit(False)) | F.col("on_four_dollar")
    awp_ext = F.coalesce(F.col("awp"), F.lit(0)).cast("decimal(12,4)") * F.coalesce(
        F.col("quantity_dispensed"), F.lit(0)).cast("decimal(12,4)")
    return (led.filter(~excluded)
            .groupBy(brand_or_generic(generic).alias("drug_type"), basis.alias("basis"))
            .agg(F.sum("sign").cast("bigint").alias("net_claims"),
                 total(F.when(~is_unc(), F.col("sign") * fee_dollars())).alias("fee"),
                 F.round(F.coalesce(F.sum(F.col("sign") * awp_ext), F.lit(0)), 2).cast("decimal(18,2)").alias("awp_total")))


def fee_direction_invoice(catalog: Catalog, period: Period, chain_code: str, bin_number: str) -> DataFrame:
    """Half-monthly invoice with each signed fee split into vendor and pharmacy dues."""
    from tallyrx.functions.codes import basis_name
    from tallyrx.functions.rules import generic_by_msc

    led = chain_ledger(catalog, period, chain_code=chain_code, bins=[bin_number])
    led = attach_drug(led, catalog, ("multi_source_code",))
    fee = F.col("sign") * fee_dollars()
    vendor = ((F.col("sign") == 1) & (fee > 0)) | ((F.col("sign") == -1) & (fee < 0))
    return (led.groupBy(brand_or_generic(generic_by_msc()).alias("drug_type"), basis_name().alias("basis"))
            .agg(F.sum("sign").cast("bigint").alias("net_claims"),
                 total(F.col("sign") * dollars("ingredient_cost_paid_resp")).alias("ingredient_cost"),
                 total(fee).alias("fee"),
                 total(F.col("sign") * dollars("patient_pay_resp")).alias("patient_pay"),
                 total(F.when(vendor, fee)).alias("due_vendor"))
            .withColumn("due_pharmacy", (F.col("fee") - F.col("due_vendor")).cast("decimal(18,2)")))


def two_bin_invoice(catalog: Catalog, period: Period, chain_code: str, direct_bin: str, direct_start,
                    market_bin: str, market_start) -> DataFrame:
    """One chain's two BINs side by side, with a balance due that leaves out cash-price lines.

    The side-by-side layout is a conditional aggregate over one ledger, not a join of two
    invoices.
    """
    from tallyrx.functions.codes import basis_name
    from tallyrx.functions.dates import date_lit
    from tallyrx.functions.rules import generic_by_msc

    dos = F.col("claim_date_of_service")
    claims = catalog.claims.filter(((F.col("bin_number") == direct_bin) & (dos >= date_lit(direct_start)))
                                   | ((F.col("bin_number") == market_bin) & (dos >= date_lit(market_start))))
    led = chain_ledger(catalog, period, chain_code=chain_code, claims=claims)
    led = attach_drug(led, catalog, ("multi_source_code",))
    direct, market = F.col("bin_number") == direct_bin, F.col("bin_number") == market_bin
    fee = F.col("sign") * fee_dollars()
    lines = (led.groupBy(brand_or_generic(generic_by_msc()).alias("drug_type"),
                         basis_name(other="OTHER").alias("basis"))
             .agg(_sum_signed(direct).cast("bigint").alias("claims_direct"), total(F.when(direct, fee)).alias("fee_direct"),
                  _sum_signed(market).cast("bigint").alias("claims_market"), total(F.when(market, fee)).alias("fee_market")))
    due = F.when(F.col("basis") != "UNC", F.col("fee_direct") + F.col("fee_market")).otherwise(F.lit(0))
    return lines.withColumn("balance_due", F.sum(due).over(Window.partitionBy()).cast("decimal(18,2)"))


def contract_priced_ledger(catalog: Catalog, period: Period, chain_code: str, bin_number: str, start) -> DataFrame:
    from tallyrx.plans.pricing import costed

    led = chain_ledger(catalog, period, chain_code=chain_code, bins=[bin_number], dos_from=start)
    return costed(led, catalog)


def contract_priced_invoice(catalog: Catalog, period: Period, chain_code: str, bin_number: str, start) -> DataFrame:
    """Invoice from full contract pricing, grouped by reconciliation basis; unrated claims drop out."""
    led = contract_priced_ledger(catalog, period, chain_code, bin_number, start)
    s = F.col("sign")
    # The rate match already typed each claim by its multi-source code.
    return (led.groupBy(F.col("rate_drug_type").alias("drug_type"), "recon_basis")
            .agg(F.sum("sign").cast("bigint").alias("net_claims"),
                 total(s * dollars("ingredient_cost_paid_resp")).alias("ingredient_cost"),
                 total(s * fee_dollars()).alias("fee"),
                 total(s * F.col("full_cost")).alias("full_cost"),
                 total(s * F.col("contracted_cost")).alias("contracted_cost")))


def contract_priced_unrated(catalog: Catalog, period: Period, chain_code: str, bin_number: str, start) -> DataFrame:
    """Side table of :func:`contract_priced_invoice`: claims dropped for lack of a rate."""
    from tallyrx.plans.pricing import rate_drops, rate_input

    led = chain_ledger(catalog, period, chain_code=chain_code, bins=[bin_number], dos_from=start)
    return rate_drops(rate_input(led, catalog), catalog).select(
        "correlation_id", "authorization_number", "sign", "bin_number", "rate_drug_type", "rate_basis", "chain_name")


def revenue_share_invoice(catalog: Catalog, period: Period, chain_code: str, bin_number: str) -> DataFrame:
    """Revenue share per pharmacy NCPDP and a total row, before and after the share."""
    from tallyrx.plans.claims import revenue_share_amount

    led = chain_ledger(catalog, period, chain_code=chain_code, bins=[bin_number],
                       pharmacy_cols=("chain_code", "ncpdp"))
    per = (led.groupBy("ncpdp")
           .agg(F.sum("sign").cast("bigint").alias("net_claims"),
                total(F.col("sign") * fee_dollars()).alias("fee"),
                total(revenue_share_amount()).alias("share")))
    # The total sums the (few) NCPDP lines; grouping sets mark it without a second pass.
    rolled = (per.rollup("ncpdp").agg(F.sum("net_claims").cast("bigint").alias("net_claims"),
                                      F.sum("fee").cast("decimal(18,2)").alias("fee"),
                                      F.sum("share").cast("decimal(18,2)").alias("share"),
                                      F.grouping("ncpdp").alias("__total")))
    return rolled.select(F.when(F.col("__total") == 1, F.lit("Total")).otherwise(F.col("ncpdp")).alias("ncpdp"),
                         F.coalesce("net_claims", F.lit(0)).cast("bigint").alias("net_claims"),
                         F.coalesce("fee", F.lit(0)).cast("decimal(18,2)").alias("fee"),
                         F.coalesce("share", F.lit(0)).cast("decimal(18,2)").alias("share"),
                         (F.coalesce("fee", F.lit(0)) - F.coalesce("share", F.lit(0))).cast("decimal(18,2)").alias("fee_after_share"))


def invoice_tie_out(lines: DataFrame, detail: DataFrame, period: Period) -> DataFrame:
    """Checks that invoice lines agree with their claim detail; one row per check.

    Both sides reduce to one row of totals; the two rows are combined by a union and a
    global sum (no join), then turned into one row per check.
    """
    from tallyrx.functions.dates import date_lit

    zero = F.lit(0).cast("decimal(18,2)")
    side_l = lines.agg(F.sum("net_claims").cast("decimal(18,2)").alias("l_count"),
                       F.sum("ingredient_cost").cast("decimal(18,2)").alias("l_ic"),
                       F.sum("fee").cast("decimal(18,2)").alias("l_fee")).select(
        "l_count", "l_ic", "l_fee", zero.alias("d_count"), zero.alias("d_early"), zero.alias("d_ic"), zero.alias("d_fee"))
    fill = F.col("transaction_label") == "B1"
    side_d = detail.agg(
        F.sum(F.when(fill, 1).otherwise(-1)).cast("decimal(18,2)").alias("d_count"),
        F.count(F.when(fill & (F.col("fill_date") < date_lit(period.start)), F.lit(1))).cast("decimal(18,2)").alias("d_early"),
        F.sum("ingredient_cost").cast("decimal(18,2)").alias("d_ic"),
        F.sum("fee").cast("decimal(18,2)").alias("d_fee")).select(
        zero.alias("l_count"), zero.alias("l_ic"), zero.alias("l_fee"), "d_count", "d_early", "d_ic", "d_fee")
    both = side_l.unionByName(side_d).agg(*[F.coalesce(F.sum(c), zero).cast("decimal(18,2)").alias(c)
                                            for c in side_l.columns])
    checks = both.select(F.inline(F.array(
        F.struct(F.lit("net_count").alias("check"), F.col("l_count").alias("expected"), F.col("d_count").alias("actual")),
        F.struct(F.lit("early_fill").alias("check"), zero.alias("expected"), F.col("d_early").alias("actual")),
        F.struct(F.lit("ingredient_cost").alias("check"), F.col("l_ic").alias("expected"), F.col("d_ic").alias("actual")),
        F.struct(F.lit("fee").alias("check"), F.col("l_fee").alias("expected"), F.col("d_fee").alias("actual")))))
    is_count = F.col("check").isin("net_count", "early_fill")
    diff = F.abs(F.col("expected") - F.col("actual"))
    return checks.withColumn("passed", F.when(is_count, diff == 0).otherwise(diff < F.lit(0.01).cast("decimal(3,2)")))


class TieOutFailed(RuntimeError):
    """Invoice lines and their claim detail disagree; nothing was written."""


def write_invoice(lines: DataFrame, detail: DataFrame, root: str, recipient: str, period: Period,
                  test_run: bool = False) -> dict[str, str]:
    """Write invoice lines and claim detail as reports, once they tie out.

    Returns the folder of each. A failed check raises ``TieOutFailed`` before anything is written.
    """
    failed = invoice_tie_out(lines, detail, period).filter(~F.col("passed")).collect()  # one row per check at most
    if failed:
        raise TieOutFailed("; ".join(f"{r['check']}: {r['expected']} in lines, {r['actual']} in detail" for r in failed))
    return write_reports({"invoice": lines, "claim_detail": detail}, root, recipient, period, test_run)
