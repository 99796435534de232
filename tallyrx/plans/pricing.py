"""Rate matching, contract pricing and the checks around them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyrx.functions import codes
from tallyrx.functions.dates import Period, in_period
from tallyrx.functions.money import dollars
from tallyrx.functions.rules import brand_or_generic, generic_by_msc, recon_basis_nadac_or_awp
from tallyrx.operators import ledger as L
from tallyrx.operators.enrich import small_side, attach_drug, attach_partner, attach_pharmacy, attach_prices
from tallyrx.operators.pricing import actual_rate, priced
from tallyrx.operators.rates import best_rate, highest_rate_first, matching_rates, rate_candidates
from tallyrx.plans.common import at_chain
from tallyrx.sources.tables import Catalog

# Billed response codes that name a price basis on the rate card.
RATE_BASES = {"03": "AWP", "07": "MAC", "13": "WAC", "20": "NADAC"}
RATE_OUT = ("target_rate", "dfer_target_rate", "admin_fee_rate", "rate_partner")


def rate_input(df: DataFrame, catalog: Catalog, pharmacy: bool = True, partner: bool = True) -> DataFrame:
    """Claims with what the best-rate match reads: chain, msc drug type, billed basis, partner."""
    missing = [c for c in ("chain_code", "chain_name", "state_abbreviation") if c not in df.columns]
    if pharmacy and missing:
        df = attach_pharmacy(df, catalog, missing)
    if "multi_source_code" in df.columns:
        df = df.withColumn("rate_msc", F.col("multi_source_code"))
    else:
        df = attach_drug(df, catalog, ("multi_source_code",)).withColumnRenamed("multi_source_code", "rate_msc")
    if partner:
        df = attach_partner(df, catalog)
    return (df.withColumn("rate_drug_type", brand_or_generic(F.coalesce(F.col("rate_msc") == "Y", F.lit(False))))
              .withColumn("rate_basis", codes.basis_name(names=RATE_BASES)))


def rate_candidates_best(df: DataFrame, catalog: Catalog, extra=()) -> DataFrame:
    return rate_candidates(df.filter(~codes.is_unc()), catalog, drug_type="rate_drug_type", basis="rate_basis",
                           extra=extra)


def with_best_rate(df: DataFrame, catalog: Catalog, extra=None) -> DataFrame:
    """One rate per claim: own partner, then any-partner rows, then others; highest rate wins.

    UNC claims bypass the card with zero rates; other claims without a candidate drop out
    (see :func:`rate_drops` for the dropped rows). ``extra(r)`` further restricts the rate
    rows ``r`` a claim may take. The pick runs inside each claim row, so it adds no shuffle.
    """
    cols = df.columns
    unc = codes.is_unc()
    rated = best_rate(df, catalog, highest_rate_first, drug_type="rate_drug_type", basis="rate_basis",
                      extra=extra, keep_unmatched=True)
    zero = F.lit(0)
    kinds = dict(zip(RATE_OUT[:3], ("decimal(7,3)", "decimal(9,4)", "decimal(9,4)")))
    return (rated.filter(unc | F.col("r_best").isNotNull())
                 .select(*cols, *[F.when(unc, zero).otherwise(F.col(f"r_best.r_{c}")).cast(k).alias(c)
                                  for c, k in kinds.items()],
                         F.when(unc, F.lit(None)).otherwise(F.col("r_best.r_partner")).cast("string")
                          .alias("rate_partner")))


def rate_drops(df: DataFrame, catalog: Catalog) -> DataFrame:
    """Claims that the best-rate match drops for want of a rate row."""
    cand = rate_candidates_best(df, catalog).select(F.col("correlation_id").alias("__cid")).distinct()
    return df.filter(~codes.is_unc()).join(cand, F.col("correlation_id") == F.col("__cid"), "left_anti")


def best_rate_match(catalog: Catalog) -> DataFrame:
    rated = with_best_rate(rate_input(L.distinct_claims(L.fill_rows(catalog.claims)), catalog), catalog)
    return rated.select("correlation_id", *RATE_OUT)


def costed(df: DataFrame, catalog: Catalog, price_list: str = codes.DIRECT_BIN) -> DataFrame:
    """Best rate, list prices, reconciliation basis and full and contracted cost per claim."""
    df = attach_prices(df, catalog, price_list)
    df = with_best_rate(rate_input(df, catalog), catalog)
    return priced(df.withColumn("recon_basis", recon_basis_nadac_or_awp()))


def contracted_and_full_cost(catalog: Catalog) -> DataFrame:
    df = costed(L.distinct_claims(L.fill_rows(catalog.claims)), catalog)
    return df.select("correlation_id", "recon_basis", "full_cost", "contracted_cost")


def per_claim_rate_variance(catalog: Catalog) -> DataFrame:
    df = costed(L.distinct_claims(L.fill_rows(catalog.claims)), catalog)
    ic, dfee = dollars("ingredient_cost_paid_resp"), dollars("dispensing_fee_paid_resp")
    unc = F.col("recon_basis") == "UNC"
    rate = actual_rate(F.col("full_cost"), ic)
    zero = F.lit(0)
    return df.select(
        "correlation_id",
        F.when(unc, zero).otherwise(rate).cast("decimal(12,4)").alias("actual_rate"),
        F.when(unc, zero).otherwise(rate - F.col("target_rate")).cast("decimal(12,4)").alias("rate_gap"),
        F.when(unc, zero).otherwise(ic - F.col("contracted_cost")).cast("decimal(18,2)").alias("ic_variance"),
        (dfee - F.coalesce(F.col("dfer_target_rate"), zero)).cast("decimal(18,4)").alias("dfee_variance"))


def zero_cost_audit(catalog: Catalog) -> DataFrame:
    df = costed(L.distinct_claims(L.fill_rows(catalog.claims)), catalog)
    return (df.filter((F.col("full_cost") == 0) & (F.col("recon_basis") != "UNC"))
              .select("correlation_id", "product_id", "recon_basis"))


def join_cardinality_check(catalog: Catalog) -> DataFrame:
    """Authorizations whose row count a join with all matching rates changes (lost or duplicated).

    Cash-price claims bypass the card and stay one row. Matches are counted inside each row, before copies
    are dropped and partners attached, so those steps sort and shuffle only ids and a count. Authorizations
    hold few claims, so they are dealt to all shuffle partitions first and counted there, few in each task.
    """
    fills = matching_rates(rate_input(L.fill_rows(catalog.claims), catalog, partner=False), catalog, drug_type="rate_drug_type")
    joined = F.when(codes.is_unc(), 1).otherwise(F.coalesce(F.size("r_rows"), F.lit(0)))
    claims = L.distinct_claims(fills.select("correlation_id", "authorization_number", "cardholder_id", joined.alias("joined")))
    parts = int(catalog.spark.conf.get("spark.sql.shuffle.partitions"))
    counts = (attach_partner(claims, catalog).select("authorization_number", "joined").repartition(parts, "authorization_number")
              .groupBy("authorization_number")
              .agg(F.count("*").alias("rows_before"), F.sum("joined").cast("bigint").alias("rows_after")))
    status = F.when(F.col("rows_after") > F.col("rows_before"), F.lit("duplicated")).otherwise(F.lit("lost"))
    return (counts.filter(F.col("rows_before") != F.col("rows_after"))
            .select("authorization_number", "rows_before", "rows_after", status.alias("status")))


def rate_coverage_check(catalog: Catalog, period: Period, chain_code: str, chain_name: str) -> DataFrame:
    """BIN, drug type and basis combinations on the chain's claims missing from its rate card."""
    df = L.fill_rows(catalog.claims).filter(in_period(F.col("valid_from"), period) & ~codes.is_unc())
    df = L.distinct_claims(at_chain(df, catalog, chain_code=chain_code))
    df = attach_drug(df, catalog, ("multi_source_code",))
    combos = (df.select("bin_number", brand_or_generic(generic_by_msc()).alias("drug_type"),
                        codes.basis_name().alias("basis"))
              .groupBy("bin_number", "drug_type", "basis").agg(F.count(F.lit(1)).alias("claims")))
    card = (catalog.chain_rates.filter(codes.norm_name("chain_name") == chain_name.strip().lower())
            .select(F.col("bin_number").alias("__bin"), F.col("drug_type").alias("__dt"),
                    F.col("price_basis").alias("__pb")).distinct())
    cond = ((combos["bin_number"] == card["__bin"]) & (combos["drug_type"] == card["__dt"])
            & (combos["basis"] == card["__pb"]))
    return combos.join(small_side(catalog, "chain_rates", card), cond, "left_anti")


def price_basis_audit(catalog: Catalog, period: Period) -> DataFrame:
    df = L.distinct_claims(L.fill_rows(catalog.claims).filter(in_period(F.col("valid_from"), period)))
    df = attach_prices(df, catalog, codes.DIRECT_BIN, cols=("awp", "nadac"))
    df = df.select("correlation_id", codes.basis_name().alias("billed_basis"),
                   recon_basis_nadac_or_awp().alias("recon_basis"))
    return df.filter(~F.col("billed_basis").eqNullSafe(F.col("recon_basis")))


# --- state-aware rates ---------------------------------------------------------------------

STATE_BASES = {"03": "AWP", "07": "MAC"}


def with_state_rate(df: DataFrame, catalog: Catalog) -> DataFrame:
    """Rate by chain with a state-specific row overriding the blank-state row.

    Only AWP and MAC claims can match; MAC rows must also cover the days supply. Dates are
    half-open. Every claim stays once; no candidate leaves the rate null.
    """
    def applies(r: Column) -> Column:
        covered = (r["r_ds_from"] <= codes.days_supply()) & (codes.days_supply() <= r["r_ds_to"])
        return ((F.col("state_basis") != "MAC") | covered) & ((r["r_state"] == "") | (r["r_state"] == F.col("state_abbreviation")))

    def order(r: Column) -> list[Column]:
        return [F.when(r["r_state"] == "", 1).otherwise(0), -F.coalesce(r["r_target_rate"], F.lit(0)), -F.coalesce(r["r_dfer_target_rate"], F.lit(0)), r["r_state"]]

    rated = best_rate(df.withColumn("state_basis", codes.basis_name(names=STATE_BASES)), catalog, order, keep_unmatched=True,
                      drug_type="rate_drug_type", basis="state_basis", inclusive_end=False, with_days_supply=False, extra=applies)
    return rated.select(*df.columns, *[F.col(f"r_best.r_{c}").alias(name) for c, name in (
        ("target_rate", "target_rate"), ("dfer_target_rate", "dfer_target_rate"), ("state", "rate_state"))])


def state_rate_input(df: DataFrame, catalog: Catalog) -> DataFrame:
    missing = [c for c in ("chain_code", "chain_name", "state_abbreviation") if c not in df.columns]
    if missing:
        df = attach_pharmacy(df, catalog, missing)
    df = attach_drug(df, catalog, ("multi_source_code",))
    return df.withColumn("rate_drug_type", brand_or_generic(generic_by_msc()))


def state_override_rate(catalog: Catalog) -> DataFrame:
    df = state_rate_input(L.distinct_claims(L.fill_rows(catalog.claims)), catalog)
    return with_state_rate(df, catalog).select("correlation_id", "target_rate", "dfer_target_rate", "rate_state")
