"""Claim enrichment: pharmacy, drug, price list, drug lists, cardholder and processing fee.

Each ``attach_*`` adds columns to a claim frame without changing its row count (left joins
to resolved, disjoint segments). The probe defaults to noon of the date of service.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyrx.functions.codes import DIRECT_BIN, PORTAL_BIN
from tallyrx.functions.dates import noon_of, ts_lit
from tallyrx.operators.temporal import aggregate_versions, as_of_join, resolve_versions, salted
from tallyrx.sources.tables import Catalog

PHARMACY_COLS = ("chain_code", "chain_name", "state_abbreviation", "ncpdp", "is_in_network")
DRUG_COLS = ("multi_source_code", "name_type_code", "is_otc", "nadac_is_generic", "drug_name")
PRICE_COLS = ("awp", "wac", "nadac", "gpi_nadac")
PRICE_LISTS = (DIRECT_BIN, PORTAL_BIN)
# A dimension with at most this many rows is broadcast to the claims; its resolved segments
# are at most twice as many rows, of a few narrow columns. Larger dimensions are joined by a
# sort-merge join on the key and a salt, whose skewed partitions adaptive execution splits.
BROADCAST_MAX_ROWS = 500_000


DIMENSIONS = ("pharmacy_history", "drug_history", "price_history", "drug_lists", "drug_attributes", "cardholders", "chain_rates",
              "pharmacy_price_groups", "price_group_drugs")


def _dimension_bounds(catalog: Catalog) -> dict[str, bool]:
    """Which dimensions hold at most ``BROADCAST_MAX_ROWS`` rows, checked in one Spark job.

    Each table contributes at most ``BROADCAST_MAX_ROWS + 1`` rows to the count.
    """
    counts = None
    for name in DIMENSIONS:
        part = (catalog.table(name).select(F.lit(1).alias("one")).limit(BROADCAST_MAX_ROWS + 1)
                .agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table"), "rows"))
        counts = part if counts is None else counts.unionByName(part)
    return {r["table"]: r["rows"] <= BROADCAST_MAX_ROWS for r in counts.collect()}


def _bounds(catalog: Catalog) -> dict[str, bool]:
    """Dimension bounds, checked once per catalog, so a table that was rewritten since is checked again."""
    return catalog.memo("dimension_bounds", lambda: _dimension_bounds(catalog))


def small_side(catalog: Catalog, table: str, df: DataFrame) -> DataFrame:
    """``df`` (derived from ``table``) marked for broadcast when ``table`` is proven small."""
    return F.broadcast(df) if _bounds(catalog).get(table, False) else df


def segment_side(catalog: Catalog, table: str, segments: DataFrame) -> DataFrame:
    """Resolved segments of ``table`` for a point-in-time join: broadcast when the table is proven
    small, else salted so that busy keys can be split."""
    return F.broadcast(segments) if is_small(catalog, table) else salted(segments)


def is_small(catalog: Catalog, table: str) -> bool:
    """Whether ``table`` is proven to hold at most ``BROADCAST_MAX_ROWS`` rows."""
    return _bounds(catalog).get(table, False)


def service_noon() -> Column:
    return noon_of(F.col("claim_date_of_service"))


def pharmacy_segments(catalog: Catalog, cols: Sequence[str] = PHARMACY_COLS) -> DataFrame:
    """Pharmacy versions resolved per NPI; ties broken by the smallest chain code."""
    return resolve_versions(catalog.pharmacy_history, ["npi"], list(cols),
                            tie_break=[F.col("chain_code").asc()], small=is_small(catalog, "pharmacy_history"))


def attach_pharmacy(claims: DataFrame, catalog: Catalog, cols: Sequence[str] = PHARMACY_COLS,
                    probe: Column | None = None, how: str = "left",
                    segments: DataFrame | None = None) -> DataFrame:
    seg = segments if segments is not None else pharmacy_segments(catalog, cols)
    seg = segment_side(catalog, "pharmacy_history", seg.select("npi", "seg_from", "seg_to", *cols))
    return as_of_join(claims, seg, [("npi", "npi")],
                      probe if probe is not None else service_noon(), how)


def drug_segments(catalog: Catalog, cols: Sequence[str] = DRUG_COLS) -> DataFrame:
    return resolve_versions(catalog.drug_history, ["ndc"], list(cols), small=is_small(catalog, "drug_history"))


def attach_drug(claims: DataFrame, catalog: Catalog, cols: Sequence[str] = DRUG_COLS,
                probe: Column | None = None) -> DataFrame:
    return as_of_join(claims, segment_side(catalog, "drug_history", drug_segments(catalog, cols)), [("product_id", "ndc")],
                      probe if probe is not None else service_noon())


def attach_dea_class(claims: DataFrame, catalog: Catalog, probe: Column | None = None) -> DataFrame:
    """``dea_class`` of the drug at the probe: ``2``, ``3-5`` or ``non-controlled``."""
    seg = resolve_versions(catalog.table("drug_attributes"), ["ndc"], ["dea_class_code"], small=is_small(catalog, "drug_attributes"))
    joined = as_of_join(claims, segment_side(catalog, "drug_attributes", seg), [("product_id", "ndc")],
                        probe if probe is not None else service_noon())
    code = F.col("dea_class_code")
    return joined.withColumn("dea_class", F.when(code == "2", "2").when(code.isin("3", "4", "5"), "3-5")
                             .otherwise("non-controlled")).drop("dea_class_code")


def price_segments(catalog: Catalog, cols: Sequence[str] = PRICE_COLS) -> DataFrame:
    return resolve_versions(catalog.price_history, ["price_bin", "ndc"], list(cols),
                            small=is_small(catalog, "price_history"))


def price_list_of(bin_col: str = "bin_number") -> Column:
    """The price list a claim is priced from: its own BIN if that BIN has a list, else the direct list."""
    b = F.col(bin_col)
    return F.when(b.isin(*PRICE_LISTS), b).otherwise(F.lit(DIRECT_BIN))


def attach_prices(claims: DataFrame, catalog: Catalog, price_list: Column | str = DIRECT_BIN,
                  cols: Sequence[str] = PRICE_COLS, probe: Column | None = None,
                  prefix: str = "") -> DataFrame:
    """Unit list prices from ``price_list`` (a BIN literal or a per-claim column)."""
    seg = price_segments(catalog, cols)
    if prefix:
        seg = seg.select("price_bin", "ndc", "seg_from", "seg_to",
                         *[F.col(c).alias(prefix + c) for c in cols])
    plist = F.lit(price_list) if isinstance(price_list, str) else price_list
    seg = segment_side(catalog, "price_history", seg)
    return as_of_join(claims, seg, [(plist, "price_bin"), ("product_id", "ndc")],
                      probe if probe is not None else service_noon())


def list_segments(catalog: Catalog, list_name: str, aggs: Sequence[Column] | None = None) -> DataFrame:
    """Where a drug is on ``list_name``; repeated entries collapse into one segment."""
    entries = catalog.drug_lists.filter(F.col("list_name") == F.lit(list_name))
    return aggregate_versions(entries, ["ndc"], aggs or [F.lit(True).alias("on_list")],
                              small=is_small(catalog, "drug_lists"))


def attach_list_flag(claims: DataFrame, catalog: Catalog, list_name: str, alias: str,
                     gate: Column | None = None, probe: Column | None = None) -> DataFrame:
    """Boolean ``alias``: the drug is on ``list_name`` at the probe (and ``gate`` holds)."""
    seg = segment_side(catalog, "drug_lists",
                     list_segments(catalog, list_name).withColumnRenamed("on_list", f"__on_{alias}"))
    joined = as_of_join(claims, seg, [("product_id", "ndc")],
                        probe if probe is not None else service_noon())
    flag = F.coalesce(F.col(f"__on_{alias}"), F.lit(False))
    if gate is not None:
        flag = flag & F.coalesce(gate, F.lit(False))
    return joined.withColumn(alias, flag).drop(f"__on_{alias}")


def clean_reason(col: Column) -> Column:
    """An exclusion reason without its leading chain code (three letters or digits and '-')."""
    return F.trim(F.regexp_replace(col, r"^[A-Za-z0-9]{3}-", ""))


def attach_exclusion_reason(claims: DataFrame, catalog: Catalog, alias: str = "exclusion_reason",
                            probe: Column | None = None) -> DataFrame:
    """The cleaned reason of the 'excluded' list entry at the probe (smallest if several)."""
    seg = segment_side(catalog, "drug_lists",
                     list_segments(catalog, "excluded", [F.min(clean_reason(F.col("reason"))).alias(alias)]))
    return as_of_join(claims, seg, [("product_id", "ndc")],
                      probe if probe is not None else service_noon())


def attach_partner(claims: DataFrame, catalog: Catalog, how: str = "left") -> DataFrame:
    """The marketing partner of the claim's cardholder (as issued, not normalised)."""
    holders = small_side(catalog, "cardholders", catalog.cardholders.select(
        F.col("cardholder_id").alias("__ch"), F.col("partner").alias("cardholder_partner"),
        F.col("created_date").alias("card_created")))
    return (claims.join(holders, claims["cardholder_id"] == holders["__ch"], how).drop("__ch"))


def fee_lookup(catalog: Catalog) -> DataFrame:
    """Processing fees per (rx_id, valid_from); the largest value where a key repeats."""
    return (catalog.processing_fees.groupBy("rx_id", "valid_from")
            .agg(F.max("pbm_fee").alias("pbm_fee"), F.max("erx_fee").alias("erx_fee"),
                 F.max("processor_fee").alias("processor_fee")))


def attach_processing_fee(claims: DataFrame, catalog: Catalog,
                          cols: Sequence[str] = ("processor_fee",), paid_before=None) -> DataFrame:
    """Processing fees of each claim's payment, matched on ``(rx_id, valid_from)``.

    ``paid_before`` (a timestamp) promises that every claim was paid before it; the fee scan
    then skips later payments through a pushed filter, instead of aggregating the whole table.
    """
    fees = fee_lookup(catalog)
    if paid_before is not None:
        fees = fees.filter(F.col("valid_from") < ts_lit(paid_before))
    fees = fees.select(F.col("rx_id").alias("__rx"), F.col("valid_from").alias("__vf"), *cols)
    cond = (claims["rx_id"] == fees["__rx"]) & (claims["valid_from"] == fees["__vf"])
    return claims.join(fees, cond, "left").drop("__rx", "__vf")
