"""Claims whose pharmacy, drug or price lookup is missing or ambiguous at the date of service."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyrx.functions.money import fee_dollars, total
from tallyrx.operators.enrich import is_small, price_list_of, service_noon
from tallyrx.operators.ledger import distinct_claims, fill_rows, without_test_claims
from tallyrx.operators.temporal import aggregate_versions, as_of_join, salted
from tallyrx.sources.tables import Catalog

#: Each history with the claim column that looks its key up, and its own name for it.
LOOKUPS = {"pharmacy_history": ("npi", "npi"), "drug_history": ("product_id", "ndc"), "drug_attributes": ("product_id", "ndc"),
           "price_history": ("product_id", "ndc")}
LOOKED_UP = ["lookup", "price_list", "key"]


def lookups(catalog: Catalog) -> DataFrame:
    """Four rows per claim: the key that each history is asked for, and the time. Only prices have a list, others leave it blank."""
    asked = [F.struct(F.lit(table).alias("lookup"), (price_list_of() if table == "price_history" else F.lit("")).alias("price_list"),
                      F.col(column).alias("key")) for table, (column, _) in LOOKUPS.items()]
    claims = distinct_claims(without_test_claims(fill_rows(catalog.claims)))
    return claims.select("correlation_id", service_noon().alias("at"), fee_dollars().alias("fee"), F.inline(F.array(*asked)))


def with_faults(asked: DataFrame, catalog: Catalog) -> DataFrame:
    """Rows of lookups (``lookup``, ``price_list``, ``key``, ``at``) that fail, each with its ``fault``.

    'unknown key': the history has no row for the key; 'gap': none holds at the time; 'conflict': several
    hold and differ. Repeated versions change nothing.
    """
    versions = None
    for table, (_, key) in LOOKUPS.items():
        rows = catalog.table(table)
        told = [c for c in rows.columns if c not in (key, "price_bin", "valid_from", "valid_to")]
        part = rows.select(F.lit(table).alias("lookup"), (F.col("price_bin") if table == "price_history" else F.lit("")).alias("price_list"),
                           F.col(key).alias("key"), "valid_from", "valid_to", F.to_json(F.struct(*told)).alias("told"))
        versions = part if versions is None else versions.unionByName(part)
    small = all(is_small(catalog, table) for table in LOOKUPS)
    segments = aggregate_versions(versions, LOOKED_UP, [(F.min("told") != F.max("told")).alias("differ")], small=small)
    found = as_of_join(asked, F.broadcast(segments) if small else salted(segments), [(c, c) for c in LOOKED_UP], F.col("at"))
    failed = found.filter("differ is null or differ")
    known = versions.select(*LOOKED_UP).distinct().withColumn("known", F.lit(True))
    fault = F.when(F.col("known").isNull(), "unknown key").when(F.col("differ").isNull(), "gap").otherwise("conflict")
    return failed.join(known, LOOKED_UP, "left").withColumn("fault", fault).drop("known", "differ")


def history_fault_impact(catalog: Catalog) -> DataFrame:
    """Per history and fault: distinct keys, claims, and the administration fees that hang on them."""
    # A busy pharmacy or drug is looked up once a day, whatever its number of claims.
    days = lookups(catalog).groupBy(*LOOKED_UP, "at").agg(F.count("*").alias("claims"), F.sum("fee").alias("fee"))
    return (with_faults(days, catalog).groupBy("lookup", "fault")
            .agg(F.count_distinct("key").alias("keys"), F.sum("claims").alias("claims"), total(F.col("fee")).alias("fee")))


def history_fault_claims(catalog: Catalog) -> DataFrame:
    """The claims behind :func:`history_fault_impact`, once per lookup that fails."""
    return with_faults(lookups(catalog), catalog).select("correlation_id", "lookup", "fault", "key", "fee")
