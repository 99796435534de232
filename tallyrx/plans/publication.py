"""A month's invoices of every chain, checked one by one and published in one run.

All chains share one ledger and one job per table written. An invoice whose lines disagree with its
claim detail is withheld; the others go out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyrx.functions.dates import Period, date_lit
from tallyrx.functions.money import total
from tallyrx.plans.claims import invoice_terms
from tallyrx.plans.invoices import claim_detail, invoice_lines, main_invoice_ledger
from tallyrx.session import checkpoint_dir
from tallyrx.sources.tables import Catalog


def all_invoices(catalog: Catalog, period: Period) -> tuple[DataFrame, DataFrame]:
    """Invoice lines and claim detail of every chain. The ledger is written once to the checkpoint folder,
    so what is checked is what goes out."""
    checkpoint_dir(catalog.spark)
    ledger = main_invoice_ledger(catalog, period).filter("chain_code is not null").checkpoint()
    return invoice_lines(ledger, "chain_code"), claim_detail(ledger, "chain_code")


def verdicts(lines: DataFrame, detail: DataFrame, period: Period) -> DataFrame:
    """One row per chain: its totals, invoice date and number, and whether lines and detail agree.

    Withheld are invoices with another net count than fills less reversals, with a fill before the
    period, or with an amount that is off by a cent or more. A side without the chain counts as zeros.
    """
    fill = F.col("transaction_label") == "B1"
    billed = lines.groupBy("chain_code").agg(F.count("*").alias("lines"), F.sum("net_claims").alias("net_claims"),
                                             total(F.col("ingredient_cost")).alias("ingredient_cost"), total(F.col("fee")).alias("fee"))
    behind = detail.groupBy("chain_code").agg(
        F.count(F.when(fill, 1)).alias("fills"), F.count(F.when(~fill, 1)).alias("reversals"),
        F.count(F.when(fill & (F.col("fill_date") < date_lit(period.start)), 1)).alias("early"),
        total(F.col("ingredient_cost")).alias("detail_cost"), total(F.col("fee")).alias("detail_fee"))
    both = billed.join(behind, "chain_code", "full").na.fill(0)
    off = lambda a, b: F.abs(F.col(a) - F.col(b)) >= F.lit("0.01").cast("decimal(3,2)")
    wrong = ((F.col("net_claims") != F.col("fills") - F.col("reversals")) | (F.col("early") > 0)
             | off("ingredient_cost", "detail_cost") | off("fee", "detail_fee"))
    return both.select("chain_code", "lines", "fills", "reversals", "net_claims", "ingredient_cost", "fee",
                       *invoice_terms(date_lit(period.end)), F.when(wrong, "withheld").otherwise("published").alias("status"))


def publish(lines: DataFrame, detail: DataFrame, period: Period, root: str) -> DataFrame:
    """Write the invoices that agree with their detail, and return all chains' verdicts.

    ``<root>/invoice`` and ``<root>/claim_detail`` get CSV files in a folder per chain and period; the
    detail starts with the newest fills, across files in the order of their names.
    """
    judged = verdicts(lines, detail, period).checkpoint()
    published = F.broadcast(judged.filter("status = 'published'").select("chain_code"))  # one row per chain
    for name, rows, order in (("invoice", lines, [F.col("drug_type")]), ("claim_detail", detail, [F.desc("fill_date"), F.col("correlation_id")])):
        (rows.join(published, "chain_code", "left_semi").withColumn("period_start", date_lit(period.start))
         .orderBy("chain_code", *order).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("header", True)
         .partitionBy("chain_code", "period_start").csv(f"{root.rstrip('/')}/{name}"))
    return judged


def invoice_publication_run(catalog: Catalog, period: Period, root: str) -> DataFrame:
    """Bill every chain for ``period`` and publish under ``root`` what ties out."""
    return publish(*all_invoices(catalog, period), period, root)
