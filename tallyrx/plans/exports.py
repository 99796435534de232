"""Claim detail for each chain in the columns it expects.

Layouts are rows of data: what heads a column, and the detail columns whose values it shows. All
recipients share one pass over the claims.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyrx.functions.dates import Period
from tallyrx.plans.invoices import claim_detail, main_invoice_ledger
from tallyrx.session import checkpoint_dir
from tallyrx.sources.sinks import write_report
from tallyrx.sources.tables import Catalog


class Field(NamedTuple):
    """One column of a recipient's file. Several sources are joined by '+'; ``formula`` writes ="..." so that
    spreadsheets keep leading zeros."""

    chain_code: str
    heading: str
    sources: tuple[str, ...]
    formula: bool = False


LAYOUTS = (
    Field("C22", "Claim Authorization ID", ("authorization_number",)),
    Field("C22", "Fill Date", ("claim_date_of_service",)),
    Field("C22", "Adjudication Date", ("fill_date",)),
    Field("C22", "NDC", ("ndc",)),
    Field("C22", "Administration Fee", ("fee",)),
    Field("G40", "Fill date", ("fill_date",)),
    Field("G40", "Reversal date", ("reversal_date",)),
    Field("G40", "Claim authorization number", ("authorization_number",), formula=True),
    Field("G40", "NDC", ("ndc",), formula=True),
    Field("G40", "Administration Fee", ("fee",)),
    Field("H09", "BIN+PCN+GROUP", ("bin_number", "process_control_number", "group_id")),
    Field("H09", "NPI", ("npi",)),
    Field("H09", "Claim Authorization Number", ("authorization_number",), formula=True),
    Field("H09", "Reversal date", ("reversal_date",)),
)
#: Detail columns that a layout may show. Card numbers identify patients and never leave.
SHOWN = ("authorization_number", "correlation_id", "npi", "ndc", "claim_date_of_service", "fill_date", "reversal_date", "transaction_label",
         "drug_type", "ingredient_cost", "fee", "bin_number", "process_control_number", "group_id")


class RefusedLayout(ValueError):
    """A layout asks for a column that recipients may not see, or that the detail lacks."""


def by_chain(layouts: Sequence[Field]) -> dict[str, list[Field]]:
    """Each chain's fields in their order; refuses layouts with columns outside ``SHOWN``."""
    refused = sorted({source for field in layouts for source in field.sources} - set(SHOWN))
    if refused:
        raise RefusedLayout(f"layouts may not show {', '.join(refused)}")
    chains: dict[str, list[Field]] = {}
    for field in layouts:
        chains.setdefault(field.chain_code, []).append(field)
    return chains


def shown(field: Field) -> Column:
    """A field's text: nulls are empty, dates yyyy-MM-dd."""
    text = F.concat_ws("+", *[F.coalesce(F.col(source).cast("string"), F.lit("")) for source in field.sources])
    return F.concat(F.lit('="'), text, F.lit('"')) if field.formula else text


def recipient_claim_export(catalog: Catalog, period: Period, layouts: Sequence[Field] = LAYOUTS) -> DataFrame:
    """The claim detail of all chains that have a layout, each row with its headings and fields."""
    chains = by_chain(layouts)
    detail = claim_detail(main_invoice_ledger(catalog, period, list(chains)), "chain_code", "bin_number", "process_control_number", "group_id")

    def of_chain(value) -> Column:
        cases = [F.when(F.col("chain_code") == chain, F.array(*map(value, fields))) for chain, fields in chains.items()]
        return F.coalesce(*cases)

    return detail.select("chain_code", "correlation_id", of_chain(lambda field: F.lit(field.heading)).alias("headings"), of_chain(shown).alias("fields"))


def write_exports(catalog: Catalog, period: Period, root: str, layouts: Sequence[Field] = LAYOUTS) -> DataFrame:
    """Write each recipient's CSV files, with its headings, to its own folder for the period; returns all rows written."""
    checkpoint_dir(catalog.spark)
    rows = recipient_claim_export(catalog, period, layouts).checkpoint()
    for chain, fields in by_chain(layouts).items():
        table = rows.filter(F.col("chain_code") == chain).select(*[F.col("fields")[n].alias(field.heading) for n, field in enumerate(fields)])
        write_report(table, root, chain, "claim_export", period, escape='"', emptyValue="")
    return rows
