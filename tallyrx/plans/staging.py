"""Staging and multi-period jobs: clean extracts, dimension slices and restartable backfills."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyrx.functions.dates import Period, date_lit, in_period, ts_lit
from tallyrx.functions.money import fee_dollars
from tallyrx.operators import ledger as L
from tallyrx.operators.enrich import attach_pharmacy
from tallyrx.plans.common import at_chain
from tallyrx.sources.sinks import finished_values, write_partitions, write_staged_claims
from tallyrx.sources.tables import SCHEMAS, Catalog

MONEY_CENTS = ("total_paid_response", "ingredient_cost_paid_resp", "dispensing_fee_paid_resp",
               "usual_and_customary_charge")


def stage_claims_extract(catalog: Catalog, chain_code: str, period: Period) -> DataFrame:
    """One chain's cleaned claims for a period: period fills and prior-period reversals."""
    led = L.signed_ledger(catalog.claims, period, dedupe=False)
    led = L.distinct_claims(at_chain(led, catalog, chain_code=chain_code))
    return led.select(
        "authorization_number", "rx_id", "correlation_id", "npi", "chain_code", "bin_number", "product_id",
        "claim_date_of_service", "valid_from", "valid_to",
        F.coalesce("days_supply", F.lit(30)).cast("int").alias("days_supply"),
        F.coalesce("quantity_dispensed", F.lit(0)).cast("decimal(12,4)").alias("quantity_dispensed"),
        F.col("basis_of_reimbursement_determination_resp").alias("basis_code"),
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in MONEY_CENTS],
        F.when(F.col("sign") == 1, F.lit("fill")).otherwise(F.lit("reversal")).alias("leg"),
        date_lit(period.start).alias("period_start"))


def run_stage_claims(catalog: Catalog, chain_code: str, period: Period, root: str) -> None:
    """Write the extract partitioned by chain and period; fails when it is empty."""
    write_staged_claims(stage_claims_extract(catalog, chain_code, period), root)


def service_date_bounds(catalog: Catalog, period: Period) -> tuple[dt.date | None, dt.date | None]:
    """Earliest and latest service date of fills paid or reversed in the period (one row)."""
    touched = L.fill_rows(catalog.claims).filter(in_period(F.col("valid_from"), period)
                                                | in_period(F.col("valid_to"), period))
    row = touched.agg(F.min("claim_date_of_service"), F.max("claim_date_of_service")).first()
    return row[0], row[1]


def slice_versions(dim: DataFrame, lo: dt.date | None, hi: dt.date | None) -> DataFrame:
    """Versions a claim served between ``lo`` and ``hi`` can touch (one day of margin each side)."""
    if lo is None:
        return dim.filter(F.lit(False))
    return dim.filter((F.col("valid_to") > ts_lit(lo - dt.timedelta(days=1)))
                      & (F.col("valid_from") < ts_lit(hi + dt.timedelta(days=1)))).distinct()


def stage_price_slice(catalog: Catalog, period: Period) -> DataFrame:
    lo, hi = service_date_bounds(catalog, period)
    return slice_versions(catalog.price_history, lo, hi).select(*SCHEMAS["price_history"].fieldNames())


SLICED_TABLES = ("price_history", "drug_history", "drug_lists", "pharmacy_history")


def run_stage_slices(catalog: Catalog, period: Period, root: str) -> dict[str, str]:
    """Write the sliced dimensions as Parquet under ``<root>/period_start=<S>/<table>``."""
    lo, hi = service_date_bounds(catalog, period)
    out = {}
    for name in SLICED_TABLES:
        path = f"{root.rstrip('/')}/period_start={period.start.isoformat()}/{name}"
        slice_versions(catalog.table(name), lo, hi).write.mode("overwrite").parquet(path)
        out[name] = path
    return out


def month_events(catalog: Catalog, first: dt.date, last: dt.date) -> DataFrame:
    """Each fill's billing events: a fill in its payment month if alive past it, and a
    reversal in the month of ``valid_to`` if paid before that month. One pass, all months."""
    fills = L.distinct_claims(L.without_test_claims(L.fill_rows(catalog.claims)))
    fills = attach_pharmacy(fills, catalog, ("chain_code",))
    pay_month = F.trunc(F.to_date("valid_from"), "month")
    rev_month = F.trunc(F.to_date("valid_to"), "month")
    alive = F.col("valid_to") >= F.add_months(pay_month, 1).cast("timestamp_ntz")
    reversed_later = (F.col("valid_to") < ts_lit(dt.datetime(2300, 1, 1))) & (F.col("valid_from") < rev_month.cast("timestamp_ntz"))
    fee = fee_dollars()
    ev = F.array(
        F.struct(pay_month.alias("month_start"), F.lit(1).alias("sign"), alive.alias("happens"), fee.alias("fee")),
        F.struct(rev_month.alias("month_start"), F.lit(-1).alias("sign"), reversed_later.alias("happens"), fee.alias("fee")))
    events = fills.select("chain_code", F.inline(ev)).filter(F.col("happens"))
    return events.filter(F.col("month_start").between(date_lit(first), date_lit(last)))


def multi_period_backfill(catalog: Catalog, first_month: dt.date, last_month: dt.date) -> DataFrame:
    """Fills, reversals and net fee per month and chain for every month of a range."""
    ev = month_events(catalog, first_month.replace(day=1), last_month.replace(day=1))
    return (ev.groupBy("month_start", "chain_code")
            .agg(F.count(F.when(F.col("sign") == 1, 1)).alias("fills"),
                 F.count(F.when(F.col("sign") == -1, 1)).alias("reversals"),
                 F.sum("sign").cast("bigint").alias("net_claims"),
                 F.coalesce(F.sum(F.col("sign") * F.col("fee")), F.lit(0)).cast("decimal(18,2)").alias("net_fee")))


def run_backfill(catalog: Catalog, first_month: dt.date, last_month: dt.date, root: str) -> list[dt.date]:
    """Bill the months of the range not yet written under ``root``, one partition per month.

    Finished months are never rewritten, so a rerun after a stop completes the rest and
    leaves earlier output untouched. Returns the months written by this run.
    """
    done = finished_values(catalog.spark, root, "month_start")
    months, m = [], first_month.replace(day=1)
    while m <= last_month:
        if m not in done:
            months.append(m)
        m = (m.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    if not months:
        return []
    table = multi_period_backfill(catalog, first_month, last_month).filter(
        F.col("month_start").isin(*[date_lit(x) for x in months]))
    write_partitions(table, root, ["month_start"])
    return months
