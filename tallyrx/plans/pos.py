"""Point-of-sale payout statements from the daily feed."""

from __future__ import annotations

import calendar
import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyrx.functions.dates import Period, noon_of
from tallyrx.functions.money import dec, total
from tallyrx.operators.sizing import broadcast_if_bounded
from tallyrx.sources.pos_feed import pos_config_load, pos_feed_ingest

PROFIT_SHARE = "0.45"


def same_period_pair_cancellation(rows: DataFrame, *by: str) -> DataFrame:
    """Drop fills and their reversals that both arrive in one period's feed; ``by`` tells periods apart."""
    paid, revs = rows.filter(F.col("claim_status") == "PAID"), rows.filter(F.col("claim_status") != "PAID")
    reversed_ids = rows.filter(F.col("claim_status") == "REVERSED").select(F.col("claim_reference_id").alias("claim_id"), *by)
    paid_ids = paid.select(F.col("claim_id").alias("claim_reference_id"), *by)
    return (paid.join(reversed_ids, ["claim_id", *by], "left_anti")
            .unionByName(revs.join(paid_ids, ["claim_reference_id", *by], "left_anti")))


def band_candidates(rows: DataFrame, config: DataFrame) -> DataFrame:
    """Every configuration band a claim falls in (ndc, channel, date, quantity, days supply)."""
    cfg = broadcast_if_bounded(pos_config_load(config).select(
        *[F.col(c).alias(f"c_{c}") for c in pos_config_load(config).columns]))
    t = noon_of(F.col("fill_date"))
    cond = [rows["ndc"] == cfg["c_ndc"], rows["channel"] == cfg["c_brand_channel_name"],
            cfg["c_valid_from"] <= t, t < cfg["c_valid_to"],
            cfg["c_min_quantity"] <= rows["drug_quantity"], rows["drug_quantity"] <= cfg["c_max_quantity"],
            cfg["c_min_ds"] <= rows["drug_days_supply"], rows["drug_days_supply"] <= cfg["c_max_ds"]]
    return rows.join(cfg, cond, "left")


def band_match(rows: DataFrame, config: DataFrame) -> DataFrame:
    """One row per claim with its match count; band fields only for exactly one match."""
    cand = band_candidates(rows, config)
    keep = [c for c in rows.columns if c != "claim_id"]
    one = F.col("matches") == 1
    g = cand.groupBy("claim_id").agg(
        *[F.first(c).alias(c) for c in keep],
        F.count("c_ndc").alias("matches"),
        F.max("c_payout_type").alias("__pt"), F.max("c_price_per_unit").alias("__ppu"),
        F.max("c_payout_price").alias("__pp"), F.max("c_default_quantity").alias("__dq"))
    return (g.withColumn("payout_type", F.when(one, F.col("__pt")))
             .withColumn("price_per_unit", F.when(one, F.col("__ppu")).cast("decimal(18,6)"))
             .withColumn("payout_price", F.when(one, F.col("__pp")))
             .withColumn("default_quantity", F.when(one, F.col("__dq")))
             .drop("__pt", "__ppu", "__pp", "__dq"))


def pos_config_band_match(rows: DataFrame, config: DataFrame) -> DataFrame:
    return band_match(rows, config).select("claim_id", "matches", "payout_type", "price_per_unit")


def unmatched_claims(rows: DataFrame, config: DataFrame) -> DataFrame:
    """Side table: claims with zero or several configuration matches (left off the statement)."""
    return band_match(rows, config).filter(F.col("matches") != 1).select(
        "claim_id", "claim_status", "ndc", "channel", "fill_date", "drug_quantity", "drug_days_supply", "matches")


def profit() -> "F.Column":
    qty = F.coalesce(F.col("drug_quantity"), F.lit(0))
    # The price of one unit, not rounded before it is multiplied.
    unit = F.coalesce(F.col("payout_price") / F.when(F.col("default_quantity") != 0, F.col("default_quantity")), F.lit(0))
    copay = F.coalesce(F.col("copay_amount"), F.lit(0))
    return (F.when(F.col("payout_type") == "buydown_price", copay - qty * unit)
            .when(F.col("payout_type") == "fixed_buydown", copay - F.col("payout_price"))
            .otherwise(qty * unit - F.abs(F.coalesce(F.col("plan_pay"), F.lit(0)))))


def pos_schedule_statement(rows: DataFrame, config: DataFrame, *by: str, share: str = PROFIT_SHARE) -> DataFrame:
    """Per schedule (within ``by``): fills, reversals, net, signed plan pay and a signed share of profit."""
    kept = band_match(same_period_pair_cancellation(rows, *by), config).filter(F.col("matches") == 1)
    sign = F.when(F.col("claim_status") == "PAID", F.lit(1)).otherwise(F.lit(-1))
    kept = kept.withColumn("sign", sign)
    return (kept.groupBy(*by, "schedule")
            .agg(F.count(F.when(F.col("sign") == 1, 1)).alias("fills"),
                 F.count(F.when(F.col("sign") == -1, 1)).alias("reversals"),
                 F.coalesce(F.sum("sign"), F.lit(0)).cast("bigint").alias("net_claims"),
                 total(F.col("sign") * F.coalesce(F.col("plan_pay"), F.lit(0))).alias("plan_pay"),
                 F.round(dec(share) * F.coalesce(F.sum(F.col("sign") * profit()), F.lit(0)), 2)
                  .cast("decimal(18,2)").alias("share")))


def statement_due_dates(period: Period) -> dict[str, dt.date]:
    """When a half-month statement is due: the 15th of the next month for a first half, the
    last day of the next month for a second half; schedule B profit twelve months later."""
    y, m = (period.end.year + (period.end.month == 12), period.end.month % 12 + 1)
    due = dt.date(y, m, 15) if period.start.day == 1 else dt.date(y, m, calendar.monthrange(y, m)[1])
    later_y = due.year + 1
    later = due.replace(year=later_y, day=min(due.day, calendar.monthrange(later_y, due.month)[1]))
    return {"A": due, "B": due, "B_profit": later}


def ingest(catalog, period: Period, require_complete: bool = True) -> DataFrame:
    return pos_feed_ingest(catalog.pos_feed, period, require_complete)
