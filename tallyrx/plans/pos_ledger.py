"""What the point-of-sale programme owes for each half-month, when it is due and what is still outstanding.

Two stored tables under one root, partitioned by half-month, carry the history: ``past_fills``, one
row per filled claim, to which later reversals refer, and ``statements``. A new half-month reads its own
feed folders only. Settling a half-month again replaces its own partitions with the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrx.functions.dates import Period
from tallyrx.functions.money import total
from tallyrx.plans.pos import pos_schedule_statement
from tallyrx.plans.pos_readiness import half_month, half_month_end
from tallyrx.session import checkpoint_dir
from tallyrx.sources.pos_feed import folder_date, period_rows, schedule_of
from tallyrx.sources.sinks import write_partitions, written_rows

STATEMENTS = ("schedule A", "schedule B", "pharmacy")
PAST_FILLS = "claim_id string, known_date date, period_start date"


def feed_rows(feed: DataFrame, period: Period | None = None) -> DataFrame:
    """Feed rows, one per claim id, with folder day, half-month, schedule and fill date; all or those of ``period``."""
    if period:
        rows = period_rows(feed, period)
    else:
        rows = feed.dropDuplicates(["claim_id"]).withColumn("schedule", schedule_of()).withColumn("fill_date", F.to_date("date_filled", "yyyyMMdd"))
    return rows.withColumn("folder", folder_date()).withColumn("period_start", half_month(F.date_sub("folder", 1)))


def store_fills(rows: DataFrame, root: str) -> None:
    """Add the fills among ``rows`` to the stored ones. A claim stays in the half-month that delivered it first."""
    fills = rows.filter("claim_status = 'PAID'").select("claim_id", F.col("fill_date").alias("known_date"), "period_start")
    stored = written_rows(rows.sparkSession, root, PAST_FILLS).select("claim_id", F.col("period_start").alias("before"))
    known = (fills["claim_id"] == stored["claim_id"]) & (stored["before"] < fills["period_start"])
    write_partitions(fills.join(stored, known, "left_anti"), root, ["period_start"])


def with_known_dates(rows: DataFrame, fills: DataFrame) -> DataFrame:
    """Reversals take the fill date of their fill, if it was delivered by the end of their own half-month."""
    fills = fills.select(F.col("claim_id").alias("fill_id"), "known_date", F.col("period_start").alias("fill_period"))
    reversed_fill = ((F.col("claim_status") == "REVERSED") & (F.col("claim_reference_id") == F.col("fill_id"))
                     & (F.col("fill_period") <= F.col("period_start")))
    return (rows.join(fills, reversed_fill, "left").withColumn("fill_date", F.coalesce("known_date", "fill_date"))
            .drop("fill_id", "known_date", "fill_period"))


def statements(rows: DataFrame, config: DataFrame) -> DataFrame:
    """Three statements per half-month of ``rows``: a profit share per schedule, and what the pharmacies' plans pay."""
    lines = pos_schedule_statement(rows, config, "period_start").filter(F.col("schedule").isin("A", "B"))
    line = lambda statement, amount: F.struct(statement.alias("statement"), "fills", "reversals", F.col(amount).alias("amount"))
    lines = lines.select("period_start", F.inline(F.array(
        line(F.concat(F.lit("schedule "), "schedule"), "share"), line(F.lit("pharmacy"), "plan_pay"))))
    periods = rows.groupBy("period_start").agg(F.collect_set("folder").alias("folders"))  # at most 16 days each
    nothing = F.lit(0).cast("bigint")
    zeros = periods.select("period_start", F.explode(F.array(*map(F.lit, STATEMENTS))).alias("statement"),
                           nothing.alias("fills"), nothing.alias("reversals"), F.lit(0).cast("decimal(18,2)").alias("amount"))
    end = half_month_end(F.col("period_start"))
    next_month = F.add_months("period_end", 1)
    due = (F.when(F.col("statement") == "schedule B", F.add_months("period_end", 12))
           .when(F.dayofmonth("period_end") == 15, next_month).otherwise(F.last_day(next_month)))
    missing = F.size(F.array_except(F.sequence(F.date_add("period_start", 1), F.date_add("period_end", 1)), "folders"))
    return (lines.unionByName(zeros).groupBy("period_start", "statement")
            .agg(F.sum("fills").alias("fills"), F.sum("reversals").alias("reversals"), total(F.col("amount")).alias("amount"))
            .join(periods, "period_start").withColumn("period_end", end)
            .select("period_start", "period_end", "statement", "fills", "reversals", "amount", due.alias("due_date"), missing.alias("missing_days")))


def settle(feed: DataFrame, config: DataFrame, root: str, period: Period | None = None) -> None:
    """Store the fills and statements of all half-months of the feed, or of those in ``period`` alone."""
    checkpoint_dir(feed.sparkSession)
    rows = feed_rows(feed, period).checkpoint()
    store_fills(rows, f"{root}/past_fills")
    fills = written_rows(feed.sparkSession, f"{root}/past_fills", PAST_FILLS)
    write_partitions(statements(with_known_dates(rows, fills), config), f"{root}/statements", ["period_start"])


def payment_ledger(spark: SparkSession, root: str) -> DataFrame:
    """All stored statements. ``outstanding`` adds up those of the same kind, up to this half-month, that fall due after its end."""
    stored = spark.read.parquet(f"{root}/statements")  # three rows per half-month
    open_ones = stored.select(F.col("statement").alias("kind"), F.col("period_start").alias("since"), F.col("due_date").alias("due"), F.col("amount").alias("owed"))
    still_open = (F.col("statement") == F.col("kind")) & (F.col("since") <= F.col("period_start")) & (F.col("due") > F.col("period_end"))
    columns = ["period_start", "period_end", "statement", "fills", "reversals", "amount", "due_date"]
    return (stored.join(open_ones, still_open, "left").groupBy(*columns, "missing_days").agg(total(F.col("owed")).alias("outstanding"))
            .select(*columns, "outstanding", "missing_days"))
