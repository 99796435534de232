"""Which half-months of the point-of-sale feed can be billed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyrx.sources.pos_feed import folder_date


def half_month(day: Column) -> Column:
    """The first day of the half-month that holds ``day``: the 1st or the 16th."""
    return F.date_add(F.trunc(day, "month"), F.when(F.dayofmonth(day) > 15, 15).otherwise(0))


def half_month_end(start: Column) -> Column:
    return F.when(F.dayofmonth(start) == 1, F.date_add(start, 14)).otherwise(F.last_day(start))


def pos_period_readiness(feed: DataFrame) -> DataFrame:
    """One row per half-month from the feed's first to its last, empty ones included.

    A folder belongs to the half-month of the day before it. A half-month is ready once none of its
    folder days is missing. Also counted are rows delivered more than once and reversals whose fill
    had not been delivered by the half-month's last folder, in this or any earlier half-month.
    """
    rows = feed.select("claim_id", "claim_status", "claim_reference_id", folder_date().alias("folder"))
    # Copies of a row collapse in the tasks that read them.
    rows = (rows.groupBy("claim_id").agg(F.count("*").alias("copies"), F.min(F.struct("folder", "claim_status", "claim_reference_id")).alias("row"))
            .select("claim_id", "copies", "row.*").withColumn("period_start", half_month(F.date_sub("folder", 1))))
    fills = rows.filter("claim_status = 'PAID'").select(F.col("claim_id").alias("fill_id"), F.col("folder").alias("fill_folder"))
    last_folder = F.date_add(half_month_end(F.col("period_start")), 1)
    reversals = rows.filter("claim_status = 'REVERSED'").join(fills, F.col("claim_reference_id") == F.col("fill_id"), "left")
    unmatched = reversals.filter(F.col("fill_folder").isNull() | (F.col("fill_folder") > last_folder))
    counts = rows.groupBy("period_start").agg(
        F.count("*").alias("feed_rows"), F.sum(F.col("copies") - 1).alias("repeated_rows"), F.collect_set("folder").alias("folders"))
    counts = counts.join(unmatched.groupBy("period_start").agg(F.count("*").alias("unmatched_reversals")), "period_start", "left")
    # Two rows per month from here on.
    months = counts.agg(F.min("period_start").alias("first"), F.max("period_start").alias("last")).filter("first is not null")
    month = F.explode(F.sequence(F.trunc("first", "month"), F.trunc("last", "month"), F.expr("interval 1 month")))
    calendar = (months.select("first", "last", month.alias("month")).select("first", "last", F.explode(F.array("month", F.date_add("month", 15))).alias("period_start"))
                .filter("period_start between first and last").select("period_start", half_month_end(F.col("period_start")).alias("period_end")))
    expected = F.sequence(F.date_add("period_start", 1), F.date_add("period_end", 1))
    missing = F.array_except(expected, F.coalesce("folders", F.array().cast("array<date>")))
    number = lambda name: F.coalesce(name, F.lit(0)).cast("bigint").alias(name)
    return (calendar.join(counts, "period_start", "left")
            .select("period_start", "period_end", missing.alias("missing_days"), number("feed_rows"), number("repeated_rows"), number("unmatched_reversals"))
            .withColumn("ready", F.size("missing_days") == 0))
