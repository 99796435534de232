"""Running daily totals of the point-of-sale feed, as a restartable Structured Streaming job.

New feed files are picked up as they land. The stream remembers each claim id and each day's totals, so
a row counts however late it comes, and a file delivered twice counts once. Every batch writes the whole
table of totals, two rows per day, under its own number; readers take the newest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrx.sources.pos_feed import schedule_of
from tallyrx.streaming.files import keep_batches, read_stream


def daily_totals(feed: DataFrame) -> DataFrame:
    """Totals per schedule and day; rows equal in ``claim_id`` are copies."""
    paid = F.col("claim_status") == "PAID"
    rev = F.col("claim_status") == "REVERSED"
    pay = F.coalesce(F.col("plan_pay"), F.lit(0))
    return (feed.dropDuplicates(["claim_id"])
            .groupBy(schedule_of().alias("schedule"), F.to_date("claim_timestamp").alias("day"))
            .agg(F.count(F.when(paid, 1)).alias("paid"), F.count(F.when(rev, 1)).alias("reversed"),
                 F.coalesce(F.sum(F.when(paid, pay).when(rev, -pay)), F.lit(0)).cast("decimal(18,2)").alias("plan_pay")))


def run_daily_totals(spark: SparkSession, folder: str, checkpoint: str, output: str,
                     max_files: int | None = None) -> None:
    """Process every feed file not yet seen, then stop."""
    keep_batches(daily_totals(read_stream(spark, "pos_feed", folder, max_files)), "complete", checkpoint, output)


def read_totals(spark: SparkSession, output: str) -> DataFrame:
    """The totals after the newest batch."""
    stored = spark.read.parquet(output)
    newest = stored.agg(F.max("batch")).first()[0]
    return stored.filter(F.col("batch") == F.lit(newest)).drop("batch")
