"""The claim lifetime table, kept current from a stream of fill and reversal events.

Events of one claim meet in a streaming aggregation with state per claim, whichever comes first and
however late. Both halves of a lifetime are minimums (a fill is the same in all its copies, and of
several reversals the earliest counts), so neither order nor repetition changes the result.

State is kept for every claim, since a reversal may always still come. It lies in RocksDB, on the
executors' disks and in the checkpoint folder rather than in their memory.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrx.functions.dates import ts_lit
from tallyrx.streaming.files import keep_batches, read_stream

OPEN_END = dt.datetime(2300, 1, 1)


def pair_events(claims: DataFrame) -> DataFrame:
    """One row per claim: its ``fill`` (null while only a reversal has come) and ``reversed_at``.

    Fills are B1 rows. Reversals are B2 rows not answered with status S; one that names no fill stays on
    its own, under its own id.
    """
    fill = F.col("transaction_code") == "B1"
    reversal = (F.col("transaction_code") == "B2") & ~F.coalesce(F.col("transaction_response_status") == "S", F.lit(False))
    claim = F.when(fill, F.col("correlation_id")).otherwise(F.coalesce("fill_correlation_id", "correlation_id"))
    return (claims.filter(fill | reversal).groupBy(claim.alias("claim"))
            .agg(F.min(F.when(fill, F.struct("authorization_number", "valid_from", "valid_to"))).alias("fill"),
                 F.min(F.when(reversal, F.col("valid_from"))).alias("reversed_at")))


def run_lifetimes(spark: SparkSession, folder: str, checkpoint: str, output: str,
                  max_files: int | None = None) -> None:
    """Take in every claims file not yet seen; ``output`` gets the claims that each batch changed."""
    keep_batches(pair_events(read_stream(spark, "claims", folder, max_files)), "update", checkpoint, output)


def _current(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.parquet(output).groupBy("claim").agg(F.min("fill").alias("fill"), F.min("reversed_at").alias("reversed_at"))


def check_result(valid_to: Column, reversed_at: Column) -> Column:
    """How the reversal event compares with the end that the fill row itself records."""
    open_ended = valid_to == ts_lit(OPEN_END)
    return (F.when(reversed_at.isNull(), F.when(open_ended, "agrees").otherwise("event missing"))
            .when(reversed_at == valid_to, "agrees").when(open_ended, "still open").otherwise("other time"))


def lifetimes(spark: SparkSession, output: str) -> DataFrame:
    """Every fill that has come so far, with its reversal time and how that compares with its record."""
    return _current(spark, output).filter("fill is not null").select(
        F.col("claim").alias("correlation_id"), "fill.authorization_number", F.col("fill.valid_from").alias("paid_at"), "reversed_at",
        check_result(F.col("fill.valid_to"), F.col("reversed_at")).alias("check_result"))


def waiting_reversals(spark: SparkSession, output: str) -> DataFrame:
    """Reversals whose fill has not come: the fill's id (the reversal's own if it names none) and the earliest time."""
    return _current(spark, output).filter("fill is null").select(F.col("claim").alias("correlation_id"), "reversed_at")
