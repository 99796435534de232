"""Running numbers and running balances that never gather one key into one task.

Both are cumulative sums in a global order per key (a "leg" of a ledger, a card). Each key's
rows are cut into chunks, a column that never decreases along the order (the second or hour
of the event time). Rows are summed inside their (key, chunk); chunk totals, one small row
per key and chunk, give each chunk its offset. A key with a third of all rows is therefore
spread over the thousands of chunks it spans, and every use of the chunks sees the same cut
because a chunk is a pure function of the row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def ordered_row_number(df: DataFrame, group: str, order: Sequence[str], alias: str = "row_number",
                       chunk: Column | None = None) -> DataFrame:
    """``row_number()`` over ``group`` ordered by ``order`` (which must be unique per group).

    ``chunk`` defaults to the second of the first ordering column (a timestamp).
    """
    chunk = chunk if chunk is not None else F.date_trunc("second", F.col(order[0]))
    counted = keyed_running_sum(df.withColumn("__one", F.lit(1)), group, order, "__one", chunk, alias)
    return counted.drop("__one")


def keyed_running_sum(df: DataFrame, key: str, order: Sequence[str], value: str, chunk: Column,
                      alias: str = "running_sum") -> DataFrame:
    """Running sum of ``value`` per ``key`` in ``order``, computed chunk by chunk.

    ``chunk`` must be non-decreasing in ``order`` within a key (e.g. the hour of the event
    time).
    """
    with_chunk = df.withColumn("__chunk", chunk)
    chunk_totals = with_chunk.groupBy(key, "__chunk").agg(F.sum(value).alias("__chunk_sum"))
    before = Window.partitionBy(key).orderBy("__chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = chunk_totals.select(F.col(key).alias("__k"), F.col("__chunk").alias("__c"),
                                  F.coalesce(F.sum("__chunk_sum").over(before), F.lit(0)).alias("__offset"))
    joined = with_chunk.join(offsets, with_chunk[key].eqNullSafe(offsets["__k"])
                             & (with_chunk["__chunk"] == offsets["__c"]))
    inside = Window.partitionBy(key, "__chunk").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return (joined.withColumn(alias, (F.col("__offset") + F.sum(value).over(inside)).cast("bigint"))
                  .drop("__chunk", "__k", "__c", "__offset"))
