"""Shards of near equal bytes by k-d tree partitioning of the documents' metadata.

Every node of the tree is split at its weighted median, the point with half the node's bytes on
either side, along the metadata dimension in which it is widest. Each level takes two passes of sums:
one over fixed steps of every dimension, which gives the widest one and the step that holds the
median, and one by row hash inside that step, which also divides any number of equal values. Only
sums and the tree itself, one row per node, leave the tasks that read the metadata.
"""

from __future__ import annotations

import json
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tallyrx.llm.columns import materialize
from tallyrx.operators.running import ordered_row_number

STEPS = 4096
#: Nodes whose sums are worked on in one task.
NODES_PER_TASK = 64


def _gathered(sums: DataFrame, nodes: int) -> DataFrame:
    """Sums per node, in few tasks: a node has at most ``STEPS`` of them per dimension."""
    return sums.coalesce(math.ceil(nodes / NODES_PER_TASK))


def _cut_steps(placed: DataFrame, dims: list[str], nodes: int) -> DataFrame:
    """Per node its widest dimension (``axis``), the first step there that brings the running bytes to half
    (``cut_step``), the bytes ``before`` that step, and ``half``."""
    steps = F.inline(F.array(*[F.struct(F.lit(axis).alias("axis"), F.col(d).alias("step")) for axis, d in enumerate(dims)]))
    sums = _gathered(placed.select("node", "size", steps).groupBy("node", "axis", "step").agg(F.sum("size").alias("size")), nodes)
    along = Window.partitionBy("node", "axis")
    sums = sums.select("*", F.sum("size").over(along.orderBy("step")).alias("after"), (F.sum("size").over(along) / 2).alias("half"))
    cut = F.min(F.when(F.col("after") >= F.col("half"), F.struct(F.col("step").alias("cut_step"), (F.col("after") - F.col("size")).alias("before"), "half")))
    widths = sums.groupBy("node", "axis").agg((F.max("step") - F.min("step")).alias("width"), cut.alias("cut"))
    return (widths.groupBy("node").agg(F.max(F.struct("width", (-F.col("axis")).alias("first"), "cut")).alias("best"))
            .select("node", (-F.col("best.first")).alias("axis"), "best.cut.*"))


def _cut_ties(placed: DataFrame, cuts: DataFrame, dims: list[str], nodes: int) -> DataFrame:
    """``cuts`` with ``cut_tie``, the last row hash of the cut step that belongs to the left side. The hash that
    holds the median goes to the side that it brings nearer to a half."""
    inside = with_step(placed, cuts, dims).filter("step = cut_step")
    sums = _gathered(inside.groupBy("node", "axis", "cut_step", "before", "half", "tie").agg(F.sum("size").alias("size")), nodes)
    after = F.col("before") + F.sum("size").over(Window.partitionBy("node", "axis", "cut_step", "before", "half").orderBy("tie"))
    sums = sums.withColumn("after", after).filter("after >= half")
    over = (F.col("after") + F.col("after") - F.col("size")) > 2 * F.col("half")
    return (sums.groupBy("node", "axis", "cut_step", "before", "half").agg(F.min(F.struct("tie", over.cast("int").alias("over"))).alias("cut"))
            .select("node", "axis", "cut_step", (F.col("cut.tie") - F.col("cut.over")).alias("cut_tie")))


def _known(rows: DataFrame) -> DataFrame:
    """One row per node of the tree, so no more than there are shards; kept as text in the plan and broadcast."""
    text = json.dumps([row.asDict() for row in rows.collect()])
    kept = F.from_json(F.lit(text), ArrayType(rows.schema))
    return F.broadcast(rows.sparkSession.range(1).select(F.inline(kept)))


def with_step(placed: DataFrame, cuts: DataFrame, dims: list[str]) -> DataFrame:
    return placed.join(cuts, "node").withColumn("step", F.get(F.array(*dims), F.col("axis")))


def kd_shards(docs: DataFrame, id_col: str, size_col: str, dimensions: dict[str, Column], target_bytes: int | None = None,
              shards: int | None = None) -> DataFrame:
    """``docs`` with ``shard`` and ``slot``, the row's place in its shard from 0 without gaps.

    ``docs`` holds metadata, not texts: an id, a size and what the numeric ``dimensions`` are made
    of (null counts as 0). The tree is split until its leaves reach ``target_bytes``, or into
    ``shards`` leaves, a power of two. Rows with the same id and size are told apart by nothing and
    may change places; a row without an id is treated like any other. Few or no rows leave shards
    empty.
    """
    dims = [f"d{number}" for number in range(len(dimensions))]
    values = [F.coalesce(value.cast("double"), F.lit(0.0)).alias(d) for d, value in zip(dims, dimensions.values())]
    rows = materialize(docs.drop("shard", "slot").select(F.struct("*").alias("row"), F.col(size_col).alias("size"), F.lit(0).alias("node"),
                                                         F.xxhash64(id_col, size_col).alias("hash"), *values))
    whole = rows.agg(F.sum("size").alias("bytes"), *[F.struct(F.min(d), F.max(d)).alias(d) for d in dims]).first()
    leaves = shards or max(1, math.ceil((whole["bytes"] or 0) / target_bytes))
    for d in dims:
        low, high = (bound or 0.0 for bound in whole[d])
        rows = rows.withColumn(d, F.floor((F.col(d) - low) / ((high - low) or 1.0) * (STEPS - 1)).cast("int"))
    placed = rows.withColumn("tie", F.shiftrightunsigned("hash", 52).cast("int"))
    for level in range(math.ceil(math.log2(leaves))):
        cuts = _known(_cut_steps(placed, dims, 2**level))
        cuts = _known(_cut_ties(placed, cuts, dims, 2**level))
        right = (F.col("step") > F.col("cut_step")) | ((F.col("step") == F.col("cut_step")) & (F.col("tie") > F.col("cut_tie")))
        placed = (with_step(placed, cuts, dims).withColumn("node", F.col("node") * 2 + right.cast("int"))
                  .select(*placed.columns))
    numbered = ordered_row_number(placed, "node", ["hash"], "slot", F.shiftright("hash", 52))
    return numbered.select("row.*", F.col("node").alias("shard"), (F.col("slot") - 1).alias("slot"))
