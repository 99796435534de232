"""Mix sources to target weights by capped water-filling.

Each source asks for its weight's share of the whole. What a source would need beyond
``max_epochs`` passes over its data goes to the others in proportion to their weights, until no
source is above its cap: the water level is the same for all that aren't capped. A source's
target is then met by whole repetitions of all its documents and a seeded draw of documents for
the fractional one. Every decision depends on the document and its source's row in the plan
alone, so reruns agree.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyrx.llm.columns import WORD, materialize, whole_text
from tallyrx.operators.sizing import broadcast_if_bounded

WEIGHTS, MAX_EPOCHS, SEED = (5, 2, 1), 3, 20240229
#: Bits of the draw that number the slices in which a source's documents are first summed.
SLICE_BITS = 12


def draw(id_col: str, seed: int = SEED) -> Column:
    """A document's place in its source's random order: 0 to 2^63 - 1."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id_col)), 1)


def water_fill(sources: DataFrame, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Add ``target`` to rows of (source, source_size, weight), one per source.

    With sources in order of cap to weight, the level reached by taking all caps before a source
    off the whole is highest where the first uncapped source stands.
    """
    cap = F.col("source_size") * max_epochs
    filled = Window.orderBy(cap / F.col("weight"), "source")
    before, everything = filled.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(cap).over(before), F.lit(0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    level = F.max("level").over(everything)
    return (sources.withColumn("level", left / weight_left)
            .withColumn("target", F.least(cap.cast("double"), level * F.col("weight"))).drop("level"))


def _by_source(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
    """Join a few rows per source to ``left``; null is a source like any other."""
    right = broadcast_if_bounded(right.withColumnRenamed("source", "__of"))
    return left.join(right, left["source"].eqNullSafe(right["__of"]), how).drop("__of")


def mixing_plan(docs: DataFrame, id_col: str, source_col: str, size_col: str, weights: Sequence[int] = WEIGHTS,
                max_epochs: int = MAX_EPOCHS, seed: int = SEED) -> DataFrame:
    """One row per source: source_size, weight, target, whole (passes over all its documents),
    last_draw (documents drawn up to here are taken once more) and closing_draw (one more document,
    whose size comes nearest to what is then still missing).

    Sources take ``weights`` in turn by code point, null last.
    """
    rows = docs.select(F.col(source_col).alias("source"), F.col(size_col).alias("size"), draw(id_col, seed).alias("draw"))
    rows = materialize(rows.groupBy("source", "draw").agg(F.sum("size").alias("size")))
    sources = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    sources = sources.withColumn("weight", F.get(F.array(*map(F.lit, weights)), turn))
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    sources = materialize(water_fill(sources, max_epochs).withColumn("whole", passes.cast("int"))
                          .withColumn("extra", F.col("target") - F.col("whole") * F.col("source_size")))

    slices = rows.groupBy("source", F.shiftright("draw", 63 - SLICE_BITS).alias("slice")).agg(F.sum("size").alias("size"))
    so_far = Window.partitionBy("source").orderBy("slice")
    slices = slices.withColumn("after", F.sum("size").over(so_far))
    cut = (_by_source(slices, sources.select("source", "extra")).filter(F.col("after") > F.col("extra"))
           .groupBy("source").agg(F.min(F.struct("slice", (F.col("after") - F.col("size")).alias("before"), "extra")).alias("cut")))
    cut = materialize(cut.select("source", "cut.*"))
    inside = _by_source(rows, cut).filter(F.shiftright("draw", 63 - SLICE_BITS) == F.col("slice"))
    inside = inside.withColumn("after", F.col("before") + F.sum("size").over(Window.partitionBy("source").orderBy("draw")))
    fits = F.col("after") <= F.col("extra")
    ends = inside.groupBy("source").agg(F.max(F.when(fits, F.col("draw"))).alias("last"), F.max(F.when(fits, F.col("after"))).alias("reached"))
    ends = materialize(_by_source(cut, ends, "left").select(
        "source", F.coalesce("last", F.shiftleft(F.col("slice").cast("bigint"), 63 - SLICE_BITS) - 1).alias("last_draw"),
        (F.col("extra") - F.coalesce("reached", "before")).alias("missing")))
    off = F.abs(F.col("size") - F.col("missing"))
    closing = (_by_source(rows, ends).filter((F.col("draw") > F.col("last_draw")) & (off < F.col("missing")))
               .groupBy("source").agg(F.min(F.struct(off.alias("off"), "draw"))["draw"].alias("closing_draw")))
    plan = _by_source(_by_source(sources, ends.drop("missing"), "left"), closing, "left")
    return materialize(plan.drop("extra"))


def with_copies(docs: DataFrame, plan: DataFrame, id_col: str, source_col: str, seed: int = SEED) -> DataFrame:
    """``docs`` with ``copies``, how often the mix takes each, and its source's ``source_size`` and ``target``;
    columns of these names are replaced."""
    plan = plan.select(F.col("source").alias("__source"), "source_size", "target", F.col("whole").alias("__whole"),
                       F.col("last_draw").alias("__last"), F.col("closing_draw").alias("__closing"))
    again = (draw(id_col, seed) <= F.col("__last")) | draw(id_col, seed).eqNullSafe(F.col("__closing"))
    docs = docs.drop("source_size", "target", "copies")
    joined = docs.join(broadcast_if_bounded(plan), docs[source_col].eqNullSafe(plan["__source"]))
    return (joined.withColumn("copies", F.col("__whole") + F.coalesce(again, F.lit(False)).cast("int"))
            .drop("__source", "__whole", "__last", "__closing"))


def mix(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text", weights: Sequence[int] = WEIGHTS,
        max_epochs: int = MAX_EPOCHS, seed: int = SEED) -> DataFrame:
    """The rows of ``docs``, each as often as the mix takes it; sources are measured in words.

    Rows with the same id are taken equally often. A null source is a source; a null text has no
    words and is taken with its source's whole repetitions. An empty table stays empty.
    """
    sized = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                        F.regexp_count(whole_text(text_col), F.lit(WORD)).cast("bigint").alias("size"))
    plan = mixing_plan(sized, "id", "source", "size", weights, max_epochs, seed)
    copies = with_copies(sized.drop("size"), plan, "id", "source", seed).filter("copies > 0")
    return copies.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")
