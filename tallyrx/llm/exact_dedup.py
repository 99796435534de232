"""Exact duplicates by deterministic block naming.

Every text is cut into blocks of a fixed number of characters. Distinct blocks get distinct
integer names: the block's 64-bit hash, and its rank among the sorted blocks that share that
hash. Adjacent names are then paired and the pairs named the same way, level by level, until one
name is left per document. Two texts have the same identity (number of blocks and last name)
exactly when they are equal, whatever the hash function does.

Only the first level moves text, once, and equal blocks merge before they are shuffled.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyrx.llm.columns import materialize, whole_text

BLOCK_CHARS = 4096


def normalized(text: Column) -> Column:
    """The text with every run of white space replaced by one space."""
    return F.regexp_replace(text, r"[ \t-\r]+", " ")


def with_names(rows: DataFrame, value: str, hash_of: Callable[[Column], Column] = F.xxhash64) -> DataFrame:
    """Replace ``value`` by ``name`` (hash, rank), equal exactly where the values are equal."""
    hashed = rows.withColumn("hash", hash_of(F.col(value)))
    shared = materialize(hashed.groupBy("hash").agg(F.min(value).alias("low"), F.max(value).alias("high"))
                         .filter("low <> high").select("hash"))
    if shared.isEmpty():
        ranked = hashed.withColumn("rank", F.lit(0))
    else:
        several = hashed.join(shared, "hash", "left_semi").select("hash", value).distinct()
        ranks = several.withColumn("rank", F.row_number().over(Window.partitionBy("hash").orderBy(value)))
        ranked = hashed.join(ranks, ["hash", value], "left").withColumn("rank", F.coalesce("rank", F.lit(0)))
    return ranked.withColumn("name", F.struct("hash", "rank")).drop(value, "hash", "rank")


def identities(docs: DataFrame, id_col: str, text_col: str, block_chars: int = BLOCK_CHARS,
               hash_of: Callable[[Column], Column] = F.xxhash64) -> DataFrame:
    """One row per distinct (id, text): id, text_sha256, blocks, name and rows (how often it occurs)."""
    texts = docs.select(F.col(id_col).alias("id"), normalized(whole_text(text_col)).alias("text"))
    pieces = F.regexp_extract_all("text", F.lit(f"(?s).{{1,{block_chars}}}"), F.lit(0))
    cut = texts.select("id", F.sha2("text", 256).alias("text_sha256"), pieces.alias("pieces"))
    blocks = cut.select("id", "text_sha256", F.size("pieces").alias("blocks"),
                        F.posexplode_outer("pieces").alias("at", "block"))
    blocks = blocks.withColumns({"at": F.coalesce("at", F.lit(0)), "block": F.coalesce("block", F.lit(""))})
    names = materialize(with_names(blocks, "block", hash_of).withColumn("rows", F.lit(1).cast("bigint")))
    largest = names.agg(F.max("blocks")).first()[0] or 0
    finished, width = names.filter("blocks <= 1"), 1
    while width < largest:
        even = F.col("at") % 2 == 0
        pairs = (names.filter(F.col("blocks") > width)
                 .groupBy("id", "text_sha256", "blocks", F.floor(F.col("at") / 2).cast("int").alias("next"))
                 .agg(F.struct(F.max(F.when(even, F.col("name"))).alias("left"),
                               F.max(F.when(~even, F.col("name"))).alias("right")).alias("pair"),
                      F.sum(F.when(even, F.col("rows")).otherwise(0)).alias("rows"))
                 .withColumnRenamed("next", "at"))
        names, width = materialize(with_names(materialize(pairs), "pair", hash_of)), width * 2
        finished = finished.unionByName(names.filter(F.col("blocks") <= width))
    return finished.groupBy("id", "text_sha256", "blocks", "name").agg(F.sum("rows").alias("rows"))


def find_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                block_chars: int = BLOCK_CHARS, hash_of: Callable[[Column], Column] = F.xxhash64) -> DataFrame:
    """For every row of ``docs``: its id, keep_id, group_size, kept and text_sha256.

    Texts are equal when they are the same after runs of white space become one space; null
    counts as empty. Of equal texts the row with the smallest id stays. Where that id occurs
    more than once with the same text, one of its rows stays. Rows without an id stay only if no
    equal text has one, and then one of them does. An empty table gives an empty result.
    """
    named = materialize(identities(docs, id_col, text_col, block_chars, hash_of))
    groups = named.groupBy("blocks", "name").agg(F.min("id").alias("keep_id"), F.sum("rows").alias("group_size"))
    each = named.join(groups, ["blocks", "name"]).withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("rows"))))
    return each.select(F.col("id").alias(id_col), "keep_id", "group_size",
                       (F.col("id").eqNullSafe(F.col("keep_id")) & (F.col("copy") == 1)).alias("kept"), "text_sha256")


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay when only one of each group of equal texts is kept."""
    stay = find_copies(docs, id_col, text_col).filter("kept").select(F.col(id_col).alias("__id"), "text_sha256")
    keyed = docs.withColumn("__sha256", F.sha2(normalized(whole_text(text_col)), 256))
    same = keyed[id_col].eqNullSafe(stay["__id"]) & (keyed["__sha256"] == stay["text_sha256"])
    return keyed.join(stay, same, "left_semi").dropDuplicates([id_col, "__sha256"]).drop("__sha256")
