"""Remove lines that several documents repeat.

Lines are exploded, normalised and hashed to 128 bits; a key found in enough documents loses its
lines in all but the first of them. What is dropped goes back to its document as a list of
positions, so each text moves once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyrx.llm.columns import WHITE_SPACE, ascii_lower, let, whole_text

MIN_CHARS, MIN_DOCS = 10, 2


def lines_of(text_col: str) -> Column:
    return F.split(whole_text(text_col), "\n", -1)


def line_key(line: Column) -> Column:
    """What makes two lines equal: the line without white space at its ends, A-Z lower-cased."""
    return ascii_lower(F.btrim(line, F.lit(WHITE_SPACE)))


def repeated_positions(docs: DataFrame, id_col: str, text_col: str, min_chars: int = MIN_CHARS,
                       min_docs: int = MIN_DOCS) -> DataFrame:
    """Per (id, text hash) that loses lines: the positions of those lines."""
    lines = (docs.filter(F.col(id_col).isNotNull())
             .select(F.col(id_col).alias("__id"), F.xxhash64(whole_text(text_col)).alias("__text"),
                     F.posexplode(lines_of(text_col)).alias("at", "line"))
             .withColumn("line", line_key(F.col("line"))).filter(F.char_length("line") >= min_chars)
             .select("__id", "__text", "at", F.xxhash64("line").alias("h1"), F.xxhash64(F.lit(1), "line").alias("h2")))
    found = (lines.select("h1", "h2", "__id").distinct().groupBy("h1", "h2")
             .agg(F.min("__id").alias("first_id"), F.count("*").alias("docs")).filter(F.col("docs") >= min_docs))
    return (lines.join(found, ["h1", "h2"]).filter(F.col("__id") != F.col("first_id"))
            .groupBy("__id", "__text").agg(F.collect_set("at").alias("__dropped")))


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS) -> DataFrame:
    """``docs`` with ``kept_text``, ``n_lines`` (before) and ``n_dropped``.

    Lines whose key has at least ``min_chars`` characters and occurs in at least ``min_docs``
    documents stay only in the document with the smallest id. A null or empty text is one empty
    line. Rows that share an id are one document. Rows without an id keep all their lines and
    don't count as documents that hold a line.
    """
    drops = repeated_positions(docs, id_col, text_col, min_chars, min_docs)
    joined = docs.join(drops, (docs[id_col] == drops["__id"]) & (F.xxhash64(whole_text(text_col)) == drops["__text"]), "left")
    dropped = F.coalesce(F.col("__dropped"), F.array().cast("array<int>"))
    kept = let(lines_of(text_col), lambda lines: F.array_join(F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), dropped), lambda at: F.get(lines, at)), "\n"))
    return joined.withColumns({
        "kept_text": F.when(F.col("__dropped").isNull(), whole_text(text_col)).otherwise(kept),
        "n_lines": (F.char_length(whole_text(text_col)) - F.char_length(F.translate(whole_text(text_col), "\n", "")) + 1).cast("bigint"),
        "n_dropped": F.size(dropped).cast("bigint")}).drop("__id", "__text", "__dropped")
