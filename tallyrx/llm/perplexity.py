"""Judge documents by how well a language model of trusted text predicts them.

The model is an interpolated modified Kneser-Ney model of runs of ORDER bytes, so it needs no
tokenizer and covers every language and script. All trusted texts are counted where they are read;
the counts are Spark tables that grow with the text. Documents are scored in blocks of a bounded
size: each block asks once for every run that it holds, joins with the counts price what was asked
for, and the prices return to their block, where each document's are summed. Neither counts nor
prices pass through the driver.

A document whose perplexity lies outside the range that trusted documents of its language keep is
rejected: above it are symbols, shouting and broken text, below it text that repeats itself.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructType

from tallyrx.llm.columns import materialize, shuffles_freed, whole_text
from tallyrx.session import ship_package

ORDER = 4
#: Quantiles of trusted documents' scores between which a document of the same language is kept.
QUANTILES = (0.002, 0.995)
#: Texts fall into so many folds, each with a model of the trusted texts in the other folds.
FOLDS = 4
#: Limits are this much wider than the quantiles, since few documents may have set them.
SLACK = 1.1
#: With so many trusted documents a language's limits are halfway between its own and those that all languages give it.
FEW = 20
#: A score is drawn towards the trusted mean as if the text had so many more average bytes, since
#: few bytes say little.
PRIOR_BYTES = 100
#: Bytes of text that are scored together, and bytes whose runs are looked up at a time.
BLOCK_BYTES, PIECE_BYTES = 32_000_000, 1_000_000


def grams(text: str) -> np.ndarray:
    """A text's runs of ORDER bytes as big-endian numbers, as if line feeds stood before and after it."""
    padded = b"\n" * (ORDER - 1) + text.encode() + b"\n"
    return np.ndarray(len(padded) - ORDER + 1, ">u4", padded, strides=(1,))


def pieces(texts: Iterable[str]) -> Iterator[list[np.ndarray]]:
    """The grams of each text, in lists of about PIECE_BYTES."""
    piece, size = [], 0
    for text in texts:
        piece.append(grams(text))
        size += len(piece[-1])
        if size >= PIECE_BYTES:
            yield piece
            piece, size = [], 0
    if piece:
        yield piece


def count_grams(texts: DataFrame, fold: Column | None = None) -> DataFrame:
    """(gram, seen) over all of the column ``text``; each gram's number has its text's fold above its bytes."""
    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for number, part in batch.groupby("fold"):
                for piece in pieces(part["text"]):
                    found, seen = np.unique(np.concatenate(piece).astype(np.int64), return_counts=True)
                    yield pd.DataFrame({"gram": found + (int(number) << 8 * ORDER), "seen": seen})
    parts = texts.select("text", (F.lit(0) if fold is None else fold).cast("int").alias("fold"))
    return parts.mapInPandas(counted, "gram long, seen long").groupBy("gram").agg(F.sum("seen").alias("seen"))


def of_other_folds(counts: DataFrame) -> DataFrame:
    """For each fold, the counts of all other folds together."""
    own, gram = F.shiftright("gram", 8 * ORDER), F.col("gram") % 256 ** ORDER
    others = F.explode(F.filter(F.array(*[F.lit(fold).cast("long") for fold in range(FOLDS)]), lambda fold: fold != own)).alias("fold")
    return (counts.select(gram.alias("bytes"), "seen", others)
            .groupBy((F.col("fold") * 256 ** ORDER + F.col("bytes")).alias("gram")).agg(F.sum("seen").alias("seen")))


def discounts(counts: DataFrame) -> list[float]:
    """What is taken off grams seen once, twice and more often, from how many were seen one to four
    times; where one of these is missing the usual 0.5, 1 and 1.5 stand in."""
    n = counts.agg(*[F.count_if(F.col("seen") == times) for times in (1, 2, 3, 4)]).first()
    if not all(n):
        return [0.5, 1.0, 1.5]
    y = n[0] / (n[0] + 2 * n[1])
    return [min(max(k - (k + 1) * y * n[k] / n[k - 1], 0.05), k - 0.05) for k in (1, 2, 3)]


def chances(wanted: DataFrame, counts: DataFrame, order: int = ORDER) -> DataFrame:
    """(gram, chance): how likely the last byte of each wanted gram is after the others.

    What the discounts take off a context's grams is shared out by the chances of grams one byte
    shorter, which count by how many different bytes they follow. The fold above a gram's bytes is
    part of every context, so each fold has a model of its own.
    """
    if not order:
        return wanted.withColumn("chance", F.lit(1 / 256))
    counts = materialize(counts)
    once, twice, more = discounts(counts)
    context = F.shiftright("gram", 8).alias("context")
    shorter = (F.shiftright("gram", 8 * order) * 256 ** (order - 1) + F.col("gram") % 256 ** (order - 1)).alias("shorter")
    off = F.when(F.col("seen") == 1, once).when(F.col("seen") == 2, twice).otherwise(more)
    contexts = counts.groupBy(context).agg(F.sum("seen").alias("total"), F.sum(off).alias("freed"))
    below = chances(wanted.select(shorter.alias("gram")).distinct(), counts.groupBy(shorter.alias("gram")).agg(F.count("*").alias("seen")), order - 1)
    joined = (wanted.select("gram", context, shorter).join(counts.select("gram", (F.col("seen") - off).alias("own")), "gram", "left")
              .join(contexts, "context", "left").join(below.select(F.col("gram").alias("shorter"), F.col("chance").alias("rest")), "shorter"))
    return joined.select("gram", (F.coalesce(F.col("own") / F.col("total"), F.lit(0.0))
                                  + F.coalesce(F.col("freed") / F.col("total"), F.lit(1.0)) * F.col("rest")).alias("chance"))


def costs(docs: DataFrame, counts: DataFrame) -> DataFrame:
    """(id, lang, bits, bytes) for rows of (id, lang, text, fold): what each text costs under its fold's model."""
    size = docs.groupBy("fold").agg(F.sum(F.octet_length("text")).alias("size")).agg(F.max("size")).first()[0] or 0
    # A block holds texts of one fold, so that it asks for each run once.
    in_fold = F.pmod(F.xxhash64("id", "text"), F.lit(math.ceil(size / BLOCK_BYTES) or 1))
    blocks = docs.withColumn("block", in_fold * FOLDS + F.col("fold")).drop("fold")

    def held(block: pd.DataFrame) -> pd.DataFrame:
        found = [pd.unique(np.concatenate(piece).astype(np.int64)) for piece in pieces(block["text"])]
        number = int(block["block"].iloc[0])
        return pd.DataFrame({"block": number, "gram": pd.unique(np.concatenate(found)) + (number % FOLDS << 8 * ORDER)})

    def scored(block: pd.DataFrame, prices: pd.DataFrame) -> pd.DataFrame:
        place, price = pd.Index(prices["gram"] % 256 ** ORDER), prices["bits"].to_numpy()
        bits, sizes = [], []
        for piece in pieces(block["text"]):
            lengths = [len(x) for x in piece]
            each = price[place.get_indexer(np.concatenate(piece).astype(np.int64))]
            bits.append(np.add.reduceat(each, np.cumsum([0, *lengths[:-1]])))
            sizes += lengths
        return pd.DataFrame({"id": block["id"], "lang": block["lang"], "bits": np.concatenate(bits), "bytes": sizes})

    # Left in one plan with the scoring below, so that Spark shuffles the texts into blocks once.
    asked = blocks.groupBy("block").applyInPandas(held, "block long, gram long")
    wanted = materialize(count_grams(docs, F.col("fold")).select("gram"))
    priced = asked.join(chances(wanted, counts), "gram").select("block", "gram", (-F.log2("chance")).alias("bits"))
    result = StructType([docs.schema["id"], docs.schema["lang"]]).add("bits", DoubleType()).add("bytes", LongType())
    return blocks.groupBy("block").cogroup(priced.groupBy("block")).applyInPandas(scored, result)


def judge(docs: DataFrame, trusted_ids: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
          quantiles: tuple[float, float] = QUANTILES) -> DataFrame:
    """For every row of ``docs``: its id, language, perplexity (per byte), score and kept.

    ``trusted_ids`` holds the ids of trusted documents in its column ``id_col``. Every text is scored by
    a model of the trusted texts in other folds, so all trusted documents set the range of their language.
    The fewer it has, the more the range is drawn towards what all languages show. Null is a language
    like any other, and one without trusted documents takes the range of all. The score is the perplexity with short
    texts drawn to the mean. Where no trusted text sets any range, every document is kept. Null texts count as
    empty, repeated rows are judged alike.
    """
    ship_package(docs.sparkSession)
    trusted_ids = materialize(trusted_ids.select(F.col(id_col).alias("id")).distinct()).hint("shuffle_hash")
    texts = docs.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), whole_text(text_col).alias("text"))
    # By text, so that a copy of a text never trains the model that judges it.
    texts = texts.withColumn("fold", F.pmod(F.xxhash64("text"), F.lit(FOLDS)))
    with shuffles_freed(docs.sparkSession):  # texts move twice, to the trusted ids and into blocks
        counts = of_other_folds(count_grams(texts.join(trusted_ids, "id", "left_semi"), F.col("fold")))
        found = materialize(costs(texts, counts))
    # Without any trusted text in the other folds each byte costs 8 bits, which says nothing about the text.
    trusted = found.join(trusted_ids, "id", "left_semi").filter(F.col("bits") != 8 * F.col("bytes"))
    total_bits, total_bytes = trusted.agg(F.sum("bits"), F.sum("bytes")).first()
    mean = total_bits / total_bytes if total_bytes else 0.0
    score = F.pow(F.lit(2.0), (F.col("bits") + PRIOR_BYTES * mean) / (F.col("bytes") + PRIOR_BYTES))
    range_of = lambda value: F.percentile_approx(value, [*quantiles], 10_000)
    scored = trusted.withColumn("score", score)
    by_lang = scored.groupBy(F.col("lang").alias("of")).agg(
        range_of("score").alias("own"), F.percentile_approx("score", 0.5, 10_000).alias("middle"), F.count("*").alias("n"))
    same_lang = F.col("lang").eqNullSafe(F.col("of"))
    overall, spread = scored.join(by_lang, same_lang).agg(range_of("score"), range_of(F.col("score") / F.col("middle"))).first()
    overall, spread = overall or [0.0, float("inf")], spread or [1.0, 1.0]

    def limit(i: int, outer: Callable[..., Column]) -> Column:
        # Few documents don't show how far others of their language lie from them; all languages together do.
        own, usual = F.get("own", F.lit(i)), outer(F.col("middle") * spread[i], F.lit(overall[i]))
        drawn = (F.col("n") * own + FEW * usual) / (F.col("n") + FEW)
        return F.when(F.col("n").isNull(), overall[i]).otherwise(outer(own, drawn))

    judged = found.withColumn("score", score).join(by_lang, same_lang, "left")
    low, high = limit(0, F.least), limit(1, F.greatest)
    return judged.select(F.col("id").alias(id_col), F.col("lang").alias(lang_col), F.pow(F.lit(2.0), F.col("bits") / F.col("bytes")).alias("perplexity"),
                         "score", (low / SLACK).alias("least"), (high * SLACK).alias("most"), F.col("score").between(low / SLACK, high * SLACK).alias("kept"))


def drop_rejected(docs: DataFrame, trusted_ids: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The documents that the model keeps. Where rows share an id, one rejected row rejects them all; rows without an id stay."""
    rejected = judge(docs, trusted_ids, id_col, text_col, lang_col).filter(~F.col("kept")).select(id_col).distinct()
    return docs.join(rejected.hint("shuffle_hash"), id_col, "left_anti").select(docs.columns)
