"""Near-duplicate groups from bottom-k sketches of one hash function.

A document is the set of its word shingles. Its sketch keeps the k smallest hash values. Two sets
of Jaccard similarity s agree on each of the smallest values of their union with probability s, so
similar documents retain the same values in a row. Inverted lists of runs of RUN retained values
bring them together: at similarity 0.8 a pair shares no run with probability 0.8^k, under one in a
million for k = 64, and never where a sketch holds the whole set, for which small sets also list
shorter runs.

Every list first pairs its members with its most central one, which shares most with all others, so
a group of n near copies costs n pairs, not n^2. A document that these links leave apart from others
of its lists may still have a partner there. Such documents meet by their rarest shingles: with a
fifth of its shingles and one more, the rarest first, each holds one that any similar document holds
among its own. Those that merely share a passage, or differ a little too much from all others, have
rarer shingles of their own and meet nobody. The union of two sketches estimates the similarity of a
pair and filters those clearly below the threshold; the exact similarity of the full sets decides
the rest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyrx.llm.columns import materialize, whole_text
from tallyrx.session import ship_package

WIDTH, PERCENT, RETAINED, RUN = 5, 80, 64, 4
#: Shorter runs, and the largest sets that need them: there the few shingles that differ can part the
#: shared ones into runs below RUN. With 12 of 15 in common three gaps may leave four runs of three.
SHORT_RUNS = {2: 8, 3: 15}
#: Five standard errors of an estimate from RETAINED values at a similarity of 0.8.
MARGIN = 0.25
#: See spare_lists().
SPARE = 3
_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


def shingles(text: str, width: int = WIDTH) -> np.ndarray:
    """The sorted, distinct 63-bit hash values of a text's runs of ``width`` words; of all words if it has fewer."""
    words = text.encode().translate(_LOWER).split()  # bytes.split() knows the ASCII white space only
    hashed = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    span = min(width, len(words))
    if not span:
        return hashed
    mixed = np.full(len(words) - span + 1, span, np.uint64)
    for start in range(span):
        mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + hashed[start:start + len(mixed)]
        mixed ^= mixed >> np.uint64(29)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    return np.unique((mixed ^ (mixed >> np.uint64(32))) >> np.uint64(1))


def sketch(text: Column, width: int, retained: int) -> Column:
    """n_shingles, the smallest values, and a 128-bit name of the whole set."""
    def sketched(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            sets = [shingles(x, width) for x in texts]
            yield pd.DataFrame({"n_shingles": [len(s) for s in sets], "least": [s[:retained].astype(np.int64) for s in sets],
                                "set_name": [xxhash.xxh3_128_digest(s.tobytes()) for s in sets]})
    sketched.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.DataFrame]}
    return F.pandas_udf(sketched, "n_shingles long, least array<long>, set_name binary")(text)


def similar(left: Column, right: Column, width: int, percent: int) -> Column:
    """Whether the full shingle sets of two texts have at least ``percent`` of their union in common."""
    def compared(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for lefts, rights in batches:
            out = []
            for a, b in zip(lefts, rights):
                a, b = shingles(a, width), shingles(b, width)
                both = len(np.intersect1d(a, b, assume_unique=True))
                out.append(0 < 100 * both >= percent * (len(a) + len(b) - both))
            yield pd.Series(out, dtype=bool)
    compared.__annotations__ = {"batches": Iterator[tuple[pd.Series, pd.Series]], "return": Iterator[pd.Series]}
    return F.pandas_udf(compared, "boolean")(left, right)


def rare_shingles(texts: DataFrame, width: int, percent: int) -> DataFrame:
    """(id, n, shingle, from_here): each document's rarest shingles that others of ``texts`` have too,
    enough of them that two documents with ``percent`` of their union in common share one.
    ``from_here`` is how many of the document's n shingles are no rarer, itself included.

    All documents rank shingles alike, by how many have them and then by value. Similar sets share at
    least ``percent`` of the larger one, so the first shared shingle comes no later than the place
    after all that may differ.
    """
    def whole(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([shingles(x, width).astype(np.int64) for x in batch])
    whole.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.Series]}
    sets = texts.select("id", F.pandas_udf(whole, "array<long>")("text").alias("shingles"))
    each = materialize(sets.select("id", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle")))
    # Shingles of one document alone come first and nobody shares them, so that their number is enough.
    shared = each.groupBy("shingle").agg(F.count("*").alias("holders")).filter("holders > 1")
    held = each.join(shared, "shingle")
    own = Window.partitionBy("id")
    alone = F.col("n") - F.count("*").over(own)
    place = alone + F.row_number().over(own.orderBy("holders", "shingle"))
    return held.select("id", "n", "shingle", (F.col("n") - place + 1).alias("from_here")).filter(F.col("from_here") * 100 >= F.col("n") * percent)


def inverted_lists(sketches: DataFrame) -> DataFrame:
    """(key, id, members, rank, spare, center) for the runs of retained values that several documents share.

    ``members`` is the length of the list, ``rank`` its place among the document's lists, longest first,
    and ``spare`` how many of these the document may leave out and still meet every similar one.
    """
    def runs(length: int) -> Column:
        parts = [F.slice("least", start + 1, F.greatest(F.size("least") - length + 1, F.lit(0))) for start in range(length)]
        return F.arrays_zip(*[part.alias(str(i)) for i, part in enumerate(parts)])

    keys = sketches.select("id", F.explode(runs(RUN)).alias("run")).select("id", F.xxhash64("run").alias("key"))
    for length, most in SHORT_RUNS.items():
        short = sketches.filter(F.col("n_shingles") <= most).select("id", F.explode(runs(length)).alias("run"))
        keys = keys.unionByName(short.select("id", F.xxhash64(F.lit(length), "run").alias("key")))
    shared = keys.groupBy("key").agg(F.count("*").alias("members")).filter("members > 1")
    lists = materialize(keys.join(shared, "key"))
    own = Window.partitionBy("id").orderBy(F.desc("members"), "key")
    lists = lists.withColumns({"rank": F.row_number().over(own), "central": F.sum("members").over(Window.partitionBy("id"))})
    center = lists.groupBy("key").agg(F.max_by("id", F.struct("central", F.negative("id"))).alias("center"))
    return lists.drop("central").join(center, "key").join(sketches.select("id", spare_lists().alias("spare")), "id")


def spare_lists() -> Column:
    """How many shared lists a document can do without.

    Of n values in a union of which a fifth differ, at least n / 5 - 3 runs of four are shared. Where
    the sketch holds only the least values, a pair at the threshold shares SPARE or fewer runs about
    once in ten thousand times.
    """
    return F.when(F.col("n_shingles") > RETAINED, SPARE).otherwise(F.greatest(F.lit(0), F.least(F.lit(SPARE), F.ceil(F.col("n_shingles") / 5) - 4))).cast("int")


def components(links: DataFrame) -> DataFrame:
    """(id, component_id): the smallest id that links (a, b) reach from each id.

    Alternates two steps until nothing changes: every node hands its smallest neighbour to its larger
    ones, then to its smaller ones. Only minima and links are shuffled, never a node's neighbours as
    a list.
    """
    edges = materialize(links.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).filter("high > low").distinct())
    state = None
    while (now := tuple(edges.agg(F.count("*"), F.sum(F.shiftright(F.xxhash64("high", "low"), 16))).first())) != state:
        state = now
        around = edges.unionByName(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
        least = around.groupBy("high").agg(F.least(F.min("low"), F.col("high")).alias("to"))
        larger = (around.join(least, "high").filter("low > high").select(F.col("low").alias("high"), F.col("to").alias("low")).distinct())
        least = larger.groupBy("high").agg(F.min("low").alias("to"))
        smaller = larger.join(least, "high")
        edges = materialize(smaller.select(F.col("low").alias("high"), F.col("to").alias("low"))
                            .unionByName(least.select("high", F.col("to").alias("low"))).filter("high > low").distinct())
    return edges.select(F.col("high").alias("id"), F.col("low").alias("component_id"))


def confirm(pairs: DataFrame, sketches: DataFrame, texts: DataFrame, width: int, percent: int, retained: int) -> DataFrame:
    """The pairs (a, b) that are similar: first by the sketch of their union, then by the full sets."""
    side = lambda name: sketches.select(F.col("id").alias(name), F.col("least").alias(f"least_{name}"))
    union = F.slice(F.sort_array(F.array_union("least_a", "least_b")), 1, retained)
    common = F.array_intersect(F.array_intersect("least_a", "least_b"), union)
    likely = (pairs.join(side("b"), "b").join(side("a"), "a")
              .filter(F.size(common) >= (percent / 100 - MARGIN) * F.size(union)).select("a", "b"))
    text = lambda name: texts.select(F.col("id").alias(name), F.col("text").alias(f"text_{name}"))
    compared = likely.join(text("b"), "b").join(text("a"), "a")
    return compared.filter(similar(F.col("text_a"), F.col("text_b"), width, percent)).select("a", "b").distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = WIDTH,
                    percent: int = PERCENT, retained: int = RETAINED) -> DataFrame:
    """For every row of ``docs``: its id, n_shingles, component_id (the smallest id that links reach) and kept.

    Documents are linked when ``percent`` of the union of their shingle sets is common to both. Texts
    without words are linked with nothing. Rows with the same id are one document, of which each row
    is reported. Rows without an id are linked with nothing, have no component and are kept.
    """
    ship_package(docs.sparkSession)
    text = whole_text(text_col)
    rows = materialize(docs.select(F.col(id_col).alias("id"), sketch(text, width, retained).alias("s")).select("id", "s.*"))
    known = rows.filter("id IS NOT NULL AND n_shingles > 0")
    # Equal sets are linked through the first document that has them; only that one goes on.
    equal = known.groupBy("set_name").agg(F.min("id").alias("first"))
    copies = known.join(equal, "set_name").filter("id > first").select(F.col("first").alias("a"), F.col("id").alias("b"))
    sketches = materialize(known.join(equal, "set_name").filter("id = first").dropDuplicates(["set_name"]).select("id", "n_shingles", "least"))
    lists = materialize(inverted_lists(sketches))
    concerned = lists.select("id").distinct()
    texts = materialize(docs.select(F.col(id_col).alias("id"), text.alias("text")).join(concerned, "id", "left_semi"))

    stars = lists.filter("id <> center").groupBy("id", "center").agg(F.count("*").alias("shared"))
    best = materialize(stars.groupBy(F.col("id").alias("b")).agg(F.max_by("center", F.struct("shared", F.negative("center"))).alias("a")).select("a", "b"))
    links = materialize(confirm(best, sketches, texts, width, percent, retained))
    joined = components(links)

    # Whatever is still apart in a list is compared where it shares a rare shingle, but for pairs that were.
    placed = lists.filter("rank > spare").join(joined, "id", "left").select("key", "id", F.coalesce("component_id", "id").alias("part"))
    parted = placed.groupBy("key").agg(F.min("part").alias("low"), F.max("part").alias("high")).filter("low < high")
    apart = materialize(placed.join(parted.select("key"), "key", "left_semi").select("id", "part").distinct())
    rare = materialize(rare_shingles(texts.join(apart, "id", "left_semi"), width, percent).join(apart, "id"))
    left, right = (rare.select("shingle", *[F.col(c).alias(f"{c}_{name}") for c in ("id", "n", "from_here", "part")]) for name in "ab")
    # The first shingle that two documents share leaves room for all that they must have in common.
    room = F.least("from_here_a", "from_here_b") * (100 + percent) >= (F.col("n_a") + F.col("n_b")) * percent
    rest = (left.join(right, "shingle").filter("id_a < id_b AND part_a <> part_b").filter(room)
            .select(F.col("id_a").alias("a"), F.col("id_b").alias("b")).distinct())
    done = best.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    rest = rest.join(done, ["a", "b"], "left_anti")
    more = materialize(confirm(rest, sketches, texts, width, percent, retained))

    found = components(copies.unionByName(links).unionByName(more))
    component = F.coalesce("component_id", "id")
    return (rows.join(found, "id", "left")
            .select(F.col("id").alias(id_col), "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("id"), F.lit(True)).alias("kept")))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = WIDTH,
                         percent: int = PERCENT) -> DataFrame:
    """``docs`` with one document of each near-duplicate group; repeated rows of it and rows without an id stay."""
    dropped = near_duplicates(docs, id_col, text_col, width, percent).filter(~F.col("kept")).select(id_col).distinct()
    return docs.join(dropped.hint("shuffle_hash"), id_col, "left_anti").select(docs.columns)
