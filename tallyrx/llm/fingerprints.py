"""Document fingerprints by consistent weighted sampling, in Spark expressions only.

A text's terms are its words, weighted by how often they occur. Each term makes ``DRAWS`` draws. In a
draw it gets two gamma-distributed numbers r and c, a uniform b and one of ``BINS`` bins, always the
same ones for the same term. With weight w it reaches the step t = floor(ln w / r + b) and the score
ln c - r * (t - b + 1), and of the terms in a bin the one with the lowest score is sampled, together with
its step. Two texts sample the same in a bin with a probability that equals the generalised Jaccard
similarity of their terms there: the sum of the smaller weights over the sum of the larger ones. Bins
keep the work at ``DRAWS`` draws a term, however many samples there are.

A sample is one long, with the score above 16 bits that name the term and step, so that a plain minimum
picks it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyrx.llm.columns import WORD, whole_text

DRAWS, BINS = 4, 16
#: Hexadecimal digits of a sample in the fingerprint; 0 stands for a bin without terms.
DIGITS = 4


def with_terms(texts: DataFrame, text: Column, keys: list[str]) -> DataFrame:
    """``keys``, ``term`` and ``weight``: each text's distinct words, hashed, and how often each occurs. A
    text without words has one row with nulls."""
    words = F.transform(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), lambda word: F.xxhash64(word))
    ends = F.filter(F.sequence(F.lit(0), F.size("words") - 1), lambda i: F.coalesce(F.get("words", i) != F.get("words", i + 1), F.lit(True)))
    runs = (texts.select(*keys, F.sort_array(words).alias("words"))
            .select(*keys, "words", F.when(F.size("words") > 0, ends).alias("ends"))
            .select(*keys, "words", "ends", F.posexplode_outer("ends").alias("run", "end")))
    before = F.coalesce(F.get("ends", F.col("run") - 1), F.lit(-1))
    return runs.select(*keys, F.get("words", F.col("end")).alias("term"), (F.col("end") - before).alias("weight"))


def _draw(number: int) -> Column:
    """The ``bin`` of ``term`` in one draw, and its ``sample``: score and name."""
    one, two = F.xxhash64("term", F.lit(2 * number)), F.xxhash64("term", F.lit(2 * number + 1))
    uniform = lambda drawn, start, bits: (F.shiftrightunsigned(drawn, start).bitwiseAND(F.lit(2**bits - 1)) + 0.5) / F.lit(float(2**bits))
    gamma = lambda drawn: -F.log(uniform(drawn, 0, 24) * uniform(drawn, 24, 24))
    r, b = gamma(one), uniform(one, 48, 16)
    step = F.floor(F.log("weight") / r + b)
    score = F.log(gamma(two)) - r * (step - b + 1)
    name = F.pmod(one.bitwiseXOR(two).bitwiseAND(F.lit(0xFFFFFF)) + step * 40503, F.lit(0xFFFF)) + 1
    return F.shiftleft(((score + 128) * 2**32).cast("bigint"), 16).bitwiseOR(name)


def fingerprints(texts: DataFrame, keys: list[str], text_col: str = "text") -> DataFrame:
    """``keys`` and the ``fingerprint`` of the texts that share them: ``DRAWS * BINS`` samples of four
    hexadecimal digits.

    ``keys`` should tell rows apart: rows that agree in all of them get one fingerprint, with their
    terms' weights not added up. The samples of a null text or one without words are all 0. Other
    columns are left out. Where ``texts`` is already partitioned by some of the keys nothing is shuffled.
    """
    terms = with_terms(texts, whole_text(text_col), keys)
    for draw in range(DRAWS):
        terms = terms.withColumns({f"bin{draw}": F.xxhash64("term", F.lit(-draw - 1)).bitwiseAND(F.lit(BINS - 1)), f"sample{draw}": _draw(draw)})
    slots = [(draw, number) for draw in range(DRAWS) for number in range(BINS)]
    least = [F.min(F.when(F.col(f"bin{d}") == n, F.col(f"sample{d}"))).alias(f"least{d}_{n}") for d, n in slots]
    digits = [F.lpad(F.lower(F.hex(F.coalesce(F.col(f"least{d}_{n}").bitwiseAND(F.lit(0xFFFF)), F.lit(0)))), DIGITS, "0") for d, n in slots]
    return terms.groupBy(*keys).agg(*least).select(*keys, F.concat(*digits).alias("fingerprint"))


def likeness(left: Column, right: Column) -> Column:
    """The share of samples in which two fingerprints agree, of those that either has: an estimate of the
    similarity of their texts. Two texts without words are alike."""
    sample = lambda fingerprint, at: F.substring(fingerprint, at, F.lit(DIGITS))
    none = "0" * DIGITS
    places = F.sequence(F.lit(1), F.lit(DRAWS * BINS * DIGITS), F.lit(DIGITS))
    held = F.size(F.filter(places, lambda at: (sample(left, at) != none) | (sample(right, at) != none)))
    same = F.size(F.filter(places, lambda at: (sample(left, at) != none) & (sample(left, at) == sample(right, at))))
    return F.when(held == 0, 1.0).otherwise(same / held)
