"""Quality rules over a document's own text, compiled into one projection.

``with_measures`` turns a text into counts, ``RULES`` holds the thresholds as data, and
``check_rules`` compiles them into column expressions. Nothing is exploded, shuffled or sent to
Python; the cost of a text grows as n log n with its words.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyrx.llm.columns import WHITE_SPACE, let, whole_text

SYMBOLS = "#*$%&|<>"

#: Common words of the corpus languages (English, French, German, Spanish), lower case.
STOP_WORDS = (
    "the of and to in is that for it on with as was by be are at this from or an "
    "le la les de des du et en un une est que qui dans pour par sur au "
    "der die das und den von zu mit ist ein eine auf im nicht sich "
    "el los las y del una por con para se al lo"
).split()
#: As they stand inside and at the start of a sentence.
FORMS = STOP_WORDS + [word.capitalize() for word in STOP_WORDS]


class Rule(NamedTuple):
    """A document fails when ``measure`` is below ``least`` or above ``most``."""

    name: str
    measure: str
    least: float | None = None
    most: float | None = None


#: Ratios are to words, or to lines for duplicated lines.
RULES = (
    Rule("too_short", "n_words", least=50),
    Rule("repeated_words", "repeat_ratio", most=0.5),
    Rule("word_length", "mean_word_chars", least=2, most=15),
    Rule("symbols", "symbol_ratio", most=0.3),
    Rule("few_stop_words", "stop_word_ratio", least=0.02),
    Rule("duplicate_lines", "duplicate_line_ratio", most=0.5),
)


def _repeated_words(windows: Column) -> Column:
    """Words that lie in a three-word window which occurs at least twice, from the sorted windows."""
    def again(window: Column, at: Column) -> Column:
        def equals(other: Column) -> Column:
            return (other["0"] == window["0"]) & (other["1"] == window["1"]) & (other["2"] == window["2"])
        return F.when(equals(F.get("__windows", at - 1)) | equals(F.get("__windows", at + 1)), window["3"])

    def covered(at: Column) -> Column:
        reach = F.transform(at, lambda start, i: F.least(F.lit(3), F.coalesce(F.get(at, i + 1) - start, F.lit(3))))
        return F.aggregate(reach, F.lit(0), lambda total, words: total + words)

    return let(F.sort_array(F.array_compact(F.transform(windows, again))), covered)


def with_measures(docs: DataFrame, text_col: str) -> DataFrame:
    """``docs`` with ``measures``, a struct of counts: n_words, word_chars, n_symbols, n_lines (with
    a word), n_dup_lines, n_repeat_words and n_stop_words."""
    text = whole_text(text_col)
    trimmed = F.btrim(text, F.lit(WHITE_SPACE))
    split = docs.withColumn("__words", F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[ \t-\r]+")))
    # Each window is three neighbouring words and the first one's position. Sorting brings equal
    # windows together; the last two lack words and equal nothing.
    n = F.size("__words")
    after = [F.slice("__words", start, F.greatest(n, F.lit(1))) for start in (2, 3)]
    places = F.when(n > 0, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast("array<int>"))
    windows = F.arrays_zip(F.col("__words").alias("0"), after[0].alias("1"), after[1].alias("2"), places.alias("3"))
    windows = windows.cast("array<struct<`0`:string,`1`:string,`2`:string,`3`:int>>")
    split = split.withColumn("__windows", F.sort_array(windows))
    length = lambda dropped: F.char_length(F.translate(text, dropped, ""))
    lines = F.filter(F.split(text, "\n", -1), lambda line: F.btrim(line, F.lit(WHITE_SPACE)) != "")
    by_line = let(lines, lambda found: F.struct(F.size(found).alias("all"), F.size(F.array_distinct(found)).alias("distinct")))
    counts = {
        "n_words": n, "word_chars": length(WHITE_SPACE), "n_symbols": F.char_length(text) - length(SYMBOLS),
        "n_lines": F.col("__lines")["all"], "n_dup_lines": F.col("__lines")["all"] - F.col("__lines")["distinct"],
        "n_repeat_words": _repeated_words(F.col("__windows")),
        "n_stop_words": F.size(F.filter("__words", lambda word: word.isin(FORMS)))}
    measured = split.withColumn("__lines", by_line).withColumn(
        "measures", F.struct(*[count.cast("bigint").alias(name) for name, count in counts.items()]))
    return measured.drop("__words", "__windows", "__lines")


def ratios(m: Column) -> dict[str, Column]:
    """What rules may name; a text without words or lines has ratio 0."""
    share = lambda part, whole: F.when(m[whole] > 0, m[part] / m[whole]).otherwise(F.lit(0.0))
    return {"n_words": m["n_words"], "mean_word_chars": share("word_chars", "n_words"),
            "symbol_ratio": share("n_symbols", "n_words"), "stop_word_ratio": share("n_stop_words", "n_words"),
            "duplicate_line_ratio": share("n_dup_lines", "n_lines"), "repeat_ratio": share("n_repeat_words", "n_words")}


def check_rules(docs: DataFrame, text_col: str = "text", rules: Iterable[Rule] = RULES) -> DataFrame:
    """``docs`` with ``measures`` and ``failed_rules``, the names of the rules that the text breaks.

    A null text counts as empty. Every row is judged alone, so repeated rows get equal results.
    """
    measured = with_measures(docs, text_col)
    value = ratios(F.col("measures"))
    broken = []
    for rule in rules:
        low = value[rule.measure] < rule.least if rule.least is not None else F.lit(False)
        high = value[rule.measure] > rule.most if rule.most is not None else F.lit(False)
        broken.append(F.when(low | high, F.lit(rule.name)))
    return measured.withColumn("failed_rules", F.filter(F.array(*broken), lambda name: name.isNotNull()))
