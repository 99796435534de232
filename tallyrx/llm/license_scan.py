"""Find licence notices and identifier tags in texts.

One Aho-Corasick automaton finds all notice phrases and identifier tags in a single pass over a
text's words, whatever stands between them. What follows an identifier tag is a licence
expression ("MIT OR (GPL-2.0 WITH Classpath-exception-2.0)"); a shunting-yard parser evaluates it.
Texts are scanned in batches where they are read; nothing is shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Mapping
from functools import lru_cache

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyrx.llm.columns import whole_text
from tallyrx.session import ship_package

#: Phrase to label, in lower-case words. These three name the licences asked for most.
MAIN_PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
PHRASES = MAIN_PHRASES | {
    "lesser general public license": "lgpl", "affero general public license": "agpl",
    "mozilla public license": "mpl", "eclipse public license": "epl", "bsd license": "bsd", "isc license": "isc",
    "cc by": "cc", "cc0": "cc0", "creative commons": "cc", "public domain": "public-domain",
    "all rights reserved": "reserved",
    # The words by which notices begin that don't name their licence.
    "permission is hereby granted free of charge": "mit", "redistribution and use in source and binary forms": "bsd",
    "permission to use copy modify and or distribute this software": "isc",
    "this program is free software you can redistribute it": "gpl", "this library is free software you can redistribute it": "lgpl",
}
TAG = "spdx license identifier"

#: How freely a text under the licence may be reused: 1 with notice only, 0 not at all.
OPENNESS = {"mit": 1.0, "apache": 1.0, "bsd": 1.0, "isc": 1.0, "cc0": 1.0, "public-domain": 1.0, "cc": 0.6,
            "mpl": 0.6, "epl": 0.6, "lgpl": 0.5, "gpl": 0.3, "agpl": 0.2, "reserved": 0.0}

#: A-Z to a-z, other letters and digits as they are, and every other ASCII character to a space.
_WORDS = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))
_TOKEN = re.compile(r"\s*([()]|[A-Za-z0-9.+-]+)")
_BINDING = {"or": 1, "and": 2, "with": 3}
RESULT = "n_words long, phrases array<string>, places array<long>, labels array<string>, score double"


def family(identifier: str) -> str:
    """The label of a licence identifier: what stands before its version, lower case."""
    return re.split(r"-(?=\d|by|clause)", identifier.lower().rstrip("+"))[0]


def evaluate(expression: str, openness: Mapping[str, float] = OPENNESS) -> tuple[set[str], float] | None:
    """The labels that a licence expression names, and how open it is; None if it isn't well formed.

    With "or" the reader may choose, so the more open side counts; with "and" both bind, so the
    stricter one does; an exception ("with") lifts half of what its licence restricts. Unknown
    licences count as closed.
    """
    output: list[float] = []
    waiting: list[str] = []
    labels: set[str] = set()

    def apply(operator: str) -> None:
        right, left = output.pop(), output.pop()
        output.append(max(left, right) if operator == "or" else min(left, right) if operator == "and" else (1 + left) / 2)

    operand_next, excepted, at = True, False, 0
    while token := _TOKEN.match(expression, at):
        word = token[1]
        if (word in "()" or word.lower() in _BINDING) and (word == "(") != operand_next:
            return None
        if word == "(":
            waiting.append(word)
        elif word == ")":
            while waiting and waiting[-1] != "(":
                apply(waiting.pop())
            if not waiting:
                return None
            waiting.pop()
        elif (operator := word.lower()) in _BINDING:
            while waiting and _BINDING.get(waiting[-1], 0) >= _BINDING[operator]:
                apply(waiting.pop())
            waiting.append(operator)
            operand_next, excepted = True, operator == "with"
        elif operand_next:
            if not excepted:
                labels.add(family(word))
            output.append(openness.get(family(word), 0.0))
            operand_next, excepted = False, False
        else:
            break  # ordinary text after a complete expression
        at = token.end()
    if operand_next or "(" in waiting:
        return None
    while waiting:
        apply(waiting.pop())
    return labels, output[0]


@lru_cache
def _automaton(phrases: tuple[str, ...]) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for phrase in (*phrases, TAG):
        found.add_word(f" {phrase} ", phrase)
    found.make_automaton()
    return found


def scan_text(text: str, phrases: Mapping[str, str] = PHRASES) -> tuple[int, list[str], list[int], list[str], float]:
    """(number of words, phrases found, the word each starts at, labels, score)"""
    plain = text.encode().translate(_WORDS)
    words = plain.split()
    line = f" {b' '.join(words).decode()} "
    found, places, at, passed = [], [], 0, 0
    for end, phrase in _automaton(tuple(phrases)).iter(line):
        start = end - len(phrase) - 1
        passed += line.count(" ", at, start) if start >= at else -line.count(" ", start, at)
        at = start
        found.append(phrase)
        places.append(passed)
    labels = {phrases[phrase] for phrase in found if phrase != TAG}
    scores = [OPENNESS.get(label, 0.0) for label in labels]
    if TAG in found:
        for tag in re.finditer(b"(?<![^ ])" + b" +".join(TAG.encode().split()) + b"(?![^ ])", plain):
            rest = text.encode()[tag.end():].split(b"\n", 1)[0].decode().lstrip(": \t")
            if valued := evaluate(rest):
                labels |= valued[0]
                scores.append(valued[1])
    return len(words), found, places, sorted(labels), min(scores, default=0.0)


def scan_licenses(text: Column, phrases: Mapping[str, str] = PHRASES) -> Column:
    """A struct of ``RESULT`` per text."""
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([scan_text(x, phrases) for x in texts], columns=["n_words", "phrases", "places", "labels", "score"])
    scan.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.DataFrame]}
    return F.pandas_udf(scan, RESULT)(text)


def with_licenses(docs: DataFrame, text_col: str = "text", phrases: Mapping[str, str] = PHRASES) -> DataFrame:
    """``docs`` with ``licenses``: n_words, the phrases found and the word at which each starts, the
    labels of phrases and licence expressions, and a score.

    The score says how freely the strictest terms found let the text be reused, from 0 to 1; it is 0
    where none are found. A null text counts as empty. Malformed licence expressions add nothing.
    """
    ship_package(docs.sparkSession)
    return docs.withColumn("licenses", scan_licenses(whole_text(text_col), phrases))


def places_of(licenses: str, phrases: Iterable[str]) -> Column:
    """The phrases among ``phrases`` found, as an array of structs (phrases, places)."""
    both = F.arrays_zip(F.col(licenses)["phrases"].alias("phrase"), F.col(licenses)["places"].alias("place"))
    return F.filter(both, lambda found: found["phrase"].isin(*phrases))
