"""Spelling variants against a search over all pairs of words."""

import random
import re
from collections import Counter

from tallyrx.llm import spelling
from tallyrx.llm.spelling import group_spellings, one_edit_apart


def expected_groups(words):
    counts = {w: n for w, n in Counter(w for w in words if w and len(w) >= 5).items() if n >= 3}

    def apart(a, b):  # by trying every edit of one character
        a, b = sorted((a, b), key=len)
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        return any(b[:i] + b[i + 1:] == a for i in range(len(b)))

    near = {w: [v for v in counts if v != w and apart(v, w)] for w in counts}
    form = {}
    for w in counts:
        best = min(near[w], key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 2 * counts[w] else None

    def root(w):
        while form[w]:
            w = form[w]
        return w

    return {(w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}


def made_up_words():
    draw = random.Random(5)
    common = ["".join(draw.choice("aeibnéß") for _ in range(draw.randint(4, 9))) for _ in range(60)]
    words = []
    for word in common:
        at = draw.randrange(len(word))
        variants = [word, word, word[:at] + word[at + 1:], word[:at] + "a" + word[at:], word[:at] + "q" + word[at + 1:]]
        for n, variant in enumerate(variants):
            words += [variant] * draw.choice([1, 3, 6, 25 // (n + 1)])
    long = "a" * 40  # beyond the length that is compared in bulk, and beyond the largest count
    return [*words, *[long] * 3, *[long + "b"] * 6, *["b" + long] * 2, *[long[:20] + "c" + long[21:]] * 12, None, ""]


def test_words_of_all_levels(spark, monkeypatch):
    words = made_up_words()
    frame = spark.createDataFrame([(w, "x") for w in words], "word string, root string")
    assert {tuple(r) for r in group_spellings(frame).collect()} == expected_groups(words)
    monkeypatch.setattr(spelling, "NODE_WORDS", 50)  # several levels become keys
    assert {tuple(r) for r in group_spellings(frame).collect()} == expected_groups(words)


def test_one_edit():
    assert one_edit_apart("hello", "hallo") and one_edit_apart("hell", "hello") and one_edit_apart("ello", "hello")
    assert not one_edit_apart("hello", "ehllo") and not one_edit_apart("hel", "hello")
