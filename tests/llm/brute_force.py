"""Plain-Python versions of what the corpus operators compute, for small tables."""

import re
from collections import Counter, defaultdict

SPACE = " \t\n\x0b\f\r"


def words(text):
    return re.findall(r"[^ \t-\r]+", text or "")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def copies(docs):
    """{doc_id: (keep_id, group_size)} for texts equal but for white space."""
    groups = defaultdict(list)
    for doc_id, text in docs:
        groups[re.sub(r"[ \t-\r]+", " ", text or "")].append(doc_id)
    return {d: (min(ids), len(ids)) for ids in groups.values() for d in ids}


def without_repeated_lines(docs, min_chars=10, min_docs=2):
    """{doc_id: (lines before, lines dropped, text that is left)}"""
    holders = defaultdict(set)
    key = lambda line: lower(line.strip(SPACE))
    for doc_id, text in docs:
        for line in (text or "").split("\n"):
            holders[key(line)].add(doc_id)
    out = {}
    for doc_id, text in docs:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < min_chars or len(holders[key(x)]) < min_docs or min(holders[key(x)]) == doc_id]
        out[doc_id] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    return out


def counts(text):
    """(n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words)"""
    found, text = words(text), text or ""
    windows = [tuple(found[i:i + 3]) for i in range(len(found) - 2)]
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if words(x)]
    return (len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def targets(sizes, weights=(5, 2, 1), epochs=3):
    """{source: target} by handing out what is over the caps again and again."""
    order = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, rest = dict.fromkeys(order, 0.0), float(sum(sizes.values()))
    while rest > 1e-6:
        free = [s for s in order if target[s] < epochs * sizes[s] - 1e-9]
        if not free:
            break
        share, rest = rest / sum(weight[s] for s in free), 0.0
        for s in free:
            target[s] += share * weight[s]
            if (over := target[s] - epochs * sizes[s]) > 0:
                target[s], rest = epochs * sizes[s], rest + over
    return target
