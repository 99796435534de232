"""Spelling variants: words that differ by one character, each led to its most frequent neighbour.

Words are arranged in a trie by how often they use each group of letters, one group per level. One
inserted, deleted or replaced character makes at most one group larger and one smaller, so a
depth-first search that may spend one surplus and one deficit passes every such neighbour; the words
of the leaves that it reaches are then compared letter by letter.

The upper levels of the trie are the key of a shuffle: the words below one node are a group, and a
word also visits the groups that its budget can reach. So many levels are key that no node holds more
than ``NODE_WORDS`` words, however many there are in all.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyrx.llm.columns import ascii_lower, materialize, whole_text
from tallyrx.session import ship_package

RUN = r"[a-z\x{C0}-\x{FF}]+"
#: Levels of the trie. Characters in none of these groups count only when words are compared.
GROUPS = ("e", "t", "a", "o", "i", "n", "r", "s", "h", "l", "u", "d", "c", "gbf", "mwyvp", "kjxqz")
#: Counts stop at MOST, which leaves those of two neighbours as close as they were.
MOST = 14
NODE_WORDS = 20_000
#: Words searched for, and pairs compared, at a time; words of up to SHORT letters are compared in bulk.
BLOCK_WORDS, BLOCK_PAIRS, SHORT = 20_000, 200_000, 32


def words_of(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row (id, ``word``) per run of Latin letters in each text, A to Z lower-cased. A null text has none."""
    runs = F.regexp_extract_all(ascii_lower(whole_text(text_col)), F.lit(RUN), F.lit(0))
    return docs.select(id_col, F.explode(runs).alias("word"))


class Trie:
    """Words arranged by their letter-group counts from ``level`` on, searched for many words at once.

    ``children`` holds, per level, each node's child at each count, or -1. The last children are leaves.
    """

    def __init__(self, counts: np.ndarray, level: int) -> None:
        self.level, self.children = level, []
        node = np.zeros(len(counts), dtype=np.int64)
        for column in range(level, counts.shape[1]):
            edges, following = np.unique(node * (MOST + 2) + counts[:, column], return_inverse=True)
            children = np.full((node.max(initial=0) + 1, MOST + 2), -1)
            children.flat[edges] = np.arange(len(edges))
            self.children.append(children)
            node = following
        self.words = np.argsort(node, kind="stable")
        self.first = np.searchsorted(node[self.words], np.arange(node.max(initial=0) + 2))

    def search(self, counts: np.ndarray, words: np.ndarray, budget: int) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
        """(words, the leaf each reaches, budget left), depth first.

        A word spends its surplus before its deficit; where a neighbour has fewer letters in the first
        group that differs, the neighbour finds the word. So each pair is found once.
        """
        stack = [(self.level, words, np.zeros(len(words), dtype=np.int64), budget)]
        while stack:
            level, words, nodes, left = stack.pop()
            if level == counts.shape[1]:
                yield words, nodes, left
                continue
            for change, rest in ((0, left), (1, 1) if left == 2 else (-1, 0))[:1 + (left > 0)]:
                count = counts[words, level] + change
                reached = self.children[level - self.level][nodes, count]
                found = (reached >= 0) & (count >= 0)
                if found.any():
                    stack.append((level + 1, words[found], reached[found], rest))

    def pairs(self, words: np.ndarray, leaves: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Each word with every word of its leaf, in blocks."""
        sizes = self.first[leaves + 1] - self.first[leaves]
        ends = np.cumsum(sizes)
        for start in range(0, int(sizes.sum()), BLOCK_PAIRS):
            pair = np.arange(start, min(start + BLOCK_PAIRS, ends[-1]))
            row = np.searchsorted(ends, pair, side="right")
            yield words[row], self.words[self.first[leaves[row]] + pair - ends[row] + sizes[row]]


def one_edit_apart(a: str, b: str) -> bool:
    """Whether two different words differ by one inserted, deleted or replaced character."""
    if len(a) > len(b):
        a, b = b, a
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[at + (len(a) == len(b)):] == b[at + 1:]


class Letters:
    """Words as rows of characters, so that many pairs are compared at once."""

    def __init__(self, words: list[str]) -> None:
        self.words = words
        self.length = np.array([len(word) for word in words])
        self.rows = np.array([word[:SHORT] for word in words], dtype=f"U{SHORT + 1}").view(np.uint32).reshape(len(words), -1)

    def one_edit_apart(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        longer = self.length[a] > self.length[b]
        a, b = np.where(longer, b, a), np.where(longer, a, b)
        near = self.length[b] - self.length[a] <= 1
        inserted = near & (self.length[a] < self.length[b])
        near[near] = self._apart(a[near], b[near], inserted[near])
        for at in np.flatnonzero((self.length[b] > SHORT) & (self.length[b] - self.length[a] <= 1)):
            near[at] = one_edit_apart(self.words[a[at]], self.words[b[at]])
        return near

    def _apart(self, a: np.ndarray, b: np.ndarray, inserted: np.ndarray) -> np.ndarray:
        differs = self.rows[a] != self.rows[b]
        out = differs.sum(axis=1) == 1
        first = differs[inserted].argmax(axis=1)
        shifted = self.rows[a[inserted], :-1] != self.rows[b[inserted], 1:]
        out[inserted] = ~(shifted & (np.arange(SHORT) >= first[:, None])).any(axis=1)
        return out


def near_words(group: pd.DataFrame, level: int) -> pd.DataFrame:
    """How many near words each word has below one node, and the most frequent of them."""
    group = group.sort_values(["n", "word"], ascending=[False, True], ignore_index=True)
    counts = np.frombuffer(b"".join(group["counts"]), dtype=np.uint8).reshape(len(group), -1).astype(np.int64)
    budget, letters = group["budget"].to_numpy(), Letters(group["word"].tolist())
    home = np.flatnonzero(budget == 2)
    trie = Trie(counts[home], level)
    n_near, best = np.zeros(len(group), dtype=np.int64), np.full(len(group), len(group))
    for start_budget in (0, 1, 2):
        searching = np.flatnonzero(budget == start_budget)
        for start in range(0, len(searching), BLOCK_WORDS):
            for words, leaves, left in trie.search(counts, searching[start:start + BLOCK_WORDS], start_budget):
                for a, b in trie.pairs(words, leaves):
                    b = home[b]
                    if left == 2:  # words of one leaf meet twice
                        a, b = a[a < b], b[a < b]
                    near = letters.one_edit_apart(a, b)
                    for one, other in ((a[near], b[near]), (b[near], a[near])):
                        np.add.at(n_near, one, 1)
                        np.minimum.at(best, one, other)  # rows are in order of preference
    found = np.flatnonzero(n_near)
    return pd.DataFrame({"word": group["word"].to_numpy()[found], "n_near": n_near[found],
                         "form": group["word"].to_numpy()[best[found]], "form_n": group["n"].to_numpy()[best[found]]})


def with_counts(words: DataFrame) -> DataFrame:
    """``words`` with ``counts``, one byte per level of the trie."""
    used = [F.length("word") - F.length(F.translate("word", group, "")) for group in GROUPS]
    return words.withColumn("counts", F.unhex(F.concat(*[F.lpad(F.hex(F.least(n, F.lit(MOST))), 2, "0") for n in used])))


def with_visits(words: DataFrame, levels: int) -> DataFrame:
    """Each word at its own node with a ``budget`` of 2, and at the nodes that it reaches by spending some."""
    changes = [((), 2), *(((i,), 1) for i in range(levels)), *((pair, 0) for pair in combinations(range(levels), 2))]

    def visits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            own = np.frombuffer(b"".join(batch["counts"]), dtype=np.uint8).reshape(len(batch), -1)[:, :levels].astype(np.int64)
            for changed, budget in changes:
                node = own.copy()
                for level, change in zip(changed, (1, -1)):
                    node[:, level] += change
                reached = ((node >= 0) & (node <= MOST)).all(axis=1)
                keys = [bytes(key) for key in node[reached].astype(np.uint8)]
                yield batch[reached].assign(node=keys, budget=budget)

    return words.mapInPandas(visits, "word string, n long, counts binary, node binary, budget int")


def group_spellings(words: DataFrame, min_chars: int = 5, min_count: int = 3, ratio: int = 2) -> DataFrame:
    """The distinct words of ``words`` (a row per occurrence, column ``word``), with the form each leads to.

    Counted are words of at least ``min_chars`` characters and ``min_count`` occurrences (``n``). Two are
    near if one inserted, deleted or replaced character tells them apart; ``n_near`` counts a word's near
    words. ``form`` is the most frequent of them (of equally frequent ones the first in code-point order),
    if it occurs ``ratio`` times as often, else null; ``root`` is where following forms ends. Null words
    are left out, other columns are ignored, and no words give no rows.
    """
    ship_package(words.sparkSession)
    counted = (words.filter(F.length("word") >= min_chars).groupBy("word").agg(F.count("*").alias("n"))
               .filter(F.col("n") >= min_count))
    counted = materialize(with_counts(counted))
    levels = 1
    while levels < len(GROUPS) and _largest_node(counted, levels) > NODE_WORDS:
        levels += 1
    near = (with_visits(counted, levels).groupBy("node")
            .applyInPandas(lambda group: near_words(group, levels), "word string, n_near long, form string, form_n long")
            .groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct(-F.col("form_n"), "form")).alias("best")))
    often = -F.col("best.col1") >= ratio * F.col("n")
    formed = materialize(counted.drop("counts").join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(often, F.col("best.form")).alias("form"), F.when(often, -F.col("best.col1")).alias("form_n")))
    roots = follow(formed.filter("form is not null").select("word", F.col("form").alias("root")))
    return (formed.join(roots, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))


def _largest_node(words: DataFrame, levels: int) -> int:
    sizes = words.groupBy(F.substring("counts", 1, levels)).count()
    return sizes.agg(F.max("count")).first()[0] or 0


def follow(links: DataFrame) -> DataFrame:
    """``links`` (``word``, ``root``) with each root replaced by the end of its chain. Every step doubles
    the length of chain that is covered, and chains are short, as each link at least multiplies a count."""
    links = materialize(links.withColumn("moved", F.lit(True)))
    while links.filter("moved").head(1):
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links = materialize(links.join(onward, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
    return links.drop("moved")
