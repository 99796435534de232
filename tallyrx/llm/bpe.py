"""Byte-level BPE: texts to token ids and back, from a tokenizer's JSON file.

Each task encodes the distinct new words of a block of texts together. An index maps every pair of
neighbouring tokens to all its positions in the block; the pairs' ranks are applied in ascending
order, each at all its positions at once, and the lists of the pairs that this makes are updated. A
word's ids are remembered for the texts to come.

Ids are packed as little-endian unsigned 32-bit integers, the form in which training jobs read them.
"""

from __future__ import annotations

import heapq
import json
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyrx.llm.columns import whole_text
from tallyrx.session import ship_package

#: How byte-level tokenizers cut a text into words.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
                      r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
#: Characters encoded at a time, and bytes of words remembered: bounds on memory, not on what is encoded.
BLOCK_CHARS, REMEMBERED = 1_000_000, 60_000_000
#: What a remembered word takes besides its characters and ids.
WORD_OVERHEAD = 250


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in vocabulary files: itself if it prints, else one from 256 on."""
    prints = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 255 and b != 173]
    rest = [b for b in range(256) if b not in prints]
    return {chr(b): b for b in prints} | {chr(256 + n): b for n, b in enumerate(rest)}


class Vocabulary:
    """Merge ranks, the bytes of each id, and special tokens that are matched before words are cut."""

    def __init__(self, definition: str) -> None:
        read = json.loads(definition)
        letters, ids = byte_letters(), read["model"]["vocab"]
        self.first = [0] * 256
        self.pieces: dict[int, bytes] = {}
        for piece, number in ids.items():
            self.pieces[number] = bytes(letters[c] for c in piece)
            if len(piece) == 1:
                self.first[letters[piece]] = number
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in read["model"]["merges"]]
        self.merges = [(ids[a], ids[b], ids[a + b]) for a, b in merges]
        self.rank = {(a, b): rank for rank, (a, b, _) in enumerate(self.merges)}
        special = {token["content"]: token["id"] for token in read["added_tokens"]}
        self.pieces |= {number: text.encode() for text, number in special.items()}
        self.special = {text: packed([number]) for text, number in special.items()}
        self.cut = regex.compile("(" + "|".join(map(regex.escape, sorted(special, key=len, reverse=True))) + ")") if special else None
        self.recent: dict[str, bytes] = dict(self.special)
        self.older: dict[str, bytes] = {}
        self.held = 0

    def encode_block(self, texts: list[str]) -> list[bytes]:
        """The packed ids of each text."""
        cut = [self.cut.split(text) if self.cut and any(s in text for s in self.special) else [text] for text in texts]
        words = [[word for part in parts for word in ([part] if part in self.special else WORDS.findall(part))] for parts in cut]
        if self.held > REMEMBERED:
            self.recent, self.older, self.held = dict(self.special), self.recent, 0
        distinct = set().union(*words) - self.recent.keys()
        again = distinct & self.older.keys()
        self.recent.update((word, self.older[word]) for word in again)
        new = list(distinct - again)
        self.recent.update(zip(new, merge_words([word.encode() for word in new], self)))
        self.held += sum(len(word) + len(self.recent[word]) + WORD_OVERHEAD for word in distinct)
        return [b"".join(map(self.recent.__getitem__, line)) for line in words]

    def encode_all(self, texts: Iterable[str]) -> list[bytes]:
        """The packed ids of each text, encoded block by block."""
        out, block, size = [], [], 0
        for text in texts:
            block.append(text)
            size += len(text)
            if size >= BLOCK_CHARS:
                out += self.encode_block(block)
                block, size = [], 0
        return out + self.encode_block(block)

    def decode(self, ids: bytes) -> str:
        return b"".join(map(self.pieces.__getitem__, memoryview(ids).cast("I"))).decode("utf-8", "replace")


def packed(ids: list[int]) -> bytes:
    out = array("I", ids)
    if array("H", [1]).tobytes() != b"\x01\x00":
        out.byteswap()
    return out.tobytes()


def merge_words(words: list[bytes], vocabulary: Vocabulary) -> list[bytes]:
    """The packed ids of each word, all merged together."""
    rank, merges = vocabulary.rank, vocabulary.merges
    tokens: list[int] = []  # of all words, one after the other; -1 ends a word and marks merged tokens
    for word in words:
        tokens.extend([vocabulary.first[b] for b in word])
        tokens.append(-1)
    after, before = list(range(1, len(tokens) + 1)), list(range(-1, len(tokens) - 1))
    places: dict[int, list[int]] = {}  # rank of a pair: positions of its left token
    for at, pair in enumerate(zip(tokens, tokens[1:])):
        if (r := rank.get(pair)) is not None:
            places.setdefault(r, []).append(at)
    active = list(places)
    heapq.heapify(active)
    while active:
        # A pair's merge is ranked below every merge that uses its result, so no rank comes back.
        r = heapq.heappop(active)
        left, right, joined = merges[r]
        for at in sorted(places.pop(r)):
            follower = after[at]
            if tokens[at] != left or tokens[follower] != right:
                continue  # taken by a merge to its left, or by one of lower rank
            tokens[at], tokens[follower] = joined, -1
            after[at] = beyond = after[follower]
            before[beyond] = at
            for start, pair in ((before[at], (tokens[before[at]], joined)), (at, (joined, tokens[beyond]))):
                if (new := rank.get(pair)) is not None:
                    if new not in places:
                        places[new] = []
                        heapq.heappush(active, new)
                    places[new].append(start)
    out, at = [], 0
    for word in words:
        out.append(packed([token for token in tokens[at:at + len(word)] if token >= 0]))
        at += len(word) + 1
    return out


@lru_cache(maxsize=2)
def load(definition: str) -> Vocabulary:
    return Vocabulary(definition)


def read_definition(path: str) -> str:
    """The tokenizer's JSON file; a few MB that go to the tasks with the function that uses them."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode(text: Column, definition: str) -> Column:
    """Packed token ids of each text. Special tokens that a text spells out become their own id."""
    def encoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(load(definition).encode_all(texts), dtype=object)
    encoded.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.Series]}
    return F.pandas_udf(encoded, "binary")(text)


def decode(ids: Column, definition: str) -> Column:
    """The text of packed token ids, special tokens included; broken characters become U+FFFD."""
    def decoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([load(definition).decode(ids) for ids in batch], dtype=object)
    decoded.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.Series]}
    return F.pandas_udf(decoded, "string")(ids)


def round_trip(text: Column, definition: str) -> Column:
    """A struct of each text's ``token_ids`` and the text that they decode to (``decoded``), both made by one
    worker with one vocabulary."""
    def both(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            ids = load(definition).encode_all(texts)
            yield pd.DataFrame({"token_ids": ids, "decoded": [load(definition).decode(i) for i in ids]}, dtype=object)
    both.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.DataFrame]}
    return F.pandas_udf(both, "token_ids binary, decoded string")(text)


def with_tokens(docs: DataFrame, definition: str, text_col: str = "text") -> DataFrame:
    """``docs`` with ``token_ids`` (packed) and ``n_tokens``. A null or empty text has no tokens."""
    ship_package(docs.sparkSession)
    return docs.withColumn("token_ids", encode(whole_text(text_col), definition)).withColumn("n_tokens", n_tokens("token_ids"))


def n_tokens(ids: str) -> Column:
    return F.floor(F.octet_length(ids) / 4).cast("bigint")
