"""Fingerprints against the similarity that they estimate."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallyrx.llm.fingerprints import fingerprints, likeness


def test_collisions_estimate_the_weighted_similarity(spark):
    draw = random.Random(3)
    pairs, expected = [], []
    for number in range(150):
        words = [f"w{draw.randrange(60)}" for _ in range(300)]
        other = words[:draw.randrange(300)] + [f"v{draw.randrange(60)}" for _ in range(draw.randrange(1, 300))]
        a, b = Counter(words), Counter(other)
        expected.append(sum((a & b).values()) / sum((a | b).values()))
        pairs += [(number, 0, " ".join(words)), (number, 1, "\n".join(other))]
    found = fingerprints(spark.createDataFrame(pairs, "pair long, side int, text string"), ["pair", "side"])
    sides = found.groupBy("pair").agg(*[F.max(F.when(F.col("side") == side, F.col("fingerprint"))).alias(f"side{side}") for side in (0, 1)])
    errors = [row.likeness - expected[row.pair] for row in sides.select("pair", likeness(F.col("side0"), F.col("side1")).alias("likeness")).collect()]
    assert len(errors) == 150
    assert sum(errors) / 150 == pytest.approx(0, abs=0.03)
    assert (sum(e * e for e in errors) / 150) ** 0.5 < 0.1


def test_likeness_of_empty_texts(spark):
    empty, some = F.lit("0" * 256), F.lit("12ab" + "0" * 252)
    assert spark.range(1).select(likeness(empty, empty), likeness(empty, some), likeness(some, some)).first()[:] == (1.0, 0.0, 1.0)
