"""Clusters against a plain search over all centroids."""

import hashlib
import math
import random

import numpy as np
import pytest

from tallyrx.llm.centroids import CentroidLists, cluster

NAN, INFINITE = float("nan"), float("inf")


def expected_clusters(vectors, clusters, rounds, width):
    sound = [(i, [math.floor(64 * x) for x in v]) for i, v in vectors
             if v is not None and len(v) == width and all(x is not None and math.isfinite(x) for x in v)]
    centroids = [v for _, v in sorted(sound, key=lambda r: hashlib.sha256(f"1:{r[0]}".encode()).hexdigest())[:clusters]]
    nearest = lambda v: min((sum((x - y) ** 2 for x, y in zip(v, c)), number) for number, c in enumerate(centroids))
    for _ in range(rounds):
        members = {}
        for _, v in sound:
            members.setdefault(nearest(v)[1], []).append(v)
        for number, rows in members.items():
            centroids[number] = [sum(column) // len(rows) for column in zip(*rows)]
    placed = [(i, *nearest(v)) for i, v in sound]
    total = lambda number: sum(d for _, d, n in placed if number in (None, n))
    return sorted((i, n, d, total(n), total(None), centroids[n]) for i, d, n in placed)


@pytest.mark.parametrize("rows", [0, 3, 200])
def test_clusters(spark, rows):
    draw = random.Random(rows)
    vectors = [(i, [draw.choice([-0.5, 0.0, 0.015625, 1.0, draw.random()]) for _ in range(4)]) for i in range(rows)]
    odd = [(901, None), (902, []), (903, [1.0] * 5), (904, [1.0, None, 1.0, 1.0]), (905, [NAN] * 4), (906, [1.0, 1.0, 1.0, -INFINITE])]
    frame = spark.createDataFrame([(i, v, 5) for i, v in vectors + odd], "vec_id long, embedding array<float>, cluster int")
    assert sorted(map(tuple, cluster(frame, 6, 3, 4).collect())) == expected_clusters(vectors, 6, 3, 4)


def test_nearest_of_equal_centroids_is_the_first():
    draw = np.random.default_rng(1)
    centroids = draw.integers(-3, 3, (40, 3))
    vectors = draw.integers(-4, 4, (500, 3))
    number, distance = CentroidLists(centroids.tolist()).nearest(vectors)
    all_distances = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
    assert (number == all_distances.argmin(axis=1)).all() and (distance == all_distances.min(axis=1)).all()
