"""K-means over whole numbers, with the threshold algorithm to find each vector's nearest centroid.

Every dimension has a list of the centroids sorted by their value in it. From a vector's own value the
lists are walked outward, one centroid per list and step, and each centroid met for the first time is
measured in full. One not met yet lies beyond the frontier in every list, so the search ends once the
squared frontier distances add up to more than the best distance; at an equal sum it goes on, as a
centroid with a smaller number may lie just as near.

Vectors stay in their tasks: only sums per cluster and the centroids travel.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyrx.llm.columns import materialize
from tallyrx.session import ship_package

#: Components are cut off here, so that the squared distance of two vectors of 64 fits in a long.
FARTHEST = 2**27
#: Vectors searched for at a time.
BLOCK = 2_000


class CentroidLists:
    """The centroids (one per row), and per dimension their order by value."""

    def __init__(self, centroids: list[list[int]]) -> None:
        self.centroids = np.array(centroids, dtype=np.int64)
        self.order = self.centroids.argsort(axis=0, kind="stable")
        self.values = np.take_along_axis(self.centroids, self.order, axis=0)

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of each vector's nearest centroid, the smallest of equally near ones, and its squared distance."""
        (k, width), n = self.centroids.shape, len(vectors)
        dimension, far = np.arange(width), np.iinfo(np.int64).max
        above = np.stack([np.searchsorted(self.values[:, d], vectors[:, d]) for d in dimension], axis=1)
        below = above - 1
        met = np.zeros((n, k), dtype=bool)
        best, distance = np.full(n, k), np.full(n, far)
        open_rows = np.arange(n)
        for _ in range(k):
            own, low, high = vectors[open_rows], below[open_rows], above[open_rows]
            down = np.where(low >= 0, own - self.values[low, dimension], far)
            up = np.where(high < k, self.values[np.minimum(high, k - 1), dimension] - own, far)
            take_low = down <= up
            below[open_rows], above[open_rows] = low - take_low, high + ~take_low
            now = np.zeros((len(open_rows), k), dtype=bool)
            now[np.arange(len(open_rows))[:, None], self.order[np.where(take_low, low, high), dimension]] = True
            row, number = np.nonzero(now & ~met[open_rows])
            met[open_rows] |= now
            measured = np.full(now.shape, far)
            measured[row, number] = ((own[row] - self.centroids[number]) ** 2).sum(axis=1)
            nearest = measured.argmin(axis=1)
            new = measured[np.arange(len(open_rows)), nearest]
            better = (new < distance[open_rows]) | ((new == distance[open_rows]) & (nearest < best[open_rows]))
            best[open_rows[better]], distance[open_rows[better]] = nearest[better], new[better]
            frontier = (np.minimum(down, up) ** 2).sum(axis=1)
            open_rows = open_rows[(frontier <= distance[open_rows]) & ~met[open_rows].all(axis=1)]
            if not len(open_rows):
                break
        return best, distance


def whole_numbers(vectors: DataFrame, vector_col: str, width: int, steps: int = 64) -> DataFrame:
    """The rows whose vector has exactly ``width`` components, none null or not finite, each turned into
    the whole number of ``1 / steps`` at or below it."""
    sound = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    whole = F.transform(vector_col, lambda x: F.floor(F.least(F.greatest(x.cast("double") * steps, F.lit(-FARTHEST)), F.lit(FARTHEST))))
    return vectors.filter((F.size(vector_col) == width) & sound).withColumn(vector_col, whole)


def _blocks(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    rows = column.flatten().to_numpy().reshape(-1, width)
    yield from (rows[start:start + BLOCK] for start in range(0, len(rows), BLOCK))


def assign(vectors: DataFrame, centroids: list[list[int]], id_col: str, vector_col: str) -> DataFrame:
    """Each vector's id, ``cluster`` and squared ``distance``."""
    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lists = CentroidLists(centroids)
        for batch in batches:
            found = [lists.nearest(block) for block in _blocks(batch.column(1), len(centroids[0]))]
            if found:
                cluster, distance = map(np.concatenate, zip(*found))
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(cluster, pa.int32()), pa.array(distance)],
                                                 [id_col, "cluster", "distance"])

    id_type = vectors.schema[id_col].dataType.simpleString()
    return vectors.select(id_col, vector_col).mapInArrow(assigned, f"`{id_col}` {id_type}, cluster int, distance long")


def moved(vectors: DataFrame, centroids: list[list[int]], vector_col: str) -> list[list[int]]:
    """Each centroid moved to the mean of its vectors, rounded down; one without vectors stays."""
    width = len(centroids[0])

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lists = CentroidLists(centroids)
        sums, counts = np.zeros((len(centroids), width), dtype=np.int64), np.zeros(len(centroids), dtype=np.int64)
        for batch in batches:
            for block in _blocks(batch.column(0), width):
                cluster, _ = lists.nearest(block)
                np.add.at(sums, cluster, block)
                np.add.at(counts, cluster, 1)
        number, place = np.indices(sums.shape).reshape(2, -1)
        yield pa.RecordBatch.from_arrays([pa.array(number), pa.array(place), pa.array(sums.ravel()), pa.array(counts[number])],
                                         ["cluster", "place", "total", "n"])

    parts = vectors.select(vector_col).mapInArrow(summed, "cluster long, place long, total long, n long")
    out = [list(centroid) for centroid in centroids]
    # One number per centroid and dimension comes back.
    for row in parts.groupBy("cluster", "place").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).filter("n > 0").collect():
        out[row["cluster"]][row["place"]] = row["total"] // row["n"]
    return out


def cluster(vectors: DataFrame, clusters: int, rounds: int, width: int, id_col: str = "vec_id", vector_col: str = "embedding",
            seed: int = 1) -> DataFrame:
    """The id, ``cluster`` and squared ``distance`` of every sound vector (see ``whole_numbers``), with the
    distances summed over its cluster (``cluster_inertia``) and over all (``inertia``), and its ``centroid``.

    The first centroids are the vectors whose hashed ``seed`` and id come first; with fewer vectors
    than ``clusters`` there are fewer centroids, and without any the result is empty. Repeated rows each
    count; a null id is kept. Other columns are ignored.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    vectors = materialize(whole_numbers(vectors.select(id_col, vector_col), vector_col, width))
    drawn = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.col(id_col).cast("string")), 256)
    centroids = [list(row[0]) for row in vectors.orderBy(drawn, vector_col).select(vector_col).limit(clusters).collect()]
    if centroids:
        for _ in range(rounds):
            centroids = moved(vectors, centroids, vector_col)
    assigned = materialize(assign(vectors, centroids, id_col, vector_col))
    inertia = {row["cluster"]: row["total"] for row in assigned.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    about = [(number, inertia.get(number, 0), sum(inertia.values()), centroid) for number, centroid in enumerate(centroids)]
    about = spark.createDataFrame(about, "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return assigned.join(F.broadcast(about), "cluster").select(id_col, "cluster", "distance", "cluster_inertia", "inertia", "centroid")
