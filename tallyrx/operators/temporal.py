"""Point-in-time joins against effective-dated (type-2) dimensions.

A dimension row holds on ``[valid_from, valid_to)``. Versions of one key may leave gaps or
overlap; on overlap the version with the latest ``valid_from`` applies.

Rather than joining every claim to every version and ranking per claim (a shuffle of the
fact table), the dimension is first *resolved* into disjoint segments per key, each carrying
the one version that applies throughout it. The fact table then joins on key equality plus
``seg_from <= t < seg_to`` and matches at most one segment, so a left join keeps the row
count without any per-claim window. Resolution touches only the dimension, whose versions
per key are few.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _covering(dim: DataFrame, keys: Sequence[str], vf: str, vt: str, small: bool = False) -> DataFrame:
    """Every (segment, version) pair where the version covers the segment.

    The dimension is hash-partitioned by its key once; the boundary points, the segment
    bounds (``lead``), the join back to the versions and any per-segment ranking all need
    only that partitioning, so resolution costs a single shuffle of the dimension. A
    dimension proven small (``small``) is gathered into one partition instead, which every
    later step accepts as is, so its resolution runs as one short stage.
    """
    d = dim.repartition(1) if small else dim.repartition(*keys)
    points = (d.select(*keys, F.explode(F.array(F.col(vf), F.col(vt))).alias("seg_from"))
               .distinct())
    w = Window.partitionBy(*keys).orderBy("seg_from")
    segs = (points.withColumn("seg_to", F.lead("seg_from").over(w))
                  .filter(F.col("seg_to").isNotNull()))
    versions = d.select(*[F.col(k).alias(f"__{k}") for k in keys],
                        *[F.col(c) for c in dim.columns if c not in keys])
    cond = [segs[k] == versions[f"__{k}"] for k in keys]
    cond += [versions[vf] <= segs["seg_from"], segs["seg_from"] < versions[vt]]
    return segs.join(versions, cond, "inner").drop(*[f"__{k}" for k in keys])


def resolve_versions(dim: DataFrame, keys: Sequence[str], payload: Sequence[str],
                     tie_break: Sequence[Column] = (), vf: str = "valid_from",
                     vt: str = "valid_to", small: bool = False) -> DataFrame:
    """Disjoint ``[seg_from, seg_to)`` segments per key with the winning version's payload.

    The winner has the latest ``valid_from``; ``tie_break`` orders versions that start
    together (first wins).
    """
    cand = _covering(dim, keys, vf, vt, small)
    order = [F.col(vf).desc(), *tie_break, *[F.col(c).asc_nulls_last() for c in payload]]
    w = Window.partitionBy(*keys, "seg_from").orderBy(*order)
    return (cand.withColumn("__rank", F.row_number().over(w))
                .filter(F.col("__rank") == 1)
                .select(*keys, "seg_from", "seg_to", *payload))


def aggregate_versions(dim: DataFrame, keys: Sequence[str], aggs: Sequence[Column],
                       vf: str = "valid_from", vt: str = "valid_to", small: bool = False) -> DataFrame:
    """Disjoint segments per key with aggregates over all versions covering each segment.

    Used for list membership, where repeated or overlapping entries must not repeat claims.
    """
    return (_covering(dim, keys, vf, vt, small)
            .groupBy(*keys, "seg_from", "seg_to").agg(*aggs))


# Copies of each segment when the dimension is too large to broadcast.
SALTS = 4


def salted(segments: DataFrame) -> DataFrame:
    """``segments`` copied over ``SALTS`` salts, for :func:`as_of_join` to join on key and salt.

    Segments keep the partitioning of their own resolution, which would bind the facts of a busy
    key to one task. With the salt both sides are shuffled for the join, so adaptive execution can
    split a skewed partition.
    """
    return segments.withColumn("__salt", F.explode(F.array(*map(F.lit, range(SALTS)))))


def as_of_join(facts: DataFrame, segments: DataFrame, on: Sequence[tuple[str | Column, str]],
               probe: Column, how: str = "left") -> DataFrame:
    """Join facts to resolved segments on key equality and ``seg_from <= probe < seg_to``.

    ``on`` pairs a fact column (name or expression) with a segment key column. The segment
    key and bound columns are dropped from the result, so only the payload is added.
    """
    seg_keys = [k for _, k in on]
    with_salt = "__salt" in segments.columns
    if with_salt:
        facts = facts.withColumn("__fact_salt", F.pmod(F.xxhash64(probe), F.lit(SALTS)).cast("int"))
    seg = segments.select(*[F.col(k).alias(f"__sk_{i}") for i, k in enumerate(seg_keys)],
                          F.col("seg_from").alias("__seg_from"), F.col("seg_to").alias("__seg_to"),
                          *[c for c in segments.columns if c not in (*seg_keys, "seg_from", "seg_to")])
    cond = []
    for i, (fact_col, _) in enumerate(on):
        left = facts[fact_col] if isinstance(fact_col, str) else fact_col
        cond.append(left == seg[f"__sk_{i}"])
    cond += [seg["__seg_from"] <= probe, probe < seg["__seg_to"]]
    if with_salt:
        cond.append(facts["__fact_salt"] == seg["__salt"])
    joined = facts.join(seg, cond, how)
    return joined.drop("__fact_salt", "__salt", *[f"__sk_{i}" for i in range(len(seg_keys))], "__seg_from", "__seg_to")
