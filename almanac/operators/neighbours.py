"""Exact nearest neighbours among vectors of any length, by distances to pivots.

A few of the vectors serve as pivots.  Every candidate belongs to its nearest
pivot and, by its distance to it, to one of the pivot's rings.  A searching
vector first meets the ring that it would lie in itself; the best candidate
there limits the search.  By the triangle inequality, a ring can only hold a
nearer one if its distance from the pivot differs from the searching vector's
by no more than that limit, so all other rings are skipped.  Searching vectors
and rings meet in lots of bounded size, which are compared as matrices.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from almanac.operators import vectors as v
from almanac.operators.graph import cut_lineage
from almanac.operators.relational import top_per_group

PIVOTS = 32
#: Candidates that a ring holds on average.
RING = 4096
#: Searching vectors, and candidates, that are compared at once.
TOGETHER = 1 << 14
#: Distances that a task holds at once.
CELLS = 1 << 21


def _to_pivots(rows: DataFrame, pivots: DataFrame) -> DataFrame:
    """Add ``away``, the distance from each row's vector to every pivot of its length."""
    return rows.withColumn("dim", F.size("vector")).join(F.broadcast(pivots), "dim").withColumn(
        "away", F.transform("pivots", lambda p: v.distance(F.col("vector"), p))).drop("pivots")


def _closest(tolerance: float, other_only: bool):
    """Compares a lot (qid, vector, reach) with candidates (rid, candidate) of the same length.

    Gives, within its reach, each searching vector's nearest candidates: all
    that may be as near as the nearest one.  Matrix products find them, with
    allowance for their rounding, and differences then measure them.
    """
    cells = CELLS

    def matrix(vectors: pa.ChunkedArray) -> np.ndarray:
        return vectors.combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)

    def compare(asked: pa.Table, held: pa.Table) -> pa.Table:
        q, c = matrix(asked["vector"]), matrix(held["candidate"])
        reach = asked["reach"].to_numpy()
        if other_only:
            ids = pa.chunked_array([*asked["qid"].chunks, *held["rid"].chunks]).combine_chunks().dictionary_encode().indices.to_numpy()
        rounding = 8 * (q.shape[1] + 8) * np.finfo(float).eps
        cc = (c * c).sum(axis=1)
        rows, columns, distances = [], [], []
        step = max(1, cells // len(c))
        for at in range(0, len(q), step):
            part = q[at:at + step]
            size = (part * part).sum(axis=1)[:, None] + cc
            least = size * (1 - rounding) - 2 * (part @ c.T)
            if other_only:
                least[ids[at:at + len(part), None] == ids[len(q):]] = np.inf
            best = least.argmin(axis=1)[:, None]
            most = np.take_along_axis(least, best, 1) + 2 * rounding * np.take_along_axis(size, best, 1)
            limit = np.minimum(np.sqrt(np.maximum(most, 0)) + tolerance, reach[at:at + len(part), None])
            i, j = np.nonzero((least <= limit * limit * (1 + rounding)) & (least < np.inf))
            for some in range(0, len(i), max(1, cells // q.shape[1])):
                k = slice(some, some + max(1, cells // q.shape[1]))
                distance = np.sqrt(((part[i[k]] - c[j[k]]) ** 2).sum(axis=1))
                near = distance <= reach[at + i[k]]
                rows.append(at + i[k][near])
                columns.append(j[k][near])
                distances.append(distance[near])
        rows, columns, distances = (np.concatenate(x) if x else np.array([], kind) for x, kind in
                                    ((rows, int), (columns, int), (distances, float)))
        return pa.table({"qid": asked["qid"].take(pa.array(rows)), "rid": held["rid"].take(pa.array(columns)), "distance": distances})

    def in_both(asked: pa.Table, held: pa.Table) -> pa.Table:
        if len(asked) and len(held):
            return compare(asked, held)
        return pa.table({"qid": asked["qid"].slice(0, 0), "rid": held["rid"].slice(0, 0), "distance": pa.array([], pa.float64())})
    return in_both


def nearest_neighbours(searching: DataFrame, candidates: DataFrame, tolerance: float = 1e-9,
                       other_only: bool = False) -> DataFrame:
    """(qid, rid, distance): the nearest of ``candidates`` (rid, vector) for every row of ``searching`` (qid, vector).

    Only vectors of the same length are compared.  Distances that differ by
    at most ``tolerance`` are equal, and the smallest rid wins.  With
    ``other_only`` a candidate whose rid equals the qid does not count.
    Vectors must hold finite numbers, and qids must be unique; rows without
    any candidate of their length are left out.
    """
    # Of equal vectors, only the smallest rid can win, or the next one where a vector must not find itself.
    candidates = cut_lineage(top_per_group(candidates.select("rid", "vector").distinct(), ["vector"], ["rid"], 2 if other_only else 1)
                             .select("rid", "vector"))
    # At most PIVOTS vectors of each length, as one row.
    chosen = top_per_group(candidates.select(F.size("vector").alias("dim"), "vector").distinct(), ["dim"],
                           [F.xxhash64("vector"), F.col("vector")], PIVOTS)
    pivots = cut_lineage(chosen.groupBy("dim").agg(F.collect_list("vector").alias("pivots")))
    away = F.array_min("away")
    homed = cut_lineage(_to_pivots(candidates, pivots).select(
        "rid", "dim", F.col("vector").alias("candidate"), F.array_position("away", away).alias("pivot"), away.alias("r")))
    rings = homed.groupBy("dim", "pivot").agg(F.min("r").alias("low"), F.max("r").alias("high"), F.count("*").alias("n"))
    count = F.ceil(F.col("n") / RING)
    rings = cut_lineage(rings.select("dim", "pivot", "low", "high", count.alias("rings"),
                                     F.greatest((F.col("high") - F.col("low")) / count, F.lit(1e-300)).alias("width")))

    def ring(distance: Column) -> Column:
        place = F.floor((distance - F.col("low")) / F.col("width"))
        return F.greatest(F.least(place, F.col("rings") - 1), F.lit(0)).cast("long")

    place = ["dim", "pivot", "ring"]
    stored = cut_lineage(homed.join(rings, ["dim", "pivot"]).select(
        "dim", "pivot", ring(F.col("r")).alias("ring"), "rid", "candidate"))
    # Many candidates may be equally far from a pivot, so a ring can need several parts.
    parts = cut_lineage(stored.groupBy(*place).agg(F.ceil(F.count("*") / TOGETHER).alias("parts")))
    stored = cut_lineage(stored.join(parts, place).withColumn("part", F.pmod(F.xxhash64("candidate"), "parts")).drop("parts"))
    asking = cut_lineage(_to_pivots(searching, pivots).select("qid", "dim", "vector", "away"))
    lots = math.ceil(asking.count() / TOGETHER) or 1

    def meet(asked: DataFrame) -> DataFrame:
        """(qid, rid, distance) from (dim, pivot, ring, qid, vector, reach): the nearest in each part of those rings."""
        asked = (asked.join(parts, place).withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
                 .withColumn("lot", F.pmod(F.xxhash64("qid"), F.lit(lots))))
        key = [*place, "part", "lot"]
        held = stored.join(asked.select(*key).distinct(), key[:-1])
        kinds = f"qid {asking.schema['qid'].dataType.simpleString()}, rid {stored.schema['rid'].dataType.simpleString()}, distance double"
        held = held.select(*key, "rid", "candidate").toDF(*key, "rid", "candidate")
        return (asked.select(*key, "qid", "vector", "reach").groupBy(*key).cogroup(held.groupBy(*key))
                .applyInArrow(_closest(tolerance, other_only), kinds))

    at_home = (asking.withColumn("pivot", F.array_position("away", away)).join(rings, ["dim", "pivot"])
               .select("dim", "pivot", ring(away).alias("ring"), "qid", "vector", F.lit(math.inf).alias("reach")))
    limits = cut_lineage(meet(at_home).groupBy("qid").agg(F.min("distance").alias("limit")))
    # Bounds and distances are rounded separately, hence the allowance.
    reach = F.coalesce("limit", F.lit(math.inf)) * (1 + 1e-9) + tolerance
    near = cut_lineage(meet(
        asking.join(limits, "qid", "left").withColumn("reach", reach)
        .select("qid", "dim", "vector", "reach", F.posexplode("away").alias("pivot", "r"))
        .withColumn("pivot", F.col("pivot").cast("long") + 1).join(rings, ["dim", "pivot"])
        .where((F.col("r") - F.col("reach") <= F.col("high")) & (F.col("r") + F.col("reach") >= F.col("low")))
        .withColumn("ring", F.explode(F.sequence(ring(F.greatest(F.col("r") - F.col("reach"), F.col("low"))),
                                                 ring(F.least(F.col("r") + F.col("reach"), F.col("high"))))))))
    nearest = near.groupBy("qid").agg(F.min("distance").alias("least"))
    return (near.join(nearest, "qid").where(F.col("distance") <= F.col("least") + tolerance)
            .groupBy("qid").agg(F.min("rid").alias("rid"), F.min("least").alias("distance")))
