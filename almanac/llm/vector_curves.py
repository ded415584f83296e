"""Nearest neighbours of vectors along several shifted space-filling curves.

Vectors are projected to a few dimensions and ordered along a Hilbert curve,
once for each of several projections and shifts.  Spark range-partitions each
ordering; a window of neighbouring keys holds likely neighbours, and merging
the windows of all curves gives every query its first nearest vectors and the
distance that better ones must beat.

In many dimensions some neighbours are far away on every curve.  A last pass
over the ordered blocks therefore compares each query with the blocks whose
centre and radius allow a nearer vector, which makes the result exact.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from almanac.operators.graph import cut_lineage
from almanac.tables import read_table

CURVES = 4
CURVE_DIMENSIONS, CURVE_BITS = 6, 10
#: Vectors in a window of neighbouring keys, and in a block of the last pass.
WINDOW = 2048
#: Queries compared with a block at once.
QUERY_PACK = 1024
NEIGHBOURS = 10

PAIR = "query_id long, vec_id long, score double"


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Position along the Hilbert curve of each row of cell numbers below 2**bits.

    Gray-code rotations from the top bit down (Skilling, 2004).
    """
    x = cells.astype(np.int64).T.copy()
    for shift in range(bits - 1, 0, -1):
        low = (1 << shift) - 1
        for i in range(len(x)):
            high = (x[i] >> shift) & 1 == 1
            swap = np.where(high, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(high, low, swap)
            x[i] ^= swap
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    for shift in range(bits - 1, 0, -1):
        flip ^= np.where((x[-1] >> shift) & 1 == 1, (1 << shift) - 1, 0)
    x ^= flip
    key = np.zeros_like(x[0])
    for shift in range(bits - 1, -1, -1):
        for row in x:
            key = key << 1 | (row >> shift & 1)
    return key


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _curve_keys(dimension: int):
    rng = np.random.default_rng(64)
    axes = rng.normal(size=(CURVES, dimension, CURVE_DIMENSIONS)) / np.sqrt(dimension)
    shifts = rng.uniform(0, 0.5, (CURVES, CURVE_DIMENSIONS))

    def keys(batches):
        for batch in batches:
            if batch.num_rows:
                x = _matrix(batch["embedding"])
                # A squashed projection lies in (0, 1) for vectors of any length.
                size = np.linalg.norm(x, axis=1, keepdims=True) / np.sqrt(dimension)
                for curve in range(CURVES):
                    part = x @ axes[curve] / (np.abs(x @ axes[curve]) + 2 * size) / 2 + 0.5
                    cells = ((part + shifts[curve]) / 1.5 * 2**CURVE_BITS).astype(np.int64)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(x), curve, dtype=np.int32)), pa.array(hilbert_keys(cells, CURVE_BITS)),
                         *batch.columns], names=["curve", "key", *batch.schema.names])
    return keys


def nearest_in_block(queries: np.ndarray, query_ids: np.ndarray, limits: np.ndarray,
                     x: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Up to k nearest rows of ``x`` for each query, none farther than its limit, with exact distances."""
    square = (queries**2).sum(axis=1)[:, None] + (x**2).sum(axis=1)[None, :]
    near = square - 2 * queries @ x.T
    near[query_ids[:, None] == ids[None, :]] = np.inf
    # The quick form of the distance is off by rounding only; what it leaves in doubt is measured exactly.
    slack = 1e-9 * square
    cut = np.minimum(np.partition(near, k - 1, axis=1)[:, k - 1] if len(ids) > k else np.inf, limits**2)
    q, v = np.nonzero((near <= cut[:, None] + 2 * slack) & np.isfinite(near))
    score = np.sqrt(((queries[q] - x[v]) ** 2).sum(axis=1))
    order = np.lexsort((ids[v], score, q))
    q, v, score = q[order], v[order], score[order]
    rank = np.arange(len(q)) - np.searchsorted(q, q)
    return query_ids[q[rank < k]], ids[v[rank < k]], score[rank < k]


def _pairs(found) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in found], names=["query_id", "vec_id", "score"])


def _windows(k: int):
    def search(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, WINDOW):
                part = batch.slice(start, WINDOW)
                asks = part["is_query"].to_numpy(zero_copy_only=False)
                if asks.any():
                    x, ids = _matrix(part["embedding"]), part["vec_id"].to_numpy()
                    yield _pairs(nearest_in_block(x[asks], ids[asks], np.full(asks.sum(), np.inf), x, ids, k))
    return search


def _blocks(batches):
    for batch in batches:
        for start in range(0, batch.num_rows, WINDOW):
            part = batch.slice(start, WINDOW)
            yield pa.RecordBatch.from_arrays([
                pa.array([part["vec_id"].to_numpy().tobytes()], pa.binary()),
                pa.array([_matrix(part["embedding"]).tobytes()], pa.binary())], names=["ids", "vectors"])


def _complete(k: int):
    def search(batches):
        for batch in batches:
            for row in batch.to_pylist():
                ids, query_ids = np.frombuffer(row["ids"], np.int64), np.array([q["vec_id"] for q in row["queries"]])
                x = np.frombuffer(row["vectors"]).reshape(len(ids), -1)
                queries = np.array([q["embedding"] for q in row["queries"]])
                limits = np.array([np.inf if q["limit"] is None else q["limit"] for q in row["queries"]])
                centre = x.mean(axis=0)
                radius = np.sqrt(((x - centre) ** 2).sum(axis=1).max())
                open_ = np.sqrt(((queries - centre) ** 2).sum(axis=1)) - radius <= limits * (1 + 1e-9)
                if open_.any():
                    yield _pairs(nearest_in_block(queries[open_], query_ids[open_], limits[open_], x, ids, k))
    return search


def _best(pairs: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return pairs.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = NEIGHBOURS) -> DataFrame:
    """The k nearest other vectors of each query: (query_id, rank, vec_id, score), nearest first.

    ``score`` is the Euclidean distance in double precision; ties go to the
    smaller vec_id.  Vectors that are null, all zero, or hold null, NaN or
    infinite values take no part, and neither do those of another length than
    most.  With fewer than k candidates all are returned; other columns are
    ignored.
    """
    usable = (F.forall("embedding", lambda v: v.isNotNull() & (F.abs(v) < float("inf")) & ~F.isnan(v))
              & F.exists("embedding", lambda v: v != 0))
    rows = (vectors.where(F.col("vec_id").isNotNull() & usable)
            .select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"),
                    F.coalesce(is_query, F.lit(False)).alias("is_query")))
    common = rows.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    if common is None:
        return rows.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows = rows.where(F.size("embedding") == common.n)
    schema = "curve int, key long, vec_id long, embedding array<double>, is_query boolean"
    ordered = cut_lineage(rows.mapInArrow(_curve_keys(common.n), schema)
                          .repartitionByRange("curve", "key", "vec_id").sortWithinPartitions("curve", "key", "vec_id"))
    likely = cut_lineage(_best(ordered.mapInArrow(_windows(k), PAIR), k))
    limits = likely.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("score").alias("limit"))
    queries = rows.where("is_query").join(limits, "vec_id", "left")
    packs = max(1, -(-queries.count() // QUERY_PACK))
    queries = (queries.groupBy(F.pmod(F.xxhash64("vec_id"), F.lit(packs)).cast("int").alias("pack"))
               .agg(F.collect_list(F.struct("vec_id", "embedding", "limit")).alias("queries")))
    blocks = (ordered.where("curve = 0").mapInArrow(_blocks, "ids binary, vectors binary")
              .withColumn("pack", F.explode(F.sequence(F.lit(0), F.lit(packs - 1)))))
    rest = blocks.join(queries, "pack").mapInArrow(_complete(k), PAIR)
    return _best(likely.select("query_id", "vec_id", "score").union(rest), k).select(
        "query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth row of ``embeddings``."""
    return nearest_neighbours(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)
