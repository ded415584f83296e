"""Near-duplicate documents by MinHash bands and sequential Bayesian verification.

Every text becomes the set of its distinct word runs.  Documents with equal
sets are one class from the start.  Classes whose MinHash signatures share a
band are candidates; the groups that candidates form are cut into blocks, and
each block compares signatures a batch of hashes at a time, dropping a pair
as soon as the posterior chance of reaching the wanted similarity falls below
``miss``.  Pairs that survive are confirmed on their full sets.  Only links
that join two components leave a task, so a large group of near copies costs
one row per member and not one per pair.

A second pass compares documents that are still outside their group's largest
component with the group's other blocks, so no link between different texts
is lost at a block's edge.
"""

from __future__ import annotations

from functools import cache
from math import ceil, comb, log

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.llm.textarrays import mix, powers, shingle_sets, slices, text_bytes
from almanac.operators.graph import connected_components, cut_lineage
from almanac.tables import read_table

SHINGLE_WORDS = 5
#: A signature has bands of 8 hashes, so many that they miss a pair as similar as asked three times in a million.
BAND_ROWS, BAND_MISS = 8, 3e-6
#: Signatures are compared in batches of so many hashes.
BATCH = 32
MISS = 1e-4
#: Bytes of text that a task turns into sets at once; its arrays take many times as much memory.
TEXT_PART = 1 << 18
#: Documents compared at once in one task.
BLOCK = 512

SKETCH = "doc_id long, n_shingles long, set_id binary, bands array<long>"
#: Words of 64 bits in the filter of candidate ids.
FILTER_WORDS = 1 << 16
LINK = "src long, dst long"


def band_count(similarity: float) -> int:
    """Fewest bands of which a pair of this similarity shares one, but for ``BAND_MISS`` of all pairs."""
    return ceil(log(BAND_MISS) / log(1 - similarity**BAND_ROWS)) if similarity < 1 else 1


def signature(shingles: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """The least value of each permuted hash over the set."""
    low = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(factors), 2**32 - 1, dtype=np.uint32)
    for at in range(0, len(low), 4096):
        np.minimum(least, (factors[:, None] * low[None, at:at + 4096]).min(axis=1), out=least)
    return least


def _factors(bands: int) -> np.ndarray:
    """Odd multipliers, one for each hash of a signature."""
    return np.random.default_rng(85).integers(0, 2**32, bands * BAND_ROWS, dtype=np.uint32) | np.uint32(1)


def _sketches(bands: int):
    factors = _factors(bands)

    def sketch(batches):
        for part in slices(batches, size=TEXT_PART):
            sets = shingle_sets(*text_bytes(part["text"]), SHINGLE_WORDS)
            signs = np.array([signature(s, factors) for s in sets])
            keys = (signs.reshape(len(sets), bands, BAND_ROWS) * powers(BAND_ROWS + 1)[1:]).sum(axis=2, dtype=np.uint64)
            keys = mix(keys + np.arange(bands, dtype=np.uint64)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([
                part["doc_id"].cast(pa.int64()),
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
                pa.array(list(keys), pa.list_(pa.int64())),
            ], names=["doc_id", "n_shingles", "set_id", "bands"])
    return sketch


@cache
def least_matches(hashes: int, similarity: float, miss: float) -> int:
    """Fewest equal hashes, out of ``hashes``, at which a pair may still be as similar as asked.

    With a uniform prior the posterior chance of at least ``similarity`` after
    m matches is the chance of at most m successes in ``hashes`` + 1 trials.
    A task asks for the same few numbers in each of its many groups.
    """
    total = 0.0
    for m in range(hashes + 1):
        total += comb(hashes + 1, m) * similarity**m * (1 - similarity) ** (hashes + 1 - m)
        if total >= miss:
            return m
    return hashes


class Components:
    """Which of a task's documents are already joined."""

    def __init__(self):
        self.up: dict[int, int] = {}

    def find(self, x: int) -> int:
        while (y := self.up.get(x, x)) != x:
            self.up[x] = x = self.up.get(y, y)
        return x


def find_links(left: pd.DataFrame, right: pd.DataFrame, percent: int, miss: float) -> list[tuple[int, int]]:
    """Links between the rows of two blocks that join different components."""
    if not len(left) or not len(right):
        return []
    a = np.array([np.frombuffer(s, np.uint32) for s in left["signature"]])
    b = np.array([np.frombuffer(s, np.uint32) for s in right["signature"]])
    ids_a, ids_b = left["doc_id"].to_numpy(), right["doc_id"].to_numpy()
    comp_a, comp_b = left["component"].to_numpy(), right["component"].to_numpy()
    i, j = np.nonzero((comp_a[:, None] != comp_b[None, :]) & ((ids_a[:, None] < ids_b[None, :]) | (left is not right)))
    matches = np.zeros(len(i), dtype=np.int32)
    for at in range(0, a.shape[1], BATCH):
        for k in range(0, len(i), 1 << 16):
            part = slice(k, k + (1 << 16))
            matches[part] += (a[i[part], at:at + BATCH] == b[j[part], at:at + BATCH]).sum(axis=1, dtype=np.int32)
        keep = matches >= least_matches(min(at + BATCH, a.shape[1]), percent / 100, miss)
        i, j, matches = i[keep], j[keep], matches[keep]
    joined, links = Components(), []
    sets_a = [np.frombuffer(s, np.uint64) for s in left["shingles"]]
    sets_b = [np.frombuffer(s, np.uint64) for s in right["shingles"]]
    for k in np.argsort(-matches, kind="stable"):
        x, y = joined.find(int(comp_a[i[k]])), joined.find(int(comp_b[j[k]]))
        if x == y:
            continue
        s, t = sets_a[i[k]], sets_b[j[k]]
        both = len(np.intersect1d(s, t, assume_unique=True))
        if 100 * both >= percent * (len(s) + len(t) - both):
            joined.up[max(x, y)] = min(x, y)
            links.append((int(ids_a[i[k]]), int(ids_b[j[k]])))
    return links


def _with_sets(bands: int):
    factors = _factors(bands)

    def add(batches):
        for part in slices(batches, size=TEXT_PART):
            sets = shingle_sets(*text_bytes(part["text"]), SHINGLE_WORDS)
            names = [c for c in part.schema.names if c != "text"]
            yield pa.RecordBatch.from_arrays([
                *[part[c] for c in names], pa.array([s.tobytes() for s in sets], pa.binary()),
                pa.array([signature(s, factors).tobytes() for s in sets], pa.binary()),
            ], names=[*names, "shingles", "signature"])
    return add


def _may_be_among(ids: DataFrame) -> Column:
    """Whether a doc_id can be one of ``ids``: true for all of these, and for few others while the table is small.

    The ids set bits in a table of fixed size.  The fuller it gets, the more
    rows pass, but none is lost.
    """
    word = F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_WORDS))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(F.hash("doc_id"), F.lit(64)))
    words = np.zeros(FILTER_WORDS, dtype=np.int64)
    held = ids.groupBy(word.alias("word")).agg(F.bit_or(bit).alias("bits")).toPandas()
    words[held["word"]] = held["bits"]
    table = F.split(F.lit(",".join(map(str, words.tolist()))), ",").cast("array<bigint>")
    return F.get(table, word.cast("int")).bitwiseAND(bit) != 0


def near_duplicate_components(docs: DataFrame, percent: int = 85, miss: float = MISS) -> DataFrame:
    """One row per document: (doc_id, n_shingles, component_id, kept).

    Two documents are linked when their sets of distinct five-word runs share
    at least ``percent`` hundredths of their union; ``component_id`` is the
    smallest doc_id that links reach, and ``kept`` marks that document.
    Words are parted by ASCII white space, and A-Z count as a-z.  Texts of one
    to four words are a single run.  Null texts and texts without words have
    an empty set and stay alone.  Repeated rows are one document.  Columns other
    than doc_id and text are ignored.  Bands and signatures may miss a link: of
    pairs that just reach ``percent``, three in a million share no band, and
    about ``miss`` of the others are given up too early.
    """
    docs = docs.select("doc_id", "text")
    bands = band_count(percent / 100)
    sketches = cut_lineage(docs.mapInArrow(_sketches(bands), SKETCH))
    filled = sketches.where("n_shingles > 0")
    classes = cut_lineage(filled.groupBy("set_id").agg(F.min("doc_id").alias("doc_id")))
    rows = (filled.join(classes.select("doc_id"), "doc_id", "left_semi")
            .select("doc_id", F.explode("bands").alias("band")))
    near = (rows.groupBy("band").agg(F.min("doc_id").alias("dst"), F.count("*").alias("n")).where("n > 1"))
    # With all its pairs in one task, a document is linked there to a single other one.
    stars = cut_lineage(rows.join(near, "band").where("doc_id != dst")
                        .select(F.col("doc_id").alias("src"), "dst").repartition("src").distinct())
    members = stars.select(F.col("src").alias("id")).union(stars.select(F.col("dst").alias("id"))).distinct()
    groups = connected_components(members, stars).withColumnsRenamed({"id": "doc_id", "component": "cluster"})
    sizes = groups.groupBy("cluster").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    placed = (groups.join(sizes, "cluster")
              .withColumn("block", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")))
    # Only candidates have their texts shuffled, and their signatures kept.
    texts = docs.where(_may_be_among(groups))
    full = cut_lineage(placed.join(texts, "doc_id").mapInArrow(
        _with_sets(bands), "doc_id long, cluster long, blocks int, block int, shingles binary, signature binary"))

    def within(block: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(find_links(block, block, percent, miss), columns=["src", "dst"], dtype="int64")

    def across(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(find_links(left, right, percent, miss), columns=["src", "dst"], dtype="int64")

    own = full.withColumn("component", F.col("doc_id"))
    links = cut_lineage(own.groupBy("cluster", "block").applyInPandas(within, LINK))
    split = full.where("blocks > 1")
    if not split.isEmpty():
        parts = connected_components(split.select(F.col("doc_id").alias("id")), links)
        split = split.join(parts.withColumnRenamed("id", "doc_id"), "doc_id")
        counts = split.groupBy("cluster", "component").count()
        largest = counts.groupBy("cluster").agg(F.max_by("component", "count").alias("largest"))
        outside = cut_lineage(split.join(largest, "cluster").where("component != largest").drop("largest")
                              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
                              .where("other != block"))
        wanted = outside.select("cluster", F.col("block").alias("from"), F.col("other").alias("block")).distinct()
        facing = cut_lineage(split.join(wanted, ["cluster", "block"]))
        more = (outside.groupBy("cluster", "block", "other")
                .cogroup(facing.groupBy("cluster", "from", "block")).applyInPandas(across, LINK))
        links = cut_lineage(links.union(more))
    linked = links.select(F.col("dst").alias("id")).union(links.select(F.col("src").alias("id"))).distinct()
    found = connected_components(linked, links)
    labels = classes.join(found.withColumnRenamed("id", "doc_id"), "doc_id", "left").select(
        "set_id", F.coalesce("component", "doc_id").alias("component_id"))
    return (sketches.select("doc_id", "n_shingles", "set_id").join(labels, "set_id", "left")
            .withColumn("component_id", F.coalesce("component_id", "doc_id"))
            .select("doc_id", "n_shingles", "component_id", (F.col("component_id") == F.col("doc_id")).alias("kept")))


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate components of the whole ``documents`` table at 85 percent shared word runs."""
    return near_duplicate_components(read_table(spark, data_dir, "documents"))
