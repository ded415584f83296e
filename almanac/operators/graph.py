"""Graph jobs on edge tables, as rounds of joins and aggregates.

The graph never leaves the cluster: every round is a DataFrame plan over
the edge table and a per-vertex state table, and the state is checkpointed
into the shared checkpoint folder each round so plans do not grow and a
lost executor recomputes at most one round.  Only counts (to detect
convergence) reach the driver.

Vertex and edge tables use ``id`` for vertices and ``src``/``dst`` for arcs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from almanac.session import scratch_path


def remove_own(spark, path: str) -> None:
    """Delete a folder this library wrote earlier in the same run."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` as a table in the shared checkpoint folder and read it back.

    The copy has no lineage to recompute after a lost executor, and its
    size statistics come from the files.  (A checkpointed plan keeps the
    estimates of the plan that made it; over many rounds of joins those
    estimates multiply without bound.)
    """
    spark = df.sparkSession
    path = scratch_path(spark, "round")
    df.write.mode("errorifexists").parquet(path)
    # With the schema given, Spark need not run a job to find it.
    return spark.read.schema(df.schema).parquet(path)


class RoundState:
    """Keeps the state tables of an iterative job.

    ``keep(df)`` materialises a state table and returns it with its row
    count (read from the Parquet footers, so no second pass).  Every
    ``write_every``-th table is written to the checkpoint folder; the ones
    in between are persisted.  The default writes every round: a persisted
    table keeps its full logical plan, and plans that refer to the previous
    state twice per round grow quickly.
    """

    def __init__(self, write_every: int = 1, hold: int = 3):
        self.write_every = write_every
        self.hold = hold
        self.calls = 0
        self.persisted: list[DataFrame] = []
        self.written: list[tuple[DataFrame, str]] = []

    def keep(self, df: DataFrame) -> tuple[DataFrame, int]:
        self.calls += 1
        if self.calls % self.write_every == 0:
            spark = df.sparkSession
            path = scratch_path(spark, "round")
            df.write.mode("errorifexists").parquet(path)
            stored = spark.read.schema(df.schema).parquet(path)
            self.written.append((stored, path))
            n = stored.count()
        else:
            stored = df.persist()
            n = stored.count()
            self.persisted.append(stored)
        while len(self.persisted) > self.hold * self.write_every:
            self.persisted.pop(0).unpersist()
        # Round tables more than ``hold`` rounds old are no longer read by
        # anything: later rounds were computed from newer tables.
        while len(self.written) > self.hold:
            old, path = self.written.pop(0)
            remove_own(old.sparkSession, path)
        return stored, n

    def release(self) -> None:
        """Drop every kept table; call after the job's result has been written."""
        for frame in self.persisted:
            frame.unpersist()
        self.persisted = []
        for old, path in self.written:
            remove_own(old.sparkSession, path)
        self.written = []


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


#: Level tables are merged whenever so many of one size have come together.
MERGE_TABLES = 8


def expand_levels(start: DataFrame, step, key: Sequence[str], wanted: DataFrame | None = None) -> DataFrame:
    """Breadth-first expansion by levels.

    ``start`` holds level 0; ``step(frontier, level)`` proposes the rows of
    the next level.  Proposals whose ``key`` was already reached are dropped
    with an anti join against what was reached before.  Levels are merged
    into larger tables as they pile up, so a search of any depth reads a few
    tables per level and rewrites each row only a few times.  With ``wanted``,
    a table of distinct keys, the search ends at the level that reaches the
    last of them.
    """
    state = RoundState(hold=1_000_000)
    frontier, _ = state.keep(start)
    tiers = [[frontier]]
    missing = None if wanted is None else wanted.count()
    for level in count(1):
        reached = [table for tier in tiers for table in tier]
        if missing:
            missing -= wanted.join(frontier, list(key), "left_semi").count()
        if missing == 0:
            out = cut_lineage(union_all(reached))
            state.release()
            return out
        seen = union_all([table.select(*key) for table in reached])
        frontier, n = state.keep(step(frontier, level).join(seen, list(key), "left_anti"))
        if n == 0:
            out = cut_lineage(union_all(reached))
            state.release()
            return out
        tiers[0].append(frontier)
        for size in count():
            if len(tiers[size]) < MERGE_TABLES:
                break
            merged, _ = state.keep(union_all(tiers[size]))
            tiers[size] = []
            if size + 1 == len(tiers):
                tiers.append([])
            tiers[size + 1].append(merged)


def settle(start: DataFrame, key: Sequence[str], offers: Callable[[DataFrame], DataFrame],
           better: Callable[[str, str], Column], rounds: int | None = None) -> DataFrame:
    """Improve the values of a keyed table until none gets better.

    ``offers(changed)`` proposes values, at most one row per key, from the rows
    that changed last; ``better(new, old)`` compares two value structs by name.
    A round writes the changed rows only: the table is the newest row of each
    key over all rounds.  The rounds' tables are merged as they pile up, so
    each row is rewritten a few times at most.  Raises if values still change
    after ``rounds`` rounds.
    """
    values = [c for c in start.columns if c not in key]
    state, offered = RoundState(hold=1_000_000), RoundState(hold=1)

    def newest(tables: Sequence[DataFrame]) -> DataFrame:
        # Column by column, as Spark would sort all rows to find the greatest struct of a key.
        return union_all(tables).groupBy(*key).agg(*[F.max_by(c, "round").alias(c) for c in values],
                                                   F.max("round").alias("round"))

    changed, _ = state.keep(start.select(*key, *values, F.lit(0).alias("round")))
    tiers = [[changed]]
    for turn in count(1):
        known = [table for tier in tiers for table in tier]
        # Written, as both joins below read the offers; a short list of them is then sent to the tables.
        new, _ = offered.keep(offers(changed.select(*key, *values)).select(*key, F.struct(*values).alias("new")))
        touched = newest([union_all(known).join(new.select(*key), list(key), "left_semi")]).select(
            *key, F.struct(*values).alias("value"))
        changed, n = state.keep(new.join(touched, list(key), "left").where(F.col("value").isNull() | better("new", "value"))
                                .select(*key, "new.*", F.lit(turn).alias("round")))
        if n == 0:
            out = cut_lineage(newest(known).select(*key, *values))
            state.release()
            offered.release()
            return out
        if rounds is not None and turn > rounds:
            raise ValueError("values still improve after the last round")
        tiers[0].append(changed)
        for size in count():
            if len(tiers[size]) < MERGE_TABLES:
                break
            merged, _ = state.keep(newest(tiers[size]))
            tiers[size] = []
            if size + 1 == len(tiers):
                tiers.append([])
            tiers[size + 1].append(merged)


# ---------------------------------------------------------------------------
# Reverse graph
# ---------------------------------------------------------------------------

def incoming(edges: DataFrame, vertices: DataFrame) -> DataFrame:
    """Per vertex: sorted distinct sources of arcs into it, in- and out-degree."""
    ins = edges.groupBy(F.col("dst").alias("id")).agg(F.array_sort(F.collect_set("src")).alias("from_ids"))
    outs = edges.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("out_degree"))
    return (vertices.select("id").join(ins, "id", "left").join(outs, "id", "left")
            .select(F.col("id").alias("vertex"),
                    F.coalesce("from_ids", F.array().cast("array<bigint>")).alias("from_ids"),
                    F.size(F.coalesce("from_ids", F.array().cast("array<bigint>"))).alias("in_degree"),
                    F.coalesce("out_degree", F.lit(0)).cast("int").alias("out_degree")))


# ---------------------------------------------------------------------------
# Connected components: large-star / small-star (Kiveris et al., 2014)
# ---------------------------------------------------------------------------

#: A task links at most so many vertices before it passes its stars on.
LINKED_AT_ONCE = 1 << 20
#: A key with more than this share of all rows is joined where its rows lie.
HOT_SHARE = 1 / 1000


def _stars(pairs: DataFrame) -> DataFrame:
    """Pairs that link the same vertices, with every vertex linked to the smallest one that its task knows.

    Each task joins its own pairs by union-find before anything is shuffled,
    which leaves fewer pairs than vertices.
    """
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        above: dict = {}

        def top(v):
            root = v
            while (up := above.get(root, root)) != root:
                root = up
            while v != root:
                above[v], v = root, above[v]
            return root

        def stars() -> pa.RecordBatch:
            ends = [(v, root) for v in above if (root := top(v)) != v]
            return pa.RecordBatch.from_arrays([pa.array(side, kind) for side in (zip(*ends) if ends else ((), ()))],
                                              names=["a", "b"])
        for batch in batches:
            kind = batch["a"].type
            for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist(), strict=True):
                low, high = sorted((top(a), top(b)))
                if low != high:
                    above[high] = low
            if len(above) > LINKED_AT_ONCE:
                yield stars()
                above.clear()
        if above:
            yield stars()
    return pairs.mapInArrow(link, pairs.schema)


def _with_groups(rows: DataFrame, groups: DataFrame, key: str, total: int) -> DataFrame:
    """Join ``rows`` with ``groups``, which has one row per key and the key's number of rows as ``n``.

    A key that holds a large share of all ``total`` rows would end up in one
    task.  There are few such keys, so their groups are sent to the rows.
    """
    large = F.col("n") > max(16, total * HOT_SHARE)
    # Fewer than 1 / HOT_SHARE groups can be that large.
    hot = F.broadcast(groups.where(large))
    return rows.join(hot, key).unionByName(
        rows.join(hot.select(key), key, "left_anti").join(groups.where(~large), key))


def _both_ways(pairs: DataFrame) -> DataFrame:
    return pairs.toDF("u", "v").unionByName(pairs.toDF("v", "u"))


def _large_star(pairs: DataFrame, total: int) -> DataFrame:
    nb = _both_ways(pairs)
    low = nb.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"), F.count("*").alias("n"))
    return (_with_groups(nb.where(F.col("v") > F.col("u")), low, "u", 2 * total)
            .select(F.col("v").alias("a"), F.col("m").alias("b")).distinct())


def _small_star(pairs: DataFrame, total: int) -> DataFrame:
    nb = _both_ways(pairs).where(F.col("v") < F.col("u"))
    low = nb.groupBy("u").agg(F.min("v").alias("m"), F.count("*").alias("n"))
    moved = _with_groups(nb, low, "u", total).select(F.col("v").alias("a"), F.col("m").alias("b"))
    own = low.select(F.col("u").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(own).where(F.col("a") != F.col("b")).distinct()


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """(id, component): component is the smallest vertex id of its undirected component.

    Tasks first link what their own edges connect.  Alternating large-star and
    small-star rounds then turn the pairs left into one star per component,
    centred on its smallest id, in O(log^2 n) rounds; the labelling does not
    depend on edge order.  No round brings the many pairs of a centre together.
    """
    pairs = edges.select(F.col("src").alias("a"), F.col("dst").alias("b")).where(F.col("a") != F.col("b"))
    state = RoundState()
    pairs, n = state.keep(_stars(pairs))
    while n:
        linked, m = state.keep(_large_star(pairs, n))
        nxt, m = state.keep(_small_star(linked, m))
        if m == n and nxt.exceptAll(pairs).isEmpty():
            break
        pairs, n = nxt, m
    star = _both_ways(pairs).groupBy(F.col("u").alias("id")).agg(F.min("v").alias("m"))
    out = cut_lineage(vertices.select("id").distinct().join(star, "id", "left")
                      .select("id", F.least(F.col("id"), F.coalesce("m", F.col("id"))).alias("component")))
    state.release()
    return out


def with_sizes(labels: DataFrame, label: str = "component") -> DataFrame:
    """Add the number of vertices that share each label."""
    sizes = labels.groupBy(label).agg(F.count(F.lit(1)).alias("n"))
    return _with_groups(labels, sizes, label, labels.count()).withColumnRenamed("n", "size")


# ---------------------------------------------------------------------------
# Breadth-first search
# ---------------------------------------------------------------------------

def bfs(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Fewest-arc distances from each source: (source, id, hops, parent).

    ``sources`` has columns (source).  The parent is the smallest vertex one
    hop closer with an arc to the vertex; sources have parent -1.  Each
    round expands only the newest frontier and drops vertices already seen
    (an anti join), so total work is proportional to the reached edges.
    """
    arcs = edges.select(F.col("src").alias("u"), F.col("dst").alias("id"))
    start = sources.select("source", F.col("source").alias("id"), F.lit(0).alias("hops"),
                           F.lit(-1).cast("long").alias("parent"))

    def step(frontier, level):
        return (frontier.select("source", F.col("id").alias("u")).join(arcs, "u")
                .groupBy("source", "id").agg(F.min("u").alias("parent"))
                .select("source", "id", F.lit(level).alias("hops"), "parent"))

    return expand_levels(start, step, ["source", "id"])


# ---------------------------------------------------------------------------
# Shortest paths
# ---------------------------------------------------------------------------

def shortest_paths(edges: DataFrame, sources: DataFrame, weight: str = "w",
                   rel_tol: float = 1e-9) -> DataFrame:
    """Least total weight from each source: (source, id, dist, hops, parent).

    Only vertices that got nearer pass their distance on, and only they are
    written.  Lengths within ``rel_tol`` are equal; among equal ones fewer arcs
    win.  A round adds one arc to every way, so a vertex has its distance from
    the first round on in which a shortest way has enough arcs, and later ways
    as long as that one change nothing.  A last pass over the arcs finds each
    vertex's smallest predecessor that fits both.  Raises on a negative cycle
    (distances still falling after |V| rounds).
    """
    arcs = edges.select(F.col("src").alias("u"), F.col("dst").alias("id"), F.col(weight).alias("w"))
    limit = arcs.select("u").union(arcs.select("id")).distinct().count()
    start = sources.select("source", F.col("source").alias("id"), F.lit(0.0).alias("dist"), F.lit(0).alias("hops"))

    def same(a: Column, b: Column) -> Column:
        return F.abs(a - b) <= rel_tol * F.greatest(F.abs(a), F.abs(b), F.lit(1.0))

    def offers(changed: DataFrame) -> DataFrame:
        # What changed in one round all has the same number of arcs.
        return (changed.withColumnRenamed("id", "u").join(arcs, "u").groupBy("source", "id")
                .agg(F.min(F.col("dist") + F.col("w")).alias("dist"), (F.min("hops") + 1).alias("hops")))

    def better(new: str, old: str) -> Column:
        new, old = F.col(f"{new}.dist"), F.col(f"{old}.dist")
        return (new < old) & ~same(new, old)

    found = settle(start, ["source", "id"], offers, better, limit + 1)
    before = found.select("source", F.col("id").alias("u"), F.col("dist").alias("before"), F.col("hops").alias("step"))
    parents = (before.join(arcs, "u").join(found, ["source", "id"])
               .where((F.col("step") + 1 == F.col("hops")) & same(F.col("before") + F.col("w"), F.col("dist")))
               .groupBy("source", "id").agg(F.min("u").alias("parent")))
    return found.join(parents, ["source", "id"], "left").withColumn(
        "parent", F.when(F.col("hops") == 0, F.lit(-1)).otherwise(F.col("parent")))


#: First search radius in mean arc lengths, and how it grows at most for the pairs not yet decided.
FIRST_REACH, REACH_GROWTH = 1 / 4, 2


def _labels(arcs: DataFrame, labels: DataFrame) -> DataFrame:
    """(ahead, stop, id, dist, last, first, reach): distances from each stop, continued from ``labels``.

    ``arcs`` is (ahead, u, v, w).  Only vertices within their stop's ``reach``
    are listed.  ``last`` is the vertex before ``id`` on the way there, and
    ``first`` the one after the stop.
    """
    def offers(changed: DataFrame) -> DataFrame:
        way = F.struct((F.col("dist") + F.col("w")).alias("dist"), F.col("u").alias("last"),
                       F.when(F.col("last") < 0, F.col("v")).otherwise(F.col("first")).alias("first"), "reach")
        return (changed.withColumnRenamed("id", "u").join(arcs, ["ahead", "u"]).where("dist + w <= reach")
                .groupBy("ahead", "stop", F.col("v").alias("id")).agg(F.min(way).alias("way"))
                .select("ahead", "stop", "id", "way.*"))

    return settle(labels, ["ahead", "stop", "id"], offers, lambda new, old: F.col(f"{new}.dist") < F.col(f"{old}.dist"))


def paths_between(edges: DataFrame, pairs: DataFrame, weight: str = "w") -> DataFrame:
    """(start, end, dist, previous) for every distinct pair (start, end) that a path joins; weights are not negative.

    Every start gets a short list of vertices that it reaches, every end a
    list of those that reach it, both up to half the way.  The shortest path
    crosses from one list to the other by one arc, so joining them over the
    arcs answers all pairs at once.
    Lists begin short and grow only for pairs farther apart than their reach,
    never beyond half the best way known, so near pairs look at few vertices.
    ``previous`` is the vertex before the end on such a path, -1 from a vertex
    to itself.
    """
    sides = F.array(F.struct(F.lit(True).alias("ahead"), F.col("src").alias("u"), F.col("dst").alias("v"), F.col(weight).alias("w")),
                    F.struct(F.lit(False).alias("ahead"), F.col("dst").alias("u"), F.col("src").alias("v"), F.col(weight).alias("w")))
    arcs = cut_lineage(edges.select(F.inline(sides)))
    reach = FIRST_REACH * (arcs.agg(F.avg("w")).first()[0] or 0.0)
    open_pairs = cut_lineage(pairs.select("start", "end").distinct().withColumn("reach", F.lit(float(reach))))
    ends = F.array(F.struct(F.lit(True).alias("ahead"), F.col("start").alias("stop")),
                   F.struct(F.lit(False).alias("ahead"), F.col("end").alias("stop")))
    none = F.lit(-1).cast("long")
    labels = open_pairs.select(F.inline(ends)).distinct().select(
        "ahead", "stop", F.col("stop").alias("id"), F.lit(0.0).alias("dist"), none.alias("last"), none.alias("first"))
    longest = cut_lineage(arcs.groupBy("ahead", F.col("u").alias("id")).agg(F.max("w").alias("longest")))
    found = []
    while True:
        reaches = open_pairs.select("reach", F.inline(ends)).groupBy("ahead", "stop").agg(F.max("reach").alias("reach"))
        labels = _labels(arcs, labels.drop("reach").join(reaches, ["ahead", "stop"]))
        out, into = labels.where("ahead"), labels.where("not ahead")
        previous = F.when(F.col("id") == F.col("end"), F.col("out_last")).otherwise(F.col("into_first"))
        crossed = (out.where("id = stop").select("stop", "id", "dist", "last")
                   .unionByName(out.select("ahead", "stop", F.col("id").alias("u"), "dist", "reach").join(arcs, ["ahead", "u"])
                                .where("dist + w <= 2 * reach")
                                .select("stop", F.col("v").alias("id"), (F.col("dist") + F.col("w")).alias("dist"), F.col("u").alias("last"))))
        met = (open_pairs.join(crossed.select(F.col("stop").alias("start"), "id", F.col("dist").alias("out_dist"),
                                              F.col("last").alias("out_last")), "start")
               .join(into.select(F.col("stop").alias("end"), "id", F.col("dist").alias("into_dist"),
                                 F.col("first").alias("into_first")), ["end", "id"])
               .groupBy("start", "end").agg(F.min(F.struct((F.col("out_dist") + F.col("into_dist")).alias("dist"),
                                                           previous.alias("previous"))).alias("best"))
               .select("start", "end", "best.*"))
        # A list from which no arc leads beyond its reach is complete.
        open_ends = labels.join(longest, ["ahead", "id"]).where("dist + longest > reach").select("ahead", "stop").distinct()
        growing = [open_ends.where(side).select(F.col("stop").alias(name), F.lit(True).alias(f"{name}_grows"))
                   for side, name in (("ahead", "start"), ("not ahead", "end"))]
        decided = F.coalesce(F.col("dist") <= 2 * F.col("reach"), F.lit(False)) | F.col("start_grows").isNull() | F.col("end_grows").isNull()
        tried = cut_lineage(open_pairs.join(met, ["start", "end"], "left").join(growing[0], "start", "left")
                            .join(growing[1], "end", "left").withColumn("decided", decided))
        found.append(tried.where("decided and dist is not null").select("start", "end", "dist", "previous"))
        # Half the best way known is enough; the margin covers rounding.
        open_pairs = tried.where("not decided").select(
            "start", "end", F.least(F.col("dist") * (0.5 + 1e-9), F.col("reach") * REACH_GROWTH).alias("reach"))
        if open_pairs.isEmpty():
            return union_all(found)


# ---------------------------------------------------------------------------
# Strongly connected components: colouring (forward min label, backward check)
# ---------------------------------------------------------------------------

def _forward_min_label(vertices: DataFrame, arcs: DataFrame) -> DataFrame:
    """colour(v) = smallest id that reaches v (v included), by propagation to a fixpoint."""
    def offers(changed: DataFrame) -> DataFrame:
        return (changed.withColumnRenamed("id", "src").join(arcs, "src").groupBy(F.col("dst").alias("id"))
                .agg(F.min("colour").alias("colour")))

    return settle(vertices.select("id", F.col("id").alias("colour")), ["id"], offers, lambda new, old: F.col(new) < F.col(old))


def _backward_within_colour(label: DataFrame, arcs: DataFrame) -> DataFrame:
    """Vertices that reach their colour's root (the vertex whose id is the colour) within the colour."""
    coloured = arcs.join(label.select(F.col("id").alias("src"), F.col("colour").alias("cs")), "src") \
        .join(label.select(F.col("id").alias("dst"), F.col("colour").alias("cd")), "dst") \
        .where(F.col("cs") == F.col("cd")).select("src", "dst", F.col("cs").alias("colour"))
    coloured = cut_lineage(coloured)
    start = label.where(F.col("id") == F.col("colour")).select("id", "colour")

    def step(frontier, level):
        return (frontier.select(F.col("id").alias("dst"), "colour").join(coloured, ["dst", "colour"])
                .select(F.col("src").alias("id"), "colour").distinct())

    return expand_levels(start, step, ["id"])


def _within_cycles(arcs: DataFrame) -> DataFrame:
    """The arcs left when vertices without an arc in, or without one out, are taken away until none is left."""
    state = RoundState()
    arcs, n = state.keep(arcs)
    while True:
        through = arcs.select(F.col("src").alias("id")).intersect(arcs.select(F.col("dst").alias("id")))
        inner, m = state.keep(arcs.join(through.withColumnRenamed("id", "src"), "src", "left_semi")
                              .join(through.withColumnRenamed("id", "dst"), "dst", "left_semi").select("src", "dst"))
        if m == n:
            out = cut_lineage(inner)
            state.release()
            return out
        arcs, n = inner, m


def strong_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """(id, component): component is the smallest id of the vertex's strong component.

    Vertices that dead ends leave on no cycle are components of their own and
    are removed first.  Each pass then colours the remaining vertices with the
    smallest id that reaches them and keeps, per colour, the vertices that
    reach back to the colour's root; those form the root's strong component
    (its smallest id is the root).  Found components are removed and the pass
    repeats.
    """
    remaining = cut_lineage(vertices.select("id").distinct())
    arcs = edges.select("src", "dst").where(F.col("src") != F.col("dst")).distinct()
    found = []
    while True:
        arcs = _within_cycles(arcs)
        core = cut_lineage(arcs.select(F.col("src").alias("id")).distinct())
        found.append(remaining.join(core, "id", "left_anti").select("id", F.col("id").alias("component")))
        if core.isEmpty():
            return cut_lineage(union_all(found))
        label = _forward_min_label(core, arcs)
        members = cut_lineage(_backward_within_colour(label, arcs).select("id", F.col("colour").alias("component")))
        found.append(members)
        remaining = cut_lineage(core.join(members, "id", "left_anti"))
        arcs = (arcs.join(members.select(F.col("id").alias("src")), "src", "left_anti")
                .join(members.select(F.col("id").alias("dst")), "dst", "left_anti"))


def sources_frame(spark, ids: Sequence[int], vertices: DataFrame) -> DataFrame:
    """The given source ids that are vertices, as a (source) table."""
    wanted = spark.createDataFrame([(int(i),) for i in ids], "source long")
    return wanted.join(vertices.select(F.col("id").alias("source")), "source", "left_semi").distinct()
