"""Maximum flow on edge tables by push-relabel in waves.

Several independent problems (same graph, different source or sink) run at
once: every table of their state carries a ``problem`` key.  Capacities and
flows are whole units.

The graph is written once, each pair of neighbours from both its ends.  What
changes is small and kept apart: the flow on the pairs that carry any, and
the excess of vertices that took more than they passed on.  Work therefore
follows the flow, not the size of the graph.

Flow is the same in both directions of travel, so each problem starts at the
end with less capacity: units that find no way to the other end are the
costly ones, and this leaves the fewest.

One round (Goldberg and Tarjan 1988, with exact heights): a breadth-first
search over residual arcs gives every vertex its distance to the goal.  It
ends where all excess is found, so excess near the goal looks at few arcs.  Then
a wave runs from the farthest excess down, one distance at a time: vertices
fill their arcs to the next lower distance one after the other until their
excess is spent.  How much the arcs before one can take is a running sum; it
is kept per part of a vertex's arcs and then over the parts, so the many arcs
of a hub are spread over tasks.  A vertex that keeps excess has no arc left
to a lower distance, so it is farther away in the next round.  When no excess
can reach the goal any more, what has arrived there is the maximum flow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from almanac.operators.graph import RoundState, cut_lineage, expand_levels, union_all

#: Parts into which a vertex's arcs are split for the running sum.
ARC_PARTS = 64


def _sides(arcs: DataFrame) -> DataFrame:
    """(u, v, ahead, back) from arcs (src, dst, capacity): capacity from u to v and from v to u, a row for either end."""
    capacity, none = F.col("capacity").cast("long"), F.lit(0).cast("long")
    ends = F.array(F.struct(F.col("src").alias("u"), F.col("dst").alias("v"), capacity.alias("ahead"), none.alias("back")),
                   F.struct(F.col("dst").alias("u"), F.col("src").alias("v"), none.alias("ahead"), capacity.alias("back")))
    return (arcs.where(F.col("src") != F.col("dst")).select(F.inline(ends))
            .groupBy("u", "v").agg(F.sum("ahead").alias("ahead"), F.sum("back").alias("back")))


def _directed(problems: DataFrame, sides: DataFrame) -> DataFrame:
    """(problem, start, goal, turned): ``turned`` problems run from the sink to the source, against the arcs."""
    out = problems.join(sides.withColumnRenamed("u", "source"), "source").groupBy("problem").agg(F.sum("ahead").alias("out"))
    into = problems.join(sides.withColumnRenamed("u", "sink"), "sink").groupBy("problem").agg(F.sum("back").alias("into"))
    turned = F.coalesce("into", F.lit(0)) <= F.coalesce("out", F.lit(0))
    return problems.join(out, "problem", "left").join(into, "problem", "left").select(
        "problem", F.when(turned, F.col("sink")).otherwise(F.col("source")).alias("start"),
        F.when(turned, F.col("source")).otherwise(F.col("sink")).alias("goal"), turned.alias("turned"))


def _distances(sides: DataFrame, flow: DataFrame, goals: DataFrame, wanted: DataFrame) -> DataFrame:
    """(problem, turned, id, d): residual-arc distances to the goals (problem, turned, id), as far as the wanted vertices."""
    def step(frontier, level):
        capacity = F.when(F.col("turned"), F.col("ahead")).otherwise(F.col("back"))
        return (frontier.select("problem", "turned", F.col("id").alias("u")).join(sides, "u")
                .join(flow, ["problem", "u", "v"], "left").where(capacity + F.coalesce("g", F.lit(0)) > 0)
                .select("problem", "turned", F.col("v").alias("id")).distinct().withColumn("d", F.lit(level)))

    return expand_levels(goals.withColumn("d", F.lit(0)), step, ["problem", "id"], wanted)


def _pushes(arcs: DataFrame) -> DataFrame:
    """(problem, u, v, g): what each arc (problem, u, v, r, e) with room r takes of u's excess e."""
    arcs = arcs.withColumn("part", F.pmod(F.xxhash64("v"), F.lit(ARC_PARTS)))
    parts = arcs.groupBy("problem", "u", "part").agg(F.sum("r").alias("total"))
    earlier = parts.select("problem", "u", "part", (
        F.sum("total").over(Window.partitionBy("problem", "u").orderBy("part")) - F.col("total")).alias("earlier"))
    within = F.sum("r").over(Window.partitionBy("problem", "u", "part").orderBy("v")) - F.col("r")
    left = F.col("e") - F.col("earlier") - F.col("within")
    return (arcs.withColumn("within", within).join(earlier, ["problem", "u", "part"]).where(left > 0)
            .select("problem", "u", "v", F.least("r", left).alias("g")))


def _wave(sides: DataFrame, flow: DataFrame, distances: DataFrame, excess: DataFrame, farthest: int) -> list[DataFrame]:
    """Pushes (problem, u, v, g) that bring excess (problem, turned, id, e, d) as near to the goal as arcs allow."""
    moves: list[DataFrame] = []
    for d in range(farthest, 0, -1):
        here = excess.where(F.col("d") == d).select("problem", "turned", F.col("id").alias("u"), "e")
        if moves:
            here = here.unionByName(moves[-1].select("problem", "turned", F.col("v").alias("u"), F.col("g").alias("e")))
        here = here.groupBy("problem", "turned", "u").agg(F.sum("e").alias("e"))
        nearer = distances.where(F.col("d") == d - 1).select("problem", F.col("id").alias("v"))
        room = F.when(F.col("turned"), F.col("back")).otherwise(F.col("ahead")) - F.coalesce("g", F.lit(0))
        # Written, as the running sums read these arcs twice.
        arcs = cut_lineage(here.join(sides, "u").join(flow, ["problem", "u", "v"], "left").withColumn("r", room)
                           .where("r > 0").join(nearer, ["problem", "v"]).select("problem", "turned", "u", "v", "r", "e"))
        turned = arcs.select("problem", "turned").distinct()
        moves.append(cut_lineage(_pushes(arcs).join(turned, "problem")))
    return moves


def _both_ways(moves: DataFrame) -> DataFrame:
    """The flow (problem, u, v, g) as seen from both ends."""
    return moves.select("problem", "u", "v", "g").unionByName(
        moves.select("problem", F.col("v").alias("u"), F.col("u").alias("v"), (-F.col("g")).alias("g")))


def push_relabel(arcs: DataFrame, problems: DataFrame, complete_flow: bool = False):
    """Maximum flow for every problem (problem, source, sink) over the arcs (src, dst, capacity).

    Returns (values, pairs): values is (problem, max_flow); pairs (problem, a,
    b, g) holds the net flow from a to b of every vertex pair that carries
    any.  It is a valid flow when ``complete_flow`` is set or when the flow
    fills every arc of the source or of the sink, whichever have less
    capacity; otherwise some units may end on their way.  Capacities are whole
    numbers, and so are all flows.
    """
    sides = cut_lineage(_sides(arcs))
    problems = cut_lineage(_directed(problems, sides))
    state = RoundState(hold=4)
    # Every arc out of the start begins full.
    capacity = F.when(F.col("turned"), F.col("back")).otherwise(F.col("ahead"))
    first = problems.join(sides.withColumnRenamed("u", "start"), "start").select(
        "problem", F.col("start").alias("u"), "v", capacity.alias("g")).where("g > 0")
    flow, _ = state.keep(_both_ways(first))
    for goal in ("goal", "start") if complete_flow else ("goal",):
        goals = problems.select("problem", "turned", F.col(goal).alias("id"))
        stranded: list[DataFrame] = []
        while True:
            # What reached a vertex and did not leave it.
            held = flow.groupBy("problem", F.col("u").alias("id")).agg((-F.sum("g")).alias("e")).where("e > 0")
            for ends in (problems.select("problem", F.col("goal").alias("id")), *stranded):
                held = held.join(ends, ["problem", "id"], "left_anti")
            held = cut_lineage(held)
            if held.isEmpty():
                break
            distances = _distances(sides, flow, goals, held.select("problem", "id"))
            placed = cut_lineage(held.join(distances, ["problem", "id"], "left"))
            # Distances never fall, so a vertex that cannot reach the goal now never will.
            lost = placed.where("d is null").select("problem", "id")
            stranded = [cut_lineage(union_all([*stranded, lost]))]
            farthest = placed.agg(F.max("d")).first()[0]
            if farthest is None:
                break
            held = placed.where("d is not null")
            moves = union_all([m.drop("turned") for m in _wave(sides, flow, distances, held, farthest)])
            flow, _ = state.keep(flow.unionByName(_both_ways(moves)).groupBy("problem", "u", "v")
                                 .agg(F.sum("g").alias("g")).where("g != 0"))
    arrived = flow.groupBy("problem", F.col("u").alias("goal")).agg((-F.sum("g")).alias("e"))
    values = problems.join(arrived, ["problem", "goal"], "left").select("problem", F.coalesce("e", F.lit(0)).alias("max_flow"))
    pairs = flow.where("u < v").join(problems, "problem").select(
        "problem", F.col("u").alias("a"), F.col("v").alias("b"), F.when(F.col("turned"), -F.col("g")).otherwise(F.col("g")).alias("g"))
    return values, pairs


def arc_flows(pairs: DataFrame) -> DataFrame:
    """Positive net flows as directed arcs (problem, src, dst, flow)."""
    ab = pairs.where("g > 0").select("problem", F.col("a").alias("src"), F.col("b").alias("dst"), F.col("g").alias("flow"))
    ba = pairs.where("g < 0").select("problem", F.col("b").alias("src"), F.col("a").alias("dst"), (-F.col("g")).alias("flow"))
    return ab.unionByName(ba)
