"""Planar point jobs on a grid: radius pairs, nearest neighbours, spanning forests.

Points are rows (id, x, y).  All jobs bucket points into square cells and join
on cell keys, so no job compares every pair of points:

* ``pairs_within``    equi-join on the 3x3 cells around each point
* ``nearest``         exact nearest neighbour by a quadtree
* ``spanning_forest`` Boruvka rounds over a given edge table
* ``euclidean_mst``   Boruvka rounds whose cheapest outgoing edge per
                      component comes from the quadtree
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from almanac.operators.graph import RoundState, cut_lineage
from almanac.operators.quadtree import frame_of, nearest_other_part, nearest_points

EARTH_KM = 6371

def _cells(df: DataFrame, cell: float) -> DataFrame:
    return (df.withColumn("cx", F.floor(F.col("x") / cell).cast("long"))
            .withColumn("cy", F.floor(F.col("y") / cell).cast("long")))


def _distance(ax, ay, bx, by):
    return F.sqrt((ax - bx) * (ax - bx) + (ay - by) * (ay - by))


def merge_components(labels: DataFrame, chosen: DataFrame) -> DataFrame:
    """New (id, component) labels after joining components along chosen edges.

    ``chosen`` holds (c, a, b): the edge (a, b) picked by component c as its
    cheapest outgoing edge.  On the component graph every component then
    points to the other end of its own edge; under a total edge order the
    only cycles are pairs that picked the same edge, broken by keeping the
    smaller label as root.  Pointer jumping (parent of parent) finds every
    root in O(log depth) joins over the component table, which shrinks every
    round, instead of a full connected-components pass over the vertices.
    """
    ca = labels.select(F.col("id").alias("a"), F.col("component").alias("ca"))
    cb = labels.select(F.col("id").alias("b"), F.col("component").alias("cb"))
    e = chosen.select("c", "a", "b").join(ca, "a").join(cb, "b")
    # Each component's chosen edge: ``chosen`` carries the picking component.
    points = e.select(F.col("c").alias("node"), F.when(F.col("c") == F.col("ca"), F.col("cb"))
                      .otherwise(F.col("ca")).alias("parent"))
    mutual = points.alias("p").join(points.alias("q"), (F.col("p.parent") == F.col("q.node"))
                                    & (F.col("q.parent") == F.col("p.node")), "left")
    parent = mutual.select(F.col("p.node").alias("node"),
                           F.when(F.col("q.node").isNotNull() & (F.col("p.node") < F.col("p.parent")),
                                  F.col("p.node")).otherwise(F.col("p.parent")).alias("parent"))
    state = RoundState()
    parent, _ = state.keep(parent)
    while True:
        hop = parent.alias("x").join(parent.alias("y"), F.col("x.parent") == F.col("y.node"), "left")
        nxt = hop.select(F.col("x.node").alias("node"),
                         F.coalesce(F.col("y.parent"), F.col("x.parent")).alias("parent"),
                         (F.col("y.parent").isNotNull() & (F.col("y.parent") != F.col("x.parent"))).alias("moved"))
        parent, _ = state.keep(nxt)
        if parent.where("moved").isEmpty():
            break
        parent = parent.select("node", "parent")
    roots = parent.select(F.col("node").alias("component"), F.col("parent").alias("root"))
    out = cut_lineage(labels.join(roots, "component", "left")
                      .select("id", F.coalesce("root", "component").alias("component")))
    state.release()
    return out


def pairs_within(points: DataFrame, radius: float) -> DataFrame:
    """(id_a, id_b, distance) for id_a < id_b and distance <= radius.

    With cells as wide as the radius, every close pair lies in the same or
    a neighbouring cell: each point is copied into the 3x3 cells around it
    and joined with the points homed in those cells.
    """
    home = _cells(points.select("id", "x", "y"), radius)
    probes = (home.select(F.col("id").alias("id_a"), F.col("x").alias("xa"), F.col("y").alias("ya"),
                          F.explode(F.array(*[F.array(F.lit(dx), F.lit(dy)) for dx in (-1, 0, 1)
                                              for dy in (-1, 0, 1)])).alias("d"), "cx", "cy")
              .select("id_a", "xa", "ya", (F.col("cx") + F.col("d")[0]).alias("cx"),
                      (F.col("cy") + F.col("d")[1]).alias("cy")))
    others = home.select(F.col("id").alias("id_b"), F.col("x").alias("xb"), F.col("y").alias("yb"), "cx", "cy")
    cand = probes.join(others, ["cx", "cy"]).where(F.col("id_a") < F.col("id_b"))
    d = _distance(F.col("xa"), F.col("ya"), F.col("xb"), F.col("yb"))
    return cand.select("id_a", "id_b", d.alias("distance")).where(F.col("distance") <= radius)


def sphere_pairs_within(points: DataFrame, radius_km: float) -> DataFrame:
    """(id_a, id_b, distance_km) for id_a < id_b at most ``radius_km`` apart on the Earth's surface.

    Points (id, latitude, longitude) are placed in space and bucketed into
    cubes as wide as the radius.  A straight line is never longer than the
    way along the surface, so close pairs lie in neighbouring cubes, across
    the date line and around the poles too.  Points without a real position
    are in no pair.
    """
    lat, lon = F.radians("latitude"), F.radians("longitude")
    axes = {"cx": F.cos(lat) * F.cos(lon), "cy": F.cos(lat) * F.sin(lon), "cz": F.sin(lat)}
    home = (points.where(F.col("latitude").between(-90, 90) & (F.abs("longitude") < math.inf))
            .select("id", lat.alias("lat"), lon.alias("lon"),
                    *[F.floor(x * (EARTH_KM / radius_km)).alias(c) for c, x in axes.items()]))
    probes = home.withColumnsRenamed({"id": "id_a", "lat": "lat_a", "lon": "lon_a"})
    for c in axes:
        probes = probes.withColumn(c, F.explode(F.sequence(F.col(c) - 1, F.col(c) + 1)))
    near = probes.join(home, list(axes)).where(F.col("id_a") < F.col("id"))
    half = (F.pow(F.sin((F.col("lat_a") - F.col("lat")) / 2), 2)
            + F.cos("lat_a") * F.cos("lat") * F.pow(F.sin((F.col("lon_a") - F.col("lon")) / 2), 2))
    distance = 2 * EARTH_KM * F.asin(F.least(F.lit(1.0), F.sqrt(half)))
    return near.select("id_a", F.col("id").alias("id_b"), distance.alias("distance_km")).where(
        F.col("distance_km") <= radius_km)


def nearest(queries: DataFrame, refs: DataFrame) -> DataFrame:
    """For each query (qid, x, y): the nearest ref (rid, x, y) and the distance.

    Ties go to the smallest rid.  Without refs, or for a query without a
    position, rid and distance are NULL.  Result: (qid, rid, distance).
    """
    def placed(points: DataFrame) -> DataFrame:
        return points.where((F.abs("x") < math.inf) & (F.abs("y") < math.inf))

    # Of the refs at one place only the first can win.
    places = placed(refs).groupBy("x", "y").agg(F.min("rid").alias("id"))
    searching = placed(queries.select(F.col("qid").alias("id"), "x", "y"))
    found = nearest_points(cut_lineage(searching), cut_lineage(places))
    return queries.select("qid").join(found, "qid", "left")


def spanning_forest(vertices: DataFrame, edges: DataFrame, with_labels: bool = False):
    """Minimum spanning forest of (a, b, w) under the total order (w, a, b), with a < b.

    Boruvka rounds: every component takes its cheapest outgoing edge, the
    chosen edges join the forest and components are recomputed from the
    forest.  Under a total order the chosen edges never form a cycle and the
    forest is unique.  Result: the forest edges (a, b, w), and with
    ``with_labels`` also the final (id, component) labels (one label per tree).
    """
    e = cut_lineage(edges.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), "w")
                    .where(F.col("a") != F.col("b")).distinct())
    forest = None
    labels = vertices.select("id", F.col("id").alias("component"))
    while True:
        ca = labels.select(F.col("id").alias("a"), F.col("component").alias("ca"))
        cb = labels.select(F.col("id").alias("b"), F.col("component").alias("cb"))
        cross = e.join(ca, "a").join(cb, "b").where(F.col("ca") != F.col("cb"))
        key = F.struct("w", "a", "b")
        per_side = (cross.select(F.col("ca").alias("c"), key.alias("k"))
                    .unionByName(cross.select(F.col("cb").alias("c"), key.alias("k"))))
        picked = cut_lineage(per_side.groupBy("c").agg(F.min("k").alias("k"))
                             .select("c", "k.a", "k.b", "k.w"))
        if picked.isEmpty():
            break
        chosen = picked.select("a", "b", "w").distinct()
        forest = chosen if forest is None else cut_lineage(forest.unionByName(chosen).distinct())
        labels = merge_components(labels, picked)
    else:
        raise RuntimeError("spanning forest did not finish")
    if forest is None:
        forest = e.limit(0)
    return (forest, labels) if with_labels else forest


def euclidean_mst(points: DataFrame) -> DataFrame:
    """Minimum spanning tree of all points (id, x, y) under Euclidean distance.

    Edges are ordered by (distance, a, b) with a < b, so the tree is unique.
    Points at one place are linked to the smallest id among them.  Then, in
    Boruvka rounds, a quadtree search finds each component's cheapest edge to
    another one, however far away that is.  Result: (a, b, distance).
    """
    first = F.min("id").over(Window.partitionBy("x", "y"))
    numbered = cut_lineage(points.select("id", "x", "y").distinct().withColumn("first", first))
    links = numbered.where(F.col("id") != F.col("first")).select(
        F.col("first").alias("a"), F.col("id").alias("b"), F.lit(0.0).alias("distance"))
    places = numbered.where(F.col("id") == F.col("first")).select("id", "x", "y")
    frame = frame_of(places, places)
    if frame is None:
        return links
    placed = frame.place(places)
    labels = places.select("id", F.col("id").alias("component"))
    while True:
        parts = cut_lineage(placed.join(labels.withColumnRenamed("component", "part"), "id"))
        edge = F.struct("distance", F.least("qid", "rid").alias("a"), F.greatest("qid", "rid").alias("b"))
        picked = cut_lineage(nearest_other_part(parts, frame).groupBy(F.col("qpart").alias("c"))
                             .agg(F.min(edge).alias("edge")).select("c", "edge.a", "edge.b", "edge.distance"))
        if picked.isEmpty():
            return links
        links = links.unionByName(picked.select("a", "b", "distance").distinct())
        labels = merge_components(labels, picked)
