"""Nearest points by a quadtree of occupied cells.

The plane is halved along both axes, level by level, and only cells that hold
points are kept, each with the box around its points.  A search walks down
the levels with pairs of cells: one with points that look for a neighbour, one
with points that may be it.  The boxes tell how near and how far two cells'
points can be from each other, so a pair goes as soon as another one is
certain to hold a nearer point.  Gaps of any width are skipped at the coarse
levels, and each searching cell is left with a few partners.

Points are (id, x, y, part); a point looks for the nearest one of another
part.  Parts let the rounds of a spanning tree search from whole components.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from almanac.operators.graph import cut_lineage

#: A cell of the finest level holds at most so many places, if they can be told apart at all.
CELL_POINTS = 32
MAX_DEPTH = 40
#: Pairs followed per part to bound its distance before the full search.
BEAM = 3
#: Allowance for rounding when bounds are compared.
SLACK = 1 + 1e-9


@dataclass
class Frame:
    """The square that holds all points, and the number of its levels."""

    x: float
    y: float
    width: float
    depth: int

    def place(self, points: DataFrame) -> DataFrame:
        """Add the column and row of each point's cell on the finest level."""
        cells = 1 << self.depth
        return points.withColumns({
            name: F.least(F.floor((F.col(axis) - low) / self.width * cells), F.lit(cells - 1)).cast("long")
            for name, axis, low in (("cx", "x", self.x), ("cy", "y", self.y))})


def frame_of(searching: DataFrame, points: DataFrame) -> Frame | None:
    """The frame of both tables, fine enough for ``points``; None if either is empty."""
    box = (searching.select("x", "y", F.lit(0).alias("n")).unionByName(points.select("x", "y", F.lit(1).alias("n")))
           .agg(F.min("x"), F.max("x"), F.min("y"), F.max("y"), F.sum("n"), F.count_if(F.col("n") == 0)).first())
    if not box[4] or not box[5]:
        return None
    frame = Frame(box[0], box[2], max(box[1] - box[0], box[3] - box[2]) * SLACK or 1.0,
                  max(2, math.ceil(math.log(box[4] / (CELL_POINTS / 4), 4))))
    while frame.depth < MAX_DEPTH:
        fullest = frame.place(points).groupBy("cx", "cy").count().agg(F.max("count")).first()[0]
        if fullest <= CELL_POINTS:
            break
        frame.depth = min(MAX_DEPTH, frame.depth + math.ceil(math.log(fullest / CELL_POINTS, 4)) + 1)
    return frame


def _cells(placed: DataFrame) -> DataFrame:
    """The occupied cells of the finest level per part, with the box around their points."""
    return cut_lineage(placed.groupBy("cx", "cy", "part").agg(
        F.min("x").alias("x0"), F.max("x").alias("x1"), F.min("y").alias("y0"), F.max("y").alias("y1")))


def _levels(cells: DataFrame, frame: Frame, by_part: bool) -> list[DataFrame]:
    """The occupied cells of levels 2 to the finest, per part or with the least and greatest part in them."""
    values = {"x0": F.min("x0"), "x1": F.max("x1"), "y0": F.min("y0"), "y1": F.max("y1")}
    if not by_part:
        values |= {"p0": F.min("part"), "p1": F.max("part")}
    return [cells.groupBy(F.shiftright("cx", up).alias("cx"), F.shiftright("cy", up).alias("cy"),
                          *(["part"] if by_part else [])).agg(*[value.alias(name) for name, value in values.items()])
            for up in range(frame.depth - 2, -1, -1)]


def _between(least: bool) -> Column:
    """Least or greatest possible distance between the points of two boxes."""
    def along(axis: str) -> Column:
        q0, q1, r0, r1 = (F.col(f"{side}{axis}{end}") for side in "qr" for end in "01")
        return F.greatest(r0 - q1, q0 - r1, F.lit(0.0)) if least else F.greatest(r1 - q0, q1 - r0)
    return F.hypot(along("x"), along("y"))


def _descend(searching: list[DataFrame], cells: list[DataFrame], bounds: DataFrame | None) -> DataFrame:
    """Pairs (qcx, qcy, qpart, rcx, rcy, far) of finest cells.

    With ``bounds`` (qpart, reach) no pair is lost that holds the nearest
    point of a searching cell within its part's reach.  Without, only the most
    promising pairs of each part are followed.
    """
    pairs = None
    for q, r in zip(searching, cells, strict=True):
        q = q.select(*[F.col(c).alias(f"q{c}") for c in ("cx", "cy", "part", "x0", "x1", "y0", "y1")])
        r = r.select(*[F.col(c).alias(f"r{c}") for c in r.columns])
        if bounds is not None:
            q = q.join(bounds, "qpart")
        if pairs is None:
            # Level 2 has at most sixteen cells.
            found = q.withColumn("all", F.lit(1)).join(F.broadcast(r.withColumn("all", F.lit(1))), "all")
        else:
            q = q.withColumns({"qux": F.shiftright("qcx", 1), "quy": F.shiftright("qcy", 1)})
            r = r.withColumns({"rux": F.shiftright("rcx", 1), "ruy": F.shiftright("rcy", 1)})
            found = pairs.join(q, ["qux", "quy", "qpart"]).join(r, ["rux", "ruy"])
        found = (found.where((F.col("rp0") != F.col("qpart")) | (F.col("rp1") != F.col("qpart")))
                 .withColumns({"near": _between(True), "far": _between(False)}))
        if bounds is None:
            best = F.row_number().over(Window.partitionBy("qpart").orderBy("far", "qcx", "qcy", "rcx", "rcy"))
            found = found.withColumn("best", best).where(F.col("best") <= BEAM)
        else:
            surest = F.min("far").over(Window.partitionBy("qcx", "qcy", "qpart"))
            found = (found.where(F.col("near") <= F.col("reach") * SLACK).withColumn("surest", surest)
                     .where(F.col("near") <= F.col("surest") * SLACK))
        found = found.select("qcx", "qcy", "qpart", "rcx", "rcy", "far")
        pairs = found.select(F.col("qcx").alias("qux"), F.col("qcy").alias("quy"), "qpart",
                             F.col("rcx").alias("rux"), F.col("rcy").alias("ruy"))
    return found


def _closest(searching: DataFrame, points: DataFrame, pairs: DataFrame) -> DataFrame:
    """(qid, qpart, rid, distance): each searching point's nearest in the cells that its own is paired with."""
    q = searching.select(F.col("id").alias("qid"), F.col("part").alias("qpart"), F.col("x").alias("qx"),
                         F.col("y").alias("qy"), F.col("cx").alias("qcx"), F.col("cy").alias("qcy"))
    r = points.select(F.col("id").alias("rid"), F.col("part").alias("rpart"), "x", "y", F.col("cx").alias("rcx"),
                      F.col("cy").alias("rcy"))
    distance = F.sqrt((F.col("qx") - F.col("x")) ** 2 + (F.col("qy") - F.col("y")) ** 2)
    return (pairs.join(q, ["qcx", "qcy", "qpart"]).join(r, ["rcx", "rcy"]).where(F.col("rpart") != F.col("qpart"))
            .groupBy("qid", "qpart").agg(F.min(F.struct(distance.alias("distance"), "rid")).alias("best"))
            .select("qid", "qpart", "best.rid", "best.distance"))


def nearest_points(searching: DataFrame, points: DataFrame) -> DataFrame:
    """(qid, rid, distance): the nearest of ``points`` for every row of ``searching``, ties to the smaller id.

    Both are (id, x, y) with finite coordinates.  No rows come back if a table is empty.
    """
    frame = frame_of(searching, points)
    if frame is None:
        return searching.select(F.col("id").alias("qid"), F.col("id").alias("rid"), F.lit(0.0).alias("distance")).limit(0)
    q, r = (frame.place(table).withColumn("part", F.lit(part)) for part, table in enumerate((searching, points)))
    anywhere = searching.sparkSession.createDataFrame([(0, math.inf)], "qpart int, reach double")
    pairs = _descend(_levels(_cells(q), frame, True), _levels(_cells(r), frame, False), anywhere)
    return _closest(q, r, pairs).drop("qpart")


def nearest_other_part(placed: DataFrame, frame: Frame) -> DataFrame:
    """(qid, qpart, rid, distance) of points that may be their part's nearest to any other part.

    ``placed`` has the points (id, x, y, part) with their cells.  The nearest
    of each part is among the rows; points far from every other part give none.
    """
    cells = _cells(placed)
    from_cells, to_cells = _levels(cells, frame, True), _levels(cells, frame, False)
    bounds = _descend(from_cells, to_cells, None).groupBy("qpart").agg(F.min("far").alias("reach"))
    return _closest(placed, placed, _descend(from_cells, to_cells, cut_lineage(bounds)))
