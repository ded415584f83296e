"""Nearest points and nearest vectors against brute force."""

from __future__ import annotations

import math
import os
import random

import pytest
from oracle import assert_same

from almanac.operators import geo, neighbours
from almanac.plans import vectors


@pytest.fixture(scope="module")
def towns():
    """Dense towns far apart, lone places, and several ids at one place."""
    draw = random.Random(11)
    centres = [(draw.uniform(0, 1000), draw.uniform(0, 1000)) for _ in range(4)]
    points = [(x + draw.gauss(0, 0.5), y + draw.gauss(0, 0.5)) for x, y in centres for _ in range(20)]
    points += [(draw.uniform(0, 1000), draw.uniform(0, 1000)) for _ in range(9)]
    return [*points, *points[:10], points[0]]


def test_nearest_points_match_all_pairs(spark, towns):
    draw = random.Random(5)
    asked = [*towns[::7], *((draw.uniform(-50, 1050), draw.uniform(-50, 1050)) for _ in range(40))]
    queries = spark.createDataFrame([(i, *p) for i, p in enumerate(asked)] + [(-1, None, 1.0)], "qid long, x double, y double")
    refs = spark.createDataFrame([(i, *p) for i, p in enumerate(towns)], "rid long, x double, y double")
    expected = {q: min((math.dist(p, r), i) for i, r in enumerate(towns)) for q, p in enumerate(asked)}
    rows = {r.qid: r for r in geo.nearest(queries, refs).collect()}
    assert rows.pop(-1).rid is None
    assert {q: r.rid for q, r in rows.items()} == {q: i for q, (_, i) in expected.items()}
    assert {q: r.distance for q, r in rows.items()} == pytest.approx({q: d for q, (d, _) in expected.items()})
    assert geo.nearest(queries, refs.limit(0)).where("rid is not null").count() == 0


def test_tree_of_towns_is_shortest(spark, towns):
    rows = geo.euclidean_mst(spark.createDataFrame([(i, *p) for i, p in enumerate(towns)], "id long, x double, y double")).collect()
    # Grow the tree by the nearest point outside it.
    far = {i: math.inf for i in range(1, len(towns))}
    new, length = 0, 0.0
    while far:
        far = {i: min(d, math.dist(towns[i], towns[new])) for i, d in far.items()}
        new = min(far, key=far.get)
        length += far.pop(new)
    assert len({(r.a, r.b) for r in rows}) == len(rows) == len(towns) - 1
    assert math.isclose(sum(r.distance for r in rows), length)


@pytest.mark.parametrize("other_only", [False, True])
def test_nearest_vectors_match_all_pairs(spark, monkeypatch, other_only):
    monkeypatch.setattr(neighbours, "PIVOTS", 5)
    monkeypatch.setattr(neighbours, "RING", 4)
    draw = random.Random(3)
    held = [[draw.gauss(0, 1) + 6 * (i % 4) for _ in range(5 if i % 9 else 3)] for i in range(150)]
    held += [held[1], held[1], [float("1e9")] * 5]
    table = spark.createDataFrame(list(enumerate(held)), "rid long, vector array<double>")
    asking = table.withColumnRenamed("rid", "qid")
    expected = {q: min((math.dist(p, r), i) for i, r in enumerate(held)
                       if len(r) == len(p) and not (other_only and i == q)) for q, p in enumerate(held)}
    rows = neighbours.nearest_neighbours(asking, table, other_only=other_only).collect()
    assert {r.qid: r.rid for r in rows} == {q: i for q, (_, i) in expected.items()}
    assert {r.qid: r.distance for r in rows} == pytest.approx({q: d for q, (d, _) in expected.items()})


def test_vectors_are_compared_in_lots(spark, monkeypatch):
    """Lots and parts of a few vectors give what all pairs give, also with many copies and few candidates a ring."""
    for name, value in (("PIVOTS", 3), ("RING", 30), ("TOGETHER", 7), ("CELLS", 50)):
        monkeypatch.setattr(neighbours, name, value)
    draw = random.Random(8)
    held = [[draw.gauss(0, 1) for _ in range(6)] for _ in range(60)] + [[1.0] * 6] * 40
    asked = [[draw.gauss(0, 1) for _ in range(6)] for _ in range(50)] + [[1.0] * 6] * 5
    found = neighbours.nearest_neighbours(
        spark.createDataFrame([(f"q{i}", x) for i, x in enumerate(asked)], "qid string, vector array<double>"),
        spark.createDataFrame(list(enumerate(held)), "rid long, vector array<double>")).collect()
    expected = {f"q{q}": min((math.dist(p, r), i) for i, r in enumerate(held)) for q, p in enumerate(asked)}
    assert {r.qid: r.rid for r in found} == {q: i for q, (_, i) in expected.items()}
    assert {r.qid: r.distance for r in found} == pytest.approx({q: d for q, (d, _) in expected.items()})


def test_label_repair_matches_sql(spark, data_dir):
    assert_same(vectors.embedding_label_repair(spark, os.path.join(data_dir, "sf0.1")), vectors.EMBEDDING_LABEL_REPAIR_SQL,
                os.path.join(data_dir, "sf0.1"))
