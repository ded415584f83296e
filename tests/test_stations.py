"""Station, place and development-panel queries: SQL statements and brute-force references."""

from __future__ import annotations

import math
import os
import random

import numpy as np
import pytest

from almanac.plans import development, places, stations
from oracle import assert_same, duckdb_frame

WITH_SQL = ["station_name_words", "drop_territory_stations", "station_pairs_within_radius",
            "fill_station_state"]
PANEL_SQL = ["gdp_long", "development_gains", "country_growth_gram", "enrolment_growth_lags"]


@pytest.mark.parametrize("name", WITH_SQL)
def test_station_queries_match_sql(spark, small, name):
    assert_same(getattr(stations, name)(spark, small), getattr(stations, name.upper() + "_SQL"), small)


@pytest.mark.parametrize("name", WITH_SQL)
def test_station_queries_on_odd_rows(spark, odd, name):
    assert_same(getattr(stations, name)(spark, odd), getattr(stations, name.upper() + "_SQL"), odd)


@pytest.mark.parametrize("name", PANEL_SQL)
def test_panel_queries_match_sql(spark, small, name):
    assert_same(getattr(development, name)(spark, small), getattr(development, name.upper() + "_SQL"), small)


def _kruskal(nodes, edges):
    parent = {v: v for v in nodes}

    def find(v):
        while parent[v] != v:
            parent[v] = parent[parent[v]]
            v = parent[v]
        return v

    out = []
    for w, a, b in sorted(edges):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[ra] = rb
            out.append((a, b, w))
    return out


def test_spanning_forest_matches_kruskal(spark, small):
    pairs = duckdb_frame(stations.STATION_PAIRS_WITHIN_RADIUS_SQL, small)
    edges = [(r.distance, r.station_a, r.station_b) for r in pairs.itertuples()]
    nodes = {a for _, a, _ in edges} | {b for _, _, b in edges}
    expected = {(a, b) for a, b, _ in _kruskal(nodes, edges)}
    got = stations.station_spanning_forest(spark, small).collect()
    assert {(r.station_a, r.station_b) for r in got} == expected
    for comp in {r.component for r in got}:
        tree = [r for r in got if r.component == comp]
        assert math.isclose(tree[0].tree_length, sum(r.distance for r in tree), rel_tol=1e-9)
        assert comp == min(min(r.station_a, r.station_b) for r in tree)


def test_spanning_tree_of_distant_groups(spark):
    from almanac.operators.geo import euclidean_mst

    draw = random.Random(4)
    points = [(draw.random() + 40 * (i % 2), draw.random()) for i in range(16)]
    tree = euclidean_mst(spark.createDataFrame([(i, *p) for i, p in enumerate(points)], "id long, x double, y double")).collect()
    # Grow the tree by the nearest point outside it.
    inside, length = {0}, 0.0
    while len(inside) < len(points):
        far, new = min((math.dist(points[i], points[j]), j) for i in inside for j in range(len(points)) if j not in inside)
        inside.add(new)
        length += far
    assert len(tree) == len(points) - 1
    assert math.isclose(sum(r.distance for r in tree), length)


def test_county_linkage_matches_brute_force(spark, data_dir):
    root = os.path.join(data_dir, "sf0.1")
    pts = {f"{r.state}|{r.county}": (r.latitude, r.longitude)
           for r in duckdb_frame(
               "SELECT state, county, avg(latitude) AS latitude, avg(longitude) AS longitude FROM zip_codes "
               "WHERE state NOT IN ('PR','VI','HI','AK') AND latitude IS NOT NULL AND longitude IS NOT NULL "
               "GROUP BY ALL", root).itertuples()}
    keys = sorted(pts)
    edges = [(math.dist(pts[a], pts[b]), a, b) for i, a in enumerate(keys) for b in keys[i + 1:]]
    expected = _kruskal(keys, edges)
    got = places.county_linkage(spark, root).orderBy("merge_order").collect()
    assert [(r.key_a, r.key_b) for r in got] == [(a, b) for a, b, _ in expected]
    assert [r.merge_order for r in got] == list(range(1, len(keys)))
    cut = places.county_clusters_cut(spark, root).collect()
    assert len({r.cluster for r in cut}) == min(8, len(keys))
    assert len(cut) == len(keys)


def test_lloyd_matches_numpy(spark):
    rng = np.random.default_rng(3)
    pts = rng.normal(size=(60, 3)) + np.repeat(np.eye(3) * 4, 20, axis=0)
    df = spark.createDataFrame([(f"s{i:03d}", *map(float, p)) for i, p in enumerate(pts)],
                               "id string, a double, b double, c double")
    got = {r.id: r.cluster for r in stations.lloyd(df, "id", ["a", "b", "c"], 4, 10).collect()}
    centres = pts[:4].copy()
    for _ in range(10):
        assign = np.argmin(((pts[:, None, :] - centres[None]) ** 2).sum(-1), axis=1)
        for k in range(4):
            if (assign == k).any():
                centres[k] = pts[assign == k].mean(0)
    assert [got[f"s{i:03d}"] for i in range(60)] == list(assign)


def test_synthetic_draws_refit(spark, small):
    fits = {(r.station_id, r.month): r for r in stations.fit_tmax_gaussian(spark, small).collect()}
    draws = stations.synthesize_tmax(spark, small, m=100, seed=5)
    again = stations.synthesize_tmax(spark, small, m=100, seed=5).repartition(3)
    assert sorted(draws.collect()) == sorted(again.collect())
    per = draws.groupBy("station_id", "month").agg({"value": "avg", "draw": "count"}).collect()
    ok = 0
    for r in per:
        f = fits[(r.station_id, r.month)]
        assert r["count(draw)"] == 100
        if abs(r["avg(value)"] - f.mean) <= 4 * math.sqrt(f.variance / 100) + 1e-9:
            ok += 1
    assert ok >= 0.99 * len(per)


def test_linkage_cuts_are_nested(spark, data_dir):
    root = os.path.join(data_dir, "sf0.1")
    coarse = {r.key: r.cluster for r in places.county_clusters_cut(spark, root, k=4).collect()}
    fine = {r.key: r.cluster for r in places.county_clusters_cut(spark, root, k=8).collect()}
    assert set(coarse) == set(fine)
    assert len(set(coarse.values())) == min(4, len(coarse))
    parent = {}
    for key, c in fine.items():
        assert parent.setdefault(c, coarse[key]) == coarse[key]


def test_matrix_operations_match_numpy(spark):
    from almanac.operators import matrix

    a, b = (np.random.default_rng(seed).integers(-5, 6, (4, 3)).astype(float) for seed in (1, 2))

    def table(m):
        return spark.createDataFrame([(i, j, float(v)) for (i, j), v in np.ndenumerate(m)], "i long, j long, v double")

    def dense(df, shape):
        out = np.zeros(shape)
        for r in df.collect():
            out[r.i, r.j] = r.v
        return out

    assert (dense(matrix.subtract(table(a), table(b)), a.shape) == a - b).all()
    assert (dense(matrix.add(table(a), matrix.scale(table(b), 2.0)), a.shape) == a + 2 * b).all()
    for parts in (1, 3):
        assert (dense(matrix.multiply(table(a), matrix.transpose(table(b)), parts), (4, 4)) == a @ b.T).all()
