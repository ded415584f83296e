"""Road-graph jobs against plain-Python reference algorithms on the same small graph."""

from __future__ import annotations

import heapq
import math
import random
from collections import defaultdict, deque

import pytest

from almanac.operators import flow
from almanac.plans.ingest import road_graph_query
from almanac.plans.ingest import ROAD_GRAPH_SQL
from oracle import duckdb_frame


@pytest.fixture(scope="module")
def arcs(small):
    frame = duckdb_frame(ROAD_GRAPH_SQL, small)
    return [(int(r.src), int(r.dst), float(r.length_km), int(r.capacity)) for r in frame.itertuples()]


def _vertices(arcs):
    return sorted({a for a, _, _, _ in arcs} | {b for _, b, _, _ in arcs})


def _dijkstra(arcs, source):
    out = defaultdict(list)
    for a, b, w, _ in arcs:
        out[a].append((b, w))
    dist = {source: 0.0}
    heap = [(0.0, source)]
    while heap:
        d, u = heapq.heappop(heap)
        if d > dist[u]:
            continue
        for v, w in out[u]:
            if v not in dist or d + w < dist[v]:
                dist[v] = d + w
                heapq.heappush(heap, (d + w, v))
    return dist


def _tarjan(vertices, arcs):
    out = defaultdict(list)
    for a, b, _, _ in arcs:
        out[a].append(b)
    index, low, on, stack, comps, counter = {}, {}, set(), [], {}, [0]

    def visit(root):
        work = [(root, iter(out[root]))]
        index[root] = low[root] = counter[0]
        counter[0] += 1
        stack.append(root)
        on.add(root)
        while work:
            v, it = work[-1]
            advanced = False
            for w in it:
                if w not in index:
                    index[w] = low[w] = counter[0]
                    counter[0] += 1
                    stack.append(w)
                    on.add(w)
                    work.append((w, iter(out[w])))
                    advanced = True
                    break
                if w in on:
                    low[v] = min(low[v], index[w])
            if advanced:
                continue
            work.pop()
            if work:
                low[work[-1][0]] = min(low[work[-1][0]], low[v])
            if low[v] == index[v]:
                members = []
                while True:
                    w = stack.pop()
                    on.discard(w)
                    members.append(w)
                    if w == v:
                        break
                for m in members:
                    comps[m] = (min(members), len(members))

    for v in vertices:
        if v not in index:
            visit(v)
    return comps


def _made_up_arcs(seed, vertices=14, arcs=24):
    """Random arcs (src, dst, length, capacity) and a chain of dead ends."""
    draw = random.Random(seed)
    loose = [(draw.randrange(vertices), draw.randrange(vertices), float(draw.randint(1, 9)), 1) for _ in range(arcs)]
    return loose + [(v, v + 1, 1.0, 1) for v in range(vertices - 1, vertices + 4)]


def test_strong_components_with_dead_ends(spark):
    from almanac.operators.graph import strong_components

    arcs = _made_up_arcs(5)
    edges = spark.createDataFrame([a[:2] for a in arcs], "src long, dst long")
    vertices = _vertices(arcs)
    got = strong_components(spark.createDataFrame([(v,) for v in vertices], "id long"), edges).collect()
    expected = _tarjan(vertices, arcs)
    assert {r.id: r.component for r in got} == {v: expected[v][0] for v in vertices}


def test_shortest_paths_on_a_made_up_graph(spark):
    from almanac.operators.graph import shortest_paths

    arcs = _made_up_arcs(8)
    edges = spark.createDataFrame([a[:3] for a in arcs], "src long, dst long, w double")
    start = arcs[0][0]
    rows = shortest_paths(edges, spark.createDataFrame([(start,)], "source long")).collect()
    assert {r.id: r.dist for r in rows} == _dijkstra(arcs, start)


def test_shortest_paths_need_no_sorted_aggregates(spark, monkeypatch):
    from almanac.operators import graph

    plans, keep = [], graph.RoundState.keep

    def watched(self, df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return keep(self, df)

    monkeypatch.setattr(graph.RoundState, "keep", watched)
    # From 1 to 3 both ways are equally long, though 0.1 + 0.7 is a little less than 0.8 in floating point.
    edges = spark.createDataFrame([(1, 2, 0.1), (2, 3, 0.7), (1, 3, 0.8), (3, 4, 1.0), (1, 4, 5.0)],
                                  "src long, dst long, w double")
    rows = graph.shortest_paths(edges, spark.createDataFrame([(1,)], "source long")).collect()
    assert {r.id: (round(r.dist, 9), r.hops, r.parent) for r in rows} == {
        1: (0.0, 0, -1), 2: (0.1, 1, 1), 3: (0.8, 1, 1), 4: (1.8, 2, 3)}
    assert plans and not any("SortAggregate" in p or "ObjectHashAggregate" in p for p in plans)


def test_long_chain_merges_its_levels(spark, monkeypatch):
    from almanac.operators import graph

    monkeypatch.setattr(graph, "MERGE_TABLES", 2)
    edges = spark.createDataFrame([(v, v + 1) for v in range(9)], "src long, dst long")
    rows = graph.bfs(edges, spark.createDataFrame([(0,)], "source long")).collect()
    assert sorted((r.id, r.hops, r.parent) for r in rows) == [(v, v, v - 1) for v in range(10)]


def _edmonds_karp(arcs, s, t):
    cap = defaultdict(float)
    adj = defaultdict(set)
    for a, b, _, c in arcs:
        cap[(a, b)] += c
        adj[a].add(b)
        adj[b].add(a)
    flow = 0.0
    while True:
        par = {s: None}
        q = deque([s])
        while q and t not in par:
            u = q.popleft()
            for v in adj[u]:
                if v not in par and cap[(u, v)] > 0:
                    par[v] = u
                    q.append(v)
        if t not in par:
            return flow
        b, v = math.inf, t
        while par[v] is not None:
            b = min(b, cap[(par[v], v)])
            v = par[v]
        v = t
        while par[v] is not None:
            cap[(par[v], v)] -= b
            cap[(v, par[v])] += b
            v = par[v]
        flow += b


def test_flow_starts_at_the_end_with_less_capacity(spark, monkeypatch):
    # Made-up roads: hub 0 could send 900 units, the arcs into 50 take 12, and 5 get there.
    arcs = [(0, v, 30) for v in range(1, 31)] + [(1, 50, 3), (2, 40, 1), (3, 41, 5), (41, 40, 1), (40, 50, 9), (50, 2, 4)]
    waves = []

    def wave(sides, moved, distances, excess, farthest):
        waves.append(excess.agg({"e": "sum"}).first()[0])
        return run(sides, moved, distances, excess, farthest)

    run = flow._wave
    monkeypatch.setattr(flow, "_wave", wave)
    problems = spark.createDataFrame([(0, 0, 50), (1, 50, 0)], "problem long, source long, sink long")
    values, pairs = flow.push_relabel(spark.createDataFrame(arcs, "src long, dst long, capacity int"), problems, complete_flow=True)
    assert {r.problem: r.max_flow for r in values.collect()} == {0: 5, 1: 0}
    assert waves[0] == 12
    net, capacity = defaultdict(int), {(a, b): c for a, b, c in arcs}
    for r in flow.arc_flows(pairs).where("problem = 0").collect():
        assert 0 < r.flow <= capacity[r.src, r.dst]
        net[r.src] -= r.flow
        net[r.dst] += r.flow
    assert {v: n for v, n in net.items() if n} == {0: -5, 50: 5}
