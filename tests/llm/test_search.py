"""Benchmark leaks, nearest vectors and shards on small rows."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from almanac.llm.benchmark_leaks import find_leaks
from almanac.llm.shard_table import assign_shards, fill_table
from almanac.llm.vector_curves import nearest_neighbours


def test_copied_items_are_found_in_any_case(spark):
    from conftest import prose

    items = {k: prose(100 + k, 14 + k) for k in range(40)} | {50: None, 51: " ", 52: prose(100, 14)}
    texts = {k: f"{prose(k, 30 * k)} {items[k].upper() if k % 2 else items[k]} {prose(k + 9, 40)}" for k in range(40)}
    clean = {100 + k: prose(500 + k, 300) for k in range(20)} | {200: None, 201: "", 202: " ".join(prose(7, 14).split()[:7])}
    docs = spark.createDataFrame([(i, t, 1.0) for i, t in (texts | clean).items()], "doc_id long, text string, score double")
    bench = spark.createDataFrame(list(items.items()), "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in find_leaks(docs, bench).collect()}
    assert found == {(k, k) for k in range(40)} | {(0, 52)}
    assert find_leaks(docs, bench.limit(0)).count() == find_leaks(docs.limit(0), bench).count() == 0


@pytest.mark.parametrize("copies", [1, 30])
def test_nearest_vectors_match_brute_force(spark, copies):
    rng = random.Random(copies)
    rows = [(i, [rng.gauss(0, 1) for _ in range(8)]) for i in range(300)]
    rows += [(1000 + i, [1.0] * 8) for i in range(copies)]
    bad = [(2000, None), (2001, [0.0] * 8), (2002, [math.nan] * 8), (2003, [None] * 8), (2004, [1.0]), (2005, [math.inf] * 8)]
    frame = spark.createDataFrame(rows + bad, "vec_id long, embedding array<double>").withColumn("key", F.lit("x"))
    got = nearest_neighbours(frame, F.col("vec_id") % 50 == 0, 5).collect()
    for i, x in rows:
        if i % 50 == 0:
            best = sorted((math.dist(x, y), j) for j, y in rows if j != i)[:5]
            mine = sorted((r["rank"], r.vec_id, r.score) for r in got if r.query_id == i)
            assert [j for _, j, _ in mine] == [j for _, j in best]
            assert [s for *_, s in mine] == pytest.approx([d for d, _ in best])
    assert {r.query_id for r in got} == {i for i, _ in rows if i % 50 == 0}
    assert nearest_neighbours(frame.limit(0), F.lit(True)).count() == 0


def test_shards_are_even_and_few_rows_move(spark):
    names = [f"s{k}" for k in range(10)]
    before, after = fill_table(names, 10007), fill_table(names[:-1], 10007)
    assert max(map(before.count, range(10))) - min(map(before.count, range(10))) <= 1
    moved = sum(a != b for a, b in zip(before, after, strict=True) if a != 9)
    assert moved < 0.2 * len(before)
    rows = spark.range(1000).selectExpr("if(id % 7 = 0, null, id) key", "'old' shard", "id")
    placed = assign_shards(rows, ["key"], names, 10007).collect()
    assert len(placed) == 1000 and {r.shard for r in placed} == set(names)
    assert len({r.shard for r in placed if r.key is None}) == 1
    with pytest.raises(ValueError):
        fill_table(names, 10)


def test_short_items_are_found_where_they_occur_whole(spark):
    items = {n: " ".join(f"w{n}x{k}" for k in range(n)) for n in range(1, 12)}
    texts = {n: f"some words before {item} and after" for n, item in items.items()} | {50: items[3]}
    texts[60] = " and ".join(items[8].split())
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    bench = spark.createDataFrame(list(items.items()), "item_id long, text string")
    found = {(r.doc_id, r.item_id): (r.first_word, r.last_word) for r in find_leaks(docs, bench).collect()}
    assert found == {(n, n): (3, n + 2) for n in items} | {(50, 3): (0, 2)}
