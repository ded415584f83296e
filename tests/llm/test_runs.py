"""Periodic runs against brute force."""

from __future__ import annotations

import random
import re

import pytest

from almanac.llm.periodic_runs import collapse_runs, find_runs, run_report


def all_runs(words, least):
    """Every stretch of equal words at every distance; of one stretch only the smallest period."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(least, 2 * period):
                found.setdefault((start, length), period)
            start = end + 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda run: (run[0], run[2]))


@pytest.mark.parametrize("least", [2, 5, 12])
def test_runs_match_brute_force(least):
    rng = random.Random(least)
    for _ in range(600):
        words = [rng.randrange(rng.choice([1, 2, 3, 5])) for _ in range(rng.randrange(60))]
        if words and rng.random() < 0.5:
            cut, period = rng.randrange(len(words)), rng.randrange(1, 9)
            words[cut:] = [words[cut + (i - cut) % period] if cut + (i - cut) % period < len(words) else 0
                           for i in range(cut, len(words))]
        assert find_runs(words, least) == all_runs(words, least)


def test_long_periods_are_found_in_long_texts():
    rng = random.Random(7)
    block = [rng.randrange(1000) for _ in range(9000)]
    assert find_runs([-1, *block, *block, *block[:50]]) == [(1, 18050, 9000)]


def test_texts_lose_their_repeats(spark, docs, texts):
    # Made up for the test: lines that a broken exporter wrote again and again.
    looped = {100: "start  " + "a b\tc d " * 5 + "end", 101: "x " * 40, 102: "x " * 11 + "y", 103: "  " * 12}
    extra = spark.createDataFrame([*looped.items(), (None, "z " * 12), (100, looped[100])], "doc_id long, text string")
    rows = collapse_runs(docs.select("doc_id", "text", "score", "found").unionByName(extra, allowMissingColumns=True))
    assert rows.columns == ["doc_id", "text", "score", "found", "runs", "collapsed"]
    rows = rows.collect()
    assert len(rows) == len(texts) + 6
    for row in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", row.text or "")
        runs = all_runs(words, 12) if len(words) < 1000 else []
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert [tuple(run) for run in row.runs] == runs
        assert row.collapsed == " ".join(word for i, word in enumerate(words) if i not in gone)


def test_report_of_the_longest_run(spark):
    rows = spark.createDataFrame([(1, "a b " * 7 + "| " + "c " * 14), (2, None)], "doc_id long, text string")
    first, second = run_report(rows).orderBy("doc_id").collect()
    assert tuple(first)[:6] == (1, 2, 0, 14, 2, 7000)
    assert tuple(second)[:6] == (2, 0, None, None, None, None) and second.runs_sha256 == second.collapsed_sha256
    assert run_report(rows.limit(0)).count() == 0
