"""Near duplicates and repeated passages against brute force."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from almanac.llm import near_duplicates
from almanac.llm.repeated_passages import remove_repeated_passages


def word_runs(text):
    folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", folded)
    return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


@pytest.mark.parametrize("block", [4, 512])
def test_components_match_all_pairs(docs, texts, block, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    sets, label = {i: word_runs(t) for i, t in texts.items()}, {i: i for i in texts}
    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((label[a], label[b]))
                label = {i: low if x == high else x for i, x in label.items()}
    rows = near_duplicates.near_duplicate_components(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows} == {
        i: (len(sets[i]), label[i], label[i] == i) for i in texts}


def test_thresholds_are_worked_out_once_for_all_groups(monkeypatch):
    block = pd.DataFrame({"doc_id": [1, 2], "component": [1, 2], "shingles": [np.arange(9, dtype=np.uint64).tobytes()] * 2,
                          "signature": [np.arange(64, dtype=np.uint32).tobytes()] * 2})
    assert near_duplicates.find_links(block, block, 83, 1e-4) == [(1, 2)]
    monkeypatch.setattr(near_duplicates, "comb", None)
    assert near_duplicates.find_links(block, block, 83, 1e-4) == [(1, 2)]


def test_least_matches_grow_with_similarity():
    assert near_duplicates.least_matches(320, 0.5, 1e-4) < near_duplicates.least_matches(320, 0.85, 1e-4) < 272


@pytest.mark.parametrize("length", [40, 400])
def test_removed_bytes_match_brute_force(docs, texts, length):
    data = {i: (t or "").encode() for i, t in texts.items()}
    seen = Counter(d[k:k + length] for d in data.values() for k in range(len(d) - length + 1))
    rows = remove_repeated_passages(docs, length).collect()
    assert len(rows) == len(texts) and rows[0].found == "kept"
    for r in rows:
        text, covered = data[r.doc_id], bytearray(len(data[r.doc_id]))
        for k in range(len(text) - length + 1):
            if seen[text[k:k + length]] > 1:
                covered[k:k + length] = b"\1" * length
        kept = bytes(c for c, gone in zip(text, covered, strict=True) if not gone)
        spans = len(re.findall(b"\1+", bytes(covered)))
        assert (r.n_bytes, r.n_removed, r.n_spans) == (len(text), sum(covered), spans)
        assert r.kept_sha256 == hashlib.sha256(kept).hexdigest()


def test_repeated_and_unnamed_rows_and_empty_tables(spark, texts):
    rows = spark.createDataFrame([(1, texts[0]), (1, texts[0]), (None, texts[0]), (None, None)], "doc_id long, text string")
    assert [r.n_removed == r.n_bytes for r in remove_repeated_passages(rows).collect()] == [True] * 4
    assert near_duplicates.near_duplicate_components(rows).count() == 4
    assert remove_repeated_passages(rows.limit(0)).count() == 0
    assert near_duplicates.near_duplicate_components(rows.limit(0)).count() == 0
