"""Stages of the corpus pipeline on small documents made up for the tests."""

from __future__ import annotations

import corpus_pipeline
from conftest import prose


def frame(spark, rows):
    return spark.createDataFrame([(i, t, len(t)) for i, t in rows], "doc_id long, text string, n_chars long")


def test_copies_that_share_four_fifths_of_their_word_runs_go(spark):
    words = prose(1, 60).split()
    edited = [*words[:30], "edit", *words[31:]]  # 51 of 61 runs are shared
    docs = frame(spark, [(1, " ".join(words)), (2, " ".join(edited)), (3, prose(2, 60))])
    assert {r.doc_id for r in corpus_pipeline.keep_one_of_each(spark, docs, "").collect()} == {1, 3}


def test_repeated_passages_of_over_fifty_words_are_cut(spark):
    long, short = " ".join(word[:5] for word in prose(3, 55).split()), prose(4, 35)
    docs = frame(spark, [(k, f"{prose(10 + k, 80)} {long} {prose(20 + k, 80)} {short} {prose(30 + k, 80)}") for k in (1, 2)])
    assert len(long.encode()) < 400 and len(short.encode()) > 200
    for row in corpus_pipeline.cut_repeated_passages(spark, docs, "").collect():
        assert long not in row.text and short in row.text
        assert row.n_chars == len(row.text)
