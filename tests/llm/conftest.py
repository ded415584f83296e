"""Small documents for the text operators, made up for the tests."""

from __future__ import annotations

import random

import pytest

WORDS = [a + b + c for a in ("ka", "lo", "mi", "Tu", "ré") for b in ("ner", "sta", "vol", "x") for c in ("", "de", "s,")]


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) for _ in range(words))


@pytest.fixture(scope="session")
def texts():
    """Exact and near copies, a shared passage, and odd texts, by doc_id."""
    base, shared = prose(1, 300), prose(2, 90)
    near = [base.split() for _ in range(12)]
    for k, words in enumerate(near):
        words[20 * k + 3] = f"edit{k}"
    return dict(enumerate([
        base, base, *map(" ".join, near), prose(3, 200) + " " + shared + " " + prose(4, 50), shared + prose(5, 100),
        None, "", " \n\t", "one", "One", "one two three four", "a" * 2000, "ab" * 500, prose(6, 20_000), "é" * 300,
        *(prose(k, 60) for k in range(10, 20))]))


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts with columns whose names the operators use inside."""
    rows = [(i, t, None if i % 2 else "x", i, "kept", [1]) for i, t in texts.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, signature string, score int, found string, ids array<int>"
                                 ).repartition(3)
