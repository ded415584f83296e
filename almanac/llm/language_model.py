"""Stupid-backoff scores of documents under the n-gram counts of all the others.

The counts are tables partitioned by n-gram hash, and scoring joins every
document's n-grams to them and sums per document (Brants et al., 2007).  A row
per n-gram would take many times the space of the text, so rows travel packed:
documents form blocks, a block sends each part of the hash range its distinct
n-grams with their counts, and gets back the totals of the whole corpus.  A
frequent n-gram thus costs one entry per block, however often it occurs.

A document's own occurrences are taken off the totals before it is scored;
otherwise every text would look familiar to its own model.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.llm.textarrays import mix, powers, text_bytes, word_hashes, word_spans
from almanac.tables import read_table

ORDER = 2
BACKOFF = 0.4
#: Bytes of text in a block, and per part of the hash range.
BLOCK_BYTES = 4 << 20
#: Within a part n-grams are told apart by so many bytes of their hash.
KEY_BYTES = 5

SCORE = "doc_id long, n_words long, log_score double, mean_log_score double"


def gram_hashes(data: np.ndarray, bounds: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Row of every word, and for each n up to ``order`` the hash of the n words that end there.

    The hash is 0 where the text has fewer words before.
    """
    starts, first = word_spans(data, bounds)
    row = np.repeat(np.arange(len(first) - 1), np.diff(first))
    words = word_hashes(data, starts)
    grams = np.zeros((order, len(words)), dtype=np.uint64)
    for n in range(1, order + 1):
        count = max(0, len(words) - n + 1)
        joined = np.full(count, n, dtype=np.uint64)
        for k in range(n):
            joined += words[k:k + count] * powers(order + 1)[k + 1]
        inside = row[:count] == row[n - 1:]
        grams[n - 1, n - 1:][inside] = np.maximum(mix(joined[inside]), 1)
    return row, grams


def _requests(order: int, bits: int):
    def ask(table: pa.Table) -> pa.Table:
        _, grams = gram_hashes(*text_bytes(table["text"].combine_chunks()), order)
        keys, counts = np.unique(grams[grams > 0], return_counts=True)
        part = (keys >> np.uint64(64 - bits)).astype(np.int64) if bits else np.zeros(len(keys), dtype=np.int64)
        first = np.flatnonzero(np.append(True, part[1:] != part[:-1])[:len(part)])
        last = np.append(first[1:], len(keys))[:len(first)]
        short = ((keys << np.uint64(bits)) >> np.uint64(64 - 8 * KEY_BYTES)).view(np.uint8).reshape(-1, 8)[:, :KEY_BYTES]
        counts = counts.astype(np.uint32)
        block = table["block"][0].as_py() if table.num_rows else 0
        return pa.table({
            "part": pa.array(part[first]), "block": pa.array(np.full(len(first), block, dtype=np.int64)),
            "keys": pa.array([short[a:b].tobytes() for a, b in zip(first, last, strict=True)], pa.binary()),
            "counts": pa.array([counts[a:b].tobytes() for a, b in zip(first, last, strict=True)], pa.binary())})
    return ask


def _totals(table: pa.Table) -> pa.Table:
    """Add up one part of the hash range and answer every block in the order it asked."""
    asked = [np.frombuffer(k, np.uint8).reshape(-1, KEY_BYTES) for k in table["keys"].to_pylist()]
    sizes = [len(a) for a in asked]
    wide = np.zeros((sum(sizes), 8), dtype=np.uint8)
    wide[:, :KEY_BYTES] = np.concatenate(asked)
    counts = np.concatenate([np.frombuffer(c, np.uint32) for c in table["counts"].to_pylist()])
    _, place = np.unique(wide.view(np.uint64).ravel(), return_inverse=True)
    totals = np.bincount(place, weights=counts)[place].astype(np.uint64)
    ends = np.cumsum(sizes)
    return pa.table({"block": table["block"], "part": table["part"],
                     "totals": pa.array([totals[e - n:e].tobytes() for n, e in zip(sizes, ends, strict=True)], pa.binary())})


def _score(order: int, words_in_all: int):
    def score(texts: pa.Table, answers: pa.Table) -> pa.Table:
        row, grams = gram_hashes(*text_bytes(texts["text"].combine_chunks()), order)
        keys = np.unique(grams[grams > 0])
        parts = sorted(zip(answers["part"].to_pylist(), answers["totals"].to_pylist(), strict=True))
        totals = np.frombuffer(b"".join(t for _, t in parts), np.uint64).astype(float)
        n_words = np.bincount(row, minlength=texts.num_rows)
        others = np.maximum(1, words_in_all - n_words)[row]
        chance = np.full(len(row), BACKOFF) / others  # of a word that no other document has
        context = others
        for n in range(order):
            there = np.flatnonzero(grams[n])
            place = np.searchsorted(keys, grams[n][there])
            _, first, own = np.unique(row[there] * len(keys) + place, return_inverse=True, return_counts=True)
            left = np.zeros(len(row))
            left[there] = totals[place] - own[first]
            backed_off = chance * BACKOFF if n else chance
            with np.errstate(divide="ignore", invalid="ignore"):
                chance = np.where(left > 0, left / context, np.where(grams[n] > 0, backed_off, chance))
            context = np.append(0, left[:-1])
        log_score = np.bincount(row, weights=np.log(chance), minlength=texts.num_rows).astype(float)
        return pa.table({"doc_id": texts["doc_id"].cast(pa.int64()), "n_words": pa.array(n_words.astype(np.int64)),
                         "log_score": pa.array(log_score),
                         "mean_log_score": pa.array(log_score / np.maximum(1, n_words), mask=n_words == 0)})
    return score


def score_documents(docs: DataFrame, order: int = ORDER) -> DataFrame:
    """(doc_id, n_words, log_score, mean_log_score) for each document.

    ``log_score`` sums over the words the natural logarithm of
    count(context, word) / count(context), counted in all other documents.
    Where that count is 0 the context loses its first word at a factor of 0.4;
    a word that no other document has gets 0.4 / number of words.  Words are
    parted by ASCII white space and A-Z count as a-z.  Null texts and texts
    without words score 0 with a null mean; a repeated row is another
    document.  Other columns are ignored.
    """
    words = F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+"))
    size, n_words = docs.agg(F.sum(F.octet_length("text")), F.sum(words)).first()
    bits = max(0, (size or 0) // BLOCK_BYTES).bit_length()
    texts = docs.select(F.col("doc_id").cast("long"), "text",
                        F.pmod(F.xxhash64("doc_id"), F.lit(1 + (size or 0) // BLOCK_BYTES)).alias("block"))
    asked = texts.groupBy("block").applyInArrow(_requests(order, bits), "part long, block long, keys binary, counts binary")
    answers = asked.groupBy("part").applyInArrow(_totals, "block long, part long, totals binary")
    return texts.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(_score(order, n_words or 0), SCORE)


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bigram stupid-backoff score of every document, counted over all the others."""
    return score_documents(read_table(spark, data_dir, "documents"))
