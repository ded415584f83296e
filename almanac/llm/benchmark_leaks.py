"""Training passages that contain benchmark items, by a BM25 index with block maxima.

The benchmark is the indexed side: for every term the index knows how much it
adds to each item's score, and the most it adds to any item of a block.  Every
passage of every document is a query.  A block whose maxima cannot add up to
its threshold is skipped (block-max pruning); in the other blocks all items
are scored, and an item whose BM25 score reaches the threshold is retrieved.
Retrieved items are verified on the whole text: a leak needs word runs from
the item's question as well as from its answer.  An item of fewer than ten
words must occur as a whole.

An item's threshold is a share of the score that the item gives itself, and a
passage overlaps the next by half, so a copied item is whole in one of them.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.llm.textarrays import mix, powers, slices, text_bytes, word_hashes, word_spans
from almanac.tables import read_table

K1, B = 1.2, 0.75
#: Items per block of the index.
BLOCK_ITEMS = 16
#: Share of an item's own score at which a passage is a candidate.
CANDIDATE_SHARE = 0.5
#: Share of an item's word runs, in each of its halves, that a text must contain.
VERIFIED_SHARE = 0.5
RUN_WORDS = 5
#: One index holds at most so many bytes of items; a larger benchmark takes several passes.
INDEX_BYTES = 16 << 20
#: Sums of block maxima that are held at once, roughly.
CELLS = 1 << 22

LEAK = "doc_id long, item_id long, score double, question_share double, answer_share double, first_word long, last_word long"


@dataclass
class ItemIndex:
    """Postings by term and block of items, the items' thresholds and their word runs.

    Items are in order of their thresholds, so those of a block are alike and
    its lowest threshold prunes well.  Term ``t`` has the entries from
    ``term_first[t]`` on, one for each block it occurs in; entry ``e`` has the
    postings from ``entry_first[e]`` on, one for each item.
    """

    item_ids: np.ndarray
    terms: np.ndarray
    term_first: np.ndarray
    entry_block: np.ndarray
    entry_gain: np.ndarray
    entry_first: np.ndarray
    place: np.ndarray
    gains: np.ndarray
    thresholds: np.ndarray
    runs: list[tuple[int, np.ndarray, np.ndarray]]
    longest: int


def _runs(words: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of ``size`` words."""
    out = np.zeros(max(0, len(words) - size + 1), dtype=np.uint64)
    for k in range(size):
        out += words[k:k + len(out)] * powers(size + 1)[k + 1]
    return mix(out)


def build_index(item_ids: list[int], texts: list[str]) -> ItemIndex:
    """Index the items; those without words can match nothing and are left out."""
    data, bounds = text_bytes(pa.array(texts, pa.string()))
    starts, first = word_spans(data, bounds)
    hashes = word_hashes(data, starts)
    kept = np.flatnonzero(np.diff(first))
    size = np.diff(first)[kept]
    terms, term = np.unique(hashes, return_inverse=True)
    pairs, tf = np.unique(term * len(kept) + np.repeat(np.arange(len(kept)), size), return_counts=True)
    term, item = pairs // max(1, len(kept)), pairs % max(1, len(kept))
    df = np.bincount(term, minlength=len(terms))[term]
    idf = np.log1p((len(kept) - df + 0.5) / (df + 0.5))
    gains = idf * tf * (K1 + 1) / (tf + K1 * (1 - B + B * size[item] / max(1, size.mean() if len(size) else 1)))
    thresholds = CANDIDATE_SHARE * np.bincount(item, gains, len(kept))
    by_threshold = np.argsort(thresholds, kind="stable")
    place = np.argsort(by_threshold)[item]
    order = np.lexsort((place, term))
    term, place, gains = term[order], place[order], gains[order]
    block = place // BLOCK_ITEMS
    entry_first = np.flatnonzero((np.diff(term, prepend=-1) != 0) | (np.diff(block, prepend=-1) != 0))
    runs = []
    for k in kept[by_threshold]:
        w = hashes[first[k]:first[k + 1]]
        middle = len(w) // 2
        if middle < RUN_WORDS:
            runs.append((len(w), _runs(w, len(w)), _runs(w, len(w))))
        else:
            runs.append((RUN_WORDS, np.unique(_runs(w[:middle], RUN_WORDS)), np.unique(_runs(w[middle:], RUN_WORDS))))
    return ItemIndex(
        np.array(item_ids, dtype=np.int64)[kept][by_threshold], terms,
        np.searchsorted(term[entry_first], np.arange(len(terms) + 1)), block[entry_first],
        np.maximum.reduceat(gains, entry_first) if len(gains) else gains, np.append(entry_first, len(gains)),
        place, gains, thresholds[by_threshold], runs, int(size.max(initial=0)))


def _spread(first: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All members of the chosen groups, and how many each has; group g has ``first[g]`` to ``first[g + 1]``."""
    counts = first[chosen + 1] - first[chosen]
    return np.repeat(first[chosen] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum()), counts


def retrieve(index: ItemIndex, words: np.ndarray, first: np.ndarray) -> dict[int, dict[int, float]]:
    """For each text with candidates, its items and their best passage score.

    ``words`` are the hashes of all texts and ``first`` tells where each text
    begins.  Passages are twice as long as the longest item and begin every
    half passage; a term counts once in each.
    """
    at = np.minimum(np.searchsorted(index.terms, words), len(index.terms) - 1)
    known = np.flatnonzero(index.terms[at] == words)
    row = np.searchsorted(first, known, "right") - 1
    half = (known - first[row]) // index.longest
    opening = np.concatenate([[0], np.cumsum(np.diff(first) // index.longest + 1)])
    passage, again = opening[row] + half, half > 0
    pairs = np.sort(np.concatenate([passage, passage[again] - 1]) * len(index.terms)
                    + np.concatenate([at[known], at[known[again]]]))
    pairs = pairs[np.diff(pairs, prepend=-1) > 0]
    passage, term = pairs // len(index.terms), pairs % len(index.terms)
    limits = np.full((-(-len(index.item_ids) // BLOCK_ITEMS), BLOCK_ITEMS), np.inf)
    limits.ravel()[:len(index.item_ids)] = index.thresholds - 1e-3
    blocks, least = len(limits), limits.min(axis=1)
    found: dict[int, dict[int, float]] = {}
    step = max(1, CELLS // (blocks * index.longest))
    begin = 0
    while begin < len(passage):
        end = int(np.searchsorted(passage, passage[begin] + step))
        entry, counts = _spread(index.term_first, term[begin:end])
        cell = np.repeat(passage[begin:end] - passage[begin], counts) * blocks + index.entry_block[entry]
        bound = np.bincount(cell, index.entry_gain[entry], step * blocks).reshape(step, blocks)
        open_cells = np.flatnonzero(bound >= least)
        slot = np.full(step * blocks, -1)
        slot[open_cells] = np.arange(len(open_cells))
        slot = slot[cell]
        posting, counts = _spread(index.entry_first, entry[slot >= 0])
        scores = np.bincount(np.repeat(slot[slot >= 0], counts) * BLOCK_ITEMS + index.place[posting] % BLOCK_ITEMS,
                             index.gains[posting], len(open_cells) * BLOCK_ITEMS).reshape(-1, BLOCK_ITEMS)
        hit, item = np.nonzero(scores >= limits[open_cells % blocks])
        rows = np.searchsorted(opening, passage[begin] + open_cells[hit] // blocks, "right") - 1
        for r, k, score in zip(rows.tolist(), (open_cells[hit] % blocks * BLOCK_ITEMS + item).tolist(),
                               scores[hit, item].tolist(), strict=True):
            best = found.setdefault(r, {})
            best[k] = max(best.get(k, 0.0), score)
        begin = end
    return found


def verify(index: ItemIndex, words: np.ndarray, best: dict[int, float]) -> list[tuple]:
    """Those candidates that a text contains: item, best passage score, shares found, and the words they span."""
    sizes = {index.runs[item][0] for item in best}
    runs_of, found = {size: _runs(words, size) for size in sizes}, []
    for item, score in best.items():
        size, question, answer = index.runs[item]
        runs = runs_of[size]
        shares = [float(np.isin(part, runs).mean()) for part in (question, answer)]
        if min(shares) >= VERIFIED_SHARE:
            places = np.flatnonzero(np.isin(runs, np.concatenate([question, answer])))
            found.append((int(index.item_ids[item]), score, *shares, int(places[0]), int(places[-1]) + size - 1))
    return sorted(found)


def _search(index: ItemIndex):
    names, types = zip(*[field.split() for field in LEAK.split(", ")], strict=True)
    types = [pa.float64() if t == "double" else pa.int64() for t in types]

    def search(batches):
        for part in slices(batches):
            data, bounds = text_bytes(part["text"])
            starts, first = word_spans(data, bounds)
            hashes, rows = word_hashes(data, starts), []
            for r, best in sorted(retrieve(index, hashes, first).items()):
                doc_id = part["doc_id"][r].as_py()
                rows += [(doc_id, *leak) for leak in verify(index, hashes[first[r]:first[r + 1]], best)]
            columns = list(zip(*rows, strict=True)) if rows else [()] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                                             names=list(names))
    return search


def find_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """One row per document and benchmark item that the document contains.

    ``score`` is the best BM25 score of a passage, the two shares tell how
    many five-word runs of the item's first half (the question) and second
    half (the answer) occur in the text, and the last columns give the words
    between which they lie.  An item of fewer than ten words counts only where
    all its words follow each other, with both shares 1.  Upper and lower case count as the same.  Null or empty texts and items
    match nothing; repeated items are reported under each id; other columns
    are ignored.  Items are indexed in groups of bounded size, one pass over
    the documents for each, so a benchmark of any size fits the executors.
    """
    docs = docs.select("doc_id", F.lower("text").alias("text"))
    items = items.select("item_id", F.lower("text").alias("text")).where("item_id is not null and text is not null")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = -(-total // INDEX_BYTES)
    found = docs.sparkSession.createDataFrame([], LEAK)
    for k in range(passes):
        group = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k).orderBy("item_id").collect()
        index = build_index([r.item_id for r in group], [r.text for r in group])
        if len(index.item_ids):
            found = found.union(docs.mapInArrow(_search(index), LEAK))
    return found


def leaking_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document of ``documents`` that contains an item of ``benchmark``, with where and how much."""
    return find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
