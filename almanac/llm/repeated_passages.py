"""Removal of long passages that occur more than once, by prefix-free parsing.

A rolling hash picks triggers: in every stretch of ``length`` bytes the
smallest hashed gram is one, so equal stretches have equal triggers at equal
places.  The text around a trigger that any such stretch can reach is its
phrase; neighbouring phrases overlap, so none is a prefix of another's
continuation.  The parse of the corpus is the list of its phrases, and the
dictionary holds each distinct phrase once with its number of occurrences.

Copies share whole phrases, which the dictionary settles without looking at
the text again.  Only phrases that share a trigger but differ, as at the ends
of a repeated passage, need their suffixes.  A suffix is known by its first
``length`` bytes, because longer matches change nothing here; equal suffixes
therefore form one class in the corpus order, and a class with more than one
member is a repeated stretch.  Neighbouring suffixes are first compared in
runs: if what a whole run spans occurs again, all of them do; if what they
have in common is unique, none does; only the rest are compared one by one.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.llm.textarrays import RollingHash, schema_with, slices, sliding_least, text_bytes
from almanac.operators.graph import RoundState, cut_lineage
from almanac.tables import read_table

LENGTH = 400

RESULT = "n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept_text string"
RESULTS = [field.split()[0] for field in RESULT.split(", ")]
PHRASE = "doc_id long, text_id long, at long, trigger long, phrase long, first int, last int"
PIECE = "trigger long, phrase long, n long, first int, piece binary"
RUN = "trigger long, phrase long, n long, run int, low int, high int, core long, span long"
SUFFIX = "trigger long, phrase long, n long, place int, suffix long"
#: Suffixes compared as one run.
RUN_SUFFIXES = 16


def _gram_bytes(length: int) -> tuple[int, int]:
    """Bytes of a trigger gram, and number of grams in a stretch of ``length`` bytes."""
    gram = max(1, length * 9 // 25)
    return gram, length - gram + 1


def triggers(data: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Row, trigger position, gram hash, and first and last stretch that has this trigger."""
    gram, width = _gram_bytes(length)
    hashes = RollingHash(data).every(gram)
    order = (hashes & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(hashes), dtype=np.uint64)
    least = (sliding_least(order, width) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    starts = np.arange(len(least))
    row = np.searchsorted(bounds, starts, "right") - 1
    inside = starts + length <= bounds[row + 1]
    starts, row, at = starts[inside], row[inside], least[inside]
    new = np.ones(len(at), dtype=bool)
    new[1:] = (at[1:] != at[:-1]) | (row[1:] != row[:-1])
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(at)) - 1 if len(first) else first
    return row[first], at[first], hashes[at[first]], starts[first], starts[last]


def _parse(length: int):
    _, width = _gram_bytes(length)

    def parse(batches):
        for part in slices(batches):
            data, bounds = text_bytes(part["text"])
            row, at, gram, first, last = triggers(data, bounds, length)
            begin = np.maximum(bounds[row], at - width + 1)
            end = np.minimum(bounds[row + 1], at + length)
            view = data.data if data.flags.c_contiguous else data.tobytes()
            seeds = (at - begin).tolist()
            phrase = [xxhash.xxh3_64_intdigest(view[b:e], s)
                      for b, e, s in zip(begin.tolist(), end.tolist(), seeds, strict=True)]
            yield pa.RecordBatch.from_arrays([
                part["doc_id"].take(pa.array(row)), part["text_id"].take(pa.array(row)), pa.array(at - bounds[row]),
                pa.array(gram.astype(np.int64)), pa.array(np.array(phrase, dtype=np.uint64).astype(np.int64)),
                pa.array((first - at).astype(np.int32)), pa.array((last - at).astype(np.int32)),
            ], names=["doc_id", "text_id", "at", "trigger", "phrase", "first", "last"])
    return parse


def _pieces(length: int):
    """The bytes that the suffixes of each phrase cover."""
    def cut(batches):
        for part in slices(batches):
            data, bounds = text_bytes(part["text"])
            rows = [(p["trigger"], p["phrase"], p["n"], p["first"],
                     data[start + p["at"] + p["first"]:start + p["at"] + p["last"] + length].tobytes())
                    for start, phrases in zip(bounds[:-1].tolist(), part["phrases"].to_pylist(), strict=True)
                    for p in phrases]
            yield _batch(rows, PIECE)
    return cut


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    kinds = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary()}
    fields = [field.split() for field in schema.split(", ")]
    columns = zip(*rows, strict=True) if rows else [()] * len(fields)
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[kind]) for c, (_, kind) in zip(columns, fields, strict=True)],
                                      names=[name for name, _ in fields])


def _hash(data: bytes) -> int:
    return xxhash.xxh3_64_intdigest(data) - 2**63


def _runs(length: int):
    """For each run of suffixes what all of them share and what they span together."""
    def compare(batches):
        for batch in batches:
            rows = []
            for p in batch.to_pylist():
                piece, first = p["piece"], p["first"]
                last = first + len(piece) - length
                for run in range(first // RUN_SUFFIXES, last // RUN_SUFFIXES + 1):
                    start = run * RUN_SUFFIXES
                    low, high = max(first, start), min(last, start + RUN_SUFFIXES - 1)
                    # The core does not depend on which suffixes of the run this phrase has.
                    core = piece[max(0, start + RUN_SUFFIXES - 1 - first):start + length - first]
                    span = piece[low - first:high - first + length]
                    rows.append((p["trigger"], p["phrase"], p["n"], run, low, high, _hash(core), _hash(span)))
            yield _batch(rows, RUN)
    return compare


def _suffixes(length: int):
    """Every single suffix of the runs that are still open."""
    def expand(batches):
        for batch in batches:
            rows = []
            for p in batch.to_pylist():
                for run in p["runs"]:
                    for place in range(run["low"], run["high"] + 1):
                        at = place - p["first"]
                        rows.append((p["trigger"], p["phrase"], p["n"], place, _hash(p["piece"][at:at + length])))
            yield _batch(rows, SUFFIX)
    return expand


def _remove(length: int, words: int):
    def remove(batches):
        for part in slices(batches):
            data, bounds = text_bytes(part["text"])
            removed, spans, digests, kept_texts = [], [], [], []
            at, low, high = (c.to_numpy() for c in part["found"].flatten().flatten())
            counts = pc.fill_null(pc.list_value_length(part["found"]), 0).to_numpy()
            last = np.cumsum(counts)
            for a, b, i, j in zip(bounds[:-1], bounds[1:], last - counts, last, strict=True):
                text = data[a:b]
                edges = np.zeros(len(text) + 1, dtype=np.int32)
                np.add.at(edges, np.maximum(0, at[i:j] + low[i:j]), 1)
                np.subtract.at(edges, np.minimum(len(text), at[i:j] + high[i:j] + length), 1)
                covered = np.cumsum(edges[:-1]) > 0
                if words:
                    turns = np.flatnonzero(np.diff(covered, prepend=False, append=False)).reshape(-1, 2)
                    for start, end in turns[np.diff(turns)[:, 0] < LENGTH].tolist():
                        covered[start:end] = len(text[start:end].tobytes().split()) >= words
                kept = text[~covered].tobytes()
                removed.append(int(covered.sum()))
                spans.append(int(covered[:1].sum() + (covered[1:] & ~covered[:-1]).sum()))
                digests.append(hashlib.sha256(kept).hexdigest())
                kept_texts.append(kept.decode("utf-8", "ignore"))
            yield pa.RecordBatch.from_arrays([
                part["row"], pa.array(np.diff(bounds)), pa.array(removed, pa.int64()),
                pa.array(spans, pa.int64()), pa.array(digests, pa.string()), pa.array(kept_texts, pa.string()),
            ], names=["row", *RESULTS])
    return remove


def remove_repeated_passages(docs: DataFrame, length: int = LENGTH, words: int = 0) -> DataFrame:
    """Remove every byte that lies in a stretch of ``length`` bytes occurring more than once.

    With ``words``, a run of such bytes that is shorter than 400 bytes stays
    unless it has at least so many words, cut ones included.

    Returns every document without its text but with n_bytes, n_removed,
    n_spans, kept_sha256 and kept_text; columns of these names are replaced.
    Texts count as UTF-8 bytes; occurrences may lie in the same text and may
    overlap, but never cross texts, and all are judged on the texts as given.
    ``n_spans`` is the number of separate runs removed and ``kept_sha256`` the
    hash of the bytes left.  ``kept_text`` drops a character that a cut has
    split.  A null text is empty, shorter texts are kept whole, and repeated
    rows are texts like any other.
    """
    others = [c for c in docs.columns if c not in ("text", *RESULTS)]
    keys = ["doc_id", "text_id"]
    docs = docs.select(F.struct(*others).alias("row"), "text", F.xxhash64("text").alias("text_id"),
                       F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)).alias("doc_id"))
    texts = docs.select(*keys, "text")
    state = RoundState()
    parse, _ = state.keep(texts.mapInArrow(_parse(length), PHRASE))
    shared = (parse.groupBy("trigger").agg(F.count("*").alias("uses"), (F.min("phrase") != F.max("phrase")).alias("differ"))
              .where("uses > 1").select("trigger", "differ"))
    live = cut_lineage(parse.join(cut_lineage(shared), "trigger"))
    state.release()
    dictionary = (live.where("differ").groupBy("trigger", "phrase")
                  .agg(F.count("*").alias("n"), F.min(F.struct(*keys, "at", "first", "last")).alias("seen")))
    wanted = (dictionary.select("seen.*", "trigger", "phrase", "n").groupBy(*keys)
              .agg(F.collect_list(F.struct("at", "first", "last", "trigger", "phrase", "n")).alias("phrases")))
    pieces = cut_lineage(texts.join(wanted, keys).mapInArrow(_pieces(length), PIECE))
    runs = cut_lineage(pieces.mapInArrow(_runs(length), RUN))
    cores = (runs.groupBy("trigger", "run", "core")
             .agg(F.sum("n").alias("uses"), (F.min("span") != F.max("span")).alias("open")).where("uses > 1"))
    runs = cut_lineage(runs.join(cut_lineage(cores), ["trigger", "run", "core"])
                       .select("trigger", "phrase", "low", "high", "open"))
    open_runs = (runs.where("open").groupBy("trigger", "phrase")
                 .agg(F.collect_list(F.struct("low", "high")).alias("runs")))
    suffixes = cut_lineage(pieces.join(open_runs, ["trigger", "phrase"]).mapInArrow(_suffixes(length), SUFFIX))
    classes = suffixes.groupBy("trigger", "place", "suffix").agg(F.sum("n").alias("uses")).where("uses > 1")
    # A phrase's stretches start less than ``length`` bytes apart, so the first and the last repeated one
    # cover what lies between them.
    repeated = (suffixes.join(cut_lineage(classes), ["trigger", "place", "suffix"])
                .select("trigger", "phrase", F.col("place").alias("low"), F.col("place").alias("high"))
                .union(runs.where("not open").select("trigger", "phrase", "low", "high"))
                .groupBy("trigger", "phrase").agg(F.min("low").alias("low"), F.max("high").alias("high")))
    _, width = _gram_bytes(length)
    found = (live.where("not differ").select(*keys, "at", F.lit(1 - width).alias("low"), F.lit(0).alias("high"))
             .union(live.where("differ").join(repeated, ["trigger", "phrase"]).select(*keys, "at", "low", "high"))
             .groupBy(*keys).agg(F.collect_list(F.struct("at", "low", "high")).alias("found")))
    joined = docs.join(found, keys, "left").select("row", "text", "found")
    return joined.mapInArrow(_remove(length, words), schema_with(joined.select("row"), RESULT)).select("row.*", *RESULTS)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every text in ``documents`` without passages of 400 bytes that occur elsewhere."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeated_passages(docs)
