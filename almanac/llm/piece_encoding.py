"""SentencePiece encoding and decoding by suffix-array matching.

The chunks of a batch that the task has not met before are joined into one
text.  Its suffix array, sorted only as deep as the longest piece, is searched
for every piece of the vocabulary; each range found is a set of edges.  Sorted
by position, the edges are relaxed into the best path of every chunk.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, chain, groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from almanac.llm.piece_lattice import SPACE, Vocabulary, default_model, relax
from almanac.llm.textarrays import schema_with, slices, text_bytes
from almanac.tables import read_table

#: A worker remembers the ids of chunks in about so many bytes.
REMEMBERED = 1 << 27
#: What a remembered chunk takes besides its text and ids.
ENTRY = 200
#: Characters matched at once, which bounds the suffix array; longer chunks are matched in parts.
MATCHED = 1 << 17


def _rows(*columns: np.ndarray) -> Iterator[tuple[int, ...]]:
    """The columns' rows, of which few exist at a time."""
    return chain.from_iterable(zip(*(c[at:at + MATCHED].tolist() for c in columns), strict=True)
                               for at in range(0, len(columns[0]), MATCHED))


class Encoder:
    """Piece ids of texts; chunks met before are not matched again."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.known: dict[str, bytes] = {}
        self.held = 0
        self.depth = max(map(len, vocabulary.ids)) + 1
        names = sorted(vocabulary.ids)
        self.ids = np.array([vocabulary.ids[p] for p in names])
        self.sizes = np.array([len(p) for p in names])
        self.low = np.array(names, dtype=f"U{self.depth}")
        self.high = np.array([p + "\U0010ffff" for p in names], dtype=f"U{self.depth}")

    def edges(self, joined: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """End, start and piece of every occurrence of a piece, by end and start."""
        parts = [self.matches(joined[at:at + MATCHED + self.depth], min(MATCHED, len(joined) - at), at)
                 for at in range(0, len(joined), MATCHED)]
        end, start, piece = map(np.concatenate, zip(*parts, strict=True))
        by_place = np.lexsort((start, end))
        return end[by_place], start[by_place], piece[by_place]

    def matches(self, text: str, count: int, at: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """End, start and piece of the occurrences that begin in the first ``count`` characters; ``text`` begins at ``at``."""
        codes = np.frombuffer((text + "\0" * self.depth).encode("utf-32-le"), dtype=np.uint32)
        suffixes = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(codes, self.depth)[:count])
        suffixes = suffixes.view(f"U{self.depth}").ravel()
        order = np.argsort(suffixes)
        ordered = suffixes[order]
        first, last = np.searchsorted(ordered, self.low), np.searchsorted(ordered, self.high)
        found = last - first
        offset = np.arange(found.sum()) - np.repeat(np.cumsum(found) - found, found)
        start = at + order[np.repeat(first, found) + offset]
        return start + np.repeat(self.sizes, found), start, np.repeat(self.ids, found)

    def learn(self, chunks: list[str]) -> None:
        """Encode chunks that are not known yet."""
        words = [c.replace(" ", SPACE) for c in chunks]
        begin = np.cumsum([0] + [len(w) + 1 for w in words])
        end, start, piece = self.edges("\0".join(words))
        word = np.searchsorted(begin, start, "right") - 1
        counts = np.bincount(word, minlength=len(words)).tolist()
        rows = _rows(end - begin[word], start - begin[word], piece)
        for chunk, text, count in zip(chunks, words, counts, strict=True):
            edges = islice(rows, count)
            if unknown := self.vocabulary.unknown_edges(text):
                edges = sorted(chain(edges, unknown))
            self.known[chunk] = ids = array("i", self.path(text, edges)).tobytes()
            self.held += ENTRY + len(chunk) + len(ids)

    def path(self, text: str, edges) -> list[int]:
        vocabulary = self.vocabulary
        piece, back = relax(vocabulary, len(text), edges)
        ends, end = [], len(text)
        while end > 0:
            ends.append(end)
            end = back[end]
        ends.reverse()
        found = [piece[end] for end in ends]
        if vocabulary.unknown not in found:
            return found
        steps = [(piece[end], text[back[end]:end]) for end in ends]
        ids: list[int] = []
        for unknown, run in groupby(steps, lambda step: step[0] == vocabulary.unknown):
            if not unknown:
                ids += map(itemgetter(0), run)
            elif vocabulary.bytes:
                ids += [vocabulary.bytes[b] for _, c in run for b in c.encode()]
            else:
                ids.append(vocabulary.unknown)
        return ids

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        chunks = [self.vocabulary.chunks(t) for t in texts]
        if self.held > REMEMBERED:
            self.known.clear()
            self.held = 0
        if new := set(chain.from_iterable(chunks)).difference(self.known):
            new = sorted(new)
            ends = accumulate(len(c) + 1 for c in new)
            for _, part in groupby(zip(ends, new, strict=True), lambda x: x[0] // MATCHED):
                self.learn([c for _, c in part])
        return [np.frombuffer(b"".join(map(self.known.__getitem__, c)), dtype=np.int32) for c in chunks]


@lru_cache(maxsize=1)
def encoder_of(vocabulary: Vocabulary) -> Encoder:
    """The worker's encoder, shared by its tasks."""
    return Encoder(vocabulary)


def _ids(encoder: Encoder, texts: list[str | None]) -> pa.ListArray:
    ids = encoder.encode(texts)
    bounds = np.concatenate([[0], np.cumsum([len(i) for i in ids])]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(bounds), pa.array(np.concatenate(ids)), mask=pa.array([t is None for t in texts]))


@lru_cache(maxsize=1)
def _spelled(vocabulary: Vocabulary) -> pa.Array:
    """The bytes that each piece stands for."""
    spelled = [t.replace(SPACE, " ").encode() for t in vocabulary.texts]
    for value, i in enumerate(vocabulary.bytes):
        spelled[i] = bytes([value])
    return pa.array(spelled, pa.large_binary())


def _texts(vocabulary: Vocabulary, ids: pa.Array) -> pa.Array:
    data, place = text_bytes(_spelled(vocabulary).take(ids.flatten()))
    sizes = pc.fill_null(pc.list_value_length(ids), 0).to_numpy()
    ends = place[np.cumsum(sizes)].tolist()
    skip = len(vocabulary.prefix)
    return pa.array([data[start + skip:end].tobytes().decode("utf-8", "replace") if known else None
                     for start, end, known in zip([0, *ends], ends, ids.is_valid().to_pylist())], pa.string())


def encode_text(docs: DataFrame, model: str) -> DataFrame:
    """Add the column ``ids``: the text's piece ids, as the SentencePiece library gives them.

    A null text has null ids and an empty one has none.  Repeated rows are
    encoded alike.  Existing columns stay; one already called ``ids`` is replaced.
    """
    vocabulary = Vocabulary(model)
    docs = docs.drop("ids")

    def encode(batches):
        for part in slices(batches):
            ids = _ids(encoder_of(vocabulary), part["text"].to_pylist())
            yield pa.RecordBatch.from_arrays([*part.columns, ids], names=[*part.schema.names, "ids"])
    return docs.mapInArrow(encode, schema_with(docs, "ids array<int>"))


def decode_ids(docs: DataFrame, model: str) -> DataFrame:
    """Add ``decoded``: the text that the column ``ids`` spells; null where ids are null."""
    vocabulary = Vocabulary(model)
    docs = docs.drop("decoded")

    def decode(batches):
        for part in slices(batches):
            yield pa.RecordBatch.from_arrays([*part.columns, _texts(vocabulary, part["ids"])],
                                             names=[*part.schema.names, "decoded"])
    return docs.mapInArrow(decode, schema_with(docs, "decoded string"))


def encode_and_compare(docs: DataFrame, model: str) -> DataFrame:
    """(doc_id, ids, n_pieces, round_trip): every text's piece ids, and whether they spell exactly the text.

    Both directions run in one pass, so a task needs one Python process.
    """
    vocabulary = Vocabulary(model)

    def compare(batches):
        for part in slices(batches):
            texts = part["text"].to_pylist()
            ids = _ids(encoder_of(vocabulary), texts)
            same = [a == b for a, b in zip(texts, _texts(vocabulary, ids).to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([
                part["doc_id"].cast(pa.int64()), ids, pc.fill_null(pc.list_value_length(ids), 0), pa.array(same, pa.bool_()),
            ], names=["doc_id", "ids", "n_pieces", "round_trip"])
    return docs.select("doc_id", "text").mapInArrow(compare, "doc_id long, ids array<int>, n_pieces int, round_trip boolean")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's piece ids, their number, and whether decoding gives back the exact text."""
    return encode_and_compare(read_table(spark, data_dir, "documents"), default_model())
