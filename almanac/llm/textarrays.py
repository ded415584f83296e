"""Whole Arrow columns of text as flat numpy arrays: words, hashes and windows.

Tasks receive documents as Arrow batches.  These helpers work on the batch's
UTF-8 bytes at once, so no Python code runs per character or per word.
All hashes are 64-bit and wrap around.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

BASE = np.uint64(0x9E3779B97F4A7C15)
#: Bytes that end a word: the space and the five control characters \t \n \v \f \r.
BLANK = np.zeros(256, dtype=bool)
BLANK[[32, 9, 10, 11, 12, 13]] = True
BYTE_CODES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64)
#: Upper-case ASCII letters get the code of their lower-case letter.
FOLDED_CODES = BYTE_CODES.copy()
FOLDED_CODES[65:91] = BYTE_CODES[97:123]
WORD_CODES = FOLDED_CODES.copy()
WORD_CODES[BLANK] = 0

_powers = np.ones(1, dtype=np.uint64)


def powers(n: int) -> np.ndarray:
    """BASE to the powers 0..n-1."""
    global _powers
    if len(_powers) < n:
        grown = np.full(max(n, 2 * len(_powers)), BASE, dtype=np.uint64)
        grown[0] = 1
        _powers = np.multiply.accumulate(grown)
    return _powers[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes in one array, and where each row starts (one bound more than rows).

    A null text is empty.
    """
    if column.null_count:
        column = pc.fill_null(column, "")
    if not len(column):
        return np.zeros(0, dtype=np.uint8), np.zeros(1, dtype=np.int64)
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, bounds, data = column.buffers()
    bounds = np.frombuffer(bounds, dtype=np.int64 if wide else np.int32)[column.offset:column.offset + len(column) + 1]
    bounds = bounds.astype(np.int64)
    whole = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    return whole[bounds[0]:bounds[-1]], bounds - bounds[0]


def schema_with(docs: DataFrame, new: str) -> StructType:
    """The schema of ``docs`` followed by the new columns, given as ``name type, ...``."""
    return StructType([*docs.schema.fields, *StructType.fromDDL(new).fields])


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = 1 << 20,
           rows: int = 2048) -> Iterator[pa.RecordBatch]:
    """Cut batches into parts of at most ``rows`` texts and ``size`` bytes; a longer text comes alone."""
    for batch in batches:
        _, bounds = text_bytes(batch[column])
        start = 0
        while start < batch.num_rows:
            end = max(start + 1, int(np.searchsorted(bounds, bounds[start] + size, "right")) - 1)
            end = min(end, start + rows)
            yield batch.slice(start, end - start)
            start = end


def word_spans(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte of every word, and for each row the number of words before it (one bound more than rows)."""
    inside = ~BLANK[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    opens = bounds[:-1][bounds[:-1] < bounds[1:]]
    first[opens] = inside[opens]
    starts = np.flatnonzero(first)
    return starts, np.searchsorted(starts, bounds)


def word_hashes(data: np.ndarray, starts: np.ndarray, codes: np.ndarray = WORD_CODES) -> np.ndarray:
    """A hash for each word that begins at ``starts``; blanks after it do not count."""
    if not len(starts):
        return np.zeros(0, dtype=np.uint64)
    data = data[starts[0]:]
    starts = starts - starts[0]
    lengths = np.diff(np.append(starts, len(data)))
    place = np.arange(len(data)) - np.repeat(starts, lengths)
    return mix(np.add.reduceat(codes[data] * powers(int(lengths.max()))[place], starts))


def shingle_sets(data: np.ndarray, bounds: np.ndarray, size: int) -> list[np.ndarray]:
    """For each row the sorted distinct hashes of its runs of ``size`` words.

    A text of fewer words is one run; a text without words has none.
    """
    starts, first_word = word_spans(data, bounds)
    words = word_hashes(data, starts)
    runs = np.zeros(max(0, len(words) - size + 1), dtype=np.uint64)
    for k in range(size):
        runs += words[k:k + len(runs)] * powers(size + 1)[k + 1]
    runs = mix(runs)
    sets = []
    for a, b in zip(first_word[:-1], first_word[1:], strict=True):
        if b - a >= size:
            sets.append(np.unique(runs[a:b - size + 1]))
        elif b > a:
            whole = (words[a:b] * powers(size)[1:b - a + 1]).sum(dtype=np.uint64) + np.uint64(b - a)
            sets.append(mix(np.array([whole])))
        else:
            sets.append(np.zeros(0, dtype=np.uint64))
    return sets


INVERSE = np.uint64(pow(int(BASE), -1, 2**64))
_inverses = np.ones(1, dtype=np.uint64)


class RollingHash:
    """Hashes of any stretch of a byte array, from one running sum."""

    def __init__(self, data: np.ndarray):
        global _inverses
        if len(_inverses) <= len(data):
            grown = np.full(max(len(data) + 1, 2 * len(_inverses)), INVERSE, dtype=np.uint64)
            grown[0] = 1
            _inverses = np.multiply.accumulate(grown)
        self.sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(BYTE_CODES[data] * powers(len(data)), out=self.sums[1:])

    def every(self, length: int) -> np.ndarray:
        """The hash of the ``length`` bytes from each position on."""
        count = max(0, len(self.sums) - length)
        return mix((self.sums[length:] - self.sums[:count]) * _inverses[:count])


def sliding_least(keys: np.ndarray, width: int) -> np.ndarray:
    """The least of each run of ``width`` values."""
    count = len(keys) - width + 1
    if count <= 0:
        return keys[:0]
    padded = np.full(-(-len(keys) // width) * width, np.iinfo(keys.dtype).max, dtype=keys.dtype)
    padded[:len(keys)] = keys
    rows = padded.reshape(-1, width)
    before = np.minimum.accumulate(rows, axis=1).ravel()
    after = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(after[:count], before[width - 1:width - 1 + count])
