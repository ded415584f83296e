"""Passages that repeat themselves back to back: ``a b c a b c a b c``.

A suffix automaton of the words holds every stretch that occurs, and the tree
of its suffix links holds, above the node of each position, all stretches that
end there.  Every path of that tree remembers where its stretches ended last.
When a word is appended, the path from its node to the root is taken over
piece by piece; a piece of stretches up to ``n`` words long that ended
``p <= n`` words earlier is a square, ``n + p`` words of period ``p``.
Squares that go on with the next word are the same run.  The pieces are kept
as a link-cut tree, so appending takes a logarithmic number of steps on
average, however periodic the text is.
"""

from __future__ import annotations

from collections.abc import Hashable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almanac.llm.textarrays import BLANK, mix, powers, schema_with, slices, text_bytes, word_hashes, word_spans

#: Runs of fewer words are left alone.
LEAST_WORDS = 12

RUNS = "runs array<struct<start: bigint, length: bigint, period: bigint>>"


def suffix_automaton(words: Sequence[Hashable]) -> tuple[list[int], list[int], list[int]]:
    """Suffix link and longest stretch of every state, and the state reached after each word."""
    following: list[dict] = [{}]
    link, length, reached = [-1], [0], []
    last = 0
    for word in words:
        new = len(length)
        following.append({})
        length.append(length[last] + 1)
        link.append(0)
        state = last
        while state >= 0 and word not in following[state]:
            following[state][word] = new
            state = link[state]
        if state >= 0:
            target = following[state][word]
            if length[target] != length[state] + 1:
                # The shorter stretches now also end here: they get a state of their own.
                copy = len(length)
                following.append(following[target].copy())
                length.append(length[state] + 1)
                link.append(link[target])
                link[target] = copy
                while state >= 0 and following[state].get(word) == target:
                    following[state][word] = copy
                    state = link[state]
                target = copy
            link[new] = target
        reached.append(new)
        last = new
    return link, length, reached


class LastOccurrences:
    """Link-cut tree over the suffix links; each preferred path knows where its stretches ended last.

    A path is a splay tree ordered by depth.  ``up`` leads from its root to
    the state above the path, ``ended`` holds the path's value at its root.
    """

    def __init__(self, link: list[int]):
        self.up = link[:]
        self.upper = [-1] * len(link)
        self.lower = [-1] * len(link)
        self.ended = [-1] * len(link)

    def _rotate(self, x: int, p: int, g: int) -> None:
        up, upper, lower = self.up, self.upper, self.lower
        if upper[p] == x:
            inner = upper[p] = lower[x]
            lower[x] = p
        else:
            inner = lower[p] = upper[x]
            upper[x] = p
        if inner >= 0:
            up[inner] = p
        up[p] = x
        up[x] = g
        if g >= 0:
            if upper[g] == p:
                upper[g] = x
            elif lower[g] == p:
                lower[g] = x

    def _splay(self, x: int) -> None:
        """Make ``x`` the root of its path's tree; the path's value moves with the root."""
        up, upper, lower = self.up, self.upper, self.lower
        top = x
        while (p := up[x]) >= 0 and (upper[p] == x or lower[p] == x):
            g = up[p]
            if g >= 0 and (upper[g] == p or lower[g] == p):
                top = g
                if (upper[g] == p) == (upper[p] == x):
                    self._rotate(p, g, up[g])
                    self._rotate(x, p, up[p])
                else:
                    self._rotate(x, p, g)
                    self._rotate(x, g, up[g])
            else:
                top = p
                self._rotate(x, p, g)
        self.ended[x] = self.ended[top]

    def append(self, state: int, position: int) -> Iterator[tuple[int, int]]:
        """Take the path from ``state`` to the root over for ``position``.

        Yields (where it ended before, lowest state) for each piece that had ended before.
        """
        up, lower, ended = self.up, self.lower, self.ended
        x, below = state, -1
        while x >= 0:
            self._splay(x)
            if ended[x] >= 0:
                yield ended[x], x
            if lower[x] >= 0:
                ended[lower[x]] = ended[x]
            lower[x] = below
            below, x = x, up[x]
        ended[below] = position


def find_runs(words: Sequence[Hashable], least: int = LEAST_WORDS) -> list[tuple[int, int, int]]:
    """(start, length, period) of every maximal run of at least two periods and ``least`` words, in order."""
    link, length, reached = suffix_automaton(words)
    paths = LastOccurrences(link)
    last_word = {}
    for position, state in enumerate(reached):
        for before, lowest in paths.append(state, position):
            if length[lowest] >= position - before:
                last_word[before - length[lowest] + 1, position - before] = position
    runs = ((start, end - start + 1, period) for (start, period), end in last_word.items())
    return sorted((run for run in runs if run[1] >= least), key=lambda run: (run[0], run[2]))


def repeating_stretches(words: np.ndarray, first_word: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """First and end word of the stretches that can hold a run.

    A run of ``least`` words or more shares at least half of ``least`` words
    with itself one period later, and such shared pieces cover all of it.  So
    a run lies within one stretch of words that are covered by pieces of that
    size which occur twice in the document.  The same then holds within the
    stretch, until nothing more falls away.
    """
    size = (least + 1) // 2
    starts, ends = first_word[:-1], first_word[1:]
    while True:
        long = ends - starts >= least
        starts, ends = starts[long], ends[long]
        if not len(starts):
            return starts, ends
        lengths = ends - starts
        before = np.cumsum(lengths) - lengths
        stretch = np.repeat(np.arange(len(starts)), lengths)
        place = np.arange(len(stretch)) + (starts - before)[stretch]
        held = words[place]
        count = len(held) - size + 1
        pieces = np.zeros(count, dtype=np.uint64)
        for k in range(size):
            pieces += held[k:k + count] * powers(size + 1)[k + 1]
        inside = np.flatnonzero(stretch[:count] == stretch[size - 1:])
        keys = mix(pieces[inside]) + mix(stretch[inside].astype(np.uint64) + np.uint64(1))
        order = np.argsort(keys)
        same = keys[order][1:] == keys[order][:-1]
        twice = np.zeros(len(keys), dtype=bool)
        twice[order[1:][same]] = twice[order[:-1][same]] = True
        steps = np.zeros(len(held) + 1, dtype=np.int64)
        steps[inside[twice]] += 1
        steps[inside[twice] + size] -= 1
        covered = np.cumsum(steps[:-1]) > 0
        if covered.all():
            return starts, ends
        opens = covered.copy()
        opens[1:] &= ~covered[:-1] | (stretch[1:] != stretch[:-1])
        closes = covered.copy()
        closes[:-1] &= ~covered[1:] | (stretch[1:] != stretch[:-1])
        starts, ends = place[opens], place[closes] + 1


def _collapse(column: pa.Array, least: int) -> tuple[pa.Array, pa.Array]:
    """Runs of each text, and its words without the repeats, joined by one space."""
    data, bounds = text_bytes(column)
    word_at, first_word = word_spans(data, bounds)
    found = [[] for _ in range(len(column))]
    kept = np.ones(len(word_at), dtype=bool)
    stretches = repeating_stretches(word_hashes(data, word_at), first_word, least)
    rows = np.searchsorted(first_word, stretches[0], "right") - 1
    word_end = np.append(word_at, len(data))
    for row, start, end in zip(rows.tolist(), *map(np.ndarray.tolist, stretches), strict=True):
        stop = min(word_end[end], bounds[row + 1])
        for at, length, period in find_runs(data[word_at[start]:stop].tobytes().split(), least):
            found[row].append({"start": start + at - int(first_word[row]), "length": length, "period": period})
            kept[start + at + period:start + at + length] = False
    # A word's bytes run up to the next word; of the blanks between, one stays, as a space.
    blank = BLANK[data]
    word = np.repeat(np.arange(len(word_at)), np.diff(word_end))
    head = len(data) - len(word)
    stays = np.zeros(len(data), dtype=bool)
    stays[head:] = kept[word]
    stays[1:] &= ~(blank[1:] & blank[:-1])
    stays[bounds[:-1][bounds[:-1] < len(data)]] &= ~blank[bounds[:-1][bounds[:-1] < len(data)]]
    spaced = np.where(blank, np.uint8(32), data)
    texts = [spaced[a:b][stays[a:b]].tobytes().rstrip(b" ") for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
    struct = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])
    return pa.array(found, pa.list_(struct)), pa.array(texts, pa.binary()).cast(pa.string())


def collapse_runs(docs: DataFrame, least: int = LEAST_WORDS) -> DataFrame:
    """Add ``runs`` and ``collapsed`` to every row of ``docs``, which has a column ``text``.

    ``runs`` lists the maximal stretches of at least ``least`` words in which
    each word equals the one ``period`` words earlier, at least two periods
    long, as (start, length, period) counted in words from 0, by start and
    period.  ``collapsed`` has the text's words joined by one space, without
    those that any run holds after its first period.  Words are told apart
    exactly and end at a space or one of the control characters 9 to 13.

    Null and empty texts have no run and collapse to the empty text; repeated
    rows are treated alike.  Columns already called ``runs`` or ``collapsed``
    are replaced.  A text is searched as a whole, in memory that grows with
    its longest stretch of repeated words.
    """
    docs = docs.drop("runs", "collapsed")

    def collapse(batches):
        for part in slices(batches):
            yield pa.RecordBatch.from_arrays([*part.columns, *_collapse(part["text"], least)],
                                             names=[*part.schema.names, "runs", "collapsed"])
    return docs.mapInArrow(collapse, schema_with(docs, f"{RUNS}, collapsed string"))


def run_report(docs: DataFrame) -> DataFrame:
    """Per document the number of runs, the longest of them, and digests of all runs and of the collapsed text.

    The longest run is the first by start and period among equals; documents
    without a run have nulls there.  ``exponent_milli`` is its number of
    periods in thousandths.
    """
    longest = F.sort_array(F.transform("runs", lambda run: F.struct(
        (-run["length"]).alias("shorter"), run["start"].alias("start"), run["period"].alias("period"))))
    lines = F.transform("runs", lambda run: F.concat_ws(",", run["start"], run["length"], run["period"]))
    ends = F.when(F.size("runs") > 0, F.lit("\n")).otherwise("")
    return (collapse_runs(docs.select("doc_id", "text"))
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), F.get(longest, F.lit(0)).alias("top"),
                    F.sha2(F.concat(F.array_join(lines, "\n"), ends), 256).alias("runs_sha256"),
                    F.sha2("collapsed", 256).alias("collapsed_sha256"))
            .select("doc_id", "n_runs", F.col("top.start").alias("start"), (-F.col("top.shorter")).alias("length"),
                    F.col("top.period").alias("period"),
                    F.floor(-F.col("top.shorter") * 1000 / F.col("top.period")).alias("exponent_milli"),
                    "runs_sha256", "collapsed_sha256"))
