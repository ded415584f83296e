"""Token counts of documents without making the tokens.

An Aho-Corasick automaton over the vocabulary finds every piece that ends at
each character, and dynamic programming keeps only the best way to reach the
character and its number of pieces.
"""

from __future__ import annotations

from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from almanac.llm.piece_lattice import SPACE, Vocabulary, default_model, relax
from almanac.llm.textarrays import slices
from almanac.tables import read_table

#: A worker remembers the counts of at most so many chunks.
REMEMBERED = 1 << 20


class Counter(dict):
    """Number of pieces of each chunk, worked out when first asked for."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self.vocabulary = vocabulary
        self.automaton = ahocorasick.Automaton()
        for text, i in vocabulary.ids.items():
            self.automaton.add_word(text, (len(text), i))
        self.automaton.make_automaton()

    def __missing__(self, chunk: str) -> int:
        vocabulary, word = self.vocabulary, chunk.replace(" ", SPACE)
        # The automaton reports the longest match of each end first.
        edges = [(end + 1, end + 1 - size, i) for end, (size, i) in self.automaton.iter(word)]
        if unknown := vocabulary.unknown_edges(word):
            edges = sorted(edges + unknown)
        piece, back = relax(vocabulary, len(word), edges)
        counts = [0] * (len(word) + 1)
        for end in range(1, len(word) + 1):
            if (start := back[end]) >= 0:
                size = 1
                if piece[end] == vocabulary.unknown:
                    # Spelled in bytes; without byte pieces, unknown neighbours are one token.
                    size = len(word[start:end].encode()) if vocabulary.bytes else piece[start] != vocabulary.unknown
                counts[end] = counts[start] + size
        if len(self) >= REMEMBERED:
            self.clear()
        self[chunk] = counts[-1]
        return counts[-1]

    def count(self, text: str | None) -> int:
        return sum(map(self.__getitem__, self.vocabulary.chunks(text)))


@lru_cache(maxsize=1)
def counter_of(vocabulary: Vocabulary) -> Counter:
    """The worker's counter, shared by its tasks."""
    return Counter(vocabulary)


def count_tokens(docs: DataFrame, model: str) -> DataFrame:
    """(doc_id, n_tokens): how many pieces the SentencePiece model cuts each whole text into.

    The count equals the length of the library's own encoding without start
    and end marks.  Null and empty texts have 0; other columns are ignored.
    """
    vocabulary = Vocabulary(model)

    def count(batches):
        counter = counter_of(vocabulary)
        for part in slices(batches):
            yield pa.RecordBatch.from_arrays([
                part["doc_id"].cast(pa.int64()), pa.array(map(counter.count, part["text"].to_pylist()), pa.int64()),
            ], names=["doc_id", "n_tokens"])
    return docs.select("doc_id", "text").mapInArrow(count, "doc_id long, n_tokens long")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document under the public SentencePiece model in TOKENIZER_DIR."""
    return count_tokens(read_table(spark, data_dir, "documents"), default_model())
