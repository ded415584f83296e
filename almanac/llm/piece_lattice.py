"""SentencePiece vocabularies and the best path through the pieces that match a word.

A text is cut into chunks that no piece can cross: white space begins a chunk,
and so does a line end if no piece contains one.  Chunks recur, so each task
works out every distinct chunk once.

Two kinds of vocabulary exist.  A unigram vocabulary gives every piece a log
probability and the path with the highest sum wins; on a tie the longer last
piece does, as in the SentencePiece library.  In a merge vocabulary (BPE) the
scores rank merges instead of adding up.  There a path is right exactly if no
merge would have joined two neighbouring pieces before the pieces themselves
were complete, and a single such path leads to each position.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable
from functools import lru_cache

import xxhash
from sentencepiece import sentencepiece_model_pb2

SPACE = "▁"
MODEL_FILE = "piece_bpe_32k.model"


def default_model() -> str:
    """The public model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


class Vocabulary:
    """Pieces of a SentencePiece model file, small enough to travel with every task."""

    def __init__(self, path: str):
        model = sentencepiece_model_pb2.ModelProto()
        with open(path, "rb") as file:
            content = file.read()
        self.digest = xxhash.xxh3_128_hexdigest(content)
        model.ParseFromString(content)
        rules = model.normalizer_spec
        if rules.precompiled_charsmap or rules.remove_extra_whitespaces or model.trainer_spec.treat_whitespace_as_suffix:
            raise ValueError("only vocabularies that keep the text as it is are supported")
        self.merges = model.trainer_spec.model_type == model.trainer_spec.BPE
        self.prefix = " " if rules.add_dummy_prefix else ""
        kinds = sentencepiece_model_pb2.ModelProto.SentencePiece
        self.texts = [p.piece for p in model.pieces]
        self.scores = [p.score for p in model.pieces]
        self.ids = {p.piece: i for i, p in enumerate(model.pieces) if p.type == kinds.NORMAL}
        self.bytes = [i for i, p in enumerate(model.pieces) if p.type == kinds.BYTE]
        self.unknown = next(i for i, p in enumerate(model.pieces) if p.type == kinds.UNKNOWN)
        self.letters = {p for p in self.ids if len(p) == 1}
        self.unknown_score = min(self.scores[i] for i in self.ids.values()) - 10
        if any(SPACE in p.lstrip(SPACE) for p in self.ids):
            raise ValueError("only vocabularies whose pieces start with their white space are supported")
        self.pattern = " *[^ ]+| +" if any("\n" in p for p in self.ids) else "\n| *[^ \n]+| +"

    def chunks(self, text: str | None) -> list[str]:
        """The text in chunks that no piece crosses; none for a null or empty text.

        The sign that stands for a space in pieces counts as one in texts too.
        """
        return re.findall(self.pattern, (self.prefix + text).replace(SPACE, " ")) if text else []

    def unknown_edges(self, chunk: str) -> list[tuple[int, int, int]]:
        """Edges (end, start, piece) for characters outside the vocabulary."""
        if self.letters.issuperset(chunk):
            return []
        return [(k + 1, k, self.unknown) for k, c in enumerate(chunk) if c not in self.letters]

    @lru_cache(maxsize=None)
    def edge_parts(self, piece: int, right: bool) -> list[tuple[str, float, float]]:
        """What stands at one end of the piece while merges build it: text, score when made, score when taken up."""
        parts = list(self.texts[piece])
        made = [float("inf")] * len(parts)
        seen = [(parts[-right], made[-right])]
        while len(parts) > 1:
            joined = [self.ids.get(a + b, -1) for a, b in zip(parts, parts[1:])]
            k = max((k for k, i in enumerate(joined) if i >= 0), key=lambda k: (self.scores[joined[k]], -k), default=-1)
            if k < 0:
                return []  # merges never make this piece
            parts[k:k + 2] = [self.texts[joined[k]]]
            made[k:k + 2] = [self.scores[joined[k]]]
            if parts[-right] != seen[-1][0]:
                seen.append((parts[-right], made[-right]))
        taken = [score for _, score in seen[1:]] + [float("-inf")]
        return [(text, score, until) for (text, score), until in zip(seen, taken, strict=True)]

    @lru_cache(maxsize=1 << 20)
    def stay_apart(self, left: int, right: int) -> bool:
        """Whether merges leave a border between the two pieces."""
        if self.unknown in (left, right):
            return bool(left == self.unknown or self.edge_parts(left, True)) and bool(
                right == self.unknown or self.edge_parts(right, False))
        ends, starts = self.edge_parts(left, True), self.edge_parts(right, False)
        for a, made_a, until_a in ends:
            for b, made_b, until_b in starts:
                if max(until_a, until_b) <= min(made_a, made_b) and (i := self.ids.get(a + b)) is not None:
                    # Of equal merges the leftmost goes first.
                    if self.scores[i] > until_a and self.scores[i] >= until_b:
                        return False
        return bool(ends and starts)

    def __reduce__(self):
        return _restore, (self.__dict__,)


_restored: dict[str, Vocabulary] = {}


def _restore(state: dict) -> Vocabulary:
    """The worker's own copy, so that tasks share what earlier ones worked out."""
    if state["digest"] not in _restored:
        vocabulary = Vocabulary.__new__(Vocabulary)
        vocabulary.__dict__.update(state)
        _restored[state["digest"]] = vocabulary
    return _restored[state["digest"]]


def relax(vocabulary: Vocabulary, length: int, edges: Iterable[tuple[int, int, int]]) -> tuple[list[int], list[int]]:
    """Last piece and its start for the best path to each position.

    ``edges`` are (end, start, piece), by end and for equal ends by start.
    """
    piece, back = [-1] * (length + 1), [-1] * (length + 1)
    if vocabulary.merges:
        apart, complete = vocabulary.stay_apart, vocabulary.edge_parts
        for end, start, i in edges:
            if back[end] < 0 and (apart(piece[start], i) if start else i == vocabulary.unknown or complete(i, True)):
                if not start or back[start] >= 0:
                    piece[end], back[end] = i, start
        return piece, back
    best = [0.0] + [float("-inf")] * length
    for end, start, i in edges:
        score = best[start] + (vocabulary.unknown_score if i == vocabulary.unknown else vocabulary.scores[i])
        if score > best[end]:
            best[end], piece[end], back[end] = score, i, start
    return piece, back
