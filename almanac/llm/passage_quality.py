"""Document quality by attention-based multiple-instance learning.

Only whole documents carry a label, but what makes one poor may sit in a few
of its passages.  Every passage is encoded as a profile of its characters and
words.  A gated attention layer learns from the document labels how much each
passage counts, and a logistic layer scores the weighted mean of the profiles
(Ilse, Tomczak and Welling, 2018).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.llm.textarrays import schema_with, slices, text_bytes, word_hashes, word_spans
from almanac.tables import read_table

PASSAGE_WORDS = 80
#: At most so many labelled documents, taken by a hash of their id, train the model.
TRAINING_DOCUMENTS = 8000
HIDDEN = 16
STEPS = 300
#: Documents with at least this chance of being good are predicted good.
GOOD = 0.3


def _kinds() -> np.ndarray:
    """For every byte its kind: a letter case, a digit, white space, non-ASCII, or a sign of its own."""
    kinds = np.full(256, 4, dtype=np.int64)
    signs = [b for b in range(33, 127) if not chr(b).isalnum()]
    kinds[:33] = 3
    for first, last, kind in ((97, 122, 0), (65, 90, 1), (48, 57, 2)):
        kinds[first:last + 1] = kind
    kinds[signs] = np.arange(5, 5 + len(signs))
    return kinds


KINDS = _kinds()
N_KINDS = int(KINDS.max()) + 1
#: Besides the kinds: repeated words, distinct words, letters per word, and length.
WIDTH = N_KINDS + 4


def encode_passages(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A profile for each run of 80 words, and the first passage of each row.

    A text without words is one empty passage, so every row has at least one.
    """
    starts, first_word = word_spans(data, bounds)
    counts = np.maximum(1, -(-np.diff(first_word) // PASSAGE_WORDS))
    first = np.concatenate([[0], np.cumsum(counts)])
    row = np.repeat(np.arange(len(counts)), counts)
    word = np.minimum(first_word[row] + (np.arange(first[-1]) - first[row]) * PASSAGE_WORDS, first_word[row + 1])
    begin = np.where(word < first_word[row + 1], np.append(starts, len(data))[word], bounds[row])
    begin[first[:-1]] = bounds[:-1]
    profiles = np.zeros((first[-1], WIDTH))
    if len(data):
        sizes = np.diff(np.append(begin, len(data)))
        passage = np.repeat(np.arange(first[-1]), sizes)
        kinds = np.bincount(passage * N_KINDS + KINDS[data], minlength=first[-1] * N_KINDS).reshape(-1, N_KINDS)
        profiles[:, :N_KINDS] = np.sqrt(kinds / np.maximum(1, sizes)[:, None])
        hashes = word_hashes(data, starts)
        at = np.searchsorted(begin, starts, "right") - 1
        total = np.maximum(1, np.bincount(at, minlength=first[-1]))
        same = (hashes[1:] == hashes[:-1]) & (at[1:] == at[:-1])
        order = np.lexsort((hashes, at))
        distinct = np.ones(len(order), dtype=bool)
        distinct[1:] = (hashes[order][1:] != hashes[order][:-1]) | (at[order][1:] != at[order][:-1])
        profiles[:, N_KINDS] = np.bincount(at[1:][same], minlength=first[-1]) / total
        profiles[:, N_KINDS + 1] = np.bincount(at[order][distinct], minlength=first[-1]) / total
        profiles[:, N_KINDS + 2] = np.log1p(sizes / total)
        profiles[:, N_KINDS + 3] = np.log1p(sizes)
    return profiles, first


@dataclass
class AttentionModel:
    """Weights of the two layers, and the scaling of the profiles."""

    mean: np.ndarray
    scale: np.ndarray
    weights: dict[str, np.ndarray]

    def score(self, profiles: np.ndarray, first: np.ndarray) -> np.ndarray:
        """The chance that each document is good."""
        return _forward(self.weights, (profiles - self.mean) / self.scale, first)[0]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _forward(w: dict[str, np.ndarray], x: np.ndarray, first: np.ndarray):
    size = np.diff(first)
    t, g = np.tanh(x @ w["tanh"]), _sigmoid(x @ w["gate"])
    raw = np.clip((t * g) @ w["attend"], -30, 30)
    e = np.exp(raw)
    a = e / np.repeat(np.add.reduceat(e, first[:-1]), size)
    pooled = np.add.reduceat(a[:, None] * x, first[:-1])
    return _sigmoid(pooled @ w["out"] + w["bias"][0]), pooled, a, t, g


def fit_attention(profiles: np.ndarray, first: np.ndarray, good: np.ndarray) -> AttentionModel:
    """Fit both layers by gradient descent (Adam) on the logistic loss of the documents."""
    mean, scale = profiles.mean(axis=0), profiles.std(axis=0) + 1e-3
    x, size = np.clip((profiles - mean) / scale, -20, 20), np.diff(first)
    rng = np.random.default_rng(7)
    w = {"tanh": rng.normal(0, 0.1, (WIDTH, HIDDEN)), "gate": rng.normal(0, 0.1, (WIDTH, HIDDEN)),
         "attend": rng.normal(0, 0.1, HIDDEN), "out": np.zeros(WIDTH), "bias": np.zeros(1)}
    speed = {k: np.zeros_like(v) for k, v in w.items()}
    power = {k: np.zeros_like(v) for k, v in w.items()}
    for step in range(1, STEPS + 1):
        p, pooled, a, t, g = _forward(w, x, first)
        error = (p - good) / len(good)
        of_passage = np.repeat(error, size)
        pull = a * of_passage * (x @ w["out"] - np.repeat(pooled @ w["out"], size))
        grad = {"out": pooled.T @ error + 1e-4 * w["out"], "bias": np.array([error.sum()]),
                "attend": (t * g).T @ pull,
                "tanh": x.T @ (pull[:, None] * w["attend"] * g * (1 - t * t)),
                "gate": x.T @ (pull[:, None] * w["attend"] * t * g * (1 - g))}
        for k in w:
            speed[k] = 0.9 * speed[k] + 0.1 * grad[k]
            power[k] = 0.99 * power[k] + 0.01 * grad[k] ** 2
            w[k] = w[k] - 0.03 * (speed[k] / (1 - 0.9**step)) / (np.sqrt(power[k] / (1 - 0.99**step)) + 1e-8)
    return AttentionModel(mean, scale, w)


def _profiles(batches):
    for part in slices(batches):
        profiles, first = encode_passages(*text_bytes(part["text"]))
        yield pa.RecordBatch.from_arrays([
            part["quality"].cast(pa.int32()),
            pa.array([profiles[a:b].astype(np.float32).tobytes() for a, b in zip(first[:-1], first[1:], strict=True)],
                     pa.binary())], names=["quality", "profiles"])


def train(docs: DataFrame, labels: DataFrame, size: int = TRAINING_DOCUMENTS) -> AttentionModel | None:
    """Fit the model on at most ``size`` labelled documents; None if there are none."""
    chosen = (labels.where("quality is not null and doc_id is not null").select("doc_id", "quality")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(size))
    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("quality", "text")
            .mapInArrow(_profiles, "quality int, profiles binary").collect())
    if not rows:
        return None
    bags = [np.frombuffer(r.profiles, np.float32).reshape(-1, WIDTH) for r in rows]
    first = np.concatenate([[0], np.cumsum([len(b) for b in bags])])
    return fit_attention(np.concatenate(bags).astype(float), first, np.array([float(r.quality > 0) for r in rows]))


def score_quality(docs: DataFrame, model: AttentionModel | None) -> DataFrame:
    """Add ``score`` to each document: the chance from 0 to 1 that it is good.

    A null text counts as empty.  Without a model every score is 0.5.  A
    column already called ``score`` is replaced.
    """
    docs = docs.drop("score")

    def score(batches):
        for part in slices(batches):
            chance = (model.score(*encode_passages(*text_bytes(part["text"]))) if model
                      else np.full(part.num_rows, 0.5))
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(chance, pa.float64())],
                                             names=[*part.schema.names, "score"])
    return docs.mapInArrow(score, schema_with(docs, "score double"))


def is_held_out(doc_id: Column | str = "doc_id") -> Column:
    """One document in five, by the CRC of its id, never trains the model."""
    return F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id.cast("string")) % 5 == 0


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from ``labels`` without the held-out fifth."""
    docs = read_table(spark, data_dir, "documents")
    model = train(docs, read_table(spark, data_dir, "labels").where(~is_held_out()))
    return score_quality(docs.select("doc_id", "text"), model).select(
        "doc_id", is_held_out().alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))
