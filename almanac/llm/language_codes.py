"""Language identification with error-correcting output codes.

Each language has a codeword of bits that differs from every other in many
places.  One linear classifier per bit reads the text's character n-grams, and
the language whose codeword fits all the answers best wins, so a few wrong
bits do no harm (Dietterich and Bakiri, 1995; loss-weighted decoding after
Escalera, Pujol and Radeva, 2010).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.llm.textarrays import FOLDED_CODES, mix, powers, slices, text_bytes
from almanac.tables import read_table

UNKNOWN = "und"
CODE_BITS = 15
#: N-grams of one to three bytes are hashed into so many columns.
COLUMNS = 2048
#: At most so many labelled documents, taken by a hash of their id, train the classifiers.
TRAINING_DOCUMENTS = 6000
STEPS = 150
#: A text is ambiguous when the second language's share is at least this part of the first one's.
AMBIGUOUS = 0.5


def encode_grams(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Square roots of the shares of hashed n-grams in each row; A-Z count as a-z."""
    rows = len(bounds) - 1
    row = np.repeat(np.arange(rows), np.diff(bounds))
    codes, counts = FOLDED_CODES[data], np.zeros(rows * COLUMNS)
    for n in (1, 2, 3):
        grams = np.zeros(max(0, len(data) - n + 1), dtype=np.uint64)
        for k in range(n):
            grams += codes[k:k + len(grams)] * powers(4)[k + 1]
        inside = row[:len(grams)] == row[n - 1:n - 1 + len(grams)]
        column = (mix(grams + np.uint64(n)) % np.uint64(COLUMNS)).astype(np.int64)
        counts += np.bincount((row[:len(grams)] * COLUMNS + column)[inside], minlength=rows * COLUMNS)
    counts = counts.reshape(rows, COLUMNS)
    return np.sqrt(counts / np.maximum(1, counts.sum(axis=1, keepdims=True))).astype(np.float32)


def codewords(languages: int, bits: int = CODE_BITS) -> np.ndarray:
    """One row of -1 and 1 per language; the best-separated of many seeded draws."""
    rng = np.random.default_rng(15)
    bits = max(bits, int(np.ceil(10 * np.log2(max(2, languages)))))
    best, apart = np.ones((languages, bits), dtype=np.float32), -1
    for _ in range(200):
        code = rng.choice(np.array([-1, 1], dtype=np.float32), (languages, bits))
        equal = code @ code.T - 2 * bits * np.eye(languages)
        if bits - equal.max() > apart:
            best, apart = code, bits - equal.max()
    return best


@dataclass
class CodeModel:
    """Languages, their codewords, the bit classifiers and how far each bit is trusted."""

    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    trust: np.ndarray

    def decode(self, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Best language, its share of belief, and the runner-up's share."""
        answers = grams @ self.weights + self.bias
        loss = np.log1p(np.exp(-np.clip(answers[:, None, :] * self.code[None], -30, 30))) @ self.trust
        belief = np.exp(loss.min(axis=1, keepdims=True) - loss)
        belief /= belief.sum(axis=1, keepdims=True)
        order = np.sort(belief, axis=1)
        second = order[:, -2] if len(self.languages) > 1 else np.zeros(len(order))
        return belief.argmax(axis=1), order[:, -1], second


def fit_codes(grams: np.ndarray, languages: list[str]) -> CodeModel:
    """Fit all bit classifiers together by gradient descent (Adam) on their logistic losses."""
    names = sorted(set(languages))
    code = codewords(len(names))
    target = code[np.searchsorted(names, languages)]
    w = np.zeros((COLUMNS + 1, code.shape[1]), dtype=np.float32)
    x = np.hstack([grams, np.ones((len(grams), 1), dtype=np.float32)])
    speed, power = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, STEPS + 1):
        error = -target / (1 + np.exp(np.clip(target * (x @ w), -30, 30))) / len(x)
        grad = x.T @ error + 1e-6 * w
        speed, power = 0.9 * speed + 0.1 * grad, 0.99 * power + 0.01 * grad * grad
        w -= 0.2 * (speed / (1 - 0.9**step)) / (np.sqrt(power / (1 - 0.99**step)) + 1e-8)
    right = ((x @ w) * target > 0).mean(axis=0)
    return CodeModel(names, code, w[:-1], w[-1], right / right.sum() * len(right))


def _encoded(batches):
    for part in slices(batches):
        grams = encode_grams(*text_bytes(part["text"]))
        yield pa.RecordBatch.from_arrays([part["lang"], pa.array([g.tobytes() for g in grams], pa.binary())],
                                         names=["lang", "grams"])


def train(docs: DataFrame, size: int = TRAINING_DOCUMENTS) -> CodeModel | None:
    """Fit on at most ``size`` documents with text and language; None if there are none."""
    chosen = (docs.where("text is not null and lang is not null and doc_id is not null").select("doc_id", "lang")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(size))
    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("lang", "text")
            .mapInArrow(_encoded, "lang string, grams binary").collect())
    if not rows:
        return None
    grams = np.array([np.frombuffer(r.grams, np.float32) for r in rows])
    return fit_codes(grams, [r.lang for r in rows])


def identify_language(docs: DataFrame, model: CodeModel | None) -> DataFrame:
    """(doc_id, lang_pred, score, ambiguous) for each document.

    ``score`` is the share of belief, from 0 to 1, that decoding gives the
    language.  A text that is null or has no letter, or any text when there is
    no model, gets ``und`` with score 0.  Other columns are ignored.
    """
    def identify(batches):
        for part in slices(batches):
            known = part["readable"].to_numpy(zero_copy_only=False)
            names, score, unsure = np.full(part.num_rows, UNKNOWN, dtype=object), np.zeros(part.num_rows), np.zeros(part.num_rows, dtype=bool)
            if model:
                best, share, second = model.decode(encode_grams(*text_bytes(part["text"])))
                names[known] = np.array(model.languages, dtype=object)[best[known]]
                score[known], unsure[known] = share[known], (second >= AMBIGUOUS * share)[known]
            yield pa.RecordBatch.from_arrays([
                part["doc_id"].cast(pa.int64()), pa.array(names, pa.string()), pa.array(score), pa.array(unsure),
            ], names=["doc_id", "lang_pred", "score", "ambiguous"])
    readable = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("readable")
    return docs.select("doc_id", "text", readable).mapInArrow(
        identify, "doc_id long, lang_pred string, score double, ambiguous boolean")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from the ``lang`` column outside the held-out quarter."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    return identify_language(docs, train(docs.where(~held_out))).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous")
