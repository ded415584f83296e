"""Quality, language and language-model scores: held-out accuracy, brute force and odd rows."""

from __future__ import annotations

import math
import re
from collections import Counter

import pytest

from almanac.llm import language_codes, language_model, passage_quality


def test_quality_on_held_out_documents(spark, data_dir):
    labels = spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet")
    rows = (passage_quality.document_quality(spark, f"{data_dir}/sf0.1").where("held_out").join(labels, "doc_id")
            .where("quality is not null").collect())
    good, poor = [r for r in rows if r.quality == 1], [r for r in rows if r.quality == 0]
    assert sum(r.predicted for r in good) >= 0.98 * len(good)
    assert sum(1 - r.predicted for r in poor) >= 0.9 * len(poor)


def test_language_on_held_out_documents(spark, data_dir):
    known = spark.read.parquet(f"{data_dir}/sf0.1/documents.parquet").select("doc_id", "lang")
    rows = language_codes.document_languages(spark, f"{data_dir}/sf0.1").where("held_out").join(known, "doc_id").collect()
    assert sum(r.lang == r.lang_pred for r in rows) >= 0.98 * len(rows)


def test_models_score_odd_texts_and_need_no_labels(spark, docs, texts):
    labels = spark.createDataFrame([(i, i % 2) for i in texts], "doc_id long, quality int")
    for model in (passage_quality.train(docs, labels), passage_quality.train(docs, labels.limit(0))):
        scores = [r.score for r in passage_quality.score_quality(docs, model).collect()]
        assert len(scores) == len(texts) and all(0 <= s <= 1 for s in scores)
    spoken = docs.selectExpr("doc_id", "text", "if(doc_id % 2 = 0, 'aa', 'bb') lang")
    for model in (language_codes.train(spoken), language_codes.train(spoken.limit(0))):
        found = {r.doc_id: r for r in language_codes.identify_language(docs, model).collect()}
        assert all(0 <= r.score <= 1 for r in found.values())
        assert all(found[i].lang_pred == "und" for i, t in texts.items() if not (t or "").strip())


@pytest.mark.parametrize("order", [1, 3])
def test_backoff_scores_match_brute_force(docs, texts, order, monkeypatch):
    monkeypatch.setattr(language_model, "BLOCK_BYTES", 4096)
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) for i, t in texts.items()}
    own = {i: Counter(tuple(w[k:k + n]) for n in range(1, order + 1) for k in range(len(w) - n + 1)) for i, w in words.items()}
    total, n_words = sum(own.values(), Counter()), sum(map(len, words.values()))

    def chance(i, context, word):
        count = total[(*context, word)] - own[i][(*context, word)]
        if not context:
            return max(count, 0.4 if not count else 0) / max(1, n_words - len(words[i]))
        return count / (total[context] - own[i][context]) if count else 0.4 * chance(i, context[1:], word)

    rows = {r.doc_id: r for r in language_model.score_documents(docs, order).collect()}
    for i, w in words.items():
        expected = sum(math.log(chance(i, tuple(w[max(0, k - order + 1):k]), w[k])) for k in range(len(w)))
        assert rows[i].n_words == len(w) and rows[i].log_score == pytest.approx(expected, rel=1e-9, abs=1e-9)
    assert language_model.score_documents(docs.limit(0)).count() == 0
