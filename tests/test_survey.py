"""Survey queries: parsing, splits, encodings, statistics and model quality properties."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from almanac.plans import survey
from almanac.plans.ingest import SURVEY_RECODES, survey_rows_query
from oracle import duckdb_frame


@pytest.fixture(scope="module")
def rows(spark, small):
    return survey_rows_query(spark, small).toPandas().set_index("record_no")


def _parse(record, start, length):
    field = record[start - 1:start - 1 + length]
    if len(record) < start + length - 1 or " " in field or field == "":
        return None
    return float(field)


def test_survey_parse_matches_python(rows, small):
    layout = duckdb_frame("SELECT * FROM survey_layout", small).dropna()
    raw = duckdb_frame("SELECT * FROM health_survey", small).set_index("record_no")
    for no, rec in raw.record.items():
        for r in layout.itertuples():
            v = _parse(rec, int(r.col), int(r.len))
            if v is not None and r.name in SURVEY_RECODES and v in SURVEY_RECODES[r.name]:
                v = 0.0
            got = rows.loc[no, r.name]
            assert (v is None and pd.isna(got)) or v == got


def test_split_is_stable(spark, small):
    a = {r.record_no: r.is_train for r in survey.survey_train_test_split(spark, small).collect()}
    b = {r.record_no: r.is_train for r in survey.survey_train_test_split(spark, small).repartition(7).collect()}
    c = {r.record_no: r.is_train for r in survey.survey_train_test_split(spark, small, seed=99).collect()}
    assert a == b and a != c
    assert abs(sum(a.values()) / len(a) - 0.8) < 0.03


def test_one_hot(spark, small, rows):
    got = survey.genhlth_one_hot(spark, small).toPandas().set_index("record_no").sort_index()
    order = []
    for v in rows.sort_index().GENHLTH:
        if not pd.isna(v) and v not in order:
            order.append(v)
    for no, r in got.iterrows():
        if pd.isna(r.label):
            assert pd.isna(r.label_index) and r.one_hot is None
        else:
            assert r.label_index == order.index(r.label)
            assert list(r.one_hot) == [1.0 if i == r.label_index else 0.0 for i in range(len(order))]


def test_correlation_matrix(spark, small, rows):
    got = {(r.a, r.b): r.r for r in survey.survey_correlation_matrix(spark, small).collect()}
    filled = rows.fillna(rows.mean()).fillna(0.0)
    expected = filled.corr()
    for (a, b), r in got.items():
        e = expected.loc[a, b]
        assert (r is None and (pd.isna(e) or filled[a].nunique() < 2 or filled[b].nunique() < 2)) \
            or abs(r - e) < 1e-7


def test_feature_ranking(spark, small, rows):
    got = survey.survey_feature_ranking(spark, small).toPandas().set_index("feature")
    assert "GENHLTH" not in got.index
    for f, r in got.iterrows():
        pair = rows[[f, "GENHLTH"]].dropna()
        assert r.pairs == len(pair)
        if pair[f].nunique() > 1 and pair.GENHLTH.nunique() > 1:
            assert abs(r.r - np.corrcoef(pair[f], pair.GENHLTH)[0, 1]) < 1e-9
    assert sorted(got["rank"]) == list(range(1, len(got) + 1))


def test_feature_auc_matches_rank_sum(spark, small, rows):
    got = survey.survey_feature_auc(spark, small).toPandas().set_index("feature")
    labelled = rows[rows.GENHLTH.notna()]
    poor = labelled.GENHLTH.isin([4.0, 5.0]).astype(int)
    for f, r in got.iterrows():
        keep = labelled[f].notna()
        s, y = labelled[f][keep].to_numpy(), poor[keep].to_numpy()
        pos, neg = s[y == 1], s[y == 0]
        wins = sum(((p > neg).sum() + 0.5 * (p == neg).sum()) for p in pos)
        assert abs(r.auc - wins / (len(pos) * len(neg))) < 1e-12


def test_linear_regression_matches_numpy(spark, small, rows):
    got = survey.health_linear_regression(spark, small).toPandas().set_index("term")
    cols = survey.LINEAR_FEATURES
    data = rows[["PHYSHLTH"] + cols].dropna()
    x = np.column_stack([np.ones(len(data))] + [data[c] for c in cols])
    beta, *_ = np.linalg.lstsq(x, data.PHYSHLTH.to_numpy(), rcond=None)
    assert np.allclose(got.loc[["intercept"] + cols, "coefficient"].to_numpy(), beta, rtol=1e-6, atol=1e-8)
    assert (got["rows"] == len(data)).all()


def test_multinomial_matches_sql(spark, small, rows):
    got = survey.fit_genhlth_multinomial(spark, small).toPandas()
    kept = rows[rows.GENHLTH.isin([1.0, 2.0, 3.0, 4.0, 5.0])]
    for r in got.itertuples():
        group = kept[kept._STATE.isna()] if pd.isna(r._1) else kept[kept._STATE == r._1]
        assert r.rows == len(group)
        assert r.count == (group.GENHLTH == r.category).sum()
        assert abs(r.p - r.count / r.rows) < 1e-12


def test_models_beat_baselines(spark, small, rows):
    labelled = rows.GENHLTH.notna().sum()
    report = survey.health_model_report(spark, small).collect()
    for r in report:
        assert r.rmse is not None and r.r2 is not None
    g = [r for r in report if r.target == "GENHLTH"][0]
    assert g.train_rows + g.test_rows == labelled
    assert g.top_feature in {"AGE", "INCOME2", "EXERANY2", "SMOKE100", "_BMI5", "WEIGHT2"}
    forest = survey.genhlth_forest_classifier(spark, small).first()
    assert forest.accuracy > forest.majority_share
    for fn in (survey.poor_health_tree_classifier, survey.poor_health_logistic):
        r = fn(spark, small).first()
        assert r.auc > 0.6


@pytest.mark.parametrize("job", [survey.poor_health_gbt_classifier, survey.poor_health_svm])
def test_poor_health_scores_rank_better_than_chance(spark, small, rows, job):
    labelled = rows.GENHLTH.notna().sum()
    found = job(spark, small).first()
    assert found.train_rows + found.test_rows == labelled and abs(found.test_rows / labelled - 0.2) < 0.05
    assert found.auc > 0.6
    if "weighted_f1" in found:
        majority = max(found.positives, found.test_rows - found.positives) / found.test_rows
        assert found.weighted_f1 >= majority * 2 * majority / (1 + majority)


def test_boosted_regression_beats_the_spread(spark, small, rows):
    found = survey.health_gbt_regression(spark, small).first()
    assert found.train_rows + found.test_rows == rows.GENHLTH.notna().sum()
    # r2 above 0 is an error below the standard deviation of the test rows.
    assert found.r2 > 0
