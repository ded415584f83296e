"""Labour, election, wage and place queries against their DuckDB statements."""

from __future__ import annotations

import pytest

from almanac.plans import labour
from oracle import assert_same

WITH_SQL = ["labour_rate_report", "peak_rate_report", "highest_unemployment_level", "rate_histogram",
            "annual_average_check", "series_per_state", "cities_tracked", "county_zip_contains",
            "county_centroids", "geo_snapshots", "parse_vote_margins", "vote_labour_study",
            "vote_margin_shares", "rate_vote_correlation", "state_wage_totals"]


@pytest.mark.parametrize("name", WITH_SQL)
def test_matches_sql(spark, small, name):
    assert_same(getattr(labour, name)(spark, small), getattr(labour, name.upper() + "_SQL"), small)


@pytest.mark.parametrize("name", WITH_SQL)
def test_matches_sql_on_odd_rows(spark, odd, name):
    assert_same(getattr(labour, name)(spark, odd), getattr(labour, name.upper() + "_SQL"), odd)


def test_segments_follow_their_centres(spark, data_dir):
    import os

    import numpy as np

    root = os.path.join(data_dir, "sf0.1")
    seg = labour.segment_and_score(spark, root).collect()
    feats = {r.area_code: r for r in labour.county_segment_features(spark, root).collect()}
    cols = ["labor_force", "u_rate", "c1", "c2", "c3", "c4", "c5"]
    for k in (2, 4):
        rows = [r for r in seg if r.k == k]
        assert len({r.area_code for r in rows}) == len(rows) == len(feats)
        pts = {r.area_code: np.array([getattr(feats[r.area_code], c) for c in cols]) for r in rows}
        centres = {c: np.mean([pts[r.area_code] for r in rows if r.cluster == c], axis=0)
                   for c in {r.cluster for r in rows}}
        for r in rows:
            d = {c: np.linalg.norm(pts[r.area_code] - m) for c, m in centres.items()}
            assert d[r.cluster] <= min(d.values()) + 1e-6


def test_vote_rule_labels(spark):
    from pyspark.sql import functions as F

    # made-up vote shares covering each band edge
    df = spark.createDataFrame([(0.2, 0.4), (0.3, 0.5), (0.5, 0.5), (0.8, 0.4), (0.9, 0.3), (0.1, 0.0)],
                               "per_dem double, per_gop double")
    got = [r[0] for r in df.select(labour.vote_rule_label(4)).collect()]
    assert got == [0, 1, 2, 2, 3, 3]
    got2 = [r[0] for r in df.select(labour.vote_rule_label(2)).collect()]
    assert got2 == [0, 0, 0, 1, 1, 1]
    assert df.select(F.lit(1)).count() == 6
