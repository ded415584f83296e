"""County, decade, vector, distance, trend and storm reports against their SQL, and synthetic tables."""

from __future__ import annotations

import math

import pytest

from almanac.plans import climate, counties, development, stations, survey, vectors
from oracle import assert_same

WITH_SQL = [(counties, "county_profile"), (counties, "county_shift_share"), (counties, "rate_trend_by_state"),
            (development, "development_decades"), (vectors, "embedding_label_check"),
            (stations, "station_pairs_haversine"), (climate, "station_warming_trend")]


@pytest.mark.parametrize("folder", ["small", "odd"])
@pytest.mark.parametrize(("module", "name"), WITH_SQL, ids=[n for _, n in WITH_SQL])
def test_matches_sql(spark, module, name, folder, request):
    root = request.getfixturevalue(folder)
    assert_same(getattr(module, name)(spark, root), getattr(module, name.upper() + "_SQL"), root)


def test_county_gaps(spark, small, tmp_path):
    gaps = counties.write_county_profile(spark, small, str(tmp_path / "profile")).first()
    rows = counties.county_profile(spark, small).collect()
    assert gaps.counties == len(rows)
    assert gaps.without_votes == sum(r.vote_rows == 0 for r in rows)
    assert gaps.without_wages == sum(r.wage_rows == 0 for r in rows)


def test_sphere_pairs_cross_the_date_line_and_the_poles(spark):
    from almanac.operators.geo import sphere_pairs_within

    points = spark.createDataFrame(
        [(1, 0.0, 179.99), (2, 0.0, -179.99), (3, 89.99, 0.0), (4, 89.99, 180.0), (5, 50.0, 9.0), (6, 50.0, 369.0),
         (7, 91.0, 0.0), (8, None, 0.0), (9, 0.0, float("nan"))], "id long, latitude double, longitude double")
    got = {(r.id_a, r.id_b): r.distance_km for r in sphere_pairs_within(points, 10).collect()}
    step = math.radians(0.02) * 6371
    assert got == pytest.approx({(1, 2): step, (3, 4): step, (5, 6): 0.0}, abs=1e-6)


def test_synthetic_answers_follow_their_fit(spark, small):
    fit = survey.fit_genhlth_multinomial(spark, small).collect()
    drawn = survey.synthesize_health_answers(spark, small, seed=5)
    rows = drawn.collect()
    assert sorted(rows, key=str) == sorted(
        survey.synthesize_health_answers(spark, small, seed=5).repartition(3).collect(), key=str)
    assert drawn.exceptAll(survey.synthesize_health_answers(spark, small, seed=6)).count() > 0
    far = 0
    for f in fit:
        mine = [r for r in rows if r["_STATE"] == f["_STATE"]]
        assert sorted(r.respondent for r in mine) == list(range(1, f.rows + 1))
        share = sum(r.category == f.category for r in mine) / f.rows
        assert f.p > 0 or share == 0
        far += abs(share - f.p) > 4 * math.sqrt(f.p * (1 - f.p) / f.rows) + 1 / f.rows
    assert far <= 0.01 * len(fit)


def test_large_groups_of_synthetic_answers_are_made_in_pieces(spark):
    n = 2 * survey.ANSWERS_PER_PIECE + 7
    fit = spark.createDataFrame([(1.0, 1, n, 0), (1.0, 2, n, n)], "g double, category int, rows long, count long")
    got = survey.synthesize_answers(fit, "g", 1).selectExpr(
        "count(distinct respondent) n", "min(respondent) a", "max(respondent) b", "min(category) c", "max(category) d")
    assert tuple(got.first()) == (n, 1, n, 2, 2)


def test_synthetic_weeks_follow_their_fit(spark, small):
    fit = {r.station_id: r.p for r in climate.fit_wet_day_bernoulli(spark, small).collect()}
    rows = stations.synthesize_wet_weeks(spark, small, m=100, seed=3).toPandas()
    assert set(rows.station_id) == set(fit) and len(rows) == 700 * len(fit)
    assert not rows.duplicated(["station_id", "week", "day"]).any()
    assert (rows.groupby(["station_id", "week"]).wet.transform("sum") == rows.wet_days).all()
    far = wide = middle = 0
    for station, mine in rows.groupby("station_id"):
        p = fit[station]
        far += abs(mine.wet.mean() - p) > 4 * math.sqrt(p * (1 - p) / 700) + 1 / 700
        if 0.1 <= p <= 0.9:
            middle += 1
            spread = mine[mine.day == 1].wet_days.var(ddof=0)
            wide += abs(spread - 7 * p * (1 - p)) > 0.6 * 7 * p * (1 - p)
    assert far <= 0.01 * len(fit) and wide <= 0.05 * middle
