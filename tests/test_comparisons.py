"""Jobs that compare areas, stations and answers, each against an independent statement or computation."""

from __future__ import annotations

import math

import numpy as np
import pytest
from oracle import assert_same, duckdb_frame
from pyspark.sql import functions as F

from almanac.operators import quantiles
from almanac.operators.fitting import fit_basis
from almanac.plans import activity, counties, cycles, stations, survey
from almanac.plans.profile import profile, source_profile

WITH_SQL = {
    "wage quartiles": (counties.industry_wage_quartiles, counties.INDUSTRY_WAGE_QUARTILES_SQL),
    "recession signals": (cycles.state_recession_signals, cycles.STATE_RECESSION_SIGNALS_SQL),
    "cycle sensitivity": (cycles.county_cycle_sensitivity, cycles.COUNTY_CYCLE_SENSITIVITY_SQL),
    "neighbouring readings": (stations.neighbour_reading_check, stations.NEIGHBOUR_READING_CHECK_SQL),
    "climate analogues": (stations.climate_analogues, stations.CLIMATE_ANALOGUES_SQL),
    "prevalence": (survey.state_health_prevalence, survey.STATE_HEALTH_PREVALENCE_SQL),
    "activity by span": (activity.active_stations_by_span, activity.ACTIVE_STATIONS_SQL),
}


@pytest.mark.parametrize("name", WITH_SQL)
def test_matches_sql(spark, small, name):
    job, sql = WITH_SQL[name]
    assert assert_same(job(spark, small), sql, small) > 0


def test_fits_equal_a_reference_solver(spark):
    rows = [("long", t, math.sin(t) + t / 7) for t in range(300)] + [("short", t, float(t * t)) for t in (3, 5, 8, 13)]
    rows += [("too short", t, 1.0) for t in (1, 1, 2)] + [("long", 5, None), (None, 1, 1.0)]
    table = spark.createDataFrame(rows, "k string, t int, y double").repartition(3)
    basis = [F.lit(1.0), F.col("t") / 10, F.sin("t"), F.cos("t")]
    found = {r.k: r.weights for r in fit_basis(table, ["k"], F.col("y"), basis).collect()}
    assert found["too short"] is None and found[None] is None
    for name in ("long", "short"):
        t, y = np.array([(t, y) for k, t, y in rows if k == name and y is not None]).T
        expected = np.linalg.lstsq(np.stack([np.ones(len(t)), t / 10, np.sin(t), np.cos(t)], axis=1), y, rcond=None)[0]
        assert found[name] == pytest.approx(expected.tolist(), abs=1e-9)


def test_seasons_add_up_and_equal_a_reference_solver(spark, small):
    rows = cycles.seasonally_adjusted_rates(spark, small).toPandas()
    given = duckdb_frame(cycles.with_labour("SELECT count(*) AS n FROM labour WHERE measure = '03' AND period <> 'M13' "
                                            "AND value IS NOT NULL"), small)
    assert len(rows) == given["n"][0]
    for _, one in list(rows.groupby("series_id"))[:5]:
        t, m = one["year"] + (one["month"] - 1) / 12 - 2000, 2 * np.pi * one["month"] / 12
        basis = np.stack([t * 0 + 1, t, np.cos(m), np.sin(m), np.cos(2 * m), np.sin(2 * m)], axis=1)
        weights = np.linalg.lstsq(basis, one["rate"], rcond=None)[0]
        assert np.allclose(one["trend"], basis[:, :2] @ weights[:2], atol=1e-6)
        assert np.allclose(one["adjusted"], one["rate"] - basis[:, 2:] @ weights[2:], atol=1e-6)


def test_places_are_found_by_narrowing(spark, monkeypatch):
    monkeypatch.setattr(quantiles, "FEW", 3)
    monkeypatch.setattr(quantiles, "SLICES", 4)
    draw = np.random.default_rng(2)
    held = {"a": [*draw.normal(size=200), *[0.25] * 40, -1.7e308, 1.7e308], None: [5.0], "b": [1.0, 2.0, 2.0, 2.0, 9.0]}
    table = spark.createDataFrame([(k, float(x)) for k, xs in held.items() for x in xs], "k string, x double")
    found = quantiles.values_at(table, ["k"], "x", lambda n: [F.lit(0), F.floor(n / 3), F.floor(n / 2), n - 1]).collect()
    for row in found:
        ordered = sorted(held[row.k])
        n = len(ordered)
        assert row["count"] == n and row["at"] == {i: ordered[i] for i in (0, n // 3, n // 2, n - 1)}
    assert len(found) == 3


def test_new_deliveries_leave_old_summaries_alone(spark, small, tmp_path):
    from almanac.tables import read_table

    readings, folder = read_table(spark, small, "daily_obs"), str(tmp_path / "summaries")
    activity.summarise_deliveries(readings.where("source_file <> '2015.csv'"), folder)
    before = {p: p.stat().st_mtime_ns for p in (tmp_path / "summaries").rglob("*.parquet")}
    for _ in range(2):
        activity.summarise_deliveries(readings.where("source_file = '2015.csv'"), folder)
    assert all(p.stat().st_mtime_ns == changed for p, changed in before.items())
    assert_same(activity.stations_by_span(spark, folder), activity.ACTIVE_STATIONS_SQL, small)


def test_profile_counts_values_exactly(spark, small):
    rows = [(0.0, "a", None), (-0.0, "A", None), (float("nan"), "a ", None), (float("nan"), "", None), (None, None, None)]
    table = spark.createDataFrame(rows, "x double, t string, n int")
    assert sorted(tuple(r) for r in profile(table, "t").collect()) == [
        ("t", "n", 3, 5, 5, 0), ("t", "t", 2, 5, 1, 4), ("t", "x", 1, 5, 1, 2)]
    assert {r["rows"] for r in profile(table.limit(0), "t").collect()} == {0}
    found = {(r.table_name, r.column_name): (r["rows"], r.nulls, r.distinct_values) for r in source_profile(spark, small).collect()}
    for (name, column), counts in list(found.items())[::9]:
        sql = f'SELECT count(*) AS r, count(*) - count("{column}") AS n, count(DISTINCT "{column}") AS d FROM {name}'
        assert counts == tuple(duckdb_frame(sql, small).iloc[0])
