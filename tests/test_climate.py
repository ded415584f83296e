"""Climate queries against their DuckDB statements, on regular and odd tables."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from almanac.plans import climate
from oracle import assert_same

WITH_SQL = [
    "climate_bands", "long_term_trend", "day_of_year_profile", "largest_daily_range",
    "station_peak_daily_range", "station_temperature_range", "tmax_prcp_correlation",
    "common_station_mean", "stations_active_both_years", "tmax_histogram_by_band",
    "hottest_readings", "silent_stations", "station_name_search", "station_inventory",
    "mean_tmax_on_wet_days", "element_summary", "station_median_tmax", "fit_tmax_gaussian",
    "fit_wet_day_bernoulli", "fit_wet_days_binomial", "persistence_forecast_scores",
    "rain_persistence_f1", "obs_quality_report",
]


@pytest.mark.parametrize("name", WITH_SQL)
def test_matches_sql(spark, small, name):
    assert_same(getattr(climate, name)(spark, small), getattr(climate, name.upper() + "_SQL"), small)


@pytest.mark.parametrize("name", ["largest_daily_range", "common_station_mean", "obs_quality_report",
                                  "station_median_tmax", "tmax_histogram_by_band", "silent_stations"])
def test_matches_sql_on_odd_rows(spark, odd, name):
    assert_same(getattr(climate, name)(spark, odd), getattr(climate, name.upper() + "_SQL"), odd)


def test_approximate_counts_and_quantiles(spark, small):
    from almanac.plans.ingest import with_valid
    from oracle import duckdb_frame

    exact = duckdb_frame(with_valid(
        "SELECT year, element, count(DISTINCT station_id) AS s, count(*) AS n FROM valid GROUP BY ALL"), small)
    ex = {(r.year, r.element): (r.s, r.n) for r in exact.itertuples()}
    got = {(r.year, r.element): (r.stations, r.readings) for r in climate.approx_active_stations(spark, small).collect()}
    assert set(got) == set(ex)
    for k, (s, n) in ex.items():
        assert got[k][1] == n
        assert got[k][0] == s if s < 100 else abs(got[k][0] - s) <= 0.05 * s
    values = duckdb_frame(with_valid("SELECT element, value FROM valid"), small)
    for r in climate.approx_element_quantiles(spark, small).collect():
        v = values[values.element == r.element].value
        n = len(v)
        assert r["count"] == n
        for p, x in [(0.01, r.p01), (0.5, r.p50), (0.99, r.p99)]:
            assert (v <= x).sum() >= (p - 0.01) * n and (v >= x).sum() >= (1 - p - 0.01) * n


def test_seasonal_fit_matches_least_squares(spark, small):
    import math

    import numpy as np

    from almanac.plans.ingest import with_valid
    from oracle import duckdb_frame

    data = duckdb_frame(with_valid(
        "SELECT station_id, dayofyear(obs_date) AS d, value FROM valid WHERE element = 'TMAX'"), small)
    got = {r.station_id: r for r in climate.seasonal_basis_fit(spark, small).collect()}
    assert set(got) == set(data.station_id)
    for sid, grp in list(data.groupby("station_id"))[:40]:
        a = 2 * math.pi * (grp.d.to_numpy() - 1) / 365.25
        x = np.column_stack([np.ones(len(grp)), np.cos(a), np.sin(a)])
        r = got[sid]
        if grp.d.nunique() < 3:
            assert r.b0 is None
            continue
        beta, *_ = np.linalg.lstsq(x, grp.value.to_numpy(float), rcond=None)
        assert np.allclose([r.b0, r.b1, r.b2], beta, rtol=1e-6, atol=1e-6)
        resid = grp.value.to_numpy(float) - x @ beta
        assert math.isclose(r.rmse, math.sqrt((resid ** 2).mean()), rel_tol=1e-6, abs_tol=1e-6)


def test_annual_cycle_of_three_days_is_exact(spark):
    # Made-up highs on three days around new year.
    days = [("2015-12-31", 40), ("2016-01-01", 70), ("2016-01-02", 20)]
    rows = spark.createDataFrame([("A", d, v) for d, v in days] + [("B", "2016-05-01", 3)],
                                 "station_id string, obs_date string, value int").withColumn("obs_date", F.to_date("obs_date"))
    fit = {r.station_id: r for r in climate.fit_annual_cycle(rows).collect()}
    assert fit["B"].b0 is None and fit["B"].n == 1
    assert fit["A"].rmse < 1e-4
    for day, value in zip((365, 1, 2), (40, 70, 20), strict=True):
        angle = 2 * math.pi * (day - 1) / 365.25
        assert math.isclose(fit["A"].b0 + fit["A"].b1 * math.cos(angle) + fit["A"].b2 * math.sin(angle), value, abs_tol=1e-3)


def test_readings_are_dealt_out_before_repeats_are_counted(spark, small):
    plan = climate.obs_quality_report(spark, small)._jdf.queryExecution().executedPlan().toString().splitlines()
    scan = next(i for i, line in enumerate(plan) if "FileScan parquet" in line and "source_file" in line)
    assert "Exchange" in next(line for line in reversed(plan[:scan]) if "Exchange" in line or "Aggregate" in line)
