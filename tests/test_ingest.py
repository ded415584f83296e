"""Ingestion views against DuckDB, and the writers' repeatability."""

from __future__ import annotations

import os
import tempfile

import pytest

from almanac.plans import ingest
from oracle import assert_same

VIEWS = [
    (ingest.valid_readings_query, ingest.VALID_READINGS_SQL),
    (ingest.clean_hourly_query, ingest.CLEAN_HOURLY_SQL),
    (ingest.labour_values_query, ingest.LABOUR_VALUES_SQL),
    (ingest.clean_wages_query, ingest.CLEAN_WAGES_SQL),
    (ingest.road_graph_query, ingest.ROAD_GRAPH_SQL),
]


@pytest.mark.parametrize("query,sql", VIEWS)
def test_views_match_sql(spark, small, query, sql):
    assert_same(query(spark, small), sql, small)


@pytest.mark.parametrize("query,sql", VIEWS)
def test_views_match_sql_on_odd_rows(spark, odd, query, sql):
    assert_same(query(spark, odd), sql, odd)


def test_daily_ingest_rerun_is_idempotent(spark, small):
    out = tempfile.mkdtemp(prefix="ingest-test-")
    raw = spark.read.parquet(os.path.join(small, "daily_obs.parquet"))
    ingest.run_daily_obs_ingest(spark, raw, out)
    ingest.run_daily_obs_ingest(spark, raw, out)
    clean = spark.read.parquet(os.path.join(out, "clean"))
    assert clean.count() == ingest.valid_readings(raw).count()
    expected = ingest.valid_readings(raw).select("station_id", "obs_date", "element", "value", "deliveries")
    got = clean.select("station_id", "obs_date", "element", "value", "deliveries")
    assert got.exceptAll(expected).isEmpty() and expected.exceptAll(got).isEmpty()


# Readings made up for the test: two stations in one yearly file, delivered in parts.
DAILY = ("station_id string, obs_date int, element string, value int, m_flag string, q_flag string, "
         "s_flag string, obs_time string, source_file string, received_at timestamp")


def _delivery(spark, *rows):
    from datetime import datetime

    return spark.createDataFrame([
        (station, day, "TMAX", value, None, flag, "S", None, "2017.csv", datetime(2018, 1, hour))
        for station, day, value, flag, hour in rows], DAILY)


def test_later_batches_of_one_year_add_up(spark, tmp_path):
    from almanac.plans.ingest import quarantined_readings, run_daily_obs_ingest, valid_readings

    batches = [
        _delivery(spark, ("A", 20170101, 10, None, 1), ("B", 20170101, 20, "X", 1), ("C", 20160101, 30, None, 1)),
        _delivery(spark, ("B", 20170101, 21, None, 2)),  # corrects the quarantined reading
        _delivery(spark, ("C", 20160101, -9999, None, 3)),  # takes back the year's last valid reading
    ]
    seen = None
    for batch in [batches[0], batches[0], *batches[1:]]:
        run = run_daily_obs_ingest(spark, batch, str(tmp_path))
        seen = batch if seen is None or batch is seen else seen.union(batch)
        for expected, path in ((valid_readings(seen), run["clean"]), (quarantined_readings(seen), run["quarantine"])):
            columns = ["station_id", "element", "value"]
            stored = spark.read.schema(expected.schema).parquet(path)
            assert sorted(stored.select(columns).collect()) == sorted(expected.select(columns).collect())
