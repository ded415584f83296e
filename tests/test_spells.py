"""Hot spells against SQL and on readings made up for the test."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from almanac.plans.spells import HOT_SPELLS_SQL, hot_spells
from oracle import assert_same


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_matches_sql(spark, data_dir, tables):
    assert_same(hot_spells(spark, f"{data_dir}/{tables}"), HOT_SPELLS_SQL, f"{data_dir}/{tables}")


def test_spells_cross_years_and_end_at_gaps(spark, small, tmp_path):
    highs = {("a", day): 350 for day in (20141230, 20141231, 20150101, 20150103, 20150104, 20150105)}
    highs |= {("a", 20150106): 349, ("b", 20150101): 400, ("c", 20150228): 360, ("c", 20150301): 371, ("c", 20150302): 355}
    given = spark.createDataFrame([(*key, value) for key, value in highs.items()], "station_id string, obs_date int, value int")
    schema = spark.read.parquet(f"{small}/daily_obs.parquet").schema
    rest = {"element": F.lit("TMAX"), "received_at": F.lit("2016-01-01")}
    given.select(*[(F.col(f.name) if f.name in given.columns else rest.get(f.name, F.lit(None))).cast(f.dataType).alias(f.name)
                   for f in schema]).write.parquet(str(tmp_path / "daily_obs.parquet"))
    spark.createDataFrame([("a", "TX"), ("b", "TX")], "station_id string, state string").write.parquet(
        str(tmp_path / "stations.parquet"))
    found = {tuple(r) for r in hot_spells(spark, str(tmp_path), celsius=35, days=3).collect()}
    assert found == {("TX", 2014, 1, 1, 3, 3, 35.0), ("TX", 2015, 1, 1, 3, 3, 35.0), (None, 2015, 1, 1, 3, 3, 37.1)}
