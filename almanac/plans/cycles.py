"""Unemployment through the seasons and the business cycle."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.operators.fitting import fit_basis, weighted
from almanac.operators.graph import cut_lineage
from almanac.operators.stats import covariance
from almanac.plans.ingest import LABOUR_FORCE, RATE, UNEMPLOYED, labour_values, with_labour
from almanac.tables import read_table

#: Rise of the average rate above its low of the past year that signals a recession, in points.
SIGNAL = 0.5


def _monthly(spark: SparkSession, root: str) -> DataFrame:
    """Labour values of single months that have a value."""
    values = labour_values(read_table(spark, root, "labour_series")).where("period <> 'M13' and value is not null")
    return values.withColumn("month", F.substring("period", 2, 2).cast("int"))


def _of_counties(spark: SparkSession, root: str, values: DataFrame) -> DataFrame:
    counties = read_table(spark, root, "lau_areas").where("area_type_code = 'F'")
    return values.join(counties, "area_code", "left_semi").withColumn("state_code", F.substring("area_code", 3, 2))


def seasonally_adjusted_rates(spark: SparkSession, root: str) -> DataFrame:
    """Every monthly unemployment rate split into trend, season and the rest, with the season taken out.

    Each series is fitted by a straight line, a yearly and a half-yearly cycle.
    """
    rates = cut_lineage(_monthly(spark, root).where(F.col("measure") == RATE)
                        .select("series_id", "year", "month", F.col("value").alias("rate")))
    # Counted from the middle of the record, which changes the line's weights but not the line.
    time = F.col("year") - 2004 + (F.col("month") - 1) / 12
    angle = 2 * math.pi / 12 * F.col("month")
    basis = [F.lit(1.0), time, F.cos(angle), F.sin(angle), F.cos(2 * angle), F.sin(2 * angle)]
    fits = fit_basis(rates, ["series_id"], F.col("rate"), basis)
    seasonal = weighted(F.col("weights"), basis, range(2, 6))
    return rates.join(fits, "series_id").select(
        "series_id", "year", "month", "rate", weighted(F.col("weights"), basis, range(2)).alias("trend"),
        seasonal.alias("seasonal"), (F.col("rate") - seasonal).alias("adjusted"))


def state_recession_signals(spark: SparkSession, root: str) -> DataFrame:
    """Monthly unemployment rate of every state, and whether its three-month average rose enough to signal a recession.

    Months are numbered, so each one finds the months before it by their
    number, and a missing month leaves a gap.
    """
    months = _of_counties(spark, root, _monthly(spark, root).where(F.col("measure").isin(UNEMPLOYED, LABOUR_FORCE)))
    per_county = months.groupBy("state_code", "year", "month", "area_code").agg(
        F.sum(F.when(F.col("measure") == UNEMPLOYED, F.col("value"))).alias("out"),
        F.sum(F.when(F.col("measure") == LABOUR_FORCE, F.col("value"))).alias("force"))
    force = F.sum("force")
    rates = (per_county.where("out is not null and force is not null").groupBy("state_code", "year", "month")
             .agg(F.when(force != 0, 100 * F.sum("out") / force).alias("rate")).where("rate is not null")
             .withColumn("at", F.col("year") * 12 + F.col("month")))
    rates = cut_lineage(rates)

    def earlier(table: DataFrame, value: str, first: int, last: int, how, name: str) -> DataFrame:
        """``how`` of the value ``first`` to ``last`` months before, where none of them is missing."""
        ahead = table.select("state_code", value, F.explode(F.sequence(F.col("at") + first, F.col("at") + last)).alias("at"))
        return ahead.groupBy("state_code", "at").agg(
            F.when(F.count(value) == last - first + 1, how(value)).alias(name))

    keys = ["state_code", "at"]
    averaged = cut_lineage(rates.join(earlier(rates, "rate", 0, 2, F.avg, "average"), keys, "left"))
    judged = averaged.join(earlier(averaged, "average", 1, 12, F.min, "low"), keys, "left").withColumn(
        "rise", F.col("average") - F.col("low")).withColumn("signal", F.col("rise") >= SIGNAL - 1e-9)
    judged = cut_lineage(judged)
    before = judged.select("state_code", (F.col("at") + 1).alias("at"), F.col("signal").alias("before"))
    on = F.coalesce("signal", F.lit(False)) & ~F.coalesce("before", F.lit(False))
    return judged.join(before, keys, "left").select(
        "state_code", "year", "month", "rate", "average", "low", "rise", "signal", on.alias("starts"))


STATE_RECESSION_SIGNALS_SQL = with_labour("""
, c AS (SELECT substr(area_code, 3, 2) AS state_code, year, CAST(substr(period, 2, 2) AS INTEGER) AS month, area_code,
               sum(value) FILTER (measure = '04') AS u, sum(value) FILTER (measure = '06') AS f
        FROM labour JOIN lau_areas USING (area_code) WHERE area_type_code = 'F' AND period <> 'M13' GROUP BY ALL),
r AS (SELECT state_code, year, month, year * 12 + month AS seq, 100 * sum(u) / sum(f) AS rate
      FROM c WHERE u IS NOT NULL AND f IS NOT NULL GROUP BY ALL HAVING sum(f) <> 0),
a AS (SELECT *, CASE WHEN count(*) OVER m = 3 THEN avg(rate) OVER m END AS average FROM r
      WINDOW m AS (PARTITION BY state_code ORDER BY seq RANGE BETWEEN 2 PRECEDING AND CURRENT ROW)),
l AS (SELECT *, CASE WHEN count(average) OVER y = 12 THEN min(average) OVER y END AS low FROM a
      WINDOW y AS (PARTITION BY state_code ORDER BY seq RANGE BETWEEN 12 PRECEDING AND 1 PRECEDING)),
s AS (SELECT *, average - low AS rise, average - low >= 0.5 - 1e-9 AS signal FROM l)
SELECT s.state_code, s.year, s.month, s.rate, s.average, s.low, s.rise, s.signal,
       coalesce(s.signal, false) AND NOT coalesce(p.signal, false) AS starts
FROM s LEFT JOIN s p ON p.state_code = s.state_code AND p.seq = s.seq - 1
""")


def county_cycle_sensitivity(spark: SparkSession, root: str) -> DataFrame:
    """How each county's unemployment rate moves with its state's: covariance, and change per point of the state's."""
    states = state_recession_signals(spark, root).select("state_code", "year", "month", F.col("rate").alias("state"))
    county = _of_counties(spark, root, _monthly(spark, root).where(F.col("measure") == RATE))
    pairs = county.join(states, ["state_code", "year", "month"])
    moved = pairs.groupBy("area_code").agg(
        F.count("*").alias("months"), F.avg("value").alias("county_mean"), F.avg("state").alias("state_mean"),
        covariance(F.col("value"), F.col("state")).alias("covariance"), F.var_pop("state").alias("state_variance"))
    return moved.withColumn("sensitivity", F.when(F.col("state_variance") >= 1e-9, F.col("covariance") / F.col("state_variance")))


COUNTY_CYCLE_SENSITIVITY_SQL = f"""
WITH s AS ({STATE_RECESSION_SIGNALS_SQL}), labour AS (SELECT * FROM ({with_labour("SELECT * FROM labour")})),
p AS (SELECT l.area_code, l.value AS c, s.rate AS s FROM labour l JOIN lau_areas a USING (area_code)
      JOIN s ON s.state_code = substr(l.area_code, 3, 2) AND s.year = l.year AND s.month = CAST(substr(l.period, 2, 2) AS INTEGER)
      WHERE a.area_type_code = 'F' AND l.measure = '03' AND l.period <> 'M13' AND l.value IS NOT NULL)
SELECT area_code, count(*) AS months, avg(c) AS county_mean, avg(s) AS state_mean, covar_pop(c, s) AS covariance,
       var_pop(s) AS state_variance, CASE WHEN var_pop(s) >= 1e-9 THEN covar_pop(c, s) / var_pop(s) END AS sensitivity
FROM p GROUP BY area_code
"""
