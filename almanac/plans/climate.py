"""Climate analyses over valid daily station readings.

Every query reads the delivered ``daily_obs`` table (and ``stations`` where
it needs places), applies the corrections of ``ingest.valid_readings`` and
aggregates with built-in expressions, so partial aggregation happens before
every shuffle.  Element and year restrictions are pushed into the scan.

Skew: one station can hold a large share of all readings.  No plan here
groups or windows by station alone over raw readings without map-side
combining: per-station results are built from hash aggregates with partial
aggregation, and day-to-day comparisons use equi-joins on (station, day).
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from almanac.functions.clean import latitude_band
from almanac.operators.stats import (histogram_auto, pearson, population_spread,
                                     weighted_f1_binary)
from almanac.plans.ingest import readings, with_valid
from almanac.tables import read_table

TEMPERATURE = ["TMAX", "TMIN"]


def _daily_pairs(valid: DataFrame, elements: list[str]) -> DataFrame:
    """One row per (station, day) with one column per element (NULL if absent).

    Valid readings hold one row per (station, day, element), so ``max`` of a
    conditional value is that reading.  Readings made with ``by_day=True``
    are already partitioned by (station, raw day), so this grouping needs no
    second exchange.
    """
    day = "raw_obs_date" if "raw_obs_date" in valid.columns else "obs_date"
    out = (valid.groupBy("station_id", day)
           .agg(F.max("obs_date").alias("_date"),
                *[F.max(F.when(F.col("element") == e, F.col("value"))).alias(e.lower()) for e in elements]))
    if day == "obs_date":
        return out.drop("_date")
    return out.drop(day).withColumnRenamed("_date", "obs_date")


def _stations(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "stations")


# ---------------------------------------------------------------------------
# Variability by latitude band
# ---------------------------------------------------------------------------

def climate_bands(spark: SparkSession, root: str, year: int = 2017) -> DataFrame:
    """Spread of daily highs, lows and midpoints per latitude band for one year.

    Readings are joined to the station list (unknown stations drop out) and
    banded by latitude; the MID measure uses station-days with both a high
    and a low.  Standard deviations are population ones.
    """
    valid = readings(spark, root, TEMPERATURE, [year], by_day=True)
    days = _daily_pairs(valid, TEMPERATURE)
    stations = _stations(spark, root).select("station_id", latitude_band("latitude").alias("band"))
    banded = days.join(stations, "station_id")
    measures = banded.select(
        "band",
        F.explode(F.array(
            F.struct(F.lit("TMAX").alias("measure"), F.col("tmax").cast("double").alias("v")),
            F.struct(F.lit("TMIN").alias("measure"), F.col("tmin").cast("double").alias("v")),
            F.struct(F.lit("MID").alias("measure"), ((F.col("tmax") + F.col("tmin")) / 2.0).alias("v")),
        )).alias("m"))
    return (measures.select("band", "m.measure", "m.v").where(F.col("v").isNotNull())
            .groupBy("band", "measure")
            .agg(F.count("v").alias("readings"), F.avg("v").alias("mean"),
                 F.stddev_pop("v").alias("stddev")))


CLIMATE_BANDS_SQL = with_valid("""
, days AS (
  SELECT station_id, obs_date,
         max(CASE WHEN element = 'TMAX' THEN value END) AS tmax,
         max(CASE WHEN element = 'TMIN' THEN value END) AS tmin
  FROM valid WHERE year = 2017 AND element IN ('TMAX', 'TMIN')
  GROUP BY station_id, obs_date
), banded AS (
  SELECT d.*, CASE WHEN s.latitude < 35 THEN 'low' WHEN s.latitude <= 42 THEN 'mid'
                   WHEN s.latitude > 42 THEN 'high' END AS band
  FROM days d JOIN stations s USING (station_id)
), m AS (
  SELECT band, 'TMAX' AS measure, CAST(tmax AS DOUBLE) AS v FROM banded
  UNION ALL SELECT band, 'TMIN', CAST(tmin AS DOUBLE) FROM banded
  UNION ALL SELECT band, 'MID', (tmax + tmin) / 2.0 FROM banded
)
SELECT band, measure, count(v) AS readings, avg(v) AS mean, stddev_pop(v) AS stddev
FROM m WHERE v IS NOT NULL GROUP BY band, measure
""")


# ---------------------------------------------------------------------------
# Trends and calendars
# ---------------------------------------------------------------------------

def long_term_trend(spark: SparkSession, root: str) -> DataFrame:
    """Yearly mean high and low, and the change of the yearly mean since the first year.

    The per-year table has one row per year, so the final window over it
    (to find the first and last year) runs on a handful of rows.
    """
    valid = readings(spark, root, TEMPERATURE)
    yearly = valid.groupBy("year").agg(
        F.count("value").alias("readings"),
        F.avg(F.when(F.col("element") == "TMAX", F.col("value"))).alias("tmax_mean"),
        F.avg(F.when(F.col("element") == "TMIN", F.col("value"))).alias("tmin_mean"),
        F.avg("value").alias("all_mean"))
    whole = Window.orderBy("year").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    first = F.first("all_mean").over(whole)
    last = F.last("all_mean").over(whole)
    return yearly.select("year", "readings", "tmax_mean", "tmin_mean", "all_mean",
                         (F.col("all_mean") - first).alias("change_from_first"),
                         (last - first).alias("first_to_last"))


LONG_TERM_TREND_SQL = with_valid("""
, y AS (
  SELECT year, count(value) AS readings,
         avg(CASE WHEN element = 'TMAX' THEN value END) AS tmax_mean,
         avg(CASE WHEN element = 'TMIN' THEN value END) AS tmin_mean,
         avg(value) AS all_mean
  FROM valid WHERE element IN ('TMAX', 'TMIN') GROUP BY year
)
SELECT year, readings, tmax_mean, tmin_mean, all_mean,
       all_mean - (SELECT all_mean FROM y ORDER BY year LIMIT 1) AS change_from_first,
       (SELECT all_mean FROM y ORDER BY year DESC LIMIT 1)
         - (SELECT all_mean FROM y ORDER BY year LIMIT 1) AS first_to_last
FROM y
""")


def day_of_year_profile(spark: SparkSession, root: str) -> DataFrame:
    """Mean daily high and low for each day of the year over the whole record."""
    valid = readings(spark, root, TEMPERATURE)
    return (valid.groupBy(F.dayofyear("obs_date").alias("doy"))
            .agg(F.count("value").alias("readings"),
                 F.avg(F.when(F.col("element") == "TMAX", F.col("value"))).alias("tmax_mean"),
                 F.avg(F.when(F.col("element") == "TMIN", F.col("value"))).alias("tmin_mean")))


DAY_OF_YEAR_PROFILE_SQL = with_valid("""
SELECT CAST(dayofyear(obs_date) AS INTEGER) AS doy, count(value) AS readings,
       avg(CASE WHEN element = 'TMAX' THEN value END) AS tmax_mean,
       avg(CASE WHEN element = 'TMIN' THEN value END) AS tmin_mean
FROM valid WHERE element IN ('TMAX', 'TMIN') GROUP BY 1
""")


# ---------------------------------------------------------------------------
# Daily ranges
# ---------------------------------------------------------------------------

def _daily_ranges(spark: SparkSession, root: str) -> DataFrame:
    days = _daily_pairs(readings(spark, root, TEMPERATURE, by_day=True), TEMPERATURE)
    return (days.where(F.col("tmax").isNotNull() & F.col("tmin").isNotNull())
            .withColumn("range", F.col("tmax") - F.col("tmin")))


def largest_daily_range(spark: SparkSession, root: str) -> DataFrame:
    """Per year, the station-day with the widest high-low gap.

    Ties go to the smallest station id, then the earliest day.  ``min`` over
    a struct led by the negated range is combined map-side, so each task sends
    one candidate per year to the shuffle.
    """
    days = _daily_ranges(spark, root)
    best = days.groupBy(F.year("obs_date").alias("year")).agg(
        F.min(F.struct((-F.col("range")).alias("neg_range"), "station_id", "obs_date",
                       "tmax", "tmin", "range")).alias("b"))
    return best.select("year", "b.station_id", "b.obs_date", "b.tmax", "b.tmin", "b.range")


_DAILY_RANGES_SQL = """
, days AS (
  SELECT station_id, obs_date,
         max(CASE WHEN element = 'TMAX' THEN value END) AS tmax,
         max(CASE WHEN element = 'TMIN' THEN value END) AS tmin
  FROM valid WHERE element IN ('TMAX', 'TMIN') GROUP BY station_id, obs_date
), ranges AS (
  SELECT *, tmax - tmin AS range FROM days WHERE tmax IS NOT NULL AND tmin IS NOT NULL
)
"""

LARGEST_DAILY_RANGE_SQL = with_valid(_DAILY_RANGES_SQL + """
SELECT year, station_id, obs_date, tmax, tmin, range FROM (
  SELECT CAST(year(obs_date) AS INTEGER) AS year, *,
         row_number() OVER (PARTITION BY year(obs_date) ORDER BY range DESC, station_id, obs_date) AS rn
  FROM ranges) WHERE rn = 1
""")


def station_peak_daily_range(spark: SparkSession, root: str) -> DataFrame:
    """Each station's largest daily range over the record, its earliest day and the mean range."""
    days = _daily_ranges(spark, root)
    return (days.groupBy("station_id")
            .agg(F.count(F.lit(1)).alias("paired_days"),
                 F.max("range").alias("max_range"),
                 F.min(F.struct((-F.col("range")).alias("neg"), "obs_date"))["obs_date"].alias("on_date"),
                 F.avg("range").alias("mean_range")))


STATION_PEAK_DAILY_RANGE_SQL = with_valid(_DAILY_RANGES_SQL + """
SELECT station_id, count(*) AS paired_days, max(range) AS max_range,
       arg_min(obs_date, (-range, obs_date)) AS on_date, avg(range) AS mean_range
FROM ranges GROUP BY station_id
""")


def station_temperature_range(spark: SparkSession, root: str) -> DataFrame:
    """Per station and year, lowest and highest temperature reported, highs and lows together."""
    valid = readings(spark, root, TEMPERATURE)
    return (valid.groupBy("station_id", "year")
            .agg(F.count("value").alias("readings"), F.max("value").alias("highest"),
                 F.min("value").alias("lowest"))
            .withColumn("spread", F.col("highest") - F.col("lowest"))
            .select("station_id", "year", "readings", "highest", "lowest", "spread"))


STATION_TEMPERATURE_RANGE_SQL = with_valid("""
SELECT station_id, year, count(value) AS readings, max(value) AS highest, min(value) AS lowest,
       max(value) - min(value) AS spread
FROM valid WHERE element IN ('TMAX', 'TMIN') GROUP BY station_id, year
""")


# ---------------------------------------------------------------------------
# Correlation and panels
# ---------------------------------------------------------------------------

def tmax_prcp_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Per station, and over all stations (station_id NULL), correlation of high and rain."""
    days = _daily_pairs(readings(spark, root, ["TMAX", "PRCP"], by_day=True), ["TMAX", "PRCP"])
    pairs = days.where(F.col("tmax").isNotNull() & F.col("prcp").isNotNull())
    x, y = F.col("tmax").cast("double"), F.col("prcp").cast("double")
    return (pairs.rollup("station_id")
            .agg(F.count(F.lit(1)).alias("pairs"), *pearson(x, y, "correlation")))


TMAX_PRCP_CORRELATION_SQL = with_valid("""
, days AS (
  SELECT station_id, obs_date,
         max(CASE WHEN element = 'TMAX' THEN value END) AS tmax,
         max(CASE WHEN element = 'PRCP' THEN value END) AS prcp
  FROM valid WHERE element IN ('TMAX', 'PRCP') GROUP BY station_id, obs_date
), p AS (SELECT station_id, CAST(tmax AS DOUBLE) AS x, CAST(prcp AS DOUBLE) AS y
         FROM days WHERE tmax IS NOT NULL AND prcp IS NOT NULL)
SELECT station_id, count(*) AS pairs,
       CASE WHEN count(*) >= 2 AND var_pop(x) > 0 AND var_pop(y) > 0
            THEN covar_pop(x, y) / sqrt(var_pop(x) * var_pop(y)) END AS correlation
FROM p GROUP BY ROLLUP (station_id)
""")


def common_station_mean(spark: SparkSession, root: str, first: int = 2010, last: int = 2018) -> DataFrame:
    """Mean daily high over stations reporting in both years: per year and pooled (year NULL)."""
    valid = readings(spark, root, ["TMAX"], [first, last])
    per = valid.groupBy("station_id", "year").agg(
        F.count("value").alias("n"), F.sum(F.col("value").cast("long")).alias("s"))
    common = (per.groupBy("station_id").agg(F.count_distinct("year").alias("years"))
              .where(F.col("years") == 2).select("station_id"))
    kept = per.join(common, "station_id", "left_semi")
    return (kept.rollup("year")
            .agg(F.count_distinct("station_id").alias("stations"),
                 F.sum("n").alias("readings"),
                 (F.sum("s") / F.sum("n")).alias("mean_tmax")))


COMMON_STATION_MEAN_SQL = with_valid("""
, t AS (SELECT * FROM valid WHERE element = 'TMAX' AND year IN (2010, 2018)),
c AS (SELECT station_id FROM t GROUP BY station_id HAVING count(DISTINCT year) = 2)
SELECT year, count(DISTINCT station_id) AS stations, count(*) AS readings, avg(value) AS mean_tmax
FROM t WHERE station_id IN (SELECT station_id FROM c) GROUP BY ROLLUP (year)
""")


def stations_active_both_years(spark: SparkSession, root: str, first: int = 2010,
                               last: int = 2018) -> DataFrame:
    """Stations with valid readings in both years, with their reading counts."""
    valid = readings(spark, root, None, [first, last])
    counts = valid.groupBy("station_id").agg(
        F.count(F.when(F.col("year") == first, 1)).alias("readings_first"),
        F.count(F.when(F.col("year") == last, 1)).alias("readings_last"))
    return counts.where((F.col("readings_first") > 0) & (F.col("readings_last") > 0))


STATIONS_ACTIVE_BOTH_YEARS_SQL = with_valid("""
SELECT station_id, count(*) FILTER (WHERE year = 2010) AS readings_first,
       count(*) FILTER (WHERE year = 2018) AS readings_last
FROM valid WHERE year IN (2010, 2018) GROUP BY station_id
HAVING count(*) FILTER (WHERE year = 2010) > 0 AND count(*) FILTER (WHERE year = 2018) > 0
""")


# ---------------------------------------------------------------------------
# Histograms, rankings and station lists
# ---------------------------------------------------------------------------

def tmax_histogram_by_band(spark: SparkSession, root: str, year: int = 2017, bins: int = 20) -> DataFrame:
    """Histogram of daily highs (degrees C) per latitude band, bins spanning each band's range."""
    valid = readings(spark, root, ["TMAX"], [year])
    stations = _stations(spark, root).select("station_id", latitude_band("latitude").alias("band"))
    x = valid.join(stations, "station_id").select("band", (F.col("value") / 10.0).alias("x"))
    return histogram_auto(x, "x", bins, ["band"])


TMAX_HISTOGRAM_BY_BAND_SQL = with_valid("""
, x AS (
  SELECT CASE WHEN s.latitude < 35 THEN 'low' WHEN s.latitude <= 42 THEN 'mid'
              WHEN s.latitude > 42 THEN 'high' END AS band, v.value / 10.0 AS x
  FROM valid v JOIN stations s USING (station_id) WHERE v.element = 'TMAX' AND v.year = 2017
), b AS (SELECT band, min(x) AS lo, max(x) AS hi, (max(x) - min(x)) / 20 AS width FROM x GROUP BY band),
g AS (
  SELECT x.band, b.lo, b.hi, b.width, x.x,
         CASE WHEN b.lo = b.hi THEN 1 ELSE least(20, greatest(1,
              CAST(floor((x.x - b.lo) / b.width) AS BIGINT) + 1)) END AS b0
  FROM x JOIN b USING (band)
), fixed AS (
  SELECT band, lo, width, CASE
      WHEN lo = hi THEN 1
      WHEN x < lo + (b0 - 1) * width AND b0 > 1 THEN b0 - 1
      WHEN x >= lo + b0 * width AND b0 < 20 THEN b0 + 1
      ELSE b0 END AS bin
  FROM g
)
SELECT band, CAST(bin AS INTEGER) AS bin, lo + (bin - 1) * width AS bin_low, lo + bin * width AS bin_high,
       count(*) AS count
FROM fixed GROUP BY band, bin, lo, width
""")


def hottest_readings(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The k highest daily maxima of each year with station, name and date.

    ``row_number() <= k`` lets Spark add a partial group limit before the
    shuffle, so each task sends at most k rows per year.
    """
    valid = readings(spark, root, ["TMAX"])
    w = Window.partitionBy("year").orderBy(F.col("value").desc(), "station_id", "obs_date")
    top = (valid.select("year", "station_id", "obs_date", "value")
           .withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k))
    names = _stations(spark, root).select("station_id", F.trim("name").alias("name"))
    return (top.join(names, "station_id", "left")
            .select("year", F.col("rank").cast("int").alias("rank"), "station_id", "name",
                    "obs_date", F.col("value").alias("tmax")))


HOTTEST_READINGS_SQL = with_valid("""
SELECT year, CAST(rank AS INTEGER) AS rank, t.station_id, trim(s.name) AS name, obs_date, value AS tmax
FROM (SELECT *, row_number() OVER (PARTITION BY year ORDER BY value DESC, station_id, obs_date) AS rank
      FROM valid WHERE element = 'TMAX') t
LEFT JOIN stations s ON s.station_id = t.station_id
WHERE rank <= 5
""")


def silent_stations(spark: SparkSession, root: str, year: int = 2017) -> DataFrame:
    """Stations with no valid reading in ``year``, with the last day they ever reported."""
    reported = readings(spark, root).groupBy("station_id").agg(
        F.max("obs_date").alias("last_date"), F.bool_or(F.col("year") == year).alias("active"))
    return (_stations(spark, root).join(reported, "station_id", "left").where(~F.coalesce("active", F.lit(False)))
            .select("station_id", F.trim("name").alias("name"), "state", "last_date"))


SILENT_STATIONS_SQL = with_valid("""
SELECT s.station_id, trim(s.name) AS name, s.state,
       (SELECT max(obs_date) FROM valid v WHERE v.station_id = s.station_id) AS last_date
FROM stations s
WHERE NOT EXISTS (SELECT 1 FROM valid v WHERE v.station_id = s.station_id AND v.year = 2017)
""")


def station_name_search(spark: SparkSession, root: str, text: str = "AIRPORT",
                        year: int = 2017) -> DataFrame:
    """Stations whose name contains ``text`` (case-sensitive) and their daily highs in ``year``."""
    found = _stations(spark, root).where(F.col("name").contains(text))
    counts = (readings(spark, root, ["TMAX"], [year])
              .groupBy("station_id").agg(F.count(F.lit(1)).alias("tmax_readings")))
    return (found.join(counts, "station_id", "left")
            .select("station_id", F.trim("name").alias("name"), "state", "latitude", "longitude",
                    F.coalesce("tmax_readings", F.lit(0)).cast("long").alias("tmax_readings")))


STATION_NAME_SEARCH_SQL = with_valid("""
SELECT s.station_id, trim(s.name) AS name, s.state, s.latitude, s.longitude,
       (SELECT count(*) FROM valid v WHERE v.station_id = s.station_id AND v.element = 'TMAX'
          AND v.year = 2017) AS tmax_readings
FROM stations s WHERE contains(s.name, 'AIRPORT')
""")


def station_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Per station and element: span of years and days, and the number of valid readings."""
    valid = readings(spark, root)
    return (valid.groupBy("station_id", "element")
            .agg(F.min("year").alias("first_year"), F.max("year").alias("last_year"),
                 F.min("obs_date").alias("first_date"), F.max("obs_date").alias("last_date"),
                 F.count(F.lit(1)).alias("readings")))


STATION_INVENTORY_SQL = with_valid("""
SELECT station_id, element, min(year) AS first_year, max(year) AS last_year,
       min(obs_date) AS first_date, max(obs_date) AS last_date, count(*) AS readings
FROM valid GROUP BY station_id, element
""")


# ---------------------------------------------------------------------------
# Wet days
# ---------------------------------------------------------------------------

def mean_tmax_on_wet_days(spark: SparkSession, root: str, very_rainy: int = 254) -> DataFrame:
    """Per station and year: mean high overall, on rainy and very rainy days, share of very rainy days."""
    days = _daily_pairs(readings(spark, root, ["TMAX", "PRCP"], by_day=True), ["TMAX", "PRCP"])
    t, p = F.col("tmax"), F.col("prcp")
    out = (days.groupBy("station_id", F.year("obs_date").alias("year"))
           .agg(F.count(t).alias("n_tmax"),
                F.avg(t).alias("mean_tmax"),
                F.avg(F.when(p > 0, t)).alias("rainy_tmax"),
                F.avg(F.when(p >= very_rainy, t)).alias("very_rainy_tmax"),
                F.count(p).alias("n_prcp"),
                F.count(F.when(p >= very_rainy, 1)).alias("n_very")))
    return (out.where(F.col("n_tmax") > 0)
            .select("station_id", "year", "mean_tmax", "rainy_tmax", "very_rainy_tmax",
                    F.try_divide(F.col("n_very"), F.col("n_prcp").cast("double")).alias("wet_fraction")))


MEAN_TMAX_ON_WET_DAYS_SQL = with_valid("""
, days AS (
  SELECT station_id, obs_date,
         max(CASE WHEN element = 'TMAX' THEN value END) AS tmax,
         max(CASE WHEN element = 'PRCP' THEN value END) AS prcp
  FROM valid WHERE element IN ('TMAX', 'PRCP') GROUP BY station_id, obs_date
)
SELECT station_id, CAST(year(obs_date) AS INTEGER) AS year, avg(tmax) AS mean_tmax,
       avg(CASE WHEN prcp > 0 THEN tmax END) AS rainy_tmax,
       avg(CASE WHEN prcp >= 254 THEN tmax END) AS very_rainy_tmax,
       CASE WHEN count(prcp) > 0 THEN count(CASE WHEN prcp >= 254 THEN 1 END) / count(prcp) END AS wet_fraction
FROM days GROUP BY station_id, year(obs_date) HAVING count(tmax) > 0
""")


# ---------------------------------------------------------------------------
# Profiles and quantiles
# ---------------------------------------------------------------------------

def element_summary(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, sample deviation, extremes and interpolated quartiles per element.

    ``percentile`` keeps a value-to-count map per group, so memory follows
    the number of distinct values (small for integer readings), not rows.
    """
    valid = readings(spark, root)
    v = F.col("value").cast("double")
    q = F.percentile(v, [0.25, 0.5, 0.75])
    return (valid.groupBy("element")
            .agg(F.count(F.lit(1)).alias("count"), F.avg(v).alias("mean"),
                 F.stddev_samp(v).alias("stddev"), F.min(v).alias("min"), q.alias("q"),
                 F.max(v).alias("max"))
            .select("element", "count", "mean", "stddev", "min",
                    F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"),
                    F.col("q")[2].alias("q3"), "max"))


ELEMENT_SUMMARY_SQL = with_valid("""
SELECT element, count(*) AS count, avg(value) AS mean, stddev_samp(value) AS stddev,
       CAST(min(value) AS DOUBLE) AS min,
       quantile_cont(CAST(value AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(value AS DOUBLE), 0.5) AS median,
       quantile_cont(CAST(value AS DOUBLE), 0.75) AS q3, CAST(max(value) AS DOUBLE) AS max
FROM valid GROUP BY element
""")


def station_median_tmax(spark: SparkSession, root: str) -> DataFrame:
    """Per station and month, the upper median of daily highs (no interpolation) and the mean.

    The upper median is the element at 0-based position floor(n/2) of the
    ascending values, which is ``percentile_disc(0.5)`` over the values in
    descending order.
    """
    valid = readings(spark, root, ["TMAX"])
    return (valid.groupBy("station_id", F.month("obs_date").alias("month"))
            .agg(F.count(F.lit(1)).alias("n"),
                 F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY value DESC)").cast("int")
                 .alias("upper_median"),
                 F.avg("value").alias("mean_tmax")))


STATION_MEDIAN_TMAX_SQL = with_valid("""
SELECT station_id, CAST(month(obs_date) AS INTEGER) AS month, count(*) AS n,
       CAST(list_sort(list(value))[count(*) // 2 + 1] AS INTEGER) AS upper_median,
       avg(value) AS mean_tmax
FROM valid WHERE element = 'TMAX' GROUP BY station_id, month(obs_date)
""")


def approx_active_stations(spark: SparkSession, root: str, lg_k: int = 15) -> DataFrame:
    """Approximate distinct stations per year and element, with exact reading counts.

    Mergeable HLL sketches (relative error about 0.6 % at ``lg_k`` 15, and
    exact in their list mode for small counts) keep the cost of the distinct
    count independent of the number of readings.
    """
    valid = readings(spark, root)
    return (valid.groupBy("year", "element")
            .agg(F.hll_sketch_agg("station_id", lg_k).alias("sketch"),
                 F.count(F.lit(1)).alias("readings"))
            .select("year", "element", F.hll_sketch_estimate("sketch").alias("stations"), "readings"))


def approx_element_quantiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Approximate 1st, 50th and 99th percentiles of each element's valid values.

    ``percentile_approx`` with ``accuracy`` 10000 keeps rank error at 1/10000
    of the count, well inside the 1 % allowed.
    """
    valid = readings(spark, root)
    q = F.percentile_approx(F.col("value").cast("double"), [0.01, 0.5, 0.99], accuracy)
    return (valid.groupBy("element").agg(F.count(F.lit(1)).alias("count"), q.alias("q"))
            .select("element", "count", F.col("q")[0].alias("p01"), F.col("q")[1].alias("p50"),
                    F.col("q")[2].alias("p99")))


# ---------------------------------------------------------------------------
# Distribution fits
# ---------------------------------------------------------------------------

def fit_tmax_gaussian(spark: SparkSession, root: str) -> DataFrame:
    """Normal fit of daily highs per station and calendar month: mean and population variance."""
    valid = readings(spark, root, ["TMAX"])
    return (valid.groupBy("station_id", F.month("obs_date").alias("month"))
            .agg(F.count(F.lit(1)).alias("n"), F.avg("value").alias("mean"),
                 F.var_pop("value").alias("variance")))


FIT_TMAX_GAUSSIAN_SQL = with_valid("""
SELECT station_id, CAST(month(obs_date) AS INTEGER) AS month, count(*) AS n, avg(value) AS mean,
       var_pop(value) AS variance
FROM valid WHERE element = 'TMAX' GROUP BY station_id, month(obs_date)
""")


def fit_wet_day_bernoulli(spark: SparkSession, root: str) -> DataFrame:
    """Bernoulli fit of wet days per station: p is the share of days with rain."""
    valid = readings(spark, root, ["PRCP"])
    p = F.avg(F.when(F.col("value") > 0, 1.0).otherwise(0.0))
    return (valid.groupBy("station_id").agg(F.count(F.lit(1)).alias("n"), p.alias("p"))
            .select("station_id", "n", "p", F.col("p").alias("mean"),
                    (F.col("p") * (1 - F.col("p"))).alias("variance")))


FIT_WET_DAY_BERNOULLI_SQL = with_valid("""
SELECT station_id, n, p, p AS mean, p * (1 - p) AS variance FROM (
  SELECT station_id, count(*) AS n, avg(CASE WHEN value > 0 THEN 1.0 ELSE 0.0 END) AS p
  FROM valid WHERE element = 'PRCP' GROUP BY station_id)
""")


def fit_wet_days_binomial(spark: SparkSession, root: str, origin: str = "2010-01-01") -> DataFrame:
    """Binomial fit (7 trials) of wet days per complete week at each station."""
    valid = readings(spark, root, ["PRCP"])
    week = F.floor(F.datediff("obs_date", F.lit(origin).cast("date")) / 7)
    weeks = (valid.groupBy("station_id", week.alias("week"))
             .agg(F.count(F.lit(1)).alias("days"), F.count(F.when(F.col("value") > 0, 1)).alias("x"))
             .where(F.col("days") == 7))
    return (weeks.groupBy("station_id")
            .agg(F.count(F.lit(1)).alias("weeks"), (F.avg("x") / 7.0).alias("p"))
            .select("station_id", "weeks", "p", (7 * F.col("p")).alias("mean"),
                    (7 * F.col("p") * (1 - F.col("p"))).alias("variance")))


FIT_WET_DAYS_BINOMIAL_SQL = with_valid("""
, w AS (
  SELECT station_id, floor(datediff('day', DATE '2010-01-01', obs_date) / 7) AS week,
         count(*) AS days, count(CASE WHEN value > 0 THEN 1 END) AS x
  FROM valid WHERE element = 'PRCP' GROUP BY station_id, week HAVING count(*) = 7
)
SELECT station_id, count(*) AS weeks, avg(x) / 7.0 AS p, 7 * (avg(x) / 7.0) AS mean,
       7 * (avg(x) / 7.0) * (1 - avg(x) / 7.0) AS variance
FROM w GROUP BY station_id
""")


def seasonal_basis_fit(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares fit of each station's highs to 1, cos and sin of the annual cycle."""
    return fit_annual_cycle(readings(spark, root, ["TMAX"]))


def fit_annual_cycle(valid: DataFrame) -> DataFrame:
    """Weights of 1, cos and sin of the annual cycle per station of (station_id, obs_date, value).

    Readings are summed per station and day of the year first, which leaves
    at most 366 rows a station.  The cycle is then turned to the station's
    mean day and centred: on a record of a few days cos and sin are almost
    constant, and only their differences from the mean tell them apart.
    Fewer than three distinct days give NULL weights.
    """
    c = F.col
    day = F.dayofyear("obs_date")
    days = (valid.groupBy("station_id", day.alias("doy"))
            .agg(F.count(F.lit(1)).cast("double").alias("w"), F.avg("value").alias("y"),
                 F.coalesce(F.var_pop("value"), F.lit(0.0)).alias("spread")))
    station = Window.partitionBy("station_id")

    def mean(x):
        return F.sum(c("w") * x).over(station) / F.sum("w").over(station)

    angle = 2 * math.pi * (c("doy") - 1) / 365.25
    turned = (days.withColumn("mid", F.atan2(mean(F.sin(angle)), mean(F.cos(angle)))).withColumn("turn", angle - c("mid"))
              .withColumn("u", F.sin("turn")).withColumn("v", 2 * F.pow(F.sin(c("turn") / 2), 2)))
    centred = turned.select("station_id", "w", "spread", "mid", "u", "v", "y",
                            *[mean(c(x)).alias(f"{x}0") for x in "uvy"])
    u, v, y = (c(x) - c(f"{x}0") for x in "uvy")
    sums = centred.groupBy("station_id").agg(
        F.sum("w").alias("n"), F.count("*").alias("days"), F.sum(c("w") * c("spread")).alias("within"),
        *[F.first(x).alias(x) for x in ("mid", "u0", "v0", "y0")],
        *[F.sum(c("w") * a * b).alias(name) for name, a, b in
          [("uu", u, u), ("uv", u, v), ("vv", v, v), ("uy", u, y), ("vy", v, y), ("yy", y, y)]])
    det = F.nullif(c("uu") * c("vv") - c("uv") * c("uv"), F.lit(0.0))
    solved = sums.where("days >= 3").select(
        "*", ((c("uy") * c("vv") - c("vy") * c("uv")) / det).alias("bu"), ((c("vy") * c("uu") - c("uy") * c("uv")) / det).alias("bv"))
    weights = solved.select(
        "station_id", (c("y0") - c("bu") * c("u0") - c("bv") * c("v0") + c("bv")).alias("b0"),
        (-c("bu") * F.sin("mid") - c("bv") * F.cos("mid")).alias("b1"),
        (c("bu") * F.cos("mid") - c("bv") * F.sin("mid")).alias("b2"),
        F.sqrt(F.greatest(c("yy") - c("bu") * c("uy") - c("bv") * c("vy"), F.lit(0.0)) / c("n") + c("within") / c("n")).alias("rmse"))
    return sums.select("station_id", c("n").cast("long").alias("n")).join(weights, "station_id", "left").select(
        "station_id", "n", "b0", "b1", "b2", F.sqrt(c("b1") * c("b1") + c("b2") * c("b2")).alias("amplitude"), "rmse")


# ---------------------------------------------------------------------------
# Persistence forecasts
# ---------------------------------------------------------------------------

def _with_previous_day(valid: DataFrame) -> DataFrame:
    """Pair each reading with the same station's reading of the day before.

    An equi-join on (station, day) spreads a busy station over all tasks,
    where a window per station would put all its days in one task.
    """
    today = valid.select("station_id", "obs_date", F.col("value").alias("actual"))
    yesterday = valid.select("station_id", F.date_add("obs_date", 1).alias("obs_date"),
                             F.col("value").alias("predicted"))
    return today.join(yesterday, ["station_id", "obs_date"])


def persistence_forecast_scores(spark: SparkSession, root: str) -> DataFrame:
    """RMSE and R squared per year of the forecast "tomorrow's high equals today's"."""
    pairs = _with_previous_day(readings(spark, root, ["TMAX"]))
    a, p = F.col("actual").cast("double"), F.col("predicted").cast("double")
    per = pairs.groupBy(F.year("obs_date").alias("year")).agg(
        F.count(F.lit(1)).alias("pairs"),
        F.sum((a - p) * (a - p)).alias("sse"),
        F.var_pop(a).alias("var_a"))
    sst = F.col("var_a") * F.col("pairs")
    return per.select("year", "pairs", F.sqrt(F.col("sse") / F.col("pairs")).alias("rmse"),
                      F.when(sst > 0, 1 - F.col("sse") / sst).alias("r2"))


PERSISTENCE_FORECAST_SCORES_SQL = with_valid("""
, t AS (SELECT station_id, obs_date, CAST(value AS DOUBLE) AS v FROM valid WHERE element = 'TMAX'),
p AS (SELECT a.obs_date, a.v AS actual, b.v AS predicted FROM t a JOIN t b
      ON a.station_id = b.station_id AND b.obs_date = a.obs_date - INTERVAL 1 DAY)
SELECT CAST(year(obs_date) AS INTEGER) AS year, count(*) AS pairs,
       sqrt(avg((actual - predicted) ^ 2)) AS rmse,
       CASE WHEN var_pop(actual) * count(*) > 0
            THEN 1 - sum((actual - predicted) ^ 2) / (var_pop(actual) * count(*)) END AS r2
FROM p GROUP BY year(obs_date)
""")


def rain_persistence_f1(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy and weighted F1 per year of the forecast "tomorrow is wet when today is"."""
    pairs = _with_previous_day(readings(spark, root, ["PRCP"]))
    labelled = pairs.select(
        F.year("obs_date").alias("year"),
        (F.col("actual") > 0).cast("int").alias("label"),
        (F.col("predicted") > 0).cast("int").alias("prediction"))
    return weighted_f1_binary(labelled, "label", "prediction", ["year"])


RAIN_PERSISTENCE_F1_SQL = with_valid("""
, t AS (SELECT station_id, obs_date, CASE WHEN value > 0 THEN 1 ELSE 0 END AS c FROM valid WHERE element = 'PRCP'),
p AS (SELECT year(a.obs_date) AS year, a.c AS actual, b.c AS pred FROM t a JOIN t b
      ON a.station_id = b.station_id AND b.obs_date = a.obs_date - INTERVAL 1 DAY),
k AS (SELECT year, count(*) AS n,
        count(*) FILTER (WHERE actual = pred) AS correct,
        count(*) FILTER (WHERE actual = 1) AS a1, count(*) FILTER (WHERE actual = 0) AS a0,
        count(*) FILTER (WHERE pred = 1) AS p1, count(*) FILTER (WHERE pred = 0) AS p0,
        count(*) FILTER (WHERE actual = 1 AND pred = 1) AS t1,
        count(*) FILTER (WHERE actual = 0 AND pred = 0) AS t0
      FROM p GROUP BY year)
SELECT CAST(year AS INTEGER) AS year, n AS pairs, correct / n AS accuracy,
       (a1 / n) * CASE WHEN p1 + a1 > 0 THEN 2.0 * t1 / (p1 + a1) ELSE 0 END
     + (a0 / n) * CASE WHEN p0 + a0 > 0 THEN 2.0 * t0 / (p0 + a0) ELSE 0 END AS weighted_f1
FROM k
""")


# ---------------------------------------------------------------------------
# Delivery quality
# ---------------------------------------------------------------------------

def obs_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Per element and delivery year: repeats, missing markers, failed checks, unknown stations, late rows.

    Rows are first collapsed to distinct rows with their multiplicity, which
    gives the repeat count.  They are dealt out before that: few rows are
    repeats, so a task that counted those of its own file first would hold
    nearly the whole file in memory.
    """
    raw = read_table(spark, root, "daily_obs")
    distinct = raw.repartition(*raw.columns).groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("copies"))
    known = read_table(spark, root, "stations").select("station_id").distinct() \
        .withColumn("known", F.lit(True))
    rows = distinct.join(known, "station_id", "left").select(
        "element", "copies", "known", "value", "q_flag", "obs_date",
        F.regexp_extract("source_file", r"([0-9]{4})", 1).try_cast("int").alias("source_year"))
    n = F.col("copies")

    def count_where(cond):
        return F.sum(F.when(cond, n).otherwise(0))

    return (rows.groupBy("element", "source_year")
            .agg(F.sum(n).alias("rows"),
                 (F.sum(n) - F.count(F.lit(1))).alias("repeated_rows"),
                 count_where(F.col("value") == -9999).alias("missing_values"),
                 count_where(F.col("q_flag").isNotNull()).alias("failed_quality"),
                 count_where(F.col("known").isNull()).alias("unknown_station"),
                 count_where(F.floor(F.col("obs_date") / 10000) < F.col("source_year")).alias("late_rows"))
            .select("element", "source_year", *[F.col(c).cast("long").alias(c) for c in
                    ["rows", "repeated_rows", "missing_values", "failed_quality",
                     "unknown_station", "late_rows"]]))


OBS_QUALITY_REPORT_SQL = """
WITH d AS (SELECT *, CAST(regexp_extract(source_file, '([0-9]{4})', 1) AS INTEGER) AS source_year FROM daily_obs),
dist AS (SELECT element, source_year, count(*) AS n FROM (SELECT DISTINCT * FROM d) GROUP BY ALL)
SELECT d.element, d.source_year, count(*) AS rows,
       count(*) - any_value(dist.n) AS repeated_rows,
       count(*) FILTER (WHERE value = -9999) AS missing_values,
       count(*) FILTER (WHERE q_flag IS NOT NULL) AS failed_quality,
       count(*) FILTER (WHERE station_id NOT IN (SELECT station_id FROM stations WHERE station_id IS NOT NULL)) AS unknown_station,
       count(*) FILTER (WHERE floor(obs_date / 10000) < d.source_year) AS late_rows
FROM d JOIN dist ON d.element IS NOT DISTINCT FROM dist.element AND d.source_year IS NOT DISTINCT FROM dist.source_year
GROUP BY d.element, d.source_year
"""


def station_warming_trend(spark: SparkSession, root: str) -> DataFrame:
    """Per station, the change of daily highs per decade once the seasons are taken out.

    A reading's anomaly is its distance from the station's mean of that
    calendar month; the trend is the slope of the anomalies over time.  Time
    counts in steps of 1/365 year, which are whole numbers, so sums per
    station and month are exact and give the slope without a second look at
    the readings.  A busy station is summed in parts like any other.
    """
    step = F.year("obs_date") * 365 + F.dayofyear("obs_date")
    # Steps count from 2010, and values are whole, so short records keep all digits.
    t, v = (F.col("step") - 2010 * 365).cast("double"), F.col("value").cast("double")
    months = (readings(spark, root, ["TMAX"]).withColumn("step", step)
              .groupBy("station_id", F.month("obs_date").alias("month"))
              .agg(F.count("*").alias("n"), F.sum(t).alias("t"), F.sum(t * t).alias("tt"), F.sum(v).alias("v"),
                   F.sum(t * v).alias("tv"), F.min("step").alias("first"), F.max("step").alias("last")))
    n = F.sum("n")
    joint = F.sum((F.col("n") * F.col("tv") - F.col("t") * F.col("v")) / F.col("n"))
    spread = (n * F.sum("tt") - F.sum("t") * F.sum("t")) / n
    return months.groupBy("station_id").agg(
        n.alias("readings"), (F.min("first") / 365.0).cast("double").alias("first_t"),
        (F.max("last") / 365.0).cast("double").alias("last_t"),
        F.when(F.max("last") > F.min("first"), 10 * 365 * joint / spread).alias("trend"))


STATION_WARMING_TREND_SQL = with_valid("""
, r AS (SELECT station_id, year(obs_date) + dayofyear(obs_date) / 365.0 AS t,
               value - avg(value) OVER (PARTITION BY station_id, month(obs_date)) AS anomaly
        FROM valid WHERE element = 'TMAX')
SELECT station_id, count(*) AS readings, min(t) AS first_t, max(t) AS last_t,
       CASE WHEN max(t) - min(t) >= 1e-9 THEN 10 * regr_slope(anomaly, t - 2014) END AS trend
FROM r GROUP BY station_id
""")
