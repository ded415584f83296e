"""Labour-force, election, wage and place analyses.

The labour series are decoded once (``ingest.labour_values``); counties are
the catalogue areas of type F.  Place matching between the area catalogue
and zip codes is a substring test; it runs as an equi-join on every
substring of the area text (``operators.relational.contains_join``), so no
plan compares all pairs of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from almanac.functions.clean import parse_number
from almanac.operators.relational import contains_join
from almanac.operators.stats import histogram_fixed, pearson
from almanac.plans.ingest import (LABOUR_FORCE, RATE, UNEMPLOYED, clean_wages, labour_values,
                                  with_labour)
from almanac.tables import read_table

MONTHS = [f"M{m:02d}" for m in range(1, 13)]
# Territories and non-continental states left out of the maps.
NON_CONTINENTAL = ["PR", "VI", "HI", "AK"]


def _labour(spark: SparkSession, root: str) -> DataFrame:
    return labour_values(read_table(spark, root, "labour_series"))


def _areas(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "lau_areas")


def _county_codes(spark: SparkSession, root: str) -> DataFrame:
    return _areas(spark, root).where(F.col("area_type_code") == "F").select("area_code")


def _area_months(values: DataFrame) -> DataFrame:
    """One row per (area, year, period) with the rate and the labour force side by side."""
    return (values.where(F.col("measure").isin(RATE, LABOUR_FORCE))
            .groupBy("area_code", "year", "period")
            .agg(F.max(F.when(F.col("measure") == RATE, F.col("value"))).alias("rate"),
                 F.max(F.when(F.col("measure") == LABOUR_FORCE, F.col("value"))).alias("labor_force")))


# ---------------------------------------------------------------------------
# Rates
# ---------------------------------------------------------------------------

def labour_rate_report(spark: SparkSession, root: str) -> DataFrame:
    """County unemployment per state and year: mean of annual figures, mean of
    monthly figures, and monthly rates weighted by labour force.

    The annual figure (M13) never enters a monthly mean.
    """
    counties = _labour(spark, root).join(_county_codes(spark, root), "area_code", "left_semi")
    months = _area_months(counties).withColumn("state_code", F.substring("area_code", 3, 2))
    rate, lf = F.col("rate"), F.col("labor_force")
    monthly = F.col("period").isin(MONTHS)
    both = monthly & rate.isNotNull() & lf.isNotNull()
    wsum = F.sum(F.when(both, lf))
    out = (months.groupBy("state_code", "year")
           .agg(F.count_distinct(F.when(rate.isNotNull(), F.col("area_code"))).alias("counties"),
                F.avg(F.when(F.col("period") == "M13", rate)).alias("simple_annual"),
                F.avg(F.when(monthly, rate)).alias("simple_monthly"),
                F.sum(F.when(both, rate * lf)).alias("wnum"), wsum.alias("wden"),
                F.count(F.when(both, 1)).alias("months_weighted")))
    return (out.where(F.col("counties") > 0)
            .select("state_code", "year", "counties", "simple_annual", "simple_monthly",
                    F.when(F.col("wden") != 0, F.col("wnum") / F.col("wden")).alias("weighted_monthly"),
                    "months_weighted"))


LABOUR_RATE_REPORT_SQL = with_labour("""
, m AS (
  SELECT area_code, year, period,
         max(CASE WHEN measure = '03' THEN value END) AS rate,
         max(CASE WHEN measure = '06' THEN value END) AS lf
  FROM labour WHERE area_code IN (SELECT area_code FROM lau_areas WHERE area_type_code = 'F')
    AND measure IN ('03', '06')
  GROUP BY area_code, year, period
)
SELECT substr(area_code, 3, 2) AS state_code, year,
       count(DISTINCT CASE WHEN rate IS NOT NULL THEN area_code END) AS counties,
       avg(CASE WHEN period = 'M13' THEN rate END) AS simple_annual,
       avg(CASE WHEN period <> 'M13' THEN rate END) AS simple_monthly,
       CASE WHEN sum(CASE WHEN period <> 'M13' AND rate IS NOT NULL AND lf IS NOT NULL THEN lf END) <> 0
            THEN sum(CASE WHEN period <> 'M13' AND rate IS NOT NULL AND lf IS NOT NULL THEN rate * lf END)
               / sum(CASE WHEN period <> 'M13' AND rate IS NOT NULL AND lf IS NOT NULL THEN lf END) END
         AS weighted_monthly,
       count(CASE WHEN period <> 'M13' AND rate IS NOT NULL AND lf IS NOT NULL THEN 1 END) AS months_weighted
FROM m GROUP BY 1, 2
HAVING count(DISTINCT CASE WHEN rate IS NOT NULL THEN area_code END) > 0
""")


def peak_rate_report(spark: SparkSession, root: str, min_size: float = 10000, k: int = 10) -> DataFrame:
    """The k highest rates among areas whose labour force ever reached ``min_size``.

    One qualifying value in any year or period is enough.  The global top-k
    is a ``TakeOrderedAndProject``: each task keeps k rows.
    """
    values = _labour(spark, root)
    qualifying = (values.where((F.col("measure") == LABOUR_FORCE) & (F.col("value") >= min_size))
                  .select("area_code").distinct())
    candidates = (values.where((F.col("measure") == RATE) & F.col("value").isNotNull())
                  .join(qualifying, "area_code", "left_semi"))
    top = (candidates.orderBy(F.col("value").desc(), "series_id", "year", "period").limit(k)
           .select("area_code", "series_id", "year", "period", F.col("value").alias("rate")))
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("rate").desc(), "series_id", "year", "period")).cast("int"))
    areas = _areas(spark, root).select("area_code", "area_text", "area_type_code")
    return (ranked.join(areas, "area_code", "left")
            .select("rank", "area_code", "area_text", "area_type_code", "year", "period", "rate"))


PEAK_RATE_REPORT_SQL = with_labour("""
, q AS (SELECT DISTINCT area_code FROM labour WHERE measure = '06' AND value >= 10000),
c AS (SELECT * FROM labour WHERE measure = '03' AND value IS NOT NULL AND area_code IN (SELECT area_code FROM q)),
t AS (SELECT *, row_number() OVER (ORDER BY value DESC, series_id, year, period) AS rank FROM c)
SELECT CAST(rank AS INTEGER) AS rank, t.area_code, a.area_text, a.area_type_code, t.year, t.period, t.value AS rate
FROM t LEFT JOIN lau_areas a ON a.area_code = t.area_code WHERE rank <= 10
""")


def highest_unemployment_level(spark: SparkSession, root: str) -> DataFrame:
    """Per state, the largest monthly number of unemployed in any county, with county and month."""
    values = (_labour(spark, root)
              .where((F.col("measure") == UNEMPLOYED) & F.col("period").isin(MONTHS)
                     & F.col("value").isNotNull())
              .join(_county_codes(spark, root), "area_code", "left_semi"))
    best = (values.groupBy(F.substring("area_code", 3, 2).alias("state_code"))
            .agg(F.min(F.struct((-F.col("value")).alias("neg"), "area_code", "year", "period",
                                "value")).alias("b")))
    areas = _areas(spark, root).select("area_code", "area_text")
    return (best.select("state_code", "b.area_code", "b.year", "b.period", F.col("b.value").alias("unemployed"))
            .join(areas, "area_code", "left")
            .select("state_code", "area_code", "area_text", "year", "period", "unemployed"))


HIGHEST_UNEMPLOYMENT_LEVEL_SQL = with_labour("""
, c AS (SELECT *, substr(area_code, 3, 2) AS state_code FROM labour
        WHERE measure = '04' AND period <> 'M13' AND value IS NOT NULL
          AND area_code IN (SELECT area_code FROM lau_areas WHERE area_type_code = 'F')),
t AS (SELECT *, row_number() OVER (PARTITION BY state_code ORDER BY value DESC, area_code, year, period) AS rn FROM c)
SELECT t.state_code, t.area_code, a.area_text, t.year, t.period, t.value AS unemployed
FROM t LEFT JOIN lau_areas a ON a.area_code = t.area_code WHERE rn = 1
""")


def rate_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Monthly unemployment rates in one-point bins from 0 to 30, by area type and month."""
    values = (_labour(spark, root)
              .where((F.col("measure") == RATE) & F.col("period").isin(MONTHS) & F.col("value").isNotNull()))
    typed = values.join(_areas(spark, root).select("area_code", "area_type_code"), "area_code")
    return histogram_fixed(typed, "value", 0.0, 30.0, 30, ["area_type_code", "period"])


RATE_HISTOGRAM_SQL = with_labour("""
, v AS (SELECT a.area_type_code, l.period, l.value AS x FROM labour l JOIN lau_areas a USING (area_code)
        WHERE l.measure = '03' AND l.period <> 'M13' AND l.value IS NOT NULL),
b AS (SELECT area_type_code, period,
        CASE WHEN x < 0 THEN 0 WHEN x > 30 THEN 31 WHEN x = 30 THEN 30 ELSE CAST(floor(x) AS BIGINT) + 1 END AS bin
      FROM v)
SELECT area_type_code, period, CAST(bin AS INTEGER) AS bin,
       CASE WHEN bin >= 1 THEN CAST(bin - 1 AS DOUBLE) END AS bin_low, count(*) AS count
FROM b GROUP BY ALL
""")


def annual_average_check(spark: SparkSession, root: str) -> DataFrame:
    """Series-years whose published annual average differs from the mean of their twelve months.

    Rates (measure 03) are published to one decimal, so agree within 0.05;
    counts within 0.5.
    """
    values = _labour(spark, root)
    v, p = F.col("value"), F.col("period")
    per = (values.groupBy("series_id", "measure", "year")
           .agg(F.max(F.when((p == "M13") & v.isNotNull(), v)).alias("annual"),
                F.count(F.when(p.isin(MONTHS) & v.isNotNull(), 1)).alias("months"),
                F.avg(F.when(p.isin(MONTHS), v)).alias("monthly_mean")))
    full = per.where(F.col("annual").isNotNull() & (F.col("months") == 12))
    diff = F.col("annual") - F.col("monthly_mean")
    # Published figures are rounded; the slack absorbs summation-order noise at the edge.
    tol = F.when(F.col("measure") == RATE, 0.05).otherwise(0.5) + 1e-9
    return full.select("series_id", "year", "annual", "monthly_mean", diff.alias("diff"),
                       (F.abs(diff) <= tol).alias("agrees"))


ANNUAL_AVERAGE_CHECK_SQL = with_labour("""
, p AS (SELECT series_id, measure, year,
          max(CASE WHEN period = 'M13' AND value IS NOT NULL THEN value END) AS annual,
          count(CASE WHEN period <> 'M13' AND value IS NOT NULL THEN 1 END) AS months,
          avg(CASE WHEN period <> 'M13' THEN value END) AS monthly_mean
        FROM labour GROUP BY series_id, measure, year)
SELECT series_id, year, annual, monthly_mean, annual - monthly_mean AS diff,
       abs(annual - monthly_mean) <= CASE WHEN measure = '03' THEN 0.05 ELSE 0.5 END + 1e-9 AS agrees
FROM p WHERE annual IS NOT NULL AND months = 12
""")


def series_per_state(spark: SparkSession, root: str) -> DataFrame:
    """Distinct series, rows and areas per state (digits 6-7 of the id), ranked by series."""
    raw = read_table(spark, root, "labour_series")
    per = (raw.groupBy(F.substring("series_id", 6, 2).alias("state_code"))
           .agg(F.count_distinct("series_id").alias("series"), F.count(F.lit(1)).alias("rows"),
                F.count_distinct(F.substring("series_id", 4, 15)).alias("areas")))
    return per.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("series").desc(), "state_code")).cast("int"))


SERIES_PER_STATE_SQL = """
SELECT *, CAST(row_number() OVER (ORDER BY series DESC, state_code) AS INTEGER) AS rank FROM (
  SELECT substr(series_id, 6, 2) AS state_code, count(DISTINCT series_id) AS series, count(*) AS rows,
         count(DISTINCT substr(series_id, 4, 15)) AS areas
  FROM labour_series GROUP BY 1)
"""


def cities_tracked(spark: SparkSession, root: str) -> DataFrame:
    """Per state, city areas in the catalogue and how many of them have a labour series."""
    cities = _areas(spark, root).where(F.col("area_type_code") == "G").select("area_code")
    series = (read_table(spark, root, "labour_series")
              .select(F.substring("series_id", 4, 15).alias("area_code"), "series_id").distinct())
    matched = cities.join(series, "area_code", "left")
    return (matched.groupBy(F.substring("area_code", 3, 2).alias("state_code"))
            .agg(F.count_distinct("area_code").alias("cities"),
                 F.count_distinct(F.when(F.col("series_id").isNotNull(), F.col("area_code"))).alias("tracked"),
                 F.count_distinct("series_id").alias("series")))


CITIES_TRACKED_SQL = """
WITH c AS (SELECT area_code FROM lau_areas WHERE area_type_code = 'G'),
s AS (SELECT DISTINCT substr(series_id, 4, 15) AS area_code, series_id FROM labour_series)
SELECT substr(c.area_code, 3, 2) AS state_code, count(DISTINCT c.area_code) AS cities,
       count(DISTINCT CASE WHEN s.series_id IS NOT NULL THEN c.area_code END) AS tracked,
       count(DISTINCT s.series_id) AS series
FROM c LEFT JOIN s ON s.area_code = c.area_code GROUP BY 1
"""


# ---------------------------------------------------------------------------
# Places
# ---------------------------------------------------------------------------

def county_zip_contains(spark: SparkSession, root: str) -> DataFrame:
    """Every (county, zip) where the zip's county name occurs in the county's area text.

    Plain, case-sensitive containment across all states; ``same_state`` tells
    whether the zip lies in the county's state.
    """
    counties = (_areas(spark, root).where(F.col("area_type_code") == "F")
                .select("area_code", "area_text"))
    zips = read_table(spark, root, "zip_codes").select(
        "zip_code", F.col("state").alias("zip_state"), "county")
    matched = contains_join(counties, "area_text", zips, "county")
    return matched.select("area_code", "area_text", "zip_code", "zip_state", "county",
                          (F.col("zip_state") == F.substring("area_text", -2, 2)).alias("same_state"))


COUNTY_ZIP_CONTAINS_SQL = """
SELECT a.area_code, a.area_text, z.zip_code, z.state AS zip_state, z.county,
       z.state = right(a.area_text, 2) AS same_state
FROM lau_areas a JOIN zip_codes z ON contains(a.area_text, z.county)
WHERE a.area_type_code = 'F'
"""


def county_centroids(spark: SparkSession, root: str) -> DataFrame:
    """Mean zip-code coordinates per (state, county), continental states only."""
    zips = read_table(spark, root, "zip_codes")
    kept = zips.where(~F.col("state").isin(NON_CONTINENTAL) & F.col("latitude").isNotNull()
                      & F.col("longitude").isNotNull())
    return (kept.groupBy("state", "county")
            .agg(F.count(F.lit(1)).alias("zips"), F.avg("latitude").alias("latitude"),
                 F.avg("longitude").alias("longitude")))


COUNTY_CENTROIDS_SQL = """
SELECT state, county, count(*) AS zips, avg(latitude) AS latitude, avg(longitude) AS longitude
FROM zip_codes WHERE state NOT IN ('PR', 'VI', 'HI', 'AK') AND latitude IS NOT NULL AND longitude IS NOT NULL
GROUP BY state, county
"""


def geo_snapshots(spark: SparkSession, root: str, years=(2000, 2005, 2010, 2015)) -> DataFrame:
    """Annual county rates placed at the coordinates of matching zip codes, per year.

    A zip matches a county when it lies in the county's state (the last two
    characters of the area text) and its county name occurs in the area
    text; the state is an equality key of the join.
    """
    years = list(years)
    rates = (_labour(spark, root)
             .where((F.col("measure") == RATE) & (F.col("period") == "M13") & F.col("value").isNotNull()
                    & F.col("year").isin(years))
             .select("area_code", "year", F.col("value").alias("rate")))
    counties = (_areas(spark, root).where(F.col("area_type_code") == "F")
                .select("area_code", "area_text", F.substring("area_text", -2, 2).alias("state")))
    zips = (read_table(spark, root, "zip_codes")
            .where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
                   & ~F.col("state").isin(NON_CONTINENTAL))
            .select("zip_code", "state", "county", "latitude", "longitude"))
    placed = contains_join(counties, "area_text", zips, "county", block=["state"])
    return (rates.join(placed, "area_code")
            .select("year", "area_code", "area_text", "zip_code", "longitude", "latitude", "rate"))


GEO_SNAPSHOTS_SQL = with_labour("""
SELECT l.year, a.area_code, a.area_text, z.zip_code, z.longitude, z.latitude, l.value AS rate
FROM labour l JOIN lau_areas a ON a.area_code = l.area_code
JOIN zip_codes z ON z.state = right(a.area_text, 2) AND contains(a.area_text, z.county)
WHERE a.area_type_code = 'F' AND l.measure = '03' AND l.period = 'M13' AND l.value IS NOT NULL
  AND l.year IN (2000, 2005, 2010, 2015) AND z.latitude IS NOT NULL AND z.longitude IS NOT NULL
  AND z.state NOT IN ('PR', 'VI', 'HI', 'AK')
""")


# ---------------------------------------------------------------------------
# Elections
# ---------------------------------------------------------------------------

def parse_vote_margins(spark: SparkSession, root: str) -> DataFrame:
    """Margins from their formatted texts ("1,234", "12.50%") checked against the vote counts."""
    votes = read_table(spark, root, "county_votes")
    margin = parse_number("diff", strip=(",",))
    percent = parse_number("per_point_diff", strip=(), suffix="%")
    out = votes.select("votes_id", margin.alias("margin_votes"), percent.alias("margin_percent"),
                       F.abs(F.col("votes_gop") - F.col("votes_dem")).alias("gap"))
    return out.select("votes_id", "margin_votes", "margin_percent",
                      (F.col("margin_votes") == F.col("gap")).alias("consistent"))


def vote_labour_study(spark: SparkSession, root: str, year: int = 2016) -> DataFrame:
    """Each county's election result next to its labour force and rate of the same year."""
    values = _labour(spark, root).where((F.col("year") == year) & (F.col("period") == "M13"))
    annual = (values.groupBy("area_code")
              .agg(F.max(F.when(F.col("measure") == LABOUR_FORCE, F.col("value"))).alias("labor_force"),
                   F.max(F.when(F.col("measure") == RATE, F.col("value"))).alias("unemployment_rate"))
              .where(F.col("labor_force").isNotNull()))
    counties = (_areas(spark, root).where(F.col("area_type_code") == "F")
                .select("area_code", F.substring("area_code", 3, 5).try_cast("int").alias("fips")))
    votes = read_table(spark, root, "county_votes")
    joined = (votes.join(counties, votes["combined_fips"] == counties["fips"])
              .join(annual, "area_code"))
    tv = F.col("total_votes")
    return joined.select(
        "votes_id", "area_code", "state_abbr", "county_name", "labor_force", "unemployment_rate",
        F.when(tv != 0, F.col("votes_dem") / tv).alias("dem_share"),
        F.when(tv != 0, F.col("votes_gop") / tv).alias("gop_share"),
        F.when(F.col("labor_force") != 0, tv / F.col("labor_force")).alias("turnout"))


_ANNUAL_LABOUR_SQL = """
, ann AS (SELECT area_code, max(CASE WHEN measure = '06' THEN value END) AS labor_force,
                 max(CASE WHEN measure = '03' THEN value END) AS unemployment_rate
          FROM labour WHERE year = 2016 AND period = 'M13' GROUP BY area_code)
"""
_STUDY_SELECT_SQL = """
SELECT v.votes_id, a.area_code, v.state_abbr, v.county_name, ann.labor_force, ann.unemployment_rate,
       CASE WHEN v.total_votes <> 0 THEN v.votes_dem / v.total_votes END AS dem_share,
       CASE WHEN v.total_votes <> 0 THEN v.votes_gop / v.total_votes END AS gop_share,
       CASE WHEN ann.labor_force <> 0 THEN v.total_votes / ann.labor_force END AS turnout
FROM county_votes v
JOIN lau_areas a ON a.area_type_code = 'F' AND TRY_CAST(substr(a.area_code, 3, 5) AS INTEGER) = v.combined_fips
JOIN ann ON ann.area_code = a.area_code
WHERE ann.labor_force IS NOT NULL
"""
VOTE_LABOUR_STUDY_SQL = with_labour(_ANNUAL_LABOUR_SQL + _STUDY_SELECT_SQL)


def vote_margin_shares(spark: SparkSession, root: str) -> DataFrame:
    """Shares of counties with a Republican or Democratic majority and with a margin above 10 %.

    One row per state and one (state_abbr NULL) for all counties.
    """
    votes = read_table(spark, root, "county_votes")
    g, d, t = F.col("votes_gop"), F.col("votes_dem"), F.col("total_votes")

    def share(cond):
        return F.avg(F.when(cond, 1.0).otherwise(0.0))

    return (votes.rollup("state_abbr")
            .agg(F.count(F.lit(1)).alias("counties"),
                 share(g > d).alias("gop_majority"), share(d > g).alias("dem_majority"),
                 share((t != 0) & (g - d > 0.1 * t)).alias("gop_by_margin"),
                 share((t != 0) & (d - g > 0.1 * t)).alias("dem_by_margin")))


VOTE_MARGIN_SHARES_SQL = """
SELECT state_abbr, count(*) AS counties,
       avg(CASE WHEN votes_gop > votes_dem THEN 1.0 ELSE 0.0 END) AS gop_majority,
       avg(CASE WHEN votes_dem > votes_gop THEN 1.0 ELSE 0.0 END) AS dem_majority,
       avg(CASE WHEN total_votes <> 0 AND votes_gop - votes_dem > 0.1 * total_votes THEN 1.0 ELSE 0.0 END) AS gop_by_margin,
       avg(CASE WHEN total_votes <> 0 AND votes_dem - votes_gop > 0.1 * total_votes THEN 1.0 ELSE 0.0 END) AS dem_by_margin
FROM county_votes GROUP BY ROLLUP (state_abbr)
"""


def rate_vote_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Correlation of the county unemployment rate with the Democratic share, per state and overall."""
    study = vote_labour_study(spark, root)
    x, y = F.col("unemployment_rate"), F.col("dem_share")
    return (study.rollup("state_abbr")
            .agg(F.count(F.when(x.isNotNull() & y.isNotNull(), 1)).alias("pairs"),
                 *pearson(x, y, "correlation")))


RATE_VOTE_CORRELATION_SQL = with_labour(_ANNUAL_LABOUR_SQL + ", study AS (" + _STUDY_SELECT_SQL + """)
, p AS (SELECT state_abbr, unemployment_rate AS x, dem_share AS y FROM study
        WHERE unemployment_rate IS NOT NULL AND dem_share IS NOT NULL)
SELECT state_abbr, count(*) AS pairs,
       CASE WHEN count(*) >= 2 AND var_pop(x) > 0 AND var_pop(y) > 0
            THEN covar_pop(x, y) / sqrt(var_pop(x) * var_pop(y)) END AS correlation
FROM p GROUP BY ROLLUP (state_abbr)
""")


# ---------------------------------------------------------------------------
# Wages
# ---------------------------------------------------------------------------

def state_wage_totals(spark: SparkSession, root: str) -> DataFrame:
    """Quarterly wage totals and county counts per state and year from county-total rows."""
    wages = read_table(spark, root, "county_wages").distinct()
    kept = wages.where((F.col("agglvl_code") == "70")
                       & ~F.coalesce(F.col("disclosure_code") == "N", F.lit(False)))
    return (kept.groupBy(F.substring("area_fips", 1, 2).alias("state_fips"), "year")
            .agg(F.count_distinct("area_fips").alias("counties"), F.count(F.lit(1)).alias("quarters"),
                 F.sum("total_qtrly_wages").alias("total_wages"),
                 F.avg("avg_wkly_wage").alias("mean_weekly_wage")))


STATE_WAGE_TOTALS_SQL = """
SELECT substr(area_fips, 1, 2) AS state_fips, year, count(DISTINCT area_fips) AS counties,
       count(*) AS quarters, sum(total_qtrly_wages) AS total_wages, avg(avg_wkly_wage) AS mean_weekly_wage
FROM (SELECT DISTINCT * FROM county_wages)
WHERE agglvl_code = '70' AND NOT coalesce(disclosure_code = 'N', false)
GROUP BY 1, 2
"""

PARSE_VOTE_MARGINS_SQL = """
WITH p AS (
  SELECT votes_id, votes_gop, votes_dem,
         CASE WHEN regexp_matches(trim(replace(trim(diff), ',', '')), '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)$')
              THEN CAST(trim(replace(trim(diff), ',', '')) AS DOUBLE) END AS margin_votes,
         CASE WHEN regexp_matches(trim(regexp_replace(trim(per_point_diff), '%$', '')), '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)$')
              THEN CAST(trim(regexp_replace(trim(per_point_diff), '%$', '')) AS DOUBLE) END AS margin_percent
  FROM county_votes)
SELECT votes_id, margin_votes, margin_percent, margin_votes = abs(votes_gop - votes_dem) AS consistent FROM p
"""


# ---------------------------------------------------------------------------
# County segments
# ---------------------------------------------------------------------------

# Wage measures averaged per county as clustering features c1..c5.
SEGMENT_WAGE_FEATURES = ["lq_qtrly_contributions", "lq_total_qtrly_wages", "lq_taxable_qtrly_wages",
                         "lq_avg_wkly_wage", "oty_total_qtrly_wages_pct_chg"]


def county_segment_features(spark: SparkSession, root: str, year: int = 2016) -> DataFrame:
    """Per county: labour force, rate, five wage features and the election shares of ``year``."""
    values = _labour(spark, root).where((F.col("year") == year) & (F.col("period") == "M13"))
    annual = values.groupBy("area_code").agg(
        F.max(F.when(F.col("measure") == LABOUR_FORCE, F.col("value"))).alias("labor_force"),
        F.max(F.when(F.col("measure") == RATE, F.col("value"))).alias("u_rate"))
    counties = _county_codes(spark, root).join(annual, "area_code")
    wages = (read_table(spark, root, "county_wages").distinct()
             .where((F.col("agglvl_code") == "70") & (F.col("year") == year))
             .groupBy("area_fips")
             .agg(*[F.avg(c).alias(f"c{i + 1}") for i, c in enumerate(SEGMENT_WAGE_FEATURES)]))
    feats = counties.join(wages, F.substring(counties["area_code"], 3, 5) == wages["area_fips"])
    votes = read_table(spark, root, "county_votes").select("combined_fips", "per_dem", "per_gop")
    cols = ["labor_force", "u_rate", "c1", "c2", "c3", "c4", "c5"]
    complete = feats
    for c in cols:
        complete = complete.where(F.col(c).isNotNull())
    joined = complete.join(votes, F.substring("area_code", 3, 5).try_cast("int") == F.col("combined_fips"))
    return joined.select("area_code", *cols, "per_dem", "per_gop")


def vote_rule_label(k: int):
    """Groups drawn from the election result: 2 groups by majority, 4 by the Dem/GOP ratio."""
    dem, gop = F.col("per_dem"), F.col("per_gop")
    if k == 2:
        return F.when(dem > gop, 1).otherwise(0)
    r = dem / gop
    return (F.when(gop == 0, 3).when(r <= 0.5, 0).when(r < 1, 1).when(r <= 2, 2).otherwise(3))


def segment_and_score(spark: SparkSession, root: str, ks=(2, 4), seed: int = 11) -> DataFrame:
    """Cluster counties (unscaled) into 2 and 4 groups and set the clusters beside the vote groups."""
    from almanac.operators.ml import assemble, kmeans_clusters

    feats = county_segment_features(spark, root).cache()
    cols = ["labor_force", "u_rate", "c1", "c2", "c3", "c4", "c5"]
    assembled = assemble(feats, cols)
    parts = []
    for k in ks:
        parts.append(kmeans_clusters(assembled, k, seed, 200).select(
            F.lit(k).cast("int").alias("k"), "area_code", F.col("cluster").cast("int").alias("cluster"),
            vote_rule_label(k).cast("int").alias("rule_label")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
