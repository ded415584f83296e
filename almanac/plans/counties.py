"""County analyses across sources: reconciled profile, wage shift-share, rate trends.

A county is named by its five-digit code (state and county), kept as text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.operators.quantiles import interpolated, values_at
from almanac.plans.ingest import LABOUR_FORCE, RATE, UNEMPLOYED, WAGE_MEASURES, labour_values, with_labour
from almanac.plans.labour import NON_CONTINENTAL
from almanac.tables import read_table

COUNTY_TOTAL = "70"
BY_INDUSTRY = "74"


def _disclosed(wages: DataFrame, level: str) -> DataFrame:
    """Wage rows of one aggregation level without exact repeats; suppressed wages are NULL."""
    rows = wages.where(F.col("agglvl_code") == level).distinct()
    hidden = F.coalesce(F.col("disclosure_code") == "N", F.lit(False))
    return rows.select("area_fips", "own_code", "industry_code", "year", "qtr", hidden.alias("hidden"),
                       F.when(~hidden, F.col("total_qtrly_wages")).alias("wages"))


def county_profile(spark: SparkSession, root: str, year: int = 2016) -> DataFrame:
    """One row per county found in the area catalogue, the wage table or the election table.

    Every source is summed per county on its own, and the few summed rows are
    then stacked and added up, so several rows of a county in one source never
    multiply the figures of another.  Counts are 0 where a source lacks the
    county; sums are NULL.
    """
    areas = read_table(spark, root, "lau_areas").where(F.col("area_type_code") == "F")
    fips = F.substring("area_code", 3, 5).alias("fips")
    annual = (labour_values(read_table(spark, root, "labour_series"))
              .where((F.col("year") == year) & (F.col("period") == "M13"))
              .join(areas, "area_code", "left_semi"))

    def measure(code):
        return F.sum(F.when(F.col("measure") == code, F.col("value")))

    votes = read_table(spark, root, "county_votes").where("combined_fips is not null")
    sources = [
        areas.groupBy(fips).agg(F.count("*").alias("areas")),
        annual.groupBy(fips).agg(measure(LABOUR_FORCE).alias("labor_force"), measure(UNEMPLOYED).alias("unemployed")),
        _disclosed(read_table(spark, root, "county_wages").where(F.col("year") == year), COUNTY_TOTAL)
        .groupBy(F.col("area_fips").alias("fips")).agg(F.count("*").alias("wage_rows"), F.sum("wages").alias("total_wages")),
        votes.groupBy(F.format_string("%05d", "combined_fips").alias("fips"))
        .agg(F.count("*").alias("vote_rows"), F.sum("total_votes").alias("total_votes"), F.sum("votes_dem").alias("votes_dem")),
    ]
    stacked = sources[0]
    for source in sources[1:]:
        stacked = stacked.unionByName(source, allowMissingColumns=True)

    def count(name):
        return F.coalesce(F.sum(name), F.lit(0)).cast("long").alias(name)

    def total(name):
        return F.sum(name).cast("double").alias(name)

    return stacked.where("fips is not null").groupBy("fips").agg(
        count("areas"), total("labor_force"), total("unemployed"), count("wage_rows"), total("total_wages"),
        count("vote_rows"), total("total_votes"), total("votes_dem"))


def county_gaps(profile: DataFrame) -> DataFrame:
    """How many counties of a profile each source lacks, in one row."""
    return profile.agg(F.count("*").alias("counties"),
                       *[F.count(F.when(F.col(rows) == 0, 1)).alias(name) for rows, name in
                         [("areas", "not_in_catalogue"), ("wage_rows", "without_wages"), ("vote_rows", "without_votes")]])


def write_county_profile(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """Write the reconciled table to a new location and return what each source lacks."""
    county_profile(spark, root).write.mode("errorifexists").parquet(out_dir)
    return county_gaps(spark.read.parquet(out_dir))


COUNTY_PROFILE_SQL = with_labour("""
, a AS (SELECT substr(area_code, 3, 5) AS fips, area_code FROM lau_areas WHERE area_type_code = 'F'),
n AS (SELECT fips, count(*) AS areas FROM a GROUP BY fips),
l AS (SELECT substr(area_code, 3, 5) AS fips, sum(CASE WHEN measure = '06' THEN value END) AS labor_force,
             sum(CASE WHEN measure = '04' THEN value END) AS unemployed
      FROM labour WHERE year = 2016 AND period = 'M13' AND area_code IN (SELECT area_code FROM a) GROUP BY 1),
w AS (SELECT area_fips AS fips, count(*) AS wage_rows,
             sum(CASE WHEN disclosure_code IS DISTINCT FROM 'N' THEN total_qtrly_wages END) AS total_wages
      FROM (SELECT DISTINCT * FROM county_wages) WHERE agglvl_code = '70' AND year = 2016 GROUP BY 1),
v AS (SELECT printf('%05d', combined_fips) AS fips, count(*) AS vote_rows, sum(total_votes) AS total_votes,
             sum(votes_dem) AS votes_dem
      FROM county_votes GROUP BY 1)
SELECT fips, coalesce(areas, 0) AS areas, labor_force, unemployed, coalesce(wage_rows, 0) AS wage_rows, total_wages,
       coalesce(vote_rows, 0) AS vote_rows, total_votes, votes_dem
FROM n FULL JOIN l USING (fips) FULL JOIN w USING (fips) FULL JOIN v USING (fips)
""")


def county_shift_share(spark: SparkSession, root: str) -> DataFrame:
    """Each county's yearly wage growth, split into what its industries explain and what is local.

    A cell is a county's industry in a quarter that also has wages a year
    before.  Every wage sum counts once as "now" and once as "then" of the
    following year, so one grouped sum pairs the two.
    """
    wages = (_disclosed(read_table(spark, root, "county_wages"), BY_INDUSTRY).where("not hidden")
             .select("area_fips", "own_code", "industry_code", "qtr", "year", "wages",
                     F.explode(F.array(F.lit(0), F.lit(1))).alias("later")))
    now, then = F.col("later") == 0, F.col("later") == 1
    wages = wages.withColumn("wages", F.coalesce("wages", F.lit(0.0)))
    cells = (wages.groupBy("area_fips", "own_code", "industry_code", (F.col("year") + F.col("later")).alias("year"), "qtr")
             .agg(F.sum(F.when(now, F.col("wages"))).alias("now"), F.sum(F.when(then, F.col("wages"))).alias("then"))
             .where("now is not null and then > 0"))
    industry = ["own_code", "industry_code", "year", "qtr"]
    growth = cells.groupBy(*industry).agg((F.sum("now") / F.sum("then") - 1).alias("growth"))
    base = F.sum("then")
    actual, expected = 100 * (F.sum("now") / base - 1), 100 * F.sum(F.col("growth") * F.col("then")) / base
    return cells.join(growth, industry).groupBy("area_fips", "year", "qtr").agg(
        F.count("*").alias("industries"), base.alias("base_wages"), actual.alias("actual_pct"),
        expected.alias("expected_pct"), (actual - expected).alias("local_pct"))


COUNTY_SHIFT_SHARE_SQL = """
WITH w AS (SELECT area_fips, own_code, industry_code, year, qtr, coalesce(sum(total_qtrly_wages), 0) AS wages
           FROM (SELECT DISTINCT * FROM county_wages)
           WHERE agglvl_code = '74' AND disclosure_code IS DISTINCT FROM 'N' GROUP BY ALL),
c AS (SELECT n.*, t.wages AS earlier FROM w n JOIN w t
      ON n.area_fips = t.area_fips AND n.own_code = t.own_code AND n.industry_code = t.industry_code
     AND n.qtr = t.qtr AND n.year = t.year + 1 WHERE t.wages > 0),
g AS (SELECT own_code, industry_code, year, qtr, sum(wages) / sum(earlier) - 1 AS growth FROM c GROUP BY ALL)
SELECT area_fips, year, qtr, count(*) AS industries, sum(earlier) AS base_wages,
       100 * (sum(wages) / sum(earlier) - 1) AS actual_pct, 100 * sum(growth * earlier) / sum(earlier) AS expected_pct,
       100 * (sum(wages) / sum(earlier) - 1) - 100 * sum(growth * earlier) / sum(earlier) AS local_pct
FROM c JOIN g USING (own_code, industry_code, year, qtr) GROUP BY area_fips, year, qtr
"""


def rate_trend_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Mean county unemployment rate per state and year, and its change over counties present in both years.

    Counties that enter or leave the data move the mean but not the change.
    Territories and non-continental states are left out, as on the maps.
    """
    state = F.substring("area_text", -2, 2)
    counties = (read_table(spark, root, "lau_areas").where((F.col("area_type_code") == "F") & ~state.isin(NON_CONTINENTAL))
                .select("area_code", state.alias("state")))
    rates = (labour_values(read_table(spark, root, "labour_series"))
             .where((F.col("measure") == RATE) & (F.col("period") == "M13") & F.col("value").isNotNull())
             .join(counties, "area_code"))
    shifted = rates.select("state", "area_code", "value", "year", F.explode(F.array(F.lit(0), F.lit(1))).alias("later"))
    pairs = (shifted.groupBy("state", "area_code", (F.col("year") + F.col("later")).alias("year"))
             .agg(F.max(F.when(F.col("later") == 0, F.col("value"))).alias("rate"),
                  F.max(F.when(F.col("later") == 1, F.col("value"))).alias("before")).where("rate is not null"))
    return pairs.groupBy("state", "year").agg(
        F.count("*").alias("counties"), F.avg("rate").alias("mean_rate"), F.count("before").alias("matched"),
        F.avg(F.col("rate") - F.col("before")).alias("change"))


RATE_TREND_BY_STATE_SQL = with_labour("""
, r AS (SELECT right(area_text, 2) AS state, area_code, year, value
        FROM labour JOIN lau_areas USING (area_code)
        WHERE area_type_code = 'F' AND measure = '03' AND period = 'M13' AND value IS NOT NULL
          AND right(area_text, 2) NOT IN ('PR', 'VI', 'HI', 'AK'))
SELECT n.state, n.year, count(*) AS counties, avg(n.value) AS mean_rate, count(p.value) AS matched,
       avg(n.value - p.value) AS change
FROM r n LEFT JOIN r p ON p.area_code = n.area_code AND p.year = n.year - 1 GROUP BY n.state, n.year
""")


# ---------------------------------------------------------------------------
# Wage quartiles per industry
# ---------------------------------------------------------------------------

WAGE_FIGURES = [*(m for m in WAGE_MEASURES if m != "qtrly_estabs"), "oty_total_qtrly_wages_pct_chg"]
QUARTERS = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def industry_wage_quartiles(spark: SparkSession, root: str) -> DataFrame:
    """Exact quartiles of every disclosed wage measure over the counties and quarters of each industry."""
    rows = read_table(spark, root, "county_wages").where(F.col("agglvl_code") == BY_INDUSTRY).distinct()
    figures = (rows.where(~F.col("disclosure_code").eqNullSafe("N"))
               .select("own_code", "industry_code", F.explode(F.array(*[
                   F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in WAGE_FIGURES])).alias("x"))
               .select("own_code", "industry_code", "x.*").where(F.abs("value") < float("inf")))

    def places(n: Column) -> list[Column]:
        return [side((n - 1) * p) for p in QUARTERS.values() for side in (F.floor, F.ceil)] + [F.floor(n / 2)]

    found = values_at(figures, ["own_code", "industry_code", "measure"], "value", places)
    last = F.col("count") - 1
    quartiles = {name: interpolated(F.col("at"), last * p).alias(name) for name, p in QUARTERS.items()}
    return found.select("own_code", "industry_code", "measure", "count", F.col("low").alias("min"), *quartiles.values(),
                        F.element_at("at", F.floor(F.col("count") / 2)).alias("upper_median"), F.col("high").alias("max"))


INDUSTRY_WAGE_QUARTILES_SQL = f"""
WITH w AS (SELECT DISTINCT * FROM county_wages WHERE agglvl_code = '74'),
v AS (SELECT own_code, industry_code, unnest({WAGE_FIGURES}) AS measure,
             unnest([{', '.join(f'CAST({m} AS DOUBLE)' for m in WAGE_FIGURES)}]) AS value
      FROM w WHERE disclosure_code IS DISTINCT FROM 'N')
SELECT own_code, industry_code, measure, count(*) AS count, min(value) AS min, quantile_cont(value, 0.25) AS q1,
       quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3,
       list_sort(list(value))[count(*) // 2 + 1] AS upper_median, max(value) AS max
FROM v WHERE isfinite(value) GROUP BY own_code, industry_code, measure
"""
