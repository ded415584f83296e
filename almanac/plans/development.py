"""Development panel jobs: reshaping, gains per indicator, growth co-movement."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from almanac.operators import graph as g
from almanac.operators import matrix
from almanac.tables import read_table

IDS = ["country_code", "country_name", "indicator_code", "indicator_name"]
GROWTH = "DEV.OUT.GRTH"
ENROLMENT = "DEV.EDU.SECD"


def _panel(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "gdp_wide")


def to_long(wide: DataFrame, ids=tuple(IDS), prefix: str = "yr") -> DataFrame:
    """One row per id columns and year column with a non-NULL value."""
    years = [c for c in wide.columns if c.startswith(prefix) and c[len(prefix):].isdigit()]
    long = wide.unpivot(list(ids), years, "column", "value")
    return (long.where(F.col("value").isNotNull())
            .select(*ids, F.substring("column", len(prefix) + 1, 8).cast("int").alias("year"),
                    F.col("value").cast("double").alias("value")))


def gdp_long(spark: SparkSession, root: str) -> DataFrame:
    """The wide development panel as (country, indicator, year, value) rows."""
    return to_long(_panel(spark, root))


GDP_LONG_SQL = """
SELECT country_code, country_name, indicator_code, indicator_name,
       CAST(substr(col, 3) AS INTEGER) AS year, CAST(value AS DOUBLE) AS value
FROM (UNPIVOT gdp_wide ON COLUMNS('^yr[0-9]+$') INTO NAME col VALUE value)
WHERE value IS NOT NULL
"""


def development_gains(spark: SparkSession, root: str, start: int = 1990, end: int = 2017, k: int = 5,
                      second: str = ENROLMENT) -> DataFrame:
    """Per indicator, the k countries with the largest gain from ``start`` to ``end``,
    next to their enrolment in ``end``."""
    panel = _panel(spark, root).dropDuplicates(["country_code", "indicator_code"])
    s, e = F.col(f"yr{start}"), F.col(f"yr{end}")
    gains = (panel.where(s.isNotNull() & e.isNotNull())
             .select("indicator_code", "country_code", "country_name", s.alias("start_value"),
                     e.alias("end_value"), (e - s).alias("gain")))
    w = Window.partitionBy("indicator_code").orderBy(F.col("gain").desc(), "country_code")
    top = gains.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    enrol = (panel.where(F.col("indicator_code") == second)
             .select("country_code", e.alias("enrolment_end")))
    return top.join(enrol, "country_code", "left").select(
        "indicator_code", "rank", "country_code", "country_name", "start_value", "end_value", "gain",
        "enrolment_end")


DEVELOPMENT_GAINS_SQL = """
WITH p AS (SELECT DISTINCT ON (country_code, indicator_code) * FROM gdp_wide),
g AS (SELECT indicator_code, country_code, country_name, yr1990 AS start_value, yr2017 AS end_value,
             yr2017 - yr1990 AS gain,
             row_number() OVER (PARTITION BY indicator_code ORDER BY yr2017 - yr1990 DESC, country_code) AS rank
      FROM p WHERE yr1990 IS NOT NULL AND yr2017 IS NOT NULL)
SELECT g.indicator_code, CAST(g.rank AS INTEGER) AS rank, g.country_code, g.country_name, g.start_value,
       g.end_value, g.gain, e.yr2017 AS enrolment_end
FROM g LEFT JOIN (SELECT * FROM p WHERE indicator_code = 'DEV.EDU.SECD') e ON e.country_code = g.country_code
WHERE g.rank <= 5
"""


def _indicator_matrix(spark: SparkSession, root: str, indicator: str) -> DataFrame:
    """One indicator as a matrix of countries by years."""
    panel = _panel(spark, root).where(F.col("indicator_code") == indicator).dropDuplicates(["country_code", "indicator_code"])
    return matrix.entries(to_long(panel), "country_code", "year", "value")


def country_growth_gram(spark: SparkSession, root: str) -> DataFrame:
    """For every pair of countries, the sum over shared years of their growth products."""
    growth = g.cut_lineage(_indicator_matrix(spark, root, GROWTH))
    product = matrix.multiply(growth, matrix.transpose(growth), parts=16)
    return product.select(F.col("i").alias("country_a"), F.col("j").alias("country_b"), F.col("v").alias("dot"),
                          F.col("terms").alias("common_years"))


COUNTRY_GROWTH_GRAM_SQL = """
WITH l AS (
  SELECT country_code, CAST(substr(col, 3) AS INTEGER) AS year, value
  FROM (UNPIVOT (SELECT DISTINCT ON (country_code, indicator_code) * FROM gdp_wide WHERE indicator_code = 'DEV.OUT.GRTH')
        ON COLUMNS('^yr[0-9]+$') INTO NAME col VALUE value)
  WHERE value IS NOT NULL)
SELECT a.country_code AS country_a, b.country_code AS country_b, sum(a.value * b.value) AS dot,
       CAST(count(*) AS INTEGER) AS common_years
FROM l a JOIN l b USING (year) GROUP BY 1, 2
"""


def development_decades(spark: SparkSession, root: str) -> DataFrame:
    """Each country's mean of every indicator per decade, and its change from the decade before.

    All years of a series stand in one row, so a decade's mean is an
    expression over that row and only the removal of repeated rows shuffles.
    """
    panel = _panel(spark, root).dropDuplicates(["country_code", "indicator_code"])
    years = [int(c[2:]) for c in panel.columns if c.startswith("yr") and c[2:].isdigit()]

    def mean(values):
        return F.when(F.size(values) > 0,
                      F.aggregate(values, F.lit(0.0), lambda total, x: total + x) / F.size(values))

    decades = sorted({y // 10 * 10 for y in years})
    held = panel.select("country_code", "indicator_code", *[
        F.filter(F.array(*[F.col(f"yr{y}").cast("double") for y in years if y // 10 * 10 == d]),
                 lambda x: x.isNotNull()).alias(f"d{d}") for d in decades])
    rows = [F.struct(F.lit(d).alias("decade"), F.size(f"d{d}").alias("years"), mean(F.col(f"d{d}")).alias("mean_value"),
                     (mean(F.col(f"d{d - 10}")) if d - 10 in decades else F.lit(None).cast("double")).alias("before"))
            for d in decades]
    return (held.select("country_code", "indicator_code", F.inline(F.array(*rows))).where("years > 0")
            .select("country_code", "indicator_code", "decade", "years", "mean_value",
                    (F.col("mean_value") - F.col("before")).alias("change")))


DEVELOPMENT_DECADES_SQL = """
WITH l AS (
  SELECT country_code, indicator_code, CAST(substr(col, 3) AS INTEGER) // 10 * 10 AS decade, value
  FROM (UNPIVOT (SELECT DISTINCT ON (country_code, indicator_code) * FROM gdp_wide)
        ON COLUMNS('^yr[0-9]+$') INTO NAME col VALUE value) WHERE value IS NOT NULL),
m AS (SELECT country_code, indicator_code, decade, CAST(count(*) AS INTEGER) AS years, avg(value) AS mean_value
      FROM l GROUP BY ALL)
SELECT m.*, m.mean_value - p.mean_value AS change
FROM m LEFT JOIN m p ON p.country_code = m.country_code AND p.indicator_code = m.indicator_code
                    AND p.decade = m.decade - 10
"""


def _lead(a: DataFrame) -> DataFrame:
    """How far each entry lies above its column's mean."""
    means = a.groupBy("j").agg(F.avg("v").alias("v"))
    return matrix.subtract(a, a.select("i", "j").join(means, "j"))


def enrolment_growth_lags(spark: SparkSession, root: str) -> DataFrame:
    """Whether countries ahead in secondary enrolment in one year are ahead in growth in another.

    For every pair of years: the mean over countries with both figures of
    (enrolment above that year's mean) times (growth above that year's mean),
    both as fractions, and the number of countries.
    """
    enrolment, growth = (matrix.scale(_lead(g.cut_lineage(_indicator_matrix(spark, root, code))), 0.01)
                         for code in (ENROLMENT, GROWTH))
    return matrix.multiply(matrix.transpose(enrolment), growth).select(
        F.col("i").alias("enrolment_year"), F.col("j").alias("growth_year"), F.col("terms").alias("countries"),
        (F.col("v") / F.col("terms")).alias("co_movement"))


ENROLMENT_GROWTH_LAGS_SQL = """
WITH l AS (
  SELECT country_code, indicator_code, CAST(substr(col, 3) AS INTEGER) AS year, value
  FROM (UNPIVOT (SELECT DISTINCT ON (country_code, indicator_code) * FROM gdp_wide)
        ON COLUMNS('^yr[0-9]+$') INTO NAME col VALUE value) WHERE value IS NOT NULL),
d AS (SELECT *, (value - avg(value) OVER (PARTITION BY indicator_code, year)) / 100 AS lead FROM l)
SELECT e.year AS enrolment_year, w.year AS growth_year, CAST(count(*) AS INTEGER) AS countries,
       avg(e.lead * w.lead) AS co_movement
FROM d e JOIN d w ON w.country_code = e.country_code AND e.indicator_code = 'DEV.EDU.SECD'
                 AND w.indicator_code = 'DEV.OUT.GRTH'
GROUP BY e.year, w.year
"""
