"""How many stations were active, from small summaries kept per delivery.

A summary holds, for each element and year, a sketch of the stations that a
delivery file reports.  Sketches of any files and years combine to the number
of different stations, so a new delivery is summarised on its own and no
reading is ever read twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.functions.dates import compact_date
from almanac.plans.ingest import quarantine_reason
from almanac.session import scratch_path
from almanac.tables import read_table

#: log2 of a sketch's registers: errors of about 0.6 percent, and exact for small numbers.
REGISTERS = 15


def summarise_deliveries(deliveries: DataFrame, summaries: str) -> None:
    """Add the summaries of the given deliveries to a folder; a file delivered again replaces its summary."""
    valid = deliveries.withColumn("day", compact_date("obs_date")).where(
        quarantine_reason(F.col("value"), F.col("q_flag"), F.col("day")).isNull())
    sketches = valid.groupBy("source_file", "element", F.year("day").alias("year")).agg(
        F.hll_sketch_agg("station_id", REGISTERS).alias("stations"))
    (sketches.repartition("source_file").write.partitionBy("source_file").mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").parquet(summaries))


def stations_by_span(spark: SparkSession, summaries: str) -> DataFrame:
    """Approximate number of different stations active in any span of years that begins and ends with activity."""
    years = (spark.read.schema("element string, year int, stations binary").parquet(summaries)
             .groupBy("element", "year").agg(F.hll_union_agg("stations").alias("stations")))
    ends = years.groupBy("element").agg(F.collect_set("year").alias("years"))
    spans = (ends.select("element", "years", F.explode("years").alias("first_year"))
             .select("element", "first_year", F.explode("years").alias("last_year")).where("first_year <= last_year"))
    held = F.col("year").between(F.col("first_year"), F.col("last_year"))
    return (spans.join(years, "element").where(held).groupBy("element", "first_year", "last_year")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("stations")).alias("stations")))


def active_stations_by_span(spark: SparkSession, root: str) -> DataFrame:
    """Approximate number of stations active per element in every span of years."""
    summaries = scratch_path(spark, "activity")
    summarise_deliveries(read_table(spark, root, "daily_obs"), summaries)
    return stations_by_span(spark, summaries)


ACTIVE_STATIONS_SQL = """
WITH v AS (SELECT DISTINCT element, station_id, obs_date // 10000 AS year FROM daily_obs
           WHERE value <> -9999 AND q_flag IS NULL AND try_strptime(CAST(obs_date AS VARCHAR), '%Y%m%d') IS NOT NULL),
y AS (SELECT DISTINCT element, year FROM v)
SELECT a.element, CAST(a.year AS INTEGER) AS first_year, CAST(b.year AS INTEGER) AS last_year,
       count(DISTINCT station_id) AS stations
FROM y a JOIN y b ON a.element = b.element AND a.year <= b.year
JOIN v ON v.element = a.element AND v.year BETWEEN a.year AND b.year GROUP BY ALL
"""
