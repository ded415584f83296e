"""Ingestion: raw deliveries to clean, typed tables.

Every analysis starts from one of these cleaned views:

* ``valid_readings``   daily station readings after corrections and quarantine
* ``clean_hourly``     typed hourly airport reports
* ``survey_rows``      fixed-width health survey records parsed by their layout
* ``labour_values``    labour-force series with decoded ids, repeats collapsed
* ``clean_wages``      county wage statistics with codes kept as text
* ``road_graph``       the directed, merged road graph

Each has a ``*_query(spark, root)`` that reads the delivered table under
``root`` and a ``run_*`` job that writes the result, partitioned for later
partition pruning.  The writers are idempotent: rerunning after a failure
overwrites exactly the partitions the run owns, so nothing is lost or doubled.
"""

from __future__ import annotations

import os

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from almanac.functions.clean import decimal_text, recode
from almanac.functions.dates import compact_date
from almanac.sources.text import fixed_width_fields
from almanac.tables import read_table

# ---------------------------------------------------------------------------
# Daily station readings
# ---------------------------------------------------------------------------

READING_KEY = ["station_id", "obs_date", "element"]
MISSING_VALUE = -9999


def _latest_delivery(daily_obs: DataFrame) -> DataFrame:
    """One row per (station, raw day, element): the delivery that counts.

    The latest ``received_at`` wins, then the larger value, then the smallest
    (m_flag, s_flag, obs_time, source_file) with NULL first.  A window over
    the full key sorts only the few deliveries of each reading, so a busy
    station spreads over all tasks like any other.
    """
    key = Window.partitionBy(*READING_KEY)
    order = key.orderBy(F.col("received_at").desc(), F.col("value").desc(),
                        F.col("m_flag").asc_nulls_first(), F.col("s_flag").asc_nulls_first(),
                        F.col("obs_time").asc_nulls_first(), F.col("source_file").asc_nulls_first(),
                        F.col("q_flag").asc_nulls_first())
    ranked = daily_obs.select(
        *READING_KEY, "value", "m_flag", "q_flag", "s_flag", "obs_time", "source_file", "received_at",
        F.row_number().over(order).alias("_rank"), F.count(F.lit(1)).over(key).alias("deliveries"))
    return ranked.where(F.col("_rank") == 1).drop("_rank")


def _reading_columns(latest: DataFrame) -> DataFrame:
    return latest.select(
        "station_id",
        compact_date("obs_date").alias("obs_date"),
        F.col("obs_date").alias("raw_obs_date"),
        "element", "value", "m_flag", "q_flag", "s_flag", "obs_time", "received_at",
        F.regexp_extract("source_file", r"([0-9]{4})", 1).try_cast("int").alias("source_year"),
        "deliveries",
    )


def quarantine_reason(value: Column, q_flag: Column, obs_date: Column) -> Column:
    """Why a chosen delivery is not a valid reading, or NULL when it is."""
    return (F.when(value == MISSING_VALUE, F.lit("missing_value"))
            .when(q_flag.isNotNull(), F.lit("failed_quality"))
            .when(obs_date.isNull(), F.lit("bad_date")))


def valid_readings(daily_obs: DataFrame, keep_raw_day: bool = False) -> DataFrame:
    """Clean daily readings: one row per (station_id, obs_date, element).

    Later deliveries replace earlier ones, then a chosen delivery that is a
    missing marker (-9999), failed a quality check or has no real calendar
    date is quarantined and gives no row.  ``deliveries`` counts every input
    row of the key, repeats included.  ``keep_raw_day`` adds the delivered
    integer day as ``raw_obs_date`` (for plans partitioned by it).
    """
    rows = _reading_columns(_latest_delivery(daily_obs))
    ok = quarantine_reason(F.col("value"), F.col("q_flag"), F.col("obs_date")).isNull()
    return (rows.where(ok)
            .select("station_id", "obs_date", "element", "value", "m_flag", "s_flag",
                    "obs_time", "received_at", "source_year",
                    F.year("obs_date").alias("year"), "deliveries",
                    *(["raw_obs_date"] if keep_raw_day else [])))


def quarantined_readings(daily_obs: DataFrame) -> DataFrame:
    """The chosen deliveries that were rejected, with the reason."""
    rows = _reading_columns(_latest_delivery(daily_obs))
    reason = quarantine_reason(F.col("value"), F.col("q_flag"), F.col("obs_date"))
    return (rows.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .withColumn("raw_year", F.floor(F.col("raw_obs_date") / 10000).cast("int")))


def valid_readings_query(spark: SparkSession, root: str) -> DataFrame:
    """Valid daily readings of the ``daily_obs`` table under ``root``."""
    return valid_readings(read_table(spark, root, "daily_obs"))


def readings(spark: SparkSession, root: str, elements=None, years=None, by_day: bool = False) -> DataFrame:
    """Valid readings, optionally restricted to some elements and years.

    The element filter is applied to the raw deliveries, where Parquet can
    push it into the scan; it is safe there because the element is part of
    the correction key.  The year filter uses the raw ``yyyymmdd`` integer
    for the same reason.

    ``by_day`` shuffles the deliveries once by (station, raw day) and keeps
    ``raw_obs_date``: the correction window (keyed by station, day and
    element) and any later grouping by (station_id, raw_obs_date) then
    share that one exchange.
    """
    raw = read_table(spark, root, "daily_obs")
    if elements is not None:
        raw = raw.where(F.col("element").isin(list(elements)))
    if years is not None:
        years = sorted(set(years))
        # One range for each stretch of years, so that no year between them is read.
        firsts = [y for y in years if y - 1 not in years]
        lasts = [y for y in years if y + 1 not in years]
        raw = raw.where(reduce(or_, [(F.col("obs_date") >= a * 10000) & (F.col("obs_date") < (b + 1) * 10000)
                                     for a, b in zip(firsts, lasts, strict=True)]))
    if by_day:
        raw = raw.repartition("station_id", "obs_date")
    out = valid_readings(raw, keep_raw_day=by_day)
    if years is not None:
        out = out.where(F.col("year").isin(years))
    return out


def run_daily_obs_ingest(spark: SparkSession, deliveries: DataFrame, out_dir: str) -> dict:
    """Merge one or more delivery files into the clean table under ``out_dir``.

    Layout under ``out_dir``:

    * ``landing/``     every delivered row, partitioned by batch
    * ``clean/``       valid readings, partitioned by year of the reading
    * ``quarantine/``  rejected chosen deliveries with their reason

    Deliveries land first, under a batch id made from their content: the same
    deliveries replace themselves, and any others, also from the same yearly
    file, are added.  Then every reading year touched by them is recomputed
    from all landed rows and overwritten as a whole partition, with nothing if
    no row is left for it.  A stop at any point is repaired by running again
    with the same deliveries.
    """
    landing = os.path.join(out_dir, "landing")
    clean = os.path.join(out_dir, "clean")
    quarantine = os.path.join(out_dir, "quarantine")
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        rows, low, high = deliveries.agg(
            F.count("*"), F.bit_xor(F.xxhash64(*deliveries.columns)),
            F.sum(F.xxhash64(*deliveries.columns) % 2**32)).first()
        staged = deliveries.withColumn("batch", F.lit(f"{rows}_{low or 0}_{high or 0}"))
        staged.write.mode("overwrite").partitionBy("batch").parquet(landing)
        touched = [r[0] for r in staged.select(
            F.floor(F.col("obs_date") / 10000).cast("int")).distinct().collect()]
        landed = spark.read.parquet(landing).drop("batch")
        landed = landed.where(F.floor(F.col("obs_date") / 10000).cast("int").isin(touched))
        for table, year, path in ((valid_readings(landed), "year", clean),
                                  (quarantined_readings(landed), "raw_year", quarantine)):
            table = table.persist()
            table.write.mode("overwrite").partitionBy(year).parquet(path)
            filled = {r[0] for r in table.select(year).distinct().collect()}
            for empty in set(touched) - filled:
                table.drop(year).limit(0).write.mode("overwrite").parquet(os.path.join(path, f"{year}={empty}"))
            table.unpersist()
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)
    return {"landing": landing, "clean": clean, "quarantine": quarantine, "years": sorted(touched)}


# DuckDB statement for the valid readings of table ``daily_obs``; other
# reference statements use it as the CTE ``valid``.
VALID_READINGS_SQL = """
WITH ranked AS (
  SELECT *,
         count(*) OVER w AS deliveries,
         row_number() OVER (w ORDER BY received_at DESC, value DESC,
             m_flag ASC NULLS FIRST, s_flag ASC NULLS FIRST,
             obs_time ASC NULLS FIRST, source_file ASC NULLS FIRST,
             q_flag ASC NULLS FIRST) AS rn
  FROM daily_obs
  WINDOW w AS (PARTITION BY station_id, obs_date, element)
), chosen AS (
  SELECT *, CASE WHEN regexp_matches(CAST(obs_date AS VARCHAR), '^[0-9]{8}$')
                 THEN CAST(try_strptime(CAST(obs_date AS VARCHAR), '%Y%m%d') AS DATE) END AS d
  FROM ranked WHERE rn = 1
)
SELECT station_id, d AS obs_date, element, value, m_flag, s_flag, obs_time, received_at,
       CAST(regexp_extract(source_file, '([0-9]{4})', 1) AS INTEGER) AS source_year,
       CAST(year(d) AS INTEGER) AS year, deliveries
FROM chosen
WHERE value <> -9999 AND q_flag IS NULL AND d IS NOT NULL
"""


def with_valid(sql: str) -> str:
    """Prefix a statement with the ``valid`` CTE of valid readings."""
    return "WITH valid AS (" + VALID_READINGS_SQL + ")\n" + sql


# ---------------------------------------------------------------------------
# Hourly airport reports
# ---------------------------------------------------------------------------

# Delivered measure column -> clean name.
HOURLY_MEASURES = {
    "temp": "HOURLYDRYBULBTEMPF",
    "temp_dew_pnt": "HOURLYDewPointTempF",
    "humidity": "HOURLYRelativeHumidity",
    "wind_speed": "HOURLYWindSpeed",
    "pressure": "HOURLYStationPressure",
    "pressure_change": "HOURLYPressureChange",
    "pressure_sealvl": "HOURLYSeaLevelPressure",
    "precip": "HOURLYPrecip",
}


def report_time(text: Column) -> Column:
    """``yyyy-MM-dd HH:mm`` text as a time-zone-free timestamp, NULL if invalid.

    Built from its parts, so the session time zone never shifts it.
    """
    day = F.call_function("try_to_date", F.substring(text, 1, 10), F.lit("yyyy-MM-dd"))
    hour = F.substring(text, 12, 2).try_cast("int")
    minute = F.substring(text, 15, 2).try_cast("int")
    ok = (text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}$") & day.isNotNull()
          & (hour < 24) & (minute < 60))
    return F.when(ok, F.make_timestamp_ntz(F.year(day), F.month(day), F.dayofmonth(day),
                                           hour, minute, F.lit(0)))


def clean_hourly(hourly: DataFrame) -> DataFrame:
    """Typed hourly rows: header lines dropped, flagged measures NULL.

    The delivered CSV repeats its header line inside the data; such rows
    hold the word ``STATION`` in the STATION column and are dropped.
    Measures keep only plain signed decimals; flags (M, *, T, a trailing
    ``s``) and run-together values become NULL.
    """
    ts = report_time(F.col("DATE"))
    body = hourly.where(~F.coalesce(F.col("STATION") == "STATION", F.lit(False)))
    out = body.select(
        F.col("STATION").alias("station_code"),
        ts.alias("observed_at"),
        F.col("REPORTTPYE").alias("report_type"),
        F.col("HOURLYPRSENTWEATHERTYPE").alias("weather_type"),
        *[decimal_text(src).alias(name) for name, src in HOURLY_MEASURES.items()],
    )
    return out.select(
        "station_code", "observed_at",
        F.to_date("observed_at").alias("date"),
        F.year("observed_at").alias("year"),
        F.month("observed_at").alias("month"),
        F.dayofmonth("observed_at").alias("day"),
        "report_type", "weather_type", *HOURLY_MEASURES.keys())


def clean_hourly_query(spark: SparkSession, root: str) -> DataFrame:
    """Clean hourly rows of the ``hourly_weather`` table under ``root``."""
    return clean_hourly(read_table(spark, root, "hourly_weather"))


def run_hourly_ingest(spark: SparkSession, hourly: DataFrame, out_dir: str) -> str:
    """Write the clean hourly rows partitioned by year (whole years replaced)."""
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        clean_hourly(hourly).write.mode("overwrite").partitionBy("year").parquet(out_dir)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)
    return out_dir


CLEAN_HOURLY_SQL = """
SELECT STATION AS station_code,
       CASE WHEN regexp_matches(DATE, '^\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}$')
            THEN try_strptime(DATE, '%Y-%m-%d %H:%M') END AS observed_at,
       CAST(observed_at AS DATE) AS date,
       CAST(year(observed_at) AS INTEGER) AS year,
       CAST(month(observed_at) AS INTEGER) AS month,
       CAST(day(observed_at) AS INTEGER) AS day,
       REPORTTPYE AS report_type, HOURLYPRSENTWEATHERTYPE AS weather_type,
       {measures}
FROM hourly_weather
WHERE STATION IS NULL OR STATION <> 'STATION'
""".replace("{measures}", ",\n       ".join(
    "CASE WHEN regexp_matches(trim({src}), '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)$') "
    "THEN CAST(trim({src}) AS DOUBLE) END AS {name}".format(src=src, name=name)
    for name, src in HOURLY_MEASURES.items()))


def with_hourly(sql: str) -> str:
    """Prefix a statement with the ``hourly`` CTE of clean hourly rows."""
    return "WITH hourly AS (" + CLEAN_HOURLY_SQL + ")\n" + sql


# ---------------------------------------------------------------------------
# Fixed-width health survey
# ---------------------------------------------------------------------------

# Recoding of refusal, unknown and "none" answers, as the survey analysis
# did it: these codes become 0.
SURVEY_RECODES = {
    "GENHLTH": [7, 9],
    "PHYSHLTH": [77, 88, 99],
    "MENTHLTH": [77, 88, 99],
    "POORHLTH": [77, 88, 99],
    "SLEPTIM1": [77, 88, 99],
    "EXERANY2": [7, 9],
}
SURVEY_TARGETS = ["GENHLTH", "PHYSHLTH", "MENTHLTH", "POORHLTH"]


def survey_fields(layout: DataFrame) -> list[tuple[str, int, int]]:
    """The (name, 1-based start, length) of every complete layout row.

    The data dictionary is a few hundred rows at most, so it is read to the
    driver once to build a single projection.
    """
    rows = (layout.where(F.col("col").isNotNull() & F.col("name").isNotNull()
                         & F.col("len").isNotNull())
            .select("col", "name", "len").distinct().orderBy("col", "name").collect())
    return [(r["name"], int(r["col"]), int(r["len"])) for r in rows]


def survey_rows(survey: DataFrame, layout: DataFrame) -> DataFrame:
    """Parse the survey lines into one double column per layout field.

    Refusal and unknown codes are recoded as listed in ``SURVEY_RECODES``;
    NULL stays NULL.
    """
    fields = survey_fields(layout)
    parsed = fixed_width_fields(F.col("record"), fields)
    cols = [recode(c, SURVEY_RECODES[name], 0.0).alias(name) if name in SURVEY_RECODES else c
            for (name, _, _), c in zip(fields, parsed)]
    return survey.select("record_no", *cols)


def survey_rows_query(spark: SparkSession, root: str) -> DataFrame:
    """Survey rows of ``health_survey`` parsed with ``survey_layout``."""
    return survey_rows(read_table(spark, root, "health_survey"),
                       read_table(spark, root, "survey_layout"))


def run_survey_ingest(spark: SparkSession, survey: DataFrame, layout: DataFrame, out_dir: str) -> str:
    """Write the typed survey table."""
    survey_rows(survey, layout).write.mode("overwrite").parquet(out_dir)
    return out_dir


# ---------------------------------------------------------------------------
# Labour-force series
# ---------------------------------------------------------------------------

LABOUR_KEY = ["series_id", "year", "period"]
# Measure codes in characters 19-20 of a series id.
RATE, UNEMPLOYED, EMPLOYED, LABOUR_FORCE = "03", "04", "05", "06"


def labour_values(series: DataFrame) -> DataFrame:
    """Labour values: one row per (series_id, year, period), ids decoded.

    Exact repeats count once: the value is the mean of the distinct non-NULL
    values of the key.  The data are shuffled once by key; both aggregation
    steps reuse that partitioning.
    """
    distinct_values = (series.repartition(*LABOUR_KEY)
                       .groupBy(*LABOUR_KEY, "value")
                       .agg(F.min("footnote_codes").alias("footnote_codes")))
    per_key = distinct_values.groupBy(*LABOUR_KEY).agg(
        F.avg("value").alias("value"), F.min("footnote_codes").alias("footnote_codes"))
    sid = F.col("series_id")
    return per_key.select(
        "series_id",
        F.substring(sid, 1, 18).alias("series_key"),
        F.substring(sid, 4, 15).alias("area_code"),
        F.substring(sid, 19, 2).alias("measure"),
        "year", "period",
        (F.col("period") == "M13").alias("annual"),
        "value", "footnote_codes")


def labour_values_query(spark: SparkSession, root: str) -> DataFrame:
    """Labour values of the ``labour_series`` table under ``root``."""
    return labour_values(read_table(spark, root, "labour_series"))


def run_labour_ingest(spark: SparkSession, series: DataFrame, out_dir: str) -> str:
    """Write labour values partitioned by year."""
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        labour_values(series).write.mode("overwrite").partitionBy("year").parquet(out_dir)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)
    return out_dir


LABOUR_VALUES_SQL = """
SELECT series_id, substr(series_id, 1, 18) AS series_key, substr(series_id, 4, 15) AS area_code,
       substr(series_id, 19, 2) AS measure, year, period, period = 'M13' AS annual,
       avg(DISTINCT value) AS value, min(footnote_codes) AS footnote_codes
FROM labour_series
GROUP BY series_id, year, period
"""


def with_labour(sql: str) -> str:
    """Prefix a statement with the ``labour`` CTE of labour values."""
    return "WITH labour AS (" + LABOUR_VALUES_SQL + ")\n" + sql


# ---------------------------------------------------------------------------
# County wage statistics
# ---------------------------------------------------------------------------

WAGE_CODES = ["area_fips", "own_code", "industry_code", "agglvl_code", "size_code", "qtr"]
WAGE_MEASURES = ["qtrly_estabs", "total_qtrly_wages", "taxable_qtrly_wages",
                 "qtrly_contributions", "avg_wkly_wage", "lq_qtrly_contributions",
                 "lq_total_qtrly_wages", "lq_taxable_qtrly_wages", "lq_avg_wkly_wage"]
WAGE_SCHEMA = ("area_fips string, own_code string, industry_code string, agglvl_code string, "
               "size_code string, year int, qtr string, disclosure_code string, "
               "qtrly_estabs int, total_qtrly_wages double, taxable_qtrly_wages double, "
               "qtrly_contributions double, avg_wkly_wage int, lq_qtrly_contributions double, "
               "lq_total_qtrly_wages double, lq_taxable_qtrly_wages double, "
               "lq_avg_wkly_wage double, oty_total_qtrly_wages_pct_chg double")


def clean_wages(wages: DataFrame) -> DataFrame:
    """Distinct wage rows; suppressed cells (disclosure ``N``) become NULL."""
    suppressed = F.coalesce(F.col("disclosure_code") == "N", F.lit(False))
    distinct = wages.select(*[F.col(c) for c in wages.columns]).distinct()
    return distinct.select(
        *WAGE_CODES[:5], "year", "qtr",
        suppressed.alias("suppressed"),
        *[F.when(~suppressed, F.col(m)).alias(m) for m in WAGE_MEASURES],
        "oty_total_qtrly_wages_pct_chg")


def clean_wages_query(spark: SparkSession, root: str) -> DataFrame:
    """Clean rows of the ``county_wages`` table under ``root``."""
    return clean_wages(read_table(spark, root, "county_wages"))


def read_wage_files(spark: SparkSession, paths, header: bool = True) -> DataFrame:
    """Read delivered wage CSV files with a fixed schema that keeps codes as text."""
    return spark.read.schema(WAGE_SCHEMA).csv(paths, header=header)


def run_wages_ingest(spark: SparkSession, wages: DataFrame, out_dir: str) -> str:
    """Write clean wage rows partitioned by year."""
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        clean_wages(wages).write.mode("overwrite").partitionBy("year").parquet(out_dir)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)
    return out_dir


CLEAN_WAGES_SQL = """
SELECT area_fips, own_code, industry_code, agglvl_code, size_code, year, qtr,
       coalesce(disclosure_code = 'N', false) AS suppressed,
       {measures},
       oty_total_qtrly_wages_pct_chg
FROM (SELECT DISTINCT * FROM county_wages)
""".replace("{measures}", ", ".join(
    f"CASE WHEN coalesce(disclosure_code = 'N', false) THEN NULL ELSE {m} END AS {m}"
    for m in WAGE_MEASURES))


# ---------------------------------------------------------------------------
# Road graph
# ---------------------------------------------------------------------------

def road_graph(links: DataFrame) -> DataFrame:
    """Directed arcs (src, dst) with the shortest length and largest capacity.

    Broken links (NULL or negative length, self-loops) are dropped and two-way
    links give an arc in each direction.
    """
    usable = links.where(F.col("length_km").isNotNull() & (F.col("length_km") >= 0)
                         & (F.col("src") != F.col("dst")))
    forward = usable.select("src", "dst", "length_km", "capacity")
    backward = usable.where(~F.col("oneway")).select(
        F.col("dst").alias("src"), F.col("src").alias("dst"), "length_km", "capacity")
    return (forward.unionByName(backward)
            .groupBy("src", "dst")
            .agg(F.min("length_km").alias("length_km"), F.max("capacity").alias("capacity"),
                 F.count(F.lit(1)).alias("links")))


def road_vertices(graph: DataFrame) -> DataFrame:
    """The vertex ids of a road graph: every id that is a src or a dst."""
    return (graph.select(F.col("src").alias("id"))
            .unionByName(graph.select(F.col("dst").alias("id"))).distinct())


def road_graph_query(spark: SparkSession, root: str) -> DataFrame:
    """The road graph of the ``road_links`` table under ``root``."""
    return road_graph(read_table(spark, root, "road_links"))


def run_road_graph_build(spark: SparkSession, links: DataFrame, out_dir: str) -> dict:
    """Write the edge table and the vertex table of the road graph."""
    edges_path = os.path.join(out_dir, "edges")
    vertices_path = os.path.join(out_dir, "vertices")
    road_graph(links).write.mode("overwrite").parquet(edges_path)
    edges = spark.read.parquet(edges_path)
    road_vertices(edges).write.mode("overwrite").parquet(vertices_path)
    return {"edges": edges_path, "vertices": vertices_path}


ROAD_GRAPH_SQL = """
SELECT src, dst, min(length_km) AS length_km, max(capacity) AS capacity, count(*) AS links
FROM (
  SELECT src, dst, length_km, capacity FROM road_links
  WHERE length_km IS NOT NULL AND length_km >= 0 AND src <> dst
  UNION ALL
  SELECT dst, src, length_km, capacity FROM road_links
  WHERE length_km IS NOT NULL AND length_km >= 0 AND src <> dst AND NOT oneway
)
GROUP BY src, dst
"""


def with_graph(sql: str) -> str:
    """Prefix a statement with the ``graph`` CTE of road arcs."""
    return "WITH graph AS (" + ROAD_GRAPH_SQL + ")\n" + sql
