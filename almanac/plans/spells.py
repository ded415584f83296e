"""Spells of hot days: how often, how long and how severe, per state and year."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from almanac.plans.ingest import readings, with_valid
from almanac.sources.views import sql
from almanac.tables import read_table


def hot_spells(spark: SparkSession, root: str, celsius: float = 30.0, days: int = 2) -> DataFrame:
    """(state, year, spells, stations, hot_days, longest, hottest) of hot spells, by the year in which they began.

    A spell is a longest run of at least ``days`` calendar days in a row on
    which a station's valid high reached ``celsius``; a day without a reading
    ends it.  ``hot_days`` and ``longest`` count days, ``hottest`` is in degrees
    Celsius.  Readings of stations that the station list lacks, or lists without
    a state, come under a NULL state.
    """
    highs = readings(spark, root, elements=["TMAX"]).select("station_id", "obs_date", "value")
    # Days in a row keep the same distance from their number among the station's hot days.
    spells = sql(spark, f"""
        SELECT station_id, min(obs_date) AS first_day, count(*) AS days, max(value) AS peak
        FROM (SELECT *, date_sub(obs_date, row_number() OVER (PARTITION BY station_id ORDER BY obs_date)) AS run
              FROM spell_highs WHERE value >= {celsius * 10})
        GROUP BY station_id, run
        HAVING count(*) >= {days}""", spell_highs=highs)
    return sql(spark, """
        SELECT state, year(first_day) AS year, count(*) AS spells, count(DISTINCT station_id) AS stations,
               sum(days) AS hot_days, max(days) AS longest, max(peak) / 10 AS hottest
        FROM station_spells LEFT JOIN (SELECT station_id, min(state) AS state FROM spell_stations GROUP BY station_id)
             USING (station_id)
        GROUP BY ALL""", station_spells=spells, spell_stations=read_table(spark, root, "stations"))


HOT_SPELLS_SQL = with_valid("""
SELECT state, year(first_day) AS year, count(*) AS spells, count(DISTINCT station_id) AS stations,
       sum(days)::BIGINT AS hot_days, max(days) AS longest, max(peak) / 10.0 AS hottest
FROM (SELECT station_id, run, min(obs_date) AS first_day, count(*) AS days, max(value) AS peak
      FROM (SELECT *, sum(begins) OVER (PARTITION BY station_id ORDER BY obs_date) AS run
            FROM (SELECT station_id, obs_date, value,
                         CASE WHEN obs_date - lag(obs_date) OVER (PARTITION BY station_id ORDER BY obs_date) = 1
                              THEN 0 ELSE 1 END AS begins
                  FROM valid WHERE element = 'TMAX' AND value >= 300))
      GROUP BY station_id, run HAVING count(*) >= 2)
LEFT JOIN (SELECT station_id, min(state) AS state FROM stations GROUP BY station_id) USING (station_id)
GROUP BY ALL
""")
