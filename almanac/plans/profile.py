"""Profile of delivered tables before any cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.operators.relational import stack
from almanac.tables import read_table

SOURCES = ("daily_obs", "stations", "hourly_weather", "labour_series", "lau_areas", "zip_codes", "county_votes",
           "survey_layout", "health_survey", "road_links", "gdp_wide", "county_wages", "delivery_orders")


def profile(table: DataFrame, name: str) -> DataFrame:
    """(table_name, column_name, position, rows, nulls, distinct_values) for every column.

    Values are counted per column first, so a column's many equal values are
    added up where they lie and no task holds a set of all different ones.
    """
    columns = table.columns
    kinds = {c: table.schema[c].dataType.typeName() for c in columns}
    # Text tells all other values apart; adding 0.0 makes -0.0 the same as 0.0.
    texts = [(F.col(f"`{c}`") + 0.0 if kinds[c] in ("double", "float") else F.col(f"`{c}`")).cast("string") for c in columns]
    values = table.select(F.posexplode(F.array(*texts)).alias("at", "value")).groupBy("at", "value").agg(F.count("*").alias("n"))
    found = values.groupBy("at").agg(F.sum("n").alias("rows"), F.sum(F.when(F.col("value").isNull(), F.col("n"))).alias("nulls"),
                                     F.count("value").alias("distinct_values"))
    named = table.sparkSession.createDataFrame([(i, c) for i, c in enumerate(columns)], "at int, column_name string")
    return named.join(found, "at", "left").select(
        F.lit(name).alias("table_name"), "column_name", (F.col("at") + 1).alias("position"),
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("rows", "nulls", "distinct_values")])


def source_profile(spark: SparkSession, root: str) -> DataFrame:
    """Rows, missing values and different values of every column of the source tables."""
    return stack([profile(read_table(spark, root, name), name) for name in SOURCES])
