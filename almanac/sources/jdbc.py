"""The operational SQL table: filtered reads, generated appends, deletes.

All functions take a JDBC ``url`` and connection ``properties`` from the
caller; nothing here holds a login.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.operators.ml import unit_hash


def read_table(spark: SparkSession, url: str, table: str, columns: Sequence[str] | None = None,
               where: str | Column | None = None, properties: dict | None = None,
               partition_column: str | None = None, lower: int | None = None, upper: int | None = None,
               partitions: int = 1) -> DataFrame:
    """A projected, filtered read; the projection and filter are pushed into the database query.

    With a numeric ``partition_column`` and bounds, the read is split into
    ``partitions`` parallel range queries.
    """
    props = dict(properties or {})
    if partition_column is not None:
        df = spark.read.jdbc(url, table, column=partition_column, lowerBound=lower, upperBound=upper,
                             numPartitions=partitions, properties=props)
    else:
        df = spark.read.jdbc(url, table, properties=props)
    if where is not None:
        df = df.where(where)
    return df.select(*columns) if columns else df


def accepted_applicants(spark: SparkSession, url: str, properties: dict | None = None,
                        table: str = "users") -> DataFrame:
    """Names and e-mail addresses of accepted applicants (accepted = 'Y')."""
    return read_table(spark, url, table, ["full_name", "email"], F.col("accepted") == "Y", properties)


def generated_applicants(spark: SparkSession, n: int, start_id: int = 1, seed: int = 7,
                         university: str = "Test University") -> DataFrame:
    """n test applicants with templated names and a random, seeded Y/N accepted flag.

    The flag is a hash of the id and the seed, so the same call always makes
    the same rows on any partitioning.
    """
    ids = spark.range(start_id, start_id + n)
    name = F.concat(F.lit("Person-"), F.col("id").cast("string"))
    return ids.select(
        F.col("id"), name.alias("full_name"),
        F.concat(F.lower(name), F.lit("@example.org")).alias("email"),
        F.lit(university).alias("university"),
        F.when(unit_hash(seed, "id") < 0.5, F.lit("Y")).otherwise(F.lit("N")).alias("accepted"))


def append_rows(df: DataFrame, url: str, table: str, properties: dict | None = None) -> None:
    """Insert the rows of ``df`` into the database table."""
    df.write.jdbc(url, table, mode="append", properties=dict(properties or {}))


def delete_where(df: DataFrame, predicate: Column) -> DataFrame:
    """The rows that survive deleting where ``predicate`` holds.

    A row whose predicate is NULL stays, as in SQL ``DELETE``.  Write the
    result to a new location (Parquet tables do not support ``DELETE``).
    """
    return df.where(~F.coalesce(predicate, F.lit(False)))


def test_rows(col: str = "full_name") -> Column:
    """The predicate of generated test rows: names like 'Person-%'."""
    return F.col(col).like("Person-%")
