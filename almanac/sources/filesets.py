"""Tables whose current data files are listed, so that a change rewrites only some of them.

A table is a folder of Parquet files and a ``_versions`` folder with one list
of files per version.  A change writes new files and then a new list; the
files that it replaces stay, so running reads finish and older versions can
still be read.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _versions(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.schema("version int, file string").json(os.path.join(table, "_versions", "*"))


def current_version(spark: SparkSession, table: str) -> int:
    return _versions(spark, table).agg(F.max("version")).first()[0]


def current_files(spark: SparkSession, table: str, version: int | None = None) -> list[str]:
    """The data files of a version, the latest by default; names only, one for each file."""
    version = current_version(spark, table) if version is None else version
    return [r.file for r in _versions(spark, table).where(F.col("version") == version).select("file").orderBy("file").collect()]


def _add_version(spark: SparkSession, table: str, version: int, files: list[str]) -> None:
    rows = spark.createDataFrame([(version, f) for f in files] or [(version, None)], "version int, file string")
    rows.coalesce(1).write.mode("errorifexists").json(os.path.join(table, "_versions", f"{version:06d}"))


def _files_of(rows: DataFrame) -> list[str]:
    """The data files that hold the rows."""
    return sorted(r.file for r in rows.select(F.col("_metadata.file_path").alias("file")).distinct().collect())


def _write_files(rows: DataFrame, folder: str) -> list[str]:
    rows.write.mode("errorifexists").parquet(folder)
    return _files_of(rows.sparkSession.read.schema(rows.schema).parquet(folder))


def create_table(rows: DataFrame, table: str) -> None:
    """Write ``rows`` as the first version of a new table."""
    _add_version(rows.sparkSession, table, 0, _write_files(rows, os.path.join(table, "data-000000")))


def read_files(spark: SparkSession, table: str, version: int | None = None) -> DataFrame:
    """The rows of a version, the latest by default."""
    schema = spark.read.parquet(os.path.join(table, "data-000000")).schema
    files = [f for f in current_files(spark, table, version) if f]
    return spark.read.schema(schema).parquet(*files) if files else spark.createDataFrame([], schema)


def delete_where(spark: SparkSession, table: str, condition: Column) -> int:
    """Delete the rows that meet the condition; returns how many data files were rewritten.

    Only files with such rows are read in full and replaced.  Rows for which
    the condition is NULL stay.  Without such rows nothing is written, so a
    second run changes nothing.
    """
    hit = set(_files_of(read_files(spark, table).where(condition))) if any(current_files(spark, table)) else set()
    if not hit:
        return 0
    version = current_version(spark, table) + 1
    schema = read_files(spark, table).schema
    left = spark.read.schema(schema).parquet(*sorted(hit)).where(~F.coalesce(condition, F.lit(False)))
    kept = [f for f in current_files(spark, table) if f not in hit]
    _add_version(spark, table, version, kept + _write_files(left, os.path.join(table, f"data-{version:06d}")))
    return len(hit)
