"""Matrices as tables of entries (i, j, v); an absent entry counts as nothing.

Every operation is a grouping or a join on the entries, so a matrix may have
more rows and columns than fit any machine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def entries(df: DataFrame, row: str, col: str, value: str) -> DataFrame:
    """The non-NULL values of a long table as a matrix."""
    return df.select(F.col(row).alias("i"), F.col(col).alias("j"), F.col(value).alias("v")).where("v is not null")


def scale(a: DataFrame, factor: float) -> DataFrame:
    """Every entry times ``factor``."""
    return a.select("i", "j", (F.col("v") * factor).alias("v"))


def add(a: DataFrame, b: DataFrame) -> DataFrame:
    """Entry-by-entry sum, with an entry wherever either matrix has one."""
    return a.unionByName(b).groupBy("i", "j").agg(F.sum("v").alias("v"))


def subtract(a: DataFrame, b: DataFrame) -> DataFrame:
    """Entry-by-entry difference."""
    return add(a, scale(b, -1.0))


def transpose(a: DataFrame) -> DataFrame:
    """Rows as columns."""
    return a.select(F.col("j").alias("i"), F.col("i").alias("j"), "v")


def multiply(a: DataFrame, b: DataFrame, parts: int = 1) -> DataFrame:
    """Matrix product as (i, j, v, terms), where ``terms`` counts the products in each sum.

    Entries meet on a's column and b's row.  Where these are few, ``parts``
    splits each into so many tasks: a's rows are divided among them and b's
    entries copied to each.
    """
    left = a.select("i", F.col("j").alias("k"), F.col("v").alias("x"), F.pmod(F.xxhash64("i"), F.lit(parts)).alias("part"))
    right = b.select(F.col("i").alias("k"), "j", F.col("v").alias("y"),
                     F.explode(F.sequence(F.lit(0), F.lit(parts - 1)).cast("array<long>")).alias("part"))
    return (left.join(right, ["k", "part"]).groupBy("i", "j")
            .agg(F.sum(F.col("x") * F.col("y")).alias("v"), F.count("*").cast("int").alias("terms")))
