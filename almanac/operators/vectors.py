"""Arithmetic on array columns of numbers.

The functions take and return Columns, so vectors stay in the plan as plain
arrays.  Two vectors of different length have NULL where the shorter ends.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def add(a: Column, b: Column) -> Column:
    """Element-by-element sum."""
    return F.zip_with(a, b, lambda x, y: x + y)


def subtract(a: Column, b: Column) -> Column:
    """Element-by-element difference."""
    return F.zip_with(a, b, lambda x, y: x - y)


def scale(a: Column, factor: Column | float) -> Column:
    """Every element times ``factor``."""
    return F.transform(a, lambda x: x * factor)


def distance(a: Column, b: Column) -> Column:
    """Euclidean distance."""
    return F.sqrt(F.aggregate(subtract(a, b), F.lit(0.0), lambda total, d: total + d * d))


def is_close(a: Column, b: Column, tolerance: float = 1e-8) -> Column:
    """Whether every pair of elements differs by at most ``tolerance``."""
    return F.forall(subtract(a, b), lambda d: F.abs(d) <= tolerance)


def is_usable(a: Column) -> Column:
    """Whether a vector is present, not empty, and holds finite numbers only."""
    finite = F.forall(a, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(a) > 0) & finite, F.lit(False))


def mean_vectors(df: DataFrame, by: list[str], vector: str) -> DataFrame:
    """The element-by-element mean of each group's vectors, as (by, ``vector``).

    Vectors of a group must have one length.  Elements are averaged one by
    one with partial sums, so a group of any size is spread over tasks.
    """
    means = df.select(*by, F.posexplode(vector).alias("at", "x")).groupBy(*by, "at").agg(F.avg("x").alias("x"))
    return means.groupBy(*by).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("at", "x"))), lambda e: e["x"]).alias(vector))
