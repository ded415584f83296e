"""Exact quantiles of groups of any size.

A quantile is the value at a certain place of the sorted group.  Instead of
sorting, each pass counts the values in equal slices of the range that still
may hold the place, and goes on with one slice, until few values are left.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from almanac.operators.graph import cut_lineage, union_all

#: Slices per pass, and how many values may be sorted in one place at last.
SLICES = 1024
FEW = 10_000


def values_at(df: DataFrame, by: Sequence[str], value: str, places: Callable[[Column], list[Column]]) -> DataFrame:
    """(by, count, low, high, at): count and extremes of each group, and a map from place to value.

    ``places`` gives the wanted places, counted from 0 in ascending order,
    from the number of values.  Values must be finite numbers; NULL keys are a
    group.
    """
    by = list(by)
    rows = df.select(F.struct(*by).alias("key"), F.col(value).cast("double").alias("value"))
    groups = cut_lineage(rows.groupBy("key").agg(F.count("*").alias("count"), F.min("value").alias("low"),
                                                 F.max("value").alias("high")))
    ranges = groups.select("key", "low", "high", F.col("count").alias("inside"), F.lit(0).cast("long").alias("below"),
                           F.array_distinct(F.array(*[p.cast("long") for p in places(F.col("count"))])).alias("places"))
    found = []
    while True:
        ranges = cut_lineage(ranges)
        small = (F.col("inside") <= FEW) & (F.col("low") < F.col("high"))
        found.append(ranges.where("low = high").select("key", F.explode("places").alias("place"), F.col("low").alias("value")))
        held = rows.join(ranges.where(small), "key").where(F.col("value").between(F.col("low"), F.col("high")))
        lists = held.groupBy("key", "low", "below", "places").agg(F.sort_array(F.collect_list("value")).alias("values"))
        found.append(lists.select("key", "below", "values", F.explode("places").alias("place")).select(
            "key", "place", F.get("values", (F.col("place") - F.col("below")).cast("int")).alias("value")))
        wide = ranges.where(~small & (F.col("low") < F.col("high")))
        if wide.isEmpty():
            break
        # Halves first: the width of the range itself may be beyond the largest number.
        share = (F.col("value") / 2 - F.col("low") / 2) / (F.col("high") / 2 - F.col("low") / 2)
        part = F.least(F.floor(share * SLICES), F.lit(SLICES - 1))
        slices = (rows.join(wide, "key").where(F.col("value").between(F.col("low"), F.col("high")))
                  .groupBy("key", F.col("low").alias("from"), "below", "places", part.alias("part"))
                  .agg(F.count("*").alias("inside"), F.min("value").alias("low"), F.max("value").alias("high")))
        before = F.sum("inside").over(Window.partitionBy("key", "from").orderBy("part")) - F.col("inside")
        slices = slices.withColumn("below", F.col("below") + before)
        ranges = slices.withColumn("places", F.filter("places", lambda p: (p >= F.col("below")) & (
            p < F.col("below") + F.col("inside")))).where(F.size("places") > 0).select(ranges.columns)
    at = union_all(found).groupBy("key").agg(F.map_from_entries(F.collect_set(F.struct("place", "value"))).alias("at"))
    return groups.join(at, groups["key"].eqNullSafe(at["key"])).select(
        *[groups["key"][c].alias(c) for c in by], "count", "low", "high", "at")


def interpolated(at: Column, place: Column) -> Column:
    """The value at a place that may lie between two whole ones."""
    low = F.element_at(at, F.floor(place).cast("long"))
    return low + (F.element_at(at, F.ceil(place).cast("long")) - low) * (place - F.floor(place))
