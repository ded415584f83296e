"""County places: single-linkage clustering of county centroids and its cuts.

County centroids are the mean zip-code coordinates of each (state, county)
in the continental states (``labour.county_centroids``); a point's key is
``state|county``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from almanac.operators import geo
from almanac.operators.graph import connected_components, cut_lineage
from almanac.plans.labour import county_centroids


def _points(spark: SparkSession, root: str) -> DataFrame:
    c = county_centroids(spark, root)
    return c.select(F.concat_ws("|", "state", "county").alias("id"), F.col("latitude").alias("x"),
                    F.col("longitude").alias("y"))


def county_linkage(spark: SparkSession, root: str) -> DataFrame:
    """Single-linkage merges of county centroids with their heights, in merge order.

    Single linkage merges along the edges of the minimum spanning tree in
    order of (distance, key_a, key_b); the tree comes from Boruvka rounds over
    a quadtree, so no all-pairs distance table is built.
    """
    tree = geo.euclidean_mst(_points(spark, root))
    w = Window.orderBy("distance", "a", "b")
    return tree.select(F.col("a").alias("key_a"), F.col("b").alias("key_b"), F.col("distance").alias("height"),
                       F.row_number().over(w).cast("long").alias("merge_order"))


def county_clusters_cut(spark: SparkSession, root: str, k: int = 8) -> DataFrame:
    """Cut the linkage tree into k clusters: each county's cluster (smallest key) and centre."""
    points = cut_lineage(_points(spark, root))
    merges = county_linkage(spark, root)
    total = merges.count()
    kept = merges.where(F.col("merge_order") <= total - (k - 1))
    labels = connected_components(points.select("id"),
                                  kept.select(F.col("key_a").alias("src"), F.col("key_b").alias("dst")))
    tagged = points.join(labels, "id")
    centres = tagged.groupBy("component").agg(F.count(F.lit(1)).alias("size"),
                                              F.avg("x").alias("centre_latitude"),
                                              F.avg("y").alias("centre_longitude"))
    return tagged.join(centres, "component").select(
        F.col("id").alias("key"), F.col("component").alias("cluster"), "size", "centre_latitude",
        "centre_longitude")
