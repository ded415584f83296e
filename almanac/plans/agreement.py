"""How well clusters found without labels match groups known from elsewhere."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.plans import hourly, labour


def cluster_agreement(spark: SparkSession, root: str) -> DataFrame:
    """County clusters against the election groups, and month clusters against the hurricane season.

    ``share`` is the part of the rows whose cluster number equals the label;
    ``purity`` counts each cluster's most frequent label, so it does not
    depend on how the clusters are numbered.
    """
    counties = labour.segment_and_score(spark, root).select(
        F.lit("counties").alias("study"), "k", "cluster", F.col("rule_label").alias("label"))
    months = hourly.season_clusters(spark, root).select(
        F.lit("months").alias("study"), F.lit(2).alias("k"), "cluster", F.col("season_label").alias("label"))
    sizes = (counties.union(months).groupBy("study", "k", "cluster", "label").agg(F.count("*").alias("n"))
             .groupBy("study", "k", "cluster")
             .agg(F.sum("n").alias("size"), F.max("n").alias("most"),
                  F.sum(F.when(F.col("cluster") == F.col("label"), F.col("n")).otherwise(0)).alias("equal")))
    return sizes.groupBy("study", "k").agg(
        F.sum("size").alias("clustered"), (F.sum("equal") / F.sum("size")).alias("share"),
        (F.sum("most") / F.sum("size")).alias("purity"))
