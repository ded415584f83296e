"""Named views and SQL over them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def sql(spark: SparkSession, text: str, **views: DataFrame) -> DataFrame:
    """Register each DataFrame as a temporary view under its keyword name, then run ``text``.

    Views may be stacked: a later call can name the result of an earlier one.
    """
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(text)
