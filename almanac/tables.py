"""Access to the delivered tables, stored one Parquet dataset per name."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<root>/<name>.parquet``.

    Parquet keeps column pruning and filter push-down available to every
    plan built on top of the returned DataFrame.
    """
    return spark.read.parquet(os.path.join(root, f"{name}.parquet"))


def stream_path(root: str, name: str) -> str:
    """The path from which a stream reads table ``name``, be it one file or a folder of part files.

    The last letter stands in brackets because a stream takes a single file
    only where a pattern names it.
    """
    return os.path.join(root, f"{name}.parque[t]")
