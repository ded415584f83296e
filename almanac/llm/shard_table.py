"""Placement of rows on shards by a lookup table that the shards fill in turns.

Every shard has its own order in which it prefers the slots of a table of
prime size.  The shards take turns; each claims the first free slot of its
order.  All get equally many slots, give or take one, and when a shard joins
or leaves, few other slots change hands (Eisenbud et al., 2016).

The table depends on nothing but the shards' names and its size, so it is made
once, like a constant.  Placing a row hashes its key to a slot and looks up
the slot in the broadcast table.
"""

from __future__ import annotations

import zlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.tables import read_table

#: Prime, and over a hundred times the usual number of shards, which keeps shares within one percent.
TABLE_SIZE = 65_537
SHARDS = tuple(f"shard-{i:03d}" for i in range(64))


def fill_table(shards: Sequence[str], size: int = TABLE_SIZE) -> list[int]:
    """Index of the shard that owns each slot; ``size`` must be prime and at least the number of shards."""
    if not shards or len(set(shards)) < len(shards) or len(shards) > size:
        raise ValueError("shard names must be distinct, and neither none nor more than slots")
    if size < 2 or any(size % d == 0 for d in range(2, int(size**0.5) + 1)):
        raise ValueError("the table size must be prime")
    place = [zlib.crc32(f"place {name}".encode()) % size for name in shards]
    stride = [zlib.crc32(f"stride {name}".encode()) % (size - 1) + 1 for name in shards]
    owner = [-1] * size
    for turn in range(size):
        shard = turn % len(shards)
        while owner[place[shard]] >= 0:
            place[shard] = (place[shard] + stride[shard]) % size
        owner[place[shard]] = shard
    return owner


def assign_shards(rows: DataFrame, keys: Sequence[str], shards: Sequence[str] = SHARDS,
                  size: int = TABLE_SIZE) -> DataFrame:
    """Add ``slot`` and ``shard`` to every row; rows with equal keys share a shard.

    Null keys are a value like any other.  Columns already called ``slot`` or
    ``shard`` are replaced.
    """
    table = rows.sparkSession.createDataFrame(
        [(slot, shards[owner]) for slot, owner in enumerate(fill_table(shards, size))], "slot int, shard string")
    placed = rows.drop("shard").withColumn("slot", F.pmod(F.xxhash64(*keys), F.lit(size)).cast("int"))
    # The table has ``size`` short rows, whatever the data.
    return placed.join(F.broadcast(table), "slot").select(*[c for c in placed.columns if c != "slot"], "slot", "shard")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard of every document among 64, by its id."""
    return assign_shards(read_table(spark, data_dir, "documents").select("doc_id"), ["doc_id"])
