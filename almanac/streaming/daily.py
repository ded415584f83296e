"""Continuously maintained daily station summary from streamed deliveries.

Deliveries are read as a Structured Streaming source.  The correction rule
(latest ``received_at`` wins, then the larger value, then the smallest flags)
is a ``min`` over a struct, which is commutative and associative: the order
in which deliveries arrive does not matter, a repeated delivery changes
nothing and a late one is merged whenever it comes.  So no state is kept in
the stream: each batch is reduced to one row per station and day and merged
into the summary table (``streaming.batches``).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.functions.dates import compact_date
from almanac.plans.ingest import with_valid
from almanac.session import scratch_path
from almanac.streaming.batches import merged_rows, run_merging_stream
from almanac.tables import stream_path

DAILY_OBS_SCHEMA = ("station_id string, obs_date int, element string, value int, m_flag string, "
                    "q_flag string, s_flag string, obs_time string, source_file string, "
                    "received_at timestamp_ntz")
SUMMARY_ELEMENTS = ["TMAX", "TMIN", "PRCP"]


def _rule():
    return F.struct(
        (-F.expr("timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', received_at)"))
        .alias("neg_received"),
        (-F.col("value").cast("long")).alias("neg_value"),
        "m_flag", "s_flag", "obs_time", "source_file", "q_flag", "received_at", "value")


PICKS = [element.lower() for element in SUMMARY_ELEMENTS]


def _batch_summary(batch: DataFrame) -> DataFrame:
    """For every station and day of a batch, the delivery that counts for each element."""
    return (batch.where(F.col("element").isin(SUMMARY_ELEMENTS)).groupBy("station_id", "obs_date")
            .agg(*[F.min(F.when(F.col("element") == e, _rule())).alias(p) for e, p in zip(SUMMARY_ELEMENTS, PICKS, strict=True)]))


def _merge(rows: DataFrame) -> DataFrame:
    return rows.groupBy("station_id", "obs_date").agg(*[F.min(p).alias(p) for p in PICKS])


def run_daily_summary_stream(spark: SparkSession, source: str, sink: str, checkpoint: str,
                             max_files_per_trigger: int | None = None, pattern: str = "*.parquet") -> None:
    """Merge every available delivery file under ``source`` (matching ``pattern``) into the sink.

    Runs until the source is drained (``availableNow``) and can be started
    again with the same ``checkpoint`` to pick up new files without loss or
    double counting.
    """
    run_merging_stream(spark, source, DAILY_OBS_SCHEMA, sink, checkpoint, _batch_summary, _merge, max_files_per_trigger, pattern)


def summary_from_sink(spark: SparkSession, sink: str) -> DataFrame:
    """One row per station and day that has a valid reading: the readings and when the last of them came."""
    def valid(pick: str, field: str):
        p = F.col(pick)
        return F.when((p["value"] != -9999) & p["q_flag"].isNull(), p[field])

    return merged_rows(spark, sink, _merge).select(
        "station_id", compact_date("obs_date").alias("obs_date"), *[valid(p, "value").alias(p) for p in PICKS],
        F.greatest(*[valid(p, "received_at") for p in PICKS]).alias("updated_at"),
    ).where(F.col("obs_date").isNotNull() & F.coalesce(*PICKS).isNotNull())


def stream_station_daily_summary(spark: SparkSession, root: str) -> DataFrame:
    """Stream the ``daily_obs`` deliveries under ``root`` into a fresh summary and return it."""
    base = scratch_path(spark, "daily-summary")
    sink, checkpoint = os.path.join(base, "sink"), os.path.join(base, "checkpoint")
    run_daily_summary_stream(spark, stream_path(root, "daily_obs"), sink, checkpoint)
    return summary_from_sink(spark, sink)


STREAM_STATION_DAILY_SUMMARY_SQL = with_valid("""
SELECT station_id, obs_date,
       max(CASE WHEN element = 'TMAX' THEN value END) AS tmax,
       max(CASE WHEN element = 'TMIN' THEN value END) AS tmin,
       max(CASE WHEN element = 'PRCP' THEN value END) AS prcp,
       max(received_at) AS updated_at
FROM valid WHERE element IN ('TMAX', 'TMIN', 'PRCP') GROUP BY station_id, obs_date
""")
