"""Streaming summaries equal their batch definitions and survive a restart."""

from __future__ import annotations

import os
import shutil
import tempfile

from almanac.streaming import daily
from oracle import assert_same


def test_daily_summary_matches_batch(spark, small):
    assert_same(daily.stream_station_daily_summary(spark, small), daily.STREAM_STATION_DAILY_SUMMARY_SQL, small)


def test_restart_neither_loses_nor_doubles(spark, small):
    base = tempfile.mkdtemp(prefix="stream-test-")
    source = os.path.join(base, "in")
    os.makedirs(source)
    raw = spark.read.parquet(os.path.join(small, "daily_obs.parquet"))
    first, second = raw.randomSplit([0.5, 0.5], seed=1)
    first.write.parquet(os.path.join(source, "part1"))
    sink, ckpt = os.path.join(base, "sink"), os.path.join(base, "ckpt")
    flat = os.path.join(base, "flat")
    os.makedirs(flat)
    for name in ("part1",):
        for f in os.listdir(os.path.join(source, name)):
            if f.endswith(".parquet"):
                shutil.copy(os.path.join(source, name, f), os.path.join(flat, f"{name}-{f}"))
    daily.run_daily_summary_stream(spark, flat, sink, ckpt)
    # a second delivery arrives; the same checkpoint resumes
    second.write.parquet(os.path.join(source, "part2"))
    for f in os.listdir(os.path.join(source, "part2")):
        if f.endswith(".parquet"):
            shutil.copy(os.path.join(source, "part2", f), os.path.join(flat, f"part2-{f}"))
    daily.run_daily_summary_stream(spark, flat, sink, ckpt)
    daily.run_daily_summary_stream(spark, flat, sink, ckpt)
    assert_same(daily.summary_from_sink(spark, sink), daily.STREAM_STATION_DAILY_SUMMARY_SQL, small)


def test_batches_do_not_rewrite_the_table(spark, small, tmp_path):
    """Ten deliveries of other days: the last one writes its own rows, and the eighth takes in those before it."""
    raw = spark.read.parquet(f"{small}/daily_obs.parquet").where("element = 'TMAX'").limit(400).toPandas()
    for i in range(10):
        part = raw.assign(station_id=[f"{s}-{i}" for s in raw["station_id"]])
        part["received_at"] = part["received_at"].astype("datetime64[us]")
        (tmp_path / "in").mkdir(exist_ok=True)
        part.to_parquet(tmp_path / "in" / f"{i}.parquet", index=False)
    sink = str(tmp_path / "sink")
    daily.run_daily_summary_stream(spark, str(tmp_path / "in"), sink, str(tmp_path / "ckpt"), max_files_per_trigger=1)
    rows = {r.batch_id: r["count"] for r in spark.read.parquet(sink).groupBy("batch_id").count().collect()}
    days = len(raw[["station_id", "obs_date"]].drop_duplicates())
    assert rows == {7: 8 * days, 8: days, 9: days}
    assert daily.summary_from_sink(spark, sink).count() == 10 * days - 10 * len(
        raw[(raw["value"] == -9999) | raw["q_flag"].notna()][["station_id", "obs_date"]].drop_duplicates())
