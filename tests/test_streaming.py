"""Streaming jobs on small hand-built topics: lateness, restarts and live heartbeats."""

from __future__ import annotations

import datetime as dt
import json
import os
import time

from pyspark.sql import functions as F

from tickweave import schemas
from tickweave.operators import bars as bar_ops
from tickweave.operators import ticks as tick_ops
from tickweave.sources import tables
from tickweave.streaming import jobs

BASE = 1_685_338_200  # whole epoch second used as time zero


def tick_value(second: float, serial: int, size: int = 1, price: float = 10.0) -> str:
    """A tick message made up for the test."""
    return json.dumps({"symbol": "2330", "type": "EQUITY", "price": price, "size": size,
                       "volume": serial * 10, "time": int((BASE + second) * 1_000_000),
                       "serial": serial, "yesterday_price": 9.5})


def land(spark, folder: str, batches) -> None:
    """Write each batch of (offset, value) records as its own file, in arrival order."""
    os.makedirs(folder, exist_ok=True)
    for i, records in enumerate(batches):
        rows = [(off, 0, dt.datetime(2023, 5, 29, 5, 30, 0), None, value, "test")
                for off, value in records]
        part = os.path.join(folder, f"batch-{i:03d}")
        spark.createDataFrame(rows, schemas.TICK_LOG).coalesce(1).write.parquet(part)
        for name in os.listdir(part):
            if name.endswith(".parquet"):
                src = os.path.join(part, name)
                dst = os.path.join(folder, f"{i:03d}-{name}")
                with open(src, "rb") as fin, open(dst, "wb") as fout:
                    fout.write(fin.read())
                os.utime(dst, (1e9 + i, 1e9 + i))


def run_bars(spark, folder, out, ckpt, lateness):
    stream = tables.stream_table(spark, folder, schemas.TICK_LOG, max_files=1)
    for q in jobs.start_tick_bars(stream, out, ckpt, lateness=lateness,
                                  trigger={"availableNow": True}):
        q.awaitTermination()
        assert q.exception() is None
    return jobs.read_batches(spark, os.path.join(out, "bars"))


def seconds(df):
    return sorted(int((r["start"] - dt.datetime(1970, 1, 1)).total_seconds()) - BASE
                  for r in df.select("start").collect())


def test_watermark_drops_only_late_ticks(spark, scratch_dir):
    batches = [[(0, tick_value(0, 1))], [(1, tick_value(100, 2))], [(2, tick_value(101, 3))],
               [(3, tick_value(1, 4)), (4, tick_value(80, 5))], [(5, tick_value(200, 6))]]
    src = os.path.join(scratch_dir, "src")
    land(spark, src, batches)
    bars = run_bars(spark, src, os.path.join(scratch_dir, "out"),
                    os.path.join(scratch_dir, "ckpt"), "30 seconds")
    # Second 1 arrives after the watermark passed it; second 200 stays open.
    assert seconds(bars) == [0, 80, 100, 101]
    assert bars.where("real_data_count <> 1").count() == 0


def test_stream_equals_batch_and_restart_adds_no_duplicates(spark, scratch_dir):
    records = [(i, tick_value(i * 0.4, i + 1, size=i % 3)) for i in range(40)]
    # Deliberately corrupted records, made up for the test: a non-numeric time, cut-off text.
    records.append((40, '{"symbol": "2330", "type": "EQUITY", "time": "--"}'))
    records.append((41, "{truncated"))
    records.append((3, records[3][1]))            # the same record landed twice
    src = os.path.join(scratch_dir, "src")
    chunks = [records[i:i + 10] for i in range(0, len(records), 10)]
    chunks.append([(10**6, tick_value(5000, 99))])   # far-future tick closes every window
    land(spark, src, chunks[:2])
    out, ckpt = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ckpt")
    run_bars(spark, src, out, ckpt, "10 minutes")
    land(spark, os.path.join(scratch_dir, "rest"), chunks[2:])
    for name in sorted(os.listdir(os.path.join(scratch_dir, "rest"))):
        if name.endswith(".parquet"):
            path = os.path.join(scratch_dir, "rest", name)
            target = os.path.join(src, "late-" + name)
            with open(path, "rb") as fin, open(target, "wb") as fout:
                fout.write(fin.read())
            os.utime(target, (2e9 + len(os.listdir(src)),) * 2)
    streamed = run_bars(spark, src, out, ckpt, "10 minutes").drop("current_time")

    rows = [(off, 0, dt.datetime(2023, 5, 29, 5, 30, 0), None, v, "test")
            for chunk in chunks[:-1] for off, v in chunk]
    log = spark.createDataFrame(rows, schemas.TICK_LOG)
    batch = bar_ops.vwap_bars(tick_ops.tick_records(log),
                              record_keys=tick_ops.RECORD_KEYS).drop("current_time")
    assert streamed.count() == batch.count()
    assert streamed.exceptAll(batch).count() == 0
    rejects = spark.read.parquet(os.path.join(out, "rejects"))
    assert sorted(r["reason"] for r in rejects.collect()) == ["bad_time", "not_json"]


def test_live_heartbeats_cover_the_watchlist(spark):
    watchlist = spark.createDataFrame([("2330", 0), ("0050", 1)], "symbol string, partition_no int")
    stream = jobs.live_heartbeat_stream(spark, watchlist)
    q = (stream.writeStream.format("memory").queryName("live_beats")
         .trigger(processingTime="1 second").start())
    try:
        deadline = time.time() + 60
        while time.time() < deadline and spark.table("live_beats").count() < 4:
            time.sleep(1)
    finally:
        q.stop()
    beats = spark.table("live_beats")
    assert {r["symbol"] for r in beats.select("symbol").distinct().collect()} == {"2330", "0050"}
    assert beats.where(F.col("type") != "heartbeat").count() == 0
    per_second = beats.groupBy("event_time").agg(F.count(F.lit(1)).alias("n")).collect()
    assert all(r["n"] == 2 for r in per_second)
