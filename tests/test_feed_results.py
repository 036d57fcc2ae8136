"""Closing prices and the merged chart feed. All records here are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
from tickweave.sources.tables import stream_table
from tickweave.streaming import jobs

OPEN = 1_772_413_200_000_000  # 2026-03-02 09:00 +08:00
DAY = dt.date(2026, 3, 2)


def line(symbol, second, serial, price, **fields):
    data = {"symbol": symbol, "type": "EQUITY", "price": price, "size": 1, "serial": serial,
            "time": OPEN + second * 1_000_000} | fields
    return json.dumps({"event": "data", "data": data, "id": "c", "channel": "trades"})


def test_merged_feed_is_one_message_stream_keyed_by_symbol(spark, scratch_dir):
    now = dt.datetime(2026, 3, 2, 1)
    values = [json.dumps({"type": "per_sec_data", "symbol": "0050"}), "{cut",
              json.dumps({"type": "MA_data", "symbol": "2330"})]
    columns = "offset long, partition int, ingest_time timestamp, key string, value string"
    for name, rows in (("bars", values[:2]), ("averages", values[2:])):
        spark.createDataFrame([(k, 0, now, "k", value) for k, value in enumerate(rows)],
                              columns).write.parquet(f"{scratch_dir}/{name}")
    schema = spark.read.parquet(f"{scratch_dir}/bars").schema
    out = f"{scratch_dir}/out"
    for _ in range(2):  # the second start finds nothing new
        jobs.start_merged_feed(*[stream_table(spark, f"{scratch_dir}/{name}", schema)
                                 for name in ("bars", "averages")],
                               out, f"{scratch_dir}/progress",
                               trigger={"availableNow": True}).awaitTermination()
    messages = jobs.read_batches(spark, f"{out}/messages").select("key", "value").collect()
    assert sorted(tuple(row) for row in messages) == sorted(
        zip(("0050", "k", "2330"), values))
    assert jobs.read_batches(spark, f"{out}/feed").count() == 3
