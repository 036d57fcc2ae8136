"""Streams that join ticks with heartbeats, guard the clock and keep a quote board.

All ticks, bars and averages here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest

from tickweave import schemas
from tickweave.operators import bars as bar_ops
from tickweave.operators import ticks as tick_ops
from tickweave.operators.quotes import quote_board
from tickweave.operators.versions import final_averages, final_bars
from tickweave.sinks.tables import latest_changes
from tickweave.sources.tables import stream_table
from tickweave.streaming import jobs

BASE = 1_772_413_200  # 09:00 in the market's zone
NOW = {"availableNow": True}


def tick(offset: int, second: float, symbol: str = "2330", kind: str = "EQUITY",
         arrival: float | None = None) -> tuple:
    value = json.dumps({"symbol": symbol, "type": kind, "price": 10.0 + offset, "size": 5,
                        "volume": offset, "time": int((BASE + second) * 1_000_000),
                        "serial": offset, "yesterday_price": 9.5})
    came = dt.datetime.fromtimestamp(BASE + (second if arrival is None else arrival), dt.UTC)
    return offset, 0, came.replace(tzinfo=None), None, value, "test"


def landed(spark, folder: str, batches: list[list[tuple]], schema=schemas.TICK_LOG):
    """A stream of the batches, one micro-batch each, and all of them as a table."""
    for batch in batches:
        spark.createDataFrame(batch, schema).coalesce(1).write.mode("append").parquet(folder)
    return (stream_table(spark, folder, schema, max_files=1),
            spark.createDataFrame([row for batch in batches for row in batch], schema))


def run(*queries) -> None:
    for query in queries:
        query.awaitTermination()
        assert query.exception() is None


def same(found, wanted) -> bool:
    found, wanted = found.drop("current_time"), wanted.drop("current_time")
    return found.count() == wanted.count() and found.exceptAll(wanted).isEmpty()


DAY = 86_400
TICKS = [tick(1, 3.2), tick(2, 9.9), tick(3, 5.5, "0050"), tick(4, 1.0, "0050", "heartbeat"),
         tick(5, 12.1), tick(6, DAY + 2.5), tick(7, DAY + 7.0, "0050"), tick(8, DAY + 0.5)]


def test_a_tick_far_ahead_makes_no_other_late(spark, scratch_dir):
    ahead = tick(50, 30_000 * DAY, arrival=4)
    end = (99, 0, None, *tick(99, 900 * DAY, "end")[3:])
    stream, log = landed(spark, os.path.join(scratch_dir, "log"),
                         [TICKS[:2], [ahead], TICKS[2:], [end]])
    out = os.path.join(scratch_dir, "out")
    run(*jobs.start_tick_bars(stream, out, os.path.join(scratch_dir, "ckpt"), lateness="2 days",
                              trigger=NOW, most_ahead="30 seconds"))
    wanted = bar_ops.vwap_bars(tick_ops.tick_records(log.where("offset < 50")))
    assert same(jobs.read_batches(spark, os.path.join(out, "bars")), wanted)
    rejects = spark.read.parquet(os.path.join(out, "rejects")).collect()
    assert [(row["offset"], row["reason"]) for row in rejects] == [(50, "ahead")]


def clock(second: int) -> str:
    return f"2026-03-02T09:00:{second:02d}.000+08:00"


def bar(offset: int, symbol: str, second: int, vwap: float | None, size: int, version: int) -> tuple:
    value = json.dumps({"symbol": symbol, "start": clock(second), "end": clock(second + 1),
                        "current_time": clock(version), "vwap_price_per_sec": vwap,
                        "size_per_sec": size, "price_change_percentage": vwap})
    return offset, 0, dt.datetime(2026, 3, 2, 1), symbol, value, "test"


def average(offset: int, symbol: str, end: int, value: float) -> tuple:
    value = json.dumps({"symbol": symbol, "MA_type": "5_MA_data", "start": clock(end - 5),
                        "end": clock(end), "current_time": clock(end), "sma_value": value})
    return offset, 0, dt.datetime(2026, 3, 2, 1), symbol, value, "test"


def test_the_board_follows_later_versions(spark, scratch_dir):
    bars, bar_log = landed(spark, os.path.join(scratch_dir, "bar_topic"), [
        [bar(1, "A", 10, 50.0, 5, 11), bar(2, "A", 11, 40.0, 7, 12), bar(3, "B", 9, None, 3, 10)],
        [bar(4, "A", 10, 45.0, 6, 13), bar(5, "A", 12, 0.0, 0, 13)],
        [bar(6, "A", 11, 99.0, 9, 11), bar(4, "A", 10, 45.0, 6, 13)]])
    averages, average_log = landed(spark, os.path.join(scratch_dir, "average_topic"), [
        [average(1, "A", 12, 44.0)], [average(2, "A", 13, 43.0), average(3, "B", 10, 8.0)]])
    run(jobs.start_quote_board(bars, averages, scratch_dir, os.path.join(scratch_dir, "ckpt"), NOW))
    found = latest_changes(spark, os.path.join(scratch_dir, "quote_board"), ["symbol"])
    rows = {row.symbol: row for row in found.collect()}
    quote = rows["A"]
    assert (quote.price, quote.high, quote.low, quote.day_size, quote.sma_5) == (40, 45, 40, 13, 43)
    assert (rows["B"].price, rows["B"].day_size, rows["B"].sma_5) == (None, 3, 8)
    wanted = quote_board(final_bars(bar_log), final_averages(average_log))
    assert found.select(*wanted.columns).exceptAll(wanted).isEmpty() and found.count() == 2
