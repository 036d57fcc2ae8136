"""Odd ticks survive, and rounding is exact. All records here are made up for the tests."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from tickweave.functions.columns import rounded_mean
from tickweave.operators import bars, ticks
from tickweave.sinks import tables as sink_tables


def log(spark, *values):
    rows = [(k, 0, json.dumps(value)) for k, value in enumerate(values)]
    return (spark.createDataFrame(rows, "offset long, partition int, value string")
            .withColumn("ingest_time", F.current_timestamp()))


def trade(**fields):
    return {"symbol": "0050", "type": "EQUITY", "price": 10.0, "size": 2, "volume": 5,
            "serial": 1, "time": 1_772_413_203_898_483} | fields


def test_odd_ticks_become_bars(spark):
    records = log(spark, trade(), trade(time=1_772_413_203_898_483_000), trade(price=1e13),
                  trade(time=-5), trade(symbol=50))
    made = bars.vwap_bars(ticks.tick_records(records), record_keys=("partition", "offset"))
    found = made.select("symbol", F.unix_micros("start"), "vwap_price_per_sec").collect()
    assert sorted(tuple(row) for row in found) == [
        ("0050", -1_000_000, 10.0), ("0050", 1_772_413_203_000_000, (20 + 2e13) / 4),
        ("0050", 1_772_413_203_898_483_000 // 10 ** 6 * 10 ** 6, 10.0)]
    rejected = ticks.tick_rejects(records).select("offset", "reason").collect()
    assert [tuple(row) for row in rejected] == [(4, "no_symbol")]


def test_text_fields_of_another_type_are_null(spark):
    records = log(spark, trade(type=7, exchange=True, market=["TSE"], id={"a": 1}, channel=2.5),
                  trade(exchange="TWSE", id="a", channel="trades", note={"symbol": 5, "type": 1}))
    columns = ["symbol", "type", "exchange", "market", "id", "channel", "serial"]
    found = ticks.decode_ticks(records).orderBy("offset").select(*columns).collect()
    assert [tuple(row) for row in found] == [
        ("0050", None, None, None, None, None, "1"),
        ("0050", "EQUITY", "TWSE", None, "a", "trades", "1")]


def test_halves_round_up_exactly(spark):
    rows = spark.createDataFrame([("136.35", 6), ("-136.35", 6), ("36.265", 1), ("10", 3)],
                                 "total string, n long")
    mean = rounded_mean(F.col("total").cast("decimal(38,10)"), F.col("n"), 2)
    assert [row[0] for row in rows.select(mean).collect()] == [22.73, -22.73, 36.27, 3.33]


def test_a_failed_merge_is_made_good_by_the_next(spark, scratch_dir, monkeypatch):
    path = f"{scratch_dir}/table"

    def records(*prices):
        return spark.createDataFrame(
            [("0050", second, second, price) for second, price in enumerate(prices)],
            "symbol string, second long, offset long, price double").select(
            "symbol", F.timestamp_seconds("second").alias("start"),
            F.timestamp_seconds("second").alias("current_time"), "offset", "price")

    def merge(rows):
        sink_tables.merge_into_table(spark, path, rows, ("symbol", "start"),
                                     ["symbol", "start", "current_time", "price"])

    merge(records(1.0))
    with monkeypatch.context() as broken:
        def fail(*args, **kwargs):
            raise OSError("the disk is gone")
        broken.setattr(sink_tables, "write_partitions", fail)
        try:
            merge(records(1.0, 2.0))
        except OSError:
            pass
    merge(records(1.0).limit(0))
    assert sorted(row.price for row in spark.read.parquet(path).collect()) == [1.0, 2.0]
    merge(records(1.0, 2.0, 3.0))
    assert spark.read.parquet(path).count() == 3
