"""Trading views on small rows. All records here are made up for the tests."""

from __future__ import annotations

import json

import support
from pyspark.sql import functions as F
from tickweave.operators import ticks, trading, versions
from tickweave.sources import tables


def tick_values(spark, trades):
    rows = [(k, 0, json.dumps({"symbol": "0050", "type": "EQUITY", "price": price, "size": size,
                               "serial": k, "time": second * 1_000_000}))
            for k, (second, price, size) in enumerate(trades)]
    log = (spark.createDataFrame(rows, "offset long, partition int, value string")
           .withColumn("ingest_time", F.current_timestamp()))
    return ticks.staged_ticks(ticks.parse_tick_values(log), keep_value=True)


def flow(rows):
    return sorted((minute_of(row), row.buy_size, row.sell_size, row.undecided_size, row.imbalance)
                  for row in rows.collect())


def minute_of(row):
    return int(row.minute.timestamp()) // 60


def test_sides_are_carried_over_minutes(spark):
    trades = [(0, 10.0, 1), (1, 10.0, None), (61, 10.0, 2), (62, 11.0, 4), (121, 11.0, 8),
              (301, 11.0, 16), (302, 9.0, 32), (361, 10.0, 64)]
    values = tick_values(spark, trades)
    found = flow(trading.order_flow(values.union(values)))
    start = found[0][0]
    assert [(minute - start, *sizes) for minute, *sizes in found] == [
        (0, 0, 0, 1, None), (1, 4, 0, 2, 1.0), (2, 8, 0, 0, 1.0), (5, 16, 32, 0, -1 / 3),
        (6, 64, 0, 0, 1.0)]
    assert flow(trading.order_flow(values.limit(0))) == []


def test_history_holds_the_bar_table_of_every_moment(spark):
    log = tables.bar_log(spark, support.scale_dir("sf0.001"))
    history = trading.bar_history(versions.decode_bar_messages(log)).persist()
    last = log.agg(F.max("offset")).first()[0]
    for moment in (last // 3, last // 2, last):
        then = history.where((F.col("source_offset") <= moment) & (
            F.col("replaced_by").isNull() | (F.col("replaced_by") > moment)))
        table = versions.final_bars(log.where(F.col("offset") <= moment))
        assert then.select(*table.columns).exceptAll(table).isEmpty()
        assert then.count() == table.count()
    current = trading.without_replaced(history)
    assert current.count() == versions.final_bars(log).count() < history.count()


def test_positions_never_overlap(spark):
    def frame(rows, schema, column):
        return spark.createDataFrame(rows, schema).withColumn(column, F.timestamp_seconds(column))

    crossings = frame([("a", 10, "up"), ("a", 20, "down"), ("a", 30, "up"), ("a", 90, "down"),
                       ("a", 95, "up")], "symbol string, end long, direction string", "end")
    bars = frame([("a", 5, 1.0, 1), ("a", 10, 2.0, 1), ("a", 19, 9.0, 0), ("a", 21, 3.0, 1),
                  ("a", 40, 0.0, 5), ("a", 50, 4.0, 1)],
                 "symbol string, start long, vwap_price_per_sec double, size_per_sec long", "start")
    found = trading.crossover_positions(crossings, bars).orderBy("signal_time").select(
        F.unix_seconds("entry_time"), F.unix_seconds("exit_time"), "at_close", "return_pct")
    assert [tuple(row) for row in found.collect()] == [
        (10, 21, False, 50.0), (40, 50, True, None)]
