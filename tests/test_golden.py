"""Hand-worked ticks with known bars and averages, covering the bar and average rules."""

from __future__ import annotations

import datetime as dt

import pytest

from tickweave.operators import bars

BASE = 1685338200  # 2023-05-29 13:30:00 +08:00


def ts(offset: float) -> dt.datetime:
    micros = BASE * 1_000_000 + round(offset * 1_000_000)
    return dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=micros)


TICK_SCHEMA = ("symbol string, type string, price double, size bigint, volume bigint, "
               "serial string, yesterday_price double, event_time timestamp")


def golden_ticks(spark):
    # Ticks made up for the test (worked by hand), not market data.
    rows = [
        ("2330", "EQUITY", 568.0, 10, 1010, "1", 200.0, ts(0.1)),
        ("2330", "EQUITY", 570.0, 30, 1040, "2", 200.0, ts(0.4)),
        ("2330", "heartbeat", 0.0, 0, 0, "heartbeat_serial", 200.0, ts(0.9)),
        ("2330", "heartbeat", 0.0, 0, 0, "heartbeat_serial", 200.0, ts(1.9)),
        ("2330", "heartbeat", 0.0, 0, 0, "heartbeat_serial", 200.0, ts(2.1)),
        ("2330", "EQUITY", 571.0, 5, 1045, "3", 200.0, ts(2.5)),
        ("2330", "EQUITY", 572.0, 0, 1045, "4", 200.0, ts(3.2)),
        ("2330", None, 573.0, 7, 1052, "5", 200.0, ts(4.3)),
        ("0050", "EQUITY", 125.25, 4, 4, "6", 0.0, ts(0.5)),
    ]
    return spark.createDataFrame(rows, TICK_SCHEMA)


EXPECTED_BARS = {
    # (symbol, second): (last, real, filled, label, vwap, size, volume, change)
    ("0050", 0): (0.5, 1, 0, "real", 125.25, 4, 4, 0.0),
    ("2330", 0): (0.9, 2, 1, "real", 569.5, 40, 0, 184.75),
    ("2330", 1): (1.9, 0, 1, "filled", 0.0, 0, 0, -100.0),
    ("2330", 2): (2.5, 1, 1, "real", 571.0, 5, 1045, 185.5),
    ("2330", 3): (3.2, 1, 0, "real", 0.0, 0, 1045, -100.0),
    ("2330", 4): (4.3, 0, 0, "filled", 0.0, 0, 0, -100.0),
}

EXPECTED_FIVE_SECOND = {
    # start: (sum, count_of_vwap, window_data_count, real bars, filled bars, sma)
    -4: (569.5, 1, 1, 1, 0, 569.5),
    -3: (569.5, 1, 2, 1, 1, 569.5),
    -2: (1140.5, 2, 3, 2, 1, 570.25),
    -1: (1140.5, 2, 4, 3, 1, 570.25),
    0: (1140.5, 2, 5, 3, 2, 570.25),
    1: (571.0, 1, 4, 2, 2, 571.0),
    2: (571.0, 1, 3, 2, 1, 571.0),
    3: (0.0, 0, 2, 1, 1, 0.0),
    4: (0.0, 0, 1, 0, 1, 0.0),
}


def second_of(value: dt.datetime) -> int:
    return int((value - dt.datetime(1970, 1, 1)).total_seconds()) - BASE


def test_golden_bars(spark):
    out = bars.vwap_bars(golden_ticks(spark)).collect()
    assert len(out) == len(EXPECTED_BARS)
    for row in out:
        sec = second_of(row["start"])
        last, real, filled, label, vwap, size, volume, change = \
            EXPECTED_BARS[(row["symbol"], sec)]
        assert row["type"] == "per_sec_data"
        assert second_of(row["end"]) == sec + 1
        assert row["last_data_time"] == ts(last)
        assert (row["real_data_count"], row["filled_data_count"]) == (real, filled)
        assert row["real_or_filled"] == label
        assert row["vwap_price_per_sec"] == pytest.approx(vwap)
        assert (row["size_per_sec"], row["volume_till_now"]) == (size, volume)
        assert row["price_change_percentage"] == pytest.approx(change)


def test_golden_idle_null(spark):
    out = {(r["symbol"], second_of(r["start"])): r
           for r in bars.vwap_bars(golden_ticks(spark), idle="null").collect()}
    assert out[("2330", 1)]["vwap_price_per_sec"] is None
    assert out[("2330", 1)]["price_change_percentage"] is None
    assert out[("2330", 2)]["vwap_price_per_sec"] == pytest.approx(571.0)


def test_same_microsecond_trades_take_highest_serial(spark):
    rows = [("A", "EQUITY", 10.0, 1, 100, "10", None, ts(0.5)),
            ("A", "EQUITY", 10.0, 1, 99, "9", None, ts(0.5))]
    out = bars.vwap_bars(spark.createDataFrame(rows, TICK_SCHEMA)).collect()
    assert out[0]["volume_till_now"] == 100
    assert out[0]["price_change_percentage"] == 0.0


def test_boundary_null_price_and_heartbeat_order(spark):
    rows = [
        ("A", "EQUITY", 10.0, 2, 5, "1", 8.0, ts(1.0)),     # exactly on a second boundary
        ("A", "heartbeat", 0.0, 0, 0, "heartbeat_serial", 8.0, ts(1.0)),
        ("A", "EQUITY", None, 3, 8, "2", None, ts(1.5)),    # NULL price adds size only
    ]
    out = bars.vwap_bars(spark.createDataFrame(rows, TICK_SCHEMA)).collect()
    assert len(out) == 1
    row = out[0]
    assert second_of(row["start"]) == 1
    assert row["size_per_sec"] == 5
    assert row["vwap_price_per_sec"] == pytest.approx(20.0 / 5)
    assert row["volume_till_now"] == 8
    assert row["yesterday_price"] == 8.0   # last tick having a previous close


def test_repeated_record_counts_once_but_republished_counts_twice(spark):
    schema = TICK_SCHEMA + ", partition int, offset bigint"
    rows = [("A", "EQUITY", 10.0, 2, 5, "1", None, ts(0.2), 0, 1),
            ("A", "EQUITY", 10.0, 2, 5, "1", None, ts(0.2), 0, 1),   # landed twice
            ("A", "EQUITY", 10.0, 2, 5, "1", None, ts(0.2), 0, 7)]   # published again
    df = spark.createDataFrame(rows, schema)
    out = bars.vwap_bars(df, record_keys=("partition", "offset")).collect()
    assert out[0]["real_data_count"] == 2
    assert out[0]["size_per_sec"] == 4


def test_live_heartbeats_batch_form(spark):
    """One heartbeat per watched symbol for the current second, with today's close."""
    import support
    from tickweave.plans import heartbeats
    from tickweave.sources import tables
    data_dir = support.scale_dir("sf0.001")
    beats = heartbeats.live_heartbeats(spark, data_dir).collect()
    watched = {r["symbol"] for r in tables.watchlist(spark, data_dir).collect()}
    assert {r["symbol"] for r in beats} == watched and len(beats) == len(watched)
    assert len({r["time"] for r in beats}) == 1
    closes = {(r["symbol"], r["trade_date"]): r["close_price"]
              for r in tables.prior_closes(spark, data_dir).collect()}
    for r in beats:
        assert r["type"] == "heartbeat" and r["size"] == 0 and r["price"] == 0.0
        assert r["yesterday_price"] == closes.get((r["symbol"], r["trade_date"]))



def test_unpriced_trades_count_as_zero_beside_a_heartbeat(spark):
    # Ticks made up for the test: neither symbol has a trade with a price in this second.
    rows = [("A", "EQUITY", None, 14, 70, "1", 37.55, ts(0.3)),
            ("A", "heartbeat", 0.0, 0, 0, "heartbeat_serial", 37.55, ts(0.1)),
            ("B", "EQUITY", None, 14, 70, "1", 37.55, ts(0.3))]
    found = bars.vwap_bars(spark.createDataFrame(rows, TICK_SCHEMA)).collect()
    values = {row["symbol"]: (row["size_per_sec"], row["real_or_filled"],
                              row["vwap_price_per_sec"], row["price_change_percentage"])
              for row in found}
    assert values == {"A": (14, "real", 0.0, -100.0), "B": (14, "real", None, None)}
