"""Properties of bars and averages over generated ticks, checked against brute force."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tickweave.operators import bars

EPOCH = dt.datetime(1970, 1, 1)
BASE_US = 1_772_413_200 * 1_000_000
SCHEMA = ("symbol string, type string, price double, size bigint, volume bigint, "
          "serial string, yesterday_price double, event_time timestamp")

# Generated ticks, made up for the test.
tick = st.tuples(
    st.sampled_from(["A", "B", "00670L"]),
    st.sampled_from(["EQUITY", "EQUITY", "heartbeat", None]),
    st.integers(min_value=1, max_value=50_000).map(lambda c: c / 100),
    st.integers(min_value=0, max_value=5_000),
    st.integers(min_value=0, max_value=10_000_000),
    st.integers(min_value=0, max_value=30_000_000),
)

SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


def to_rows(raw):
    rows = []
    for i, (sym, typ, price, size, vol, offset_us) in enumerate(raw):
        hb = typ == "heartbeat"
        rows.append((sym, typ, 0.0 if hb else price, 0 if hb else size, 0 if hb else vol,
                     "heartbeat_serial" if hb else str(i), 100.0,
                     EPOCH + dt.timedelta(microseconds=BASE_US + offset_us)))
    return rows


@SETTINGS
@given(st.lists(tick, min_size=1, max_size=60))
def test_size_is_conserved_and_vwap_within_prices(spark, raw):
    rows = to_rows(raw)
    out = bars.vwap_bars(spark.createDataFrame(rows, SCHEMA)).collect()
    traded = defaultdict(int)
    prices = defaultdict(list)
    for sym, typ, price, size, _, _, _, t in rows:
        if typ not in (None, "heartbeat"):
            sec = int((t - EPOCH).total_seconds() // 1)
            traded[(sym, sec)] += size
            if size:
                prices[(sym, sec)].append(price)
    assert sum(r["size_per_sec"] for r in out) == sum(traded.values())
    for r in out:
        key = (r["symbol"], int((r["start"] - EPOCH).total_seconds()))
        assert r["size_per_sec"] == traded.get(key, 0)
        if r["size_per_sec"]:
            lo, hi = min(prices[key]), max(prices[key])
            assert lo - 1e-9 <= r["vwap_price_per_sec"] <= hi + 1e-9
        else:
            assert r["vwap_price_per_sec"] == 0.0


@SETTINGS
@given(st.lists(tick, min_size=1, max_size=60), st.integers(min_value=1, max_value=7))
def test_input_order_and_partitioning_do_not_matter(spark, raw, parts):
    rows = to_rows(raw)
    base = bars.vwap_bars(spark.createDataFrame(rows, SCHEMA)).drop("current_time")
    shuffled = spark.createDataFrame(list(reversed(rows)), SCHEMA).repartition(parts)
    other = bars.vwap_bars(shuffled).drop("current_time")
    assert sorted(base.collect()) == sorted(other.collect())
