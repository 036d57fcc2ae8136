"""Reduce ticks (trades and heartbeats) to volume-weighted price bars per symbol and interval.

A trade is a tick whose type is neither NULL nor 'heartbeat'; a heartbeat has type
'heartbeat'. Every tick with a symbol and an event time lands in the epoch-aligned window
``[start, start + interval)`` holding its event time, whatever its kind, so an idle second
that received only heartbeats still yields a ('filled') bar.

"Last tick" values follow a deterministic order: event time, then non-trades before trades,
then serial as a number (non-numeric serials lowest). The order is packed into one decimal key
so that ``max_by`` keeps the hash aggregate and its map-side partial aggregation, which also
spreads a hot symbol: at most one partial row per (symbol, window) and map task is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickweave import schemas
from tickweave.functions.columns import is_heartbeat, is_trade, percent_change, tick_order_key

# Exact traded value: prices carry at most a few decimals, sizes are integers. Summing in
# decimal makes the result independent of summation order (and so of partitioning).
PRICE_DECIMAL = "decimal(18,6)"
SIZE_DECIMAL = "decimal(20,0)"
# Prices from here on do not fit the exact type; their ticks are summed as doubles.
PRICE_LIMIT = 1e12


def traded_value(counted: Column) -> Column:
    """Sum of price times size over the ticks that ``counted`` holds for (an aggregate)."""
    price, size = F.col("price"), F.col("size")
    fits = F.abs(price) < PRICE_LIMIT
    exact = F.sum(F.when(counted & fits,
                         price.cast(PRICE_DECIMAL) * size.cast(SIZE_DECIMAL))).cast("double")
    large = F.sum(F.when(counted & ~fits, price * size))
    return F.coalesce(exact + large, exact, large)

BAR_MEASURES = ["last_data_time", "real_data_count", "filled_data_count", "real_or_filled",
                "vwap_price_per_sec", "size_per_sec", "volume_till_now", "yesterday_price",
                "price_change_percentage"]


TICK_FIELDS = ["symbol", "type", "price", "size", "volume", "serial", "yesterday_price",
               "event_time"]


def bar_aggregates(ticks: DataFrame, interval: str = "1 second",
                   record_keys: tuple[str, ...] | None = None) -> DataFrame:
    """Per (window, symbol): traded value and size, counts, last volume and previous close.

    ``ticks`` needs symbol, type, price, size, volume, serial, yesterday_price, event_time.
    When ``record_keys`` are given (such as ``("partition", "offset")``), ticks sharing them are
    copies of one record and count once: copies are identical rows, so ``distinct()`` over the
    tick fields drops them with a key-only hash aggregate (partial, so copies collapse before
    the shuffle). The ordering key and exact traded value are computed after that, and the
    bar aggregate keeps fixed-width buffers, so it stays a hash aggregate with map-side
    partial aggregation. The result keeps the ``window`` struct so streaming plans can chain.
    """
    if record_keys:
        ticks = ticks.select(*TICK_FIELDS, *record_keys).distinct()
    trade = is_trade("type")
    key = tick_order_key("event_time", "serial", trade)
    per_tick = ticks.select(
        F.window("event_time", interval).alias("window"), "symbol",
        "price", "size",
        F.when(trade, F.col("volume")).otherwise(F.lit(0).cast("long")).alias("_volume"),
        key.alias("_key"),
        F.col("event_time").alias("_time"),
        trade.cast("int").alias("_is_trade"),
        is_heartbeat("type").cast("int").alias("_is_heartbeat"),
        F.col("yesterday_price").alias("_yp"),
        F.when(F.col("yesterday_price").isNotNull(), key).alias("_yp_key"))
    return (per_tick
            .groupBy("window", "symbol")
            .agg(F.coalesce(traded_value(F.col("_is_trade") == 1),
                            F.max(F.when(F.col("_is_trade") == 0, 0.0))).alias("_traded_value"),
                 F.coalesce(F.sum(F.when(F.col("_is_trade") == 1, F.col("size"))),
                            F.lit(0).cast("long")).alias("size_per_sec"),
                 F.max_by("_volume", "_key").alias("volume_till_now"),
                 F.max("_time").alias("last_data_time"),
                 F.sum("_is_trade").cast("long").alias("real_data_count"),
                 F.sum("_is_heartbeat").cast("long").alias("filled_data_count"),
                 F.max_by("_yp", "_yp_key").alias("yesterday_price")))


def finish_bars(agg: DataFrame, idle: str = "zero", digits: int | None = 2,
                message_fields: bool = True, keep_window: bool = False) -> DataFrame:
    """Derive VWAP, percent change and the real/filled label from ``bar_aggregates``.

    ``idle='zero'`` prices a bar without traded size at VWAP 0 (so its change reads -100%
    when a previous close exists); ``idle='null'`` marks both as unknown instead.
    """
    size = F.col("size_per_sec")
    # 0 without traded size. If size was traded but no trade had a price, a non-trade beside
    # it counts as a price of 0, and without one the VWAP is unknown (NULL).
    vwap = F.when(size == 0, F.lit(0.0)).otherwise(
        F.col("_traded_value") / size.cast("double"))
    change = percent_change(F.col("vwap_price_per_sec"), F.col("yesterday_price"), digits)
    if idle == "null":
        vwap = F.when(size != 0, vwap)
        change = F.when(size != 0, change)
    elif idle != "zero":
        raise ValueError("idle must be 'zero' or 'null'")
    out = (agg
           .withColumn("vwap_price_per_sec", vwap)
           .withColumn("price_change_percentage", change)
           .withColumn("real_or_filled",
                       F.when(F.col("real_data_count") > 0, F.lit("real"))
                       .otherwise(F.lit("filled")))
           .withColumn("start", F.col("window.start"))
           .withColumn("end", F.col("window.end")))
    head = ["symbol"]
    if message_fields:
        out = (out.withColumn("type", F.lit(schemas.BAR_TYPE))
               .withColumn("current_time", F.current_timestamp()))
        head = ["symbol", "type", "start", "end", "current_time"]
    else:
        head = ["symbol", "start", "end"]
    return out.select(*head, *BAR_MEASURES, *(["window"] if keep_window else []))


def vwap_bars(ticks: DataFrame, interval: str = "1 second", idle: str = "zero",
              digits: int | None = 2, message_fields: bool = True,
              record_keys: tuple[str, ...] | None = None) -> DataFrame:
    """Bars of ``interval`` per symbol with the fourteen bar message fields."""
    return finish_bars(bar_aggregates(ticks, interval, record_keys), idle=idle,
                       digits=digits, message_fields=message_fields)
