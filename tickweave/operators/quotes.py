"""The current quote of every symbol: price, change, day range, size and trailing averages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickweave.functions.columns import ma_label

LENGTHS = (5, 10, 15)


def quote_board(bars: DataFrame, averages: DataFrame) -> DataFrame:
    """One row per symbol with a bar, over its latest trading date.

    ``bars`` and ``averages`` are the kept versions, with ``trade_date``. Price, change and range
    come from seconds with traded size and a known VWAP, and are NULL without any; the averages
    are those that end with the latest bar.
    """
    priced = (F.col("size_per_sec") > 0) & F.col("vwap_price_per_sec").isNotNull()
    vwap = F.when(priced, F.col("vwap_price_per_sec"))
    days = bars.groupBy("symbol", "trade_date").agg(
        F.max(F.struct("start", "end")).alias("last"),
        F.max(F.when(priced, F.struct("start", "vwap_price_per_sec", "price_change_percentage")))
        .alias("trade"),
        F.max(vwap).alias("high"), F.min(vwap).alias("low"),
        F.coalesce(F.sum("size_per_sec"), F.lit(0)).alias("day_size"))
    newest = (days.groupBy("symbol")
              .agg(F.max_by(F.struct("trade_date", "last", "trade", "high", "low", "day_size"),
                            "trade_date").alias("day"))
              .select("symbol", "day.*").withColumn("end", F.col("last.end")))
    keys = ["symbol", "end"]
    ending = (averages.join(newest.select(*keys), keys, "left_semi").groupBy(*keys)
              .agg(*[F.max(F.when(F.col("MA_type") == ma_label(F.lit(n)), F.col("sma_value")))
                     .alias(f"sma_{n}") for n in LENGTHS]))
    return newest.join(ending, keys, "left").select(
        "symbol", "trade_date", F.col("last.start").alias("last_start"),
        F.col("trade.vwap_price_per_sec").alias("price"), F.col("trade.start").alias("price_start"),
        F.col("trade.price_change_percentage").alias("change_pct"), "high", "low", "day_size",
        *[f"sma_{n}" for n in LENGTHS])
