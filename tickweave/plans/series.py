"""Serving queries over the stored bars and averages: chart rows, series and registries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickweave.functions.columns import (
    decode_json, local_date, local_minute_start, local_time_label, ma_length)
from tickweave.operators import quotes, trading, versions
from tickweave.plans import averages as avg_plans
from tickweave.sources import tables

AVERAGE_LABELS = {"sma_5": "5_MA_data", "sma_10": "10_MA_data", "sma_15": "15_MA_data"}


def trailing_averages(averages: DataFrame) -> DataFrame:
    """One row per (symbol, end) with the 5, 10 and 15-second averages as columns."""
    return (averages.where(F.col("MA_type").isin(*AVERAGE_LABELS.values()))
            .groupBy("symbol", "end")
            .agg(*[F.max(F.when(F.col("MA_type") == label, F.col("sma_value"))).alias(name)
                   for name, label in AVERAGE_LABELS.items()]))


def pair_bars_with_averages(bars: DataFrame, averages: DataFrame) -> DataFrame:
    """Each bar with the averages whose window ends where the bar ends (left equi-join)."""
    return (bars.select("symbol", "start", "end", "vwap_price_per_sec", "size_per_sec",
                        "volume_till_now", "price_change_percentage")
            .join(trailing_averages(averages), ["symbol", "end"], "left")
            .select("symbol", "start", "end", "vwap_price_per_sec", "size_per_sec",
                    "volume_till_now", "price_change_percentage", *AVERAGE_LABELS))


def bars_with_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored bar with its trailing 5, 10 and 15-second averages."""
    return pair_bars_with_averages(avg_plans.kept_bars(spark, data_dir),
                                   avg_plans.kept_averages(spark, data_dir))


def chart_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol and local minute, the ordered chart points of price, averages and size.

    A group holds at most one bar per second of one minute, so the collected list is bounded.
    """
    rows = bars_with_averages(spark, data_dir)
    point = F.struct(F.col("start").alias("_start"),
                     local_time_label("start").alias("label"),
                     F.col("vwap_price_per_sec").alias("vwap"), "sma_5", "sma_10", "sma_15",
                     F.col("size_per_sec").alias("size"))
    grouped = (rows.groupBy("symbol", local_minute_start("start").alias("minute_start"))
               .agg(F.sort_array(F.collect_list(point)).alias("_points")))
    points = F.transform("_points", lambda p: F.struct(
        p["label"].alias("label"), p["vwap"].alias("vwap"), p["sma_5"].alias("sma_5"),
        p["sma_10"].alias("sma_10"), p["sma_15"].alias("sma_15"), p["size"].alias("size")))
    return grouped.select("symbol", "minute_start", points.alias("points"),
                          F.size("_points").alias("n_points"))


def select_series(averages: DataFrame, symbol, ma_type: str) -> DataFrame:
    """One symbol's stored averages of one length (exact comparison of both)."""
    return (averages.where((F.col("symbol") == symbol) & (F.col("MA_type") == ma_type))
            .select("start", "end", "sma_value", "sum_of_vwap", "count_of_vwap",
                    "window_data_count", "real_data_count", "filled_data_count"))


def symbol_average_series(spark: SparkSession, data_dir: str, symbol: str | None = None,
                          ma_type: str = "5_MA_data") -> DataFrame:
    """A single symbol's average line, as a client inspecting one series would fetch it.

    Without an explicit symbol, the first watched symbol in text order is shown.
    """
    target = (F.lit(symbol) if symbol is not None else
              tables.watchlist(spark, data_dir).select(F.min("symbol")).scalar())
    return select_series(avg_plans.kept_averages(spark, data_dir), target, ma_type)


def average_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seconds at which a symbol's 5-second average crosses its 15-second average."""
    log = tables.average_log(spark, data_dir)
    decoded = versions.decode_average_messages(log).where("_accepted")
    return trading.crossovers(versions.keep_latest(
        decoded, versions.AVERAGE_KEY, ["end", "sma_value", "count_of_vwap"]))


def active_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Symbols seen in the stored bars and averages with their activity span."""
    bars = (avg_plans.kept_bars(spark, data_dir)
            .groupBy("symbol").agg(F.count(F.lit(1)).alias("bar_windows"),
                                   F.min("start").alias("_b0"), F.max("start").alias("_b1")))
    avgs = (avg_plans.kept_averages(spark, data_dir)
            .groupBy("symbol").agg(F.count(F.lit(1)).alias("average_windows"),
                                   F.min("start").alias("_a0"), F.max("start").alias("_a1")))
    watched = tables.watchlist(spark, data_dir).select("symbol", F.lit(True).alias("_w"))
    return (bars.join(avgs, "symbol", "full")
            .join(watched, "symbol", "left")
            .select("symbol",
                    F.coalesce("bar_windows", F.lit(0)).cast("long").alias("bar_windows"),
                    F.coalesce("average_windows", F.lit(0)).cast("long")
                    .alias("average_windows"),
                    F.least("_b0", "_a0").alias("first_start"),
                    F.greatest("_b1", "_a1").alias("last_start"),
                    F.coalesce("_w", F.lit(False)).alias("watched")))


def tag_feed(bar_records: DataFrame, average_records: DataFrame) -> DataFrame:
    """Bar and average topic records merged into one tagged feed for chart clients."""
    def tagged(df, source):
        schema = T.StructType([T.StructField("type", T.StringType()),
                               T.StructField("symbol", T.StringType()),
                               T.StructField("end", T.StringType())])
        return (decode_json(df, "value", schema, flag="_obj")
                .select(F.lit(source).alias("source"), "offset", "key",
                        F.when(F.col("_obj"), F.col("_j.type")).alias("kind"),
                        F.when(F.col("_obj"), F.col("_j.symbol")).alias("symbol"),
                        F.when(F.col("_obj"), F.col("_j.end").try_cast("timestamp"))
                        .alias("end"), "value"))
    return tagged(bar_records, "bar").unionByName(tagged(average_records, "average"))


def live_chart_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every bar and average record as one tagged feed, repeats and old versions included."""
    return tag_feed(tables.bar_log(spark, data_dir), tables.average_log(spark, data_dir))


def average_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol, length and day: full, partial and trade-less windows, and superseded
    versions of published averages."""
    kept = versions.final_averages(tables.average_log(spark, data_dir), count_versions=True)
    n = ma_length("MA_type")
    return (kept.groupBy("symbol", "MA_type", "trade_date")
            .agg(F.count(F.lit(1)).alias("windows"),
                 F.count(F.when(F.col("window_data_count") == n, 1)).alias("full"),
                 F.count(F.when(F.col("window_data_count") < n, 1)).alias("partial"),
                 F.count(F.when(F.col("count_of_vwap") == 0, 1)).alias("no_trades"),
                 F.sum(F.col("_versions") - 1).cast("long").alias("superseded")))


def daily_candles(bars: DataFrame) -> DataFrame:
    """Per symbol and local trading date: open, high, low and close VWAP over the seconds
    that traded, the traded size, and how many seconds traded or stayed idle."""
    traded = F.coalesce(F.col("size_per_sec") > 0, F.lit(False)) & \
        F.col("vwap_price_per_sec").isNotNull()
    vwap = F.when(traded, F.col("vwap_price_per_sec"))
    when_traded = F.when(traded, F.col("start"))
    return (bars.groupBy("symbol", "trade_date")
            .agg(F.min_by("vwap_price_per_sec", when_traded).alias("open"),
                 F.max(vwap).alias("high"), F.min(vwap).alias("low"),
                 F.max_by("vwap_price_per_sec", when_traded).alias("close"),
                 F.sum(F.when(traded, F.col("size_per_sec"))).alias("traded_size"),
                 F.count(F.when(traded, 1)).alias("traded_seconds"),
                 F.count(F.when(~traded, 1)).alias("idle_seconds"),
                 F.min(when_traded).alias("first_trade_second"),
                 F.max(when_traded).alias("last_trade_second"))
            .where(F.col("traded_seconds") > 0))


def session_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily candles per symbol from the stored one-second bars of the bar topic."""
    return daily_candles(avg_plans.kept_bars(spark, data_dir))


def quote_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current quote of every symbol from the final bars and averages of both topics."""
    return quotes.quote_board(avg_plans.kept_bars(spark, data_dir),
                              avg_plans.kept_averages(spark, data_dir))
