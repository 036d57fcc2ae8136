"""Corrections of bars and averages that a live run published before late ticks came in."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickweave import schemas
from tickweave.functions.columns import epoch_second, ma_label
from tickweave.operators import averages as avg_ops
from tickweave.operators import bars as bar_ops
from tickweave.operators.ticks import RECORD_KEYS

ALLOWANCE = "30 seconds"


def is_late(allowance: str = ALLOWANCE) -> F.Column:
    """Whether a tick arrived too late for a run with this lateness allowance."""
    limit = F.col("event_time") + F.expr(f"INTERVAL {allowance}")
    return F.coalesce(F.col("ingest_time") > limit, F.lit(False))


def late_seconds(ticks: DataFrame, allowance: str = ALLOWANCE) -> DataFrame:
    """``symbol``, ``sec`` and ``late_ticks`` of every second that a late tick falls into."""
    return (ticks.where(is_late(allowance))
            .select("symbol", epoch_second("event_time").alias("sec"), *RECORD_KEYS).distinct()
            .groupBy("symbol", "sec").agg(F.count("*").alias("late_ticks")))


def _of_seconds(ticks: DataFrame, seconds: DataFrame) -> DataFrame:
    return (ticks.withColumn("sec", epoch_second("event_time"))
            .join(seconds, ["symbol", "sec"], "left_semi"))


def corrected_bars(ticks: DataFrame, allowance: str = ALLOWANCE) -> DataFrame:
    """Full bars of the seconds with late ticks, beside what the live run had for them.

    ``late_ticks`` counts the late ones; ``live_size`` and ``live_vwap`` are those of the ticks
    in time, NULL if there were none. No other second is computed.
    """
    seconds = late_seconds(ticks, allowance)
    touched = _of_seconds(ticks, seconds)
    bars = bar_ops.vwap_bars(touched, record_keys=RECORD_KEYS)
    live = bar_ops.vwap_bars(touched.where(~is_late(allowance)), record_keys=RECORD_KEYS).select(
        "symbol", "start", F.col("size_per_sec").alias("live_size"),
        F.col("vwap_price_per_sec").alias("live_vwap"))
    keys = ["symbol", "start"]
    counts = seconds.select("symbol", F.timestamp_seconds("sec").alias("start"), "late_ticks")
    return (bars.join(counts, keys).join(live, keys, "left")
            .select(*schemas.BAR_COLUMNS, "late_ticks", "live_size", "live_vwap"))


def corrected_averages(ticks: DataFrame, allowance: str = ALLOWANCE,
                       lengths=avg_ops.DEFAULT_LENGTHS) -> DataFrame:
    """Full averages of all windows that hold a second with late ticks.

    Bars are computed only for the seconds that these windows span.
    """
    seconds = late_seconds(ticks, allowance).select("symbol", "sec")

    def around(before: int, after: int) -> DataFrame:
        reach = F.sequence(F.col("sec") - before, F.col("sec") + after)
        return seconds.select("symbol", F.explode(reach).alias("sec")).distinct()

    reach = max(lengths) - 1
    bars = bar_ops.vwap_bars(_of_seconds(ticks, around(reach, reach)), record_keys=RECORD_KEYS)
    averages = avg_ops.moving_averages(bars, lengths)
    windows = None
    for length in lengths:
        starts = around(length - 1, 0).select("symbol", ma_label(F.lit(length)).alias("MA_type"),
                                              F.timestamp_seconds("sec").alias("start"))
        windows = starts if windows is None else windows.unionByName(starts)
    return averages.join(windows, ["symbol", "MA_type", "start"], "left_semi")
