"""Queries producing moving averages from the bar topic or straight from ticks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickweave.operators import averages as avg_ops
from tickweave.operators import versions
from tickweave.plans import ticks as tick_plans
from tickweave.sources import tables


def kept_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final version of every bar of the bar topic (the daily bar table rows)."""
    return versions.final_bars(tables.bar_log(spark, data_dir))


def kept_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final version of every average of the average topic (the daily average table rows)."""
    return versions.final_averages(tables.average_log(spark, data_dir))


def bar_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """5, 10 and 15-second moving averages of the bar topic's final bars."""
    return avg_ops.moving_averages(kept_bars(spark, data_dir))


def tick_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moving averages chained straight from the tick topic's one-second bars."""
    return avg_ops.moving_averages(tick_plans.tick_bars(spark, data_dir))


def averages_unrounded(spark: SparkSession, data_dir: str) -> DataFrame:
    """The alternative average job: defaults for missing fields, unrounded means."""
    return avg_ops.unrounded_averages(kept_bars(spark, data_dir))


def average_window_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last bar inside each moving-average window of the bar topic."""
    return avg_ops.window_bounds(kept_bars(spark, data_dir))
