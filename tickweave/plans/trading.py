"""Queries for traders: order flow, market breadth, signals and the history of bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickweave.operators import averages as avg_ops
from tickweave.operators import feed as feed_ops
from tickweave.operators import ticks as tick_ops
from tickweave.operators import trading, versions
from tickweave.plans import averages as avg_plans
from tickweave.sources import tables


def order_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size traded on rising and on falling prices, per symbol and minute."""
    parsed = tick_ops.parse_tick_values(tables.tick_log(spark, data_dir))
    return trading.order_flow(tick_ops.staged_ticks(parsed, keep_value=True))


def market_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Instruments above and below their previous close, and turnover, per minute and board."""
    instruments = tables.instruments(spark, data_dir)
    listed = instruments.select("symbol").distinct().withColumn("partition_no", F.lit(0))
    lines = feed_ops.classify(feed_ops.parse_feed(tables.feed_lines(spark, data_dir)), listed)
    ticks = feed_ops.feed_ticks(lines, tables.prior_closes(spark, data_dir), keep_raw=True)
    return trading.market_overview(ticks, instruments)


def crossover_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """What buying and selling at the crossings of two averages would have earned."""
    bars = avg_plans.kept_bars(spark, data_dir)
    return trading.crossover_positions(
        trading.crossovers(avg_ops.moving_averages(bars, lengths=(5, 15))), bars)


def bar_table_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each bar with the span in which it was current."""
    return trading.bar_history(versions.decode_bar_messages(tables.bar_log(spark, data_dir)))
