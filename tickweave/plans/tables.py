"""Queries that build the stored daily tables from the bar and average topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickweave import schemas
from tickweave.functions.columns import local_date
from tickweave.operators import bars as bar_ops
from tickweave.operators import ticks as tick_ops
from tickweave.operators import versions
from tickweave.plans import ticks as tick_plans
from tickweave.sinks import tables as sink_tables
from tickweave.sources import tables


def daily_bar_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final version of every bar with its local trade date and the kept record's offset."""
    return versions.final_bars(tables.bar_log(spark, data_dir))


def daily_average_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final version of every average window with its local trade date and offset."""
    return versions.final_averages(tables.average_log(spark, data_dir))


def _offset_midpoint(log: DataFrame):
    """A split offset inside the topic's range (any split gives the same merged table)."""
    return log.select(F.floor((F.min("offset") + F.max("offset")) / 2).cast("long")).scalar()


def merged_bars(log: DataFrame, split) -> DataFrame:
    """The daily bar table built from records below ``split``, then merged with the rest."""
    initial = versions.final_bars(log.where(F.col("offset") < split))
    incoming = versions.decode_bar_messages(log.where(F.col("offset") >= split))
    return sink_tables.merge_latest(initial, incoming.where("_accepted"), versions.BAR_KEY,
                                    schemas.BAR_COLUMNS)


def merged_averages(log: DataFrame, split) -> DataFrame:
    """The daily average table built from records below ``split``, then merged with the rest."""
    initial = versions.final_averages(log.where(F.col("offset") < split))
    incoming = versions.decode_average_messages(log.where(F.col("offset") >= split))
    return sink_tables.merge_latest(initial, incoming.where("_accepted"),
                                    versions.AVERAGE_KEY, schemas.AVERAGE_COLUMNS)


def daily_bar_merge(spark: SparkSession, data_dir: str, split: int | None = None) -> DataFrame:
    """The daily bar table kept current by merging newly arrived bar messages into it."""
    log = tables.bar_log(spark, data_dir)
    return merged_bars(log, F.lit(split) if split is not None else _offset_midpoint(log))


def daily_average_merge(spark: SparkSession, data_dir: str,
                        split: int | None = None) -> DataFrame:
    """The daily average table kept current by merging newly arrived average messages."""
    log = tables.average_log(spark, data_dir)
    return merged_averages(log, F.lit(split) if split is not None else _offset_midpoint(log))


def backfill_bars(ticks: DataFrame, dates) -> DataFrame:
    """Bars of the chosen local trading dates, recomputed from those dates' ticks only.

    ``ticks`` are tick records, ``dates`` several dates or one, which may be a column. A bar
    never spans midnight, so its ticks are all of its own date.
    """
    chosen = (F.col("trade_date").isin(list(dates)) if isinstance(dates, (list, tuple, set))
              else F.col("trade_date") == dates)
    bars = bar_ops.vwap_bars(ticks.where(chosen), record_keys=tick_ops.RECORD_KEYS)
    return bars.withColumn("trade_date", local_date("start"))


def bar_backfill(spark: SparkSession, data_dir: str, dates=None) -> DataFrame:
    """Bars recomputed from the tick topic for chosen dates (default: the latest date).

    ``tickweave.sinks.tables.replace_dates`` writes them over just those date partitions.
    """
    ticks = tick_plans.tick_records(spark, data_dir)
    return backfill_bars(ticks, ticks.select(F.max("trade_date")).scalar()
                         if dates is None else dates)
