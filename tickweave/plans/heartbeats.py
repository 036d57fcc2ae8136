"""Queries that fill idle seconds with heartbeats and measure heartbeat coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickweave import schemas
from tickweave.functions.columns import epoch_second, is_heartbeat, local_date
from tickweave.operators import averages as avg_ops
from tickweave.operators import bars as bar_ops
from tickweave.operators import heartbeats as hb_ops
from tickweave.operators import ticks as tick_ops
from tickweave.sources import tables


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return tick_ops.tick_records(tables.tick_log(spark, data_dir))


def heartbeat_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filler heartbeats for every watched symbol and second of each trading session."""
    return hb_ops.heartbeat_grid(_records(spark, data_dir), tables.watchlist(spark, data_dir),
                                 tables.prior_closes(spark, data_dir))


def gap_filled_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-second bars where every watched symbol has a bar for every session second.

    The topic's own heartbeats are replaced by exactly one grid heartbeat per second at the
    second's start, so a bar holding a trade never loses its last volume to a heartbeat.
    """
    records = _records(spark, data_dir)
    grid = hb_ops.heartbeat_grid(records, tables.watchlist(spark, data_dir),
                                 tables.prior_closes(spark, data_dir))
    ticks = hb_ops.with_grid_heartbeats(records, grid, tick_ops.RECORD_KEYS)
    return bar_ops.vwap_bars(ticks, record_keys=tick_ops.RECORD_KEYS)


def gap_filled_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moving averages over gap-filled bars: full windows for every session second."""
    return avg_ops.moving_averages(gap_filled_bars(spark, data_dir))


def heartbeat_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per watched symbol and session: seconds without, with one, or with several heartbeats."""
    records = _records(spark, data_dir)
    per_session = hb_ops.session_symbols(hb_ops.sessions(records),
                                         tables.watchlist(spark, data_dir))
    beats = (records.where(is_heartbeat("type"))
             .select("partition", "offset", "symbol", "trade_date",
                     epoch_second("event_time").alias("_sec"))
             .distinct()
             .groupBy("symbol", "trade_date", "_sec").agg(F.count(F.lit(1)).alias("_n"))
             .groupBy("symbol", "trade_date")
             .agg(F.count(F.when(F.col("_n") == 1, 1)).alias("single"),
                  F.count(F.when(F.col("_n") >= 2, 1)).alias("multiple"),
                  F.sum("_n").alias("heartbeats")))
    seconds = (F.col("last_sec") - F.col("first_sec") + 1).cast("long")
    return (per_session.join(beats, ["symbol", "trade_date"], "left")
            .select("symbol", "trade_date", seconds.alias("seconds"),
                    (seconds - F.coalesce("single", F.lit(0)) - F.coalesce("multiple", F.lit(0)))
                    .cast("long").alias("without"),
                    F.coalesce("single", F.lit(0)).cast("long").alias("single"),
                    F.coalesce("multiple", F.lit(0)).cast("long").alias("multiple"),
                    F.coalesce("heartbeats", F.lit(0)).cast("long").alias("heartbeats")))


def prior_close_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per watched symbol and trading date: is a usable previous close there, do ticks carry it."""
    records = _records(spark, data_dir)
    dates = records.select("trade_date").distinct()
    watched = tables.watchlist(spark, data_dir).select("symbol")
    closes = tables.prior_closes(spark, data_dir)
    pairs = (hb_ops.per_watched_symbol(dates, tables.watchlist(spark, data_dir))
             .select("symbol", "trade_date")
             .join(closes, ["symbol", "trade_date"], "left"))
    counted = (records.select("partition", "offset", "symbol", "trade_date", "yesterday_price")
               .distinct()
               .join(watched, "symbol", "left_semi")
               .join(closes, ["symbol", "trade_date"], "left")
               .groupBy("symbol", "trade_date")
               .agg(F.count(F.lit(1)).alias("ticks"),
                    F.count(F.when((F.col("yesterday_price").isNull()
                                    & F.col("close_price").isNotNull())
                                   | (F.col("yesterday_price") != F.col("close_price")), 1))
                    .alias("mismatched")))
    status = (F.when(F.col("close_price").isNull(), F.lit("missing"))
              .when(F.col("close_price") == 0, F.lit("zero")).otherwise(F.lit("ok")))
    return (pairs.join(counted, ["symbol", "trade_date"], "left")
            .select("symbol", "trade_date", "close_price", status.alias("status"),
                    F.coalesce("ticks", F.lit(0)).cast("long").alias("ticks"),
                    F.coalesce("mismatched", F.lit(0)).cast("long").alias("mismatched")))


def live_heartbeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """The heartbeats a live feed emits for the current wall-clock second: one per watched
    symbol, stamped with that symbol's previous close for today's local date.

    The continuous form is ``tickweave.streaming.jobs.live_heartbeat_stream``.
    """
    now = spark.range(1).select(
        F.timestamp_seconds(epoch_second(F.current_timestamp())).alias("time"))
    per_symbol = hb_ops.session_symbols(
        now.select(local_date("time").alias("trade_date"),
                   epoch_second("time").alias("first_sec"),
                   epoch_second("time").alias("last_sec")),
        tables.watchlist(spark, data_dir), tables.prior_closes(spark, data_dir))
    return per_symbol.select(
        "symbol", F.timestamp_seconds("first_sec").alias("time"), "trade_date",
        F.lit(schemas.HEARTBEAT_TYPE).alias("type"), F.lit(0.0).alias("price"),
        F.lit(0).cast("long").alias("size"), F.lit(0).cast("long").alias("volume"),
        F.lit(schemas.HEARTBEAT_SERIAL).alias("serial"), "yesterday_price")
