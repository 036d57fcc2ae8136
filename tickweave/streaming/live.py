"""Live bars and the live chart: ticks and heartbeats from inputs of their own.

A heartbeat topic holds typed filler ticks. Live, a clock fills it with one heartbeat per
watched symbol and second. In a replay, the ticks' own times do: every second between a
session's first and last tick gets its heartbeats as soon as the ticks have passed it.

The bar job reads both topics with a watermark each. Spark closes a second only when the
slower of the two has passed it, so neither input makes the other late.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tickweave.functions.columns import epoch_second, is_heartbeat, local_date
from tickweave.operators import averages as avg_ops
from tickweave.operators import bars as bar_ops
from tickweave.operators import feed as feed_ops
from tickweave.operators import heartbeats as beat_ops
from tickweave.operators import ticks as tick_ops
from tickweave.plans.series import pair_bars_with_averages
from tickweave.sinks import messages
from tickweave.sinks.tables import make_folder
from tickweave.sources.tables import stream_table
from tickweave.streaming import jobs

HEARTBEATS = ("symbol string, type string, price double, size long, volume long, serial string, "
              "yesterday_price double, event_time timestamp")
SPANS = "trade_date date, first_sec long, last_sec long"


def start_heartbeats(beats: DataFrame, name: str, topic: str, checkpoint_dir: str,
                     trigger: dict | None = None):
    """Append a stream of heartbeats to their topic.

    A repeated micro-batch may add heartbeats again; the bar job counts each of them once.
    """
    return jobs._start(beats.select(*bar_ops.TICK_FIELDS), name, checkpoint_dir,
                       trigger or {"processingTime": "1 second"},
                       sink=lambda batch, _: batch.write.mode("append").parquet(topic))


def start_clock(spark, watchlist: DataFrame, closes: DataFrame, topic: str, checkpoint_dir: str,
                trigger: dict | None = None):
    """Publish a heartbeat per watched symbol at the start of every wall-clock second."""
    return start_heartbeats(beat_ops.live_heartbeats(spark, watchlist, closes), "clock", topic,
                            checkpoint_dir, trigger)


def batch_spans(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """First and last second of every date, for each part of the ticks."""
    for ticks in batches:
        yield (ticks.groupby("trade_date", as_index=False)
               .agg(first_sec=("sec", "min"), last_sec=("sec", "max")))


def newly_covered(key: tuple, spans: Iterator[pd.DataFrame], state: GroupState
                  ) -> Iterator[pd.DataFrame]:
    """Seconds by which a session has grown; the state is its first and last second so far."""
    seen = pd.concat(spans)
    first, last = int(seen.first_sec.min()), int(seen.last_sec.max())
    grown = [(first, last)]
    if state.exists:
        begin, end = state.get
        grown = [(first, begin - 1), (end + 1, last)]
        first, last = min(first, begin), max(last, end)
    state.update((first, last))
    yield pd.DataFrame([(key[0], *span) for span in grown if span[0] <= span[1]],
                       columns=["trade_date", "first_sec", "last_sec"])


def session_heartbeats(ticks: DataFrame, watchlist: DataFrame, closes: DataFrame) -> DataFrame:
    """A stream of heartbeats for every watched symbol and second of the ticks' sessions.

    Each second is filled once, whatever the split into micro-batches. A session's state is
    two numbers, and every task sends one row per date to it.
    """
    spans = (ticks.select("trade_date", epoch_second("event_time").alias("sec"))
             .mapInPandas(batch_spans, SPANS).groupBy("trade_date")
             .applyInPandasWithState(newly_covered, SPANS, "first_sec long, last_sec long",
                                     "append", GroupStateTimeout.NoTimeout))
    return beat_ops.grid_as_ticks(beat_ops.fill_spans(spans, watchlist, closes))


def start_session_heartbeats(ticks: DataFrame, watchlist: DataFrame, closes: DataFrame,
                             topic: str, checkpoint_dir: str, trigger: dict | None = None):
    """Publish the heartbeats of ``session_heartbeats``. ``ticks`` are typed ticks."""
    return start_heartbeats(session_heartbeats(ticks, watchlist, closes), "session_heartbeats",
                            topic, checkpoint_dir, trigger)


def bars_with_heartbeats(ticks: DataFrame, heartbeats: DataFrame, replace_own: bool = False,
                         lateness: str = jobs.DEFAULT_LATENESS, keep_window: bool = False
                         ) -> DataFrame:
    """Final one-second bars of typed ticks and a heartbeat topic together.

    ``replace_own`` leaves out the ticks' own heartbeats; their times still count for the
    watermark. A tick is known by its partition and offset, a heartbeat by symbol and second.
    """
    columns = [*bar_ops.TICK_FIELDS, *jobs.RECORD_KEYS]
    ticks = ticks.withWatermark("event_time", lateness).select(*columns)
    if replace_own:
        # Naming the event time keeps Spark from dropping them before they are counted.
        ticks = ticks.where(~is_heartbeat("type") | F.col("event_time").isNull())
    beats = (heartbeats.withWatermark("event_time", lateness)
             .withColumn("partition", F.lit(-1))
             .withColumn("offset", epoch_second("event_time")).select(*columns))
    both = ticks.unionByName(beats).dropDuplicatesWithinWatermark([*jobs.RECORD_KEYS, "symbol"])
    return bar_ops.finish_bars(bar_ops.bar_aggregates(both), keep_window=keep_window)


def heartbeat_topic(spark, topic: str, streaming: bool = True) -> DataFrame:
    """The heartbeats of a topic, which may still be empty."""
    make_folder(spark, topic)
    return (stream_table(spark, topic, HEARTBEATS) if streaming
            else spark.read.schema(HEARTBEATS).parquet(topic))


def start_live_bars(tick_stream: DataFrame, topic: str, out_dir: str, checkpoint_dir: str,
                    replace_own: bool = False, lateness: str = jobs.DEFAULT_LATENESS,
                    trigger: dict | None = None, message_writer=None):
    """The bar job over the tick topic and the heartbeat topic; outputs as ``start_tick_bars``."""
    ticks = tick_ops.staged_ticks(tick_ops.parse_tick_values(tick_stream))
    bars = bars_with_heartbeats(ticks, heartbeat_topic(tick_stream.sparkSession, topic),
                                replace_own, lateness)
    return jobs.start_tick_bars(tick_stream, out_dir, checkpoint_dir, trigger=trigger,
                                name="live_bars", message_writer=message_writer, bars=bars)


def start_feed_to_chart(feed_stream: DataFrame, watchlist: DataFrame, closes: DataFrame,
                        out_dir: str, checkpoint_dir: str, lateness: str = jobs.DEFAULT_LATENESS,
                        trigger: dict | None = None, message_writer=None) -> list:
    """Captured feed lines in, one chart row per watched symbol and second out.

    Bars and averages come from one chain of windows: the group of the fifteen seconds that end
    with a bar holds the bar and all it takes for its trailing averages, so nothing is joined
    across micro-batches. ``out_dir`` receives ``chart``, ``bars``, ``averages`` (both by trading
    date), ``messages`` keyed by symbol, ``heartbeats`` and ``rejects``. Returns the queries.
    """
    trigger = trigger or {"processingTime": "1 second"}
    topic = os.path.join(out_dir, "heartbeats")
    classified = feed_ops.classify(feed_ops.parse_feed(feed_stream), watchlist)
    ticks = (feed_ops.feed_ticks(classified, closes).withColumn("partition", F.lit(0))
             .withColumnRenamed("line_id", "offset"))
    beats = start_session_heartbeats(ticks, watchlist, closes, topic,
                                     os.path.join(checkpoint_dir, "heartbeats"), trigger)
    if trigger.get("availableNow"):
        beats.awaitTermination()  # a run over what is there reads only topics that are there
    bars = bars_with_heartbeats(ticks, heartbeat_topic(feed_stream.sparkSession, topic),
                                lateness=lateness, keep_window=True)
    groups = avg_ops.window_groups(bars.withColumn("_t", F.window_time("window")), time_col="_t",
                                   trailing=True)
    message_writer = message_writer or jobs._file_writer(os.path.join(out_dir, "messages"))

    def dated(rows: DataFrame, name: str, batch_id: int) -> None:
        (rows.withColumn("trade_date", local_date("start")).write.mode("overwrite")
         .partitionBy("trade_date")
         .parquet(jobs.batch_folder(os.path.join(out_dir, name), batch_id)))

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            closed = batch.where(F.col("_bar").isNotNull()).select("_bar.*")
            averages = avg_ops.finish_averages(avg_ops.window_aggregates(batch))
            dated(closed, "bars", batch_id)
            dated(averages, "averages", batch_id)
            message_writer(messages.encode(closed).unionByName(messages.encode(averages)), batch_id)
            jobs._write_batch(pair_bars_with_averages(closed, averages),
                              os.path.join(out_dir, "chart"), batch_id)
        finally:
            batch.unpersist()

    return [beats,
            jobs._start(groups, "chart", os.path.join(checkpoint_dir, "chart"), trigger, sink=sink),
            jobs._start(feed_ops.rejected_lines(classified), "chart_rejects",
                        os.path.join(checkpoint_dir, "rejects"), trigger,
                        path=os.path.join(out_dir, "rejects"))]
