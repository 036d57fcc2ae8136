"""Continuous jobs: the bar job, the average jobs, storage, the chart feed and live ingest.

Every job takes streaming DataFrames (a broker topic through ``sources.tables.kafka_topic`` or
a folder of landed files through ``sources.tables.stream_table``) and returns started
``StreamingQuery`` objects. Design rules:

* Windows are event-time windows under a watermark (the lateness allowance), aggregated by
  Spark's state store in append mode, so each window is emitted once, final, however the
  input is split into micro-batches and across restarts from the checkpoint.
* Sinks are idempotent per micro-batch: a batch writes into its own ``batch_id=N`` folder
  with overwrite, or merges by key, so a batch replayed after a failure replaces its own
  output instead of duplicating it. Sink errors propagate and fail the query.
* Every query keeps its progress in its own checkpoint folder (which must be on shared
  storage on a cluster).
"""

from __future__ import annotations

import os
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickweave import schemas
from tickweave.functions.columns import local_date
from tickweave.operators import averages as avg_ops
from tickweave.operators import bars as bar_ops
from tickweave.operators import feed as feed_ops
from tickweave.operators import ticks as tick_ops
from tickweave.operators.heartbeats import live_heartbeats
from tickweave.operators import versions
from tickweave.operators.quotes import quote_board
from tickweave.plans.series import pair_bars_with_averages, tag_feed
from tickweave.sinks import messages
from tickweave.sinks import tables as sink_tables

DEFAULT_LATENESS = "10 minutes"
RECORD_KEYS = ["partition", "offset"]


# ---------------------------------------------------------------------------------------
# Stream transformations (usable in batch as well, but written for streams)


def tick_bar_stream(tick_stream: DataFrame, lateness: str = DEFAULT_LATENESS,
                    keep_window: bool = False, most_ahead: str | None = None) -> DataFrame:
    """Final one-second bars from a tick-topic stream.

    Copies of a record are dropped within the lateness allowance; ticks arriving after their
    window has closed (event time older than the watermark) are dropped by Spark. Ticks whose
    time is later than their arrival by more than ``most_ahead`` are set aside before they can
    move the watermark and so make other ticks late.
    """
    ticks = tick_ops.staged_ticks(tick_ops.parse_tick_values(tick_stream))
    if most_ahead:
        ticks = ticks.where(~tick_ops.is_ahead(most_ahead))
    ticks = (ticks.withWatermark("event_time", lateness)
             .dropDuplicatesWithinWatermark(RECORD_KEYS))
    return bar_ops.finish_bars(bar_ops.bar_aggregates(ticks), keep_window=keep_window)


def tick_reject_stream(tick_stream: DataFrame, lateness: str = DEFAULT_LATENESS,
                       most_ahead: str | None = None) -> DataFrame:
    """Undecodable tick-topic records with a reason, copies of a record dropped.

    They may have no event time, so the broker's append time bounds the state.
    """
    return (tick_ops.rejected_ticks(tick_ops.parse_tick_values(tick_stream), most_ahead)
            .withWatermark("ingest_time", lateness)
            .dropDuplicatesWithinWatermark(RECORD_KEYS))


def chained_average_stream(tick_stream: DataFrame, lateness: str = DEFAULT_LATENESS,
                           lengths=avg_ops.DEFAULT_LENGTHS) -> DataFrame:
    """Ticks -> bars -> moving averages in one stream, without an intermediate table.

    The averages slide over ``window_time`` of the bar windows, which carries the ticks'
    watermark into the second stateful aggregation.
    """
    bars = (tick_bar_stream(tick_stream, lateness, keep_window=True)
            .withColumn("_t", F.window_time("window")))
    return avg_ops.moving_averages(bars, lengths, time_col="_t")


def latest_bar_stream(bar_stream: DataFrame, lateness: str = DEFAULT_LATENESS) -> DataFrame:
    """Final version of each (symbol, start) of a bar-topic stream.

    A later version (later current_time, then higher offset) replaces an earlier one while
    the bar's second is within the lateness allowance; the kept bar is emitted once.
    """
    decoded = (versions.decode_bar_messages(bar_stream).where("_accepted")
               .withWatermark("start", lateness))
    payload = [c for c in schemas.BAR_COLUMNS if c not in versions.BAR_KEY] + ["offset"]
    # The event-time window is the only time-typed key, so the stream has one event-time
    # column; the exact start travels as microseconds.
    kept = (decoded
            .groupBy(F.window("start", "1 second").alias("_w1"), "symbol",
                     F.unix_micros("start").alias("_start_us"))
            .agg(F.max_by(F.struct(*payload), versions.version_key()).alias("_v")))
    return kept.select("_w1", "symbol", F.timestamp_micros("_start_us").alias("start"),
                       *[F.col(f"_v.{c}").alias(c) for c in payload])


def bar_average_stream(bar_stream: DataFrame, lateness: str = DEFAULT_LATENESS,
                       lengths=avg_ops.DEFAULT_LENGTHS) -> DataFrame:
    """Moving averages of the final bars of a bar-topic stream."""
    kept = latest_bar_stream(bar_stream, lateness).withColumn("_t", F.window_time("_w1"))
    return avg_ops.moving_averages(kept, lengths, time_col="_t")


# ---------------------------------------------------------------------------------------
# Sinks


def batch_folder(root: str, batch_id: int) -> str:
    return os.path.join(root, f"batch_id={batch_id}")


def read_batches(spark, root: str) -> DataFrame:
    """Everything a batch-folder sink holds (one copy per batch, however often retried)."""
    return spark.read.parquet(root).drop("batch_id")


def _write_batch(df: DataFrame, root: str, batch_id: int, order_by=()) -> None:
    out = df.sortWithinPartitions(*order_by) if order_by else df
    out.write.mode("overwrite").parquet(batch_folder(root, batch_id))


def _start(df: DataFrame, name: str, checkpoint: str, trigger: dict, sink=None,
           path: str | None = None, mode: str = "append"):
    writer = (df.writeStream.queryName(name).outputMode(mode)
              .option("checkpointLocation", checkpoint).trigger(**trigger))
    if sink is not None:
        return writer.foreachBatch(sink).start()
    return writer.format("parquet").start(path)


def _file_writer(root: str):
    """Messages of a batch into the batch's own folder; helper ordering columns dropped."""
    def write(msgs: DataFrame, batch_id: int) -> None:
        _write_batch(msgs.drop(*[c for c in msgs.columns if c.startswith("_")]), root, batch_id)
    return write


def start_tick_bars(tick_stream: DataFrame, out_dir: str, checkpoint_dir: str,
                    lateness: str = DEFAULT_LATENESS, trigger: dict | None = None,
                    name: str = "tick_bars", message_writer=None, most_ahead: str | None = None,
                    bars: DataFrame | None = None):
    """The bar job: final bars as keyed JSON messages (ordered by start) and as a typed
    table, plus the quarantine of undecodable records. Returns (bar query, reject query).

    ``message_writer(messages, batch_id)`` publishes the messages (for example
    ``sinks.messages.kafka_writer``); by default they land in ``out_dir/messages``.
    ``most_ahead`` is that of ``tick_bar_stream``; ``bars`` replaces the bars of that stream.
    """
    trigger = trigger or {"processingTime": "1 second"}
    if bars is None:
        bars = tick_bar_stream(tick_stream, lateness, most_ahead=most_ahead)
    table_dir = os.path.join(out_dir, "bars")
    message_writer = message_writer or _file_writer(os.path.join(out_dir, "messages"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            _write_batch(batch, table_dir, batch_id, ("start", "symbol"))
            msgs = messages.encode(batch.withColumn("_start", F.col("start")), "symbol",
                                   keep=("_start",))
            message_writer(msgs.sortWithinPartitions("_start", "key"), batch_id)
        finally:
            batch.unpersist()

    bar_query = _start(bars, name, os.path.join(checkpoint_dir, "bars"), trigger, sink=sink)
    rejects = _start(tick_reject_stream(tick_stream, most_ahead=most_ahead), f"{name}_rejects",
                     os.path.join(checkpoint_dir, "rejects"), trigger,
                     path=os.path.join(out_dir, "rejects"))
    return bar_query, rejects


def start_average_job(averages: DataFrame, out_dir: str, checkpoint_dir: str,
                      trigger: dict | None = None, name: str = "averages", keyed: bool = True,
                      message_writer=None):
    """Averages of all lengths as JSON messages on one output (ordered by start, then
    MA_type) and as a typed table; ``message_writer`` as in ``start_tick_bars``."""
    trigger = trigger or {"processingTime": "15 seconds"}
    table_dir = os.path.join(out_dir, "averages")
    message_writer = message_writer or _file_writer(os.path.join(out_dir, "messages"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            _write_batch(batch, table_dir, batch_id, ("start", "MA_type"))
            msgs = messages.encode(batch.withColumn("_start", F.col("start"))
                                   .withColumn("_ma", F.col("MA_type")),
                                   "symbol" if keyed else None, keep=("_start", "_ma"))
            message_writer(msgs.sortWithinPartitions("_start", "_ma"), batch_id)
        finally:
            batch.unpersist()

    return _start(averages, name, checkpoint_dir, trigger, sink=sink)


def start_store_tables(bar_stream: DataFrame, average_stream: DataFrame, bar_table: str,
                       average_table: str, checkpoint_dir: str, trigger: dict | None = None,
                       merge_every: int = 50):
    """Store every micro-batch of each topic in its daily table, keyed by window.

    Read the tables with ``sinks.tables.current_rows``. The trade date comes from the record's
    event time (its start), not from the day the job started. Returns (bar query, average query).
    """
    trigger = trigger or {"processingTime": "1 second"}

    def into(table: str, key, columns):
        return lambda batch, batch_id: sink_tables.store_batch(
            batch.sparkSession, table, batch, key, columns, batch_id, merge_every)

    bars = versions.decode_bar_messages(bar_stream).where("_accepted")
    avgs = versions.decode_average_messages(average_stream).where("_accepted")
    return (_start(bars, "store_bars", os.path.join(checkpoint_dir, "bars"), trigger,
                   sink=into(bar_table, versions.BAR_KEY, schemas.BAR_COLUMNS)),
            _start(avgs, "store_averages", os.path.join(checkpoint_dir, "averages"), trigger,
                   sink=into(average_table, versions.AVERAGE_KEY, schemas.AVERAGE_COLUMNS)))


def start_merged_feed(bar_stream: DataFrame, average_stream: DataFrame, out_dir: str,
                      checkpoint_dir: str, trigger: dict | None = None, message_writer=None):
    """Forward every bar and average record once, as a tagged table and as one message stream
    keyed by symbol; ``message_writer`` as in ``start_tick_bars``."""
    trigger = trigger or {"processingTime": "1 second"}
    table_dir = os.path.join(out_dir, "feed")
    message_writer = message_writer or _file_writer(os.path.join(out_dir, "messages"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            _write_batch(batch, table_dir, batch_id)
            message_writer(batch.select(F.coalesce("symbol", "key").alias("key"), "value"),
                           batch_id)
        finally:
            batch.unpersist()

    return _start(tag_feed(bar_stream, average_stream), "merged_feed", checkpoint_dir, trigger,
                  sink=sink)


def start_on_both_topics(bar_stream: DataFrame, average_stream: DataFrame, work_dir: str,
                         checkpoint_dir: str, name: str, changed, trigger: dict | None = None,
                         merge_every: int = 50):
    """Keep rows that depend on stored bars and averages up to date as either topic arrives.

    Every micro-batch is stored first. ``changed(bars, averages, stored)`` then returns the rows
    that the batch changes, where ``stored(dates)`` gives the stored bars and averages of some
    trading dates. They land in ``work_dir/name``, where ``sinks.tables.latest_changes`` finds
    the current ones. Nothing stored is rewritten, and a repeated batch changes nothing.
    """
    bar_table, avg_table = os.path.join(work_dir, "bars"), os.path.join(work_dir, "averages")
    fields = ["offset", "partition", "ingest_time", "key", "value"]
    tagged = (bar_stream.select(F.lit("bar").alias("_src"), *fields)
              .unionByName(average_stream.select(F.lit("average").alias("_src"), *fields)))

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch.persist()
        try:
            bars = versions.decode_bar_messages(batch.where("_src = 'bar'")).where("_accepted")
            avgs = (versions.decode_average_messages(batch.where("_src = 'average'"))
                    .where("_accepted"))
            sink_tables.store_batch(spark, bar_table, bars, versions.BAR_KEY, schemas.BAR_COLUMNS,
                                    batch_id, merge_every)
            sink_tables.store_batch(spark, avg_table, avgs, versions.AVERAGE_KEY,
                                    schemas.AVERAGE_COLUMNS, batch_id, merge_every)

            def stored(dates) -> tuple[DataFrame, DataFrame]:
                # An average is dated by its start, which may lie on the day before its end.
                before = {date - timedelta(days=1) for date in dates}
                return (sink_tables.current_rows(spark, bar_table, versions.BAR_KEY,
                                                 schemas.BAR_COLUMNS, dates),
                        sink_tables.current_rows(spark, avg_table, versions.AVERAGE_KEY,
                                                 schemas.AVERAGE_COLUMNS, before | set(dates)))

            _write_batch(changed(bars, avgs, stored), os.path.join(work_dir, name), batch_id)
        finally:
            batch.unpersist()

    return _start(tagged, name, checkpoint_dir, trigger or {"processingTime": "1 second"},
                  sink=sink)


def distinct_dates(rows: DataFrame, column: str = "trade_date") -> set:
    """The few trading dates of some rows, to be used as literals that prune partitions."""
    return {row[0] for row in rows.select(column).distinct().collect()} - {None}


def start_bars_with_averages(bar_stream: DataFrame, average_stream: DataFrame, work_dir: str,
                             checkpoint_dir: str, trigger: dict | None = None):
    """Keep each bar paired with its trailing averages as both topics arrive.

    Only the pairs whose bar or averages a micro-batch brings are made anew, so late averages
    update bars that were sent before.
    """
    def changed(bars: DataFrame, avgs: DataFrame, stored) -> DataFrame:
        ends = bars.select("symbol", "end").unionByName(avgs.select("symbol", "end")).distinct()
        last_second = F.col("end") - F.expr("INTERVAL 1 SECOND")
        kept_bars, kept_avgs = stored(distinct_dates(
            ends.select(local_date(last_second).alias("trade_date"))))
        return pair_bars_with_averages(kept_bars.join(ends, ["symbol", "end"], "left_semi"),
                                       kept_avgs.join(ends, ["symbol", "end"], "left_semi"))

    return start_on_both_topics(bar_stream, average_stream, work_dir, checkpoint_dir,
                                "bars_with_averages", changed, trigger)


def start_quote_board(bar_stream: DataFrame, average_stream: DataFrame, work_dir: str,
                      checkpoint_dir: str, trigger: dict | None = None):
    """Keep one current quote per symbol as both topics arrive.

    A micro-batch renews the quotes of its own symbols only. A symbol's latest date is that of
    its quote so far or one that the batch brings, so no other dates are read.
    """
    board = os.path.join(work_dir, "quote_board")

    def changed(bars: DataFrame, avgs: DataFrame, stored) -> DataFrame:
        symbols = bars.select("symbol").unionByName(avgs.select("symbol")).distinct()
        dates = distinct_dates(bars.select(local_date("start").alias("trade_date")))
        if sink_tables.table_exists(bars.sparkSession, board):
            quotes = sink_tables.latest_changes(bars.sparkSession, board, ["symbol"])
            dates |= distinct_dates(quotes.join(symbols, "symbol", "left_semi"))
        return quote_board(*(rows.join(symbols, "symbol", "left_semi") for rows in stored(dates)))

    return start_on_both_topics(bar_stream, average_stream, work_dir, checkpoint_dir,
                                "quote_board", changed, trigger)


def start_feed_ingest(feed_stream: DataFrame, watchlist: DataFrame, closes: DataFrame,
                      out_dir: str, checkpoint_dir: str, trigger: dict | None = None):
    """Continuous feed ingest: tick records per watchlist partition, and quarantined lines.

    Malformed lines are classified, never raised, so they cannot stop the stream. Returns
    (tick query, reject query).
    """
    trigger = trigger or {"processingTime": "1 second"}
    classified = feed_ops.classify(feed_ops.parse_feed(feed_stream), watchlist)
    ticks = feed_ops.feed_ticks(classified, closes).select(*feed_ops.FEED_TICK_COLUMNS)
    table_dir = os.path.join(out_dir, "ticks")
    messages_dir = os.path.join(out_dir, "messages")

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            _write_batch(batch, table_dir, batch_id)
            msgs = (messages.encode(batch, None, keep=("partition_no",))
                    .withColumnRenamed("partition_no", "partition"))
            (msgs.repartition("partition", F.pmod(F.xxhash64("value"), F.lit(messages.SPREAD))).write.mode("overwrite").partitionBy("partition")
             .parquet(batch_folder(messages_dir, batch_id)))
        finally:
            batch.unpersist()

    tick_query = _start(ticks, "feed_ingest", os.path.join(checkpoint_dir, "ticks"), trigger,
                        sink=sink)
    reject_query = _start(feed_ops.rejected_lines(classified), "feed_rejects",
                          os.path.join(checkpoint_dir, "rejects"), trigger,
                          path=os.path.join(out_dir, "rejects"))
    return tick_query, reject_query


def live_heartbeat_stream(spark, watchlist: DataFrame, closes: DataFrame | None = None):
    """One heartbeat per watched symbol for every wall-clock second (rate source)."""
    return live_heartbeats(spark, watchlist, closes)
