"""Trading views of ticks, bars and averages: order flow, market breadth, signals and history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickweave import schemas
from tickweave.functions.columns import is_trade, local_date
from tickweave.operators.heartbeats import per_watched_symbol


def order_flow(ticks: DataFrame) -> DataFrame:
    """Size bought and sold per symbol and minute, told by the direction of the price.

    A trade above the last different price of its day is a buy, one below it a sell; before
    the first change of price it is undecided. Trades are ordered by time, serial number and
    price, and a message published again counts once. ``ticks`` has the raw ``value``.

    Prices are followed inside each minute first and then from minute to minute, so a busy
    symbol is never sorted as a whole.
    """
    trades = (ticks.where(is_trade() & F.col("price").isNotNull())
              .select("symbol", "trade_date", "event_time",
                      F.date_trunc("minute", "event_time").alias("minute"),
                      F.col("serial").try_cast("long").alias("serial"), "price",
                      F.coalesce("size", F.lit(0)).alias("size"),
                      F.unhex(F.sha2("value", 256)).alias("text")).distinct())
    in_minute = Window.partitionBy("symbol", "minute").orderBy("event_time", "serial", "price")
    step = F.signum(F.col("price") - F.lag("price").over(in_minute))
    sided = (trades.withColumn("step", F.when(step != 0, step))
             .withColumn("side", F.last("step", ignorenulls=True).over(in_minute)))
    order = F.struct("event_time", "serial", "price")

    def size_of(chosen: F.Column) -> F.Column:
        return F.coalesce(F.sum(F.when(chosen, F.col("size"))), F.lit(0))

    minutes = sided.groupBy("symbol", "trade_date", "minute").agg(
        size_of(F.col("side") > 0).alias("bought"), size_of(F.col("side") < 0).alias("sold"),
        size_of(F.col("side").isNull()).alias("opening"),
        F.min(order)["price"].alias("first_price"), F.max(order)["price"].alias("last_price"),
        F.max_by("side", F.when(F.col("side").isNotNull(), order)).alias("last_side"))
    in_day = Window.partitionBy("symbol", "trade_date").orderBy("minute")
    step = F.signum(F.col("first_price") - F.lag("last_price").over(in_day))
    before = F.last("closing", ignorenulls=True).over(
        in_day.rowsBetween(Window.unboundedPreceding, -1))
    carried = (minutes.withColumn("step", F.when(step != 0, step))
               .withColumn("closing", F.coalesce("last_side", "step"))
               .withColumn("opened", F.coalesce(F.col("step"), before)))

    def with_opening(sizes: str, chosen: F.Column) -> F.Column:
        return F.col(sizes) + F.when(chosen, F.col("opening")).otherwise(0)

    sizes = carried.select(
        "symbol", "minute", with_opening("bought", F.col("opened") > 0).alias("buy_size"),
        with_opening("sold", F.col("opened") < 0).alias("sell_size"),
        F.when(F.col("opened").isNull(), F.col("opening")).otherwise(0).alias("undecided_size"))
    return sizes.withColumn("imbalance", F.try_divide(
        (F.col("buy_size") - F.col("sell_size")).cast("double"),
        (F.col("buy_size") + F.col("sell_size")).cast("double")))


def market_overview(feed_ticks: DataFrame, instruments: DataFrame) -> DataFrame:
    """Per session minute and board: instruments above, below and at their previous close.

    ``feed_ticks`` are ticks of all instruments with the captured text as ``raw``. An
    instrument keeps its last price until it trades again. Without a trade or a usable
    previous close it is unrated. Turnover counts each captured text once.

    Only changes of an instrument's standing are summed, so the work follows the trades and
    not the number of instruments times minutes.
    """
    listed = instruments.select("symbol", "board").distinct()
    trades = (feed_ticks.where(is_trade() & (F.col("price") > 0))
              .select("symbol", F.col("trade_date").alias("session_date"),
                      F.date_trunc("minute", "event_time").alias("minute"), "event_time",
                      F.col("serial").try_cast("long").alias("serial"), "line_id", "price",
                      (F.col("price") * F.coalesce("size", F.lit(0))).alias("money"),
                      F.col("yesterday_price").alias("close"),
                      F.unhex(F.sha2("raw", 256)).alias("text")))
    texts = (trades.groupBy("symbol", "session_date", "minute", "event_time", "serial", "price",
                            "money", "close", "text").agg(F.max("line_id").alias("line_id")))
    traded = (texts.groupBy("symbol", "session_date", "minute")
              .agg(F.max(F.struct("event_time", "serial", "line_id", "price"))["price"]
                   .alias("price"), F.max("close").alias("close"), F.sum("money").alias("money")))
    standing = F.when(F.col("close") > 0, F.signum(F.col("price") - F.col("close")))
    before = F.lag("standing").over(
        Window.partitionBy("symbol", "session_date").orderBy("minute"))
    moves = traded.withColumn("standing", standing).withColumn("before", before)
    sides = {"advancing": 1, "declining": -1, "unchanged": 0}
    changes = (moves.join(listed, "symbol").groupBy("session_date", "minute", "board")
               .agg(F.sum("money").alias("money"), *[
                   F.sum(F.when(F.col("standing") == side, 1).otherwise(0)
                         - F.when(F.col("before") == side, 1).otherwise(0)).alias(name)
                   for name, side in sides.items()]))
    sessions = traded.groupBy("session_date").agg(F.min("minute").alias("first"),
                                                  F.max("minute").alias("last"))
    boards = listed.groupBy("board").agg(F.count(F.lit(1)).alias("listed"))
    grid = per_watched_symbol(sessions, boards.select(F.col("board").alias("symbol"),
                                                      F.col("listed").alias("partition_no")))
    minutes = grid.select(
        "session_date", F.col("symbol").alias("board"), F.col("partition_no").alias("listed"),
        F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 MINUTE"))).alias("minute"))
    so_far = Window.partitionBy("session_date", "board").orderBy("minute")
    counted = minutes.join(changes, ["session_date", "minute", "board"], "left").select(
        "session_date", "minute", "board", "listed",
        *[F.coalesce(F.sum(name).over(so_far), F.lit(0)).alias(name) for name in sides],
        F.coalesce("money", F.lit(0.0)).alias("turnover"))
    rated = F.col("advancing") + F.col("declining") + F.col("unchanged")
    return counted.select("session_date", "minute", "board", *sides,
                          (F.col("listed") - rated).alias("unrated"), "turnover")


def crossovers(averages: DataFrame) -> DataFrame:
    """Seconds at which a symbol's 5-second average crosses its 15-second average.

    Ordering runs per symbol and local day over at most one row per second.
    """
    pairs = (averages.where(F.col("count_of_vwap") > 0)
             .groupBy("symbol", "end")
             .agg(*[F.max(F.when(F.col("MA_type") == f"{n}_MA_data", F.col("sma_value")))
                    .alias(f"sma_{n}") for n in (5, 15)])
             .withColumn("side", F.signum(F.col("sma_5") - F.col("sma_15")))
             .where(F.col("side") != 0)
             .withColumn("trade_date", local_date("end")))
    before = F.lag("side").over(Window.partitionBy("symbol", "trade_date").orderBy("end"))
    return (pairs.withColumn("before", before).where(F.col("side") != F.col("before"))
            .select("symbol", "end", F.when(F.col("side") > 0, "up").otherwise("down")
                    .alias("direction"), "sma_5", "sma_15"))


def crossover_positions(crossings: DataFrame, bars: DataFrame) -> DataFrame:
    """Positions opened when the short average rises above the long one, closed when it falls.

    Orders are filled by the first traded bar from the signal on. A position without such a
    bar for its exit closes with the day's last traded bar. Signals and bars of a symbol and
    day, at most two a second, are ordered together.
    """
    fill = F.struct(F.col("start").alias("time"), F.col("vwap_price_per_sec").alias("price"))
    traded = (bars.where((F.col("size_per_sec") > 0) & F.col("vwap_price_per_sec").isNotNull())
              .select("symbol", local_date("start").alias("trade_date"),
                      F.col("start").alias("time"), fill.alias("fill"),
                      F.lit(None).cast("string").alias("direction")))
    signals = crossings.select("symbol", local_date("end").alias("trade_date"),
                               F.col("end").alias("time"),
                               F.lit(None).cast(traded.schema["fill"].dataType).alias("fill"),
                               "direction")
    # From the day's end backwards, a bar comes before a signal of the same second.
    backwards = (Window.partitionBy("symbol", "trade_date")
                 .orderBy(F.desc("time"), F.col("direction").asc_nulls_first())
                 .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    filled = (traded.unionByName(signals)
              .withColumn("next", F.last("fill", ignorenulls=True).over(backwards))
              .withColumn("closing", F.first("fill", ignorenulls=True).over(backwards))
              .where(F.col("direction").isNotNull()))
    # Signals alternate, so the one after a rise is the fall that ends the position.
    in_order = Window.partitionBy("symbol", "trade_date").orderBy("time")
    positions = (filled.withColumn("exit", F.lead("next").over(in_order))
                 .where((F.col("direction") == "up") & F.col("next").isNotNull())
                 .withColumn("at_close", F.col("exit").isNull())
                 .withColumn("exit", F.coalesce("exit", "closing")))
    gain = (F.col("exit.price") - F.col("next.price")) / F.nullif(F.col("next.price"), F.lit(0.0))
    return positions.select(
        "symbol", "trade_date", F.col("time").alias("signal_time"),
        F.col("next.time").alias("entry_time"), F.col("next.price").alias("entry_price"),
        F.col("exit.time").alias("exit_time"), F.col("exit.price").alias("exit_price"),
        "at_close", (gain * 100).alias("return_pct"))


def bar_history(decoded: DataFrame) -> DataFrame:
    """Every version of a bar that was current for a time, and the offset that replaced it.

    In offset order, a record takes effect unless an earlier one of the same symbol and second
    has a later ``current_time`` (NULL is the earliest). For any offset M, the rows up to M
    that are not replaced up to M are the bar table as it stood then.
    """
    versions = Window.partitionBy("symbol", "start").orderBy("offset")
    written = F.coalesce(F.unix_micros("current_time"), F.lit(-2 ** 63).cast("long"))
    latest = F.max("_written").over(versions.rowsBetween(Window.unboundedPreceding, 0))
    current = (decoded.where("_accepted").withColumn("_written", written)
               .withColumn("_latest", latest).where(F.col("_written") == F.col("_latest")))
    return current.select(*schemas.BAR_COLUMNS, local_date("start").alias("trade_date"),
                          F.col("offset").alias("source_offset"),
                          F.col("ingest_time").alias("known_at"),
                          F.lead("offset").over(versions).alias("replaced_by"))


def without_replaced(history: DataFrame) -> DataFrame:
    """The current bars of a history; writing them in its place drops the replaced versions."""
    return history.where(F.col("replaced_by").isNull())
