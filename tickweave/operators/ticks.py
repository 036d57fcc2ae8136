"""Decode tick-topic records into typed ticks, and quarantine the ones that cannot be ticks.

A record is identified by ``(partition, offset)``: a row landed twice is one record, while the
same message published again at another offset is a second record (and counts again).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickweave import schemas
from tickweave.functions.columns import (
    decode_json, digits_to_micros, local_date, micros_to_timestamp, text_field)


def distinct_records(log: DataFrame, keys=("partition", "offset")) -> DataFrame:
    """Collapse rows that landed twice. Copies are identical, so any one may stand for all;
    the map-side partial aggregate drops copies before anything is shuffled."""
    return log.dropDuplicates(list(keys))


def parse_tick_values(log: DataFrame) -> DataFrame:
    """Add the decoded JSON (``_j``), an object check and the event time in microseconds.

    Decoding is permissive: a field of the wrong type becomes NULL and the rest of the record
    survives; text that is not a JSON object never stops the job.
    """
    return (decode_json(log, "value", schemas.TICK_JSON)
            .withColumn("_micros", digits_to_micros(F.col("_j.time")))
            .withColumn("_symbol", _text("symbol")))


def _text(name: str) -> F.Column:
    return text_field("value", f"$.{name}", F.col(f"_j.{name}"))


def _tick_condition() -> F.Column:
    return (F.col("_is_object") & F.col("_symbol").isNotNull()
            & F.col("_micros").isNotNull())


def staged_ticks(parsed: DataFrame, offset_seconds: int | None = None,
                 keep_value: bool = False) -> DataFrame:
    """Typed tick rows with ``event_time`` and the local ``trade_date`` (and the raw
    ``value`` when ``keep_value``)."""
    event_time = micros_to_timestamp(F.col("_micros"))
    date = local_date(event_time) if offset_seconds is None else local_date(event_time,
                                                                           offset_seconds)
    return (parsed.where(_tick_condition())
            .select(
                "partition", "offset", "ingest_time",
                F.col("_symbol").alias("symbol"),
                *[_text(name).alias(name) for name in ("type", "exchange", "market")],
                F.col("_j.price").alias("price"), F.col("_j.size").alias("size"),
                F.col("_j.bid").alias("bid"), F.col("_j.ask").alias("ask"),
                F.col("_j.volume").alias("volume"),
                F.col("_j.isContinuous").alias("is_continuous"),
                F.col("_j.serial").alias("serial"),
                *[_text(name).alias(name) for name in ("id", "channel")],
                F.col("_j.yesterday_price").alias("yesterday_price"),
                event_time.alias("event_time"), date.alias("trade_date"),
                *(["value"] if keep_value else [])))


def is_ahead(most_ahead: str) -> F.Column:
    """Whether a tick bears a time later than its arrival by more than ``most_ahead``."""
    limit = F.col("ingest_time") + F.expr(f"INTERVAL {most_ahead}")
    return F.coalesce(F.col("event_time") > limit, F.lit(False))


def rejected_ticks(parsed: DataFrame, most_ahead: str | None = None) -> DataFrame:
    """Records that cannot become ticks, with the first reason that applies.

    With ``most_ahead``, ticks that are further ahead of their arrival are rejected as well.
    """
    if most_ahead:
        ahead = (staged_ticks(parsed, keep_value=True).where(is_ahead(most_ahead))
                 .select("partition", "offset", "ingest_time", F.lit("ahead").alias("reason"),
                         "value"))
        return rejected_ticks(parsed).unionByName(ahead)
    reason = (F.when(~F.col("_is_object"), F.lit("not_json"))
              .when(F.col("_symbol").isNull(), F.lit("no_symbol"))
              .otherwise(F.lit("bad_time")))
    return (parsed.where(~_tick_condition())
            .select("partition", "offset", "ingest_time", reason.alias("reason"), "value"))


def decode_ticks(log: DataFrame) -> DataFrame:
    """Distinct tick-log records decoded to typed ticks (the tick staging rows).

    Copies of a record are identical, so decoding before de-duplication gives the same rows;
    it lets the shuffle carry only the typed columns a caller keeps instead of the JSON text.
    """
    return distinct_records(staged_ticks(parse_tick_values(log)))


def tick_records(log: DataFrame) -> DataFrame:
    """Decoded ticks with copies of a record not yet collapsed; pair with
    ``record_keys=("partition", "offset")`` in the aggregate that consumes them."""
    return staged_ticks(parse_tick_values(log))


RECORD_KEYS = ("partition", "offset")


def tick_rejects(log: DataFrame) -> DataFrame:
    """Distinct tick-log records that are not ticks, with a reason."""
    return distinct_records(rejected_ticks(parse_tick_values(log)))
