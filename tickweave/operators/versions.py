"""Decode bar and average messages and keep the final version of each window.

Upstream jobs may publish a window more than once (a partial version first, a complete one
later) and a broker may deliver a message again. The final version of a key is the one with
the latest ``current_time``, then the highest offset. Selecting it is an aggregate with
``max_by`` on a packed version key: map-side partial aggregation collapses repeats before the
shuffle, so even a key repeated a huge number of times costs one row per map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickweave import schemas
from tickweave.functions.columns import decode_json, local_date, version_key

BAR_KEY = ("symbol", "start")
AVERAGE_KEY = ("symbol", "MA_type", "start")
_TIME_FIELDS = ("start", "end", "current_time", "last_data_time")


def _decode(log: DataFrame, json_schema, fields, required) -> DataFrame:
    parsed = decode_json(log, "value", json_schema)
    cols = []
    for name, dtype in fields:
        c = F.col(f"_j.{name}")
        if name in _TIME_FIELDS:
            c = c.try_cast("timestamp")
        cols.append(c.alias(name))
    decoded = parsed.select("offset", "partition", "ingest_time", "key", "value",
                            "_is_object", *cols)
    ok = F.col("_is_object")
    for name in required:
        ok = ok & F.col(name).isNotNull()
    return decoded.withColumn("_accepted", ok).drop("_is_object")


def decode_bar_messages(log: DataFrame) -> DataFrame:
    """Every bar-topic record with its fourteen decoded fields and an ``_accepted`` flag.

    Times are read from ISO text with a zone offset; counts and sizes are 64-bit. A value
    that is not a JSON object or lacks symbol or start is not accepted.
    """
    return _decode(log, schemas.BAR_JSON, schemas.BAR_FIELDS, BAR_KEY)


def decode_average_messages(log: DataFrame) -> DataFrame:
    """Every average-topic record decoded; symbol, MA_type and start are required."""
    return _decode(log, schemas.AVERAGE_JSON, schemas.AVERAGE_FIELDS, AVERAGE_KEY)


def rejected_messages(decoded: DataFrame) -> DataFrame:
    """Quarantine rows: records that could not be decoded, with offset and raw value."""
    return decoded.where(~F.col("_accepted")).select("partition", "offset", "ingest_time",
                                                     "key", "value")


def keep_latest(decoded: DataFrame, key, columns, count_versions: bool = False) -> DataFrame:
    """One row per key: the version with the latest current_time, then highest offset.

    Keeps ``offset`` of the kept record; ``count_versions`` adds ``_versions``, the number of
    records (repeats included) that carried the key.
    """
    payload = [c for c in columns if c not in key] + ["offset"]
    measures = [F.max_by(F.struct(*payload), version_key("current_time", "offset"))
                .alias("_v")]
    if count_versions:
        measures.append(F.count(F.lit(1)).alias("_versions"))
    kept = decoded.groupBy(*key).agg(*measures)
    return kept.select(*key, *[F.col(f"_v.{c}").alias(c) for c in payload],
                       *(["_versions"] if count_versions else []))


def with_storage_columns(kept: DataFrame, columns, extra=()) -> DataFrame:
    return kept.select(*columns, local_date("start").alias("trade_date"),
                       F.col("offset").alias("source_offset"), *extra)


def final_bars(log: DataFrame) -> DataFrame:
    """Daily bar table rows: final bar per (symbol, start), with trade_date and source_offset."""
    decoded = decode_bar_messages(log).where("_accepted")
    kept = keep_latest(decoded, BAR_KEY, schemas.BAR_COLUMNS)
    return with_storage_columns(kept, schemas.BAR_COLUMNS)


def final_averages(log: DataFrame, count_versions: bool = False) -> DataFrame:
    """Daily average table rows: final average per (symbol, MA_type, start)."""
    decoded = decode_average_messages(log).where("_accepted")
    kept = keep_latest(decoded, AVERAGE_KEY, schemas.AVERAGE_COLUMNS, count_versions)
    return with_storage_columns(kept, schemas.AVERAGE_COLUMNS,
                                 ["_versions"] if count_versions else [])
