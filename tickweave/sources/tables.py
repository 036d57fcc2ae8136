"""Batch and streaming readers over Parquet landings of the topics and reference tables.

A landed topic has the columns a broker consumer sees (``offset``, ``partition``,
``ingest_time``, ``key``, ``value``); the same functions therefore serve a Kafka source, whose
``value`` is cast from bytes to text, and file replays of it.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed table; Parquet gives column pruning and filter pushdown for free."""
    return spark.read.parquet(table_path(data_dir, name))


def tick_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tick_log")


def bar_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bar_log")


def average_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "average_log")


def feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_lines")


def watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "watchlist")


def instruments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "instruments")


def prior_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Previous closes with repeated identical rows collapsed to one per (symbol, trade_date)."""
    pc = read_table(spark, data_dir, "prior_closes")
    return pc.groupBy("symbol", "trade_date").agg(F.max("close_price").alias("close_price"))


def stream_table(spark: SparkSession, path: str, schema, max_files: int | None = None,
                 ) -> DataFrame:
    """A file stream over a folder of Parquet files with a fixed schema (the offline stand-in
    for a broker topic); ``max_files`` bounds each micro-batch."""
    reader = spark.readStream.schema(schema).format("parquet")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.load(path)


def kafka_topic(spark: SparkSession, servers: str, topic: str, starting: str = "latest",
                max_offsets: int | None = 2000) -> DataFrame:
    """A broker topic as a stream with the landed-log columns.

    Requires the Kafka connector on the classpath; ``failOnDataLoss`` is off because the
    topics keep little history and a restarted job must go on from what is left.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting)
              .option("failOnDataLoss", "false"))
    if max_offsets:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets)
    return reader.load().select(
        "offset", "partition", F.col("timestamp").alias("ingest_time"),
        F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"))


def feed_text(spark: SparkSession, folder: str) -> DataFrame:
    """Captured feed messages from text files, as a feed table with a stable number per line.

    Only a line feed ends a message. ``line_id`` counts from 1 across the files in name order,
    so files added later under higher names change no earlier number. Every task numbers the
    lines of its own blocks of text; the sizes of the blocks before tell where each begins.
    """
    block = ["file", "block"]
    lines = (spark.read.option("lineSep", "\n").text(folder)
             .select(F.col("_metadata.file_path").alias("file"),
                     F.col("_metadata.file_block_start").alias("block"),
                     F.col("_metadata.file_modification_time").alias("received_at"),
                     F.col("value").alias("raw")))

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, seen = None, 0
        for batch in batches:
            places = []
            for own in zip(batch.column("file").to_pylist(), batch.column("block").to_pylist()):
                seen = seen + 1 if own == current else 1
                current = own
                places.append(seen)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(places, pa.int64())],
                                             [*batch.schema.names, "place"])

    schema = lines.withColumn("place", F.lit(0).cast("long")).schema
    # One row for each block of text, far fewer than lines.
    before = Window.orderBy(*block).rowsBetween(Window.unboundedPreceding, -1)
    begins = (lines.groupBy(*block).count()
              .select(*block, F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before")))
    return (lines.mapInArrow(number, schema).join(F.broadcast(begins), block)
            .select((F.col("before") + F.col("place")).alias("line_id"), "received_at", "raw"))
