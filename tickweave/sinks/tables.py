"""Date-partitioned tables: idempotent writes, key-based merges and date backfills.

All writes use dynamic partition overwrite, so a job that is re-run (or a micro-batch that is
retried) replaces the partitions it produces instead of adding duplicate rows, and partitions
it does not produce stay untouched. A merge reads only the partitions that incoming rows
touch, and materialises the merged rows beside the table before it overwrites them, because a
Spark job must not read files it is replacing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickweave.functions.columns import local_date
from tickweave.operators import versions

PARTITION_COLUMN = "trade_date"
SPREAD_MICROS = 600 * 1_000_000


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def table_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_path(spark, path)
    return fs.exists(hpath)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder unless it is there, so that a stream can wait for its first files."""
    fs, hpath = _fs_path(spark, path)
    fs.mkdirs(hpath)


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a staging folder that this run created (never a caller's path)."""
    fs, hpath = _fs_path(spark, path)
    fs.delete(hpath, True)


def write_partitions(df: DataFrame, path: str, partition_col: str = PARTITION_COLUMN,
                     order_by=(), spread_by=("symbol",)) -> None:
    """Replace exactly the partitions present in ``df``; create the table when missing.

    Rows are hash-spread by date, ``spread_by`` and ten-minute span of their event time, so
    neither a day nor its busiest symbol is written by one task.
    """
    spread = [F.col(c) for c in spread_by if c in df.columns]
    spread += [F.floor(F.unix_micros(c) / F.lit(SPREAD_MICROS))
               for c in ("start", "event_time") if c in df.columns][:1]
    out = df.repartition(partition_col, *spread)
    if order_by:
        out = out.sortWithinPartitions(*order_by)
    (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition_col).parquet(path))


def read_table(spark: SparkSession, path: str, schema=None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def merge_latest(existing: DataFrame, incoming: DataFrame, key, columns) -> DataFrame:
    """Stored rows merged with newly decoded records, keeping the latest version per key.

    A stored row keeps its version (``current_time``, ``source_offset``); an incoming record
    replaces it only with a later current_time, or the same one and a higher offset. Merging
    is associative, so merging in any number of steps equals one pass over all records.
    """
    stored = existing.select(*columns, F.col("source_offset").alias("offset"))
    fresh = incoming.select(*columns, "offset")
    kept = versions.keep_latest(stored.unionByName(fresh), key, columns)
    return versions.with_storage_columns(kept, columns)


def merge_into_table(spark: SparkSession, path: str, incoming: DataFrame, key, columns,
                     partition_col: str = PARTITION_COLUMN) -> None:
    """Upsert decoded records into the date-partitioned table at ``path``.

    Only the dates that incoming records touch are read and rewritten. The merged rows are
    first written beside the table. If replacing the partitions then fails, that copy stays,
    and the next merge takes its rows in, so that a retry ends with the full table.
    """
    incoming = incoming.withColumn(partition_col, local_date("start"))
    # One value per trading date; as literals they prune the table's partitions.
    dates = {row[0] for row in incoming.select(partition_col).distinct().collect()}
    pending = unfinished_merges(spark, path)
    stored = [read_table(spark, folder) for folder in pending]
    dates |= {row[0] for rows in stored for row in rows.select(partition_col).distinct().collect()}
    if not dates:
        return
    if table_exists(spark, path):
        stored.append(read_table(spark, path).where(F.col(partition_col).isin(list(dates))))
    if stored:
        existing = stored[0]
        for rows in stored[1:]:
            existing = existing.unionByName(rows)
        merged = merge_latest(existing, incoming, key, columns)
    else:
        merged = versions.with_storage_columns(
            versions.keep_latest(incoming, key, columns), columns)
    staged = f"{path}{MERGE_SUFFIX}/{uuid.uuid4().hex}"
    merged.write.parquet(staged)
    write_partitions(spark.read.parquet(staged), path, partition_col)
    for folder in pending:
        mark_merged(spark, folder)
    remove_own_folder(spark, staged)


MERGE_SUFFIX = "_merging"
MERGED_MARK = "_merged"


def unfinished_merges(spark: SparkSession, path: str) -> list[str]:
    """Complete copies of merged rows that never reached the table at ``path``."""
    fs, folder = _fs_path(spark, f"{path}{MERGE_SUFFIX}")
    if not fs.exists(folder):
        return []
    staged = [str(entry.getPath()) for entry in fs.listStatus(folder)]
    return [copy for copy in staged if table_exists(spark, f"{copy}/_SUCCESS")
            and not table_exists(spark, f"{copy}/{MERGED_MARK}")]


def mark_merged(spark: SparkSession, folder: str) -> None:
    """Note that a left-over copy has reached its table; the files themselves stay."""
    fs, mark = _fs_path(spark, f"{folder}/{MERGED_MARK}")
    fs.create(mark).close()


def store_batch(spark: SparkSession, path: str, incoming: DataFrame, key, columns, batch_id: int,
                merge_every: int = 50) -> None:
    """Add decoded records to the table at ``path`` without rewriting any stored day.

    A micro-batch lands in a folder of its own, which a repeated batch replaces. Every
    ``merge_every`` batches, those not merged yet go into the table together. Landed folders
    stay; those up to the highest ``merged/upto=N`` may be removed by whoever keeps the table.
    """
    rows = incoming.select(*columns, "offset").withColumn(PARTITION_COLUMN, local_date("start"))
    rows.write.mode("overwrite").parquet(f"{path}{ARRIVALS}/batches/batch_id={batch_id}")
    if (batch_id + 1) % merge_every == 0:
        merge_into_table(spark, path, unmerged_batches(spark, path), key, columns)
        make_folder(spark, f"{path}{ARRIVALS}/merged/upto={batch_id}")


ARRIVALS = "_arrivals"


def unmerged_batches(spark: SparkSession, path: str) -> DataFrame:
    """Landed records that are not in the table at ``path`` yet."""
    fs, folder = _fs_path(spark, f"{path}{ARRIVALS}/merged")
    done = [int(entry.getPath().getName().partition("=")[2]) for entry in fs.listStatus(folder)
            ] if fs.exists(folder) else []
    landed = spark.read.parquet(f"{path}{ARRIVALS}/batches")
    return landed.where(F.col("batch_id") > max(done, default=-1)).drop("batch_id")


def current_rows(spark: SparkSession, path: str, key, columns, dates=None) -> DataFrame:
    """What a table filled by ``store_batch`` holds now: the latest version of every key.

    ``dates`` limits the rows to some trading dates, and the reading to their partitions.
    """
    def chosen(rows: DataFrame) -> DataFrame:
        return rows if dates is None else rows.where(F.col(PARTITION_COLUMN).isin(list(dates)))

    fresh = chosen(unmerged_batches(spark, path))
    if table_exists(spark, path):
        return merge_latest(chosen(read_table(spark, path)), fresh, key, columns)
    return versions.with_storage_columns(versions.keep_latest(fresh, key, columns), columns)


def latest_changes(spark: SparkSession, path: str, key) -> DataFrame:
    """Rows of a folder of batches where a later batch replaces the rows of an earlier one."""
    rows = spark.read.parquet(path)
    payload = [c for c in rows.columns if c not in (*key, "batch_id")]
    kept = rows.groupBy(*key).agg(F.max_by(F.struct(*payload), "batch_id").alias("_row"))
    return kept.select(*key, "_row.*").select(*[c for c in rows.columns if c != "batch_id"])


def replace_dates(spark: SparkSession, rows: DataFrame, path: str, dates,
                  partition_col: str = PARTITION_COLUMN) -> None:
    """Backfill: overwrite the given dates' partitions with ``rows`` of those dates.

    A date without rows ends up empty. Other dates are untouched; running it twice leaves the
    same table as running it once.
    """
    chosen = rows.where(F.col(partition_col).isin(list(dates)))
    filled = {row[0] for row in chosen.select(partition_col).distinct().collect()}
    write_partitions(chosen, path, partition_col)
    for date in set(dates) - filled:
        if table_exists(spark, f"{path}/{partition_col}={date}"):
            (chosen.drop(partition_col).limit(0).write.mode("overwrite")
             .parquet(f"{path}/{partition_col}={date}"))


def table_name_for(date_col: str = PARTITION_COLUMN, prefix: str = "sec_table_"):
    """Relational table name of a date, such as sec_table_2026_03_02."""
    return F.concat(F.lit(prefix), F.date_format(F.col(date_col), "yyyy_MM_dd"))

