"""Message round trips and table writes: idempotent writes, merges and backfills."""

from __future__ import annotations

import os

import support
from pyspark.sql import functions as F

from tickweave import schemas
from tickweave.operators import versions
from tickweave.plans import averages, tables as table_plans
from tickweave.sinks import tables as sink_tables
from tickweave.sources import tables


def test_write_is_idempotent_and_merge_equals_full_table(spark, scratch_dir):
    data_dir = support.scale_dir("sf0.01")
    path = os.path.join(scratch_dir, "daily_bars")
    log = tables.bar_log(spark, data_dir)
    split = log.selectExpr("percentile_approx(offset, 0.5)").collect()[0][0]
    first = versions.final_bars(log.where(F.col("offset") < split))
    sink_tables.write_partitions(first, path)
    sink_tables.write_partitions(first, path)
    assert spark.read.parquet(path).count() == first.count()
    incoming = versions.decode_bar_messages(log.where(F.col("offset") >= split)).where("_accepted")
    sink_tables.merge_into_table(spark, path, incoming, versions.BAR_KEY, schemas.BAR_COLUMNS)
    stored = spark.read.parquet(path)
    full = table_plans.daily_bar_table(spark, data_dir)
    cols = full.columns
    assert stored.select(*cols).exceptAll(full).count() == 0
    assert full.exceptAll(stored.select(*cols)).count() == 0


def test_merge_law_for_any_split(spark):
    data_dir = support.scale_dir("sf0.001")
    full = table_plans.daily_average_table(spark, data_dir)
    for split in (0, 100, 10_000_000):
        merged = table_plans.daily_average_merge(spark, data_dir, split=split)
        assert merged.exceptAll(full).count() == 0 and full.exceptAll(merged).count() == 0


def test_backfill_replaces_only_chosen_dates(spark, scratch_dir):
    data_dir = support.scale_dir("sf0.001")
    path = os.path.join(scratch_dir, "bars_by_date")
    stored = averages.kept_bars(spark, data_dir)
    sink_tables.write_partitions(stored, path)
    dates = [r[0] for r in stored.select("trade_date").distinct().collect()]
    chosen = max(dates)
    rows = table_plans.bar_backfill(spark, data_dir, dates=[chosen])
    for _ in range(2):
        sink_tables.replace_dates(spark, rows, path, [chosen])
    table = spark.read.parquet(path)
    others = [d for d in dates if d != chosen]
    assert (table.where(F.col("trade_date").isin(others)).count()
            == stored.where(F.col("trade_date").isin(others)).count())
    assert table.where(F.col("trade_date") == chosen).count() == rows.count()
