"""Intermediate tables on storage that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tickweave.session import checkpoint_path


def saved(frame: DataFrame, name: str) -> DataFrame:
    """Write a table under the shared checkpoint folder and read it back.

    This cuts lineage: a lost executor never repeats the work behind the table, and Spark
    knows the table's size when it plans joins with it.
    """
    path = checkpoint_path(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
