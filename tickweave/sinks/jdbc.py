"""Relational store: one table per trading date, appended in small JDBC batches.

Each date's rows go to ``sec_table_YYYY_MM_DD`` (created when missing, with an auto-increment
id followed by the bar columns). Spark's JDBC writer sends ``batchsize`` rows per statement
batch and flushes the remainder at the end of every task, so a short last batch is never
lost; a failed insert fails the job instead of dropping rows. Appends are at-least-once: a
retried task may insert its rows again, so readers key on (symbol, start).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickweave.sinks.tables import table_name_for

BAR_DDL_COLUMNS = [
    ("symbol", "VARCHAR(10)"), ("type", "VARCHAR(50)"), ("start", "TIMESTAMP"),
    ("end", "TIMESTAMP"), ("current_time", "TIMESTAMP"), ("last_data_time", "TIMESTAMP"),
    ("real_data_count", "BIGINT"), ("filled_data_count", "BIGINT"),
    ("real_or_filled", "VARCHAR(10)"), ("vwap_price_per_sec", "DOUBLE"),
    ("size_per_sec", "BIGINT"), ("volume_till_now", "BIGINT"), ("yesterday_price", "DOUBLE"),
    ("price_change_percentage", "DOUBLE"),
]


def create_table_sql(name: str, identity: str = "GENERATED ALWAYS AS IDENTITY",
                     quote: str = '"') -> str:
    cols = ", ".join(f"{quote}{c}{quote} {t}" for c, t in BAR_DDL_COLUMNS)
    return f"CREATE TABLE {name} (id INT {identity} PRIMARY KEY, {cols})"


def _ensure_table(spark, url: str, properties: dict, name: str, ddl: str) -> None:
    """Create the date's table through the Spark driver's JDBC connection when it is missing."""
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in properties.items():
        props.setProperty(k, v)
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        meta = conn.getMetaData()
        found = meta.getTables(None, None, name.upper(), None).next() or \
            meta.getTables(None, None, name, None).next()
        if not found:
            conn.createStatement().execute(ddl)
    finally:
        conn.close()


def store_daily_bars(spark, bars: DataFrame, url: str, properties: dict,
                     batch_size: int = 10) -> list[str]:
    """Append bars (with ``trade_date``) to their date's table; returns the table names.

    The distinct dates of the input (a handful per run) are listed on the Spark driver to create
    the tables; the rows themselves are written by the executors.
    """
    named = bars.withColumn("_table", table_name_for("trade_date"))
    names = [r["_table"] for r in named.select("_table").distinct().collect()]
    cols = [c for c, _ in BAR_DDL_COLUMNS]
    for name in names:
        _ensure_table(spark, url, properties, name, create_table_sql(name))
        (named.where(F.col("_table") == name).select(*cols)
         .write.mode("append")
         .option("batchsize", str(batch_size))
         .jdbc(url, name, properties=properties))
    return names


def read_daily_bars(spark, url: str, properties: dict, names: list[str]) -> DataFrame:
    """Every stored row of the given date tables, with ``table_name`` and without ``id``."""
    cols = [c for c, _ in BAR_DDL_COLUMNS]
    frames = [spark.read.jdbc(url, name, properties=properties)
              .select(F.lit(name).alias("table_name"), *cols) for name in names]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
