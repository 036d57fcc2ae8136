"""Helpers shared by the tests: data folders, DuckDB views and result comparison."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ("tick_log", "bar_log", "average_log", "feed_lines", "watchlist", "prior_closes",
          "instruments")


def data_root() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 table sets (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


def scale_dir(name: str) -> str:
    return os.path.join(data_root(), name)


def duck_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def run_sql(data_dir: str, sql: str) -> pd.DataFrame:
    con = duck_connection(data_dir)
    try:
        return con.execute(sql).fetchdf()
    finally:
        con.close()


def _normalise(value):
    if value is None or value is pd.NA or value is pd.NaT:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return value
    if isinstance(value, pd.Timestamp):
        if value.tzinfo is not None:
            value = value.tz_convert("UTC").tz_localize(None)
        return value.value // 1000
    if hasattr(value, "isoformat") and not isinstance(value, str):
        ts = pd.Timestamp(value)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.value // 1000
    if isinstance(value, (list, tuple)):
        return tuple(_normalise(v) for v in value)
    if isinstance(value, dict):
        return tuple(_normalise(v) for v in value.values())
    if hasattr(value, "tolist") and not isinstance(value, (str, bytes)):
        return _normalise(value.tolist())
    if hasattr(value, "item"):
        return _normalise(value.item())
    return value


def rows_of(df: pd.DataFrame, columns) -> list[tuple]:
    out = []
    for rec in df[list(columns)].itertuples(index=False, name=None):
        out.append(tuple(_normalise(v) for v in rec))
    return out


def _sort_key(row):
    return tuple((0, "") if v is None else (1, repr(v) if not isinstance(v, (int, float))
                                              else f"{v:030.10f}") for v in row)


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=rel)
        except (TypeError, ValueError):
            return False
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def compare(spark_pdf: pd.DataFrame, ref_pdf: pd.DataFrame, columns=None,
            rel: float = 1e-9, show: int = 5) -> list[str]:
    """Differences between two results as a multiset of rows over ``columns``."""
    columns = list(columns or ref_pdf.columns)
    missing = [c for c in columns if c not in spark_pdf.columns]
    if missing:
        return [f"missing columns {missing}"]
    a = sorted(rows_of(spark_pdf, columns), key=_sort_key)
    b = sorted(rows_of(ref_pdf, columns), key=_sort_key)
    problems = []
    if len(a) != len(b):
        problems.append(f"row count {len(a)} != {len(b)}")
    bad = 0
    for x, y in zip(a, b):
        if not _close(x, y, rel):
            bad += 1
            if bad <= show:
                problems.append(f"row differs:\n  spark {x}\n  ref   {y}")
    if bad:
        problems.append(f"{bad} differing rows")
    return problems
