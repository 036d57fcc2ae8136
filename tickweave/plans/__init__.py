"""Named queries: each function takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is a folder holding the landed tables as ``<name>.parquet``. Reference SQL that
states what a query returns lives beside it as ``<query>.sql`` (DuckDB dialect, over views
named after the tables) and is used by the tests to check the Spark plans.
"""

from __future__ import annotations

import os

_HERE = os.path.dirname(__file__)


def reference_sql(name: str) -> str:
    """The reference SQL text for a query, read from the ``.sql`` file beside the plans."""
    with open(os.path.join(_HERE, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read()


def reference_sql_names() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(_HERE) if f.endswith(".sql"))
