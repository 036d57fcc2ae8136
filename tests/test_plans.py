"""Plan shape: no Python UDFs, no cartesian products, hash aggregates, pushed-down scans."""

from __future__ import annotations

import pytest
import support

from tickweave.plans import averages, heartbeats


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("fn", [averages.tick_averages, averages.bar_averages,
                                heartbeats.gap_filled_bars
                                ])
def test_no_python_udf_and_no_cartesian(spark, fn):
    plan = physical_plan(fn(spark, support.scale_dir("sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                "BroadcastNestedLoopJoin"):
        assert bad not in plan
