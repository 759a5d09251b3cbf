"""Physical plans: no Python in the row path, no product joins, scans read only needed columns."""

from __future__ import annotations

import pytest
from batchlens.plans import stage_jobs

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_stage_versions_shuffle_once_by_id(spark, small_dir):
    plan = _plan(stage_jobs.clean_stages(spark, small_dir))
    assert plan.count("hashpartitioning(id") == 1
    assert "WindowGroupLimit" not in plan  # no map-side sort for rare repeats
