"""Physical plans of the analytic queries keep the shape they need at scale:
no pairwise joins, and scans of the event feed read only the columns used."""
from __future__ import annotations

import os
import re

import pytest

from mobiscope.plans import analytics

NAMES = [
    name
    for name in dir(analytics)
    if not name.startswith("_")
    and callable(getattr(analytics, name))
    and getattr(getattr(analytics, name), "__module__", "") == analytics.__name__
    and list(getattr(analytics, name).__code__.co_varnames[:2]) == ["spark", "data_dir"]
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(NAMES))
def test_no_pairwise_joins_and_pruned_event_scans(spark, data_root, name):
    df = getattr(analytics, name)(spark, os.path.join(data_root, "sf0.001"))
    plan = _plan(df)
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    scans = re.findall(r"event_feed\.parquet\][^\n]*?ReadSchema: struct<([^>]*)>", plan)
    assert scans or "event_feed.parquet" not in plan
    for schema in scans:
        fields = {f.split(":")[0] for f in schema.split(",")}
        assert fields <= {"clientid", "date", "antennaid", "src_file", "line_no"}
        assert len(fields) <= 4 or name in {"event_time_quarantine"}
