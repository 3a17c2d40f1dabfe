"""Each query with an exactly stated result is compared, as a multiset of
rows, with its reference SQL run by DuckDB over the same tables."""
from __future__ import annotations

import math
import os

import duckdb
import pandas as pd
import pytest

from mobiscope.plans import analytics, runs
from mobiscope.plans.reference_sql import available, statement

FEEDS = ["event_feed", "client_feed", "antenna_feed", "city_feed", "landed_files"]
QUERIES = {name: getattr(analytics, name, None) or getattr(runs, name) for name in available()}


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    return v


def _rows(df: pd.DataFrame):
    rows = [tuple(_norm(x) for x in r) for r in df.itertuples(index=False)]
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    con = duckdb.connect()
    for t in FEEDS:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}/{t}.parquet')")
    return path, con


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_equals_reference_sql(spark, folder, name):
    path, con = folder
    got = QUERIES[name](spark, path).toPandas()
    exp = con.execute(statement(name)).df()
    assert list(got.columns) == list(exp.columns)
    assert _rows(got) == _rows(exp)


MERGED = ["antenna_latest_position", "client_latest_attributes", "client_history"]
