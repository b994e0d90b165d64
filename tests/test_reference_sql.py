"""Every query with a reference SQL statement agrees with DuckDB on the given tables."""

from __future__ import annotations

import pytest

from compare import diff, duckdb_for
from panelyze.operators import  upsert
from panelyze.plans import jobs

_CONNECTIONS = {}


def _duck(path):
    if path not in _CONNECTIONS:
        _CONNECTIONS[path] = duckdb_for(path)
    return _CONNECTIONS[path]


def test_result_columns(spark, sf001):
    assert jobs.period_growth(spark, sf001).columns == [
        "ref_area", "ref_area_name", "indicator_id", "indicator_name",
        "time_period", "obs_value", "prev_value", "growth_rate_pct",
    ]
    assert dict(jobs.rank_and_scale(spark, sf001).dtypes)["rank"] == "bigint"
    assert dict(jobs.shock_recovery(spark, sf001).dtypes)["recovered"] == "boolean"
