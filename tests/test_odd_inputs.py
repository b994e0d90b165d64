"""Unusual answers, ids and orders of events that the jobs must survive."""

from __future__ import annotations

import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from panelyze.operators import ranking
from panelyze.plans.live import FetchError, run_live_report
from panelyze.plans.report import EmptyPanelError, run_report
from panelyze.schema import LANDED_SCHEMA
from panelyze.sinks.keyed_table import KeyedPanelTable
from panelyze.sources import responses as rest

SCHEMA = (
    "response_id bigint, request_id bigint, run_id bigint, request_indicator string, "
    "request_areas string, attempt int, http_status int, fetched_at timestamp, body string"
)


def answers(spark, bodies):
    """Made-up answers, one request for each body."""
    return spark.createDataFrame([(i, i, 1, "I", "A", 1, 200, None, b) for i, b in enumerate(bodies)], SCHEMA)


def test_bodies_are_read_strictly_and_numbers_kept_as_written(spark):
    bodies = [
        '{"count": 3, "value": [{"OBS_VALUE": 2.50, "TIME_PERIOD": 1e3, "X": {"a": [1.0, true]}}, 7, {"OBS_VALUE": "12.5\\n"}]}',
        '{"value": []} <html>',
        "429 slow down",
        '[{"OBS_VALUE": 1, "OBS_VALUE": 12345678.5, "N": null}]',
        '[{"OBS_VALUE": NaN}]',
        '{"error": "no such indicator"}',
        '{"count": 1.0, "value": [{}]}',
        "",
        None,
    ]
    got = {r["request_id"]: r for r in rest.fetch_outcome(answers(spark, bodies)).collect()}
    assert [got[i]["outcome"] for i in range(9)] == ["ok", "failed", "failed", "ok", "failed", "bad_shape", "ok", "failed", "failed"]
    assert [(got[i]["declared_count"], got[i]["record_count"]) for i in (0, 3, 6)] == [(3, 3), (None, 1), (None, 1)]
    records = rest.unnest_responses(answers(spark, bodies))
    assert {(r["response_id"], r["position"]): r["record"] for r in records.collect()} == {
        (0, 0): {"OBS_VALUE": "2.50", "TIME_PERIOD": "1e3", "X": '{"a":[1.0,true]}'},
        (0, 1): None,
        (0, 2): {"OBS_VALUE": "12.5\n"},
        (3, 0): {"OBS_VALUE": "12345678.5", "N": None},
        (6, 0): {},
    }
    values = {(r["response_id"], r["position"]): r["obs_value"] for r in rest.normalise_records(records).collect()}
    assert values == {(0, 0): 2.5, (0, 2): None, (3, 0): 12345678.5, (6, 0): 0.0}


def test_very_large_bodies_are_accepted():
    parsed, records, count = rest._answer('[{"LONG":"' + "y" * 140_000_000 + '"}]')
    assert (parsed, len(records), count) == (True, 1, None)


def test_rank_plans_agree_on_null_indicators(spark):
    rows = [("A", "A", i, i, "2020", float(v)) for i in ("I", None) for v in (3, 1, 1, 2)]
    panel = spark.createDataFrame(rows, "ref_area string, ref_area_name string, indicator_id string, indicator_name string, time_period string, obs_value double")
    plans = [Counter(map(tuple, ranking.rank_and_scale(panel, method=m).collect())) for m in ("window", "distributed")]
    assert plans[0] == plans[1]
    assert all(r[6] is not None for r in plans[0])


def test_a_batch_with_an_early_id_survives_compaction(spark, monkeypatch):
    from panelyze.sinks import keyed_table

    table = KeyedPanelTable(spark, tempfile.mkdtemp(prefix="keyed-") + "/panel")
    row = {f.name: None for f in LANDED_SCHEMA} | {"indicator_id": "I", "time_period": "2020", "obs_value": 1.0}

    def batch(area):
        return spark.createDataFrame([tuple((row | {"ref_area": area})[f.name] for f in LANDED_SCHEMA)], LANDED_SCHEMA)

    table.upsert(batch("A"))
    table.compact()
    monkeypatch.setattr(keyed_table, "run_id", lambda: "1999-from-a-slow-clock")
    table.upsert(batch("B"))
    assert {r["ref_area"] for r in table.read().collect()} == {"A", "B"}
    table.compact()
    assert {r["ref_area"] for r in table.read().collect()} == {"A", "B"}


def test_an_empty_panel_leaves_no_file(spark):
    out = tempfile.mkdtemp(prefix="report-") + "/run"
    with pytest.raises(EmptyPanelError):
        run_report(spark.createDataFrame([], LANDED_SCHEMA), out)
    assert not os.path.exists(out)


def test_a_live_run_asks_once_and_fails_as_a_whole(spark):
    def options(indicators, folder):
        return {"indicators": indicators, "areas": "AAA", "database": "DB", "url": f"fake://{folder}/data", "transport": "fake_service:answer", "backoff_base": "0"}

    folder = tempfile.mkdtemp(prefix="fake-service-")
    manifest = run_live_report(spark, f"{folder}/out", options("GOOD,FLAKY", folder))
    assert [(t, f, n) for t, f, _, n in manifest][:2] == [("growth_rates", "json", 2), ("growth_rates", "csv", 2)]
    assert [open(f"{folder}/{name}.calls").read() for name in ("GOOD", "FLAKY")] == ["1", "2"]
    other = tempfile.mkdtemp(prefix="fake-service-")
    with pytest.raises(FetchError, match="DOWN"):
        run_live_report(spark, f"{other}/out", options("GOOD,DOWN", other))
    assert not os.path.exists(f"{other}/out/report")
