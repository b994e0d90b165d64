"""The live REST data source, driven by a made-up in-memory service (no network)."""

from __future__ import annotations

import http.client
import io
import os
import tempfile
import urllib.request

from panelyze.plans.live import fetch_answers
from panelyze.sources import responses as rest
from panelyze.sources.rest import register, request_url, urllib_transport


def _scan(spark, indicators, folder, **extra):
    register(spark)
    opts = {
        "indicators": ",".join(indicators),
        "areas": "AAA,BBB",
        "database": "DB",
        "url": f"fake://{folder}/data",
        "transport": "fake_service:answer",
        "backoff_base": "0",
        "run_id": "7",
    }
    opts.update(extra)
    return spark.read.format("indicator_rest").options(**opts).load()


def test_request_url_sends_database_indicator_and_areas():
    url = request_url("https://host/api/data", "DB", "IND", ["AAA", "BBB"])
    assert url == "https://host/api/data?DATABASE_ID=DB&INDICATOR=IND&REF_AREA=AAA,BBB"


def test_one_partition_per_indicator_and_retry_rules(spark):
    folder = tempfile.mkdtemp(prefix="fake-service-")
    scan = _scan(spark, ["GOOD", "FLAKY", "DOWN"], folder)
    assert scan.rdd.getNumPartitions() == 3
    # A live scan asks the service again on every action, so pin it once before reuse.
    attempts = scan.checkpoint(eager=True)
    rows = attempts.collect()
    by_indicator = {}
    for r in rows:
        by_indicator.setdefault(r["request_indicator"], []).append((r["attempt"], r["http_status"]))
    assert sorted(by_indicator["GOOD"]) == [(1, 200)]
    assert sorted(by_indicator["FLAKY"]) == [(1, 503), (2, 200)]
    assert sorted(by_indicator["DOWN"]) == [(1, 503), (2, 503), (3, 503)]
    assert open(os.path.join(folder, "GOOD.url")).read().endswith("INDICATOR=GOOD&REF_AREA=AAA,BBB")
    outcome = {r["request_indicator"]: r for r in rest.fetch_outcome(attempts).collect()}
    assert (outcome["FLAKY"]["outcome"], outcome["FLAKY"]["backoff_seconds"]) == ("ok", 2)
    assert outcome["DOWN"]["outcome"] == "failed"


def test_live_panel_keeps_configured_periods_and_rejects_failed_runs(spark):
    folder = tempfile.mkdtemp(prefix="fake-service-")
    good = rest.api_panel(_scan(spark, ["GOOD", "FLAKY"], folder)).collect()
    assert sorted((r["indicator_id"], r["time_period"], r["obs_value"]) for r in good) == [
        ("FLAKY", "2019", 1.5), ("FLAKY", "2020", 2.0), ("GOOD", "2019", 1.5), ("GOOD", "2020", 2.0),
    ]
    other = tempfile.mkdtemp(prefix="fake-service-")
    assert rest.api_panel(_scan(spark, ["GOOD", "ODD"], other)).count() == 0


def test_a_filter_on_one_indicator_sends_one_request(spark):
    folder = tempfile.mkdtemp(prefix="fake-service-")
    rows = _scan(spark, ["GOOD", "FLAKY", "DOWN"], folder).where("request_indicator = 'FLAKY' and http_status = 200").collect()
    assert [(r["request_id"], r["attempt"]) for r in rows] == [(7_000_001, 2)]
    assert sorted(os.listdir(folder)) == ["FLAKY.calls", "FLAKY.url"]


def test_an_answer_that_breaks_off_counts_as_none(monkeypatch):
    class BrokenAnswer(io.BytesIO):
        status = 200

        def read(self, *_):
            raise http.client.IncompleteRead(b"[")

    monkeypatch.setattr(urllib.request, "urlopen", lambda url, timeout: BrokenAnswer())
    assert urllib_transport("https://host.example/data", 1) == (None, None)


def test_a_second_run_asks_only_for_what_is_missing(spark):
    folder = tempfile.mkdtemp(prefix="fake-service-")
    options = {"database": "DB", "url": f"fake://{folder}/data", "transport": "fake_service:answer", "backoff_base": "0", "areas": "AAA"}
    path = f"{folder}/answers"
    for indicators in ("GOOD,DOWN", "GOOD,DOWN,FLAKY,ODD", "GOOD,DOWN,FLAKY,ODD"):
        answers = fetch_answers(spark, path, options | {"indicators": indicators}, wave=1)
    calls = {i: int(open(f"{folder}/{i}.calls").read()) for i in ("GOOD", "DOWN", "FLAKY", "ODD")}
    assert calls == {"GOOD": 1, "DOWN": 9, "FLAKY": 2, "ODD": 1}
    outcome = {r["request_indicator"]: r["outcome"] for r in rest.fetch_outcome(answers).collect()}
    assert outcome == {"GOOD": "ok", "DOWN": "failed", "FLAKY": "ok", "ODD": "bad_shape"}
