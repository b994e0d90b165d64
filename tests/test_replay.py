"""Fetch jobs against a recorded service, compared with a plain loop over the same tables."""

from __future__ import annotations

import json
import re

import pytest

from panelyze.plans import jobs
from panelyze.sources import replay

DECIMAL = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?")


def parsed(body):
    """The value of a JSON text with numbers as text, or an exception."""

    def refuse(_):
        raise ValueError

    return json.loads(body or "", parse_int=str, parse_float=str, parse_constant=refuse)


def plain_run(job, answers):
    """Attempts and strict outcome of one job."""
    attempts, fault, loaded, bad_period = [], None, 0, None
    for position, indicator in enumerate(job["indicators"]):
        url = f"{job['service_url']}?DATABASE_ID={job['database_id']}&INDICATOR={indicator}&REF_AREA={','.join(job['areas'])}"
        records = None
        for attempt in (1, 2, 3):
            status, body = answers.get((url, attempt), (404, None))
            attempts.append((job["job_id"], position, indicator, attempt, url, status, body))
            try:
                value = parsed(body) if status == 200 else None
            except ValueError:
                continue
            if status == 200:
                records = value.get("value") if isinstance(value, dict) else value
                break
        if not isinstance(records, list):
            fault = fault or ("fetch_failed", indicator, None)
            continue
        for at, record in enumerate(records):
            if not isinstance(record, dict) or "OBS_VALUE" in record and not DECIMAL.fullmatch(str(record["OBS_VALUE"])):
                fault = fault or ("bad_value", indicator, at)
            elif record.get("TIME_PERIOD", "") in job["periods"]:
                loaded += 1
                if not re.fullmatch(r"[0-9]+", record.get("TIME_PERIOD", "").strip()):
                    bad_period = bad_period or ("bad_period", indicator, at)
    outcome = fault or (("no_records", None, None) if not loaded else bad_period or ("ok", None, None))
    return attempts, (job["job_id"], *outcome, loaded if outcome[0] == "ok" else None)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_jobs_match_a_plain_loop(spark, data_root, folder):
    path = str(data_root / folder)
    answers = {}
    for r in jobs.table(spark, path, "service_answers").orderBy("answer_id").collect():
        answers.setdefault((r["request_url"], r["attempt"]), (r["http_status"], r["body"]))
    runs = [plain_run(job, answers) for job in jobs.table(spark, path, "fetch_jobs").collect()]
    key = str
    assert sorted(map(tuple, jobs.live_rest_scan(spark, path).collect()), key=key) == sorted((a for run, _ in runs for a in run), key=key)
    assert sorted(map(tuple, jobs.strict_live_run(spark, path).collect()), key=key) == sorted((outcome for _, outcome in runs), key=key)


def test_a_faulty_job_stops_strict_ingestion(spark):
    schema = "job_id long, status string, indicator_id string, position long, records long"
    replay.require_sound(spark.createDataFrame([(1, "ok", None, None, 5)], schema))
    with pytest.raises(replay.FaultyRunError, match="job 2: bad_value, indicator GDP, record 7"):
        replay.require_sound(spark.createDataFrame([(2, "bad_value", "GDP", 7, None)], schema))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_merged_panel_equals_jobs_run_one_by_one(spark, data_root, folder):
    path = str(data_root / folder)
    answers = {}
    for r in jobs.table(spark, path, "service_answers").orderBy("answer_id").collect():
        answers.setdefault((r["request_url"], r["attempt"]), (r["http_status"], r["body"]))
    panel, kept = {}, {}
    for job in sorted(jobs.table(spark, path, "fetch_jobs").collect(), key=lambda j: (j["started_at"], j["job_id"])):
        new, failed = {}, False
        for indicator in job["indicators"]:
            url = f"{job['service_url']}?DATABASE_ID={job['database_id']}&INDICATOR={indicator}&REF_AREA={','.join(job['areas'])}"
            for attempt in (1, 2, 3) if url not in kept else ():
                status, body = answers.get((url, attempt), (404, None))
                try:
                    if status == 200:
                        kept[url] = job["job_id"], parsed(body)
                        break
                except ValueError:
                    continue
            sender, value = kept.get(url, (None, None))
            records = value.get("value") if isinstance(value, dict) else value
            failed |= not isinstance(records, list)
            for record in records if isinstance(records, list) else ():
                if isinstance(record, dict) and record.get("TIME_PERIOD", "") in job["periods"]:
                    number = record.get("OBS_VALUE", "0")
                    number = float(number) if DECIMAL.fullmatch(str(number)) else None
                    key = record.get("REF_AREA", ""), record.get("INDICATOR", ""), record.get("TIME_PERIOD", "")
                    new[key] = number, job["job_id"], sender
        panel |= {} if failed else new
    got = {tuple(r)[:3]: tuple(r)[3:] for r in jobs.incremental_live_ingest(spark, path).collect()}
    assert got and got == panel
