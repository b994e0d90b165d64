"""REST answers: fetch outcome, unnesting and normalisation against a plain-Python version."""

from __future__ import annotations

import json
import math
import re
from collections import Counter

import pyarrow as pa

from panelyze.sources import responses as rest

SCHEMA = (
    "response_id bigint, request_id bigint, run_id bigint, request_indicator string, "
    "request_areas string, attempt int, http_status int, fetched_at timestamp, body string"
)
_DECIMAL = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?")


def _parse(body):
    try:
        return True, json.loads(body, parse_float=lambda s: ("num", s), parse_int=lambda s: ("num", s))
    except (TypeError, ValueError):
        return False, None


def _text(v):
    if v is None:
        return None
    if isinstance(v, tuple):
        return v[1]
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"))


def brute_force(rows):
    """Plain-Python outcome, records and normalised rows of recorded attempts."""
    by_request = {}
    for r in rows:
        by_request.setdefault(r["request_id"], []).append(r)
    outcomes, records = [], []
    for req, attempts in by_request.items():
        attempts = sorted(attempts, key=lambda a: (a["attempt"], a["response_id"]))[:3]
        decided = None
        for a in attempts:
            ok, root = _parse(a["body"])
            if a["http_status"] == 200 and ok:
                decided = (a, root)
                break
        if decided is None:
            used = max(a["attempt"] for a in attempts)
            outcomes.append((req, "failed", None, used, 2**used - 2, None, None))
            continue
        a, root = decided
        if isinstance(root, list):
            items, declared = root, None
        elif isinstance(root, dict) and isinstance(root.get("value"), list):
            items = root["value"]
            c = root.get("count")
            declared = int(c[1]) if isinstance(c, tuple) and re.fullmatch(r"-?[0-9]+", c[1]) else None
        else:
            outcomes.append((req, "bad_shape", a["response_id"], a["attempt"], 2 ** a["attempt"] - 2, None, None))
            continue
        outcomes.append((req, "ok", a["response_id"], a["attempt"], 2 ** a["attempt"] - 2, declared, len(items)))
        for pos, item in enumerate(items):
            rec = {k: _text(v) for k, v in item.items()} if isinstance(item, dict) else None
            records.append((a["response_id"], pos, rec))
    return outcomes, records


def normalise(rec):
    keys = ["DATABASE_ID", "INDICATOR", "COMMENT_TS", "REF_AREA", "REF_AREA", "TIME_PERIOD"]
    out = [rec[k] if k in rec else "" for k in keys]
    if "OBS_VALUE" not in rec:
        value = 0.0
    else:
        v = rec["OBS_VALUE"]
        value = float(v) if v is not None and _DECIMAL.fullmatch(v) else None
    out.append(value)
    out += [rec[k] if k in rec else "" for k in ["UNIT_MEASURE", "FREQ"]]
    return out


def _norm_value(v):
    if isinstance(v, dict):
        return tuple(sorted(v.items()))
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    return v


def test_outcome_and_records_match_plain_python(spark, sf001):
    df = spark.read.parquet(f"{sf001}/api_responses.parquet")
    rows = [r.asDict() for r in df.collect()]
    outcomes, records = brute_force(rows)

    got = Counter(
        tuple(r)
        for r in rest.fetch_outcome(df)
        .select("request_id", "outcome", "response_id", "attempts_used", "backoff_seconds", "declared_count", "record_count")
        .collect()
    )
    assert got == Counter(outcomes)

    unnested = rest.unnest_responses(df).select("response_id", "position", "record")
    assert Counter(tuple(_norm_value(x) for x in r) for r in unnested.collect()) == Counter(
        tuple(_norm_value(x) for x in r) for r in records
    )

    normalised = rest.normalise_records(unnested)
    want = Counter(tuple([rid, pos, *normalise(rec)]) for rid, pos, rec in records if rec is not None)
    got_rows = Counter(tuple(r) for r in normalised.collect())
    assert got_rows == want


def _responses(spark, rows):
    full = [(i, req, 1, "IND", "AAA", att, status, None, body) for i, (req, att, status, body) in enumerate(rows)]
    return spark.createDataFrame(full, SCHEMA)


def test_retry_rules_on_made_up_attempts(spark):
    # Bodies below are made up for the test.
    df = _responses(
        spark,
        [
            (1, 1, 503, "busy"),
            (1, 2, 200, '{"count": 1, "value": [{"INDICATOR": "I"'),
            (1, 3, 200, '[{"INDICATOR": "I"}]'),
            (2, 1, 200, '{"error": "x"}'),
            (2, 2, 200, "[]"),
            (3, 1, None, None),
            (3, 2, 500, None),
            (3, 3, 429, "slow down"),
            (4, 1, 200, '{"count": 5, "value": [{"A": 1}, {"A": 2}]}'),
        ],
    )
    got = {r["request_id"]: r for r in rest.fetch_outcome(df).collect()}
    assert (got[1]["outcome"], got[1]["attempts_used"], got[1]["backoff_seconds"]) == ("ok", 3, 6)
    assert (got[2]["outcome"], got[2]["attempts_used"], got[2]["response_id"]) == ("bad_shape", 1, 3)
    assert (got[3]["outcome"], got[3]["attempts_used"], got[3]["response_id"]) == ("failed", 3, None)
    assert (got[4]["declared_count"], got[4]["record_count"]) == (5, 2)
    short = rest.response_count_shortfall(df).collect()
    assert [(r["request_id"], r["shortfall"]) for r in short] == [(4, 3)]


def test_record_text_and_defaults_on_made_up_records(spark):
    # Records below are made up for the test.
    body = json.dumps(
        {
            "count": 4,
            "value": [
                {"INDICATOR": "I", "REF_AREA": "AAA", "TIME_PERIOD": 2015, "OBS_VALUE": "12.5", "FREQ": "A"},
                {"INDICATOR": "I", "REF_AREA": " b ", "TIME_PERIOD": "2016", "OBS_VALUE": None, "COMMENT_TS": "Ünï"},
                {"INDICATOR": "I", "TIME_PERIOD": "2017", "OBS_VALUE": "n/a", "EXTRA": {"x": [1, True]}},
                {"INDICATOR": "I", "TIME_PERIOD": "2018", "OBS_VALUE": 3.7},
            ],
        }
    )
    df = _responses(spark, [(1, 1, 200, body)])
    recs = sorted(rest.normalise_records(rest.unnest_responses(df)).collect(), key=lambda r: r["position"])
    assert [r["obs_value"] for r in recs] == [12.5, None, None, 3.7]
    assert recs[0]["time_period"] == "2015" and recs[0]["database_id"] == "" and recs[0]["indicator_name"] == ""
    assert recs[1]["ref_area"] == " b " and recs[1]["ref_area_name"] == " b " and recs[1]["indicator_name"] == "Ünï"
    assert recs[2]["ref_area"] == "" and recs[2]["unit_measure"] == ""
    raw = sorted(rest.unnest_responses(df).collect(), key=lambda r: r["position"])
    assert raw[2]["record"]["EXTRA"] == '{"x":[1,true]}'
    assert "OBS_VALUE" in raw[1]["record"] and raw[1]["record"]["OBS_VALUE"] is None


def test_absent_value_defaults_to_zero(spark):
    df = _responses(spark, [(1, 1, 200, '[{"INDICATOR": "I", "TIME_PERIOD": "2020"}]')])
    (r,) = rest.normalise_records(rest.unnest_responses(df)).collect()
    assert r["obs_value"] == 0.0


def test_non_object_elements_give_null_records(spark):
    # A made-up array mixing objects and other values.
    df = _responses(spark, [(1, 1, 200, '[{"INDICATOR": "I"}, 5, "s", null]')])
    recs = sorted(rest.unnest_responses(df).collect(), key=lambda r: r["position"])
    assert [r["position"] for r in recs] == [0, 1, 2, 3]
    assert recs[0]["record"] == {"INDICATOR": "I"} and all(r["record"] is None for r in recs[1:])
    assert rest.normalise_records(rest.unnest_responses(df)).count() == 1


def test_api_panel_rejects_runs_with_failed_requests(spark):
    good = '[{"INDICATOR": "I", "TIME_PERIOD": "2019"}, {"INDICATOR": "I", "TIME_PERIOD": "2017"}]'
    rows = [(0, 10, 1, "I", "A", 1, 200, None, good), (1, 11, 2, "I", "A", 1, 200, None, good),
            (2, 12, 2, "I", "A", 1, 200, None, '{"error": "x"}')]
    df = spark.createDataFrame(rows, SCHEMA)
    panel = rest.api_panel(df).collect()
    assert [(r["run_id"], r["time_period"]) for r in panel] == [(1, "2019")]
    rejected = rest.rejected_runs(rest.fetch_outcome(df)).collect()
    assert [(r["run_id"], r["request_id"], r["outcome"]) for r in rejected] == [(2, 12, "bad_shape")]


def test_odd_bodies_cost_only_their_own_request(spark):
    deep = "[" * 1500 + "]" * 1500
    # Made-up answers: half a surrogate pair, deep nesting, a count of 5,000 digits, and an ordinary one.
    bodies = [r'[{"REF_AREA": "a\ud800", "k\udc00": "日本"}]', '[{"REF_AREA": ' + deep + "}]", '{"count": ' + "9" * 5000 + ', "value": [{}]}', '[{"REF_AREA": "A"}]']
    rows = [(i, i, 1, "I", "A", 1, 200, None, b) for i, b in enumerate(bodies)]
    table = spark.createDataFrame(rows, SCHEMA)
    outcome = {r["request_id"]: r for r in rest.fetch_outcome(table).collect()}
    assert {r["outcome"] for r in outcome.values()} == {"ok"} and outcome[2]["declared_count"] is None
    records = {r["request_id"]: r["record"] for r in rest.unnest_responses(table).collect()}
    assert records == {0: {"REF_AREA": "a�", "k�": "日本"}, 1: {"REF_AREA": deep}, 2: {}, 3: {"REF_AREA": "A"}}


def _first_batch(found, rows_of, record, *asked):
    """Three made-up answers of 5,000 records: how many are parsed when the first batch is passed on, and all batch sizes."""
    parsed = []

    def counted(*answer):
        parsed.append(answer)
        yield from rows_of(*answer)

    answers = pa.RecordBatch.from_pydict({"id": [1, 2, 3], "body": [json.dumps([record] * 5_000)] * 3} | {f"asked_{i}": [a] * 3 for i, a in enumerate(asked)})
    batches = rest.unfold([answers], 1, found, counted)
    sizes = [next(batches).num_rows]
    return len(parsed), sizes + [b.num_rows for b in batches]


def test_records_are_passed_on_before_the_next_answers_are_parsed():
    parsed, sizes = _first_batch(rest._RECORD, rest._records, {"INDICATOR": "I", "OBS_VALUE": 1.50})
    assert parsed == 1 and sum(sizes) == 15_000 and max(sizes) == rest.ROWS_PER_BATCH


def test_faults_are_passed_on_before_the_next_answers_are_parsed():
    parsed, sizes = _first_batch(rest._FAULT, rest._faults, {"INDICATOR": "other"}, "I", "A,B")
    assert parsed == 1 and sum(sizes) == 8 * 15_000 and max(sizes) == rest.ROWS_PER_BATCH
