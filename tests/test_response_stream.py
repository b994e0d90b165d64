"""The stream of REST answers against the batch query. All answers are made up for the test."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from panelyze.sources import responses as rest
from panelyze.streaming.responses import RESPONSE_SCHEMA, start_response_ingest


def attempt(request: int, number: int, day: int, usable: bool = True) -> tuple:
    body = f'[{{"REF_AREA": "A{request}", "TIME_PERIOD": "{number}"}}]' if usable else "busy"
    when = dt.datetime(2026, 1, 1, 12, number) + dt.timedelta(days=day)
    return request * 10 + number, request, 1, "I", "A", number, 200 if usable else 503, when, body


def test_state_expires_and_missing_attempts_do_not_hold_a_request_up(spark, tmp_path):
    landings = [
        [attempt(1, 1, 0), attempt(2, 1, 0, False), attempt(3, 2, 0), attempt(4, 3, 0), attempt(5, 2, 0, False), attempt(6, 1, 0, False)],
        [attempt(2, 2, 1), attempt(4, 2, 1), attempt(6, 2, 1, False), attempt(6, 3, 1, False)],
        [attempt(7, 1, 30)],
        [attempt(8, 1, 60)],
    ]
    rows, states = [], []
    for i, landed in enumerate(landings):
        rows += landed
        spark.createDataFrame(landed, RESPONSE_SCHEMA).write.parquet(str(tmp_path / f"landing/{i}"))
        query = start_response_ingest(spark, str(tmp_path / "landing/*"), str(tmp_path / "panel"), str(tmp_path / "checkpoint"), 100)
        query.awaitTermination()
        states.append(query.lastProgress.stateOperators[0].numRowsTotal)
        got = Counter(r["ref_area"] + r["time_period"] for r in spark.read.parquet(str(tmp_path / "panel")).collect())
        assert got == Counter({0: ["A11"], 1: ["A11", "A22"], 2: ["A11", "A22", "A32", "A42", "A71"]}.get(i, [*got]))
    assert states == [6, 6, 1, 1]
    batch = rest.normalise_records(rest.unnest_responses(spark.createDataFrame(rows, RESPONSE_SCHEMA)))
    assert got == Counter(r["ref_area"] + r["time_period"] for r in batch.collect())
