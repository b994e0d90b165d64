"""A made-up indicator service for tests: answers from memory, counts calls in files.

The endpoint is ``fake://<folder>/data``; calls per indicator are counted in that folder so
that the answer can depend on how often the indicator was asked for.
"""

from __future__ import annotations

import json
import os
import urllib.parse

# Made-up answers: FLAKY fails once, DOWN always fails, ODD answers with a wrong shape.
RECORDS = [
    {"DATABASE_ID": "DB", "INDICATOR": "GOOD", "COMMENT_TS": "Good", "REF_AREA": "AAA", "TIME_PERIOD": "2019",
     "OBS_VALUE": "1.5", "UNIT_MEASURE": "U", "FREQ": "A"},
    {"DATABASE_ID": "DB", "INDICATOR": "GOOD", "COMMENT_TS": "Good", "REF_AREA": "AAA", "TIME_PERIOD": "2020",
     "OBS_VALUE": 2, "UNIT_MEASURE": "U", "FREQ": "A"},
    {"DATABASE_ID": "DB", "INDICATOR": "GOOD", "COMMENT_TS": "Good", "REF_AREA": "AAA", "TIME_PERIOD": "1999",
     "OBS_VALUE": "3", "UNIT_MEASURE": "U", "FREQ": "A"},
]


def answer(url: str, timeout: float):
    parsed = urllib.parse.urlparse(url)
    folder = parsed.netloc + parsed.path.rsplit("/data", 1)[0]
    query = urllib.parse.parse_qs(parsed.query)
    indicator = query["INDICATOR"][0]
    counter = os.path.join(folder, f"{indicator}.calls")
    calls = int(open(counter).read()) + 1 if os.path.exists(counter) else 1
    with open(counter, "w") as fh:
        fh.write(str(calls))
    with open(os.path.join(folder, f"{indicator}.url"), "w") as fh:
        fh.write(url)
    if indicator == "DOWN" or (indicator == "FLAKY" and calls == 1):
        return 503, "Service Unavailable"
    if indicator == "ODD":
        return 200, json.dumps({"error": "unknown indicator"})
    records = [dict(r, INDICATOR=indicator) for r in RECORDS]
    return 200, json.dumps({"count": len(records), "value": records})
