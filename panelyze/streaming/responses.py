"""Continuous ingestion of REST answers into normalised panel records.

Answers land as files (one row per HTTP attempt, in the ``api_responses``
layout). Each attempt is classified as it arrives; a request is decided as soon
as its first usable attempt is known *and* every earlier attempt has been seen
unusable, so an attempt that lands late never changes a decision already made.
An attempt can also be missing for good. Once answers fetched ``lateness`` later have landed,
nothing more is expected: an open request is decided from the attempts that came, as the batch
query does, and its state is dropped, like that of requests decided before.

The per-request state (a few small rows) lives in Spark's checkpointed state
store, keyed by request; the decided responses are unnested, normalised and
appended to a Parquet table through the file sink, whose commit log makes the
output exactly-once across stops and restarts.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from panelyze.sources.responses import MAX_ATTEMPTS, classify_attempts, normalise_records, records_of

RESPONSE_SCHEMA = T.StructType(
    [
        T.StructField("response_id", T.LongType(), True),
        T.StructField("request_id", T.LongType(), True),
        T.StructField("run_id", T.LongType(), True),
        T.StructField("request_indicator", T.StringType(), True),
        T.StructField("request_areas", T.StringType(), True),
        T.StructField("attempt", T.IntegerType(), True),
        T.StructField("http_status", T.IntegerType(), True),
        T.StructField("fetched_at", T.TimestampType(), True),
        T.StructField("body", T.StringType(), True),
    ]
)

_DECIDED_SCHEMA = T.StructType(
    [
        T.StructField("response_id", T.LongType(), True),
        T.StructField("request_id", T.LongType(), True),
        T.StructField("run_id", T.LongType(), True),
        T.StructField("body", T.StringType(), True),
    ]
)

# Per request: whether it is decided, the time of its newest attempt in milliseconds, and the attempts
# seen, of which usable ones keep their response until the decision.
_ATTEMPT = T.StructType(
    [
        T.StructField("attempt", T.IntegerType(), True),
        T.StructField("response_id", T.LongType(), True),
        T.StructField("run_id", T.LongType(), True),
        T.StructField("kind", T.StringType(), True),
        T.StructField("body", T.StringType(), True),
    ]
)
_STATE_SCHEMA = T.StructType(
    [
        T.StructField("decided", T.BooleanType(), True),
        T.StructField("newest", T.LongType(), True),
        T.StructField("attempts", T.ArrayType(_ATTEMPT), True),
    ]
)

#: How much later than the newest answer one can still land.
LATENESS = "7 days"


def deciding_attempt(attempts: list[tuple], complete: bool) -> tuple | None:
    """The first usable of the attempts ``(attempt, response_id, run_id, kind, body)``, if it is sure to stay the first.

    Without ``complete``, a missing earlier attempt can still arrive, and the decision waits for it.
    """
    before = 0
    for attempt in sorted(attempts, key=lambda a: a[:2])[:MAX_ATTEMPTS]:
        if not complete and attempt[0] > before + 1:
            return None
        if attempt[3] != "retry":
            return attempt
        before = attempt[0]
    return None


def _decide(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Emit the accepted response of one request, once."""
    decided, newest, seen = state.get if state.exists else (False, 0, [])
    attempts = [tuple(a) for a in seen or ()]
    for batch in batches:
        newest = max(newest, *batch["fetched_ms"].tolist()) if len(batch) else newest
        attempts += zip(*(batch[c].tolist() for c in ("attempt", "response_id", "run_id", "_kind", "body")), strict=True)
    chosen = None if decided else deciding_attempt(attempts, complete=state.hasTimedOut)
    if state.hasTimedOut:
        state.remove()
    else:
        decided = decided or chosen is not None
        state.update((decided, newest, [] if decided else attempts))
        state.setTimeoutTimestamp(max(newest, state.getCurrentWatermarkMs()) + 1)
    if chosen and chosen[3] == "ok":
        _, response_id, run_id, _, body = chosen
        yield pd.DataFrame({"response_id": [response_id], "request_id": [key[0]], "run_id": [run_id], "body": [body]})


def decided_responses(attempts: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """Stateful decision per request on a stream of attempts (``api_responses`` layout)."""
    body = F.when(F.col("_kind") == "ok", F.col("body")).alias("body")
    classified = classify_attempts(attempts.withWatermark("fetched_at", lateness)).select(
        "response_id", "request_id", "run_id", "attempt", body, "_kind", "fetched_at", F.unix_millis("fetched_at").alias("fetched_ms")
    )
    return classified.groupBy("request_id").applyInPandasWithState(
        _decide, _DECIDED_SCHEMA, _STATE_SCHEMA, "append", GroupStateTimeout.EventTimeTimeout
    )


def start_response_ingest(
    spark: SparkSession,
    landing_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    files_per_trigger: int = 1,
    available_now: bool = True,
    lateness: str = LATENESS,
) -> StreamingQuery:
    """Start the ingestion stream from ``landing_dir`` into the Parquet table ``table_dir``.

    With ``available_now`` the query processes what has landed and stops;
    otherwise it keeps running. Restarting with the same ``checkpoint_dir``
    resumes where the last run stopped. Answers that were fetched more than ``lateness``
    before the newest one that has landed are too late and left out.
    """
    attempts = (
        spark.readStream.schema(RESPONSE_SCHEMA).option("maxFilesPerTrigger", files_per_trigger).parquet(landing_dir)
    )
    records = normalise_records(records_of(decided_responses(attempts, lateness)).select("response_id", "position", "record"))
    writer = records.writeStream.format("parquet").option("checkpointLocation", checkpoint_dir).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start(table_dir)
