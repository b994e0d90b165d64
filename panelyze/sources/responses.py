"""Recorded answers of the indicator REST service, turned into panel rows.

The service is asked for one indicator and a list of areas per request, and each
request is tried up to three times. An attempt is *usable* when the status is
200 and the body parses as JSON; unusable attempts are retried. The first usable
attempt decides the request: a JSON array, or an object whose ``value`` is an
array, is accepted (``ok``); any other JSON is ``bad_shape`` and is not retried.
A request without a usable attempt among its first three is ``failed``.

Bodies are parsed on the executors in Arrow batches, because Spark's own JSON functions
rewrite numbers, accept text after the value and refuse very large bodies. The
decision needs the attempts of a request together: that is one exchange on
``request_id``, and a request has at most a handful of attempts, so no task ever
holds more than a few rows of one key. A parsed body takes many times the memory of its
text, so bodies are taken one by one and what they hold is passed on in small batches.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelyze.functions import decimal_text_to_double
from panelyze.functions.json_text import NumberText, as_text, parse, whole
from panelyze.schema import DEFAULT_PERIODS, RECORD_COLUMNS

MAX_ATTEMPTS = 3

# Raw upper-case keys of a service record, by normalised column.
RECORD_KEYS = {
    "database_id": "DATABASE_ID",
    "indicator_id": "INDICATOR",
    "indicator_name": "COMMENT_TS",
    "ref_area": "REF_AREA",
    "ref_area_name": "REF_AREA",
    "time_period": "TIME_PERIOD",
    "obs_value": "OBS_VALUE",
    "unit_measure": "UNIT_MEASURE",
    "freq": "FREQ",
}


_ANSWER = T.StructType(
    [
        T.StructField("parsed", T.BooleanType()),
        T.StructField("declared_count", T.LongType()),
        T.StructField("record_count", T.LongType()),
    ]
)


def _answer(body: str | None) -> tuple[bool, list | None, int | None]:
    """Whether a body is JSON, its record array if it has one, and an envelope's whole ``count``."""
    try:
        root = parse(body)
    except ValueError:
        return False, None, None
    if isinstance(root, list):
        return True, root, None
    records = root.get("value") if isinstance(root, dict) else None
    if not isinstance(records, list):
        return True, None, None
    count = root.get("count")
    fits = isinstance(count, NumberText) and len(count) <= 20 and count.lstrip("-").isdigit() and abs(int(count)) < 2**63
    return True, records, int(count) if fits else None


@F.arrow_udf(_ANSWER)
def _described(bodies: pa.Array) -> pa.Array:
    rows = []
    for body in bodies:
        parsed, records, count = _answer(body.as_py())
        rows.append((parsed, count, None if records is None else len(records)))
    columns = zip(*rows, strict=True) if rows else ((), (), ())
    types = (pa.bool_(), pa.int64(), pa.int64())
    return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=_ANSWER.names)


#: Rows that tasks make of parsed bodies before they pass them on.
ROWS_PER_BATCH = 2_000


def unfold(batches: Iterable[pa.RecordBatch], kept: int, found: pa.Schema, rows_of: Callable[..., Iterable[tuple]]) -> Iterator[pa.RecordBatch]:
    """The rows that ``rows_of`` makes of each answer, behind the first ``kept`` columns of the answer.

    ``rows_of`` gets the other columns and gives rows of ``found``. One answer at most is parsed at a time.
    """

    def batch_of(batch: pa.RecordBatch, places: list[int], rows: list[tuple]) -> pa.RecordBatch:
        made = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), found.types, strict=True)]
        same = batch.select(range(kept)).take(pa.array(places))
        return pa.RecordBatch.from_arrays([*same.columns, *made], names=[*same.schema.names, *found.names])

    for batch in batches:
        places, rows = [], []
        for place, answer in enumerate(zip(*batch.columns[kept:], strict=True)):
            for row in rows_of(*[v.as_py() for v in answer]):
                places.append(place)
                rows.append(row)
                if len(rows) == ROWS_PER_BATCH:
                    yield batch_of(batch, places, rows)
                    places, rows = [], []
        if rows:
            yield batch_of(batch, places, rows)


def _unfolded(answers: DataFrame, keep: list[str], read: list[str], found: pa.Schema, types: T.StructType, rows_of: Callable[..., Iterable[tuple]]) -> DataFrame:
    """:func:`unfold` over a table, with the names of the columns to keep and to read; ``types`` are those of ``found``."""
    schema = T.StructType([*[T.StructField(c, answers.schema[c].dataType) for c in keep], *types])
    columns = answers.select(*keep, *[F.col(c).alias(f"_read_{c}") for c in read])
    return columns.mapInArrow(lambda batches: unfold(batches, len(keep), found, rows_of), schema)


def classify_attempts(responses: DataFrame, body: str = "body", status: str = "http_status") -> DataFrame:
    """Add ``_kind`` (``retry``, ``ok`` or ``bad_shape``), ``declared_count`` and ``record_count``.

    ``declared_count`` is the envelope's ``count`` when it is a JSON integer;
    ``record_count`` is the length of the record array. Both are NULL unless the
    attempt is ``ok``. Bodies of any size are parsed, by the rule of
    :mod:`panelyze.functions.json_text`; only those with status 200 are looked at.
    """
    described = responses.withColumn("_answer", _described(F.when(F.col(status) == 200, F.col(body))))
    kind = (
        F.when(~F.col("_answer.parsed"), F.lit("retry"))
        .when(F.col("_answer.record_count").isNotNull(), F.lit("ok"))
        .otherwise(F.lit("bad_shape"))
    )
    return described.select(*responses.columns, kind.alias("_kind"), "_answer.declared_count", "_answer.record_count")


def _first_attempts(classified: DataFrame) -> DataFrame:
    """Keep each request's first attempts, in attempt order, up to ``MAX_ATTEMPTS``."""
    w = Window.partitionBy("request_id").orderBy("attempt", "response_id")
    return classified.withColumn("_nth", F.row_number().over(w)).where(F.col("_nth") <= MAX_ATTEMPTS)


def fetch_outcome(responses: DataFrame) -> DataFrame:
    """One row per request: outcome, deciding response, attempts used, back-off and counts.

    Columns: request_id, run_id, request_indicator, outcome ('ok', 'bad_shape'
    or 'failed'), response_id, attempts_used, backoff_seconds, declared_count,
    record_count. The back-off is the wait before each retry: 2 s, then 4 s.
    """
    small = responses.select(
        "response_id", "request_id", "run_id", "request_indicator", "attempt", "http_status", "body"
    )
    attempts = _first_attempts(classify_attempts(small).drop("body"))
    deciding = F.when(
        F.col("_kind") != "retry",
        F.struct("attempt", "response_id", "_kind", "declared_count", "record_count"),
    )
    per_request = attempts.groupBy("request_id").agg(
        F.min("run_id").alias("run_id"),
        F.min("request_indicator").alias("request_indicator"),
        F.min(deciding).alias("_d"),
        F.max("attempt").alias("_last"),
    )
    decided = F.col("_d").isNotNull()
    ok = F.col("_d._kind") == "ok"
    used = F.when(decided, F.col("_d.attempt")).otherwise(F.col("_last"))
    return per_request.select(
        "request_id",
        "run_id",
        "request_indicator",
        F.when(decided, F.col("_d._kind")).otherwise(F.lit("failed")).alias("outcome"),
        F.col("_d.response_id").alias("response_id"),
        used.cast("int").alias("attempts_used"),
        (F.pow(F.lit(2.0), used).cast("long") - 2).alias("backoff_seconds"),
        F.when(ok, F.col("_d.declared_count")).alias("declared_count"),
        F.when(ok, F.col("_d.record_count")).alias("record_count"),
    )


def accepted_responses(responses: DataFrame) -> DataFrame:
    """The deciding attempt of every request whose outcome is ``ok``, with its body.

    One exchange on ``request_id``; the decision is a window over the few
    attempts of each request, so bodies are shuffled once and never joined back.
    """
    attempts = _first_attempts(classify_attempts(responses))
    w = Window.partitionBy("request_id")
    first_usable = F.min(F.when(F.col("_kind") != "retry", F.struct("attempt", "response_id"))).over(w)
    marked = attempts.withColumn("_first", first_usable)
    return marked.where((F.col("_kind") == "ok") & (F.col("response_id") == F.col("_first.response_id"))).drop(
        "_first", "_nth"
    )


_RECORD = pa.schema([("position", pa.int32()), ("record", pa.map_(pa.string(), pa.string()))])
_RECORD_TYPES = T.StructType().add("position", T.IntegerType()).add("record", T.MapType(T.StringType(), T.StringType()))


def _records(body: str | None) -> Iterator[tuple[int, list[tuple[str, str | None]] | None]]:
    for position, record in enumerate(_answer(body)[1] or ()):
        yield position, list({whole(k): as_text(v) for k, v in record.items()}.items()) if isinstance(record, dict) else None


def records_of(accepted: DataFrame) -> DataFrame:
    """Explode accepted responses (``response_id``, ``body``, ...) into records.

    Adds ``position`` (0-based place in the array) and ``record`` (map of the
    record's keys to their text; NULL for an element that is not an object).
    """
    keep = [c for c in accepted.columns if c not in ("body", "_kind", "declared_count", "record_count")]
    return _unfolded(accepted, keep, ["body"], _RECORD, _RECORD_TYPES, _records)


def unnest_responses(responses: DataFrame) -> DataFrame:
    """One row per raw record of each accepted response.

    Columns: response_id, request_id, run_id, position, record.
    """
    accepted = accepted_responses(responses).select("response_id", "request_id", "run_id", "body")
    return records_of(accepted)


def _field(record: Column, key: str) -> Column:
    return F.when(F.map_contains_key(record, key), record[key]).otherwise(F.lit(""))


def normalise_records(records: DataFrame, record: str = "record") -> DataFrame:
    """Map raw upper-case records to the nine normalised columns.

    An absent key gives ``""`` (``0.0`` for OBS_VALUE); an explicit null gives
    NULL; OBS_VALUE text that is not exactly a decimal number gives NULL. Other
    keys are dropped and values are neither trimmed nor re-cased. Records that
    are NULL (non-objects) are skipped. Non-record columns of ``records`` are
    kept in front.
    """
    rec = F.col(record)
    cols = []
    for name in RECORD_COLUMNS:
        key = RECORD_KEYS[name]
        if name == "obs_value":
            value = F.when(~F.map_contains_key(rec, key), F.lit(0.0)).otherwise(decimal_text_to_double(rec[key]))
        else:
            value = _field(rec, key)
        cols.append(value.alias(name))
    keep = [c for c in records.columns if c != record]
    return records.where(rec.isNotNull()).select(*keep, *cols)


_DECIMAL = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?", re.ASCII)


def _faults(body: str, indicator: str, areas: str) -> Iterator[tuple[int, str | None, str, str | None]]:
    """``(position, field, fault, found)`` of every faulty field of a body's records."""
    asked = {"INDICATOR": {indicator}, "REF_AREA": set(areas.split(","))}
    for position, record in enumerate(_answer(body)[1] or ()):
        if not isinstance(record, dict):
            yield position, None, "not_object", None
            continue
        for field in dict.fromkeys(RECORD_KEYS.values()):
            value = record.get(field)
            text = isinstance(value, str)
            if field not in record:
                fault = "missing"
            elif value is None:
                fault = "null"
            elif not (text and _DECIMAL.fullmatch(value) if field == "OBS_VALUE" else text and not isinstance(value, NumberText)):
                fault = "wrong_type"
            elif field in asked and value not in asked[field]:
                fault = "not_asked"
            else:
                continue
            yield position, field, fault, as_text(value)


_FAULT = pa.schema([("position", pa.int32()), ("field", pa.string()), ("fault", pa.string()), ("found", pa.string())])
_FAULT_TYPES = T.StructType().add("position", T.IntegerType()).add("field", T.StringType()).add("fault", T.StringType()).add("found", T.StringType())


def record_faults(responses: DataFrame) -> DataFrame:
    """Every field of an accepted response's records that breaks the service's promise, with the first fault found.

    Faults: ``missing`` (no such key), ``null``, ``wrong_type`` (an OBS_VALUE that is no decimal number, another
    field that is no text), ``not_asked`` (an indicator or area that the request didn't name) and ``not_object``
    (the whole element; its field is null). Columns: response_id, position, field, fault, found.
    """
    read = ["body", "request_indicator", "request_areas"]
    return _unfolded(accepted_responses(responses), ["response_id"], read, _FAULT, _FAULT_TYPES, _faults)


def response_count_shortfall(responses: DataFrame) -> DataFrame:
    """Accepted envelopes whose declared ``count`` differs from the records delivered."""
    outcome = fetch_outcome(responses)
    return outcome.where(
        (F.col("outcome") == "ok") & F.col("declared_count").isNotNull() & (F.col("declared_count") != F.col("record_count"))
    ).select(
        "response_id",
        "request_id",
        "run_id",
        "declared_count",
        "record_count",
        (F.col("declared_count") - F.col("record_count")).alias("shortfall"),
    )


def run_status(outcome: DataFrame) -> DataFrame:
    """Per fetch run: whether every request in it is ``ok``."""
    return outcome.groupBy("run_id").agg(F.min(F.col("outcome") == "ok").alias("run_ok"))


def rejected_runs(outcome: DataFrame) -> DataFrame:
    """Failing requests of every run that is rejected, with their outcome."""
    bad = run_status(outcome).where(~F.col("run_ok")).select("run_id")
    return outcome.join(bad, "run_id", "left_semi").where(F.col("outcome") != "ok").select(
        "run_id", "request_id", "request_indicator", "outcome", "attempts_used"
    )


def api_panel(responses: DataFrame, periods: Iterable[str] = DEFAULT_PERIODS) -> DataFrame:
    """The panel built from recorded REST runs.

    Only runs whose every request is ``ok`` contribute; their deciding records
    are normalised and kept where the period is one of ``periods`` (exact
    text). Columns: run_id, response_id, position and the nine record columns.
    """
    good_runs = run_status(fetch_outcome(responses)).where(F.col("run_ok")).select("run_id")
    records = normalise_records(unnest_responses(responses))
    kept = records.where(F.col("time_period").isin(list(periods)))
    return kept.join(good_runs, "run_id", "left_semi").select("run_id", "response_id", "position", *RECORD_COLUMNS)
