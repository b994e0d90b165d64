"""Fetch jobs run against recorded answers of the indicator service.

A fetch job names a service, a database, indicators, areas and periods. It sends one request
per indicator. Here the answers come from a table instead of the network, by the same retry rules
as the live source (:mod:`panelyze.sources.rest`), so a job can be tried, audited or repeated
without sending anything. No time is spent waiting between attempts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelyze.functions import decimal_text_to_double
from panelyze.sources.responses import MAX_ATTEMPTS, classify_attempts, normalise_records, records_of


def planned_requests(jobs: DataFrame) -> DataFrame:
    """One row per job and indicator: ``job_id, periods, position, indicator_id, request_url``."""
    url = F.concat(
        "service_url", F.lit("?DATABASE_ID="), "database_id", F.lit("&INDICATOR="), "indicator_id", F.lit("&REF_AREA="), F.array_join("areas", ",")
    )
    return jobs.select("*", F.posexplode("indicators").alias("position", "indicator_id")).select(
        "job_id", "periods", "position", "indicator_id", url.alias("request_url")
    )


def replayed_attempts(jobs: DataFrame, answers: DataFrame) -> DataFrame:
    """Every attempt that the jobs make, with the recorded status and body.

    A request is tried until an answer has status 200 and is JSON, three times at most. An
    attempt without a recorded answer gets status 404. Columns: those of
    :func:`planned_requests`, attempt, http_status, body, and ``_kind`` (``ok``, ``bad_shape`` or ``retry``).
    """
    first = Window.partitionBy("request_url", "attempt").orderBy("answer_id")
    given = answers.where(F.col("attempt").between(1, MAX_ATTEMPTS)).withColumn("nth", F.row_number().over(first)).where("nth = 1")
    given = classify_attempts(given.select("request_url", "attempt", "http_status", "body"))
    # Three answers at most for each address.
    service = given.groupBy("request_url").agg(
        F.min(F.when(F.col("_kind") != "retry", F.col("attempt"))).alias("last"),
        F.collect_list(F.struct("attempt", "http_status", "body", "_kind")).alias("answers"),
    )
    made = planned_requests(jobs).join(service, "request_url", "left")
    made = made.select("*", F.explode(F.sequence(F.lit(1), F.coalesce("last", F.lit(MAX_ATTEMPTS)))).alias("attempt"))
    answer = F.get(F.filter("answers", lambda a: a["attempt"] == F.col("attempt")), F.lit(0))
    made = made.withColumn("answer", answer)
    status = F.when(F.col("answer").isNull(), F.lit(404)).otherwise(F.col("answer.http_status"))
    return made.select(
        "job_id",
        "periods",
        "position",
        "indicator_id",
        "attempt",
        "request_url",
        status.alias("http_status"),
        "answer.body",
        F.coalesce("answer._kind", F.lit("retry")).alias("_kind"),
    )


def sent_attempts(jobs: DataFrame, answers: DataFrame) -> DataFrame:
    """The attempts of :func:`replayed_attempts` that are still made if jobs share their usable answers.

    Jobs run in order of ``started_at`` and ``job_id``. Once a request has a usable answer, no later job
    sends it again; one without is tried anew by every job. Adds ``turn``, the place of the job.
    """
    turn = F.struct("started_at", "job_id")
    made = replayed_attempts(jobs, answers).join(F.broadcast(jobs.select("job_id", turn.alias("turn"))), "job_id")
    request = F.struct("turn", "position")
    first_usable = F.min(F.when(F.col("_kind") != "retry", request)).over(Window.partitionBy("request_url"))
    return made.withColumn("_first", first_usable).where(F.col("_first").isNull() | (request <= F.col("_first"))).drop("_first")


def failed_requests(jobs: DataFrame, sent: DataFrame) -> DataFrame:
    """``job_id, position, indicator_id`` of requests without a usable answer or with one of another shape."""
    fine = sent.where("_kind = 'ok'").select("request_url").distinct()
    return planned_requests(jobs).join(fine, "request_url", "left_anti").select("job_id", "position", "indicator_id")


def merged_panel(jobs: DataFrame, sent: DataFrame) -> DataFrame:
    """The panel after all jobs, from the attempts of :func:`sent_attempts`.

    Each job adds the records of its periods, in order, and a record replaces any earlier one of the same
    area, indicator and period. A job with a failed request adds nothing. Columns: ref_area,
    indicator_id, time_period, obs_value, job_id (whose record it is) and fetched_by (the job that sent the request).
    """
    order = jobs.select("job_id", F.struct("started_at", "job_id").alias("turn"))
    fine = order.join(failed_requests(jobs, sent), "job_id", "left_anti")
    uses = planned_requests(jobs).join(fine, "job_id").select("request_url", "turn", "periods", F.col("position").alias("request"))
    kept = sent.where("_kind = 'ok'").select("request_url", F.col("job_id").alias("fetched_by"), "body")
    records = normalise_records(records_of(kept)).select("request_url", "fetched_by", "position", "ref_area", "indicator_id", "time_period", "obs_value")
    added = records.join(uses, "request_url").where(F.array_contains("periods", F.col("time_period")))
    last = F.max_by(F.struct("obs_value", "turn.job_id", "fetched_by"), F.struct("turn", "request", "position"))
    return added.groupBy("ref_area", "indicator_id", "time_period").agg(last.alias("last")).select("ref_area", "indicator_id", "time_period", "last.*")


def strict_outcomes(jobs: DataFrame, answers: DataFrame) -> DataFrame:
    """The first fault of every job, or the number of records that it would load.

    Requests are judged in order, and their records in order. ``status`` is 'fetch_failed' (no
    usable answer, or one without an array of records), 'bad_value' (a record that is no object,
    or has an OBS_VALUE that is no number), then 'no_records' (none in the job's periods), then
    'bad_period' (a loaded period that is not a plain year), or 'ok'. Columns: job_id, status,
    indicator_id and position (place of the record in its answer) of the fault, records.
    """
    attempts = replayed_attempts(jobs, answers)
    decided = attempts.where((F.col("_kind") != "retry") | (F.col("attempt") == MAX_ATTEMPTS)).withColumn("kind", F.col("_kind"))
    fetched = decided.where("kind = 'ok'").select("job_id", "periods", F.col("position").alias("request"), "indicator_id", "body")
    record, period = F.col("record"), F.col("record")["TIME_PERIOD"]
    has_value = F.map_contains_key(record, "OBS_VALUE")
    bad_value = record.isNull() | (has_value & decimal_text_to_double(record["OBS_VALUE"]).isNull())
    text = F.when(F.map_contains_key(record, "TIME_PERIOD"), period).otherwise(F.lit(""))
    loaded = F.coalesce(record.isNotNull() & F.array_contains("periods", text), F.lit(False))
    judged = records_of(fetched).select(
        "job_id", "request", "indicator_id", F.col("position").cast("long").alias("position"), bad_value.alias("bad_value"), loaded.alias("loaded"),
        (loaded & ~text.rlike(r"^\s*[0-9]+\s*\z")).alias("bad_period"),
    )
    failed = decided.where("kind != 'ok'").select(
        "job_id", F.col("position").alias("request"), "indicator_id", F.lit(None).cast("long").alias("position"),
        F.lit(None).cast("boolean").alias("bad_value"), F.lit(False).alias("loaded"), F.lit(False).alias("bad_period"),
    )
    place = F.struct("request", "position", "indicator_id", F.when(F.col("bad_value").isNull(), "fetch_failed").otherwise("bad_value").alias("status"))
    found = judged.unionAll(failed).groupBy("job_id").agg(
        F.min(F.when(F.coalesce("bad_value", F.lit(True)), place)).alias("fault"),
        F.min(F.when(F.col("bad_period"), F.struct("request", "position", "indicator_id", F.lit("bad_period").alias("status")))).alias("period_fault"),
        F.count(F.when(F.col("loaded"), 1)).alias("loaded"),
    )
    fault = F.coalesce("fault", "period_fault")
    status = F.coalesce(fault["status"], F.when(F.coalesce("loaded", F.lit(0)) == 0, "no_records").otherwise("ok"))
    return jobs.select("job_id").join(found, "job_id", "left").select(
        "job_id",
        status.alias("status"),
        fault["indicator_id"].alias("indicator_id"),
        fault["position"].alias("position"),
        F.when(status == "ok", F.col("loaded")).alias("records"),
    )


class FaultyRunError(RuntimeError):
    """A job met a fault that strict ingestion does not pass over."""


def require_sound(outcomes: DataFrame) -> None:
    """Raise :class:`FaultyRunError` naming the faults of up to ten jobs of :func:`strict_outcomes`, if there are any."""
    faults = outcomes.where("status != 'ok'").orderBy("job_id").take(10)
    if faults:
        raise FaultyRunError("; ".join(f"job {r['job_id']}: {r['status']}, indicator {r['indicator_id']}, record {r['position']}" for r in faults))
