"""A live run: ask the indicator service, then compute and export the report."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelyze.operators.common import Polarity
from panelyze.plans.report import run_report
from panelyze.schema import DEFAULT_PERIODS
from panelyze.sources import responses as rest
from panelyze.sources.rest import ATTEMPT_SCHEMA, register

#: Requests that are sent, and whose answers are written, together.
WAVE = 64


class FetchError(RuntimeError):
    """The service gave no usable answer for some indicator; nothing was exported."""


def fetch_answers(spark: SparkSession, path: str, source_options: dict[str, str], wave: int = WAVE) -> DataFrame:
    """Ask for every indicator that has no usable answer in the table at ``path`` yet, and return all answers.

    ``source_options`` are those of the ``indicator_rest`` data source. Answers are added to the table in
    waves of ``wave`` requests, so a run that breaks off loses one wave at most, and the next run
    with the same path sends no request again that has a usable answer (for the same areas). Of a request that was
    answered in the end, the earlier failed attempts are left out of the result; the table keeps them.
    """
    register(spark)
    spark.createDataFrame([], ATTEMPT_SCHEMA).write.mode("append").parquet(path)
    scan = spark.read.format("indicator_rest").options(**source_options).load()

    def attempts() -> DataFrame:
        kept = spark.read.schema(ATTEMPT_SCHEMA).parquet(path)
        mine = kept.where(F.col("request_areas") == source_options.get("areas", ""))
        usable = F.col("_kind") != "retry"
        answered = F.max(usable).over(Window.partitionBy("request_indicator"))
        return rest.classify_attempts(mine).withColumn("_answered", answered).where(usable | ~F.col("_answered"))

    answered = {r[0] for r in attempts().where("_answered").select("request_indicator").distinct().collect()}
    missing = [i for i in dict.fromkeys(source_options["indicators"].split(",")) if i and i not in answered]
    for at in range(0, len(missing), wave):
        scan.where(F.col("request_indicator").isin(missing[at : at + wave])).write.mode("append").parquet(path)
    return attempts().select(*scan.columns)


def run_live_report(
    spark: SparkSession,
    out_dir: str,
    source_options: dict[str, str],
    periods: Iterable[str] = DEFAULT_PERIODS,
    lower_is_better: Polarity = None,
) -> list[tuple[str, str, str, int]]:
    """Fetch every indicator, keep ``periods``, and export the three analyses to ``report`` in ``out_dir``.

    ``source_options`` are those of the ``indicator_rest`` data source. The answers are kept in
    ``answers`` in ``out_dir``. Raises :class:`FetchError` if any indicator failed or had an answer of
    another shape; run again with the same folder, it then asks only for indicators without an answer.
    """
    attempts = fetch_answers(spark, f"{out_dir.rstrip('/')}/answers", source_options)
    failed = rest.fetch_outcome(attempts).where(F.col("outcome") != "ok").select("request_indicator", "outcome")
    some = failed.orderBy("request_indicator").take(10)
    if some:
        raise FetchError("no usable answer for " + ", ".join(f"{r[0]} ({r[1]})" for r in some))
    return run_report(rest.api_panel(attempts, periods), f"{out_dir.rstrip('/')}/report", lower_is_better)
