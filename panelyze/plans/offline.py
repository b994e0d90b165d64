"""Many strict report runs over the landed panel at once, instead of one service call per run.

Each run names a database, indicators, areas and periods. The rows of all runs are found in one pass over
the panel and analysed together: a run's number in front of its indicators keeps the runs apart,
so their number changes neither the number of Spark jobs nor the size of any group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelyze.functions import period_year
from panelyze.operators.common import bounded_broadcast
from panelyze.operators.growth import period_growth
from panelyze.operators.ranking import rank_and_scale
from panelyze.operators.shock import shock_recovery
from panelyze.plans.report import ANALYSED_COLUMNS
from panelyze.sinks.export import export_tables

#: Exported tables, by the column of the outcome that counts their rows.
COUNTED = {"growth_rows": "growth_rates", "impact_rows": "covid_impact", "ranking_rows": "rankings"}


def _of_run(indicator: str = "indicator_id") -> Column:
    return F.concat(F.col("job_id").cast("string"), F.lit(":"), F.col(indicator))


def _run_apart(result: DataFrame) -> DataFrame:
    """The result of an analysis with ``job_id`` and plain indicator ids again."""
    job, indicator = F.regexp_extract("indicator_id", "^(-?[0-9]+):", 1), F.regexp_replace("indicator_id", "^-?[0-9]+:", "")
    return result.select(job.cast("long").alias("job_id"), *[indicator.alias(c) if c == "indicator_id" else c for c in result.columns])


def _wanted(jobs: DataFrame) -> DataFrame:
    return jobs.select("job_id", F.col("database_id").alias("_db"), "periods", F.explode(F.array_distinct("indicators")).alias("_indicator"))


def rows_of_jobs(jobs: DataFrame, panel: DataFrame) -> DataFrame:
    """The rows of ``panel`` that each job names, with its ``job_id``."""
    same = (F.col("database_id") == F.col("_db")) & (F.col("indicator_id") == F.col("_indicator"))
    found = panel.join(bounded_broadcast(_wanted(jobs)), same & F.array_contains("periods", F.col("time_period")))
    # Lists of areas grow with the panel, so they are looked up by key and not gone through for every row.
    areas = jobs.select("job_id", F.explode(F.array_distinct("areas")).alias("ref_area"))
    return found.join(bounded_broadcast(areas), ["job_id", "ref_area"], "left_semi").select("job_id", *ANALYSED_COLUMNS)


def run_offline(jobs: DataFrame, panel: DataFrame, indicators: DataFrame, out_dir: str) -> DataFrame:
    """Report on every job's part of the panel; a job with a faulty row stops, and the others go on.

    A row belongs to a job if its database, indicator, area and period are all named by it, to the letter. A job
    stops with ``status`` 'bad_period' if a period is no plain year, else with 'bad_value' if a value is missing;
    ``error`` then names a faulty row and ``faulty_rows`` counts them. 'no_records' means that nothing matched.
    For jobs that are 'ok', growth, shock impact and rankings are written as JSON and CSV under
    ``out_dir``, a new folder, with a sub-folder for each job. Returns one row per job, with the rows of each
    result, which is also kept as the table ``outcomes``.
    """
    spark, base = panel.sparkSession, out_dir.rstrip("/")
    rows_of_jobs(jobs, panel).write.parquet(f"{base}/rows")
    rows = spark.read.parquet(f"{base}/rows")

    missing = F.col("obs_value").isNull() | F.isnan("obs_value")
    row = F.concat_ws(", ", *[F.concat(F.lit(f"{c}="), F.coalesce(F.col(c).cast("string"), F.lit("null"))) for c in ("ref_area", "indicator_id", "time_period", "obs_value")])
    bad = {"bad_period": period_year("time_period").isNull(), "bad_value": missing}
    found = rows.groupBy("job_id").agg(*[F.struct(F.count(F.when(b, 1)).alias("n"), F.min(F.when(b, row)).alias("row")).alias(k) for k, b in bad.items()])
    status = F.when(F.col("bad_period").isNull(), "no_records").when(F.col("bad_period.n") > 0, "bad_period").when(F.col("bad_value.n") > 0, "bad_value").otherwise("ok")
    fault = F.when(F.col("status") == "bad_period", F.col("bad_period")).when(F.col("status") == "bad_value", F.col("bad_value"))
    judged = jobs.select("job_id").join(found, "job_id", "left").withColumn("status", status)
    judged = judged.select("job_id", "status", F.coalesce(fault["n"], F.lit(0)).alias("faulty_rows"), F.concat_ws(": ", "status", fault["row"]).alias("error"))
    judged = judged.withColumn("error", F.when(F.col("faulty_rows") > 0, F.col("error")))

    sound = bounded_broadcast(judged.where("status = 'ok'").select("job_id"))
    kept = rows.join(sound, "job_id", "left_semi").withColumn("indicator_id", _of_run()).drop("job_id")
    polarity = _wanted(jobs).join(indicators.select("indicator_id", "lower_is_better"), F.col("indicator_id") == F.col("_indicator"))
    polarity = polarity.select(_of_run().alias("indicator_id"), "lower_is_better")
    results = {"growth_rates": period_growth(kept), "covid_impact": shock_recovery(kept, polarity), "rankings": rank_and_scale(kept, polarity)}
    export_tables({name: _run_apart(result) for name, result in results.items()}, f"{base}/tables", folders=["job_id"])

    outcome = judged
    for column, name in COUNTED.items():
        written = spark.read.schema("job_id long").option("recursiveFileLookup", "false").json(f"{base}/tables/{name}/json")
        outcome = outcome.join(written.groupBy("job_id").agg(F.count(F.lit(1)).alias(column)), "job_id", "left")
        outcome = outcome.withColumn(column, F.when(F.col("status") == "ok", F.coalesce(column, F.lit(0))))
    outcome.write.parquet(f"{base}/outcomes")
    return spark.read.parquet(f"{base}/outcomes")
