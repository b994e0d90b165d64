"""The repaired panel and what is built on it, strict runs, faults of raw records and summaries by load."""

from __future__ import annotations

import datetime as dt
import json
import tempfile

import pytest
from pyspark.sql import functions as F

from compare import diff, duck_rows, duckdb_for, spark_rows
from panelyze.operators import clean, load_summary, outlook
from panelyze.operators.growth import period_growth
from panelyze.operators.ranking import rank_and_scale
from panelyze.operators.shock import shock_recovery
from panelyze.plans import jobs
from panelyze.plans.offline import rows_of_jobs, run_offline
from panelyze.schema import LANDED_SCHEMA
from panelyze.sources.responses import record_faults
from panels import panel

CASES = {
    "clean_panel": (jobs.clean_panel, clean.CLEAN_PANEL_SQL),
    "set_aside": (jobs.unusable_values, clean.SET_ASIDE_SQL),
    "regional_panel": (jobs.regional_panel, outlook.REGIONAL_PANEL_SQL),
    "panel_summary_by_load": (jobs.panel_summary_by_load, load_summary.PANEL_SUMMARY_BY_LOAD_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_root, folder, name):
    job, sql = CASES[name]
    path = str(data_root / folder)
    got, want = spark_rows(job(spark, path)), duck_rows(duckdb_for(path), sql)
    assert got
    assert not diff(got, want), diff(got, want)


def test_exact_code_wins_over_a_repaired_one(spark):
    at = dt.datetime(2026, 1, 1)
    rows = [("D", i, None, a, None, p, v, None, "A", at) for a, i, p, v in [("k-1", "I", "2020", 1.0), ("K-1 ", "i", " 2020.0", 2.0), (None, "I", "2020", 3.0)]]
    areas = spark.createDataFrame([("k-1", "small"), ("K-1", "large")], "ref_area string, ref_area_name string")
    indicators = spark.createDataFrame([("I", "Ind", "Number", "A")], "indicator_id string, indicator_name string, unit_measure string, freq string")
    landed = spark.createDataFrame(rows, LANDED_SCHEMA)
    found = {r["ref_area"]: (r["ref_area_name"], r["time_period"], r["obs_value"]) for r in clean.clean_panel(landed, indicators, areas).collect()}
    assert found == {"k-1": ("small", "2020", 1.0), "K-1": ("large", "2020", 2.0)}
    assert [r["reason"] for r in clean.set_aside(clean.examine(landed, indicators, areas)).collect()] == ["unknown_area"]


def test_forecast_beats_the_last_value_and_ignores_later_years(spark, data_root):
    path = str(data_root / "sf0.1")
    values = jobs.clean_values(spark, path).where(F.length("time_period") == 4).persist()
    made = outlook.next_year_forecast(values)
    actual = values.select("ref_area", "indicator_id", F.col("time_period").cast("long").alias("time_period"), "obs_value")
    known = made.where("time_period = 2023").join(actual, ["ref_area", "indicator_id", "time_period"]).where("obs_value != 0")
    errors = [F.median(F.abs(F.col(c) - F.col("obs_value")) / F.abs("obs_value")) for c in ("forecast", "last_value")]
    n, ours, naive = known.agg(F.count(F.lit(1)), *errors).first()
    assert n >= 500
    assert ours <= 0.8 * naive
    assert made.where("forecast is null or isnan(forecast)").isEmpty()

    def early(forecasts):
        return sorted(tuple(r) for r in forecasts.where("time_period = 2023").collect())

    assert early(made) == early(outlook.next_year_forecast(values.where("time_period <= '2022'")))
    values.unpersist()


def test_offline_runs_equal_single_runs(spark, data_root):
    path = str(data_root / "sf0.01")
    landed, catalogue = (jobs.table(spark, path, n) for n in ("observations", "indicators"))
    out = tempfile.mkdtemp(prefix="offline-") + "/run"
    outcomes = {r["job_id"]: r for r in run_offline(jobs.table(spark, path, "fetch_jobs"), landed, catalogue, out).collect()}
    assert {"ok", "bad_value"} <= {r["status"] for r in outcomes.values()}
    compared = 0
    for job in jobs.table(spark, path, "fetch_jobs").collect():
        wanted = {"database_id": [job["database_id"]], "indicator_id": job["indicators"], "ref_area": job["areas"], "time_period": job["periods"]}
        rows = landed
        for column, values in wanted.items():
            rows = rows.where(F.col(column).isin(values))
        found, outcome = rows.collect(), outcomes[job["job_id"]]
        no_value = [r for r in found if r["obs_value"] is None or r["obs_value"] != r["obs_value"]]
        bad_period = [r for r in found if not r["time_period"].strip().isdigit()]
        status = "no_records" if not found else "bad_period" if bad_period else "bad_value" if no_value else "ok"
        assert (outcome["status"], outcome["faulty_rows"]) == (status, len(bad_period or no_value))
        assert (outcome["error"] is None) == (status in ("ok", "no_records"))
        if status == "ok" and compared < 2:
            compared += 1
            single = {"growth_rates": period_growth(rows), "covid_impact": shock_recovery(rows, catalogue), "rankings": rank_and_scale(rows, catalogue)}
            for (name, result), count in zip(single.items(), ("growth_rows", "impact_rows", "ranking_rows"), strict=True):
                assert outcome[count] == result.count()
                if outcome[count]:
                    back = spark.read.schema(result.schema).json(f"{out}/tables/{name}/json/job_id={job['job_id']}")
                    assert not diff(spark_rows(back), spark_rows(result))
    assert compared == 2


def test_faults_of_raw_records(spark):
    fine = {"DATABASE_ID": "D", "INDICATOR": "I", "COMMENT_TS": "n", "REF_AREA": "B", "TIME_PERIOD": "2020", "OBS_VALUE": 1.5, "UNIT_MEASURE": "U", "FREQ": "A"}
    no_unit = {k: v for k, v in fine.items() if k != "UNIT_MEASURE"}
    records = [fine, fine | {"OBS_VALUE": "1e3", "EXTRA": None}, fine | {"OBS_VALUE": " 1", "INDICATOR": "i"}, no_unit | {"FREQ": None}, 7, fine | {"REF_AREA": "A,B", "TIME_PERIOD": 2020}]
    rows = [(1, "r", "run", "I", "A,B", 1, 500, "{}"), (2, "r", "run", "I", "A,B", 2, 200, json.dumps({"value": records})), (3, "s", "run", "I", "A", 1, 200, "{}")]
    columns = "response_id long, request_id string, run_id string, request_indicator string, request_areas string, attempt int, http_status int, body string"
    assert {tuple(r) for r in record_faults(spark.createDataFrame(rows, columns)).collect()} == {
        (2, 2, "INDICATOR", "not_asked", "i"),
        (2, 2, "OBS_VALUE", "wrong_type", " 1"),
        (2, 3, "UNIT_MEASURE", "missing", None),
        (2, 3, "FREQ", "null", None),
        (2, 4, None, "not_object", None),
        (2, 5, "REF_AREA", "not_asked", "A,B"),
        (2, 5, "TIME_PERIOD", "wrong_type", "2020"),
    }


def test_a_new_load_is_merged_without_the_rows_of_earlier_ones(spark, sf001):
    landed = jobs.table(spark, sf001, "observations")
    first, second = (landed.where(f"crc32(ref_area) % 2 = {part}") for part in (0, 1))
    apart = load_summary.reduce_load(first, F.lit(1)).unionAll(load_summary.reduce_load(second, F.lit(2)))
    last = load_summary.summary_after_each_load(apart).where("load = 2").drop("load").first()
    assert last.asDict() == jobs.panel_summary(spark, sf001).first().asDict()


def test_areas_of_jobs_are_looked_up_by_key(spark):
    runs = spark.createDataFrame(
        [(1, "D", ["I", "I"], ["A", "B", "A"], ["2020"]), (2, "D", ["I"], ["B"], ["2020", "2021"])],
        "job_id long, database_id string, indicators array<string>, areas array<string>, periods array<string>",
    )
    rows = panel(spark, [(a, "I", y, 1.0) for a in "ABC" for y in (2020, 2021)]).withColumn("database_id", F.lit("D"))
    found = rows_of_jobs(runs, rows)
    assert sorted((r["job_id"], r["ref_area"], r["time_period"]) for r in found.collect()) == [(1, "A", "2020"), (1, "B", "2020"), (2, "B", "2020"), (2, "B", "2021")]
    assert "array_contains(areas" not in found._jdf.queryExecution().optimizedPlan().toString()
