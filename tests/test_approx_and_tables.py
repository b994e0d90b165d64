"""Approximate queries against exact answers; exports; the keyed table; plan shapes."""

from __future__ import annotations

import math
import os
import re
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from compare import spark_rows
from panels import panel
from panelyze.operators import approx_area_coverage, approx_growth_quantiles, period_growth, shock_recovery, shock_recovery_by_scenario
from panelyze.operators.ranking import approx_rank_and_scale, rank_and_scale
from panelyze.operators.upsert import latest_panel_upsert
from panelyze.plans import jobs
from panelyze.plans.report import EmptyPanelError, run_report
from panelyze.schema import GROWTH_SCHEMA, IMPACT_SCHEMA, LANDED_SCHEMA
from panelyze.sinks import export
from panelyze.sinks.keyed_table import KeyedPanelTable
from panelyze.sources.orders import ORDER_LOWER_IS_BETTER
from panelyze.streaming.panel import GrowthStore


def scratch() -> str:
    return tempfile.mkdtemp(prefix="panelyze-test-")


def test_approx_customer_rank_within_tolerance(spark, sf001):
    panel_df = jobs.customer_indicator_panel(spark, sf001)
    approx = approx_rank_and_scale(panel_df, ORDER_LOWER_IS_BETTER).collect()
    exact = {(r["ref_area"], r["indicator_id"], r["time_period"]): r for r in rank_and_scale(panel_df, ORDER_LOWER_IS_BETTER).collect()}
    assert len(approx) == len(exact)
    for r in approx:
        e = exact[(r["ref_area"], r["indicator_id"], r["time_period"])]
        assert r["normalised_score"] == e["normalised_score"]
        if e["rank"] is None:
            assert r["approx_rank"] is None
        else:
            assert abs(r["approx_rank"] - e["rank"]) <= max(1, 0.01 * r["cross_section_size"])


def test_approx_area_coverage_within_tolerance(spark, sf001):
    obs = spark.read.parquet(f"{sf001}/observations.parquet")
    got = {r["indicator_id"]: r for r in approx_area_coverage(obs).collect()}
    valid = obs.where(F.col("obs_value").isNotNull() & ~F.isnan("obs_value"))
    exact = {r["indicator_id"]: r["n"] for r in valid.groupBy("indicator_id").agg(F.count_distinct("ref_area").alias("n")).collect()}
    rows = dict(Counter(r["indicator_id"] for r in obs.select("indicator_id").collect()))
    errors = []
    for ind, r in got.items():
        assert r["rows"] == rows[ind]
        n = exact.get(ind, 0)
        errors.append(abs(r["areas_estimate"] - n) / max(n, 1))
    assert max(errors) <= 0.10 and sum(e > 0.05 for e in errors) <= 0.01 * len(errors)


def test_approx_growth_quantiles_positions(spark, sf001):
    growth = period_growth(spark.read.parquet(f"{sf001}/observations.parquet"))
    finite = {}
    for r in growth.select("indicator_id", "time_period", "growth_rate_pct").collect():
        if not math.isinf(r[2]):
            finite.setdefault((r[0], r[1]), []).append(r[2])
    for r in approx_growth_quantiles(growth).collect():
        values = sorted(finite[(r["indicator_id"], r["time_period"])])
        n = len(values)
        assert r["n"] == n
        for q, col in ((0.1, "p10"), (0.5, "p50"), (0.9, "p90")):
            target = math.ceil(q * n)
            positions = [i + 1 for i, v in enumerate(values) if v == r[col]]
            assert positions and min(abs(p - target) for p in positions) <= max(1, 0.01 * n)


def test_json_and_csv_round_trip_keep_text_nulls_and_infinities(spark):
    # Text made up for the test: commas, quotes, a line break, accents, padding.
    rows = [
        ("A,1", 'say "hi"', "IND", "line\nbreak", 1.0, math.inf, -math.inf, None, True),
        ("  padded  ", "Åland", "IND", "", None, 2.5, None, 0.0, False),
    ]
    df = spark.createDataFrame(rows, IMPACT_SCHEMA)
    base = scratch()
    assert export.write_csv(df, f"{base}/csv") == 2
    back = export.read_csv(spark, f"{base}/csv", IMPACT_SCHEMA).collect()
    # CSV cannot tell an empty text from a missing one: both read back as NULL.
    expected = [tuple(None if v == "" else v for v in row) for row in rows]
    assert Counter(tuple(r) for r in back) == Counter(expected)
    assert export.write_json(df, f"{base}/json") == 2
    json_back = {r["ref_area"]: r for r in export.read_json(spark, f"{base}/json", IMPACT_SCHEMA).collect()}
    assert json_back["A,1"]["shock_value"] is None and json_back["A,1"]["recovery_value"] is None
    assert json_back["A,1"]["indicator_name"] == "line\nbreak" and json_back["  padded  "]["ref_area_name"] == "Åland"
    text = ""
    for name in sorted(os.listdir(f"{base}/json")):
        if name.endswith(".json"):
            with open(os.path.join(base, "json", name), encoding="utf-8") as fh:
                text += fh.read()
    # Every field is written, NULL included, and text stays UTF-8.
    assert text.count('"baseline_avg":null') == 1 and "Åland" in text


def test_report_refuses_empty_input_and_writes_nothing(spark):
    base = scratch()
    empty = spark.createDataFrame([], LANDED_SCHEMA)
    with pytest.raises(EmptyPanelError):
        run_report(empty, f"{base}/run")
    assert not os.path.exists(f"{base}/run/tables")


def test_report_writes_six_outputs(spark):
    base = scratch()
    df = panel(spark, [("A", "I", y, v) for y, v in [(2018, 1), (2019, 2), (2020, 3), (2023, 4)]])
    manifest = run_report(df, f"{base}/run")
    assert [(t, f, n) for t, f, _, n in manifest] == [
        ("growth_rates", "json", 3), ("growth_rates", "csv", 3),
        ("covid_impact", "json", 1), ("covid_impact", "csv", 1),
        ("rankings", "json", 4), ("rankings", "csv", 4),
    ]
    growth = export.read_json(spark, manifest[0][2], GROWTH_SCHEMA)
    assert growth.count() == 3


def test_keyed_table_upserts_are_idempotent_and_order_free(spark, sf001):
    landed = spark.read.parquet(f"{sf001}/observations.parquet")
    cut = landed.select(F.percentile_approx(F.col("loaded_at").cast("double"), 0.5).alias("m")).first()["m"]
    early = landed.where(F.col("loaded_at").cast("double") <= cut)
    late = landed.where(F.col("loaded_at").cast("double") > cut)
    table = KeyedPanelTable(spark, f"{scratch()}/panel")
    table.upsert(late)
    table.upsert(early)
    table.upsert(late)
    table.compact()
    table.upsert(early)
    want = spark_rows(jobs.latest_versions_of_panel(spark, sf001))
    assert spark_rows(table.read()) == want


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_plan_shapes(spark, sf001):
    growth = jobs.period_growth(spark, sf001)
    growth_plan = _plan(growth)
    assert growth_plan.count("Exchange hashpartitioning") == 1
    impact_plan = _plan(jobs.shock_recovery(spark, sf001))
    # The panel is read once into a written slice; the analysis reads only that slice.
    assert "observations.parquet" not in impact_plan and "shock_slices" in impact_plan
    select_plan = _plan(jobs.select_periods(spark, sf001))
    assert "PushedFilters: [In(time_period" in select_plan
    # Column pruning reaches the scan: columns the analysis never reads are not read.
    assert "unit_measure" not in growth_plan and "loaded_at" not in growth_plan


def test_shock_joins_reuse_the_distribution_of_their_slice(spark, sf001):
    landed = spark.read.parquet(f"{sf001}/observations.parquet")
    scenarios = spark.read.parquet(f"{sf001}/scenarios.parquet")
    names = ["spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled"]
    before = {n: spark.conf.get(n) for n in names}
    spark.conf.set(names[0], "-1")
    spark.conf.set(names[1], "false")
    try:
        tables = spark.catalog.listTables()
        for impact in (shock_recovery(landed, ["X"]), shock_recovery_by_scenario(landed, scenarios, ["X"])):
            plan = _plan(impact)
            assert plan.count("SortMergeJoin") == 2 and "Exchange" not in plan
            assert impact.count() > 0
        assert spark.catalog.listTables() == tables
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def test_an_upsert_shuffles_rows_as_they_are_and_one_batch_is_read_as_it_is(spark, sf001):
    landed = spark.read.parquet(f"{sf001}/observations.parquet")
    plan = _plan(latest_panel_upsert(landed))
    assert plan.count("Exchange") == 1 and "Aggregate" not in plan.split("Exchange")[1]
    table = KeyedPanelTable(spark, f"{scratch()}/panel")
    table.upsert(landed)
    assert "Exchange" not in _plan(table.read())
    assert spark_rows(table.read()) == spark_rows(latest_panel_upsert(landed))


def test_top_movers_sort_series_in_as_many_tasks_as_the_session_has(spark, sf001):
    plan = _plan(jobs.top_movers(spark, sf001))
    # Spark merges no partitions of an exchange with a number of its own.
    assert re.search(r"Exchange hashpartitioning\(ref_area[^)]*, 8\), REPARTITION_BY_NUM", plan)
    assert plan.count("Exchange hashpartitioning(ref_area") == 1 and "unit_measure" not in plan


def test_a_growth_batch_reads_only_the_parts_of_its_series(spark):
    store = GrowthStore(spark, f"{scratch()}/growth")
    for batch, area in enumerate(["A", "B", "A"]):
        store.apply(panel(spark, [(area, "I", 2019 + batch, 1.0 + batch), (area, "I", 2020 + batch, 2.0)]), batch)
    series = spark.createDataFrame([("A", "I")], "ref_area string, indicator_id string")
    files = store.series_rows(series).select(F.input_file_name()).distinct().collect()
    assert len(files) == 2 and len({f[0].split("_part=")[1].split("/")[0] for f in files}) == 1
    assert re.search(r"PartitionFilters: \[[^]]*_part", _plan(store.series_rows(series)))
    got = sorted((r["ref_area"], r["time_period"], round(r["growth_rate_pct"], 3)) for r in store.read().where("ref_area = 'A'").collect())
    assert got == [("A", 2020, 100.0), ("A", 2021, 50.0), ("A", 2022, -33.333)]


def test_ordered_export(spark):
    df = spark.createDataFrame([(3, "c"), (1, "a"), (2, "b")], "k int, v string")
    base = scratch()
    manifest = export.export_tables({"t": df}, base, ("json",), {"t": ["k"]})
    back = spark.read.schema("k int, v string").json(manifest[0][2])
    assert [r["k"] for r in back.collect()] == [1, 2, 3]


def test_exported_tables_are_compressed(spark):
    names = "a long name that every row of the indicator repeats"
    df = spark.range(5_000).select("id", F.lit(names).alias("indicator_name"))
    for _, fmt, path, rows in export.export_tables({"t": df}, scratch()):
        files = [os.path.join(path, f) for f in os.listdir(path) if f.startswith("part-")]
        assert rows == 5_000 and sum(map(os.path.getsize, files)) < 5_000 * len(names) / 4
        back = spark.read.schema("id long, indicator_name string").option("header", "true").format(fmt).load(path)
        assert back.distinct().count() == 5_000 and back.where(F.col("indicator_name") != names).isEmpty()
