"""Growth, shock recovery and ranking on small hand-built panels, including edge cases."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from panels import panel
from panelyze.operators import period_growth, rank_and_scale, shock_recovery
from panelyze.operators.ranking import composite_score

LOWER = ["UNEMP"]


def rows_of(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


# --- period growth ------------------------------------------------------------------------


def test_growth_rise(spark):
    out = period_growth(panel(spark, [("AAA", "IND1", 2020, 100), ("AAA", "IND1", 2021, 110)])).collect()
    assert len(out) == 1
    assert out[0]["prev_value"] == 100 and out[0]["obs_value"] == 110
    assert out[0]["growth_rate_pct"] == pytest.approx(10.0)


def test_growth_fall(spark):
    out = period_growth(panel(spark, [("AAA", "IND1", 2020, 200), ("AAA", "IND1", 2021, 180)])).collect()
    assert out[0]["growth_rate_pct"] == pytest.approx(-10.0)


def test_growth_series_are_independent(spark):
    df = panel(
        spark,
        [("AAA", "IND1", 2020, 100), ("AAA", "IND1", 2021, 120), ("BBB", "IND1", 2020, 50), ("BBB", "IND1", 2021, 60)],
    )
    out = rows_of(period_growth(df), "ref_area", "growth_rate_pct")
    assert [a for a, _ in out] == ["AAA", "BBB"]
    assert all(g == pytest.approx(20.0) for _, g in out)


def test_growth_drops_first_year_and_types_period(spark):
    df = panel(spark, [("AAA", "IND1", 2019, 100), ("AAA", "IND1", 2020, 105), ("AAA", "IND1", 2021, 110)])
    out = period_growth(df)
    assert dict(out.dtypes)["time_period"] == "bigint"
    assert sorted(r["time_period"] for r in out.collect()) == [2020, 2021]


def test_growth_zero_base_is_infinite_and_kept(spark):
    out = period_growth(panel(spark, [("AAA", "IND1", 2020, 0), ("AAA", "IND1", 2021, 100)])).collect()
    assert len(out) == 1 and math.isinf(out[0]["growth_rate_pct"]) and out[0]["growth_rate_pct"] > 0


def test_growth_spans_gaps(spark):
    out = period_growth(panel(spark, [("AAA", "IND1", 2018, 100), ("AAA", "IND1", 2021, 150)])).collect()
    assert [(r["time_period"], r["growth_rate_pct"]) for r in out] == [(2021, pytest.approx(50.0))]


def test_growth_zero_over_zero_dropped_and_negative_infinity_kept(spark):
    assert period_growth(panel(spark, [("AAA", "I", 2020, 0), ("AAA", "I", 2021, 0)])).count() == 0
    out = period_growth(panel(spark, [("AAA", "I", 2020, 0), ("AAA", "I", 2021, -5)])).collect()
    assert out[0]["growth_rate_pct"] == -math.inf


def test_growth_negative_zero_base_flips_sign(spark):
    out = period_growth(panel(spark, [("AAA", "I", 2020, -0.0), ("AAA", "I", 2021, 3)])).collect()
    assert out[0]["growth_rate_pct"] == -math.inf


def test_growth_base_not_made_absolute(spark):
    out = period_growth(panel(spark, [("AAA", "I", 2020, -100), ("AAA", "I", 2021, -50)])).collect()
    assert out[0]["growth_rate_pct"] == pytest.approx(-50.0)


@pytest.mark.parametrize("missing", [None, float("nan")])
def test_growth_missing_value_drops_its_row_and_the_next(spark, missing):
    df = panel(spark, [("A", "I", 2018, 100), ("A", "I", 2019, missing), ("A", "I", 2020, 120), ("A", "I", 2021, 150)])
    out = period_growth(df).collect()
    assert [(r["time_period"], r["growth_rate_pct"]) for r in out] == [(2021, pytest.approx(25.0))]


def test_growth_unusable_periods_left_out(spark):
    df = panel(spark, [("A", "I", " 2019", 100), ("A", "I", "2020-Q1", 1), ("A", "I", "2019.0", 5), ("A", "I", "", 7),
                       ("A", "I", None, 9), ("A", "I", "2020 ", 110)])
    out = period_growth(df).collect()
    assert [(r["time_period"], r["prev_value"]) for r in out] == [(2020, 100.0)]


def test_growth_with_ansi_off(spark):
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        out = period_growth(panel(spark, [("A", "I", 2020, 0), ("A", "I", 2021, 4)])).collect()
        assert out[0]["growth_rate_pct"] == math.inf
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")


# --- shock impact and recovery ------------------------------------------------------------


def _impact(spark, values, indicator="IND1", lower=None, **kw):
    rows = [("AAA", indicator, y, v) for y, v in values.items()]
    return shock_recovery(panel(spark, rows), lower, **kw).collect()


def test_impact_recovered(spark):
    (r,) = _impact(spark, {2018: 100, 2019: 100, 2020: 90, 2023: 105})
    assert (r["baseline_avg"], r["shock_value"], r["recovery_value"]) == (100, 90, 105)
    assert r["shock_change_pct"] == pytest.approx(-10.0) and r["recovered"] is True


def test_impact_not_recovered(spark):
    (r,) = _impact(spark, {2018: 100, 2019: 100, 2020: 80, 2023: 95})
    assert r["recovered"] is False


def test_impact_lower_is_better(spark):
    (r,) = _impact(spark, {2018: 5, 2019: 5, 2020: 8, 2023: 4}, indicator="UNEMP", lower=LOWER)
    assert r["recovered"] is True


def test_impact_baseline_is_a_set_of_years(spark):
    (r,) = _impact(spark, {2017: 10, 2018: 99, 2019: 20}, baseline_years=(2017, 2019))
    assert r["baseline_avg"] == pytest.approx(15.0)


def test_impact_needs_a_baseline_row(spark):
    assert _impact(spark, {2020: 1, 2023: 2}) == []


def test_impact_missing_shock_and_recovery(spark):
    (r,) = _impact(spark, {2018: 100})
    assert r["shock_value"] is None and r["shock_change_pct"] is None and r["recovery_value"] is None
    assert r["recovered"] is False


@pytest.mark.parametrize("lower", [None, ["IND1"]])
def test_impact_equality_counts_as_recovered(spark, lower):
    (r,) = _impact(spark, {2018: 100, 2019: 100, 2023: 100}, lower=lower)
    assert r["recovered"] is True


def test_impact_null_names_leave_the_baseline(spark):
    rows = [("AAA", "IND1", y, 1, "Aland", None) for y in (2018, 2019, 2020, 2023)]
    assert shock_recovery(panel(spark, rows)).count() == 0


def test_impact_name_change_splits_series(spark):
    rows = [("AAA", "I", 2018, 1, "Aland"), ("AAA", "I", 2019, 3, "Åland"), ("AAA", "I", 2020, 2, "Aland")]
    assert shock_recovery(panel(spark, rows)).count() == 2


def test_impact_repeated_keys_multiply(spark):
    rows = [("A", "I", 2018, 1), ("A", "I", 2020, 2), ("A", "I", 2020, 3), ("A", "I", 2023, 4), ("A", "I", 2023, 5)]
    assert shock_recovery(panel(spark, rows)).count() == 4


def test_impact_polarity_from_catalogue(spark):
    catalogue = spark.createDataFrame([("UNEMP", True), ("GDP", False)], "indicator_id string, lower_is_better boolean")
    rows = [("A", "UNEMP", 2018, 5), ("A", "UNEMP", 2019, 5), ("A", "UNEMP", 2023, 4)]
    (r,) = shock_recovery(panel(spark, rows), catalogue).collect()
    assert r["recovered"] is True


# --- rank and scale -----------------------------------------------------------------------


@pytest.mark.parametrize("method", ["distributed", "window"])
def test_rank_order(spark, method):
    df = panel(spark, [("AAA", "IND1", 2020, 300), ("BBB", "IND1", 2020, 100), ("CCC", "IND1", 2020, 200)])
    assert rows_of(rank_and_scale(df, None, method), "ref_area", "rank") == [("AAA", 1), ("BBB", 3), ("CCC", 2)]


@pytest.mark.parametrize("method", ["distributed", "window"])
def test_rank_scores(spark, method):
    df = panel(spark, [("AAA", "IND1", 2020, 0), ("BBB", "IND1", 2020, 50), ("CCC", "IND1", 2020, 100)])
    got = rows_of(rank_and_scale(df, None, method), "ref_area", "normalised_score")
    assert got == [("AAA", 0.0), ("BBB", 50.0), ("CCC", 100.0)]


@pytest.mark.parametrize("method", ["distributed", "window"])
def test_rank_lower_is_better(spark, method):
    df = panel(spark, [("AAA", "UNEMP", 2020, 2), ("BBB", "UNEMP", 2020, 8)])
    got = rows_of(rank_and_scale(df, LOWER, method), "ref_area", "rank", "normalised_score")
    assert got == [("AAA", 1, 0.0), ("BBB", 2, 100.0)]


@pytest.mark.parametrize("method", ["distributed", "window"])
def test_rank_ties_leave_gaps(spark, method):
    df = panel(spark, [("A", "I", 2020, 3), ("B", "I", 2020, 3), ("C", "I", 2020, 1)])
    assert rows_of(rank_and_scale(df, None, method), "ref_area", "rank") == [("A", 1), ("B", 1), ("C", 3)]


@pytest.mark.parametrize("method", ["distributed", "window"])
def test_rank_flat_and_single_groups_score_50(spark, method):
    df = panel(spark, [("A", "I", 2020, 7), ("B", "I", 2020, 7), ("C", "J", 2020, 9)])
    got = rows_of(rank_and_scale(df, None, method), "ref_area", "rank", "normalised_score")
    assert got == [("A", 1, 50.0), ("B", 1, 50.0), ("C", 1, 50.0)]


@pytest.mark.parametrize("method", ["distributed", "window"])
def test_rank_null_value_isolated(spark, method):
    df = panel(spark, [("A", "I", 2020, 7), ("B", "I", 2020, None), ("C", "I", 2020, float("nan"))])
    got = rows_of(rank_and_scale(df, None, method), "ref_area", "rank", "normalised_score")
    assert got == [("A", 1, 50.0), ("B", None, None), ("C", None, None)]


def test_rank_unknown_polarity_id_ranks_descending(spark):
    df = panel(spark, [("A", "I", 2020, 1), ("B", "I", 2020, 2)])
    assert rows_of(rank_and_scale(df, ["NOPE"]), "ref_area", "rank") == [("A", 2), ("B", 1)]


def test_distributed_rank_matches_window_rank_over_many_ranges(spark):
    # 500 values with many ties over two cross-sections, each of which lies in several ranges.
    rows = [(f"A{i:03d}", "I" if i % 2 else "UNEMP", 2020, (i * 37) % 50) for i in range(500)]
    df = panel(spark, rows)
    from panelyze.operators.ranking import exact_rank
    from panelyze.operators.common import usable_rows, with_polarity

    flagged = with_polarity(usable_rows(df), LOWER)
    a = exact_rank(flagged, ["indicator_id", "time_period"], "obs_value", "lower_is_better", "r", "distributed", 8)
    b = exact_rank(flagged, ["indicator_id", "time_period"], "obs_value", "lower_is_better", "r", "window")
    assert rows_of(a, "ref_area", "r", "cross_section_size") == rows_of(b, "ref_area", "r", "cross_section_size")


def test_composite_score_orients_polarity(spark):
    df = panel(spark, [("A", "GDP", 2020, 10), ("B", "GDP", 2020, 20), ("A", "UNEMP", 2020, 1), ("B", "UNEMP", 2020, 3)])
    got = rows_of(composite_score(df, LOWER), "ref_area", "composite_score", "indicators")
    assert got == [("A", 50.0, 2), ("B", 50.0, 2)]
    assert composite_score(df, LOWER).where(F.col("composite_score") > 100).count() == 0


def test_one_pass_impact_agrees_with_join_form_on_unique_keys(spark, sf001):
    from panelyze.plans import jobs

    panel_df = jobs.customer_indicator_panel(spark, sf001)
    args = (["URGENT"], (1995, 1996), 1997, 2000)
    joined = shock_recovery(panel_df, *args)
    one_pass = shock_recovery(panel_df, *args, assume_unique=True)
    from compare import spark_rows

    assert spark_rows(one_pass) == spark_rows(joined)
