"""A panel made ready for analysis: codes and periods repaired, one value per key, the rest set aside.

Codes are resolved once per distinct spelling, not per row: the spellings are about as many as the
areas, so the rows themselves meet one small table for each kind of code. The latest value is
a maximum over a version order, combined before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelyze.functions import is_finite, tidy_code
from panelyze.operators.common import bounded_broadcast, join_group_values

# A year or a quarter of it; ".0" after a year comes from tools that store years as decimals.
_PERIOD = r"^\s*([0-9]{4})(?:\.0|(-Q[1-4]))?\s*\z"


def _with_match(rows: DataFrame, code: str, repaired: Column, known: DataFrame, out: str) -> DataFrame:
    """Add ``out``, the row of ``known`` whose ``code`` equals the row's, else its repaired one; null if there is none."""
    exact = bounded_broadcast(known.select(F.col(code).alias("_exact"), F.struct("*").alias("_as_it_is")))
    tidied = bounded_broadcast(known.select(F.col(code).alias("_tidied"), F.struct("*").alias("_repaired")))
    spellings = rows.select(code).distinct().join(exact, F.col(code) == F.col("_exact"), "left")
    found = spellings.join(tidied, repaired == F.col("_tidied"), "left")
    return join_group_values(rows, found.select(code, F.coalesce("_as_it_is", "_repaired").alias(out)), [code])


def examine(landed: DataFrame, indicators: DataFrame, areas: DataFrame) -> DataFrame:
    """``landed`` with what each row stands for, and the first ``reason`` why it can't be used, or null.

    Reasons: ``unknown_area``, ``unknown_indicator``, ``bad_period`` and ``no_finite_value``. A code that no
    catalogue has is tried again without surrounding white space, in upper case and, for indicators, with
    underscores for dots. A period is a year or a quarter (``2020-Q1``). :func:`latest_values` and
    :func:`set_aside` take the two halves of the result.
    """
    known_areas = areas.select("ref_area", "ref_area_name")
    known_indicators = indicators.select("indicator_id", "indicator_name", "unit_measure", "freq")
    rows = _with_match(landed, "ref_area", tidy_code("ref_area"), known_areas, "_area")
    rows = _with_match(rows, "indicator_id", F.translate(tidy_code("indicator_id"), ".", "_"), known_indicators, "_indicator")
    period = F.concat(F.regexp_extract("time_period", _PERIOD, 1), F.regexp_extract("time_period", _PERIOD, 2))
    reason = (
        F.when(F.col("_area").isNull(), "unknown_area")
        .when(F.col("_indicator").isNull(), "unknown_indicator")
        .when(F.coalesce(period, F.lit("")) == "", "bad_period")
        .when(~F.coalesce(is_finite("obs_value"), F.lit(False)), "no_finite_value")
    )
    return rows.select("*", period.alias("_period"), reason.alias("reason"))


def clean_panel(landed: DataFrame, indicators: DataFrame, areas: DataFrame) -> DataFrame:
    """:func:`latest_values` of a landed panel."""
    return latest_values(examine(landed, indicators, areas))


def latest_values(examined: DataFrame) -> DataFrame:
    """One finite value per known area, known indicator and period: the one loaded last.

    Among values loaded at the same time the greatest counts. Names, units and frequencies are the catalogues'.
    """
    usable = examined.where(F.col("reason").isNull())
    labels = ["_area.ref_area", "_area.ref_area_name", "_indicator.indicator_id", "_indicator.indicator_name"]
    keys = [*labels, F.col("_period").alias("time_period"), "_indicator.unit_measure", "_indicator.freq"]
    rows = usable.select(*keys, F.struct("loaded_at", "obs_value").alias("_version"))
    last = rows.groupBy(*rows.columns[:-1]).agg(F.max("_version").alias("_last"))
    return last.select(*rows.columns[:5], "_last.obs_value", "unit_measure", "freq", "_last.loaded_at")


def set_aside(examined: DataFrame) -> DataFrame:
    """The rows of an examined panel that can't be used, as landed, with the ``reason``."""
    return examined.where(F.col("reason").isNotNull()).drop("_area", "_indicator", "_period")


# --- reference SQL (DuckDB dialect), used by the tests as an independent statement ------

_TIDY = "upper(regexp_replace({0}, '^\\s+|\\s+$', '', 'g'))"

SQL_EXAMINED = f"""
SELECT o.*, coalesce(a1.ref_area, a2.ref_area) AS area, coalesce(i1.indicator_id, i2.indicator_id) AS indicator,
       CASE WHEN regexp_full_match(trim(o.time_period), '[0-9]{{4}}(\\.0|-Q[1-4])?')
            THEN replace(trim(o.time_period), '.0', '') END AS period
FROM observations o
LEFT JOIN areas a1 ON a1.ref_area = o.ref_area
LEFT JOIN areas a2 ON a2.ref_area = {_TIDY.format('o.ref_area')}
LEFT JOIN indicators i1 ON i1.indicator_id = o.indicator_id
LEFT JOIN indicators i2 ON i2.indicator_id = replace({_TIDY.format('o.indicator_id')}, '.', '_')"""

CLEAN_PANEL_SQL = f"""
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY area, indicator, period ORDER BY loaded_at DESC, obs_value DESC) AS nth
  FROM ({SQL_EXAMINED})
  WHERE area IS NOT NULL AND indicator IS NOT NULL AND period IS NOT NULL AND isfinite(obs_value)
)
SELECT a.ref_area, a.ref_area_name, i.indicator_id, i.indicator_name, r.period AS time_period,
       r.obs_value, i.unit_measure, i.freq, r.loaded_at
FROM ranked r JOIN areas a ON a.ref_area = r.area JOIN indicators i ON i.indicator_id = r.indicator
WHERE r.nth = 1"""

SET_ASIDE_SQL = f"""
SELECT * EXCLUDE (area, indicator, period) FROM (
  SELECT *, CASE WHEN area IS NULL THEN 'unknown_area' WHEN indicator IS NULL THEN 'unknown_indicator'
                 WHEN period IS NULL THEN 'bad_period'
                 WHEN obs_value IS NULL OR NOT isfinite(obs_value) THEN 'no_finite_value' END AS reason
  FROM ({SQL_EXAMINED})
) WHERE reason IS NOT NULL"""
