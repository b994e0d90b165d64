"""Shock impact and recovery of each series against a baseline.

For every series: the mean of its baseline-year values, its value in the shock
year and the percent change from the baseline, its value in the recovery year,
and whether that value reached the baseline again (or fell back to it where a
lower value is better; equality counts).

Baseline groups are keyed on area, area name, indicator and indicator name, all
non-null, while shock and recovery rows are matched on area and indicator only;
so a name that changes within the baseline splits a series, and repeated shock
or recovery rows multiply its result rows. Both follow from treating the panel
as the relational table it is.

Plan: the panel is scanned once, filtered to the years in play (a few of the
calendar's years), and that slice is written once as a Parquet table in a new
folder of the session's shared work area (``spark.checkpoint.dir``). The
baseline aggregate (map-side combined) and both joins read the slice, so only
the slice is shuffled. Without the written slice each branch would scan the
whole panel again, since Catalyst pushes each branch's own year filter down to
its own scan.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelyze.functions import is_finite, is_recovered, percent_change
from panelyze.operators.common import Polarity, bounded_broadcast, sql_usable_rows, usable_rows, with_polarity
from panelyze.plans.workspace import landed
from panelyze.schema import (
    DEFAULT_BASELINE_YEARS,
    DEFAULT_RECOVERY_YEAR,
    DEFAULT_SHOCK_YEAR,
    IMPACT_COLUMNS,
    LABEL_COLUMNS,
    SERIES_KEYS,
)


def _impact(baseline: DataFrame, shock: DataFrame, recovery: DataFrame, keys: list[str], lower_is_better: Polarity) -> DataFrame:
    joined = baseline.join(shock, keys, "left").join(recovery, keys, "left")
    flagged = with_polarity(joined, lower_is_better)
    return flagged.withColumn("shock_change_pct", percent_change("shock_value", "baseline_avg")).withColumn(
        "recovered", is_recovered("recovery_value", "baseline_avg", F.col("lower_is_better"))
    )


def shock_recovery(
    panel: DataFrame,
    lower_is_better: Polarity = None,
    baseline_years: Iterable[int] = DEFAULT_BASELINE_YEARS,
    shock_year: int = DEFAULT_SHOCK_YEAR,
    recovery_year: int = DEFAULT_RECOVERY_YEAR,
    assume_unique: bool = False,
) -> DataFrame:
    """Baseline mean, shock value and change, recovery value and recovered flag per series.

    ``baseline_years`` is a set of years (any number, not necessarily
    consecutive); a series without a row in any of them is absent.

    ``assume_unique=True`` states that the panel key (area, indicator, year) is
    unique and each series has one non-null area and indicator name, as in
    panels built by aggregation. The result is then the same and is computed
    in one pass: a single conditional aggregate per series, with no join.
    Columns: ref_area, ref_area_name, indicator_id, indicator_name,
    baseline_avg, shock_value, recovery_value, shock_change_pct, recovered.
    """
    base_years = sorted(set(int(y) for y in baseline_years))
    if not base_years:
        raise ValueError("baseline_years must name at least one year")
    years = sorted(set(base_years) | {int(shock_year), int(recovery_year)})
    if assume_unique:
        return _one_pass(panel, lower_is_better, base_years, int(shock_year), int(recovery_year), years)
    rows = (
        usable_rows(panel)
        .where(F.col("time_period").isin(years))
        .select(*LABEL_COLUMNS, "time_period", "obs_value")
    )
    rows = landed(rows, "shock_slices", SERIES_KEYS)
    baseline = (
        rows.where(F.col("time_period").isin(base_years))
        .where(F.col("ref_area").isNotNull() & F.col("ref_area_name").isNotNull())
        .where(F.col("indicator_id").isNotNull() & F.col("indicator_name").isNotNull())
        .groupBy(*LABEL_COLUMNS)
        .agg(F.avg("obs_value").alias("baseline_avg"))
    )
    shock = rows.where(F.col("time_period") == int(shock_year)).select(*SERIES_KEYS, F.col("obs_value").alias("shock_value"))
    recovery = rows.where(F.col("time_period") == int(recovery_year)).select(
        *SERIES_KEYS, F.col("obs_value").alias("recovery_value")
    )
    return _impact(baseline, shock, recovery, SERIES_KEYS, lower_is_better).select(*IMPACT_COLUMNS)


def _one_pass(panel: DataFrame, lower_is_better: Polarity, base_years, shock_year: int, recovery_year: int, years) -> DataFrame:
    year, value = F.col("time_period"), F.col("obs_value")
    rows = usable_rows(panel).where(year.isin(years)).select(*LABEL_COLUMNS, "time_period", "obs_value")
    named = F.col("ref_area_name").isNotNull() & F.col("indicator_name").isNotNull()
    per_series = rows.where(F.col("ref_area").isNotNull() & F.col("indicator_id").isNotNull() & named).groupBy(
        *LABEL_COLUMNS
    ).agg(
        F.count(F.when(year.isin(base_years), F.lit(1))).alias("_base_rows"),
        F.avg(F.when(year.isin(base_years), value)).alias("baseline_avg"),
        F.max(F.when(year == shock_year, value)).alias("shock_value"),
        F.max(F.when(year == recovery_year, value)).alias("recovery_value"),
    )
    impact = with_polarity(per_series.where(F.col("_base_rows") > 0), lower_is_better)
    return (
        impact.withColumn("shock_change_pct", percent_change("shock_value", "baseline_avg"))
        .withColumn("recovered", is_recovered("recovery_value", "baseline_avg", F.col("lower_is_better")))
        .select(*IMPACT_COLUMNS)
    )


def scenario_years(scenarios: DataFrame) -> DataFrame:
    """One row per scenario, year and role (``baseline``, ``shock`` or ``recovery``)."""
    base = scenarios.select(
        "scenario_id", F.explode(F.array_distinct("baseline_years")).alias("year"), F.lit("baseline").alias("role")
    )
    shock = scenarios.select("scenario_id", F.col("shock_year").alias("year"), F.lit("shock").alias("role"))
    recovery = scenarios.select("scenario_id", F.col("recovery_year").alias("year"), F.lit("recovery").alias("role"))
    return base.unionByName(shock).unionByName(recovery).where(F.col("year").isNotNull())


def shock_recovery_by_scenario(panel: DataFrame, scenarios: DataFrame, lower_is_better: Polarity = None) -> DataFrame:
    """Shock impact and recovery for every scenario, each with its own years.

    ``scenarios`` has scenario_id, baseline_years (array), shock_year and
    recovery_year. All scenarios are computed in one pass: the panel is joined
    with the (small, broadcast after a size check) table of scenario years, so a
    row used by several scenarios is routed to each of them.
    """
    years = bounded_broadcast(scenario_years(scenarios))
    rows = (
        usable_rows(panel)
        .select(*LABEL_COLUMNS, "time_period", "obs_value")
        .join(years, F.col("time_period") == F.col("year"))
    )
    keys = ["scenario_id", *SERIES_KEYS]
    rows = landed(rows, "shock_slices", keys)
    baseline = (
        rows.where(F.col("role") == "baseline")
        .where(F.col("ref_area").isNotNull() & F.col("ref_area_name").isNotNull())
        .where(F.col("indicator_id").isNotNull() & F.col("indicator_name").isNotNull())
        .groupBy("scenario_id", *LABEL_COLUMNS)
        .agg(F.avg("obs_value").alias("baseline_avg"))
    )
    shock = rows.where(F.col("role") == "shock").select(*keys, F.col("obs_value").alias("shock_value"))
    recovery = rows.where(F.col("role") == "recovery").select(*keys, F.col("obs_value").alias("recovery_value"))
    return _impact(baseline, shock, recovery, keys, lower_is_better).select("scenario_id", *IMPACT_COLUMNS)


def recovery_share(impact: DataFrame) -> DataFrame:
    """Per indicator: result rows, recovered rows, their share and the mean finite shock change."""
    change = F.col("shock_change_pct")
    return impact.groupBy("indicator_id").agg(
        F.count(F.lit(1)).alias("series_rows"),
        F.count(F.when(F.col("recovered"), F.lit(1))).alias("recovered_rows"),
        (F.count(F.when(F.col("recovered"), F.lit(1))) / F.count(F.lit(1))).alias("recovered_share"),
        F.avg(F.when(is_finite(change), change)).alias("mean_shock_change_pct"),
    )


# --- reference SQL (DuckDB dialect), used by the tests as an independent statement ------


def sql_shock_recovery(source: str, lower_sql: str, baseline_years=DEFAULT_BASELINE_YEARS,
                       shock_year: int = DEFAULT_SHOCK_YEAR, recovery_year: int = DEFAULT_RECOVERY_YEAR) -> str:
    """SQL for :func:`shock_recovery` over ``source`` (join form)."""
    years = ", ".join(str(int(y)) for y in sorted(set(baseline_years)))
    return f"""
    WITH usable AS ({sql_usable_rows(source)}),
    lower_ids AS ({lower_sql}),
    base AS (
      SELECT ref_area, ref_area_name, indicator_id, indicator_name, avg(obs_value) AS baseline_avg
      FROM usable
      WHERE time_period IN ({years}) AND ref_area IS NOT NULL AND ref_area_name IS NOT NULL
        AND indicator_id IS NOT NULL AND indicator_name IS NOT NULL
      GROUP BY ref_area, ref_area_name, indicator_id, indicator_name
    ),
    shock AS (SELECT ref_area, indicator_id, obs_value AS shock_value FROM usable WHERE time_period = {int(shock_year)}),
    rec AS (SELECT ref_area, indicator_id, obs_value AS recovery_value FROM usable WHERE time_period = {int(recovery_year)}),
    joined AS (
      SELECT b.*, s.shock_value, r.recovery_value, (l.lower_id IS NOT NULL) AS lower,
             (s.shock_value - b.baseline_avg) / b.baseline_avg * 100 AS chg
      FROM base b
      LEFT JOIN shock s ON b.ref_area = s.ref_area AND b.indicator_id = s.indicator_id
      LEFT JOIN rec r ON b.ref_area = r.ref_area AND b.indicator_id = r.indicator_id
      LEFT JOIN lower_ids l ON b.indicator_id = l.lower_id
    )
    SELECT ref_area, ref_area_name, indicator_id, indicator_name, baseline_avg, shock_value, recovery_value,
           CASE WHEN isnan(chg) THEN NULL ELSE chg END AS shock_change_pct,
           COALESCE(CASE WHEN lower THEN recovery_value <= baseline_avg ELSE recovery_value >= baseline_avg END, false)
             AS recovered
    FROM joined"""


SHOCK_RECOVERY_SQL = sql_shock_recovery("observations", "SELECT DISTINCT indicator_id AS lower_id FROM indicators WHERE lower_is_better")

CSV_EXPORT_SQL = SHOCK_RECOVERY_SQL

RECOVERY_SHARE_SQL = f"""
SELECT indicator_id, count(*) AS series_rows,
       count(*) FILTER (WHERE recovered) AS recovered_rows,
       count(*) FILTER (WHERE recovered) / count(*) AS recovered_share,
       avg(shock_change_pct) FILTER (WHERE NOT isinf(shock_change_pct)) AS mean_shock_change_pct
FROM ({SHOCK_RECOVERY_SQL})
GROUP BY indicator_id"""

SHOCK_RECOVERY_BY_SCENARIO_SQL = f"""
WITH usable AS ({sql_usable_rows("observations")}),
lower_ids AS (SELECT DISTINCT indicator_id AS lower_id FROM indicators WHERE lower_is_better),
roles AS (
  SELECT DISTINCT scenario_id, unnest(baseline_years) AS year, 'baseline' AS role FROM scenarios
  UNION ALL SELECT scenario_id, shock_year, 'shock' FROM scenarios
  UNION ALL SELECT scenario_id, recovery_year, 'recovery' FROM scenarios
),
routed AS (SELECT u.*, r.scenario_id, r.role FROM usable u JOIN roles r ON u.time_period = r.year),
base AS (
  SELECT scenario_id, ref_area, ref_area_name, indicator_id, indicator_name, avg(obs_value) AS baseline_avg
  FROM routed
  WHERE role = 'baseline' AND ref_area IS NOT NULL AND ref_area_name IS NOT NULL
    AND indicator_id IS NOT NULL AND indicator_name IS NOT NULL
  GROUP BY scenario_id, ref_area, ref_area_name, indicator_id, indicator_name
),
shock AS (SELECT scenario_id, ref_area, indicator_id, obs_value AS shock_value FROM routed WHERE role = 'shock'),
rec AS (SELECT scenario_id, ref_area, indicator_id, obs_value AS recovery_value FROM routed WHERE role = 'recovery'),
joined AS (
  SELECT b.*, s.shock_value, r.recovery_value, (l.lower_id IS NOT NULL) AS lower,
         (s.shock_value - b.baseline_avg) / b.baseline_avg * 100 AS chg
  FROM base b
  LEFT JOIN shock s ON b.scenario_id = s.scenario_id AND b.ref_area = s.ref_area AND b.indicator_id = s.indicator_id
  LEFT JOIN rec r ON b.scenario_id = r.scenario_id AND b.ref_area = r.ref_area AND b.indicator_id = r.indicator_id
  LEFT JOIN lower_ids l ON b.indicator_id = l.lower_id
)
SELECT scenario_id, ref_area, ref_area_name, indicator_id, indicator_name, baseline_avg, shock_value, recovery_value,
       CASE WHEN isnan(chg) THEN NULL ELSE chg END AS shock_change_pct,
       COALESCE(CASE WHEN lower THEN recovery_value <= baseline_avg ELSE recovery_value >= baseline_avg END, false)
         AS recovered
FROM joined"""
