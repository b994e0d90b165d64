"""Data-quality reports on a landed panel.

Every report is an aggregation. Where a report needs distinct counts inside a
group, it first aggregates on the finer key (map-side combined, so a repeated
value or a hot key shrinks before the shuffle) and then on the group key,
instead of collecting group members together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelyze.functions import INF, period_year, tidy_code
from panelyze.operators.common import SQL_YEAR, bounded_broadcast
from panelyze.schema import PANEL_KEY, SERIES_KEYS


def _has_value(value: str = "obs_value"):
    v = F.col(value)
    return v.isNotNull() & ~F.isnan(v)


def panel_summary(landed: DataFrame) -> DataFrame:
    """One row: rows, distinct indicators and areas, usable rows and missing values."""
    missing = ~_has_value()
    usable = period_year("time_period").isNotNull() & _has_value()
    return landed.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("indicator_id").alias("indicators"),
        F.count_distinct("ref_area").alias("areas"),
        F.count(F.when(usable, F.lit(1))).alias("usable_rows"),
        F.count(F.when(missing, F.lit(1))).alias("null_values"),
    )


def duplicate_keys(landed: DataFrame) -> DataFrame:
    """Every stored key (area, indicator, period) found on more than one row.

    ``distinct_values`` counts distinct values with NULL and NaN each counting
    once; ``exact_repeats`` is rows minus distinct whole rows.
    """
    # Repeats are counted first; the two coarser steps then share one exchange on the key.
    whole = landed.groupBy(*landed.columns).agg(F.count(F.lit(1)).alias("_c")).repartition(*PANEL_KEY)
    by_value = whole.groupBy(*PANEL_KEY, "obs_value").agg(
        F.sum("_c").alias("_c"), F.count(F.lit(1)).alias("_d")
    )
    by_key = by_value.groupBy(*PANEL_KEY).agg(
        F.sum("_c").alias("rows"),
        F.count(F.lit(1)).alias("distinct_values"),
        F.sum("_d").alias("_distinct_rows"),
    )
    return by_key.where(F.col("rows") > 1).select(
        *PANEL_KEY,
        F.col("rows").cast("long").alias("rows"),
        F.col("distinct_values").cast("long").alias("distinct_values"),
        (F.col("rows") - F.col("_distinct_rows")).cast("long").alias("exact_repeats"),
    )


def value_range_violations(landed: DataFrame) -> DataFrame:
    """Rows whose value breaks a range rule, tagged with the first rule broken.

    ``not_finite``: +/-infinity. ``percent_range``: unit ``%`` and a value below 0
    or above 100. NULL and NaN values break no rule.
    """
    v = F.col("obs_value")
    rule = F.when(v.isin(INF, -INF), F.lit("not_finite")).when(
        (F.col("unit_measure") == "%") & ~F.isnan(v) & ((v < 0) | (v > 100)), F.lit("percent_range")
    )
    return landed.withColumn("rule", rule).where(F.col("rule").isNotNull())


def unknown_indicator_ids(landed: DataFrame, indicators: DataFrame) -> DataFrame:
    """Indicator codes of the panel missing from the catalogue, with their likely match.

    ``canonical_id`` is the catalogue id equal to the code once stripped of
    surrounding white space, ASCII-upper-cased and with dots turned into
    underscores; NULL if there is none.
    """
    catalogue = bounded_broadcast(indicators.select(F.col("indicator_id").alias("_id")).distinct())
    counts = landed.groupBy("indicator_id").agg(F.count(F.lit(1)).alias("rows"))
    unknown = counts.join(catalogue, F.col("indicator_id") == F.col("_id"), "left_anti")
    canonical = F.regexp_replace(tidy_code("indicator_id"), r"\.", "_")
    matched = unknown.withColumn("_norm", canonical).join(catalogue, F.col("_norm") == F.col("_id"), "left")
    return matched.select("indicator_id", F.col("rows").cast("long"), F.col("_id").alias("canonical_id"))


def unknown_areas(landed: DataFrame, areas: DataFrame) -> DataFrame:
    """Area codes of the panel missing from the area table, with their likely match.

    ``canonical_area`` is the area code equal to the code once stripped of
    surrounding white space and ASCII-upper-cased; NULL if there is none. The
    area table grows with the data, so it is broadcast only after a size check.
    """
    known = bounded_broadcast(areas.select(F.col("ref_area").alias("_area")).distinct())
    counts = landed.groupBy("ref_area").agg(F.count(F.lit(1)).alias("rows"))
    unknown = counts.join(known, F.col("ref_area") == F.col("_area"), "left_anti")
    matched = unknown.withColumn("_norm", tidy_code("ref_area")).join(
        known, F.col("_norm") == F.col("_area"), "left"
    )
    return matched.select("ref_area", F.col("rows").cast("long"), F.col("_area").alias("canonical_area"))


def area_name_drift(landed: DataFrame, baseline_years: tuple[int, ...] = (2018, 2019)) -> DataFrame:
    """Series whose non-null area name takes more than one value.

    ``baseline_split`` tells whether the names differ within the baseline
    years, which splits the series in the shock analysis.
    """
    year = period_year("time_period")
    per_name = landed.groupBy(*SERIES_KEYS, "ref_area_name").agg(
        F.min(year).alias("_first"),
        F.max(year).alias("_last"),
        F.max(year.isin(list(baseline_years))).alias("_in_base"),
    )
    per_series = per_name.groupBy(*SERIES_KEYS).agg(
        F.count("ref_area_name").alias("names"),
        F.min("_first").alias("first_year"),
        F.max("_last").alias("last_year"),
        F.count(F.when(F.col("_in_base") & F.col("ref_area_name").isNotNull(), F.lit(1))).alias("_base_names"),
    )
    return per_series.where(F.col("names") > 1).select(
        *SERIES_KEYS,
        F.col("names").cast("long"),
        "first_year",
        "last_year",
        (F.col("_base_names") >= 2).alias("baseline_split"),
    )


def series_gaps(landed: DataFrame) -> DataFrame:
    """Per series: span of years, years present and missing, rows and missing values."""
    per_year = (
        landed.withColumn("_year", period_year("time_period"))
        .where(F.col("_year").isNotNull())
        .groupBy(*SERIES_KEYS, "_year")
        .agg(F.count(F.lit(1)).alias("_rows"), F.count(F.when(~_has_value(), F.lit(1))).alias("_nulls"))
    )
    per_series = per_year.groupBy(*SERIES_KEYS).agg(
        F.min("_year").alias("first_year"),
        F.max("_year").alias("last_year"),
        F.count(F.lit(1)).alias("years_present"),
        F.sum("_rows").alias("rows"),
        F.sum("_nulls").alias("null_values"),
    )
    return per_series.select(
        *SERIES_KEYS,
        "first_year",
        "last_year",
        F.col("years_present").cast("long"),
        (F.col("last_year") - F.col("first_year") + 1 - F.col("years_present")).cast("long").alias("years_missing"),
        F.col("rows").cast("long"),
        F.col("null_values").cast("long"),
    )


def panel_coverage(landed: DataFrame, known_areas: int) -> DataFrame:
    """Per indicator and year: areas reporting a value, rows, and share of ``known_areas``."""
    per_area = (
        landed.withColumn("_year", period_year("time_period"))
        .where(F.col("_year").isNotNull())
        .groupBy("indicator_id", "_year", "ref_area")
        .agg(F.count(F.lit(1)).alias("_rows"), F.max(_has_value()).alias("_reports"))
    )
    per_cell = per_area.groupBy("indicator_id", "_year").agg(
        F.count(F.when(F.col("_reports") & F.col("ref_area").isNotNull(), F.lit(1))).alias("areas_reporting"),
        F.sum("_rows").alias("rows"),
    )
    share = F.col("areas_reporting") / F.lit(float(known_areas)) if known_areas else F.lit(None).cast("double")
    return per_cell.select(
        "indicator_id",
        F.col("_year").alias("time_period"),
        F.col("areas_reporting").cast("long"),
        F.col("rows").cast("long"),
        share.alias("area_share"),
    )


def latest_observation(landed: DataFrame) -> DataFrame:
    """Per series, its most recent year with a value, that value and its load time.

    Among several rows of that year, the latest loaded wins, then the greatest
    value. One partial aggregate of a struct maximum; no sort, no window.
    """
    rows = landed.withColumn("_year", period_year("time_period")).where(F.col("_year").isNotNull() & _has_value())
    best = rows.groupBy(*SERIES_KEYS).agg(F.max(F.struct("_year", "loaded_at", "obs_value")).alias("_best"))
    return best.select(
        *SERIES_KEYS,
        F.col("_best._year").alias("time_period"),
        F.col("_best.obs_value").alias("obs_value"),
        F.col("_best.loaded_at").alias("loaded_at"),
    )


def approx_area_coverage(landed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per indicator: exact rows and a HyperLogLog++ estimate of distinct reporting areas."""
    reporting = F.when(_has_value(), F.col("ref_area"))
    return landed.groupBy("indicator_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct(reporting, rsd).cast("long").alias("areas_estimate"),
    )


# --- reference SQL (DuckDB dialect), used by the tests as an independent statement ------

_SQL_YEAR = SQL_YEAR.format(col="time_period")
_SQL_HAS_VALUE = "(obs_value IS NOT NULL AND NOT isnan(obs_value))"

PANEL_SUMMARY_SQL = f"""
SELECT count(*) AS rows,
       count(DISTINCT indicator_id) AS indicators,
       count(DISTINCT ref_area) AS areas,
       count(*) FILTER (WHERE {_SQL_YEAR} IS NOT NULL AND {_SQL_HAS_VALUE}) AS usable_rows,
       count(*) FILTER (WHERE NOT {_SQL_HAS_VALUE}) AS null_values
FROM observations"""

DUPLICATE_KEYS_SQL = """
WITH keyed AS (
  SELECT ref_area, indicator_id, time_period, count(*) AS rows,
         count(DISTINCT obs_value) + max(CASE WHEN obs_value IS NULL THEN 1 ELSE 0 END) AS distinct_values
  FROM observations GROUP BY ref_area, indicator_id, time_period HAVING count(*) > 1
),
whole AS (
  SELECT ref_area, indicator_id, time_period, count(*) AS distinct_rows FROM (
    SELECT DISTINCT * FROM observations
  ) GROUP BY ref_area, indicator_id, time_period
)
SELECT k.ref_area, k.indicator_id, k.time_period, k.rows, k.distinct_values, k.rows - w.distinct_rows AS exact_repeats
FROM keyed k JOIN whole w
  ON k.ref_area IS NOT DISTINCT FROM w.ref_area AND k.indicator_id IS NOT DISTINCT FROM w.indicator_id
 AND k.time_period IS NOT DISTINCT FROM w.time_period"""

VALUE_RANGE_VIOLATIONS_SQL = """
SELECT * FROM (
  SELECT *, CASE WHEN isinf(obs_value) THEN 'not_finite'
                 WHEN unit_measure = '%' AND NOT isnan(obs_value) AND (obs_value < 0 OR obs_value > 100)
                   THEN 'percent_range' END AS rule
  FROM observations
) WHERE rule IS NOT NULL"""

UNKNOWN_INDICATOR_IDS_SQL = """
WITH counts AS (SELECT indicator_id, count(*) AS rows FROM observations GROUP BY indicator_id),
unknown AS (SELECT * FROM counts c WHERE NOT EXISTS (SELECT 1 FROM indicators i WHERE i.indicator_id = c.indicator_id))
SELECT u.indicator_id, u.rows, i.indicator_id AS canonical_id
FROM unknown u LEFT JOIN indicators i
  ON i.indicator_id = replace(upper(regexp_replace(u.indicator_id, '^\\s+|\\s+$', '', 'g')), '.', '_')"""

UNKNOWN_AREAS_SQL = """
WITH counts AS (SELECT ref_area, count(*) AS rows FROM observations GROUP BY ref_area),
unknown AS (SELECT * FROM counts c WHERE NOT EXISTS (SELECT 1 FROM areas a WHERE a.ref_area = c.ref_area))
SELECT u.ref_area, u.rows, a.ref_area AS canonical_area
FROM unknown u LEFT JOIN areas a
  ON a.ref_area = upper(regexp_replace(u.ref_area, '^\\s+|\\s+$', '', 'g'))"""

AREA_NAME_DRIFT_SQL = f"""
SELECT ref_area, indicator_id,
       count(DISTINCT ref_area_name) AS names,
       min({_SQL_YEAR}) AS first_year, max({_SQL_YEAR}) AS last_year,
       count(DISTINCT ref_area_name) FILTER (WHERE {_SQL_YEAR} IN (2018, 2019)) >= 2 AS baseline_split
FROM observations
GROUP BY ref_area, indicator_id
HAVING count(DISTINCT ref_area_name) > 1"""

SERIES_GAPS_SQL = f"""
WITH y AS (SELECT *, {_SQL_YEAR} AS yr FROM observations)
SELECT ref_area, indicator_id, min(yr) AS first_year, max(yr) AS last_year,
       count(DISTINCT yr) AS years_present,
       max(yr) - min(yr) + 1 - count(DISTINCT yr) AS years_missing,
       count(*) AS rows,
       count(*) FILTER (WHERE NOT {_SQL_HAS_VALUE}) AS null_values
FROM y WHERE yr IS NOT NULL
GROUP BY ref_area, indicator_id"""

PANEL_COVERAGE_SQL = f"""
WITH y AS (SELECT *, {_SQL_YEAR} AS yr FROM observations)
SELECT indicator_id, yr AS time_period,
       count(DISTINCT ref_area) FILTER (WHERE {_SQL_HAS_VALUE}) AS areas_reporting,
       count(*) AS rows,
       count(DISTINCT ref_area) FILTER (WHERE {_SQL_HAS_VALUE}) / (SELECT count(*) FROM areas) AS area_share
FROM y WHERE yr IS NOT NULL
GROUP BY indicator_id, yr"""

LATEST_OBSERVATION_SQL = f"""
WITH y AS (SELECT *, {_SQL_YEAR} AS yr FROM observations WHERE {_SQL_HAS_VALUE}),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY ref_area, indicator_id ORDER BY yr DESC, loaded_at DESC, obs_value DESC) AS rn
  FROM y WHERE yr IS NOT NULL
)
SELECT ref_area, indicator_id, yr AS time_period, obs_value, loaded_at FROM ranked WHERE rn = 1"""
