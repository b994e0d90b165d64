"""What a panel says over time: revisions of values, complete series, unusual years, related indicators.

A panel is loaded again and again, so a value can have several versions. Apart from
:func:`panel_revisions`, which lists them, the analyses here use one value per series and
year: that of the row loaded last, and the greatest of those loaded at the same time.

Scale: rows are dealt by series once, and the steps that follow work within those
partitions. A series is bounded by the calendar and its reloads.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelyze.functions import is_finite, nan_to_null, percent_change
from panelyze.operators.common import SQL_LOWER_FROM_CATALOGUE, Polarity, usable_rows, with_polarity
from panelyze.operators.ranking import exact_rank, rank_method_for, sql_rank_and_scale
from panelyze.schema import SERIES_KEYS

# A year of four digits, apart from surrounding white space.
_YEAR = r"^\s*([0-9]{4})\s*\z"

_PANEL_KEY = [*SERIES_KEYS, "time_period"]


def settled_values(panel: DataFrame) -> DataFrame:
    """``ref_area, indicator_id, time_period`` (long) and the finite ``obs_value`` loaded last."""
    digits = F.regexp_extract("time_period", _YEAR, 1)
    rows = (
        panel.where(is_finite("obs_value") & (digits != ""))
        .select(*SERIES_KEYS, digits.try_cast("long").alias("time_period"), "loaded_at", "obs_value")
        .repartition(*SERIES_KEYS)
    )
    last = rows.groupBy(*_PANEL_KEY).agg(F.max(F.struct("loaded_at", "obs_value")).alias("last"))
    return last.select(*_PANEL_KEY, "last.obs_value")


def yearly_growth(panel: DataFrame) -> DataFrame:
    """Percent change of every settled value from exactly one year earlier; a zero base gives none."""
    w = Window.partitionBy(*SERIES_KEYS).orderBy("time_period")
    steps = settled_values(panel).select(
        "*", F.lag("obs_value").over(w).alias("prev_value"), F.lag("time_period").over(w).alias("prev_period")
    )
    one_year = (F.col("prev_period") == F.col("time_period") - 1) & (F.col("prev_value") != 0)
    return steps.where(one_year).select(*_PANEL_KEY, percent_change("obs_value", "prev_value").alias("growth_rate_pct"))


def growth_anomalies(panel: DataFrame, fence: float = 1.5) -> DataFrame:
    """Years in which a series grew or fell far outside its own usual range.

    The usual range reaches ``fence`` interquartile ranges beyond the quartiles of the series'
    yearly growth. Columns: the panel's key, growth_rate_pct, lower_fence, upper_fence, and
    direction ('low' or 'high').
    """
    rates = F.sort_array(F.collect_list("growth_rate_pct").over(Window.partitionBy(*SERIES_KEYS)))
    n = F.size("rates")
    quartiles = yearly_growth(panel).withColumn("rates", rates).select(
        *_PANEL_KEY,
        "growth_rate_pct",
        F.element_at("rates", F.ceil(n / 4).cast("int")).alias("q1"),
        F.element_at("rates", F.ceil(3 * n / 4).cast("int")).alias("q3"),
    )
    spread = fence * (F.col("q3") - F.col("q1"))
    fenced = quartiles.select(
        *_PANEL_KEY, "growth_rate_pct", (F.col("q1") - spread).alias("lower_fence"), (F.col("q3") + spread).alias("upper_fence")
    )
    growth = F.col("growth_rate_pct")
    direction = F.when(growth < F.col("lower_fence"), "low").when(growth > F.col("upper_fence"), "high")
    return fenced.withColumn("direction", direction).where(F.col("direction").isNotNull())


def indicator_comovement(panel: DataFrame) -> DataFrame:
    """Correlation of the yearly growth of every two indicators over the areas and years that have both.

    Columns: indicator_a, indicator_b (the smaller id first), pairs, correlation (null if
    either growth never varies). An area's year holds one row per indicator, so the join is bounded
    by the catalogue, and its rows are summed up before they are shuffled.
    """
    place = ["ref_area", "time_period"]
    growth = yearly_growth(panel).repartition(*place)
    one = growth.select(*place, F.col("indicator_id").alias("indicator_a"), F.col("growth_rate_pct").alias("a"))
    other = growth.select(*place, F.col("indicator_id").alias("indicator_b"), F.col("growth_rate_pct").alias("b"))
    both = one.join(other, place).where(F.col("indicator_a") < F.col("indicator_b"))
    found = both.groupBy("indicator_a", "indicator_b").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.covar_pop("a", "b").alias("covariance"),
        (F.stddev_pop("a") * F.stddev_pop("b")).alias("spread"),
        ((F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))).alias("varies"),
    )
    r = nan_to_null(F.try_divide("covariance", "spread"))
    bounded = F.when(F.col("varies") & r.isNotNull(), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))
    return found.select("indicator_a", "indicator_b", "pairs", bounded.alias("correlation"))


def balanced_panel(panel: DataFrame) -> DataFrame:
    """Every series with a value for each year of its span; missing years lie on a straight line.

    Columns: the panel's key, obs_value, and interpolated (true for filled years).
    """
    w = Window.partitionBy(*SERIES_KEYS).orderBy("time_period")
    ahead = settled_values(panel).select(
        *SERIES_KEYS,
        F.col("time_period").alias("year_a"),
        F.col("obs_value").alias("a"),
        F.lead("time_period").over(w).alias("year_b"),
        F.lead("obs_value").over(w).alias("b"),
    )
    last_year = F.coalesce(F.col("year_b") - 1, F.col("year_a"))
    years = ahead.select("*", F.explode(F.sequence("year_a", last_year)).alias("time_period"))
    filled = F.col("time_period") != F.col("year_a")
    on_line = F.col("a") + (F.col("b") - F.col("a")) * (F.col("time_period") - F.col("year_a")) / (F.col("year_b") - F.col("year_a"))
    return years.select(*_PANEL_KEY, F.when(filled, on_line).otherwise(F.col("a")).alias("obs_value"), filled.alias("interpolated"))


def panel_revisions(panel: DataFrame) -> DataFrame:
    """Every change of a stored value: per area, indicator and period, numbered in the order of loading.

    Of rows loaded at the same time the greatest value counts. A change to or from null is a
    revision, and loading the same value again is not. Columns: the panel's key, revision,
    loaded_at, prev_value, obs_value, change, change_pct.
    """
    loads = panel.groupBy(*_PANEL_KEY, "loaded_at").agg(F.max("obs_value").alias("obs_value")).withColumn("obs_value", nan_to_null("obs_value"))
    w = Window.partitionBy(*_PANEL_KEY).orderBy("loaded_at")
    steps = loads.select("*", F.lag("obs_value").over(w).alias("prev_value"), F.row_number().over(w).alias("load"))
    revised = steps.where((F.col("load") > 1) & ~F.col("obs_value").eqNullSafe(F.col("prev_value")))
    return revised.select(
        *_PANEL_KEY,
        F.row_number().over(w).cast("long").alias("revision"),
        "loaded_at",
        "prev_value",
        "obs_value",
        nan_to_null(F.col("obs_value") - F.col("prev_value")).alias("change"),
        percent_change("obs_value", "prev_value").alias("change_pct"),
    )


def ranking_edition_changes(panel: DataFrame, lower_is_better: Polarity, known_before: dt.datetime) -> DataFrame:
    """How the rankings of the whole panel differ from those of the rows loaded before ``known_before``.

    Columns: the panel's key, change ('added', 'revised' when the value differs, or 'moved' when
    only the rank does), old_value, new_value, old_rank, new_rank. Both editions are ranked
    side by side on one set of rows, so they are never joined.
    """
    version = F.struct("loaded_at", "obs_value")
    old = F.when(F.col("loaded_at") < F.lit(known_before), version)
    editions = (
        usable_rows(panel)
        .groupBy(*_PANEL_KEY)
        .agg(F.max(old).alias("old"), F.max(version).alias("new"))
        .select(*_PANEL_KEY, F.col("old").isNull().alias("added"), F.col("old.obs_value").alias("old_value"), F.col("new.obs_value").alias("new_value"))
    )
    ranked, method = with_polarity(editions, lower_is_better), rank_method_for(panel)
    for edition in ("old", "new"):
        ranked = exact_rank(ranked, ["indicator_id", "time_period"], f"{edition}_value", "lower_is_better", f"{edition}_rank", method)
        ranked = ranked.drop("cross_section_size", "_v_min", "_v_max")
    change = (
        F.when(F.col("added"), "added")
        .when(~F.col("old_value").eqNullSafe(F.col("new_value")), "revised")
        .when(~F.col("old_rank").eqNullSafe(F.col("new_rank")), "moved")
    )
    return ranked.select(*_PANEL_KEY, change.alias("change"), "old_value", "new_value", "old_rank", "new_rank").where(F.col("change").isNotNull())


# --- reference SQL (DuckDB dialect), used by the tests as an independent statement ------

_SETTLED_SQL = r"""
SELECT ref_area, indicator_id, TRY_CAST(trim(time_period, E' \t\n\x0B\f\r') AS BIGINT) AS y, obs_value AS v
FROM observations
WHERE regexp_full_match(time_period, '\s*[0-9]{4}\s*') AND isfinite(obs_value)
QUALIFY row_number() OVER (PARTITION BY ref_area, indicator_id, y ORDER BY loaded_at DESC, obs_value DESC) = 1"""

_YEARLY_GROWTH_SQL = f"""
WITH s AS ({_SETTLED_SQL})
SELECT n.ref_area, n.indicator_id, n.y, (n.v - p.v) / p.v * 100 AS g
FROM s n JOIN s p ON n.ref_area = p.ref_area AND n.indicator_id = p.indicator_id AND n.y = p.y + 1
WHERE p.v <> 0"""

GROWTH_ANOMALIES_SQL = f"""
WITH g AS ({_YEARLY_GROWTH_SQL}),
q AS (
  SELECT ref_area, indicator_id, quantile_disc(g, 0.25) AS q1, quantile_disc(g, 0.75) AS q3
  FROM g GROUP BY ALL
),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT ref_area, indicator_id, y, g, lo, hi, CASE WHEN g < lo THEN 'low' ELSE 'high' END
FROM g JOIN f USING (ref_area, indicator_id) WHERE g < lo OR g > hi"""

INDICATOR_COMOVEMENT_SQL = f"""
WITH g AS ({_YEARLY_GROWTH_SQL})
SELECT a.indicator_id, b.indicator_id, count(*),
       CASE WHEN min(a.g) < max(a.g) AND min(b.g) < max(b.g) THEN corr(a.g, b.g) END
FROM g a JOIN g b ON a.ref_area = b.ref_area AND a.y = b.y AND a.indicator_id < b.indicator_id
GROUP BY ALL"""

BALANCED_PANEL_SQL = f"""
WITH s AS ({_SETTLED_SQL}),
spans AS (SELECT ref_area, indicator_id, unnest(range(min(y), max(y) + 1)) AS y FROM s GROUP BY ref_area, indicator_id),
around AS (
  SELECT spans.*, v,
    last_value(CASE WHEN v IS NOT NULL THEN {{'y': spans.y, 'v': v}} END IGNORE NULLS) OVER before AS a,
    first_value(CASE WHEN v IS NOT NULL THEN {{'y': spans.y, 'v': v}} END IGNORE NULLS) OVER after AS b
  FROM spans LEFT JOIN s USING (ref_area, indicator_id, y)
  WINDOW before AS (PARTITION BY ref_area, indicator_id ORDER BY spans.y ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         after AS (PARTITION BY ref_area, indicator_id ORDER BY spans.y ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
)
SELECT ref_area, indicator_id, y, coalesce(v, a.v + (b.v - a.v) * (y - a.y) / (b.y - a.y)), v IS NULL FROM around"""

PANEL_REVISIONS_SQL = """
WITH loads AS (
  SELECT ref_area, indicator_id, time_period, loaded_at, max(obs_value) AS m
  FROM observations GROUP BY ALL
),
steps AS (
  SELECT * EXCLUDE (m), CASE WHEN NOT isnan(m) THEN m END AS v, row_number() OVER w AS load,
         lag(CASE WHEN NOT isnan(m) THEN m END) OVER w AS p
  FROM loads WINDOW w AS (PARTITION BY ref_area, indicator_id, time_period ORDER BY loaded_at)
)
SELECT ref_area, indicator_id, time_period,
       row_number() OVER (PARTITION BY ref_area, indicator_id, time_period ORDER BY loaded_at),
       loaded_at, p, v,
       CASE WHEN NOT isnan(v - p) THEN v - p END,
       CASE WHEN NOT isnan((v - p) / p * 100) THEN (v - p) / p * 100 END
FROM steps WHERE load > 1 AND v IS DISTINCT FROM p"""


def _sql_edition(condition: str) -> str:
    year = r"TRY_CAST(trim(time_period, E' \t\n\x0B\f\r') AS BIGINT)"
    rows = rf"""(
      SELECT ref_area, NULL AS ref_area_name, indicator_id, NULL AS indicator_name,
             {year}::VARCHAR AS time_period,
             CASE WHEN NOT isnan(obs_value) THEN obs_value END AS obs_value
      FROM observations WHERE regexp_full_match(time_period, '\s*[0-9]+\s*') AND {condition}
      QUALIFY row_number() OVER (PARTITION BY ref_area, indicator_id, {year}
        ORDER BY loaded_at DESC, CASE WHEN NOT isnan(obs_value) THEN obs_value END DESC NULLS LAST) = 1)"""
    return sql_rank_and_scale(rows, SQL_LOWER_FROM_CATALOGUE)


RANKING_EDITION_CHANGES_SQL = f"""
WITH o AS ({_sql_edition("loaded_at < TIMESTAMPTZ '2026-01-01 00:00:00+00'")}),
n AS ({_sql_edition("true")})
SELECT n.ref_area, n.indicator_id, n.time_period,
       CASE WHEN o.ref_area IS NULL THEN 'added' WHEN o.obs_value IS DISTINCT FROM n.obs_value THEN 'revised' ELSE 'moved' END,
       o.obs_value, n.obs_value, o.rank, n.rank
FROM n LEFT JOIN o ON n.ref_area = o.ref_area AND n.indicator_id = o.indicator_id AND n.time_period = o.time_period
WHERE o.ref_area IS NULL OR o.obs_value IS DISTINCT FROM n.obs_value OR o.rank IS DISTINCT FROM n.rank"""
