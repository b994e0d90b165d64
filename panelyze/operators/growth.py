"""Period-over-period growth of every series, and reports built on it.

A series is one reporting area and one indicator. Each observation is compared
with the observation just before it in the series, whatever the gap between
their years, so growth spans missing years; rows without a defined growth (the
first of a series, a NULL on either side, 0/0) are dropped, while a zero base
gives an infinite growth that is kept.

Scale: the lag needs the rows of a series together and ordered, so the plan has
exactly one exchange, hash-partitioned on the series key, followed by a sort
within partitions. A series holds one row per period plus revisions, so its size
is bounded by the calendar, not by the number of areas or indicators; hot
indicators spread over as many tasks as they have areas.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelyze.functions import is_finite, nan_to_null, percent_change
from panelyze.operators.common import SQL_LOWER_FROM_CATALOGUE, Polarity, sql_usable_rows, usable_rows, with_polarity, signed_value
from panelyze.operators.ranking import exact_rank
from panelyze.schema import GROWTH_COLUMNS, LABEL_COLUMNS, SERIES_KEYS


def series_order() -> list:
    """Order of rows within a series: year, then value, area name and indicator name, NULLs first."""
    return [
        F.col("time_period").asc(),
        F.col("obs_value").asc_nulls_first(),
        F.col("ref_area_name").asc_nulls_first(),
        F.col("indicator_name").asc_nulls_first(),
    ]


def growth_steps(panel: DataFrame) -> DataFrame:
    """Every usable row with the value and year of the previous row of its series.

    Returns the label columns, ``time_period`` (long), ``obs_value``,
    ``prev_value``, ``prev_period`` and ``growth_rate_pct``; rows with undefined
    growth are already dropped.
    """
    return _steps(usable_rows(panel))


def _steps(rows: DataFrame) -> DataFrame:
    rows = rows.select(*LABEL_COLUMNS, "time_period", "obs_value")
    w = Window.partitionBy(*SERIES_KEYS).orderBy(*series_order())
    stepped = rows.select(
        "*",
        F.lag("obs_value").over(w).alias("prev_value"),
        F.lag("time_period").over(w).alias("prev_period"),
    )
    return stepped.withColumn("growth_rate_pct", percent_change("obs_value", "prev_value")).where(
        F.col("growth_rate_pct").isNotNull()
    )


def period_growth(panel: DataFrame) -> DataFrame:
    """Percent change of every observation from the previous observation of its series.

    Columns: ref_area, ref_area_name, indicator_id, indicator_name,
    time_period (long), obs_value, prev_value, growth_rate_pct.
    """
    return growth_steps(panel).select(*GROWTH_COLUMNS)


def quarterly_growth(panel: DataFrame) -> DataFrame:
    """Percent change of every quarterly observation (periods like ``2020-Q1``) from the previous quarter reported.

    The same columns and rules as :func:`period_growth`, with ``time_period`` as text; annual rows are left out.
    """
    quarter = F.regexp_extract("time_period", r"^\s*([0-9]{4}-Q[1-4])\s*\z", 1)
    rows = panel.where(quarter != "").withColumn("time_period", quarter).withColumn("obs_value", nan_to_null("obs_value"))
    return _steps(rows).select(*GROWTH_COLUMNS)


def growth_gap_steps(panel: DataFrame) -> DataFrame:
    """Growth rows whose previous observation lies more than one year back.

    ``gap_years`` is the number of years skipped between the two observations.
    """
    steps = growth_steps(panel).where(F.col("prev_period") < F.col("time_period") - 1)
    return steps.select(
        "ref_area",
        "indicator_id",
        "time_period",
        "prev_period",
        (F.col("time_period") - F.col("prev_period") - 1).alias("gap_years"),
        "growth_rate_pct",
    )


def growth_summary(growth: DataFrame) -> DataFrame:
    """Per indicator and year: growth rows, infinite steps, and finite mean, min and max."""
    g = F.col("growth_rate_pct")
    finite = F.when(is_finite(g), g)
    return growth.groupBy("indicator_id", "time_period").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(finite).alias("finite_rows"),
        F.count(F.when(~is_finite(g), F.lit(1))).alias("infinite_rows"),
        F.avg(finite).alias("mean_growth_pct"),
        F.min(finite).alias("min_growth_pct"),
        F.max(finite).alias("max_growth_pct"),
    )


def approx_growth_quantiles(growth: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per indicator and year, approximate 10th, 50th and 90th percentiles of finite growth.

    ``percentile_approx`` keeps a mergeable sketch per group, so a hot group is
    summarised on every task before the shuffle; the position error of each
    returned value is at most ``n / accuracy``.
    """
    finite = growth.where(is_finite("growth_rate_pct"))
    q = F.percentile_approx("growth_rate_pct", [0.1, 0.5, 0.9], accuracy)
    agg = finite.groupBy("indicator_id", "time_period").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select(
        "indicator_id",
        "time_period",
        "n",
        F.col("_q")[0].alias("p10"),
        F.col("_q")[1].alias("p50"),
        F.col("_q")[2].alias("p90"),
    )


def growth_rank(growth: DataFrame, lower_is_better: Polarity = None, method: str = "auto") -> DataFrame:
    """Rank areas by growth within each indicator and year, respecting polarity.

    ``growth_rank`` is 1 plus the number of rows of the cross-section with a
    strictly better growth (greater, or smaller where lower is better);
    ``cross_section_size`` counts the cross-section's rows.
    """
    flagged = with_polarity(growth, lower_is_better)
    ranked = exact_rank(
        flagged, ["indicator_id", "time_period"], "growth_rate_pct", "lower_is_better", "growth_rank", method
    )
    return ranked.select(
        "ref_area", "indicator_id", "time_period", "growth_rate_pct", "growth_rank", "cross_section_size"
    )


def top_movers(growth: DataFrame, lower_is_better: Polarity = None, top: int = 10) -> DataFrame:
    """The ``top`` best-growing areas of each indicator and year; ties at the cut are kept."""
    flagged = with_polarity(growth, lower_is_better)
    # A filter directly on a plain rank lets Spark drop most rows before it shuffles them.
    best = Window.partitionBy("indicator_id", "time_period").orderBy(signed_value("growth_rate_pct", "lower_is_better"))
    ranked = flagged.withColumn("growth_rank", F.rank().over(best)).where(F.col("growth_rank") <= top)
    return ranked.select(
        "indicator_id", "time_period", "ref_area", "growth_rate_pct", F.col("growth_rank").cast("long").alias("growth_rank")
    )


# --- reference SQL (DuckDB dialect), used by the tests as an independent statement ------


def sql_growth_steps(source: str) -> str:
    """SQL for every growth step of ``source`` with the previous year (NaN growth dropped)."""
    return f"""
    WITH usable AS ({sql_usable_rows(source)}),
    stepped AS (
      SELECT *,
        lag(obs_value) OVER w AS prev_value,
        lag(time_period) OVER w AS prev_period
      FROM usable
      WINDOW w AS (PARTITION BY ref_area, indicator_id
                   ORDER BY time_period, obs_value NULLS FIRST,
                            ref_area_name NULLS FIRST, indicator_name NULLS FIRST)
    ),
    grown AS (
      SELECT *, (obs_value - prev_value) / prev_value * 100 AS g FROM stepped
    )
    SELECT ref_area, ref_area_name, indicator_id, indicator_name, time_period,
           obs_value, prev_value, prev_period, g AS growth_rate_pct
    FROM grown WHERE g IS NOT NULL AND NOT isnan(g)"""


def sql_period_growth(source: str) -> str:
    """SQL for :func:`period_growth` over the panel relation ``source``."""
    return f"""
    SELECT ref_area, ref_area_name, indicator_id, indicator_name, time_period,
           obs_value, prev_value, growth_rate_pct
    FROM ({sql_growth_steps(source)})"""


def sql_growth_rank(source: str, lower_sql: str) -> str:
    """SQL for :func:`growth_rank` over ``source`` with lower-is-better ids from ``lower_sql``."""
    return f"""
    WITH g AS ({sql_period_growth(source)}),
    lower_ids AS ({lower_sql}),
    flagged AS (
      SELECT g.*, (l.lower_id IS NOT NULL) AS lower FROM g LEFT JOIN lower_ids l ON g.indicator_id = l.lower_id
    )
    SELECT ref_area, indicator_id, time_period, growth_rate_pct,
           rank() OVER (PARTITION BY indicator_id, time_period
                        ORDER BY CASE WHEN lower THEN growth_rate_pct ELSE -growth_rate_pct END) AS growth_rank,
           count(*) OVER (PARTITION BY indicator_id, time_period) AS cross_section_size
    FROM flagged"""


PERIOD_GROWTH_SQL = sql_period_growth("observations")

QUARTERLY_GROWTH_SQL = r"""
WITH q AS (
  SELECT ref_area, ref_area_name, indicator_id, indicator_name,
         regexp_extract(time_period, '[0-9]{4}-Q[1-4]') AS time_period,
         CASE WHEN NOT isnan(obs_value) THEN obs_value END AS v
  FROM observations WHERE regexp_full_match(time_period, '\s*[0-9]{4}-Q[1-4]\s*')
),
steps AS (
  SELECT *, lag(v) OVER (PARTITION BY ref_area, indicator_id
                         ORDER BY time_period, v NULLS FIRST, ref_area_name NULLS FIRST, indicator_name NULLS FIRST) AS p
  FROM q
)
SELECT *, (v - p) / p * 100 AS g FROM steps WHERE g IS NOT NULL AND NOT isnan(g)"""

GROWTH_GAP_STEPS_SQL = f"""
SELECT ref_area, indicator_id, time_period, prev_period,
       time_period - prev_period - 1 AS gap_years, growth_rate_pct
FROM ({sql_growth_steps("observations")})
WHERE prev_period < time_period - 1"""

GROWTH_RANK_SQL = sql_growth_rank("observations", SQL_LOWER_FROM_CATALOGUE)

TOP_MOVERS_SQL = f"""
SELECT indicator_id, time_period, ref_area, growth_rate_pct, growth_rank
FROM ({GROWTH_RANK_SQL}) WHERE growth_rank <= 10"""

GROWTH_SUMMARY_SQL = f"""
SELECT indicator_id, time_period,
       count(*) AS rows,
       count(*) FILTER (WHERE NOT isinf(growth_rate_pct)) AS finite_rows,
       count(*) FILTER (WHERE isinf(growth_rate_pct)) AS infinite_rows,
       avg(growth_rate_pct) FILTER (WHERE NOT isinf(growth_rate_pct)) AS mean_growth_pct,
       min(growth_rate_pct) FILTER (WHERE NOT isinf(growth_rate_pct)) AS min_growth_pct,
       max(growth_rate_pct) FILTER (WHERE NOT isinf(growth_rate_pct)) AS max_growth_pct
FROM ({PERIOD_GROWTH_SQL})
GROUP BY indicator_id, time_period"""

JSON_EXPORT_SQL = f"""
SELECT ref_area, ref_area_name, indicator_id, indicator_name, time_period,
       CASE WHEN isinf(obs_value) THEN NULL ELSE obs_value END AS obs_value,
       CASE WHEN isinf(prev_value) THEN NULL ELSE prev_value END AS prev_value,
       CASE WHEN isinf(growth_rate_pct) THEN NULL ELSE growth_rate_pct END AS growth_rate_pct
FROM ({PERIOD_GROWTH_SQL})"""
