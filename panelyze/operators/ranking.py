"""Polarity-aware ranks and 0-100 min-max scores within cross-sections.

A cross-section is every row of one indicator in one year. The rank of a row is
1 plus the number of rows of its cross-section with a strictly better value
(greater, or smaller for lower-is-better indicators), so ties share the lowest
rank (1, 1, 3). The score is ``(value - min) / (max - min) * 100`` over the
cross-section, 50 when it is flat, and is not inverted for lower-is-better
indicators. A NULL value gets a NULL rank and score and affects no other row.

Two plans compute the same ranks, and ``method="auto"`` (the default) picks one
after measuring the largest cross-section with one partial aggregate:

* ``method="window"`` sorts each cross-section inside one task. It is the right
  plan when cross-sections are bounded by a small dimension (nations).
* ``method="distributed"`` never puts a cross-section in one task. It counts the rows of every
  distinct value (map-side combined, so a value repeated a billion times is one row after the
  first stage) and sorts the values of all cross-sections together, split into ranges. Each task
  adds up the counts in its range, the totals of the ranges before it are added on top, and a
  value's rank is its distance from the start of its cross-section.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelyze.functions import min_max_score
from panelyze.operators.common import SQL_LOWER_FROM_CATALOGUE, Polarity, join_group_values, signed_value, sql_usable_rows, usable_rows, with_polarity
from panelyze.plans.workspace import landed

# Largest cross-section (rows) that ``method="auto"`` sorts inside one task.
WINDOW_ROW_LIMIT = 1_000_000
# Accuracy passed to percentile_approx (position error at most n / accuracy).
QUANTILE_ACCURACY = 10_000


def _cross_section_stats(
    counts: DataFrame, keys: Sequence[str], fractions: list[float] | None, start: Column | None = None
) -> DataFrame:
    """Per cross-section: non-null rows, value range, and optional quantiles of the signed key or ``start``."""
    aggs = [
        F.sum("_n").alias("_size"),
        F.max("_lower").alias("_lower_cs"),
        F.min("_s").alias("_s_min"),
        F.max("_s").alias("_s_max"),
    ]
    if fractions:
        aggs.append(F.percentile_approx("_s", fractions, QUANTILE_ACCURACY).alias("_bounds"))
    if start is not None:
        aggs.append(start.alias("_start"))
    stats = counts.groupBy(*keys).agg(*aggs)
    # Back from the signed key to the value range: s = v where lower is better, else -v.
    v_min = F.when(F.col("_lower_cs"), F.col("_s_min")).otherwise(-F.col("_s_max"))
    v_max = F.when(F.col("_lower_cs"), F.col("_s_max")).otherwise(-F.col("_s_min"))
    return stats.withColumn("_v_min", v_min).withColumn("_v_max", v_max)


def largest_group(df: DataFrame, keys: Sequence[str]) -> int:
    """Rows in the largest group of ``keys`` (one partial aggregate; 0 for no rows)."""
    biggest = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).agg(F.max("_n")).first()[0]
    return int(biggest or 0)


def rank_method_for(panel: DataFrame, keys: Sequence[str] = ("indicator_id", "time_period")) -> str:
    """Rank plan for cross-sections drawn from ``panel`` (or from rows derived from it).

    Measured on the panel itself: derived rows such as growth steps never
    outnumber the panel rows of their cross-section, so this bound is safe and
    avoids computing the derived rows twice.
    """
    rows = usable_rows(panel) if "time_period" in keys else panel
    return "window" if largest_group(rows, list(keys)) <= WINDOW_ROW_LIMIT else "distributed"


def exact_rank(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    lower: str,
    out: str = "rank",
    method: str = "auto",
    partitions: int | None = None,
    window_row_limit: int = WINDOW_ROW_LIMIT,
) -> DataFrame:
    """Add ``out`` (exact rank, long) and ``cross_section_size`` (non-null values) to ``df``.

    Also adds ``_v_min`` / ``_v_max``, the value range of the cross-section, for
    callers that scale values; drop them when not needed. ``partitions`` sets how many
    ranges the distributed plan sorts in (by default Spark decides).
    """
    keys = list(keys)
    if method == "auto":
        method = "window" if largest_group(df, keys) <= window_row_limit else "distributed"
    s = signed_value(value, lower)
    if method == "window":
        w_all = Window.partitionBy(*keys)
        w_ord = w_all.orderBy(s.asc_nulls_last())
        return df.select(
            "*",
            F.when(F.col(value).isNotNull(), F.rank().over(w_ord).cast("long")).alias(out),
            F.count(value).over(w_all).alias("cross_section_size"),
            F.min(value).over(w_all).alias("_v_min"),
            F.max(value).over(w_all).alias("_v_max"),
        )
    if method != "distributed":
        raise ValueError(f"unknown rank method {method!r}")

    keyed = df.withColumn("_s", s)
    values = _sorted_values(keyed, keys, lower, partitions)
    sections = _cross_section_stats(values, keys, None, start=F.min("_position"))
    ranked = join_group_values(keyed, values.select(*keys, "_s", "_position"), [*keys, "_s"])
    found = join_group_values(ranked, sections, keys)
    return found.select(
        *df.columns,
        (F.col("_position") - F.col("_start") + 1).alias(out),
        F.coalesce("_size", F.lit(0)).cast("long").alias("cross_section_size"),
        "_v_min",
        "_v_max",
    )


def _sorted_values(keyed: DataFrame, keys: list[str], lower: str, partitions: int | None) -> DataFrame:
    """Every distinct value of every cross-section with its number of rows, ``_n``, and ``_position``.

    The position is the number of rows before it when all cross-sections stand in one sorted line.
    """
    counts = (
        keyed.where(F.col("_s").isNotNull()).groupBy(*keys, "_s").agg(F.count(F.lit(1)).alias("_n"), F.max(lower).alias("_lower"))
    )
    order = [*keys, "_s"]
    ranges = counts.repartitionByRange(partitions, *order) if partitions else counts.repartitionByRange(*order)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before = TaskContext.get().partitionId(), 0
        for batch in batches:
            n = batch.column("_n").to_numpy()
            ends = before + np.cumsum(n)
            before = int(ends[-1]) if len(ends) else before
            yield batch.append_column("_before", pa.array(ends - n)).append_column("_range", pa.array(np.full(len(n), part)))

    schema = T.StructType([*counts.schema, T.StructField("_before", T.LongType()), T.StructField("_range", T.LongType())])
    lines = landed(ranges.sortWithinPartitions(*order).mapInArrow(add_up, schema), "sorted_values")
    # One row for each range, of which there are as many as tasks.
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    totals = lines.groupBy("_range").agg(F.sum("_n").alias("_total"))
    offsets = totals.select("_range", F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_offset"))
    return lines.join(F.broadcast(offsets), "_range").withColumn("_position", F.col("_offset") + F.col("_before"))


def approx_rank(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    lower: str,
    out: str = "approx_rank",
    resolution: int = 200,
) -> DataFrame:
    """Add an approximate rank ``out``, ``cross_section_size`` and the value range.

    Each cross-section is summarised by ``resolution - 1`` approximate quantiles
    of the signed value (one mergeable sketch per cross-section, built map-side).
    The estimate is ``1 + round(n * q / resolution)`` where ``q`` counts the
    quantiles strictly better than the value; it lies within
    ``n / resolution + n / accuracy`` of the exact rank, and is exact when the
    cross-section is smaller than ``resolution``.
    """
    keys = list(keys)
    keyed = df.withColumn("_s", signed_value(value, lower))
    counts = keyed.where(F.col("_s").isNotNull()).select(*keys, "_s", F.lit(1).alias("_n"), F.col(lower).alias("_lower"))
    fractions = [i / resolution for i in range(1, resolution)]
    stats = _cross_section_stats(counts, keys, fractions)
    joined = join_group_values(keyed, stats, keys)
    better = F.size(F.filter("_bounds", lambda b: b < F.col("_s")))
    estimate = F.round(F.col("_size") * better / F.lit(float(resolution))).cast("long") + 1
    return joined.select(
        *df.columns,
        F.when(F.col("_s").isNotNull(), estimate).alias(out),
        F.coalesce(F.col("_size"), F.lit(0)).cast("long").alias("cross_section_size"),
        "_v_min",
        "_v_max",
    )


def rank_and_scale(
    panel: DataFrame,
    lower_is_better: Polarity = None,
    method: str = "auto",
) -> DataFrame:
    """Within each indicator and year, the polarity-aware rank and 0-100 score of every row.

    Columns: ref_area, ref_area_name, indicator_id, indicator_name,
    time_period (long), obs_value, rank (long), normalised_score.
    """
    rows = with_polarity(usable_rows(panel), lower_is_better)
    ranked = exact_rank(rows, ["indicator_id", "time_period"], "obs_value", "lower_is_better", "rank", method)
    return ranked.select(
        "ref_area",
        "ref_area_name",
        "indicator_id",
        "indicator_name",
        "time_period",
        "obs_value",
        "rank",
        min_max_score("obs_value", "_v_min", "_v_max").alias("normalised_score"),
    )


def approx_rank_and_scale(panel: DataFrame, lower_is_better: Polarity = None, resolution: int = 200) -> DataFrame:
    """Approximate ranks with exact 0-100 scores, for cross-sections too large to sort.

    Columns: ref_area, indicator_id, time_period, obs_value, approx_rank,
    normalised_score, cross_section_size.
    """
    rows = with_polarity(usable_rows(panel), lower_is_better)
    ranked = approx_rank(rows, ["indicator_id", "time_period"], "obs_value", "lower_is_better", "approx_rank", resolution)
    return ranked.select(
        "ref_area",
        "indicator_id",
        "time_period",
        "obs_value",
        "approx_rank",
        min_max_score("obs_value", "_v_min", "_v_max").alias("normalised_score"),
        "cross_section_size",
    )


def scaled_scores(panel: DataFrame, lower_is_better: Polarity = None) -> DataFrame:
    """Usable rows with their cross-section's 0-100 score and the polarity flag.

    Only the value range is needed, so this is one partial aggregate per
    cross-section joined back to the rows, with no sort.
    """
    rows = with_polarity(usable_rows(panel), lower_is_better)
    keys = ["indicator_id", "time_period"]
    ranges = rows.groupBy(*keys).agg(F.min("obs_value").alias("_v_min"), F.max("obs_value").alias("_v_max"))
    return join_group_values(rows, ranges, keys).withColumn(
        "normalised_score", min_max_score("obs_value", "_v_min", "_v_max")
    )


def composite_score(panel: DataFrame, lower_is_better: Polarity = None) -> DataFrame:
    """Per area and year, the mean polarity-oriented score over all its indicators.

    The oriented score is the 0-100 score, or 100 minus it where lower is
    better, so higher always means better. Columns: ref_area, time_period,
    composite_score, indicators (distinct indicators with a score).
    """
    scored = scaled_scores(panel, lower_is_better).where(F.col("normalised_score").isNotNull())
    oriented = F.when(F.col("lower_is_better"), 100 - F.col("normalised_score")).otherwise(F.col("normalised_score"))
    return scored.groupBy("ref_area", "time_period").agg(
        F.avg(oriented).alias("composite_score"),
        F.count_distinct("indicator_id").alias("indicators"),
    )


# --- reference SQL (DuckDB dialect), used by the tests as an independent statement ------


def sql_rank_and_scale(source: str, lower_sql: str) -> str:
    """SQL for :func:`rank_and_scale` over ``source`` with lower-is-better ids from ``lower_sql``."""
    return f"""
    WITH usable AS ({sql_usable_rows(source)}),
    lower_ids AS ({lower_sql}),
    flagged AS (
      SELECT u.*, (l.lower_id IS NOT NULL) AS lower FROM usable u LEFT JOIN lower_ids l ON u.indicator_id = l.lower_id
    ),
    windowed AS (
      SELECT *,
        rank() OVER (PARTITION BY indicator_id, time_period
                     ORDER BY CASE WHEN lower THEN obs_value ELSE -obs_value END ASC NULLS LAST) AS r,
        min(obs_value) OVER (PARTITION BY indicator_id, time_period) AS lo,
        max(obs_value) OVER (PARTITION BY indicator_id, time_period) AS hi
      FROM flagged
    ),
    scored AS (
      SELECT *, CASE WHEN hi = lo THEN 50.0::DOUBLE ELSE (obs_value - lo) / (hi - lo) * 100 END AS s FROM windowed
    )
    SELECT ref_area, ref_area_name, indicator_id, indicator_name, time_period, obs_value,
           CASE WHEN obs_value IS NOT NULL THEN r END AS rank,
           CASE WHEN obs_value IS NULL OR isnan(s) THEN NULL ELSE s END AS normalised_score
    FROM scored"""


RANK_AND_SCALE_SQL = sql_rank_and_scale("observations", SQL_LOWER_FROM_CATALOGUE)

COMPOSITE_SCORE_SQL = f"""
WITH scored AS ({RANK_AND_SCALE_SQL}),
lower_ids AS ({SQL_LOWER_FROM_CATALOGUE})
SELECT ref_area, time_period,
       avg(CASE WHEN l.lower_id IS NOT NULL THEN 100 - normalised_score ELSE normalised_score END) AS composite_score,
       count(DISTINCT indicator_id) AS indicators
FROM scored s LEFT JOIN lower_ids l ON s.indicator_id = l.lower_id
WHERE normalised_score IS NOT NULL
GROUP BY ref_area, time_period"""
