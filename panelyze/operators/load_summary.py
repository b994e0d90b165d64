"""Summaries of a panel that grow with each load, without reading earlier loads again.

A load is reduced to its counts and its distinct codes. Exact distinct counts can't be added up, but sets
of codes can be merged, and they are as small as the catalogues. So the summary of any number of loads
comes from their reduced forms alone, and equals a count over all their rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelyze.functions import period_year


def reduce_load(landed: DataFrame, load: Column) -> DataFrame:
    """The mergeable form of loaded rows, for each value of ``load``.

    Columns: load, kind ('all', 'indicator' or 'area'), code (null for 'all'), rows, usable_rows, null_values.
    """
    valued = F.col("obs_value").isNotNull() & ~F.isnan("obs_value")
    usable = valued & period_year("time_period").isNotNull()
    levels = F.array(
        F.struct(F.lit("all").alias("kind"), F.lit(None).cast("string").alias("code")),
        F.struct(F.lit("indicator").alias("kind"), F.col("indicator_id").alias("code")),
        F.struct(F.lit("area").alias("kind"), F.col("ref_area").alias("code")),
    )
    return (
        landed.select(load.alias("load"), usable.alias("usable"), valued.alias("valued"), F.inline(levels))
        .groupBy("load", "kind", "code")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_if("usable").alias("usable_rows"), F.count_if(~F.col("valued")).alias("null_values"))
    )


def summary_after_each_load(reduced: DataFrame) -> DataFrame:
    """What the panel held after each load, from the reduced forms of all loads.

    Columns: load, rows, indicators, areas, usable_rows, null_values. A code counts from its first load on.
    The running sums see one row per load.
    """
    firsts = reduced.where("kind != 'all' and code is not null").groupBy("kind", "code").agg(F.min("load").alias("load"))
    new = firsts.groupBy("load").agg(F.count_if(F.col("kind") == "indicator").alias("indicators"), F.count_if(F.col("kind") == "area").alias("areas"))
    counts = reduced.where("kind = 'all'").groupBy("load").agg(*[F.sum(c).alias(c) for c in ("rows", "usable_rows", "null_values")])
    so_far = Window.orderBy("load").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    joined = counts.join(new, "load", "left")
    return joined.select("load", *[F.coalesce(F.sum(c).over(so_far), F.lit(0)).alias(c) for c in ("rows", "indicators", "areas", "usable_rows", "null_values")])


# --- reference SQL (DuckDB dialect), used by the tests as an independent statement ------

PANEL_SUMMARY_BY_LOAD_SQL = """
WITH loads AS (SELECT DISTINCT date_trunc('month', loaded_at) AS load FROM observations)
SELECT l.load, count(*) AS rows, count(DISTINCT indicator_id) AS indicators, count(DISTINCT ref_area) AS areas,
       count(*) FILTER (WHERE regexp_full_match(time_period, '\\s*[0-9]+\\s*') AND NOT isnan(obs_value)) AS usable_rows,
       count(*) FILTER (WHERE obs_value IS NULL OR isnan(obs_value)) AS null_values
FROM loads l JOIN observations o ON date_trunc('month', o.loaded_at) <= l.load
GROUP BY l.load"""
