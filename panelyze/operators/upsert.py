"""Current version of each panel key: the most recently loaded row wins.

For a key (area, indicator, period; compared exactly, NULLs equal) the winner is
the row with the greatest ``loaded_at``; ties go to the greatest value (NULL
lowest, NaN above every number), then the greatest area name, indicator name,
database id, unit and frequency (text by code point, NULL lowest). That order
covers every column, so the winner is fully determined.

Choosing the winner is a maximum over a struct in that order. A maximum is
associative, commutative and idempotent, so merging batches in any order, with
repeats, into an existing table gives the same result as one pass over all rows.

A key has few versions, so rows are brought together by key before any is compared:
a maximum per task first would sort every row twice and leave out hardly any.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelyze.operators.common import dealt
from panelyze.schema import LANDED_SCHEMA, PANEL_KEY

# Tie-break order after the key, most significant first.
VERSION_ORDER = ["loaded_at", "obs_value", "ref_area_name", "indicator_name", "database_id", "unit_measure", "freq"]


def latest_panel_upsert(landed: DataFrame) -> DataFrame:
    """One row per key: the winning version, with all columns unchanged."""
    # Sorted by indicator, rows with the same long names lie side by side and are stored in little room.
    best = dealt(landed, PANEL_KEY).groupBy("indicator_id", "ref_area", "time_period").agg(F.max(F.struct(*VERSION_ORDER)).alias("_v"))
    cols = [F.col(c) if c in PANEL_KEY else F.col(f"_v.{c}").alias(c) for c in LANDED_SCHEMA.fieldNames()]
    return best.select(*cols)


# --- reference SQL (DuckDB dialect), used by the tests as an independent statement ------

LATEST_PANEL_UPSERT_SQL = """
SELECT database_id, indicator_id, indicator_name, ref_area, ref_area_name, time_period, obs_value,
       unit_measure, freq, loaded_at
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY ref_area, indicator_id, time_period
    ORDER BY loaded_at DESC NULLS LAST, obs_value DESC NULLS LAST, ref_area_name DESC NULLS LAST,
             indicator_name DESC NULLS LAST, database_id DESC NULLS LAST, unit_measure DESC NULLS LAST,
             freq DESC NULLS LAST) AS rn
  FROM observations
) WHERE rn = 1"""
