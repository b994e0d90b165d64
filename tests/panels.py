"""Small hand-built panels for the analysis tests."""

from __future__ import annotations

from panelyze.schema import RECORD_SCHEMA


def panel(spark, rows):
    """Build a panel from ``(area, indicator, year, value)`` or longer tuples.

    Optional fifth and sixth items are the area name and indicator name.
    """
    full = []
    for r in rows:
        area, ind, year, value = r[:4]
        area_name = r[4] if len(r) > 4 else area
        ind_name = r[5] if len(r) > 5 else "Ind"
        full.append(
            (
                "DB",
                ind,
                ind_name,
                area,
                area_name,
                None if year is None else str(year),
                None if value is None else float(value),
                "U",
                "A",
            )
        )
    return spark.createDataFrame(full, RECORD_SCHEMA)


def by(rows, *cols):
    """Rows as dicts keyed on ``cols``, sorted for stable comparisons."""
    out = [tuple(r[c] for c in cols) for r in rows]
    return sorted(out, key=lambda t: tuple((x is None, x if x is not None else 0) for x in t))
