"""The batch report: growth, shock impact and rankings of one panel, exported.

The panel is read once: its usable columns are written as a Parquet snapshot in
the run folder and the three analyses read that snapshot. This pins one
consistent version of the input, cuts the lineage (a lost executor recomputes
from the snapshot, not from the source), and keeps a remote or changing source
from being read three times. An empty panel stops the run before anything is
written.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from panelyze.operators.common import Polarity
from panelyze.operators.conform import require_usable
from panelyze.operators.growth import period_growth
from panelyze.operators.ranking import rank_and_scale
from panelyze.operators.shock import shock_recovery
from panelyze.schema import DEFAULT_BASELINE_YEARS, DEFAULT_RECOVERY_YEAR, DEFAULT_SHOCK_YEAR
from panelyze.sinks.export import export_tables

MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType(), False),
        T.StructField("format", T.StringType(), False),
        T.StructField("rows", T.LongType(), False),
    ]
)


#: Columns of the panel that the three analyses read.
ANALYSED_COLUMNS = ["ref_area", "ref_area_name", "indicator_id", "indicator_name", "time_period", "obs_value"]


class EmptyPanelError(ValueError):
    """The input panel has no rows; nothing was written."""


def snapshot(panel: DataFrame, path: str) -> DataFrame:
    """Write the columns that the analyses use once as Parquet under ``path`` and read them back."""
    spark = panel.sparkSession
    panel.select(*ANALYSED_COLUMNS).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def run_report(
    panel: DataFrame,
    out_dir: str,
    lower_is_better: Polarity = None,
    baseline_years: Iterable[int] = DEFAULT_BASELINE_YEARS,
    shock_year: int = DEFAULT_SHOCK_YEAR,
    recovery_year: int = DEFAULT_RECOVERY_YEAR,
    rank_method: str = "auto",
    strict: bool = False,
) -> list[tuple[str, str, str, int]]:
    """Compute and export ``growth_rates``, ``covid_impact`` and ``rankings``.

    ``out_dir`` is a new folder for this run. Returns the export manifest
    ``(table, format, path, rows)``. Raises :class:`EmptyPanelError` before
    anything is written when the panel has no rows. Rows with a bad period or without a value are
    passed over; with ``strict``, the first one found stops the run before anything is written
    (:class:`~panelyze.operators.conform.FaultyPanelError`).
    """
    if panel.isEmpty():
        raise EmptyPanelError("the input panel has no rows; nothing was written")
    if strict:
        require_usable(panel)
    base = out_dir.rstrip("/")
    pinned = snapshot(panel, f"{base}/_input")
    results = {
        "growth_rates": period_growth(pinned),
        "covid_impact": shock_recovery(pinned, lower_is_better, baseline_years, shock_year, recovery_year),
        "rankings": rank_and_scale(pinned, lower_is_better, rank_method),
    }
    return export_tables(results, f"{base}/tables")


def manifest_frame(spark: SparkSession, manifest: list[tuple[str, str, str, int]]) -> DataFrame:
    """The manifest as a DataFrame of (table_name, format, rows)."""
    return spark.createDataFrame([(t, f, int(n)) for t, f, _, n in manifest], MANIFEST_SCHEMA)
