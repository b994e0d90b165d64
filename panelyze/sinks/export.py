"""JSON and CSV export of result tables, and reading the files back.

JSON is written as one object per line with every field present (NULLs as
``null``) and non-finite numbers as ``null``, since JSON has no infinity. CSV
has a header row; fields holding the delimiter, quotes or line breaks are
quoted with inner quotes doubled, white space is kept, NULL is an empty field,
and infinities and booleans are written as text Spark reads back unchanged.

Each export goes to a folder of its own (see :func:`export_tables`), written by
the executors in parallel as part files; nothing is funnelled through one task
or the driver, and no existing folder is removed.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelyze.functions import is_finite

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
}
CSV_READ_OPTIONS = {**CSV_OPTIONS, "multiLine": "true", "mode": "FAILFAST"}


def json_safe(df: DataFrame) -> DataFrame:
    """Replace non-finite values of floating-point columns with NULL."""
    cols = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            c = F.when(is_finite(c), c).alias(field.name)
        cols.append(c)
    return df.select(*cols)


def _ordered(df: DataFrame, order_by: Sequence[str] | None) -> DataFrame:
    # A global sort range-partitions the rows, so part files follow one another in order.
    return df.orderBy(*order_by) if order_by else df


def write_json(
    df: DataFrame, path: str, order_by: Sequence[str] | None = None, folders: Sequence[str] = (), compression: str = "none"
) -> int:
    """Write ``df`` as JSON Lines into the new folder ``path``; return the rows written.

    ``folders`` names columns whose values get a sub-folder each, instead of a field. ``compression`` is
    that of the files, such as ``gzip``; readers tell it from the file names.
    """
    obs = Observation("json_rows")
    counted = _ordered(json_safe(df), order_by).observe(obs, F.count(F.lit(1)).alias("rows"))
    writer = counted.write.partitionBy(*folders).mode("errorifexists").option("ignoreNullFields", "false")
    writer.option("encoding", "UTF-8").json(path, compression=compression)
    return int(obs.get["rows"])


def write_csv(
    df: DataFrame, path: str, order_by: Sequence[str] | None = None, folders: Sequence[str] = (), compression: str = "none"
) -> int:
    """Write ``df`` as CSV with a header into the new folder ``path``; return the rows written.

    ``folders`` and ``compression`` are those of :func:`write_json`.
    """
    obs = Observation("csv_rows")
    counted = _ordered(df, order_by).observe(obs, F.count(F.lit(1)).alias("rows"))
    counted.write.partitionBy(*folders).mode("errorifexists").options(**CSV_OPTIONS).csv(path, compression=compression)
    return int(obs.get["rows"])


def read_json(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read an exported JSON folder with the table's declared schema."""
    return spark.read.schema(schema).option("mode", "FAILFAST").json(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read an exported CSV folder with the table's declared schema."""
    return spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(path)


def export_tables(
    tables: Mapping[str, DataFrame],
    out_dir: str,
    formats: tuple[str, ...] = ("json", "csv"),
    order_by: Mapping[str, Sequence[str]] | None = None,
    folders: Sequence[str] = (),
    compression: str = "gzip",
) -> list[tuple[str, str, str, int]]:
    """Write every table in every format under ``out_dir``; return the manifest.

    ``out_dir`` must be a folder no earlier export used (jobs take a fresh run
    folder from :mod:`panelyze.plans.workspace`); a later export to a new folder
    supersedes it without deleting anything. Each table is computed once and
    kept (memory, spilling to disk) for its writes. The manifest lists
    ``(table, format, path, rows)`` in table order, JSON before CSV.
    ``order_by`` optionally names sort columns per table for ordered files, and
    ``folders`` columns whose values get a sub-folder each in every table. Names and labels repeat in
    every row of a report, so its files are compressed; ``compression="none"`` writes plain text.
    """
    writers = {"json": write_json, "csv": write_csv}
    manifest = []
    for name, df in tables.items():
        kept = df.persist()
        try:
            for fmt in formats:
                path = f"{out_dir.rstrip('/')}/{name}/{fmt}"
                order = (order_by or {}).get(name)
                manifest.append((name, fmt, path, writers[fmt](kept, path, order, folders, compression)))
        finally:
            kept.unpersist()
    return manifest
