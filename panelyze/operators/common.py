"""Helpers shared by the operators: conforming a panel, polarity, small-side joins."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelyze.functions import nan_to_null, period_year, polarity_flag
from panelyze.plans.workspace import landed

# Upper bound on rows of a dimension table that may be broadcast to every task.
# The indicator catalogue and the scenario list are far below it; a table above
# it is joined with an ordinary shuffle join instead.
BROADCAST_ROW_LIMIT = 100_000

Polarity = Iterable[str] | DataFrame | None


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``F.broadcast(df)`` if it has at most ``max_rows`` rows, else ``df`` unchanged.

    The check reads at most ``max_rows + 1`` rows, so it stays cheap even when the
    table turns out to be large.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def join_group_values(df: DataFrame, groups: DataFrame, keys: Iterable[str]) -> DataFrame:
    """Add the columns of ``groups`` (one row per group) to every row of ``df``; null keys match null keys.

    Groups are few next to rows, so they are computed once, into a table, and broadcast when their
    number allows it: the rows of a large group then stay where they are.
    """
    keys = list(keys)
    small = bounded_broadcast(landed(groups.withColumnsRenamed({k: f"_group_{k}" for k in keys}), "group_values"))
    same = F.lit(True)
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"_group_{k}"))
    return df.join(small, same, "left").drop(*[f"_group_{k}" for k in keys])


def dealt(df: DataFrame, keys: Iterable[str]) -> DataFrame:
    """``df`` with rows of equal ``keys`` together, in as many partitions as the session has for shuffles.

    Left to itself, Spark merges partitions by their compressed size. Rows of a panel repeat long names, so
    that is a small part of the memory that sorting them takes.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def with_year(df: DataFrame, period: str = "time_period", out: str = "year") -> DataFrame:
    """Add the integer year of ``period`` as ``out`` (NULL when not a plain year)."""
    return df.withColumn(out, period_year(period))


def conform_values(df: DataFrame, value: str = "obs_value") -> DataFrame:
    """Turn NaN values into NULL, leaving infinities alone."""
    return df.withColumn(value, nan_to_null(value))


def lower_ids_table(indicators: DataFrame) -> DataFrame:
    """Indicator ids of a catalogue whose ``lower_is_better`` flag is true."""
    return (
        indicators.where(F.col("lower_is_better"))
        .select(F.col("indicator_id").alias("_lower_id"))
        .where(F.col("_lower_id").isNotNull())
        .distinct()
    )


def with_polarity(
    df: DataFrame,
    lower_is_better: Polarity,
    indicator: str = "indicator_id",
    out: str = "lower_is_better",
) -> DataFrame:
    """Add a non-null boolean ``out``: is the row's indicator lower-is-better?

    ``lower_is_better`` is either a list of indicator ids or a catalogue
    DataFrame with ``indicator_id`` and ``lower_is_better`` columns. Ids match
    exactly (case, dots and spaces matter). A catalogue is broadcast after a
    size check; it never has to be collected to the driver.
    """
    if lower_is_better is None or not isinstance(lower_is_better, DataFrame):
        return df.withColumn(out, polarity_flag(indicator, lower_is_better))
    ids = bounded_broadcast(lower_ids_table(lower_is_better))
    joined = df.join(ids, F.col(indicator) == F.col("_lower_id"), "left")
    return joined.withColumn(out, F.col("_lower_id").isNotNull()).drop("_lower_id")


def signed_value(value: str | Column, lower: str | Column) -> Column:
    """Ordering key where smaller is better: the value if lower is better, else its negation."""
    v = F.col(value) if isinstance(value, str) else value
    lo = F.col(lower) if isinstance(lower, str) else lower
    return F.when(lo, v).otherwise(-v)


def usable_rows(panel: DataFrame, period: str = "time_period", value: str = "obs_value") -> DataFrame:
    """Rows with a plain-year period; the period becomes a long and NaN values NULL.

    Accepts a period column that is text (as landed) or already an integer.
    """
    dtype = panel.schema[period].dataType
    year = F.col(period).cast("long") if isinstance(dtype, T.IntegralType) else period_year(period)
    return panel.withColumn(period, year).where(F.col(period).isNotNull()).withColumn(value, nan_to_null(value))


# --- reference SQL (DuckDB dialect) shared by the per-query statements ------------------

# Year of a period label: digits only once surrounding white space is removed.
SQL_YEAR = r"TRY_CAST(regexp_extract({col}, '^\s*([0-9]+)\s*$', 1) AS BIGINT)"


def sql_usable_rows(source: str) -> str:
    """SQL for the usable rows of a panel relation: integer year, NaN as NULL."""
    year = SQL_YEAR.format(col="time_period")
    return f"""
    SELECT ref_area, ref_area_name, indicator_id, indicator_name,
           {year} AS time_period,
           CASE WHEN isnan(obs_value) THEN NULL ELSE obs_value END AS obs_value
    FROM {source}
    WHERE regexp_full_match(time_period, '\\s*[0-9]+\\s*')"""


# Lower-is-better indicator ids of the catalogue.
SQL_LOWER_FROM_CATALOGUE = "SELECT DISTINCT indicator_id AS lower_id FROM indicators WHERE lower_is_better"
# Lower-is-better indicators of the order panels.
SQL_LOWER_ORDER_PANEL = "SELECT 'URGENT' AS lower_id"
