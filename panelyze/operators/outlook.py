"""What a clean panel says beyond single areas and years: regions, and the year to come.

Both read the result of :func:`panelyze.operators.clean.clean_panel` and use its yearly values.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelyze.operators.clean import CLEAN_PANEL_SQL
from panelyze.operators.common import bounded_broadcast, join_group_values
from panelyze.plans.workspace import landed
from panelyze.schema import SERIES_KEYS

#: The indicator that counts an area's residents, and the unit of indicators that add up over areas.
POPULATION, COUNT_UNIT = "PX_DEM_RESIDENTS_TOT", "Number"
#: Years from which a forecast is made: the newest, and one whose outcome is known.
ORIGINS = (2022, 2025)


def _yearly(clean: DataFrame) -> DataFrame:
    return clean.where(F.length("time_period") == 4).withColumn("time_period", F.col("time_period").cast("long"))


def regional_panel(clean: DataFrame, areas: DataFrame, population: str = POPULATION, count_unit: str = COUNT_UNIT) -> DataFrame:
    """The yearly panel by region and type of area.

    Indicators whose unit is ``count_unit`` are added up, all others averaged with the areas' population
    as weight. An area counts only in years for which its population is known and above zero. Types of area stay
    apart, so that a city isn't counted again within its country. Columns: region, area_type, indicator_id,
    time_period, areas, obs_value, and population_share, the part of the group's people who live in the
    areas with a value.
    """
    places = bounded_broadcast(areas.select(F.col("ref_area").alias("_area"), "region", "area_type"))
    is_population = F.col("indicator_id") == population
    people = F.max(F.when(is_population & (F.col("obs_value") > 0), F.col("obs_value")))
    rows = (
        _yearly(clean)
        .select(*SERIES_KEYS, "time_period", "obs_value", "unit_measure")
        .withColumn("people", people.over(Window.partitionBy("ref_area", "time_period")))
        .where(F.col("people").isNotNull())
        .join(places, F.col("ref_area") == F.col("_area"))
    )
    group = ["region", "area_type", "time_period"]
    sums = rows.groupBy(*group, "indicator_id").agg(
        F.count(F.lit(1)).alias("areas"),
        F.sum("people").alias("people"),
        F.when(F.max("unit_measure") == count_unit, F.sum("obs_value"))
        .otherwise(F.sum(F.col("obs_value") * F.col("people")) / F.sum("people"))
        .alias("obs_value"),
    )
    everyone = F.max(F.when(is_population, F.col("people"))).over(Window.partitionBy(*group))
    return sums.select(
        "region", "area_type", "indicator_id", "time_period", "areas", "obs_value", (F.col("people") / everyone).alias("population_share")
    )


def next_year_forecast(clean: DataFrame, origins: Iterable[int] = ORIGINS) -> DataFrame:
    """The value that every series is expected to have one year after each of ``origins``.

    Series of one indicator tend to grow alike, while a single series is too short and noisy to show its
    own trend. So the last value grows by the indicator's usual rate: the median growth over all its areas and
    all pairs of adjacent years up to the origin. Later years are never looked at, so forecasts from a past year
    show how far they can be trusted. Columns: ref_area, indicator_id, time_period, last_value, forecast.
    """
    origins = sorted(set(origins))
    values = landed(_yearly(clean).select(*SERIES_KEYS, "time_period", "obs_value"), "yearly_values")
    before = Window.partitionBy(*SERIES_KEYS).orderBy("time_period")
    steps = values.select("*", F.lag("time_period").over(before).alias("prev_period"), F.lag("obs_value").over(before).alias("prev_value"))
    same_sign = F.signum("obs_value") * F.signum("prev_value") > 0
    growth = F.log(F.abs("obs_value")) - F.log(F.abs("prev_value"))
    # An exact median counts distinct values, which four decimals within a bound keep few at any size.
    growth = F.round(F.greatest(F.least(growth, F.lit(2.0)), F.lit(-2.0)), 4)
    steps = steps.where((F.col("prev_period") == F.col("time_period") - 1) & same_sign).withColumn("growth", growth)
    usual = steps.groupBy("indicator_id").agg(*[F.median(F.when(F.col("time_period") <= o, F.col("growth"))).alias(f"usual_{o}") for o in origins])
    rows = join_group_values(values.where(F.col("time_period").isin(origins)), usual, ["indicator_id"])
    rate = F.coalesce(*[F.when(F.col("time_period") == o, F.col(f"usual_{o}")) for o in origins], F.lit(0.0))
    return rows.select(
        *SERIES_KEYS, (F.col("time_period") + 1).alias("time_period"), F.col("obs_value").alias("last_value"), (F.col("obs_value") * F.exp(rate)).alias("forecast")
    )


# --- reference SQL (DuckDB dialect), used by the tests as an independent statement ------

_YEARLY_SQL = f"SELECT * REPLACE (CAST(time_period AS BIGINT) AS time_period) FROM ({CLEAN_PANEL_SQL}) WHERE length(time_period) = 4"

REGIONAL_PANEL_SQL = f"""
WITH yearly AS ({_YEARLY_SQL}),
people AS (
  SELECT y.ref_area, y.time_period, y.obs_value AS n, a.region, a.area_type
  FROM yearly y JOIN areas a USING (ref_area) WHERE indicator_id = '{POPULATION}' AND obs_value > 0
),
everyone AS (SELECT region, area_type, time_period, sum(n) AS total FROM people GROUP BY ALL)
SELECT p.region, p.area_type, y.indicator_id, y.time_period, count(*) AS areas,
       CASE WHEN any_value(i.unit_measure) = '{COUNT_UNIT}' THEN sum(y.obs_value) ELSE sum(y.obs_value * p.n) / sum(p.n) END AS obs_value,
       sum(p.n) / any_value(e.total) AS population_share
FROM yearly y JOIN people p USING (ref_area, time_period) JOIN indicators i USING (indicator_id)
JOIN everyone e ON e.region = p.region AND e.area_type = p.area_type AND e.time_period = p.time_period
GROUP BY p.region, p.area_type, y.indicator_id, y.time_period"""
