"""Column names and schemas of the normalised observation panel and its results."""

from __future__ import annotations

from pyspark.sql import types as T

# Key of a series: one reporting area and one indicator.
SERIES_KEYS = ["ref_area", "indicator_id"]
# Columns that identify an observation in the result tables, in output order.
LABEL_COLUMNS = ["ref_area", "ref_area_name", "indicator_id", "indicator_name"]
# Intended primary key of a landed panel.
PANEL_KEY = ["ref_area", "indicator_id", "time_period"]

# The nine normalised record fields, in their canonical order.
RECORD_COLUMNS = [
    "database_id",
    "indicator_id",
    "indicator_name",
    "ref_area",
    "ref_area_name",
    "time_period",
    "obs_value",
    "unit_measure",
    "freq",
]

RECORD_SCHEMA = T.StructType(
    [
        T.StructField(name, T.DoubleType() if name == "obs_value" else T.StringType(), True)
        for name in RECORD_COLUMNS
    ]
)

# A landed panel: the normalised record plus the time the row was loaded.
LANDED_SCHEMA = T.StructType(
    RECORD_SCHEMA.fields + [T.StructField("loaded_at", T.TimestampType(), True)]
)

GROWTH_COLUMNS = LABEL_COLUMNS + ["time_period", "obs_value", "prev_value", "growth_rate_pct"]
IMPACT_COLUMNS = LABEL_COLUMNS + [
    "baseline_avg",
    "shock_value",
    "recovery_value",
    "shock_change_pct",
    "recovered",
]
RANKING_COLUMNS = LABEL_COLUMNS + ["time_period", "obs_value", "rank", "normalised_score"]

GROWTH_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType(), True) for c in LABEL_COLUMNS]
    + [
        T.StructField("time_period", T.LongType(), True),
        T.StructField("obs_value", T.DoubleType(), True),
        T.StructField("prev_value", T.DoubleType(), True),
        T.StructField("growth_rate_pct", T.DoubleType(), True),
    ]
)
IMPACT_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType(), True) for c in LABEL_COLUMNS]
    + [
        T.StructField("baseline_avg", T.DoubleType(), True),
        T.StructField("shock_value", T.DoubleType(), True),
        T.StructField("recovery_value", T.DoubleType(), True),
        T.StructField("shock_change_pct", T.DoubleType(), True),
        T.StructField("recovered", T.BooleanType(), True),
    ]
)
RANKING_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType(), True) for c in LABEL_COLUMNS]
    + [
        T.StructField("time_period", T.LongType(), True),
        T.StructField("obs_value", T.DoubleType(), True),
        T.StructField("rank", T.LongType(), True),
        T.StructField("normalised_score", T.DoubleType(), True),
    ]
)

# Defaults of the shock analysis: the pre-pandemic baseline, the shock year and
# the year checked for recovery.
DEFAULT_BASELINE_YEARS = (2018, 2019)
DEFAULT_SHOCK_YEAR = 2020
DEFAULT_RECOVERY_YEAR = 2023

# Period allow-list of the ingestion step: the configured years, as exact text.
DEFAULT_PERIODS = ("2018", "2019", "2020", "2021", "2022", "2023")
