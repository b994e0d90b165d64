"""Column expressions shared by the operators (all JVM-side, codegen friendly)."""

from panelyze.functions.columns import (
    INF,
    decimal_text_to_double,
    is_finite,
    is_recovered,
    min_max_score,
    nan_to_null,
    percent_change,
    period_year,
    polarity_flag,
    tidy_code,
)

__all__ = [
    "INF",
    "decimal_text_to_double",
    "is_finite",
    "is_recovered",
    "min_max_score",
    "nan_to_null",
    "percent_change",
    "period_year",
    "polarity_flag",
    "tidy_code",
]
