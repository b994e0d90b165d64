"""Scalar column expressions with the panel's numeric and null rules.

Spark evaluates plain ``/`` under ANSI mode as an error on a zero divisor and
without ANSI mode as NULL; the analyses need IEEE results instead (a zero base
gives an infinite change that is kept, 0/0 is undefined). The helpers below
spell that out with ``CASE`` so they give the same answer with ANSI on or off
and stay inside whole-stage codegen.
"""

from __future__ import annotations

import string
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

INF = float("inf")

# A period is usable when, without surrounding white space, only ASCII digits remain.
_YEAR_PATTERN = r"^\s*([0-9]+)\s*\z"
# Text that is exactly a decimal number: optional sign, digits, optional
# fraction, optional exponent, nothing else (no spaces).
_DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def period_year(period: str | Column = "time_period") -> Column:
    """Integer year of a period label, NULL when the label is not a plain year.

    ``" 2019"`` gives 2019; ``""``, ``"2020-Q1"``, ``"2019.0"`` and NULL give NULL.
    """
    digits = F.regexp_extract(_col(period), _YEAR_PATTERN, 1)
    return F.when(digits != "", digits.try_cast("long"))


def nan_to_null(value: str | Column = "obs_value") -> Column:
    """NaN becomes NULL; infinities and ordinary values are kept."""
    return F.nanvl(_col(value), F.lit(None).cast("double"))


def is_finite(value: str | Column) -> Column:
    """True for ordinary numbers, False for NaN and infinities, NULL for NULL."""
    v = _col(value)
    return ~(F.isnan(v) | v.isin(INF, -INF))


def tidy_code(code: str | Column) -> Column:
    """A code without surrounding white space and with ASCII letters in upper case."""
    return F.translate(F.regexp_replace(_col(code), r"^\s+|\s+$", ""), string.ascii_lowercase, string.ascii_uppercase)


def percent_change(value: str | Column, base: str | Column) -> Column:
    """``(value - base) / base * 100`` in IEEE doubles, NaN mapped to NULL.

    A zero base gives +/-infinity, signed as IEEE division would sign it (a
    negative zero flips it); 0/0 gives NULL, and so does NULL on either side.
    """
    v, b = _col(value), _col(base)
    # x / -0.0 is -x * infinity in IEEE arithmetic; the sign of a zero shows only in its text.
    signed_inf = F.when(b.cast("string").startswith("-"), F.lit(-INF)).otherwise(F.lit(INF))
    raw = F.when(b == 0, (v - b) * signed_inf).otherwise((v - b) / b * 100)
    return nan_to_null(raw)


def min_max_score(value: str | Column, low: str | Column, high: str | Column) -> Column:
    """Min-max score on 0-100: 50 for a flat group, NULL for a NULL value."""
    v, lo, hi = _col(value), _col(low), _col(high)
    scaled = F.when(hi == lo, F.lit(50.0)).otherwise((v - lo) / (hi - lo) * 100)
    return F.when(v.isNotNull(), nan_to_null(scaled))


def is_recovered(recovery: str | Column, baseline: str | Column, lower_is_better: Column) -> Column:
    """Recovery reached the baseline (or fell to it where lower is better); never NULL."""
    r, b = _col(recovery), _col(baseline)
    return F.coalesce(F.when(lower_is_better, r <= b).otherwise(r >= b), F.lit(False))


def polarity_flag(indicator: str | Column, lower_ids: Iterable[str] | None) -> Column:
    """True where the indicator id is exactly one of ``lower_ids``."""
    ids = list(lower_ids or [])
    if not ids:
        return F.lit(False)
    return F.coalesce(_col(indicator).isin(ids), F.lit(False))


def decimal_text_to_double(text: str | Column) -> Column:
    """Double of a text that is exactly a decimal number, else NULL."""
    t = _col(text)
    return F.when(t.rlike(_DECIMAL_PATTERN), t.try_cast("double"))
