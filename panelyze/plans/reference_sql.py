"""Reference SQL (DuckDB dialect) of queries whose result SQL can state exactly.

Each statement runs over the input tables registered as views under their own
names. The analysis statements live beside the code they describe; this module
only builds the statements that combine them (order panels fed into the
analyses, and the report manifests).
"""

from __future__ import annotations

from panelyze.operators.common import SQL_LOWER_FROM_CATALOGUE, SQL_LOWER_ORDER_PANEL
from panelyze.operators.growth import PERIOD_GROWTH_SQL, sql_period_growth
from panelyze.operators.ranking import RANK_AND_SCALE_SQL, sql_rank_and_scale
from panelyze.operators.shock import SHOCK_RECOVERY_SQL, sql_shock_recovery
from panelyze.sources.orders import (
    CUSTOMER_INDICATOR_PANEL_SQL,
    ORDER_BASELINE_YEARS,
    ORDER_INDICATOR_PANEL_SQL,
    ORDER_RECOVERY_YEAR,
    ORDER_SHOCK_YEAR,
)


def _over(panel_sql: str, analysis_sql: str) -> str:
    return f"WITH order_panel AS ({panel_sql}) SELECT * FROM ({analysis_sql})"


NATION_GROWTH_SQL = _over(ORDER_INDICATOR_PANEL_SQL, sql_period_growth("order_panel"))
NATION_SHOCK_RECOVERY_SQL = _over(
    ORDER_INDICATOR_PANEL_SQL,
    sql_shock_recovery("order_panel", SQL_LOWER_ORDER_PANEL, ORDER_BASELINE_YEARS, ORDER_SHOCK_YEAR, ORDER_RECOVERY_YEAR),
)
NATION_RANK_AND_SCALE_SQL = _over(ORDER_INDICATOR_PANEL_SQL, sql_rank_and_scale("order_panel", SQL_LOWER_ORDER_PANEL))
CUSTOMER_GROWTH_SQL = _over(CUSTOMER_INDICATOR_PANEL_SQL, sql_period_growth("order_panel"))
CUSTOMER_SHOCK_RECOVERY_SQL = _over(
    CUSTOMER_INDICATOR_PANEL_SQL,
    sql_shock_recovery("order_panel", SQL_LOWER_ORDER_PANEL, ORDER_BASELINE_YEARS, ORDER_SHOCK_YEAR, ORDER_RECOVERY_YEAR),
)
CUSTOMER_RANK_AND_SCALE_SQL = _over(CUSTOMER_INDICATOR_PANEL_SQL, sql_rank_and_scale("order_panel", SQL_LOWER_ORDER_PANEL))

INDICATOR_REPORT_RUN_SQL = f"""
WITH g AS ({PERIOD_GROWTH_SQL}), c AS ({SHOCK_RECOVERY_SQL}), r AS ({RANK_AND_SCALE_SQL})
SELECT 'growth_rates' AS table_name, f.format, (SELECT count(*) FROM g) AS rows FROM (VALUES ('json'), ('csv')) f(format)
UNION ALL
SELECT 'covid_impact', f.format, (SELECT count(*) FROM c) FROM (VALUES ('json'), ('csv')) f(format)
UNION ALL
SELECT 'rankings', f.format, (SELECT count(*) FROM r) FROM (VALUES ('json'), ('csv')) f(format)"""

__all__ = [
    "CUSTOMER_GROWTH_SQL",
    "CUSTOMER_RANK_AND_SCALE_SQL",
    "CUSTOMER_SHOCK_RECOVERY_SQL",
    "INDICATOR_REPORT_RUN_SQL",
    "NATION_GROWTH_SQL",
    "NATION_RANK_AND_SCALE_SQL",
    "NATION_SHOCK_RECOVERY_SQL",
    "SQL_LOWER_FROM_CATALOGUE",
]
