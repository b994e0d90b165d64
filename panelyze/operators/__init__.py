"""Panel analyses and reports as lazy DataFrame-to-DataFrame functions."""
from panelyze.operators.growth import (
    approx_growth_quantiles,
    growth_gap_steps,
    growth_rank,
    growth_summary,
    period_growth,
    top_movers,
)
from panelyze.operators.quality import (
    approx_area_coverage,
    area_name_drift,
    duplicate_keys,
    latest_observation,
    panel_coverage,
    panel_summary,
    series_gaps,
    unknown_areas,
    unknown_indicator_ids,
    value_range_violations,
)
from panelyze.operators.ranking import approx_rank_and_scale, composite_score, rank_and_scale
from panelyze.operators.shock import recovery_share, shock_recovery, shock_recovery_by_scenario
from panelyze.operators.upsert import latest_panel_upsert

__all__ = [
    "approx_area_coverage",
    "approx_growth_quantiles",
    "approx_rank_and_scale",
    "area_name_drift",
    "composite_score",
    "duplicate_keys",
    "growth_gap_steps",
    "growth_rank",
    "growth_summary",
    "latest_observation",
    "latest_panel_upsert",
    "panel_coverage",
    "panel_summary",
    "period_growth",
    "rank_and_scale",
    "recovery_share",
    "series_gaps",
    "shock_recovery",
    "shock_recovery_by_scenario",
    "top_movers",
    "unknown_areas",
    "unknown_indicator_ids",
    "value_range_violations",
]
