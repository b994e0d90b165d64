"""Ready-to-run jobs over a folder of Parquet tables.

Each job takes a ``SparkSession`` and the folder holding the tables
(``<base_dir>/<name>.parquet``) and returns a lazy DataFrame, except where the
job's purpose is to write (exports, reports, table builds): those write under
the session's shared work folder and return what they wrote.

Tables used: ``observations`` (the landed panel), ``indicators`` (catalogue with
polarity), ``areas``, ``scenarios``, ``api_responses`` (recorded REST answers),
``fetch_jobs`` and ``service_answers`` (runs against a recorded service),
and ``orders``, ``customer``, ``nation`` (an order book turned into panels).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelyze.operators import clean as clean_ops
from panelyze.operators import conform as conform_ops
from panelyze.operators import growth as growth_ops
from panelyze.operators import history, load_summary, outlook
from panelyze.operators import quality as quality_ops
from panelyze.operators import ranking as ranking_ops
from panelyze.operators import shock as shock_ops
from panelyze.operators.common import dealt
from panelyze.operators.upsert import latest_panel_upsert as latest_versions
from panelyze.plans.offline import run_offline
from panelyze.plans.report import manifest_frame, run_report
from panelyze.plans.workspace import landed, new_run_dir
from panelyze.schema import GROWTH_SCHEMA, IMPACT_SCHEMA, SERIES_KEYS
from panelyze.sinks import export
from panelyze.sinks.keyed_table import KeyedPanelTable
from panelyze.sources import orders as order_src
from panelyze.sources import replay
from panelyze.sources import responses as rest


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``base_dir``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def _obs(spark: SparkSession, base_dir: str) -> DataFrame:
    return table(spark, base_dir, "observations")


def _catalogue(spark: SparkSession, base_dir: str) -> DataFrame:
    return table(spark, base_dir, "indicators")


# --- the landed panel ----------------------------------------------------------------------


def period_growth(spark: SparkSession, base_dir: str) -> DataFrame:
    """Growth of every observation over the previous one of its series."""
    return growth_ops.period_growth(_obs(spark, base_dir))


def shock_recovery(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shock impact (2020 against 2018-2019) and recovery by 2023 of every series."""
    return shock_ops.shock_recovery(_obs(spark, base_dir), _catalogue(spark, base_dir))


def rank_and_scale(spark: SparkSession, base_dir: str) -> DataFrame:
    """Polarity-aware rank and 0-100 score of every area per indicator and year."""
    return ranking_ops.rank_and_scale(_obs(spark, base_dir), _catalogue(spark, base_dir))


def shock_recovery_by_scenario(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shock impact and recovery for every scenario of the scenarios table."""
    return shock_ops.shock_recovery_by_scenario(
        _obs(spark, base_dir), table(spark, base_dir, "scenarios"), _catalogue(spark, base_dir)
    )


def growth_gap_steps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Growth steps that span missing years."""
    return growth_ops.growth_gap_steps(_obs(spark, base_dir))


def series_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Span, present and missing years, rows and missing values of every series."""
    return quality_ops.series_gaps(_obs(spark, base_dir))


def growth_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    """Areas ranked by growth within each indicator and year."""
    panel = _obs(spark, base_dir)
    method = ranking_ops.rank_method_for(panel)
    return growth_ops.growth_rank(growth_ops.period_growth(panel), _catalogue(spark, base_dir), method)


def top_movers(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten best-growing areas per indicator and year, ties at the cut kept."""
    panel = dealt(_obs(spark, base_dir), SERIES_KEYS)
    return growth_ops.top_movers(growth_ops.period_growth(panel), _catalogue(spark, base_dir))


def composite_score(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean polarity-oriented 0-100 score of each area and year over its indicators."""
    return ranking_ops.composite_score(_obs(spark, base_dir), _catalogue(spark, base_dir))


def recovery_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per indicator, how many series recovered and the mean shock change."""
    impact = shock_ops.shock_recovery(_obs(spark, base_dir), _catalogue(spark, base_dir))
    return shock_ops.recovery_share(impact)


def select_periods(spark: SparkSession, base_dir: str) -> DataFrame:
    """Observations whose period is one of the configured years 2018-2023, by exact text."""
    return conform_ops.select_periods(_obs(spark, base_dir))


def conform_panel(spark: SparkSession, base_dir: str) -> DataFrame:
    """The landed panel with an integer year and NaN as NULL; unusable periods left out."""
    return conform_ops.conform_panel(_obs(spark, base_dir))


def panel_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows the analyses cannot use, tagged with the reason."""
    return conform_ops.panel_quarantine(_obs(spark, base_dir))


def panel_quarantine_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the quarantined rows as a Parquet table in a new run folder and return it."""
    path = new_run_dir(spark, "panel_quarantine")
    conform_ops.panel_quarantine(_obs(spark, base_dir)).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def panel_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """One-line summary of the landed panel."""
    return quality_ops.panel_summary(_obs(spark, base_dir))


def duplicate_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keys (area, indicator, period) stored more than once, with how their rows differ."""
    return quality_ops.duplicate_keys(_obs(spark, base_dir))


def value_range_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows with non-finite values or percentages outside 0-100."""
    return quality_ops.value_range_violations(_obs(spark, base_dir))


def unknown_indicator_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Indicator codes missing from the catalogue, with their normalised match."""
    return quality_ops.unknown_indicator_ids(_obs(spark, base_dir), _catalogue(spark, base_dir))


def unknown_areas(spark: SparkSession, base_dir: str) -> DataFrame:
    """Area codes missing from the area table, with their normalised match."""
    return quality_ops.unknown_areas(_obs(spark, base_dir), table(spark, base_dir, "areas"))


def area_name_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Series whose area name changes between rows."""
    return quality_ops.area_name_drift(_obs(spark, base_dir))


def panel_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Areas reporting per indicator and year, and their share of all known areas."""
    known = table(spark, base_dir, "areas").count()
    return quality_ops.panel_coverage(_obs(spark, base_dir), known)


def growth_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distribution of growth rates per indicator and year."""
    return growth_ops.growth_summary(growth_ops.period_growth(_obs(spark, base_dir)))


def latest_observation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Most recent year with a value of every series, and that value."""
    return quality_ops.latest_observation(_obs(spark, base_dir))


def approx_area_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct reporting areas per indicator."""
    return quality_ops.approx_area_coverage(_obs(spark, base_dir))


def approx_growth_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of finite growth per indicator and year."""
    return growth_ops.approx_growth_quantiles(growth_ops.period_growth(_obs(spark, base_dir)))


def latest_panel_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Upsert the landed rows into a new keyed panel table and read the current panel back."""
    landed = _obs(spark, base_dir)
    target = KeyedPanelTable(spark, new_run_dir(spark, "latest_panel_upsert"))
    target.upsert(landed)
    return target.read()


def latest_versions_of_panel(spark: SparkSession, base_dir: str) -> DataFrame:
    """The current version of every key of the landed panel, computed in one aggregate."""
    return latest_versions(_obs(spark, base_dir))


# --- the panel over time ---------------------------------------------------------------


def quarterly_growth(spark: SparkSession, base_dir: str) -> DataFrame:
    """Growth of every quarterly observation over the previous one of its series."""
    return growth_ops.quarterly_growth(_obs(spark, base_dir))


def panel_revisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every change of a stored value, with its size and load time."""
    return history.panel_revisions(_obs(spark, base_dir))


def growth_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Years in which a series grew or fell far outside its usual range."""
    return history.growth_anomalies(_obs(spark, base_dir))


def indicator_comovement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Correlation of the yearly growth of every two indicators."""
    return history.indicator_comovement(_obs(spark, base_dir))


def balanced_panel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Complete yearly series, with gaps filled on a straight line."""
    return history.balanced_panel(_obs(spark, base_dir))


def ranking_edition_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """What was added, revised or moved in the rankings since the start of 2026."""
    start = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    return history.ranking_edition_changes(_obs(spark, base_dir), _catalogue(spark, base_dir), start)


def panel_summary_by_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """What the panel held after each month of loading, from the mergeable form of each month."""
    reduced = load_summary.reduce_load(_obs(spark, base_dir), F.date_trunc("month", "loaded_at"))
    return load_summary.summary_after_each_load(landed(reduced, "reduced_loads"))


# --- the repaired panel ----------------------------------------------------------------


def _examined(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean_ops.examine(_obs(spark, base_dir), _catalogue(spark, base_dir), table(spark, base_dir, "areas"))


def clean_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """The panel with repaired codes and periods and one finite value per key."""
    return clean_ops.latest_values(_examined(spark, base_dir))


def unusable_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows that the repaired panel leaves out, with the reason."""
    return clean_ops.set_aside(_examined(spark, base_dir))


def clean_panel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the repaired panel and the rows set aside as tables ``panel`` and ``set_aside``, and return the panel."""
    path = new_run_dir(spark, "clean_panel")
    examined = _examined(spark, base_dir)
    clean_ops.set_aside(examined).write.parquet(f"{path}/set_aside")
    clean_ops.latest_values(examined).write.parquet(f"{path}/panel")
    return spark.read.parquet(f"{path}/panel")


def regional_panel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Totals and population-weighted means of every indicator by region, type of area and year."""
    return outlook.regional_panel(clean_values(spark, base_dir), table(spark, base_dir, "areas"))


def next_year_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """The next year's expected value of every series, and the same for a year whose outcome is known."""
    return outlook.next_year_forecast(clean_values(spark, base_dir))


# --- recorded REST answers -------------------------------------------------------------


def _responses(spark: SparkSession, base_dir: str) -> DataFrame:
    return table(spark, base_dir, "api_responses")


def rest_fetch_outcome(spark: SparkSession, base_dir: str) -> DataFrame:
    """Outcome of every recorded REST request under the retry rules."""
    return rest.fetch_outcome(_responses(spark, base_dir))


def unnest_responses(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per raw record of every accepted response."""
    return rest.unnest_responses(_responses(spark, base_dir)).select("response_id", "request_id", "position", "record")


def normalise_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw records mapped to the nine normalised columns."""
    records = rest.unnest_responses(_responses(spark, base_dir)).select("response_id", "position", "record")
    return rest.normalise_records(records)


def response_count_shortfall(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted responses that delivered a different number of records than declared."""
    return rest.response_count_shortfall(_responses(spark, base_dir))


def record_faults(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fields of the service's raw records that are missing, null, of another type or not asked for."""
    return rest.record_faults(_responses(spark, base_dir))


def api_panel_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build the panel from the recorded runs and return it.

    The panel and the rejected requests are written side by side, as the tables
    ``panel`` and ``rejected`` of a new folder.
    """
    path = new_run_dir(spark, "api_panel_ingest")
    responses = _responses(spark, base_dir)
    rest.api_panel(responses).write.mode("errorifexists").parquet(f"{path}/panel")
    rest.rejected_runs(rest.fetch_outcome(responses)).write.mode("errorifexists").parquet(f"{path}/rejected")
    return spark.read.parquet(f"{path}/panel")


def api_rejected_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs left out of the API panel, with their failing requests."""
    return rest.rejected_runs(rest.fetch_outcome(_responses(spark, base_dir)))


def live_rest_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every attempt that the fetch jobs make against the recorded service, with its raw answer."""
    made = replay.replayed_attempts(table(spark, base_dir, "fetch_jobs"), table(spark, base_dir, "service_answers"))
    return made.select("job_id", "position", "indicator_id", "attempt", "request_url", "http_status", "body")


def strict_live_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first fault of every fetch job, or the number of records that it loads."""
    return replay.strict_outcomes(table(spark, base_dir, "fetch_jobs"), table(spark, base_dir, "service_answers"))


def incremental_live_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """The panel after all fetch jobs, none of which fetches what an earlier one has.

    Writes three tables to a new folder: ``answers`` with every raw answer, before any is parsed into
    records, ``failures`` with the requests for which a job failed, and ``panel``, which is returned.
    """
    runs, folder = table(spark, base_dir, "fetch_jobs"), new_run_dir(spark, "incremental_live_ingest")
    replay.sent_attempts(runs, table(spark, base_dir, "service_answers")).write.parquet(f"{folder}/answers")
    sent = spark.read.parquet(f"{folder}/answers")
    replay.failed_requests(runs, sent).write.parquet(f"{folder}/failures")
    replay.merged_panel(runs, sent).write.parquet(f"{folder}/panel")
    return spark.read.parquet(f"{folder}/panel")


# --- exports and reports ---------------------------------------------------------------


def json_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Export period growth as JSON into a new folder and read it back."""
    path = f"{new_run_dir(spark, 'json_export')}/growth_rates"
    export.write_json(growth_ops.period_growth(_obs(spark, base_dir)), path)
    return export.read_json(spark, path, GROWTH_SCHEMA)


def csv_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Export the shock analysis as CSV into a new folder and read it back."""
    path = f"{new_run_dir(spark, 'csv_export')}/covid_impact"
    impact = shock_ops.shock_recovery(_obs(spark, base_dir), _catalogue(spark, base_dir))
    export.write_csv(impact, path)
    return export.read_csv(spark, path, IMPACT_SCHEMA)


def indicator_report_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """The batch report on the landed panel; returns rows written per table and format."""
    manifest = run_report(_obs(spark, base_dir), new_run_dir(spark, "indicator_report"), _catalogue(spark, base_dir))
    return manifest_frame(spark, manifest)


def api_report_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """The batch report on the panel ingested from recorded REST runs."""
    panel = rest.api_panel(_responses(spark, base_dir))
    manifest = run_report(panel, new_run_dir(spark, "api_report"), _catalogue(spark, base_dir))
    return manifest_frame(spark, manifest)


def strict_offline_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every fetch job run on the landed panel; a bad period or value stops that job before its results are written."""
    runs = table(spark, base_dir, "fetch_jobs")
    outcomes = run_offline(runs, _obs(spark, base_dir), _catalogue(spark, base_dir), new_run_dir(spark, "strict_offline_run"))
    return outcomes.drop("error")


# --- panels from the order book --------------------------------------------------------


def order_indicator_panel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nation x indicator x year panel of revenue, orders and urgent orders."""
    return order_src.order_indicator_panel(
        table(spark, base_dir, "orders"), table(spark, base_dir, "customer"), table(spark, base_dir, "nation")
    )


def customer_indicator_panel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customer x indicator x year panel of revenue, orders and urgent orders."""
    return order_src.customer_indicator_panel(table(spark, base_dir, "orders"), table(spark, base_dir, "customer"))


def _order_shock(panel: DataFrame) -> DataFrame:
    # Order panels come from an aggregate, so their keys are unique and names fixed.
    return shock_ops.shock_recovery(
        panel,
        order_src.ORDER_LOWER_IS_BETTER,
        order_src.ORDER_BASELINE_YEARS,
        order_src.ORDER_SHOCK_YEAR,
        order_src.ORDER_RECOVERY_YEAR,
        assume_unique=True,
    )


def nation_growth(spark: SparkSession, base_dir: str) -> DataFrame:
    """Year-over-year growth of each nation's order indicators."""
    return growth_ops.period_growth(order_indicator_panel(spark, base_dir))


def nation_shock_recovery(spark: SparkSession, base_dir: str) -> DataFrame:
    """1997 shock and recovery by 2000 against 1995-1996, per nation and order indicator."""
    return _order_shock(order_indicator_panel(spark, base_dir))


def nation_rank_and_scale(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nations ranked and scored per order indicator and year (one sort per cross-section)."""
    return ranking_ops.rank_and_scale(order_indicator_panel(spark, base_dir), order_src.ORDER_LOWER_IS_BETTER, "window")


def customer_growth(spark: SparkSession, base_dir: str) -> DataFrame:
    """Year-over-year growth of each customer's order indicators."""
    return growth_ops.period_growth(customer_indicator_panel(spark, base_dir))


def customer_shock_recovery(spark: SparkSession, base_dir: str) -> DataFrame:
    """1997 shock and recovery by 2000 against 1995-1996, per customer and order indicator."""
    return _order_shock(customer_indicator_panel(spark, base_dir))


def customer_rank_and_scale(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers ranked and scored per order indicator and year, without sorting a cross-section in one task."""
    return ranking_ops.rank_and_scale(customer_indicator_panel(spark, base_dir), order_src.ORDER_LOWER_IS_BETTER)


def approx_customer_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate customer ranks with exact scores per order indicator and year."""
    return ranking_ops.approx_rank_and_scale(
        customer_indicator_panel(spark, base_dir), order_src.ORDER_LOWER_IS_BETTER
    )
