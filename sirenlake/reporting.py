"""Publish reports and models from persisted staged incidents.

A standalone job spends most of its time staging raw records. This module skips that step: each
report scans only the columns it needs from the stored incidents, and reports run concurrently.
"""

from collections.abc import Callable, Iterable
from functools import partial

from pyspark.sql import DataFrame

from sirenlake.models import anomalies, call_outcomes, forecast, retyping, rhythms
from sirenlake.plans import audits
from sirenlake.plans.seeds import CODE_TABLES
from sirenlake.reports import (
    areas,
    cubes,
    demand,
    duplicate_calls,
    estimates,
    geography,
    response_times,
    triage,
    workload,
)
from sirenlake.session import run_concurrently
from sirenlake.sources.code_lists import CodeLists
from sirenlake.storage.warehouse import Warehouse

# Each report has the same name and output as the job that computes it from raw records.
_INCIDENT_REPORTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "adjusted_area_response": areas.case_mix_adjustment,
    "approx_hot_spots": estimates.hot_spots,
    "approx_response_percentiles": estimates.estimated_percentiles,
    "call_mix_drift": triage.mix_drift,
    "check_silent_periods": audits.longest_silences,
    "check_timelines": audits.broken_timelines,
    "cluster_zipcode_rhythms": rhythms.rhythm_clusters,
    "crew_requirement": workload.crews_needed,
    "daily_demand_trend": demand.daily_trend,
    "demand_spike_days": demand.spike_days,
    "district_scorecard": areas.scorecard,
    "flag_response_effect": response_times.flag_effects,
    "hourly_crew_load": workload.crew_load,
    "incident_cube": cubes.dashboard_cube,
    "lifecycle_phase_times": response_times.phase_times,
    "linked_call_clusters": duplicate_calls.call_clusters,
    "monthly_growth_by_borough": demand.monthly_growth,
    "peak_open_incidents": workload.open_peaks,
    "repeat_calls": duplicate_calls.repeats,
    "reporting_regions": geography.regions,
    "response_by_open_load": workload.responses_by_load,
    "response_outliers": response_times.outliers_by_call_type,
    "response_percentiles": response_times.percentiles_by_severity,
    "response_target_compliance": response_times.target_compliance,
    "response_trend_by_area": areas.trend_lines,
    "review_sample": estimates.case_sample,
    "severity_changes": triage.severity_shifts,
    "slow_day_streaks": areas.slow_streaks,
    "slow_response_patterns": cubes.slow_patterns,
    "time_to_scene_curve": response_times.waiting_curve,
    "weekday_hour_demand": demand.weekly_rhythm,
}
_CODE_LIST_REPORTS: dict[str, Callable[[DataFrame, CodeLists], DataFrame]] = {
    "call_type_reclassification": triage.reclassifications,
    "check_unmatched_codes": audits.unmatched_codes,
    "disposition_mix": triage.outcomes_by_borough,
    "slowest_responses": response_times.slowest_per_month,
    "top_call_types_by_zipcode": triage.commonest_call_types,
}
_MODEL_REPORTS: dict[str, Callable[[Warehouse, DataFrame], DataFrame]] = {
    "forecast_daily_demand": forecast.backtest_forecast,
    "predict_final_call_type": retyping.backtest_retyping,
    "predict_hospital_transport": call_outcomes.backtest_transport,
    "predict_response_seconds": call_outcomes.backtest_response_seconds,
    "score_unusual_incidents": anomalies.audit_list,
}

REPORTS = tuple(sorted({*_INCIDENT_REPORTS, *_CODE_LIST_REPORTS, *_MODEL_REPORTS}))


def report(warehouse: Warehouse, incidents: DataFrame, name: str) -> DataFrame:
    """Compute one of the ``REPORTS`` from staged ``incidents``, using the warehouse's code lists."""
    if name in _INCIDENT_REPORTS:
        return _INCIDENT_REPORTS[name](incidents)
    if name in _CODE_LIST_REPORTS:
        return _CODE_LIST_REPORTS[name](
            incidents, CodeLists(*map(warehouse.read, CODE_TABLES))
        )
    if name in _MODEL_REPORTS:
        return _MODEL_REPORTS[name](warehouse, incidents)
    raise ValueError(f"there is no report {name!r}")


def publish_reports(
    warehouse: Warehouse, incidents: DataFrame, names: Iterable[str] = REPORTS
) -> dict[str, DataFrame]:
    """Replace the table of each named report. A failed report does not block the others."""

    def publish(name: str) -> tuple[str, DataFrame]:
        return name, warehouse.replace(name, report(warehouse, incidents, name))

    return dict(
        run_concurrently(
            warehouse.spark, *(partial(publish, n) for n in sorted(set(names)))
        )
    )
