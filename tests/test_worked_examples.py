"""Tests for reports and audits on small synthetic datasets with hand-computed results."""

import json
import math
from datetime import date, datetime, timedelta

import pytest

from sirenlake.jobs import get_all_jobs
from sirenlake.schema import INCIDENT_ID
from tests import awkward_data
from tests.support import FIRST_LOAD, record, rows, write_tables

MAY, JUNE, JULY = (date(2025, month, 1) for month in (5, 6, 7))
LOADS = [datetime(2025, month, 2) for month in (6, 7, 8)]


@pytest.fixture
def run(spark, tmp_path):
    def run_job(name, raw=(), **tables):
        lookups = {
            "call_types": awkward_data.CALL_TYPES,
            "dispositions": awkward_data.DISPOSITIONS,
        }
        data_dir = write_tables(tmp_path, raw_incidents=raw, **lookups, **tables)
        return rows(get_all_jobs()[name](spark, data_dir))

    return run_job


def calls(fields, *values, **defaults):
    """Build records with the given fields, generating a unique ID unless one is provided."""
    names = fields.split()
    overrides = (dict(zip(names, row if len(names) > 1 else [row])) for row in values)
    return [
        record(**{"id": f"n{n:04}", **defaults, **row})
        for n, row in enumerate(overrides)
    ]


def at(seconds):
    """Return the timestamp `seconds` after 2025-06-01 00:00 (a Sunday)."""
    return datetime(2025, 6, 1) + timedelta(seconds=seconds)


def text(seconds):
    return None if seconds is None else at(seconds).isoformat()


def assert_rows_equal(actual, *expected):
    def sort_key(row):
        return [str(value) for value in row if not isinstance(value, float)]

    assert sorted(actual, key=sort_key) == [
        tuple(
            pytest.approx(value) if isinstance(value, float) else value for value in row
        )
        for row in sorted(expected, key=sort_key)
    ]


def test_monthly_growth_fills_missing_months_and_separates_years(run):
    opened = ["2024-06-30"] * 2 + ["2024-07-01"] + ["2025-06-01"] * 3 + [None]
    result = run("monthly_growth_by_borough", calls("opened", *opened))
    assert len(result) == 13
    assert_rows_equal(
        [row for row in result if row[2] or row[3]],
        ("BRONX", date(2024, 6, 1), 2, None, None, None),
        ("BRONX", date(2024, 7, 1), 1, -1, -0.5, None),
        ("BRONX", date(2024, 8, 1), 0, -1, -1.0, None),
        ("BRONX", JUNE, 3, 3, None, 0.5),
    )


def test_daily_trend_requires_full_week_and_resets_year_to_date_total(run):
    opened = ["2024-12-26"] * 3 + ["2024-12-31"] * 3 + ["2025-01-01", "2025-01-02"]
    assert_rows_equal(
        sorted(run("daily_demand_trend", calls("opened", *opened)))[4:],
        ("BRONX", date(2024, 12, 30), 0, None, None, 3),
        ("BRONX", date(2024, 12, 31), 3, None, None, 6),
        ("BRONX", date(2025, 1, 1), 1, 1.0, None, 1),
        ("BRONX", date(2025, 1, 2), 1, 5 / 7, -2, 2),
    )


def test_weekday_means_divide_by_weekday_count_in_full_date_range(run):
    data = [
        ("BRONX", "2025-06-01T09:59"),
        ("BRONX", "2025-06-02"),
        ("QUEENS", "2025-06-08"),
    ]
    result = run("weekday_hour_demand", calls("borough opened", *data))
    assert len(result) == 2 * 168
    assert_rows_equal(
        [row for row in result if row[3]],
        ("BRONX", 0, 9, 1, 0.5, 0.5),
        ("BRONX", 1, 0, 1, 0.5, 1.0),
        ("QUEENS", 0, 0, 1, 1.0, 0.5),
    )


def test_spike_detection_requires_nonzero_baseline_variance(run):
    data = [("BRONX", "2025-06-01")] * 7 + [
        ("BRONX", "2025-06-29"),
        ("QUEENS", "2025-06-29"),
    ] * 5
    stddev = math.sqrt(1.75)
    assert_rows_equal(
        run("demand_spike_days", calls("borough opened", *data)),
        ("BRONX", date(2025, 6, 29), 5, 0.25, stddev, 4.75 / stddev),
    )


def test_cube_distinguishes_null_values_from_rolled_up_dimensions(run):
    data = [("2025-06-09", "100", "Y"), (None, "-20", "Y"), (None, "50", "N")]
    result = run("incident_cube", calls("opened seconds response_valid", *data))
    assert len(result) == 24
    assert_rows_equal(
        [row for row in result if row[0] in (11, 15)],
        (11, None, JUNE, None, None, 1, 1, 100.0),
        (11, None, None, None, None, 2, 1, -20.0),
        (15, None, None, None, None, 3, 2, 40.0),
    )


def test_pattern_is_reported_when_at_least_half_of_responses_are_slow(run):
    data = [("A", "600"), ("A", "599"), ("B", "1"), (None, "1")]
    assert_rows_equal(
        run("slow_response_patterns", calls("initial seconds", *data)),
        ("call=A", 2, 1, 0.5, 2.0),
        ("borough=BRONX|call=A", 2, 1, 0.5, 2.0),
    )


def test_districts_with_equal_demand_share_a_rank(run):
    data = [
        ("1", "600"),
        ("1", "599"),
        ("2", "1"),
        ("2", None),
        ("3", None),
        (None, "1"),
    ]
    assert_rows_equal(
        run("district_scorecard", calls("precinct seconds", *data)),
        ("policeprecinct", 1, 2, 2, 599.5, 0.5, 1),
        ("policeprecinct", 2, 2, 1, 1.0, 0.0, 1),
        ("policeprecinct", 3, 1, 0, None, None, 3),
    )


def test_slow_streak_ends_on_missing_or_fast_day(run):
    days = [(1, 500), (1, 700), (2, 900), (4, 900), (5, 599), (6, 900)]
    data = [(f"2025-06-0{day}", str(seconds)) for day, seconds in days]
    assert_rows_equal(
        run("slow_day_streaks", calls("opened seconds", *data, area="K")),
        ("K", JUNE, date(2025, 6, 2), 2, 3, 700.0),
    )


def test_trend_requires_distinct_days_and_correlation_requires_distinct_values(run):
    data = [
        *[("line", "2025-04-30T23:00", "90"), ("line", "2025-05-03", "120")],
        *[("flat", "2025-05-01", "7"), ("flat", "2025-05-09", "7")],
        *[("day", "2025-05-01", "1"), ("day", "2025-05-01T12:00", "9")],
    ]
    assert_rows_equal(
        run("response_trend_by_area", calls("area opened seconds", *data)),
        ("line", 2, 10.0, 100.0, 1.0),
        ("flat", 2, 0.0, 7.0, None),
        ("day", 2, None, None, None),
    )


def test_adjusted_area_response_controls_for_call_mix(run):
    data = [(area, *call) for area in "KL" for call in (("A", "100"), ("B", "400"))]
    data += [("K", "A", "100"), ("L", "B", "400"), ("K", None, "9999")]
    assert_rows_equal(
        run("adjusted_area_response", calls("area initial seconds", *data)),
        ("K", 3, 200.0, 250.0),
        ("L", 3, 300.0, 250.0),
    )


def test_top_call_types_group_by_description_and_rank_ties_equally(run):
    records = calls("final", "CUT", "GASH", "FALL", "BURN", "X", zipcode="1")
    assert_rows_equal(
        run("top_call_types_by_zipcode", records),
        ("1", "wound", 2, 1, 0.5),
        ("1", "fell", 1, 2, 0.25),
        ("1", "fell ", 1, 2, 0.25),
    )


def test_reclassification_flags_unchanged_descriptions(run):
    records = calls("final", "GASH", "GASH", "FALL", "X", None, initial="CUT")
    assert_rows_equal(
        run("call_type_reclassification", records),
        ("CUT", "GASH", 2, 0.5, True),
        ("CUT", "FALL", 1, 0.25, False),
        ("CUT", "X", 1, 0.25, None),
    )


def test_severity_changes_compare_only_single_digit_codes(run):
    data = [
        ("2", "80"),
        ("0", None),
        ("9", "1"),
        ("3", "1"),
        (" 2", "1"),
        ("٣", "1"),
        (None, "1"),
    ]
    assert_rows_equal(
        run(
            "severity_changes",
            calls("severity seconds", *data, initial_severity_level_code="3"),
        ),
        (None, 2, 1, 1, 3, 0.5, 80.0),
    )


def test_dispositions_group_by_description_and_padded_codes_are_unmatched(run):
    data = [("VOID", "BRONX"), ("05", "BKLYN"), (" 11", "QUEENS"), (None, "QUEENS")]
    assert_rows_equal(
        run("disposition_mix", calls("disposition borough", *data)),
        ("called off", 0, 1, 0, 0, 0, 1, 2, 0.5),
        (None, 0, 0, 0, 2, 0, 0, 2, 0.5),
    )


def test_drift_compares_adjacent_months_and_breaks_ties_by_code(run):
    data = [("05", "A"), ("06", "A"), ("06", "C"), ("06", "B"), ("08", "A")]
    assert_rows_equal(
        run(
            "call_mix_drift",
            calls("opened final", *((f"2025-{m}-09", c) for m, c in data)),
        ),
        ("BRONX", JUNE, 2 / 3, "B", 1 / 3),
    )


def test_percentiles_use_linear_interpolation(run):
    assert_rows_equal(
        run("response_percentiles", calls("seconds", "100", "100", "500", "600", None)),
        ("BRONX", None, 4, 300.0, 570.0, 597.0, 0.75),
    )


def test_target_compliance_requires_conclusive_confidence_interval(run):
    data = (
        [("2025-05-01", "599")] * 35
        + [("2025-06-01", "599")] * 34
        + [("2025-07-01", "600")]
    )
    assert_rows_equal(
        run("response_target_compliance", calls("opened seconds", *data, severity="3")),
        ("BRONX", MAY, 35, 35, 1.0, 35 / 38.8416, 1.0, "met"),
        ("BRONX", JUNE, 34, 34, 1.0, 34 / 37.8416, 1.0, "unclear"),
        ("BRONX", JULY, 1, 0, 0.0, 0.0, 3.8416 / 4.8416, "missed"),
    )


def test_lifecycle_phases_do_not_span_missing_timestamps(run):
    assigned = map(text, [0, 0.5, 10, 29.5, -1, None])
    assert_rows_equal(
        run(
            "lifecycle_phase_times",
            calls("assigned", *assigned, opened=text(0), closed=text(99)),
        ),
        ("BRONX", "dispatch", 4, 1, 10.0, 5.25, 29.5),
    )


def test_only_uppercase_y_sets_a_flag(run):
    data = [("Y", "900"), ("y", "200"), (None, "100")]
    other_flags = ("reopen", "special_event", "standby", "transfer")
    assert_rows_equal(
        run("flag_response_effect", calls("held_indicator seconds", *data)),
        ("BRONX", "held_indicator", 1, 2, 900.0, 150.0, 750.0),
        *(
            ("BRONX", f"{flag}_indicator", 0, 3, None, 400.0, None)
            for flag in other_flags
        ),
    )


def test_slowest_responses_break_ties_by_id_with_nulls_last(run):
    data = [(None, "5"), *((str(n), "5") for n in range(2, 11)), ("z", "6")]
    result = run(
        "slowest_responses", calls("id seconds", *data, opened=text(0), final="CUT")
    )
    assert sorted(result) == [
        ("BRONX", JUNE, rank, id, 6 if id == "z" else 5, None, "wound")
        for rank, id in enumerate(["z", "10", *"23456789"], start=1)
    ]


def test_response_exactly_at_threshold_is_not_an_outlier(run):
    assert_rows_equal(
        run("response_outliers", calls("seconds", "69", "100", "105", "110", "140")),
        ("n0000", None, 69, 100.0, 110.0, "low"),
    )


def test_incident_closed_without_arrival_is_censored(run):
    end_offsets = [(59, 999), (None, 0), (60, None), (None, 200), (-1, 5), (None, None)]
    records = calls(
        "on_scene closed", *(map(text, pair) for pair in end_offsets), opened=text(0)
    )
    assert_rows_equal(
        run("time_to_scene_curve", records),
        (None, 0, 4, 1, 1, 0.75),
        (None, 1, 2, 1, 0, 0.375),
        (None, 3, 1, 0, 1, 0.375),
    )


def test_borough_imputation_breaks_ties_alphabetically(run):
    data = [
        ("1", None),
        (None, "unknown"),
        ("1", "QUEENS"),
        ("1", "BRONX"),
        ("1", "BKLYN"),
    ]
    assert_rows_equal(
        run(
            "recover_unknown_boroughs", calls("zipcode borough", *data, (None, "BRONX"))
        ),
        ("n0000", "1", "BRONX", 2, 0.5),
        ("n0001", None, None, 0, None),
    )


def test_zipcode_links_to_precinct_with_at_least_ten_percent_of_its_incidents(run):
    data = [("00001", "1")] * 9 + [("00003", "3")] * 10
    data += [(zipcode, "2") for zipcode in ("00001", "00002", "00003", "4")]
    assert_rows_equal(
        run("reporting_regions", calls("zipcode precinct", *data)),
        ("00001", "00001", 2, 2, 11),
        ("00002", "00001", 2, 2, 11),
        ("00003", "00003", 1, 1, 11),
    )


def test_unique_id_check_distinguishes_null_from_empty_and_ignores_load_metadata(run):
    data = [("1", None, "a"), (" 1", None, "b"), ("1 ", "", "b"), ("1\t", None, "a")]
    data += [("", None, "a"), (None, None, "a")] * 2
    assert_rows_equal(
        run("check_unique_ids", calls("id area run_id", *data)),
        ("1", 3, 2, 2),
        ("", 2, 1, 1),
    )


def test_staging_normalizes_some_invalid_boroughs_and_drops_others(run):
    assert_rows_equal(
        run(
            "check_accepted_boroughs",
            calls("borough", "bronx", "UNKNOWN", " ", None, "QUEENS"),
        ),
        *(("raw", borough, 1) for borough in ("bronx", "UNKNOWN", " ")),
        ("staged", "", 1),
    )


def test_unmatched_code_is_fixable_if_normalized_code_is_in_lookup(run):
    data = [("cut", " 11"), ("X", ""), ("", None), (None, "11")]
    assert_rows_equal(
        run("check_unmatched_codes", calls("final disposition", *data)),
        ("final_call_type", "cut", 1, True),
        ("final_call_type", "X", 1, False),
        ("incident_disposition_code", " 11", 1, True),
        ("incident_disposition_code", "", 1, False),
    )


def test_timeline_check_allows_one_second_tolerance(run):
    data = [(text(10), "11", None), (text(10.5), "9", None), (text(30), None, text(-5))]
    assert_rows_equal(
        run(
            "check_timelines", calls("assigned dispatch closed", *data, opened=text(0))
        ),
        ("n0001", "dispatch", -1.5),
        ("n0002", "out_of_order", 35.0),
    )


def test_column_conflict_is_detected_when_only_middle_version_differs(run):
    tied_versions = [("1", "BRONX", "K"), ("2", "QUEENS", None), ("3", "BRONX", "K")]
    records = calls("seconds borough area", *tied_versions, id="tie", closed=text(9))
    records += [record("tie", zipcode="older"), record("same"), record("same")]
    assert run("check_tied_versions", records) == [
        ("tie", 3, "incident_response_seconds_qy,borough,incident_dispatch_area")
    ]


def test_silent_periods_include_short_gaps_and_time_range_boundaries(run):
    data = [("BRONX", text(50 * n)) for n in range(21)] + [("QUEENS", text(300))] * 2
    missing_boroughs = ("BROOKLYN", "MANHATTAN", "RICHMOND / STATEN ISLAND")
    assert_rows_equal(
        run("check_silent_periods", calls("borough opened", *data)),
        *(("BRONX", n + 1, at(50 * n), at(50 * n + 50), 50.0) for n in range(10)),
        ("QUEENS", 1, at(300), at(1000), 700.0),
        ("QUEENS", 2, at(0), at(300), 300.0),
        *((borough, 1, at(0), at(1000), 1000.0) for borough in missing_boroughs),
    )


def test_page_overlap_counts_only_ids_on_multiple_pages(run):
    pages = [["a", "a", "b", None], [" b", None], [], ["a"]]
    bodies = [json.dumps([{INCIDENT_ID: id} for id in page]) for page in pages]
    responses = [
        (n, 1, 4 * n, 4, 1, FIRST_LOAD, 200, body) for n, body in enumerate(bodies)
    ]
    assert run("check_page_overlap", api_pages=responses) == [(1, 6, 2, 1)]


def test_column_profile_counts_blanks_as_unparseable(run):
    records = calls("precinct", "7", "7", " 7", " ", "\U0001f691" * 3, None)
    profile = {
        name: tuple(counts) for name, *counts in run("raw_column_profile", records)
    }
    assert len(profile) == 31
    assert profile["policeprecinct"] == (1, 1, 4, 3, 2)
    assert profile["zipcode"] == (6, 0, 0, None, None)


def test_change_feed_ignores_differences_removed_by_cleaning(run):
    opened = "2025-11-01"
    old = calls("id", "gone", "same", "other", opened=opened) + [
        record("early", opened=text(0))
    ]
    new = [
        ("same", " bronx", None),
        ("other", "QUEENS", text(0)),
        ("new", "BRONX", None),
    ]
    repulled = calls("id borough closed", *new, opened=opened)
    assert_rows_equal(
        run("repull_change_feed", old, repulled_incidents=repulled),
        ("gone", "removed", None, None, None),
        ("new", "added", None, None, None),
        ("other", "changed", "incident_close_datetime,borough", None, at(0)),
    )


def test_later_load_moves_incident_to_another_month(run):
    data = [
        ("1", "2025-05-09", LOADS[0]),
        ("1", "2025-06-09", LOADS[1]),
        ("2", None, LOADS[2]),
    ]
    assert_rows_equal(
        run("monthly_counts_as_of_load", calls("id opened loaded", *data)),
        (LOADS[0], MAY, 1, 1),
        (LOADS[1], MAY, 0, -1),
        (LOADS[1], JUNE, 1, 1),
        (LOADS[2], JUNE, 1, 0),
        (LOADS[2], None, 1, 1),
    )


def test_incident_is_late_if_opened_before_previous_load(run):
    second_load = [
        ("1", text(0)),
        ("2", "2025-06-01T23:59"),
        ("2", "2025-07-01"),
        ("3", "2025-06-02"),
    ]
    records = calls("id opened", *second_load, (None, None), loaded=LOADS[1])
    records.append(record("1", loaded=LOADS[0]))
    assert_rows_equal(
        run("load_lateness", records),
        (LOADS[0], 1, 1, 0, 0, None),
        (LOADS[1], 5, 2, 1, 1, 31),
    )


def test_revision_lag_is_measured_from_first_load(run):
    versions = zip([None, text(1), text(2)], ["K", "K", None], LOADS)
    assert_rows_equal(
        run("field_revision_rates", calls("closed area loaded", *versions, id="1")),
        ("incident_close_datetime", 1, 0, 1, 45.5, 61),
        ("incident_dispatch_area", 0, 1, 0, 61.0, 61),
    )


def test_open_load_counts_concurrent_incidents_with_exclusive_bounds(run):
    intervals = [
        (0, 10, "100", "N"),
        (0, 5, "300", "N"),
        (5, None, "700", "Y"),
        (10, 20, "200", "y"),
    ]
    data = [(text(opened), text(closed), *rest) for opened, closed, *rest in intervals]
    records = calls("opened closed seconds held_indicator", *data, area="K")
    assert_rows_equal(
        run("response_by_open_load", records),
        ("BRONX", 0, 3, 200.0, 0.0),
        ("BRONX", 1, 1, 700.0, 1.0),
    )


def test_crew_requirement_covers_every_hour_and_is_not_diluted_by_outlier_year(run):
    data = [
        ("K", "2025-06-01T09:00", "2025-06-01T09:30"),
        ("L", "2025-06-08T01:00", "2025-06-08T01:30"),
        ("L", "2015-06-01T00:00", "2015-06-01T01:00"),
    ]
    result = run("crew_requirement", calls("area assigned closed", *data))
    assert len(result) == 2 * 168
    assert_rows_equal(
        [row for row in result if row[3:] != (0, 0)],
        ("K", 0, 9, 0.25, 2),
        ("L", 0, 1, 0.25, 2),
        ("L", 1, 0, 1.0, 3),
    )


def test_calls_link_by_zipcode_or_precinct_within_ten_minutes(run):
    events = [
        (0, "1", None),
        (600, "1", "7"),
        (1200, "2", "7"),
        (1801, "2", "7"),
        (5, "3", None),
    ]
    data = [(text(seconds), *location) for seconds, *location in events]
    assert_rows_equal(
        run(
            "linked_call_clusters", calls("opened zipcode precinct", *data, initial="A")
        ),
        *((f"n000{n}", "n0000", 3, at(0), at(1200)) for n in range(3)),
    )


def test_hot_spot_threshold_is_one_per_thousand_incidents(run):
    assert_rows_equal(
        run(
            "approx_hot_spots", calls("zipcode", *"1" * 2996, *"2223", None, final="A")
        ),
        ("1", "A", 2996, 3000),
        ("2", "A", 3, 3000),
    )


def test_failure_reasons_are_reported_until_pagination_stops(run):
    attempts = [
        (0, 1, 429, '{"message": "slow", "message": "slow down"}'),
        (0, 2, 200, "[{}]"),
        (0, 3, 503, "after the answer"),
        (1, 1, None, None),
        (1, 2, 200, '{"message": 5}'),
        (1, 3, 200, '{"message": "cut"} off'),
        (1, 4, 503, "beyond the budget"),
        (2, 1, 503, "beyond the stop"),
    ]
    responses = [
        (n, 1, r[0], 1, r[1], FIRST_LOAD, *r[2:]) for n, r in enumerate(attempts)
    ]
    assert sorted(run("ingest_failure_reasons", api_pages=responses)) == [
        (0, 1, 0, 1, 429, "http_error", "slow down", False),
        (3, 1, 1, 1, None, "no_response", None, True),
        (4, 1, 1, 2, 200, "bad_body", attempts[4][3], True),
        (5, 1, 1, 3, 200, "bad_body", attempts[5][3], True),
    ]


def test_schema_inference_preserves_undeclared_keys_with_any_name(run):
    keys = ["Borough", "run_id", "record_no", "a.b c", "a_b_c", "", "é"]
    json_prefix = json.dumps(
        {"incident_datetime": "2025-06-01", **{key: key for key in keys}}
    )[:-1]
    body = f'[{json_prefix}, "n": 1, "n": 1.50}}, {{"incident_datetime": "2025-06-02", "n": null}}]'
    assert_rows_equal(
        run(
            "ingest_inferred_schema", api_pages=[(0, 1, 0, 2, 1, FIRST_LOAD, 200, body)]
        ),
        *((None, "2025-06-01", key, key) for key in keys),
        (None, "2025-06-01", "n", "1.50"),
        (None, "2025-06-02", None, None),
    )


def test_load_retraction_removes_restores_or_changes_incidents(run):
    existing_records = calls("id", "restored", "changed", "copy", "untouched")
    bad_data = [
        ("removed", "BRONX", None),
        ("restored", None, text(0)),
        ("changed", "X", text(0)),
    ]
    bad_data += [(" copy", "BRONX", None), *[(None, "UNKNOWN", None)] * 2]
    bad_records = calls(
        "id borough closed", *bad_data, run_id="bad", loaded=datetime(2025, 12, 31, 23)
    )
    assert_rows_equal(
        run("retract_load", existing_records + bad_records),
        ("removed", 1, 0, "removed", None, None, None),
        ("restored", 1, 1, "restored", None, "BRONX", None),
        ("changed", 1, 1, "changed", None, "BRONX", None),
        ("copy", 1, 1, "unchanged", None, "BRONX", None),
        (None, 2, 0, "unchanged", None, None, None),
    )


def test_star_schema_refresh_retains_unreferenced_dimension_members(run):
    first_load = [
        record("1", opened="2025-06-01", final="X", initial="Y", disposition="11")
    ]
    repulled = [
        record("1", opened="2025-06-02", zipcode="7"),
        record("2", opened="2025-06-04", final="CUT"),
    ]
    result = run("publish_star_schema", first_load, repulled_incidents=repulled)
    assert len({(row[0], row[3]) for row in result}) == len(result)
    assert_rows_equal(
        [(*row[:3], *row[4:]) for row in result],
        ("date", None, None, 1, 0),
        ("date", "2025-06-01", None, 1, 0),
        *(
            ("date", f"2025-06-0{day}", None, 2, facts)
            for day, facts in ((2, 1), (3, 0), (4, 1))
        ),
        ("place", None, "BRONX", 1, 1),
        ("place", "7", "BRONX", 2, 1),
        *(
            ("call_type", *entry, 1, int(entry[0] == "CUT"))
            for entry in awkward_data.CALL_TYPES
        ),
        *(("call_type", code, None, 1, int(code is None)) for code in ("X", "Y", None)),
        *(
            ("disposition", *row, 1, 2 * (row[0] is None))
            for row in awkward_data.DISPOSITIONS
        ),
    )
