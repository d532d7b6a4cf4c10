"""Tests for staging, enrichment, marts and data tests on 11 records with hand-computed results."""

import random
from collections import Counter
from datetime import datetime

import pytest

from sirenlake.operators import checks
from sirenlake.plans import marts
from sirenlake.plans.enrichment import enrich, with_derived_fields
from sirenlake.plans.staging import columns_through, stage
from sirenlake.plans.validation import incident_tests, validate, violations
from sirenlake.schema import (
    CALL_TYPE_SCHEMA,
    DISPOSITION_SCHEMA,
    INCIDENT_ID,
    STAGED_COLUMNS,
)
from sirenlake.sources.code_lists import CodeLists
from tests import awkward_data
from tests.support import row_multiset, make_df, record, rows, staged

# Fields: ID, opened, assigned, closed (all in 2025), borough, initial and final type, disposition,
# dispatch and response seconds, and the flags for valid dispatch, valid response, special event.
WORKED_EXAMPLE = [
    "i1|05-04T10:00|05-04T10:01|05-04T10:30|BRONX|X1|X1|10|60|700|YYN",
    " i1 |05-04T10:00|05-04T10:01|05-04T11:00| bronx| X1|Y1|10|10|299|YYN",
    "i2|05-05T08:00|05-05T08:01||BRONX|X2|Y2|10|99|100|YYN",
    "i2|05-05T08:00|05-05T08:02||BRONX|X2|Y2|VOID|21|300|YYY",
    "i3|05-10T23:50||05-11T00:10|QUEENS|Z1|Z2||30|599|YYY",
    "i4|06-01T12:00|06-01T12:01|06-01T12:40|QUEENS|NO|Z1| 10|40|600|YNN",
    "i5|08-02T01:00||08-02T01:10|BROOKLYN||X1|10|0|abc|YYy",
    "i6|06-02T09:00||06-02T09:10|MANHATTAN|X1|X1|10|5|50|YYN",
    "i6|06-02T09:00||06-02T09:20|unknown|X1|X1|10|5|50|YYN",
    "i7|06-02T09:00||06-02T09:20||X1|X1|10|5|50|YYN",
    "i8|n/a||08-03T05:00|MANHATTAN|X1|X1|10|5|50|NYN",
]
CALL_TYPES = dict(X1="alpha", X2="alpha", Y1="beta", Y2="beta", Z1="gamma", Z2="gamma ")
DISPOSITIONS = [("10", "done"), ("VOID", "voided"), (None, None)]

EXPECTED_MARTS = {
    "mart_open_to_close": [(-1950.0,)],
    "mart_avg_response_time": [
        ("BROOKLYN", 0, None),
        ("BRONX", 15.5, 299.5),
        ("QUEENS", 30, 599),
    ],
    "mart_incident_dow": [
        *[("QUEENS", "0", 1), ("QUEENS", "6", 1), ("MANHATTAN", None, 1)],
        *[("BROOKLYN", "6", 1), ("BRONX", "0", 1), ("BRONX", "1", 1)],
    ],
    "mart_growth_mom": [
        (5, 3, None, None),
        (6, 1, -2, -2 / 3),
        (8, 1, 0, 0),
        (None, 1, 0, 0),
    ],
    "mart_rank_boroughs": [
        *[("BRONX", 2, 1), ("QUEENS", 2, 1)],
        *[("BROOKLYN", 1, 3), ("MANHATTAN", 1, 3)],
    ],
    "mart_response_category": [
        *[("BRONX", "Fast", 1), ("BRONX", "Moderate", 1), ("BROOKLYN", "Slow", 1)],
        *[("MANHATTAN", "Fast", 1), ("QUEENS", "Moderate", 1), ("QUEENS", "Slow", 1)],
    ],
    "mart_special_events": [("BRONX", 1), ("QUEENS", 1)],
    "mart_final_call_types": [("alpha", 2), ("beta", 2), ("gamma", 1), ("gamma ", 1)],
    "mart_initial_call_types": [("alpha", 3), (None, 2), ("gamma", 1)],
}
UNSORTED_MARTS = {"mart_growth_mom", "mart_rank_boroughs"}


def parse_example_record(line):
    values = [value or None for value in line.split("|")]
    incident_id, opened, assigned, closed, borough = values[:5]
    initial, final, disposition, dispatch, seconds, flags = values[5:]
    timestamps = {"opened": opened, "assigned": assigned, "closed": closed}
    return record(
        incident_id,
        **{name: time and f"2025-{time}:00.000" for name, time in timestamps.items()},
        **dict(zip(("dispatch_valid", "response_valid", "special"), flags)),
        borough=borough,
        initial=initial,
        final=final,
        disposition=disposition,
        dispatch=dispatch,
        seconds=seconds,
    )


@pytest.fixture(scope="module")
def raw(spark):
    return make_df(spark, [parse_example_record(line) for line in WORKED_EXAMPLE])


@pytest.fixture(scope="module")
def enriched(spark, raw):
    call_types = make_df(spark, list(CALL_TYPES.items()), CALL_TYPE_SCHEMA)
    return enrich(
        stage(raw),
        CodeLists(call_types, make_df(spark, DISPOSITIONS, DISPOSITION_SCHEMA)),
    )


def test_enrichment_returns_one_row_per_staged_incident(enriched):
    assert enriched.columns[:31] == list(STAGED_COLUMNS) and len(enriched.columns) == 39
    assert sorted(
        rows(enriched, INCIDENT_ID, "disposition_desc", "hour_of_incident")
    ) == [
        *[("i1", "done", 10), ("i2", "voided", 8), ("i3", None, 23)],
        *[("i4", None, 12), ("i5", "done", 1), ("i8", "done", None)],
    ]


@pytest.mark.parametrize("name", marts.MARTS)
def test_mart_matches_expected_rows_and_order(enriched, name):
    container = Counter if name in UNSORTED_MARTS else list
    assert container(rows(marts.MARTS[name].build(enriched))) == container(
        EXPECTED_MARTS[name]
    )


def test_published_marts_preserve_sort_order(spark, sample_dir):
    by_type = marts.mart_final_call_types(spark, sample_dir)
    totals = rows(spark.table("mart_final_call_types"), "total_incidents")
    assert totals == sorted(totals, reverse=True) == rows(by_type, "total_incidents")
    by_weekday = rows(
        marts.mart_incident_dow(spark, sample_dir), "total_incidents", "borough"
    )
    assert by_weekday == sorted(
        sorted(by_weekday, reverse=True), key=lambda row: row[0]
    )


def test_mean_response_times_sort_nulls_last_and_break_ties_by_slower_response(spark):
    incidents = staged(
        spark,
        [
            record("1", borough="A", seconds="1"),
            record("2", borough="B", dispatch="5"),
            record("3", borough="C", dispatch="5", seconds="1"),
            record("4", borough="D", dispatch="5", seconds="2"),
        ],
    )
    assert rows(marts.mean_response_times(incidents), "borough") == [
        ("D",),
        ("C",),
        ("B",),
        ("A",),
    ]


def test_open_to_close_can_be_reported_as_duration(enriched):
    assert rows(marts.open_to_close(enriched, as_duration=True)) == [(1950.0,)]


def test_growth_aggregates_across_years_by_default(spark):
    incidents = with_derived_fields(
        staged(
            spark, [record("1", opened="2024-05-01"), record("2", opened="2025-05-01")]
        )
    )
    assert rows(marts.growth(incidents)) == [(5, 2, None, None)]
    by_year = marts.growth(incidents, ("year_of_incident", "month_of_incident"))
    assert sorted(rows(by_year)) == [(2024, 5, 1, None, None), (2025, 5, 1, 0, 0)]


def test_null_ids_deduplicate_to_one_row_and_fail_not_null_check(spark):
    incidents = with_derived_fields(
        staged(spark, [record(None), record(None, seconds="5")])
    )
    assert rows(marts.borough_ranking(incidents)) == [("BRONX", 1, 1)]
    assert rows(marts.growth(incidents)) == [(None, 0, None, None)]
    assert ("not_null_id", 1, 1, False) in rows(validate(incidents))


def test_deduplication_breaks_timestamp_ties_by_remaining_columns_descending(spark):
    versions = [
        record("1", final="B"),
        record("1", final="\u00e9"),
        record("1", zipcode="99999"),
    ]
    assert rows(staged(spark, versions), "final_call_type") == [("\u00e9",)]


def test_staging_is_invariant_to_row_order_partitioning_and_duplicates(spark):
    records = awkward_data.records(random.Random(1), range(200))
    expected = row_multiset(staged(spark, records))
    assert (
        row_multiset(stage(make_df(spark, records[::-1] * 2).repartition(7)))
        == expected
    )


@pytest.mark.parametrize("last", ["final_call_type", "borough", "zipcode"])
def test_pruning_trailing_columns_does_not_change_remaining_columns(spark, last):
    raw_df = make_df(spark, awkward_data.records(random.Random(2), range(200)))
    assert row_multiset(stage(raw_df, through=last)) == row_multiset(
        stage(raw_df), *columns_through(last)
    )


def test_data_tests_pass_after_staging_and_fail_before(raw):
    checks.require_passing(stage(raw), incident_tests())
    assert rows(validate(raw)) == [
        ("unique_id", 2, 4, False),
        ("not_null_id", 0, 0, True),
        ("accepted_borough", 2, 2, False),
    ]
    assert {name: sorted(rows(df)) for name, df in violations(raw).items()} == {
        "unique_id": [("i2", 2), ("i6", 2)],
        "not_null_id": [],
        "accepted_borough": [(" bronx", 1), ("unknown", 1)],
    }
    with pytest.raises(checks.DataTestError, match="unique_id: 2 failures"):
        checks.require_passing(raw, incident_tests())


def test_staging_handles_edge_case_numeric_and_timestamp_strings(spark):
    numbers = {
        **dict.fromkeys(
            ["1e-999999999", "-1e-9999999", "0e999999999", ".49", "1e-99999999999"], 0
        ),
        **dict.fromkeys(
            ["1e999999999", "\u0663", "\uff11\uff12", "1.\u0663", "1d", "0x1p3", "."]
        ),
        **{
            "5e-1": 1,
            f"1{'0' * 400}e-399": 10,
            "12.49999999999999999999": 12,
            " 7. ": 7,
        },
    }
    timestamps = {
        "  2025-5-1T08:15:00.000": None,
        "2025-5-1T08:15:00.000": None,
        "  2025-05-01T08:15:00.000 ": datetime(2025, 5, 1, 8, 15),
    }
    records = [
        record(f"<{text}>", precinct=text, opened=text)
        for text in [*numbers, *timestamps]
    ]
    result = rows(
        staged(spark, records), INCIDENT_ID, "policeprecinct", "incident_datetime"
    )
    assert set(result) == {
        (f"<{t}>", numbers.get(t), timestamps.get(t)) for t in [*numbers, *timestamps]
    }
