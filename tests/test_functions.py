"""Test column expressions. The malformed values and documents are synthetic."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from sirenlake.functions import clock, documents, incidents, numeric, parsing
from sirenlake.schema import RESPONSE_SECONDS, string_schema
from tests.support import make_df, rows


def evaluate(spark, column_fn, inputs, input_type="string"):
    df = make_df(spark, [(value,) for value in inputs], f"value {input_type}")
    return dict(rows(df.select("value", column_fn(F.col("value")))))


def test_trim_padding_strips_spaces_and_nbsp_but_not_tabs(spark):
    expected = {
        " a b ": "a b",
        "\u00a0 a\u00a0b \u00a0": "a\u00a0b",
        "a\t ": "a\t",
        " ": "",
        None: None,
    }
    assert evaluate(spark, parsing.trim_padding, expected) == expected


def test_parse_int_rounds_half_away_from_zero(spark):
    expected = {
        **{
            "0": 0,
            "007": 7,
            " 12 ": 12,
            "+7": 7,
            "12.0": 12,
            "12.5": 13,
            "-12.5": -13,
            "1e2": 100,
        },
        **{
            "2147483647": 2147483647,
            "-2147483648": -2147483648,
            "2147483647.4": 2147483647,
        },
        **dict.fromkeys(
            ["", "abc", "12 sec", "2147483648", "2147483647.5", "1e400", "NaN", None]
        ),
    }
    assert evaluate(spark, parsing.parse_int, expected) == expected


def test_parse_time_accepts_only_complete_iso_dates_and_local_timestamps(spark):
    expected = {
        "2025-05-01T08:15:00.000": datetime(2025, 5, 1, 8, 15),
        " 2025-05-01 08:15:00 ": datetime(2025, 5, 1, 8, 15),
        "2025-05-01T08:15:00.25": datetime(2025, 5, 1, 8, 15, 0, 250000),
        "2025-05-01": datetime(2025, 5, 1),
        **dict.fromkeys(
            ["2025", "2025-05", "08:15:00", "2025-05-01T08:15:00+02:00", "n/a", ""]
        ),
        **dict.fromkeys(["2025-02-30T00:00:00.000", "05/01/2025 01:02:03 AM", None]),
    }
    assert evaluate(spark, parsing.parse_time, expected) == expected


def test_timestamp_in_dst_gap_is_not_adjusted(spark):
    dst_gap_ts = parsing.parse_time(F.lit("2025-03-09T02:30:00.500"))
    result = spark.range(1).select(
        F.hour(dst_gap_ts),
        clock.day_of_week(dst_gap_ts),
        clock.month_start(dst_gap_ts),
        clock.period_start(clock.period_index(dst_gap_ts, clock.HOUR), clock.HOUR),
        clock.seconds_between(clock.time_literal(datetime(2025, 3, 9, 4)), dst_gap_ts),
    )
    assert rows(result) == [
        (2, 0, date(2025, 3, 1), datetime(2025, 3, 9, 2), Decimal("-5399.5"))
    ]


def test_period_start_handles_extreme_timestamps(spark):
    def truncate_to_hour(timestamp):
        return clock.period_start(clock.period_index(timestamp, clock.HOUR), clock.HOUR)

    expected = {
        datetime(1, 1, 2, 0, 59, 59, 999999): datetime(1, 1, 2),
        datetime(1969, 12, 31, 23, 59, 59, 500000): datetime(1969, 12, 31, 23),
        datetime(9999, 12, 30, 23): datetime(9999, 12, 30, 23),
    }
    assert evaluate(spark, truncate_to_hour, expected, "timestamp_ntz") == expected


def test_time_window_rejects_end_before_start():
    with pytest.raises(ValueError, match="before its start"):
        clock.TimeWindow(datetime(2025, 2, 1), datetime(2025, 1, 1))


def test_two_decimals_rounds_by_binary_double_value(spark):
    expected = {
        201 / 200: 1.0,
        107 / 40: 2.68,
        57 / 200: 0.28,
        -0.125: -0.13,
        None: None,
    }
    assert evaluate(spark, numeric.two_decimals, expected, "double") == expected


def test_exact_mean_handles_duration_sum_exceeding_int64_microseconds(spark):
    start = datetime(1, 1, 1)
    end = datetime(9999, 1, 1)
    duration = clock.seconds_between(clock.time_literal(start), clock.time_literal(end))
    mean = spark.range(100_000).agg(numeric.exact_mean(duration))
    assert rows(mean) == [((end - start).total_seconds(),)]


def test_response_categories_change_at_five_and_ten_minutes(spark):
    boundary_values = [(-1,), (299,), (300,), (599,), (600,), (None,)]
    df = make_df(spark, boundary_values, f"{RESPONSE_SECONDS} int")
    labels = df.select(
        incidents.response_category(), incidents.response_category("Unknown")
    )
    assert [label for label, _ in rows(labels)] == ["Fast"] * 2 + ["Moderate"] * 2 + [
        "Slow"
    ] * 2
    assert rows(labels)[-1] == ("Slow", "Unknown")


def test_count_objects_requires_valid_json_array_of_objects(spark):
    malformed = [
        *[
            '{"a": "1"}',
            '[{"a": "1"}',
            '[{"a": "1"},]',
            '[{"a": "1"}] x',
            '[{"a": "1"}]]',
            "[],[]",
        ],
        *[
            '[{"a": "1"}, 5]',
            '[{"a": "1"}, null]',
            "[[]]",
            "[{'a': '1'}]",
            '[{"a": NaN}]',
        ],
        *['[{"a": "\\q"}]', "<html></html>", "null", "", None],
        *[
            '[{"a":"1"}]],"x":[[1]',
            '[{"a":"1"}]],"sealed":true} junk',
            '[{}]],"values":[[{}]',
        ],
        *['[{}]],"x":[[{}]', '[{}]]},"x":{"y":[[{}]', "[{}]]}} junk"],
    ]
    expected = {
        "[]": 0,
        " [\n] ": 0,
        '[{}, {"a": [1, {"b": 2}]}]': 2,
        **dict.fromkeys(malformed),
    }
    assert evaluate(spark, documents.count_objects, expected) == expected


def test_parse_objects_preserves_value_text_and_is_case_sensitive(spark):
    body = '[{"a": " x\\u00e9 ", "b": 12}, {"A": "1", "b": {"c":[true]}}, {"a": "", "b": null}]'
    parsed = documents.parse_objects(F.lit(body), string_schema("ab"))
    assert rows(spark.range(1).select(F.inline(parsed))) == [
        (" x\u00e9 ", "12"),
        (None, '{"c":[true]}'),
        ("", None),
    ]


def test_parse_records_preserves_numeric_literals_and_numbers_inside_strings(spark):
    numbers = ["12.50", "1e2", "10000000.0", "-0", "0.12345678901234567890123", "7"]
    values = {value: value for value in [*numbers, '{"c":[1.50,"2.50"]}']}
    values[r'"\": 1.50, \\"'] = '": 1.50, \\'
    body = "[" + ",".join(f'{{"a": {value}}}' for value in values) + "]"
    parsed = documents.parse_records(F.lit(body), ["a"], ["text"])
    malformed = documents.parse_records(F.lit('[{"a": 01.5}]'), ["a"], ["text"])
    assert rows(spark.range(1).select(parsed["text"], malformed)) == [
        (list(values.values()), None)
    ]
