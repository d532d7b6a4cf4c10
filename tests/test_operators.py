"""Test the generic operators against brute-force reference implementations."""

import math
import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from sirenlake.operators.bloom import BloomFilter
from sirenlake.operators.components import connected_components
from sirenlake.operators.intervals import compute_daily_peaks, compute_hourly_coverage
from sirenlake.operators.quantiles import exact_quantiles, build_histogram
from sirenlake.operators.sampling import stratified_sample
from sirenlake.operators.series import (
    compute_block_offsets,
    explode_range,
    with_running_total,
)
from sirenlake.operators.sessions import (
    find_predecessors_within_gap,
    label_sessions,
    split_overlapping_blocks,
)
from sirenlake.session import settings
from tests.support import row_multiset, make_df, rows

START = datetime(2025, 3, 8)
HOUR = timedelta(hours=1)


def test_quantiles_match_numpy_across_block_boundaries(spark):
    rng = random.Random(0)
    groups = {
        "wide": [rng.randint(-(2**31), 2**31 - 1) for _ in range(200)],
        "tied": [rng.randint(-9, 9) for _ in range(301)],
        "pair": [-1000, 1000],
        None: [7],
    }
    values = [(key, value) for key, group in groups.items() for value in [*group, None]]
    quantiles = {"least": 0.0, "third": 1 / 3, "median": 0.5, "tail": 0.99, "most": 1.0}
    histogram_df = build_histogram(
        make_df(spark, values, "key string, n int"), ["key"], "n"
    )
    result = {
        key: rest
        for key, *rest in rows(exact_quantiles(histogram_df, ["key"], quantiles, 4))
    }
    assert result.keys() == groups.keys()
    for key, group in groups.items():
        assert result[key] == pytest.approx(
            np.quantile(group, list(quantiles.values())).tolist()
        )


def test_running_totals_span_blocks_and_include_ties(spark):
    rng = random.Random(1)
    keys = ["a", None]
    values = [
        (rng.choice(keys), rng.randrange(50), rng.randint(-3, 3)) for _ in range(200)
    ]
    df = make_df(spark, values, "key string, at int, n int")
    blocked_df = df.withColumn("block", F.expr("at div 7"))
    offsets = compute_block_offsets(blocked_df, ["key"], "block", F.col("n"))
    result_df = with_running_total(blocked_df, offsets, ["at"], F.col("n"), "total")
    assert row_multiset(result_df, "key", "at", "total") == Counter(
        (key, at, sum(n for k, t, n in values if k == key and t <= at))
        for key, at, _ in values
    )


def test_explode_range_returns_all_values_across_chunks(spark):
    exploded_df = explode_range(spark.range(1), "n", F.lit(-5), F.lit(25_000))
    assert sorted(n for (n,) in rows(exploded_df, "n")) == list(range(-5, 25_001))


@pytest.fixture(scope="module")
def spans():
    rng = random.Random(2)
    starts = [START + 0.5 * HOUR * rng.randrange(300) for _ in range(120)]
    durations = [-1, 0, 0.25, 0.5, 1, 2, 24, 400]
    intervals = [
        (rng.choice(["a", None]), t, t + HOUR * rng.choice(durations)) for t in starts
    ]
    return intervals + [
        ("apart", START + a * HOUR, START + b * HOUR) for a, b in [(0, 24), (99, 100)]
    ]


def make_spans_df(spark, spans):
    incomplete = [("a", START, None), ("a", None, START)]
    return make_df(
        spark, spans + incomplete, "key string, begin timestamp_ntz, end timestamp_ntz"
    )


def test_daily_peaks_match_brute_force_quarter_hour_counts(spark, spans):
    counts = defaultdict(list)
    for ts in (START + 0.25 * HOUR * step for step in range(2400)):
        for key in ("a", "apart", None):
            active_count = sum(
                k == key and begin <= ts < end for k, begin, end in spans
            )
            counts[key, ts.date()].append((active_count, ts))
    peaks = {
        group: max(samples, key=lambda pair: pair[0])
        for group, samples in counts.items()
    }
    expected = [
        (*group, *peak, counts[group][0][0]) for group, peak in peaks.items() if peak[0]
    ]
    assert row_multiset(
        compute_daily_peaks(make_spans_df(spark, spans), ["key"], "begin", "end")
    ) == Counter(expected)


def test_hourly_coverage_matches_brute_force_overlaps(spark, spans):
    overlaps = defaultdict(list)
    for hour in (START + HOUR * step for step in range(600)):
        for key, begin, end in spans:
            seconds = (min(end, hour + HOUR) - max(begin, hour)).total_seconds()
            if seconds > 0:
                overlaps[key, hour].append(seconds)
    expected = Counter(
        (*group, len(durations), sum(durations))
        for group, durations in overlaps.items()
    )
    assert (
        row_multiset(
            compute_hourly_coverage(
                make_spans_df(spark, spans), ["key"], "begin", "end"
            )
        )
        == expected
    )


@pytest.fixture
def many_blocks(spark):
    """Disable AQE partition coalescing so that small test blocks are not merged into one."""
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


def test_predecessors_are_found_across_block_boundaries(spark, many_blocks):
    rng = random.Random(3)
    timestamps = [START + timedelta(seconds=5 * rng.randrange(600)) for _ in range(300)]
    events = sorted((ts, str(n)) for n, ts in enumerate(timestamps))
    events_df = make_df(spark, events, "t timestamp_ntz, id string").withColumn(
        "key", F.lit("k")
    )
    gaps = [
        (b, a, (ts - prev_ts).total_seconds())
        for (prev_ts, a), (ts, b) in pairwise(events)
    ]
    result_df = find_predecessors_within_gap(
        events_df, ["key"], "t", "id", gap_seconds=10
    )
    assert row_multiset(result_df, "id", "previous_id", "gap_seconds") == Counter(
        g for g in gaps if g[2] <= 10
    )


def test_events_with_same_key_and_timestamp_are_split_and_keep_predecessors(
    spark, many_blocks
):
    event_ids = sorted(map(str, range(2000)))
    skewed_events = [("k", START, event_id) for event_id in event_ids]
    events_df = make_df(spark, skewed_events, "key string, t timestamp_ntz, id string")
    assert (
        max(row_multiset(split_overlapping_blocks(events_df), "block").values())
        < len(event_ids) / 4
    )
    result_df = find_predecessors_within_gap(
        events_df, ["key"], "t", "id", gap_seconds=10
    )
    assert sorted(rows(result_df, "previous_id", "id")) == list(pairwise(event_ids))


def test_connected_components_of_chain_star_and_ring(spark):
    chain = [(n, n + 1) for n in range(500)]
    star = [(n, 1000) for n in range(1001, 1300)]
    ring = [(2000 + n, 2000 + (n + 1) % 30) for n in range(30)]
    noise = [(3000, 3000), (None, 5), (1, 0), (0, 1)]
    nodes_by_component = defaultdict(list)
    edges_df = make_df(spark, chain + star + ring + noise, "one int, other int")
    for node, component in sorted(rows(connected_components(edges_df))):
        nodes_by_component[component].append(node)
    expected = [range(501), range(1000, 1300), range(2000, 2030)]
    assert sorted(nodes_by_component.values()) == [list(nodes) for nodes in expected]
    assert all(component in nodes for component, nodes in nodes_by_component.items())


def test_connected_components_ignores_self_loops(spark):
    assert connected_components(
        make_df(spark, [(1, 1)], "one int, other int")
    ).isEmpty()


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    def make_ids_df(count):
        return spark.range(count).select("id", F.col("id").cast("string").alias("text"))

    bloom = BloomFilter.of(make_ids_df(20_000), "text")
    assert bloom.block_count * 64 < 2 * 20_000
    confusion_matrix = row_multiset(
        bloom.probe(make_ids_df(60_000), "text", "hit").select(
            F.col("id") < 20_000, "hit"
        )
    )
    assert (
        confusion_matrix[True, True] == 20_000
        and confusion_matrix[False, True] < 0.01 * 40_000
    )

    bloom_with_duplicates = BloomFilter.of(
        make_ids_df(20_000).union(make_ids_df(5_000)).repartition(5), "text"
    )
    assert row_multiset(bloom_with_duplicates.blocks) == row_multiset(bloom.blocks)


def test_stratified_sample_has_exact_sizes_is_uniform_and_ignores_row_order(spark):
    sizes = {"one": 1, "ten": 10, "eleven": 11, None: 20_000}
    population = [
        (key, f"{key}-{n}", n) for key, size in sizes.items() for n in range(size)
    ]

    def draw_sample(records, seed=0):
        df = make_df(spark, records, "key string, id string, n int")
        return set(rows(stratified_sample(df, ["key"], "id", one_in=10, seed=seed)))

    sampled = draw_sample(population)
    sample_sizes = {key: math.ceil(size / 10) for key, size in sizes.items()}
    assert Counter((key, size, weight) for key, _, _, size, weight in sampled) == {
        (key, size, size / sample_sizes[key]): sample_sizes[key]
        for key, size in sizes.items()
    }
    indices = sorted(n for key, _, n, _, _ in sampled if key is None)
    assert max(
        abs(n / 20_000 - i / 2_000) for i, n in enumerate(indices)
    ) < 2.5 / math.sqrt(2_000)
    assert draw_sample(population[::-1]) == sampled != draw_sample(population, seed=1)


def test_sessions_are_merged_across_multiple_blocks(spark):
    rng = random.Random(0)
    seconds_by_key = {
        "unbroken": range(5000),
        None: sorted(rng.sample(range(40_000), 30_000)),
        "sparse": sorted(rng.sample(range(40_000), 300)),
    }
    slots, expected = [], set()
    for key, seconds in seconds_by_key.items():
        for prev_second, second in pairwise([-9, *seconds]):
            if second - prev_second > 1:
                session_start = second
            slots.append((key, second, *[START + timedelta(seconds=second)] * 2))
            expected.add((key, second, session_start))
    schema = "key string, second int, first_at timestamp_ntz, last_at timestamp_ntz"
    sessions_df = label_sessions(
        make_df(spark, slots, schema), ["key"], 1, "second", "session"
    )
    assert row_multiset(sessions_df, "key", "second", "session") == Counter(expected)
