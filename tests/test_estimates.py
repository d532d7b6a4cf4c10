"""Test that approximate results stay within their documented error bounds."""

import math
from collections import Counter

import pytest

from sirenlake.jobs import with_shared_ctes
from sirenlake.reports import estimates
from tests.awkward_data import write_awkward_tables
from tests.support import rows, run_sql, write_tables


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def data_dir(request, data_root, tmp_path_factory):
    if request.param == "sample":
        return str(data_root / "sf0.1")
    write_dataset = write_awkward_tables if request.param == "awkward" else write_tables
    return write_dataset(tmp_path_factory.mktemp(request.param))


def query_exact_rows(data_dir, query):
    return [
        tuple(row.values())
        for row in run_sql(data_dir, with_shared_ctes(query)).to_pylist()
    ]


def test_percentile_rank_error_is_within_one_percent(spark, data_dir):
    query = """
        SELECT incident_dispatch_area, incident_month, list(seconds) FROM responses GROUP BY ALL
    """
    groups = {
        (area, month): values
        for area, month, values in query_exact_rows(data_dir, query)
    }
    result = rows(estimates.approx_response_percentiles(spark, data_dir))
    assert len(result) == len(groups)
    for area, month, count, *percentiles in result:
        values = groups[area, month]
        assert count == len(values)
        assert (
            min(values)
            <= percentiles[0]
            <= percentiles[1]
            <= percentiles[2]
            <= max(values)
        )
        for q, estimate in zip((0.5, 0.9, 0.99), percentiles):
            assert sum(value < estimate for value in values) <= (q + 0.01) * count + 1
            assert sum(value <= estimate for value in values) >= (q - 0.01) * count - 1


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    query = """
        SELECT borough, date_trunc('month', incident_datetime)::DATE AS month,
            count(*), count(DISTINCT cad_incident_id)
        FROM typed
        WHERE scope = 'both' AND cad_incident_id IS NOT NULL AND incident_datetime IS NOT NULL
            AND borough != 'UNKNOWN'
        GROUP BY borough, ROLLUP (month)
    """
    expected = {
        (borough, month): counts
        for borough, month, *counts in query_exact_rows(data_dir, query)
    }
    result = rows(estimates.approx_distinct_incidents(spark, data_dir))
    assert len(result) == len(expected)
    for borough, month, row_count, estimate in result:
        expected_row_count, distinct_count = expected[borough, month]
        assert row_count == expected_row_count
        assert estimate >= 1 and abs(estimate - distinct_count) <= max(
            3, 0.05 * distinct_count
        )


def test_known_id_screen_has_no_false_negatives_and_few_false_positives(
    spark, data_dir
):
    query = """
        SELECT cad_incident_id, count(*) FILTER (scope = 'repulled') AS n, bool_or(scope = 'raw')
        FROM typed
        WHERE cad_incident_id IS NOT NULL AND scope IN ('raw', 'repulled')
        GROUP BY ALL
        HAVING n > 0
    """
    expected = sorted(query_exact_rows(data_dir, query))
    result = sorted(rows(estimates.approx_known_id_screen(spark, data_dir)))
    assert [row[:2] for row in result] == [row[:2] for row in expected]
    confusion_matrix = Counter(
        (exact[2], approx[2]) for exact, approx in zip(expected, result)
    )
    assert confusion_matrix[True, False] == 0
    assert confusion_matrix[False, True] <= 3 + 0.02 * (
        confusion_matrix[False, True] + confusion_matrix[False, False]
    )


def test_review_sample_selects_one_percent_per_stratum(spark, data_dir):
    query = "SELECT cad_incident_id, borough, response_category, incident_datetime FROM incidents"
    population = set(query_exact_rows(data_dir, query))
    stratum_sizes = Counter(row[1:3] for row in population)
    sample = rows(estimates.review_sample(spark, data_dir))
    assert len(set(sample)) == len(sample) and {row[:4] for row in sample} <= population
    assert Counter(row[1:3] for row in sample) == {
        stratum: math.ceil(size / 100) for stratum, size in stratum_sizes.items()
    }
    assert all(row[4] == stratum_sizes[row[1:3]] for row in sample)
    assert sum(row[5] for row in sample) == pytest.approx(len(population))
