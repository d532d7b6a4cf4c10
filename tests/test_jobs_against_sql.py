"""Verify that every job with a reference SQL query returns the same result as that query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from sirenlake.jobs import get_all_jobs, get_reference_sql
from tests.support import assert_same_table, run_sql

JOBS = {name: job for name, job in get_all_jobs().items() if get_reference_sql(job)}


@pytest.fixture(scope="module")
def outcomes(spark, request, sample_dir, awkward_dir, empty_dir):
    """Map each selected test to a future of its (actual, expected) results.

    Small jobs leave most cores idle, so four run concurrently.
    """
    data_dirs = {
        "sample_dir": sample_dir,
        "awkward_dir": awkward_dir,
        "empty_dir": empty_dir,
    }

    def run_case(name, tables):
        expected = run_sql(data_dirs[tables], get_reference_sql(JOBS[name]))
        return JOBS[name](spark.newSession(), data_dirs[tables]).toArrow(), expected

    selected = [
        test for test in request.session.items if "outcomes" in test.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            test.name: pool.submit(run_case, **test.callspec.params)
            for test in selected
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("name", JOBS)
def test_job_matches_reference_sql(outcomes, request, name, tables):
    actual, expected = outcomes.pop(request.node.name).result()
    assert expected.num_rows or tables == "empty_dir"
    assert_same_table(actual, expected)
