"""Verify that reports built from the warehouse match the same jobs run on raw records."""

import pytest

from sirenlake import reporting
from sirenlake.jobs import get_all_jobs, get_reference_sql
from sirenlake.plans.build import build_tables
from sirenlake.plans.staging import STAGED_TABLE
from sirenlake.sources.code_lists import read_current_code_lists
from sirenlake.sources.tables import RAW, read_table
from tests.awkward_data import write_awkward_tables
from tests.support import assert_same_table, run_sql, staged


def test_all_reports_are_published_and_match_reference_sql(spark, warehouse, tmp_path):
    data_dir = write_awkward_tables(tmp_path / "data", seed=2)
    build_tables(
        warehouse,
        read_table(spark, data_dir, RAW),
        read_current_code_lists(spark, data_dir),
    )
    incidents_df = warehouse.read(STAGED_TABLE)
    assert (
        tuple(reporting.publish_reports(warehouse, incidents_df)) == reporting.REPORTS
    )
    jobs = get_all_jobs()
    for name in reporting.REPORTS:
        published = warehouse.read(name).toArrow()
        query = get_reference_sql(jobs[name])
        assert published.num_rows
        if query:
            assert_same_table(published, run_sql(data_dir, query))


def test_unknown_report_raises_value_error(spark, warehouse):
    with pytest.raises(ValueError, match="no report"):
        reporting.publish_reports(warehouse, staged(spark, []), ["weather"])
