"""Tests for the physical plan properties that determine performance at scale."""

import re

import pytest

from sirenlake.jobs import get_all_jobs
from sirenlake.plans import incremental, marts
from sirenlake.plans.enrichment import enrich_incidents
from sirenlake.plans.staging import stage_incidents
from sirenlake.schema import MONTH
from sirenlake.session import settings
from tests.support import physical_plan, record, staged

# HotSpot interprets larger methods instead of JIT-compiling them, which halves staging throughput.
MAX_JIT_METHOD_BYTES = 8000


def test_staging_shuffles_once_after_partial_aggregation(spark, sample_dir):
    post_shuffle, pre_shuffle = physical_plan(stage_incidents(spark, sample_dir)).split(
        "Exchange"
    )
    assert "partial_max" in pre_shuffle and "Window" not in post_shuffle


def test_staging_codegen_stays_below_jit_method_limit(spark, sample_dir, capsys):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        enrich_incidents(spark, sample_dir).explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) < MAX_JIT_METHOD_BYTES


def test_code_lists_are_broadcast_only_below_threshold(spark, sample_dir):
    plan = physical_plan(enrich_incidents(spark, sample_dir))
    assert (
        plan.count("BroadcastHashJoin") == 3
        and plan.count("Exchange hashpartitioning") == 1
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100b"}):
        assert "Broadcast" not in physical_plan(enrich_incidents(spark, sample_dir))


def test_mart_prunes_unused_columns_and_joins(spark, sample_dir):
    with settings(spark, {"spark.sql.debug.maxToStringFields": "100"}):
        plan = physical_plan(marts.mart_rank_boroughs(spark, sample_dir))
    assert "borough" in plan and not re.search("zipcode|district|run_id|Join", plan)


def test_missing_id_filter_is_pushed_down(spark, sample_dir):
    plan = physical_plan(get_all_jobs()["check_missing_ids"](spark, sample_dir))
    assert "PushedFilters: [IsNull(cad_incident_id)]" in plan


def test_slowest_responses_applies_group_limit_before_shuffle(spark, sample_dir):
    plan = physical_plan(get_all_jobs()["slowest_responses"](spark, sample_dir))
    assert re.search(r"WindowGroupLimit .* 10, Partial", plan)


def test_month_filter_prunes_partitions(spark, warehouse):
    incidents_df = staged(spark, [record(n, opened=f"2025-0{n}-01") for n in "567"])
    june_df = incremental.write_by_month(warehouse, incidents_df).where(
        f"{MONTH} = '2025-06-01'"
    )
    assert re.search(r"PartitionFilters: \[[^]]*= 2025-06-01", physical_plan(june_df))


@pytest.mark.parametrize(
    "name",
    [
        "daily_demand_trend",
        "peak_open_incidents",
        "response_by_open_load",
        "source_field_census",
    ],
)
def test_plan_has_no_cross_joins_nested_loops_or_python_udfs(spark, awkward_dir, name):
    plan = physical_plan(get_all_jobs()[name](spark, awkward_dir))
    assert not re.search("Cartesian|NestedLoop|Python|Pandas|Arrow", plan)
