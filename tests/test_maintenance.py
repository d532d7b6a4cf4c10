"""Tests for incremental merges, retraction, partition overwrites, compaction and rejected rows."""

import random
import re
from collections import Counter
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from sirenlake.operators import joins
from sirenlake.operators.checks import DataTestError
from sirenlake.plans import audits, compaction, incremental, retraction
from sirenlake.plans.staging import stage
from sirenlake.schema import INCIDENT_ID, MONTH, RAW_SCHEMA
from sirenlake.session import settings
from sirenlake.storage import keyed_table
from tests import awkward_data
from tests.support import (
    row_multiset,
    make_df,
    physical_plan,
    plans_of_writes,
    record,
    rows,
    staged,
    stop_before,
    write_parquet,
)


def version(incident_id, month, closed_day, **fields):
    timestamps = {"opened": f"2025-{month:02}-01", "closed": f"2025-12-{closed_day:02}"}
    return record(incident_id, **timestamps, **fields)


@pytest.fixture
def merge(spark, warehouse):
    return lambda *records: incremental.merge_load(
        warehouse, make_df(spark, list(records))
    )


def test_incremental_merges_match_full_staging(spark, merge):
    records = awkward_data.records(random.Random(3), range(150))
    random.Random(3).shuffle(records)
    for load_index in range(3):
        merged_df = merge(*records[load_index::3])
    assert row_multiset(merged_df) == row_multiset(staged(spark, records))


def test_dropped_incident_is_restored_only_by_newer_version(merge):
    merge(version("1", 5, 1))
    assert merge(version("1", 5, 3, borough="unknown")).isEmpty()
    assert merge(version("1", 5, 2)).isEmpty()
    assert rows(merge(version("1", 5, 4, borough="queens")), "borough") == [("QUEENS",)]


def test_merge_across_all_months_writes_only_changed_rows(warehouse, merge):
    log_table = incremental.latest_version_table(warehouse).log
    existing = [version(str(n), n % 12 + 1, 2) for n in range(240)]
    merge(*existing)
    files_before = set(warehouse.read(log_table).inputFiles())
    batch = [version(str(n), n + 1, 3) for n in range(12)] + [
        version("12", 1, 1),
        *existing[13:],
    ]
    assert merge(*batch).count() == 240
    log_version = warehouse.edition(log_table)
    assert (
        files_before < set(warehouse.read(log_table).inputFiles())
        and warehouse.read(log_table).count() == 252
    )
    merge(*batch)
    assert warehouse.edition(log_table) == log_version


def test_interrupted_merge_leaves_table_unchanged(warehouse, merge):
    merge(version("1", 5, 1), version("2", 6, 1))
    rows_before = row_multiset(warehouse.read(incremental.LATEST_VERSION_TABLE))
    with stop_before(incremental.latest_version_table(warehouse).log):
        merge(version("1", 6, 2), version("3", 7, 1))
    assert row_multiset(warehouse.read(incremental.LATEST_VERSION_TABLE)) == rows_before


@pytest.mark.parametrize("fold_after", [32, 2])
def test_daily_counts_refresh_applies_pending_merges_and_drops_empty_groups(
    warehouse, merge, monkeypatch, fold_after
):
    monkeypatch.setattr(keyed_table, "FOLD_AFTER", fold_after)
    merge(version("1", 5, 1), version("2", 6, 1), version("3", 7, 1), record("4"))
    incremental.refresh_daily_counts(warehouse)
    merge(version("1", 6, 2))
    merge(version("4", 8, 2, borough=None))
    expected = [
        (date(2025, 6, 1), "BRONX", "Slow", 2),
        (date(2025, 7, 1), "BRONX", "Slow", 1),
    ]
    for _ in range(2):
        assert sorted(rows(incremental.refresh_daily_counts(warehouse))) == expected
    assert warehouse.edition(incremental.DAILY_COUNT_TABLE).number == 2


def test_retraction_is_retryable_and_preserves_other_loads(spark, warehouse):
    faulty_records = [
        version(n, 5, 2, run_id="faulty", loaded=datetime(2026, 2, 1)) for n in "12"
    ]
    raw_df = retraction.write_by_load_date(
        warehouse, make_df(spark, [version("1", 5, 1), *faulty_records]), "raw"
    )
    incremental.merge_load(warehouse, raw_df)
    with stop_before("raw"):
        retraction.retract(warehouse, ["faulty"], "raw")
    assert warehouse.read("raw").count() == 3

    retraction.retract(warehouse, ["faulty"], "raw")
    table_versions = list(map(warehouse.edition, warehouse.tables()))
    assert retraction.retract(warehouse, ["faulty"], "raw").isEmpty()
    assert list(map(warehouse.edition, warehouse.tables())) == table_versions
    assert set(warehouse.read("raw").inputFiles()) < set(raw_df.inputFiles())
    assert row_multiset(spark.table(incremental.MERGED_VIEW)) == row_multiset(
        staged(spark, [version("1", 5, 1)])
    )


def test_write_by_load_date_handles_many_partitions_per_task_without_sort(
    spark, warehouse
):
    records = [record(None, loaded=datetime(2026, 1, 1 + n % 30)) for n in range(90)]
    raw_df = make_df(spark, [*records, record("1", loaded=None)]).coalesce(1)
    conf_before = spark.conf.getAll
    with plans_of_writes(spark) as plans:
        stored_df = retraction.write_by_load_date(warehouse, raw_df)
    assert "WriteFiles" in plans[0] and "Sort" not in plans[0]
    assert (
        row_multiset(stored_df, *raw_df.columns) == row_multiset(raw_df)
        and len(stored_df.inputFiles()) == 31
    )
    assert spark.conf.getAll == conf_before


def test_retraction_finds_affected_ids_with_shuffled_hash_joins(spark, warehouse):
    valid_records = [record(n) for n in (None, *map(str, range(3000)))]
    faulty_records = [
        version(n, 5, 2, run_id="faulty") for n in (None, None, " 1", "1", "new")
    ]
    raw_df = retraction.write_by_load_date(
        warehouse, make_df(spark, valid_records + faulty_records)
    )
    incremental.merge_load(warehouse, raw_df)
    no_broadcast_conf = {"spark.sql.autoBroadcastJoinThreshold": "1b"}
    with settings(spark, no_broadcast_conf), plans_of_writes(spark) as plans:
        affected_df = retraction.retract(warehouse, ["faulty"])
    semi_joins = re.findall(r"(\w+Join) .* LeftSemi", "".join(plans))
    assert semi_joins == ["ShuffledHashJoin"] * 2
    assert row_multiset(affected_df) == Counter(
        [(None, 2, 1, "changed"), ("1", 2, 1, "changed"), ("new", 1, 0, "removed")]
    )
    assert row_multiset(warehouse.read(incremental.MERGED_VIEW)) == row_multiset(
        staged(spark, valid_records)
    )


def test_replace_months_deletes_missing_incidents_and_preserves_other_partitions(
    spark, warehouse
):
    stored_df = staged(
        spark, [version("1", 5, 9), version("2", 6, 9), version("3", 7, 9)]
    )
    files_before = set(incremental.write_by_month(warehouse, stored_df).inputFiles())
    repulled_df = staged(spark, [version("2", 6, 1), version("4", 5, 1)])
    months = [date(2025, 6, 1), date(2025, 7, 1)]
    for _ in range(2):
        result_df = incremental.replace_months(warehouse, repulled_df, months)
        assert sorted(rows(result_df, INCIDENT_ID, "origin", MONTH)) == [
            ("1", "stored", date(2025, 5, 1)),
            ("2", "repulled", date(2025, 6, 1)),
        ]
    assert len(files_before & set(result_df.inputFiles())) == 1


def test_compaction_preserves_staging_output(spark, warehouse):
    raw_df = make_df(spark, awkward_data.records(random.Random(4), range(100)))
    compacted_df = compaction.compact(warehouse, raw_df)
    assert compacted_df.count() < raw_df.count() and row_multiset(
        stage(compacted_df)
    ) == row_multiset(stage(raw_df))


def test_compaction_scales_partitions_with_row_count(spark, warehouse, tmp_path):
    num_tasks = 4 * max(spark.sparkContext.defaultParallelism, 8)
    raw_dir = tmp_path / "raw"
    for part in range(num_tasks):
        write_parquet(
            raw_dir / f"{part}.parquet", [record(str(part)), record("copied")]
        )
    raw_df = spark.read.schema(RAW_SCHEMA).parquet(str(raw_dir))
    conf_before = spark.conf.getAll
    partition_counts = []
    original_replace = warehouse.replace

    def spy_replace(name, records, **options):
        partition_counts.append(raw_df.select("*").rdd.getNumPartitions())
        partition_counts.append(int(spark.conf.get("spark.sql.shuffle.partitions")))
        return original_replace(name, records, **options)

    warehouse.replace = spy_replace
    compacted_df = compaction.compact(warehouse, raw_df, rows_per_task=2)
    assert partition_counts == [num_tasks, num_tasks]
    assert row_multiset(compacted_df, "copies") == {(1,): num_tasks, (num_tasks,): 1}
    assert spark.conf.getAll == conf_before


def test_compaction_is_not_published_on_row_count_mismatch(
    spark, warehouse, monkeypatch
):
    original_distinct = compaction.distinct_records
    monkeypatch.setattr(
        compaction, "distinct_records", lambda df: original_distinct(df).limit(1)
    )
    with pytest.raises(DataTestError, match="1 of 2 rows"):
        compaction.compact(warehouse, make_df(spark, [record("1"), record("2")]))
    assert not warehouse.exists(compaction.COMPACT_TABLE)


def test_accepted_raw_rows_match_staged_incidents_one_to_one(spark, tmp_path):
    records = awkward_data.records(random.Random(5), range(100))
    for part in ("one", "copy"):
        write_parquet(
            tmp_path / f"{part}.parquet", records[: 50 if part == "copy" else None]
        )
    raw_df = spark.read.schema(RAW_SCHEMA).parquet(str(tmp_path))
    rejected = row_multiset(audits.rejected_rows(raw_df).drop("reason"))
    assert not rejected - row_multiset(raw_df)
    accepted = list((row_multiset(raw_df) - rejected).elements())
    expected = row_multiset(stage(raw_df))
    assert len(accepted) == expected.total()
    assert Counter(rows(stage(make_df(spark, accepted)))) == expected


@pytest.mark.parametrize("runaway_share", [0, 1.5, 100], ids=["all", "some", "none"])
def test_rejected_rows_are_independent_of_skew_threshold(
    spark, tmp_path, monkeypatch, runaway_share
):
    monkeypatch.setattr(audits, "RUNAWAY_SHARE", runaway_share)
    accepted = [
        version(None, 5, 3),
        record(""),
        record("copy"),
        record("tie", final="B"),
    ]
    rejected = {
        "superseded": [
            *[version(None, 5, 2)] * 2,
            record("copy"),
            record(" tie", final="A"),
        ],
        "null_borough": [record("alone", borough=None)],
        "unknown_borough": [
            version("lost", 5, 1),
            version("lost ", 5, 2, borough=" unknown"),
        ],
    }
    path = write_parquet(tmp_path / "raw.parquet", sum(rejected.values(), accepted))
    assert row_multiset(
        audits.rejected_rows(spark.read.schema(RAW_SCHEMA).parquet(path))
    ) == Counter(
        (*map(row.get, RAW_SCHEMA.names), reason)
        for reason in rejected
        for row in rejected[reason]
    )


def test_rejected_rows_materializes_only_skewed_keys_and_balances_partitions(
    spark, tmp_path, monkeypatch
):
    records = [record(str(n // 2)) for n in range(800)] + [record(None)] * 400
    raw_df = spark.read.schema(RAW_SCHEMA).parquet(
        write_parquet(tmp_path / "raw.parquet", records)
    )
    summary_dfs = []
    original_materialize = joins.materialize

    def spy_materialize(df):
        summary_dfs.append(original_materialize(df))
        return summary_dfs[-1]

    monkeypatch.setattr(joins, "materialize", spy_materialize)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        rejected_df = audits.rejected_rows(raw_df)
        partition_sizes = row_multiset(rejected_df.select(F.spark_partition_id()))
    assert {row for df in summary_dfs for row in rows(df, "trimmed_id")} == {(None,)}
    assert physical_plan(rejected_df).count("Exchange hashpartitioning") == 1
    assert partition_sizes.total() == 799 and max(partition_sizes.values()) < 200
