"""Tests for table publishing: atomic replace, appends, partitions, catalog and scratch storage."""

from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from sirenlake.session import settings, run_concurrently
from sirenlake.storage import files, scratch
from sirenlake.storage.warehouse import Warehouse
from tests.support import row_multiset, make_df, rows

MAY = date(2025, 5, 1)
JUNE = date(2025, 6, 1)
JULY = date(2025, 7, 1)


def numbers(spark, *values):
    return make_df(spark, [(value,) for value in values], "n int")


def make_monthly_df(spark, *pairs):
    return make_df(spark, list(pairs), "month date, n int")


def refuse(written_df):
    raise ValueError("refused")


def test_replace_overwrites_table_without_affecting_existing_readers(spark, warehouse):
    original_df = warehouse.replace("numbers", numbers(spark, 1, 2))
    warehouse.replace("numbers", original_df.select((F.col("n") * 10).alias("n")))
    assert sorted(rows(Warehouse(spark, warehouse.root).read("numbers"))) == [
        (10,),
        (20,),
    ]
    assert sorted(rows(spark.table("numbers"))) == [(10,), (20,)]
    assert sorted(rows(original_df)) == [(1,), (2,)]


def test_resolves_latest_of_many_table_versions(spark, warehouse):
    for version in range(1, 11):
        warehouse.replace("numbers", numbers(spark, version), notes={"n": version})
        assert warehouse.notes("numbers") == {"n": version}
    files.write_new_text(spark, f"{warehouse.root}/read me.txt", "not a table")
    assert warehouse.tables() == ["numbers"]


def test_failed_write_or_audit_preserves_previous_version(spark, warehouse):
    warehouse.replace("numbers", numbers(spark, 1))
    failing_df = spark.range(8).select(
        F.when(F.col("id") == 7, F.raise_error("lost")).otherwise(0)
    )
    with pytest.raises(Exception, match="lost"):
        warehouse.replace("numbers", failing_df.toDF("n"))
    with pytest.raises(ValueError, match="refused"):
        warehouse.replace("numbers", numbers(spark, 2), audit=refuse)
    assert rows(warehouse.read("numbers")) == [(1,)]
    assert len(warehouse.unused_folders("numbers")) == 2


def test_table_does_not_exist_until_published(spark, warehouse):
    with pytest.raises(ValueError, match="refused"):
        warehouse.replace("numbers", numbers(spark, 1), audit=refuse)
    assert warehouse.tables() == []
    with pytest.raises(LookupError):
        warehouse.read("numbers")


def test_create_if_missing_creates_empty_table_with_schema_only_once(spark, warehouse):
    schema = numbers(spark).schema
    warehouse.create_if_missing("numbers", schema)
    assert (
        warehouse.read("numbers").schema == schema
        and warehouse.read("numbers").isEmpty()
    )
    warehouse.append("numbers", numbers(spark, 1))
    warehouse.create_if_missing("numbers", schema)
    assert rows(warehouse.read("numbers")) == [(1,)]


def test_append_keeps_existing_files_and_rejects_schema_mismatch(spark, warehouse):
    original_files = set(warehouse.append("numbers", numbers(spark, 1)).inputFiles())
    df = warehouse.append("numbers", numbers(spark, 1, 2))
    assert row_multiset(df) == {(1,): 2, (2,): 1} and original_files < set(
        df.inputFiles()
    )
    with pytest.raises(ValueError, match="schema"):
        warehouse.append("numbers", make_df(spark, [("1",)], "n string"))


def test_replace_partitions_overwrites_or_clears_only_listed_partitions(
    spark, warehouse
):
    original_df = make_monthly_df(spark, (MAY, 1), (JUNE, 2), (JULY, 3), (None, 4))
    original_files = set(
        warehouse.replace("months", original_df, partition_by="month").inputFiles()
    )
    updated_df = warehouse.replace_partitions(
        "months", make_monthly_df(spark, (JUNE, 9)), "month", [JUNE, None]
    )
    assert sorted(rows(updated_df)) == [(MAY, 1), (JUNE, 9), (JULY, 3)]
    assert len(original_files & set(updated_df.inputFiles())) == 2
    with pytest.raises(ValueError, match="outside"):
        warehouse.replace_partitions(
            "months", make_monthly_df(spark, (MAY, 0)), "month", [JULY]
        )
    empty_df = warehouse.replace_partitions(
        "months", make_monthly_df(spark), "month", [MAY, JUNE, JULY]
    )
    assert empty_df.isEmpty() and empty_df.dtypes == original_df.dtypes


def test_catalog_tables_are_updated_on_every_publish(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "it's here"), database="dispatch")
    for df in (numbers(spark, 1), numbers(spark, 2), make_monthly_df(spark, (MAY, 3))):
        warehouse.replace("numbers", df)
        assert rows(spark.table("dispatch.numbers")) == rows(df)
    warehouse.append("numbers", make_monthly_df(spark, (MAY, 4)))
    assert spark.table("dispatch.numbers").count() == 2

    warehouse.replace(
        "months", make_monthly_df(spark, (MAY, 1), (None, 2)), partition_by="month"
    )
    warehouse.replace_partitions(
        "months", make_monthly_df(spark, (MAY, 5), (JUNE, 6)), "month", [MAY, JUNE]
    )
    months_df = spark.table("dispatch.months")
    assert set(rows(months_df, "month", "n")) == {(MAY, 5), (JUNE, 6), (None, 2)}
    assert spark.catalog.getTable("dispatch.months").tableType == "EXTERNAL"


def test_replace_does_not_overwrite_managed_table(spark, tmp_path):
    spark.sql("CREATE DATABASE taken")
    numbers(spark, 7).write.saveAsTable("taken.numbers")
    with pytest.raises(ValueError, match="not an external table"):
        Warehouse(spark, str(tmp_path), database="taken").replace(
            "numbers", numbers(spark, 1)
        )
    assert rows(spark.table("taken.numbers")) == [(7,)]


def test_rejects_path_traversal_in_table_name(spark, warehouse):
    with pytest.raises(ValueError, match="not a valid table name"):
        warehouse.replace("../elsewhere", numbers(spark, 1))


def test_pointer_file_is_never_overwritten(spark, tmp_path):
    path = str(tmp_path / "pointer.json")
    files.write_new_text(spark, path, "first")
    with pytest.raises(FileExistsError):
        files.write_new_text(spark, path, "second")
    assert files.read_text(spark, path) == "first"


def test_materialize_writes_under_scratch_root(spark):
    scratch_root = files.qualify(spark, scratch.get_scratch_root(spark))
    paths = scratch.materialize(numbers(spark, 1)).inputFiles()
    assert paths and all(
        files.qualify(spark, path).startswith(scratch_root) for path in paths
    )


def test_materialized_context_cleans_up_only_its_own_files(spark):
    retained_df = scratch.materialize(numbers(spark, 1))
    scratch_root = scratch.get_scratch_root(spark)
    before = files.list_names(spark, scratch_root)
    with scratch.materialized(retained_df) as temp_df:
        assert (
            rows(temp_df) == [(1,)]
            and len(files.list_names(spark, scratch_root)) == len(before) + 1
        )
    assert files.list_names(spark, scratch_root) == before and rows(retained_df) == [
        (1,)
    ]


def test_fingerprint_uses_input_files_and_falls_back_to_rows(spark, warehouse):
    fingerprint = files.file_fingerprint(warehouse.append("numbers", numbers(spark, 1)))
    assert fingerprint == files.file_fingerprint(warehouse.read("numbers"))
    assert fingerprint != files.file_fingerprint(
        warehouse.append("numbers", numbers(spark, 1))
    )
    original, reordered, subset = (
        files.file_fingerprint(numbers(spark, *n)) for n in ([1, 2], [2, 1], [1])
    )
    assert original == reordered != subset


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_root(SimpleNamespace(conf={}, sparkContext=context))
    session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared"}, sparkContext=context
    )
    assert scratch.get_scratch_root(session) == "hdfs:///shared"


def test_settings_are_restored_or_unset_on_exit(spark):
    existing_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    with settings(spark, {existing_key: "3", unset_key: "5"}):
        assert (spark.conf.get(existing_key), spark.conf.get(unset_key)) == ("3", "5")
    assert (spark.conf.get(existing_key), spark.conf.get(unset_key, None)) == (
        "8",
        None,
    )


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]
