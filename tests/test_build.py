"""Test warehouse builds, resumed builds and pre-publish validation."""

import random
import re
from unittest import mock

import pytest

from sirenlake.operators.checks import DataTestError
from sirenlake.plans import build, ingest, marts, seeds, star, validation
from sirenlake.plans.enrichment import ENRICHED_TABLE, enrich
from sirenlake.plans.marts import MARTS
from sirenlake.plans.staging import STAGED_TABLE
from sirenlake.schema import INCIDENT_ID, RAW_SCHEMA
from sirenlake.sources.code_lists import read_incoming_code_lists, read_code_files
from sirenlake.storage import files
from sirenlake.storage.warehouse import Warehouse
from tests import awkward_data
from tests.support import (
    row_multiset,
    make_df,
    physical_plan,
    record,
    rows,
    staged,
    stop_before,
    write_parquet,
    write_tables,
)


@pytest.fixture
def load_raw(spark, tmp_path):
    def load(*records):
        path = write_parquet(tmp_path / "raw data" / "raw.parquet", list(records))
        return spark.read.schema(RAW_SCHEMA).parquet(path)

    return load


@pytest.fixture
def raw(load_raw):
    return load_raw(
        record("1", final="A", seconds="10"), record("2", final="B", borough="BKLYN")
    )


@pytest.fixture
def load_lists(spark, tmp_path):
    def load(*call_types):
        paths = tmp_path / "call_types.csv", tmp_path / "dispositions.csv"
        for path, lines in zip(paths, (call_types, [",", ",", "05,drill"])):
            path.write_bytes("\r\n".join(["CODE,TEXT", *lines]).encode())
        return read_code_files(spark, *map(str, paths))

    return load


def relations_built_in_run(warehouse, run_number):
    return {
        name
        for name in build.RELATIONS
        if warehouse.notes(name).get("run") == run_number
    }


def test_csv_values_are_preserved_verbatim(load_lists):
    code_lists = load_lists(
        '007,"a, ""b"" "', "NA, home\\work \u2013", "#1,", 'Q,"c:\\"', 'E,""'
    )
    assert rows(code_lists.call_types) == [
        ("007", 'a, "b" '),
        ("NA", " home\\work \u2013"),
        ("#1", None),
        ("Q", "c:\\"),
        ("E", None),
    ]
    assert rows(code_lists.dispositions) == [
        (None, None),
        (None, None),
        ("05", "drill"),
    ]


def test_missing_code_file_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="call_types.csv"):
        read_incoming_code_lists(spark, write_tables(tmp_path))


def test_temp_views_match_tables_and_both_build_despite_failed_data_test(
    spark, warehouse, raw, load_lists
):
    code_lists = load_lists("A,alpha")
    tables = build.build_tables(warehouse, raw, code_lists)
    views = build.build_temp_views(raw, code_lists)
    assert set(warehouse.tables()) == set(build.RELATIONS)
    assert not tables.passed and tables.tests == views.tests
    for name in build.RELATIONS:
        assert row_multiset(warehouse.read(name)) == row_multiset(spark.table(name))


def test_persistent_views_replace_and_match_tables(spark, tmp_path, load_lists):
    warehouse = Warehouse(spark, str(tmp_path), "lasting")
    code_lists = load_lists("CUT,wound")
    records = awkward_data.records(random.Random(6), range(100))
    records += [
        record(text, precinct=text)
        for text in ("1e-999999999", "\u0663", "1e999999999")
    ]
    raw = warehouse.replace(ingest.RAW_TABLE, make_df(spark, records))
    tables = build.build_tables(warehouse, raw, code_lists).relations
    build.build_persistent_views(warehouse, code_lists)
    for name in build.RELATIONS[2:]:
        view = spark.newSession().table(f"lasting.{name}")
        assert spark.catalog.getTable(f"lasting.{name}").tableType == "VIEW"
        assert view.dtypes == tables[name].dtypes and row_multiset(
            view
        ) == row_multiset(tables[name])
    warehouse.replace(STAGED_TABLE, tables[STAGED_TABLE])
    assert spark.catalog.getTable(f"lasting.{STAGED_TABLE}").tableType == "EXTERNAL"


def test_month_filter_prunes_enriched_table_partitions(warehouse, load_raw, load_lists):
    raw = load_raw(*(record(n, opened=f"2025-0{n}-01") for n in "56"))
    build.build_tables(warehouse, raw, load_lists())
    june = warehouse.read(ENRICHED_TABLE).where("month_of_incident = 6")
    assert re.search(r"PartitionFilters: \[[^]]*= 6", physical_plan(june))


def test_surrogate_keys_are_stable_and_must_match_one_dimension_row(
    spark, warehouse, load_lists
):
    def publish_and_get_place_keys(*zipcodes):
        incidents = staged(
            spark, [record(zipcode, zipcode=zipcode) for zipcode in zipcodes]
        )
        facts = star.publish_star(warehouse, incidents, load_lists())
        return dict(rows(facts, INCIDENT_ID, "place_key"))

    assert (
        publish_and_get_place_keys("2", "4").items()
        < publish_and_get_place_keys("1", "2", "3", "4").items()
    )
    dimensions = {
        name: warehouse.read(star.dimension_table_name(name))
        for name in star.DIMENSIONS
    }
    dimensions["place"] = dimensions["place"].union(dimensions["place"])
    with pytest.raises(DataTestError, match="place has no single member"):
        star.require_one_member_per_key(warehouse.read(star.FACT_TABLE), dimensions)


def test_duplicate_code_fails_build_and_preserves_existing_seed(
    warehouse, raw, load_lists
):
    seeds.seed(warehouse, seeds.CALL_TYPE_TABLE, load_lists("A,alpha").call_types)
    lists_with_duplicates = load_lists("A,alpha", "A,other")
    with pytest.raises(DataTestError):
        build.build_tables(warehouse, raw, lists_with_duplicates)
    with pytest.raises(DataTestError):
        build.build_temp_views(raw, lists_with_duplicates)
    assert rows(warehouse.read(seeds.CALL_TYPE_TABLE)) == [("A", "alpha")]
    assert not warehouse.exists(ENRICHED_TABLE)


def test_resume_builds_only_missing_tables_and_is_idempotent(
    warehouse, raw, load_lists
):
    with stop_before("mart_growth_mom"):
        build.build_tables(warehouse, raw, load_lists("A,alpha"))
    assert not warehouse.exists("mart_growth_mom")
    for _ in range(2):
        build.build_tables(warehouse, raw, load_lists("A,alpha"), resume=True)
    assert relations_built_in_run(warehouse, 2) == {"mart_growth_mom"}
    assert {warehouse.edition(name).number for name in build.RELATIONS} == {1}


def test_interrupted_build_aggregates_once_and_validates_only_on_resume(
    warehouse, raw, load_lists
):
    code_lists = load_lists("A,alpha")
    with (
        mock.patch.object(marts, "tally", wraps=marts.tally) as tally_spy,
        mock.patch.object(build, "validate", wraps=build.validate) as validate_spy,
    ):
        with stop_before(ENRICHED_TABLE):
            build.build_tables(warehouse, raw, code_lists)
        assert not tally_spy.called and not validate_spy.called
        resumed, rerun = (
            build.build_tables(warehouse, raw, code_lists, resume=True)
            for _ in range(2)
        )
    assert tally_spy.call_count == 1 and "Join" not in physical_plan(
        *tally_spy.call_args.args
    )
    assert len(resumed.tests) == 3 and rerun.tests == resumed.tests


@pytest.mark.parametrize("incidents", [0, 100])
def test_marts_from_aggregates_match_marts_from_incidents(
    spark, warehouse, load_lists, incidents
):
    edge_cases = [
        record(None, borough="untimed"),
        record("", borough="invalid", response_valid=None),
    ]
    records = (
        awkward_data.records(random.Random(7), range(incidents)) + edge_cases
        if incidents
        else []
    )
    enriched = warehouse.replace(
        "rows", enrich(staged(spark, records), load_lists("CUT,wound"))
    )
    aggregates = warehouse.replace("tally", marts.tally(enriched))
    for name, mart in MARTS.items():
        actual = marts.build_mart_from_aggregates(name, aggregates)
        expected = mart.build(enriched)
        assert actual.dtypes == expected.dtypes and row_multiset(
            actual
        ) == row_multiset(expected)


@pytest.mark.parametrize("name", ["plain", "a b+c%20", "[1]{2}*", "at=04:00"])
def test_fingerprint_detects_changes_without_reading_files(spark, tmp_path, name):
    def compute_fingerprint():
        reader = spark.read.schema(RAW_SCHEMA).option("recursiveFileLookup", True)
        return files.file_fingerprint(reader.parquet(str(tmp_path)))

    (tmp_path / name).mkdir()
    fingerprints = [compute_fingerprint()]
    for size in (10, 20):
        # Deliberately invalid Parquet, so any attempt to read it would fail.
        (tmp_path / name / "load.parquet").write_bytes(b"x" * size)
        fingerprints.append(compute_fingerprint())
    assert len(set(fingerprints)) == 3 and compute_fingerprint() == fingerprints[-1]


def test_resume_rebuilds_only_downstream_of_changed_inputs(
    warehouse, raw, load_raw, load_lists
):
    downstream = {ENRICHED_TABLE, *MARTS}
    build.build_tables(warehouse, raw, load_lists("A,alpha"))
    build.build_tables(warehouse, raw, load_lists("A,aleph"), resume=True)
    assert relations_built_in_run(warehouse, 2) == {seeds.CALL_TYPE_TABLE, *downstream}

    reloaded = load_raw(record("3", final="A"))
    build.build_tables(warehouse, reloaded, load_lists("A,aleph"), resume=True)
    assert relations_built_in_run(warehouse, 3) == {STAGED_TABLE, *downstream}
    assert rows(warehouse.read("mart_final_call_types")) == [("aleph", 1)]


def test_reseed_updates_only_descriptions(warehouse, raw, load_lists):
    before = build.build_tables(warehouse, raw, load_lists("A,alpha")).relations[
        ENRICHED_TABLE
    ]
    seeds.reseed(warehouse, load_lists("B,beta"))
    after = warehouse.read(ENRICHED_TABLE)
    description_col = "final_call_type_desc"
    assert sorted(rows(after, INCIDENT_ID, description_col)) == [
        ("1", None),
        ("2", "beta"),
    ]
    assert dict(rows(warehouse.read("mart_final_call_types"))) == {None: 1, "beta": 1}
    assert after.columns == before.columns
    assert row_multiset(after.drop(description_col)) == row_multiset(
        before.drop(description_col)
    )


def test_reseed_publishes_nothing_if_a_code_list_is_invalid(warehouse, load_lists):
    with pytest.raises(DataTestError):
        seeds.reseed(warehouse, load_lists("A,alpha", "A,other"))
    assert warehouse.tables() == []


def test_publish_valid_requires_passing_data_tests(spark, warehouse):
    incidents = staged(
        spark, [record(" "), record(None, borough="X"), record("2", borough=" ")]
    )
    validation.publish_valid(warehouse, incidents)
    quarantined = warehouse.read(validation.QUARANTINE_TABLE)
    assert set(rows(quarantined, INCIDENT_ID, "reason")) == {
        (None, "null_id"),
        ("2", "borough"),
    }
    with pytest.raises(DataTestError, match="unique_id"):
        validation.publish_valid(warehouse, incidents.union(incidents))
    assert rows(warehouse.read(validation.VALID_TABLE), INCIDENT_ID) == [("",)]
