"""Test ingestion of recorded pulls and JSON files. The malformed documents are synthetic."""

import json
import uuid
from datetime import datetime
from pathlib import Path

import pytest

from sirenlake.functions.clock import TimeWindow
from sirenlake.jobs import with_shared_ctes
from sirenlake.plans import exchange, ingest
from sirenlake.schema import (
    INCIDENT_ID,
    LOADED_AT,
    RAW_SCHEMA,
    RESPONSE_SCHEMA,
    SOURCE_FIELDS,
)
from sirenlake.session import settings
from sirenlake.sources import json_files
from sirenlake.sources.pulls import compute_pull_progress
from tests.support import (
    assert_same_table,
    row_multiset,
    make_df,
    physical_plan,
    record,
    rows,
    run_sql,
    stop_before,
)


def page(*ids, opened="2025-06-01T00:00:00.000"):
    return json.dumps(
        [{INCIDENT_ID: incident_id, "incident_datetime": opened} for incident_id in ids]
    )


def recorded(spark, *requests):
    """Build a responses DataFrame from (pull ID, page number, attempt, status, body) tuples."""
    responses = [
        (
            request_id,
            pull_id,
            2 * page_no,
            2,
            attempt,
            datetime(2026, 1, 1),
            status,
            body,
        )
        for request_id, (pull_id, page_no, attempt, status, body) in enumerate(requests)
    ]
    return make_df(spark, responses, RESPONSE_SCHEMA)


def ids(df):
    return "".join(sorted(incident_id for (incident_id,) in rows(df, INCIDENT_ID)))


@pytest.fixture
def complete(spark):
    return recorded(
        spark,
        (1, 0, 1, 200, page("a", "b")),
        (1, 1, 1, None, None),
        (1, 1, 2, 503, "[]"),
        (1, 1, 3, 200, page("c")),
        (1, 2, 1, 200, page("c", "d")),
        (1, 2, 2, 200, page("x")),
        (1, 3, 1, 200, "[]"),
        (1, 4, 1, 200, page("y")),
    )


@pytest.fixture
def interrupted(spark):
    return recorded(
        spark,
        (1, 0, 1, 200, page("e", "f")),
        *[(1, 1, attempt, 200, page("x")[:-1]) for attempt in (1, 2, 3)],
        (1, 1, 4, 200, page("g")),
        (1, 2, 1, 200, page("h")),
        (1, 3, 1, 200, "[]"),
        (2, 0, 1, 200, page("i")),
    )


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_full_refresh_loads_records_with_single_run_id_and_timestamp(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    started_at = datetime.now()
    raw_df = ingest.ingest_full_refresh(spark, data_dir)
    assert raw_df.schema == RAW_SCHEMA
    expected = run_sql(data_dir, with_shared_ctes("FROM pulled"))
    assert_same_table(raw_df.select(*SOURCE_FIELDS).toArrow(), expected)
    [(run_id, loaded_at)] = row_multiset(raw_df, "run_id", LOADED_AT)
    assert uuid.UUID(run_id) and started_at <= loaded_at <= datetime.now()


def test_pull_uses_first_successful_attempts_and_ends_at_empty_page(
    warehouse, complete
):
    report = ingest.full_refresh(warehouse, complete, strict=True)
    assert (report.rows, report.pulls, report.partial_pulls) == (5, 1, 0)
    assert ids(warehouse.read(ingest.RAW_TABLE)) == "abccd"
    assert rows(ingest.summarize_pulls(complete)) == [(1, "complete", 6, 3, 5, 2)]


def test_pull_summary_counts_duplicate_failed_requests(spark):
    duplicate_requests = [(1, 0, 1, 503, None), (1, 0, 2, 200, page("a", "b"))] * 2
    summary = ingest.summarize_pulls(
        recorded(spark, *duplicate_requests, (2, 0, 4, 200, page("late")))
    )
    assert sorted(rows(summary)) == [
        (1, "unfinished", None, 1, 2, 2),
        (2, "failed", 0, 0, 0, 0),
    ]


def test_full_refresh_respects_attempt_limit_and_target_table(warehouse, complete):
    ingest.full_refresh(warehouse, complete, table="impatient", attempts=2)
    assert (
        warehouse.tables() == ["impatient"] and ids(warehouse.read("impatient")) == "ab"
    )


def test_partial_pull_overwrites_table_with_warning(
    warehouse, complete, interrupted, caplog
):
    ingest.full_refresh(warehouse, complete)
    report = ingest.full_refresh(warehouse, interrupted)
    raw_df = warehouse.read(ingest.RAW_TABLE)
    assert ids(raw_df) == "efi" and row_multiset(raw_df, "run_id") == {
        (report.stamp.run_id,): 3
    }
    assert "2 of 2 pulls did not reach their last page" in caplog.text


def test_strict_mode_rejects_partial_pull_and_preserves_table(
    warehouse, complete, interrupted
):
    ingest.full_refresh(warehouse, complete)
    with pytest.raises(ingest.PartialPullError):
        ingest.full_refresh(warehouse, interrupted, strict=True)
    assert ids(warehouse.read(ingest.RAW_TABLE)) == "abccd"


def test_empty_load_creates_empty_table(spark, warehouse):
    assert (
        ingest.full_refresh(warehouse, recorded(spark, (1, 0, 1, 200, "[]"))).rows == 0
    )
    assert warehouse.read(ingest.RAW_TABLE).schema == RAW_SCHEMA


def test_window_bounds_are_inclusive_with_millisecond_precision(spark, warehouse):
    timestamps = {
        "a": "2025-04-30T23:59:59.999",
        "b": "2025-05-01",
        "c": "2025-12-31 23:59:59.999",
        "d": "2026-01-01T00:00:00.000",
        "e": "n/a",
    }
    pages = [
        (1, i, 1, 200, page(key, opened=timestamps[key]))
        for i, key in enumerate(timestamps)
    ]
    ingest.full_refresh(warehouse, recorded(spark, *pages))
    assert ids(warehouse.read(ingest.RAW_TABLE)) == "bc"


def test_schema_inference_adds_columns_only_from_loaded_records(spark, warehouse):
    in_window_record = {"incident_datetime": "2025-06-01", "Borough": "x", "note": None}
    body = json.dumps(
        [in_window_record, {"incident_datetime": "2020-06-01", "too_early": "1"}]
    )
    responses = recorded(spark, (1, 0, 1, 200, body))
    report = ingest.full_refresh(warehouse, responses, infer_schema=True)
    assert report.extra_columns == {"Borough_2": "Borough", "note": "note"}
    raw_df = warehouse.read(ingest.RAW_TABLE)
    assert rows(raw_df, "borough", *report.extra_columns) == [(None, "x", None)]


def test_response_bodies_are_not_shuffled_above_broadcast_threshold(spark):
    responses = recorded(
        spark, *((1, page_no, 1, 200, page("a")) for page_no in range(3000))
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        plan = physical_plan(compute_pull_progress(responses).records(responses))
    assert "Exchange hashpartitioning" not in plan


def test_resume_skips_ingested_pages_and_is_idempotent(warehouse, interrupted):
    first = ingest.resume_pulls(warehouse, interrupted)
    second = ingest.resume_pulls(
        warehouse, interrupted.where("page_offset > 0"), max_attempts=None
    )
    third = ingest.resume_pulls(warehouse, interrupted, max_attempts=None)
    assert ids(first) == "efi" and ids(second.where("landed_in_run = 2")) == "gh"
    assert set(first.inputFiles()) < set(second.inputFiles()) == set(third.inputFiles())
    assert set(SOURCE_FIELDS) < set(third.columns)
    progress = warehouse.read(ingest.PROGRESS_TABLE)
    assert sorted(rows(progress, "outcome", "next_offset")) == [
        ("complete", 6),
        ("unfinished", 2),
    ]


def test_failure_before_progress_commit_does_not_duplicate_records(
    warehouse, interrupted
):
    ingest.resume_pulls(warehouse, interrupted)
    with stop_before(ingest.PROGRESS_TABLE):
        ingest.resume_pulls(warehouse, interrupted, max_attempts=None)
    assert (
        ids(ingest.resume_pulls(warehouse, interrupted, max_attempts=None)) == "efghi"
    )


def test_malformed_documents_are_quarantined_with_raw_text(spark, warehouse, tmp_path):
    texts = {
        1: '[\n{"borough": "", "extra": 1},\n{"zipcode": null}\n]',
        2: "[]",
        3: page("a")[:-1],
    }
    for request_id, text in {**texts, 4: ""}.items():
        (tmp_path / f"{request_id}.json").write_text(text)
    report = exchange.load_documents(
        warehouse, json_files.read_documents(spark, str(tmp_path))
    )
    expected = [(1, "loaded", 2, 1), (2, "empty", 0, 0), (3, "quarantined", 0, 0)]
    assert sorted(rows(report)) == [*expected, (4, "quarantined", 0, 0)]
    assert dict(rows(warehouse.read(exchange.DOCUMENT_QUARANTINE_TABLE))) == {
        3: texts[3],
        4: "",
    }
    assert row_multiset(warehouse.read(exchange.DOCUMENT_RECORD_TABLE), "borough") == {
        ("",): 1,
        (None,): 1,
    }


def test_load_documents_compacts_small_files(spark, warehouse, tmp_path):
    parallelism = spark.sparkContext.defaultParallelism
    for request_id in range(50 * parallelism):
        (tmp_path / f"{request_id}.json").write_text("[{}]")
    exchange.load_documents(warehouse, json_files.read_documents(spark, str(tmp_path)))
    records_df = warehouse.read(exchange.DOCUMENT_RECORD_TABLE)
    assert (
        records_df.count() == 50 * parallelism
        and len(records_df.inputFiles()) <= parallelism
    )


def test_empty_files_are_detected_in_one_scan_without_collecting_paths(
    spark, tmp_path, monkeypatch
):
    texts = {1: "[{}]", 2: "", 3: "[]", 4: ""}
    for request_id, text in texts.items():
        (tmp_path / f"{request_id}.json").write_text(text)
    monkeypatch.setattr(
        type(spark.range(0)), "inputFiles", lambda _: pytest.fail("paths fetched")
    )
    documents = json_files.read_documents(spark, str(tmp_path))
    assert physical_plan(documents).count("FileScan binaryFile") == 1
    assert sorted(rows(documents)) == sorted(texts.items())


def test_export_round_trips_and_respects_records_per_file(spark, tmp_path):
    edge_cases = ["", None, " a\t", '"\\\n', "\u00a0\u5165\U0001f691"]
    raw_df = make_df(
        spark, [record("1", opened="2024-01-01", area=text) for text in edge_cases * 2]
    )
    window = TimeWindow(datetime(2024, 1, 1), datetime(2024, 1, 1))
    exported = exchange.export_window(raw_df, str(tmp_path / "all"), window)
    assert row_multiset(exported) == row_multiset(raw_df, *SOURCE_FIELDS)

    json_files.write_records(
        raw_df.coalesce(1), str(tmp_path / "split"), records_per_file=4
    )
    line_counts = [
        path.read_bytes().count(b"\n")
        for path in Path(tmp_path, "split").glob("part-*")
    ]
    assert sorted(line_counts) == [2, 4, 4]


def test_field_profile_counts_duplicate_key_once_using_last_value(spark):
    body = '[{"k": 1, "borough": "x", "k": null}, {"k": null, "k": {"zipcode": 1}}, {"K": "1"}]'
    profile = exchange.profile_json_fields(
        recorded(spark, (1, 0, 1, 200, body), (1, 1, 1, 502, body))
    )
    counts = {name: tuple(stats) for name, *stats in rows(profile)}
    assert len(counts) == 33
    assert (counts["k"], counts["K"]) == ((False, 2, 1, 1), (False, 1, 1, 0))
    assert (counts["borough"], counts["zipcode"]) == ((True, 1, 1, 0), (True, 0, 0, 0))
