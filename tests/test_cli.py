"""Test the CLI end to end, from recorded responses to mart queries. All inputs are synthetic."""

import json

import pytest

from sirenlake import cli
from sirenlake.jobs import get_all_jobs
from sirenlake.plans.marts import DESCRIBED_MARTS
from sirenlake.plans.seeds import CODE_TABLES
from sirenlake.schema import INCIDENT_ID, OPENED_AT, RESPONSE_SCHEMA
from tests.support import FIRST_LOAD, record, rows, write_parquet


@pytest.fixture
def run(warehouse, capsys):
    def run_command(*args, status=0):
        assert cli.main([*map(str, args), "--warehouse", warehouse.root]) == status
        return capsys.readouterr().out

    return run_command


@pytest.fixture
def lists(tmp_path):
    (tmp_path / "types.csv").write_text("code,text\nA,alpha")
    (tmp_path / "outcomes.csv").write_text("code,text\n05,drill")
    return (
        "--call-types",
        tmp_path / "types.csv",
        "--dispositions",
        tmp_path / "outcomes.csv",
    )


def recorded(tmp_path, *attempts_and_pages):
    """Write one pull whose pages succeed on the given attempts and return its CLI arguments."""
    responses = [
        (page_no, 1, page_no, 1, attempt, FIRST_LOAD, 200, json.dumps(page))
        for page_no, (attempt, page) in enumerate(attempts_and_pages)
    ]
    return "--responses", write_parquet(
        tmp_path / "responses.parquet", responses, RESPONSE_SCHEMA
    )


def test_refresh_from_responses_feeds_marts_and_reports(
    run, lists, tmp_path, warehouse
):
    page = [
        {INCIDENT_ID: day, OPENED_AT: day, "borough": "bronx", "final_call_type": "A"}
        for day in ("2024-01-01", "2024-01-02", "2024-01-03")
    ]
    window_args = "--start", "2024-01-02", "--end", "2024-02-01"
    output = run(
        "refresh", *recorded(tmp_path, (1, page), (1, [])), *window_args, *lists
    )
    assert "2 rows from 1 pulls" in output and output.count("PASS") == 3
    assert "|alpha               |2 " in run(
        "sql", "SELECT * FROM mart_final_call_types"
    )
    run("validate")
    run("report", "daily_demand_trend")
    assert sorted(rows(warehouse.read("daily_demand_trend"), "year_to_date")) == [
        (1,),
        (2,),
    ]


def test_validate_shows_violations_and_fails(run, lists, tmp_path, warehouse):
    run(
        "append",
        write_parquet(tmp_path / "load.parquet", [record("1", borough="bklyn")]),
    )
    run("build", *lists)
    output = run("validate", status=1)
    assert "BKLYN" in output and "accepted_borough: FAIL (1 rows)" in output
    run("publish-valid")
    assert rows(warehouse.read("quarantined_incidents"), "reason") == [("borough",)]


def test_resume_continues_pull_after_retries_are_exhausted(run, tmp_path, warehouse):
    source_args = recorded(
        tmp_path, (1, [{INCIDENT_ID: "a"}]), (4, [{INCIDENT_ID: "b"}]), (1, [])
    )
    assert "failed" in run("resume", *source_args)
    assert "complete" in run("resume", *source_args, "--attempts", 6)
    landed = warehouse.read("landed_records")
    assert sorted(rows(landed, INCIDENT_ID, "landed_in_run")) == [("a", 1), ("b", 2)]


def test_load_json_and_export_round_trip(run, tmp_path):
    (tmp_path / "7.json").write_text(
        json.dumps([{OPENED_AT: "2025-06-01"}, {OPENED_AT: "2020-06-01"}])
    )
    (tmp_path / "8.json").write_text("<html>")
    assert "quarantined" in run("load-json", tmp_path)
    run("export", tmp_path / "out", "--raw-table", "document_records")
    exported = "".join(path.read_text() for path in (tmp_path / "out").glob("part-*"))
    assert json.loads(exported) == {OPENED_AT: "2025-06-01"}


def test_maintenance_commands_work_on_a_built_warehouse(
    run, lists, tmp_path, warehouse
):
    def read_rows(name, *columns):
        return sorted(rows(warehouse.read(name), INCIDENT_ID, *columns))

    may, june = (record(n, opened=f"2025-0{n}-01", final="A") for n in "56")
    run("append", write_parquet(tmp_path / "load.parquet", [may, may, june]))
    for command in ("compact", "rejects", "history"):
        run(command)
    assert read_rows("compact_records", "copies") == [("5", 2), ("6", 1)]
    assert read_rows("rejected_records", "reason") == [("5", "superseded")]
    assert read_rows("incident_history", "version_no") == [("5", 1), ("6", 1)]

    run("build", *lists)
    (tmp_path / "types.csv").write_text("code,text\nA,aleph")
    run("reseed", *lists)
    assert read_rows("enrich_incidents", "final_call_type_desc") == [
        ("5", "aleph"),
        ("6", "aleph"),
    ]
    superseded = {path.split("/")[-2] for path in run("unused").splitlines()}
    assert superseded == {"enrich_incidents", *CODE_TABLES, *DESCRIBED_MARTS}
    run("star")
    assert warehouse.read("fact_incidents").count() == 2

    backfill_path = write_parquet(
        tmp_path / "again.parquet", [record("7", opened="2025-06-30")]
    )
    run("replace-months", backfill_path, "2025-06")
    assert read_rows("incidents_by_month", "origin") == [
        ("5", "stored"),
        ("7", "repulled"),
    ]


def test_merge_and_stream_persist_tables_across_runs(run, tmp_path):
    run(
        "append",
        write_parquet(tmp_path / "earlier.parquet", [record("0", borough="bklyn")]),
    )
    batches = [
        [record("1"), record("2")],
        [record("2", borough="unknown", seconds="5"), record("3")],
    ]
    for batch_id, batch in enumerate(batches):
        run("merge", write_parquet(tmp_path / "inbox" / f"{batch_id}.parquet", batch))
        run("stream", "stage", tmp_path / "inbox")
    assert "|3 " in run("sql", "SELECT sum(total_incidents) FROM daily_incident_counts")
    assert "|3 " in run("sql", "SELECT count(*) FROM merged_incidents")
    assert "|2 " in run("sql", "SELECT count(*) FROM live_incidents")
    run("validate", "--incidents", "merged_incidents", status=1)
    run("validate", "--incidents", "live_incidents")


def test_views_exclude_retracted_load(run, lists, tmp_path):
    run(
        "append",
        write_parquet(
            tmp_path / "load.parquet", [record("1"), record("2", run_id="x")]
        ),
    )
    run("build", "--views", *lists)
    assert "removed" in run("retract", "x")
    for table in ("mart_rank_boroughs", "daily_incident_counts"):
        assert "|1 " in run("sql", f"SELECT total_incidents FROM {table}")


def test_failed_command_logs_error_and_exits_nonzero(run, lists, tmp_path, caplog):
    run("ingest", "--strict", *recorded(tmp_path, (1, [{}])), status=1)
    run("build", *lists, status=1)
    assert (
        "did not reach their last page" in caplog.text
        and "no table raw_records" in caplog.text
    )


def test_jobs_are_listed_and_run_by_name(spark, data_root, tmp_path, capsys):
    assert cli.main(["jobs"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        get_all_jobs()
    )
    data_dir = str(data_root / "sf0.001")
    output_dir = str(tmp_path / "ranking")
    cli.main(["run", "mart_rank_boroughs", "--data", data_dir, "--output", output_dir])
    assert spark.read.parquet(output_dir).where("rank = 1").count() == 1


@pytest.mark.parametrize("command", cli.COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([command, "--help"])
    assert f"usage: sirenlake {command}" in capsys.readouterr().out
