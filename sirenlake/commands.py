"""CLI command handlers. Each handler's docstring is used as its help text."""

import inspect
import os
from argparse import Namespace
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.streaming import StreamingQuery

from sirenlake import reporting
from sirenlake.functions.clock import TimeWindow
from sirenlake.jobs import get_all_jobs
from sirenlake.plans import (
    audits,
    build,
    compaction,
    exchange,
    history,
    incremental,
    ingest,
    retraction,
    seeds,
    star,
    validation,
)
from sirenlake.plans.staging import stage
from sirenlake.schema import INCIDENT_ID, RAW_SCHEMA, RESPONSE_SCHEMA
from sirenlake.session import start_session
from sirenlake.sources.code_lists import CodeLists, read_code_files
from sirenlake.sources.json_files import read_documents
from sirenlake.sources.service import PagedService
from sirenlake.storage.warehouse import Warehouse, publish_temp_view
from sirenlake.streaming import alerts, bursts, incidents, landing, windows
from sirenlake.streaming.runtime import StreamRunner, await_queries, read_folder_stream

TOKEN_ENV_VAR = "APP_TOKEN"
SERVICE_OPTIONS = ("page_size", "timeout_seconds", "retry_seconds", "connections")


def _start_alert_streams(runner: StreamRunner, raw: DataFrame) -> list[StreamingQuery]:
    call_types_df = runner.warehouse.read(seeds.CALL_TYPE_TABLE)
    return alerts.raise_slow_urgent_alerts(runner, raw, call_types_df)


# Streaming jobs by name. "land" reads recorded responses; all others read raw records.
STREAMS = {
    "land": landing.land_responses,
    "quality": landing.monitor_quality,
    "stage": incidents.keep_staged,
    "response-categories": incidents.keep_response_categories,
    "hourly-demand": windows.keep_hourly_demand,
    "sliding-response": windows.keep_sliding_response,
    "bursts": bursts.keep_bursts,
    "closures": alerts.track_closures,
    "urgent-alerts": _start_alert_streams,
}


def _open_warehouse(args: Namespace) -> Warehouse:
    return Warehouse(start_session(args.spark_ui), args.warehouse, args.database)


def _get_time_window(args: Namespace) -> TimeWindow:
    return TimeWindow(args.start, args.end)


def _bootstrap_incremental_merge(warehouse: Warehouse, args: Namespace) -> None:
    if (
        warehouse.exists(args.raw_table)
        and incremental.latest_version_table(warehouse).last_batch < 0
    ):
        incremental.merge_load(warehouse, warehouse.read(args.raw_table))


def _read_raw_load(spark: SparkSession, args: Namespace) -> DataFrame:
    return spark.read.schema(RAW_SCHEMA).parquet(args.load)


def _read_code_lists(spark: SparkSession, args: Namespace) -> CodeLists:
    return read_code_files(spark, args.call_types, args.dispositions)


def _fetch_responses(
    spark: SparkSession, args: Namespace, first_offset: int = 0
) -> DataFrame:
    if args.responses:
        return spark.read.schema(RESPONSE_SCHEMA).parquet(args.responses)
    options = {name: getattr(args, name) for name in (*SERVICE_OPTIONS, "attempts")}
    service = PagedService(args.url, token=os.environ.get(TOKEN_ENV_VAR, ""), **options)
    return ingest.pull_service(
        spark,
        service,
        window=_get_time_window(args),
        pull_id=args.pull_id,
        first_offset=first_offset,
    )


def _print_test_results(results: Sequence[Row]) -> None:
    for result in results:
        status = "PASS" if result.passed else f"FAIL ({result.failing_rows} rows)"
        print(f"{result.test_name}: {status}")


def run_ingest(args: Namespace) -> None:
    """Fully refresh the raw table from the live service or from recorded responses."""
    warehouse = _open_warehouse(args)
    report = ingest.full_refresh(
        warehouse,
        _fetch_responses(warehouse.spark, args),
        table=args.raw_table,
        window=_get_time_window(args),
        attempts=args.attempts,
        strict=args.strict,
        infer_schema=args.infer_schema,
    )
    print(
        f"load {report.stamp.run_id}: {report.rows} rows from {report.pulls} pulls, "
        f"{report.partial_pulls} of them partial"
    )
    for column, key in report.extra_columns.items():
        print(f"undeclared key {key!r} is in column {column}")
    if failure_message := ingest.describe_pull_failure(
        warehouse.replace(ingest.FAILURE_TABLE, report.failures)
    ):
        print(failure_message)


def run_resume(args: Namespace) -> None:
    """Ingest a pull page by page, resuming where the previous run of this command stopped."""
    warehouse = _open_warehouse(args)
    first_offset = ingest.get_resume_offset(warehouse, args.pull_id)
    ingest.resume_pulls(
        warehouse, _fetch_responses(warehouse.spark, args, first_offset), args.attempts
    )
    warehouse.read(ingest.PROGRESS_TABLE).groupBy("outcome").count().show()


def run_append(args: Namespace) -> None:
    """Append a Parquet load of raw records to the raw table, creating the table if needed."""
    warehouse = _open_warehouse(args)
    warehouse.append(args.raw_table, _read_raw_load(warehouse.spark, args))


def run_load_json(args: Namespace) -> None:
    """Load a folder of saved responses, named <request id>.json, and quarantine malformed ones."""
    warehouse = _open_warehouse(args)
    status_df = exchange.load_documents(
        warehouse, read_documents(warehouse.spark, args.folder)
    )
    status_df.groupBy("load_status").count().show()


def run_export(args: Namespace) -> None:
    """Export the raw records in a time window to a new folder of JSON files."""
    exchange.export_window(
        _open_warehouse(args).read(args.raw_table), args.folder, _get_time_window(args)
    )


def run_build(args: Namespace) -> None:
    """Build the code tables, staged and enriched incidents and marts, and run the data tests."""
    warehouse = _open_warehouse(args)
    raw = warehouse.read(args.raw_table)
    code_lists = _read_code_lists(warehouse.spark, args)
    if args.views:
        result = build.build_persistent_views(warehouse, code_lists, args.raw_table)
    else:
        result = build.build_tables(warehouse, raw, code_lists, resume=args.resume)
        build.count_relation_rows(result.relations).orderBy("relation_name").show(
            truncate=False
        )
    _print_test_results(result.tests)


def run_refresh(args: Namespace) -> None:
    """Refresh the marts end to end: run ingest, then build."""
    run_ingest(args)
    run_build(args)


def run_validate(args: Namespace) -> int:
    """Validate the staged incidents, show violations, and exit with 1 if any test fails."""
    staged_df = _open_warehouse(args).read(args.incidents)
    results = validation.validate(staged_df).collect()
    failed_tests = [result.test_name for result in results if not result.passed]
    for name in failed_tests:
        validation.violations(staged_df)[name].show(truncate=False)
    _print_test_results(results)
    return 1 if failed_tests else 0


def run_publish_valid(args: Namespace) -> None:
    """Publish the staged incidents that pass the data tests, and quarantine the others."""
    warehouse = _open_warehouse(args)
    validation.publish_valid(warehouse, warehouse.read(args.incidents))


def run_star(args: Namespace) -> None:
    """Publish or refresh a fact table and its four dimensions from a built warehouse."""
    warehouse = _open_warehouse(args)
    code_lists = CodeLists(*map(warehouse.read, seeds.CODE_TABLES))
    star.publish_star(warehouse, warehouse.read(args.incidents), code_lists)


def run_report(args: Namespace) -> None:
    """Publish reports and models from the staged incidents of a built warehouse."""
    warehouse = _open_warehouse(args)
    names = reporting.REPORTS if "all" in args.names else args.names
    for name in reporting.publish_reports(
        warehouse, warehouse.read(args.incidents), names
    ):
        print(f"published {name}")


def run_merge(args: Namespace) -> None:
    """Upsert a Parquet load into merged_incidents and refresh the daily counts.

    On the first run, merged_incidents is bootstrapped from the raw table.
    """
    warehouse = _open_warehouse(args)
    _bootstrap_incremental_merge(warehouse, args)
    incremental.merge_load(warehouse, _read_raw_load(warehouse.spark, args))
    incremental.refresh_daily_counts(warehouse)


def run_retract(args: Namespace) -> None:
    """Retract loads from the raw table, and update merged_incidents and the daily counts."""
    warehouse = _open_warehouse(args)
    _bootstrap_incremental_merge(warehouse, args)
    retraction.retract(warehouse, args.run_ids, args.raw_table).groupBy(
        "effect"
    ).count().show()
    incremental.refresh_daily_counts(warehouse)


def run_replace_months(args: Namespace) -> None:
    """Overwrite the given partitions of the monthly incident table from a Parquet load."""
    warehouse = _open_warehouse(args)
    if not warehouse.exists(incremental.MONTHLY_TABLE):
        incremental.write_by_month(warehouse, warehouse.read(args.incidents))
    incremental.replace_months(
        warehouse, stage(_read_raw_load(warehouse.spark, args)), args.months
    )


def run_reseed(args: Namespace) -> None:
    """Load new code lists and refresh the descriptions in the enriched incidents and marts."""
    warehouse = _open_warehouse(args)
    seeds.reseed(warehouse, _read_code_lists(warehouse.spark, args))


def run_compact(args: Namespace) -> None:
    """Publish the deduplicated raw records with their occurrence counts."""
    warehouse = _open_warehouse(args)
    compaction.compact(warehouse, warehouse.read(args.raw_table))


def run_rejects(args: Namespace) -> None:
    """Publish the raw rows rejected during staging, with the rejection reason."""
    warehouse = _open_warehouse(args)
    warehouse.replace(
        audits.REJECT_TABLE, audits.rejected_rows(warehouse.read(args.raw_table))
    )


def run_history(args: Namespace) -> None:
    """Publish each incident's version history with validity intervals."""
    warehouse = _open_warehouse(args)
    with_id_df = warehouse.read(args.raw_table).dropna(subset=[INCIDENT_ID])
    warehouse.replace(history.HISTORY_TABLE, history.build_version_history(with_id_df))


def run_stream(args: Namespace) -> None:
    """Run a streaming job on Parquet files arriving in a folder, resuming from its checkpoint."""
    warehouse = _open_warehouse(args)
    schema = RESPONSE_SCHEMA if args.name == "land" else RAW_SCHEMA
    stream_df = read_folder_stream(
        warehouse.spark, args.folder, schema, args.files_per_batch
    )
    await_queries(
        STREAMS[args.name](
            StreamRunner(warehouse, args.interval, args.state_partitions), stream_df
        )
    )


def run_sql(args: Namespace) -> None:
    """Run a SQL query that references the published tables by name."""
    warehouse = _open_warehouse(args)
    for name in warehouse.tables():
        publish_temp_view(name, warehouse.read(name))
    warehouse.spark.sql(args.query).show(args.rows, truncate=False)


def list_unused(args: Namespace) -> None:
    """List unreferenced folders left by superseded or aborted writes."""
    warehouse = _open_warehouse(args)
    for table in warehouse.tables():
        for folder in warehouse.unused_folders(table):
            print(folder)


def run_job(args: Namespace) -> None:
    """Run a built-in job on a data folder, and show or save its result."""
    result_df = get_all_jobs()[args.name](start_session(args.spark_ui), args.data)
    if args.output:
        result_df.write.save(args.output, args.format, header=True)
    else:
        result_df.show(args.rows, truncate=False)


def list_jobs(args: Namespace) -> None:
    """List the built-in jobs."""
    for name, job in get_all_jobs().items():
        print(f"{name:30} {inspect.getdoc(job).splitlines()[0]}")
