"""Raw table ingestion: full refresh, live pull, resumable pull and append."""

import itertools
import logging
import re
import uuid
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StringType

from sirenlake.functions.clock import TimeWindow, time_literal
from sirenlake.functions.documents import error_text, parse_objects
from sirenlake.functions.numeric import sum_if
from sirenlake.functions.parsing import parse_time
from sirenlake.jobs import job
from sirenlake.operators.joins import null_safe_join
from sirenlake.plans.staging import cleaned
from sirenlake.schema import (
    INCIDENT_ID,
    LOADED_AT,
    OPENED_AT,
    RAW_SCHEMA,
    SOURCE_FIELDS,
)
from sirenlake.sources.pulls import (
    COMPLETE,
    DECLARED_COLUMNS,
    MAX_ATTEMPTS,
    PullProgress,
    explode_records,
    compute_pull_progress,
)
from sirenlake.sources.service import PagedService
from sirenlake.sources.tables import RAW, REPULLED, RESPONSES, read_table
from sirenlake.storage import scratch
from sirenlake.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

RAW_TABLE = "raw_records"
LANDED_TABLE = "landed_records"
PROGRESS_TABLE = "pull_progress"
FAILURE_TABLE = "failed_requests"

# Above this limit, undeclared keys are data rather than field names and make the table unusable.
MAX_EXTRA_COLUMNS = 5000

# The default extract window, applied to the incident open time.
EXTRACT_WINDOW = TimeWindow(
    datetime(2025, 5, 1), datetime(2025, 12, 31, 23, 59, 59, 999000)
)


class PartialPullError(RuntimeError):
    """Raised in strict mode when a pull did not reach its last page."""


@dataclass(frozen=True)
class Stamp:
    """Audit metadata for a load. Set before any task starts, so task retries use the same values."""

    run_id: str
    loaded_at: datetime

    @classmethod
    def now(cls) -> "Stamp":
        return cls(str(uuid.uuid4()), datetime.now())

    def apply(self, records: DataFrame) -> DataFrame:
        return records.withColumns(
            {"run_id": F.lit(self.run_id), LOADED_AT: time_literal(self.loaded_at)}
        )


@dataclass(frozen=True)
class LoadReport:
    """Summary of a full refresh, including rows written and the number of incomplete pulls.

    ``extra_columns`` maps each column outside the declared schema to its source key, and
    ``failures`` is the result of :func:`failed_requests`.
    """

    stamp: Stamp
    rows: int
    pulls: int
    partial_pulls: int
    extra_columns: dict[str, str]
    failures: DataFrame


def filter_by_open_time(raw: DataFrame, window: TimeWindow) -> DataFrame:
    """Return the raw records opened in ``window``, dropping missing or unparseable open times."""
    return raw.where(window.contains(cleaned(OPENED_AT)))


def failed_requests(responses: DataFrame, progress: PullProgress) -> DataFrame:
    """Return failed requests with their failure reason and a ``stopped_pull`` flag.

    Only covers the pages that were ingested and the page on which a pull stopped.
    """
    page_keys = ["pull_id", "page_offset"]
    status = F.col("http_status")
    pages_with_failures = (
        progress.pages.join(progress.pulls, "pull_id")
        .where("page_offset <= next_offset AND NOT attempt <=> 1")
        .select(*page_keys, F.col("attempt").alias("answer"))
    )
    if progress.max_attempts is not None:
        responses = responses.where(F.col("attempt") <= progress.max_attempts)
    reason = F.when(status.isNull(), "no_response").when(status != 200, "http_error")
    return (
        responses.join(pages_with_failures, page_keys)
        .where("answer IS NULL OR attempt < answer")
        .select(
            "request_id",
            *page_keys,
            "attempt",
            status,
            reason.otherwise("bad_body").alias("reason"),
            error_text(F.col("body")).alias("error_text"),
            F.col("answer").isNull().alias("stopped_pull"),
        )
    )


def describe_pull_failure(failures: DataFrame) -> str | None:
    """Describe the last error of the first pull that exhausted its retries, or return None."""
    truncated = failures.withColumn("error_text", F.left("error_text", F.lit(200)))
    failure = (
        truncated.where("stopped_pull").orderBy("pull_id", F.desc("attempt")).first()
    )
    return failure and (
        f"pull {failure.pull_id} stopped at offset {failure.page_offset}: "
        f"{failure.reason}, status {failure.http_status}, {failure.error_text!r}"
    )


def extra_columns(responses: DataFrame, window: TimeWindow | None) -> dict[str, str]:
    """Map column names to undeclared record keys, sanitizing names and resolving collisions."""

    def in_window(record: Column) -> Column:
        entries = F.filter(
            F.map_entries(record), lambda entry: entry["key"] == OPENED_AT
        )
        return window.contains(
            parse_time(F.try_element_at(entries, F.lit(-1))["value"])
        )

    records = parse_objects(F.col("body"), MapType(StringType(), StringType()))
    if window:
        records = F.filter(records, in_window)
    keys = F.array_except(
        F.flatten(F.transform(records, F.map_keys)), F.lit(list(SOURCE_FIELDS))
    )
    extra_keys = (
        responses.select(F.explode(keys)).distinct().take(MAX_EXTRA_COLUMNS + 1)
    )
    if len(extra_keys) > MAX_EXTRA_COLUMNS:
        raise ValueError(
            f"the records have more than {MAX_EXTRA_COLUMNS} undeclared keys"
        )
    columns = {}
    used_names = {*RAW_SCHEMA.names, "record_no"}
    for (key,) in sorted(extra_keys):
        name = stem = re.sub(
            r"^(?![A-Za-z])", "field_", re.sub(r"\W", "_", key, flags=re.ASCII)
        )
        for suffix in itertools.count(2):
            if name.lower() not in used_names:
                break
            name = f"{stem}_{suffix}"
        columns[name] = key
        used_names.add(name.lower())
    return columns


def full_refresh(
    warehouse: Warehouse,
    responses: DataFrame,
    *,
    table: str = RAW_TABLE,
    window: TimeWindow | None = EXTRACT_WINDOW,
    attempts: int = MAX_ATTEMPTS,
    strict: bool = False,
    infer_schema: bool = False,
    stamp: Stamp | None = None,
) -> LoadReport:
    """Overwrite the raw ``table`` with the records in ``responses``, adding audit columns.

    An incomplete pull loads the pages before the failure and logs a warning or, if ``strict``,
    fails the load. With ``infer_schema``, each undeclared record key also becomes a column. The
    existing table is kept until the new one is fully written.
    """
    progress = compute_pull_progress(responses, attempts)
    total, partial = progress.pulls.agg(
        F.count("*"), F.count_if(F.col("outcome") != COMPLETE)
    ).first()
    failures = failed_requests(responses, progress)
    if partial:
        message = f"{partial} of {total} pulls did not reach their last page"
        if strict:
            raise PartialPullError(
                "; ".join(filter(None, [message, describe_pull_failure(failures)]))
            )
        log.warning("%s; loading the pages that they did fetch", message)

    valid_responses = progress.answers(responses)
    inferred_columns = extra_columns(valid_responses, window) if infer_schema else {}
    columns = {**DECLARED_COLUMNS, **inferred_columns}
    records = explode_records(valid_responses, F.col("body"), columns=columns).drop(
        "record_no"
    )
    if window:
        records = filter_by_open_time(records, window)
    stamp = stamp or Stamp.now()
    output, observation = scratch.observe_row_count(stamp.apply(records))
    warehouse.replace(table, output, notes={"extra_columns": inferred_columns})
    report = LoadReport(
        stamp, observation.get["rows"], total, partial, inferred_columns, failures
    )
    log.info("load %s wrote %d rows to %s", stamp.run_id, report.rows, table)
    return report


def pull_service(
    spark: SparkSession,
    service: PagedService,
    *,
    window: TimeWindow = EXTRACT_WINDOW,
    pull_id: int = 1,
    first_offset: int = 0,
) -> DataFrame:
    """Paginate the live API, filtering by ``window`` server-side, and return the stored responses."""
    start, end = (
        time.isoformat(timespec="milliseconds") for time in (window.start, window.end)
    )
    first_page = spark.range(1).select(
        *map(F.lit, (pull_id, first_offset, service.page_size))
    )
    return replace(service, where=f"{OPENED_AT} between '{start}' and '{end}'").pull(
        first_page.toDF("pull_id", "page_offset", "page_limit")
    )


def resume_pulls(
    warehouse: Warehouse, responses: DataFrame, max_attempts: int | None = MAX_ATTEMPTS
) -> DataFrame:
    """Resume each pull from its checkpoint, and return all records landed so far.

    Each run writes its own partition and saves the checkpoint last. A run that fails in between is
    retried with the same run number and overwrites that partition, so no page is loaded twice.
    """
    run = warehouse.notes(PROGRESS_TABLE).get("run", 0) + 1
    checkpoint = warehouse.read(PROGRESS_TABLE) if run > 1 else None
    if checkpoint is not None:
        is_pending = (F.col("outcome") != COMPLETE) & (
            F.col("page_offset") >= F.col("next_offset")
        )
        responses = (
            null_safe_join(responses, checkpoint, ["pull_id"], "left")
            .where(F.col("outcome").isNull() | is_pending)
            .select(*responses.columns)
        )

    progress = compute_pull_progress(responses, max_attempts)
    records = progress.records(responses).withColumn("landed_in_run", F.lit(run))
    landed = warehouse.replace_partitions(LANDED_TABLE, records, "landed_in_run", [run])
    pull_states = progress.pulls
    if checkpoint is not None:
        pull_states = pull_states.unionByName(
            checkpoint.join(pull_states, "pull_id", "left_anti")
        )
    warehouse.replace(PROGRESS_TABLE, pull_states, notes={"run": run})
    return landed


def get_resume_offset(warehouse: Warehouse, pull_id: int) -> int:
    """Return the first offset :func:`resume_pulls` has not landed for a pull, or 0 if it is new."""
    if not warehouse.exists(PROGRESS_TABLE):
        return 0
    checkpoint = (
        warehouse.read(PROGRESS_TABLE).where(F.col("pull_id") == pull_id).first()
    )
    return checkpoint.next_offset if checkpoint else 0


def summarize_pulls(
    responses: DataFrame, max_attempts: int = MAX_ATTEMPTS
) -> DataFrame:
    """Return each pull's outcome, stop offset, and page, record and failed attempt counts."""
    progress = compute_pull_progress(responses, max_attempts)
    request_counts = (
        responses.where(F.col("attempt") <= max_attempts)
        .groupBy("pull_id", "page_offset", F.col("attempt").alias("tried"))
        .agg(F.count("*").alias("requests"))
    )
    offset = F.col("page_offset")
    attempt = F.col("tried")
    ok_attempt = F.col("attempt")
    is_ingested = (offset < F.col("next_offset")) & (attempt == ok_attempt)
    is_failed = (offset <= F.col("next_offset")) & (
        ok_attempt.isNull() | (attempt < ok_attempt)
    )
    pages = progress.pages.join(request_counts, ["pull_id", "page_offset"], "left")
    return (
        null_safe_join(pages, progress.pulls, ["pull_id"])
        .groupBy("pull_id", "outcome", "stop_offset")
        .agg(
            F.count_if(is_ingested).alias("pages_kept"),
            sum_if(is_ingested, F.col("records")).alias("records"),
            sum_if(is_failed, F.col("requests")).alias("failed_attempts"),
        )
    )


def measure_page_overlap(
    responses: DataFrame, max_attempts: int = MAX_ATTEMPTS
) -> DataFrame:
    """Count records, distinct trimmed ids and ids duplicated across pages for each non-empty pull.

    Pages overlap when the source's sort order changes during a pull, which also skips records.
    """
    records = compute_pull_progress(responses, max_attempts).records(
        responses, {INCIDENT_ID: INCIDENT_ID}
    )
    spans_pages = F.col(INCIDENT_ID).isNotNull() & F.col("several_pages")
    return (
        records.groupBy("pull_id", cleaned(INCIDENT_ID))
        .agg(
            F.count("*").alias("records"),
            (F.min("page_offset") < F.max("page_offset")).alias("several_pages"),
        )
        .groupBy("pull_id")
        .agg(
            F.sum("records").alias("records"),
            F.count(INCIDENT_ID).alias("distinct_ids"),
            F.count_if(spans_pages).alias("ids_on_several_pages"),
        )
    )


def summarize_loads(raw: DataFrame) -> DataFrame:
    """Return each load's row count, id counts and load time. Ids are compared untrimmed."""
    return raw.groupBy("run_id").agg(
        F.count("*").alias("row_count"),
        F.count(INCIDENT_ID).alias("rows_with_id"),
        F.count_distinct(INCIDENT_ID).alias("distinct_ids"),
        F.max(LOADED_AT).alias("loaded_at"),
    )


@job
def ingest_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load recorded pulls for the extract window into a new raw table with audit columns."""
    warehouse = Warehouse.temporary(spark)
    full_refresh(warehouse, read_table(spark, data_dir, RESPONSES))
    return warehouse.read(RAW_TABLE)


@job
def ingest_inferred_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw table with schema inference, and list each record's undeclared field values."""
    warehouse = Warehouse.temporary(spark)
    report = full_refresh(
        warehouse, read_table(spark, data_dir, RESPONSES), infer_schema=True
    )
    keys = F.lit(list(report.extra_columns.values()))
    values = F.array(*report.extra_columns)
    fields = F.arrays_zip(keys, values).cast(
        "array<struct<field_name string, field_value string>>"
    )
    non_null_fields = F.filter(fields, lambda field: field["field_value"].isNotNull())
    return warehouse.read(RAW_TABLE).select(
        INCIDENT_ID, OPENED_AT, F.inline_outer(non_null_fields)
    )


@job
def ingest_failure_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the reason for each recorded request failure, and whether it stopped the pull."""
    responses = read_table(spark, data_dir, RESPONSES)
    failures = failed_requests(responses, compute_pull_progress(responses))
    return Warehouse.temporary(spark).replace(FAILURE_TABLE, failures)


@job
def ingest_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the recorded pulls within the retry limit, then resume them with no limit."""
    warehouse = Warehouse.temporary(spark)
    responses = read_table(spark, data_dir, RESPONSES)
    resume_pulls(warehouse, responses)
    return resume_pulls(warehouse, responses, max_attempts=None).select(
        "pull_id",
        "page_offset",
        "record_no",
        "attempt",
        "landed_in_run",
        INCIDENT_ID,
        OPENED_AT,
    )


@job
def ingest_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the earlier loads and the re-pull to a new raw table, and summarize each load."""
    warehouse = Warehouse.temporary(spark)
    for table in (RAW, REPULLED):
        warehouse.append(RAW_TABLE, read_table(spark, data_dir, table))
    return summarize_loads(warehouse.read(RAW_TABLE))


@job
def ingest_pull_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each recorded pull ended, how much it fetched and how many requests failed."""
    return summarize_pulls(read_table(spark, data_dir, RESPONSES))


@job
def check_page_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incidents duplicated across pages, to identify recorded pulls that need a re-pull."""
    return measure_page_overlap(read_table(spark, data_dir, RESPONSES))
