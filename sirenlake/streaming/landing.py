"""Streaming ingestion of API responses and data quality monitoring of raw records."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sirenlake.functions.documents import count_objects
from sirenlake.functions.incidents import has_accepted_borough, has_known_borough
from sirenlake.jobs import job
from sirenlake.plans.staging import clean
from sirenlake.schema import INCIDENT_ID, OPENED_AT
from sirenlake.sources.pulls import explode_records, successful_body
from sirenlake.sources.tables import RAW, RESPONSES
from sirenlake.storage.warehouse import Warehouse
from sirenlake.streaming.runtime import StreamRunner, await_queries, replay_table

STREAMED_RECORD_TABLE = "streamed_records"
FAILED_RESPONSE_TABLE = "failed_responses"
FAULTY_RECORD_TABLE = "faulty_records"
LOAD_QUALITY_TABLE = "load_quality"


def land_responses(runner: StreamRunner, responses: DataFrame) -> list[StreamingQuery]:
    """Append records from valid responses to one table, and failed responses to another."""
    records_df = explode_records(responses, successful_body(), "request_id")
    failed_df = responses.where(count_objects(successful_body()).isNull())
    return [
        runner.append(records_df, STREAMED_RECORD_TABLE),
        runner.append(failed_df, FAILED_RESPONSE_TABLE),
    ]


def _fault_conditions() -> dict[str, Column]:
    return {
        "null_ids": F.col(INCIDENT_ID).isNull(),
        "bad_times": F.col(OPENED_AT).isNull(),
        "unknown_boroughs": ~has_known_borough(),
        "unaccepted_boroughs": has_known_borough() & ~has_accepted_borough(),
    }


def monitor_quality(runner: StreamRunner, raw: DataFrame) -> list[StreamingQuery]:
    """Maintain data quality failure counts per load and quarantine rows that fail any check."""
    checks = _fault_conditions()
    failed_checks = F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in checks.items()))
    )
    checked_df = clean(
        raw.withColumn("record", F.struct("*")),
        [INCIDENT_ID, OPENED_AT, "borough"],
        keep=["record"],
    ).select("record.*", failed_checks.alias("faults"))
    counts_df = checked_df.groupBy("run_id").agg(
        F.count("*").alias("row_count"),
        *(F.count_if(F.array_contains("faults", name)).alias(name) for name in checks),
        F.count_if(F.size("faults") == 0).alias("clean_rows"),
    )
    return [
        runner.append(checked_df.where(F.size("faults") > 0), FAULTY_RECORD_TABLE),
        runner.replace(counts_df, LOAD_QUALITY_TABLE),
    ]


@job
def stream_land_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest records from the recorded responses exactly once and quarantine failed responses."""
    warehouse = Warehouse.temporary(spark)
    await_queries(
        land_responses(
            StreamRunner(warehouse), replay_table(spark, data_dir, RESPONSES)
        )
    )
    return warehouse.register(STREAMED_RECORD_TABLE)


@job
def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count data quality failures per load in the raw stream and quarantine invalid rows."""
    warehouse = Warehouse.temporary(spark)
    await_queries(
        monitor_quality(StreamRunner(warehouse), replay_table(spark, data_dir, RAW))
    )
    return warehouse.read(LOAD_QUALITY_TABLE)
