"""Demand and response time aggregates, windowed by incident opening time.

Deduplication state is keyed on the entire report, which avoids skew by borough. Each new report
is then added to the running totals of its windows, regardless of their age. The tables have one
row per borough and window, so their size scales with the time range covered.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sirenlake.functions.incidents import has_known_borough, has_valid_times, is_slow
from sirenlake.jobs import job
from sirenlake.plans.staging import clean
from sirenlake.schema import INCIDENT_ID, OPENED_AT, RESPONSE_SECONDS, VALIDITY_FLAGS
from sirenlake.sources.tables import RAW
from sirenlake.storage.warehouse import Warehouse
from sirenlake.streaming.runtime import (
    StreamRunner,
    await_queries,
    deduplicate_stream,
    replay_table,
)

HOURLY_DEMAND_TABLE = "live_hourly_demand"
SLIDING_RESPONSE_TABLE = "live_sliding_response"

_CALL_COLUMNS = (INCIDENT_ID, OPENED_AT, "borough")
_REPORT_COLUMNS = (*_CALL_COLUMNS, RESPONSE_SECONDS)


def keep_hourly_demand(runner: StreamRunner, raw: DataFrame) -> list[StreamingQuery]:
    """Maintain exact distinct incident counts per borough and hourly tumbling window."""
    keys = ("borough", "window_start", "window_end")
    calls_df = (
        clean(raw, _CALL_COLUMNS)
        .dropna()
        .where(has_known_borough())
        .select(INCIDENT_ID, "borough", F.window(OPENED_AT, "1 hour"))
        .select(INCIDENT_ID, "borough", "window.start", "window.end")
        .toDF(INCIDENT_ID, *keys)
    )
    deltas_df = deduplicate_stream(calls_df).select(
        *keys, F.lit(1).cast("long").alias("incidents")
    )
    return [runner.accumulate(deltas_df, HOURLY_DEMAND_TABLE, keys)]


def keep_sliding_response(
    runner: StreamRunner,
    raw: DataFrame,
    length: str = "60 minutes",
    slide: str = "15 minutes",
) -> list[StreamingQuery]:
    """Maintain the running totals used by :func:`read_sliding_response`."""
    reports_df = (
        clean(raw, [*_REPORT_COLUMNS, *VALIDITY_FLAGS])
        .where(has_valid_times() & has_known_borough())
        .select(*_REPORT_COLUMNS)
        .dropna()
    )
    deltas_df = deduplicate_stream(reports_df).select(
        "borough",
        F.window(OPENED_AT, length, slide)["start"].alias("window_start"),
        F.lit(1).cast("long").alias("reports"),
        F.col(RESPONSE_SECONDS).cast("long").alias("total_seconds"),
        is_slow().cast("long").alias("slow_reports"),
    )
    return [
        runner.accumulate(
            deltas_df, SLIDING_RESPONSE_TABLE, ("borough", "window_start")
        )
    ]


def read_sliding_response(warehouse: Warehouse) -> DataFrame:
    """Return the report count, mean response time and slow count per borough and window.

    Only distinct, valid reports are included.
    """
    avg_response = (F.col("total_seconds") / F.col("reports")).alias(
        "avg_response_seconds"
    )
    return warehouse.read(SLIDING_RESPONSE_TABLE).select(
        "borough", "window_start", "reports", avg_response, "slow_reports"
    )


@job
def stream_hourly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct incidents per borough and hour from a stream with many duplicates."""
    warehouse = Warehouse.temporary(spark)
    await_queries(
        keep_hourly_demand(StreamRunner(warehouse), replay_table(spark, data_dir, RAW))
    )
    return warehouse.read(HOURLY_DEMAND_TABLE)


@job
def stream_sliding_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate response times per borough over a one-hour window that slides every 15 minutes."""
    warehouse = Warehouse.temporary(spark)
    await_queries(
        keep_sliding_response(
            StreamRunner(warehouse), replay_table(spark, data_dir, RAW)
        )
    )
    return read_sliding_response(warehouse)
