"""Streaming alerts for slow responses to urgent calls and for overdue incident closures."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sirenlake.functions.clock import DAY, period_index, time_literal
from sirenlake.functions.incidents import has_valid_times, id_range, is_slow, is_urgent
from sirenlake.jobs import job
from sirenlake.operators.joins import look_up
from sirenlake.plans.staging import clean
from sirenlake.schema import (
    CLOSED_AT,
    INCIDENT_ID,
    LOADED_AT,
    RESPONSE_SECONDS,
    VALIDITY_FLAGS,
)
from sirenlake.sources.tables import CALL_TYPES, RAW, read_table
from sirenlake.storage.keyed_table import KeyedTable
from sirenlake.storage.scratch import materialized
from sirenlake.storage.warehouse import Warehouse
from sirenlake.streaming.runtime import (
    StreamRunner,
    await_queries,
    deduplicate_stream,
    replay_table,
)

CLOSURE_DEADLINE = timedelta(days=45)

_DEADLINE_BUCKET_SECONDS = 7 * DAY
_ALERT_COLUMNS = (INCIDENT_ID, "final_call_type", RESPONSE_SECONDS)
_ALERT_INPUTS = (*_ALERT_COLUMNS, "final_severity_level_code", *VALIDITY_FLAGS)
_FIRST_SEEN_COLUMNS = (INCIDENT_ID, "first_open_load", "first_closed_load")


def alert_table(warehouse: Warehouse) -> KeyedTable:
    """Return the table of raised alerts. Later corrections never retract an alert."""
    return KeyedTable(warehouse, "slow_urgent_alerts", _ALERT_COLUMNS, id_range())


def raise_slow_urgent_alerts(
    runner: StreamRunner, raw: DataFrame, call_types: DataFrame
) -> list[StreamingQuery]:
    """Write deduplicated alerts for slow, valid responses to urgent calls to :func:`alert_table`."""
    slow_urgent_df = (
        clean(raw, _ALERT_INPUTS)
        .where(has_valid_times() & is_slow() & is_urgent())
        .dropna(subset=[INCIDENT_ID])
    )
    alerts_df = deduplicate_stream(slow_urgent_df.select(*_ALERT_COLUMNS))
    enriched_df = look_up(
        alerts_df, "final_call_type", call_types, "final_call_type_desc"
    )
    return [runner.upsert(enriched_df, alert_table(runner.warehouse))]


def closure_table(warehouse: Warehouse) -> KeyedTable:
    """Return the status table (closed, overdue or waiting) for incidents ever loaded as open."""
    return KeyedTable(warehouse, "live_closures", [INCIDENT_ID], id_range())


def _deadline_table(warehouse: Warehouse) -> KeyedTable:
    """Return the table of due times for rechecking waiting incidents, bucketed by week."""
    week = period_index(F.col("due"), _DEADLINE_BUCKET_SECONDS)
    return KeyedTable(warehouse, "closure_deadlines", [INCIDENT_ID, "due"], week)


def _due_time(deadline: timedelta) -> Column:
    deadline_interval = F.make_dt_interval(secs=F.lit(deadline.total_seconds()))
    return (F.col("first_open_load") + deadline_interval).alias("due")


def _closure_status(as_of: datetime | None, deadline: timedelta) -> Column:
    return (
        F.when(F.col("first_closed_load") <= _due_time(deadline), "closed")
        .when(time_literal(as_of) > _due_time(deadline), "overdue")
        .otherwise("waiting")
        .alias("closure_status")
    )


def _read_due_between(deadlines: KeyedTable, start: Column, end: Column) -> DataFrame:
    weeks = F.sequence(
        *(period_index(bound, _DEADLINE_BUCKET_SECONDS) for bound in (start, end))
    )
    weeks_df = deadlines.warehouse.spark.range(1).select(F.explode(weeks).alias("week"))
    buckets = deadlines.sections_of(weeks_df, F.col("week"))
    return deadlines.read(buckets).where(F.col("due").between(start, end))


def _update_closure_statuses(
    warehouse: Warehouse, batch_df: DataFrame, batch_id: int, deadline: timedelta
):
    """Advance the load-time high-water mark and update batch and newly overdue incident statuses."""
    table = closure_table(warehouse)
    deadlines = _deadline_table(warehouse)
    previous_as_of = F.lit(table.notes.get("clock")).cast("timestamp_ntz")
    (as_of,) = batch_df.agg(F.greatest(F.max("last_load"), previous_as_of)).first()
    status = _closure_status(as_of, deadline)
    updated_df = batch_df.dropna(subset=[INCIDENT_ID, "first_open_load"]).select(
        *_FIRST_SEEN_COLUMNS
    )
    overdue_df = (
        table.look_up(_read_due_between(deadlines, previous_as_of, time_literal(as_of)))
        .where((F.col("closure_status") == "waiting") & (status == "overdue"))
        .join(updated_df, INCIDENT_ID, "left_anti")
        .select(*_FIRST_SEEN_COLUMNS)
    )
    waiting_df = updated_df.where(status == "waiting")
    deadlines.apply(waiting_df.select(INCIDENT_ID, _due_time(deadline)), batch_id)
    metadata = {"clock": as_of and as_of.isoformat()}
    table.apply(
        updated_df.union(overdue_df).select("*", status), batch_id, notes=metadata
    )


def track_closures(
    runner: StreamRunner, raw: DataFrame, deadline: timedelta = CLOSURE_DEADLINE
) -> list[StreamingQuery]:
    """Track whether each incident ever loaded as open was closed within ``deadline``.

    Deadlines are checked against the latest load time seen, not wall-clock time. Once that passes
    an incident's deadline, the incident becomes overdue even if no new record arrives for it.
    """
    is_open = F.col(CLOSED_AT).isNull()
    load_times_df = (
        clean(raw, [INCIDENT_ID, CLOSED_AT], keep=[LOADED_AT])
        .groupBy(INCIDENT_ID)
        .agg(
            F.min(F.when(is_open, F.col(LOADED_AT))).alias("first_open_load"),
            F.min(F.when(~is_open, F.col(LOADED_AT))).alias("first_closed_load"),
            F.max(LOADED_AT).alias("last_load"),
        )
    )
    table = closure_table(runner.warehouse)
    table.create_if_missing(
        load_times_df.select(
            *_FIRST_SEEN_COLUMNS, _closure_status(None, deadline)
        ).schema
    )
    _deadline_table(runner.warehouse).create_if_missing(
        load_times_df.select(INCIDENT_ID, _due_time(deadline)).schema
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with materialized(batch_df) as materialized_df:
            _update_closure_statuses(
                runner.warehouse, materialized_df, batch_id, deadline
            )

    return [runner.for_each_batch(load_times_df, table.name, write_batch, "update")]


@job
def stream_slow_urgent_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise one alert per slow response to an urgent call, with its call type description."""
    warehouse = Warehouse.temporary(spark)
    raw = replay_table(spark, data_dir, RAW)
    call_types = read_table(spark, data_dir, CALL_TYPES)
    await_queries(raise_slow_urgent_alerts(StreamRunner(warehouse), raw, call_types))
    return alert_table(warehouse).read()


@job
def stream_overdue_closures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match open incident records to their closing records and flag overdue incidents."""
    warehouse = Warehouse.temporary(spark)
    await_queries(
        track_closures(StreamRunner(warehouse), replay_table(spark, data_dir, RAW))
    )
    return closure_table(warehouse).read()
