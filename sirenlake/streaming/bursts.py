"""Streaming detection of call bursts per zipcode and call type.

Without a watermark, Spark's ``session_window`` must emit every session after every batch, and it
sorts all calls for a key in one task. This module persists calls and sessions in tables instead.
Each batch recomputes only the sessions adjacent to its new calls, which also lets a late-arriving
call merge two sessions. Both tables are bucketed into multi-day periods, and a batch reads only
the affected periods.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, TimestampNTZType

from sirenlake.functions.clock import DAY
from sirenlake.functions.incidents import SAME_EVENT_SECONDS
from sirenlake.jobs import job
from sirenlake.operators.series import explode_range
from sirenlake.operators.sessions import label_sessions, time_slot
from sirenlake.plans.staging import clean
from sirenlake.schema import INCIDENT_ID, OPENED_AT, string_schema
from sirenlake.sources.tables import RAW
from sirenlake.storage.batches import is_batch_committed
from sirenlake.storage.keyed_table import KeyedTable
from sirenlake.storage.scratch import materialized
from sirenlake.storage.warehouse import Warehouse
from sirenlake.streaming.runtime import StreamRunner, await_queries, replay_table

BURST_VIEW = "live_call_bursts"
MIN_INCIDENTS = 3

# Bucket for the few sessions that cross a period boundary.
_CROSS_PERIOD_BUCKET = 0

_KEYS = ("zipcode", "initial_call_type")
_SLOT_KEYS = [*_KEYS, "slot"]
_SESSION_KEYS = (*_KEYS, "first_call_at")
_CALL_COLUMNS = (*_KEYS, INCIDENT_ID, OPENED_AT)
_SESSION_SCHEMA = (
    string_schema(_KEYS)
    .add("first_call_at", TimestampNTZType())
    .add("last_call_at", TimestampNTZType())
    .add("incidents", LongType())
)


def _slot(time_col: str) -> Column:
    return time_slot(time_col, SAME_EVENT_SECONDS)


def _period(slot: Column, days: int) -> Column:
    return F.floor(slot / (days * DAY // SAME_EVENT_SECONDS))


def _call_table(warehouse: Warehouse, days: int) -> KeyedTable:
    return KeyedTable(
        warehouse, "live_calls", _CALL_COLUMNS, _period(_slot(OPENED_AT), days)
    )


def _session_table(warehouse: Warehouse, days: int) -> KeyedTable:
    """Return the table of bursts and of smaller multi-slot sessions that may become bursts."""
    first_period, last_period = (
        _period(_slot(col), days) for col in ("first_call_at", "last_call_at")
    )
    bucket = F.when(first_period == last_period, first_period).otherwise(
        _CROSS_PERIOD_BUCKET
    )
    return KeyedTable(
        warehouse, "live_call_sessions", [*_SESSION_KEYS, "last_call_at"], bucket
    )


def _sessionize_calls(calls_df: DataFrame) -> DataFrame:
    slots_df = calls_df.groupBy(*_SLOT_KEYS).agg(
        F.min(OPENED_AT).alias("first_at"), F.max(OPENED_AT).alias("last_at")
    )
    labelled_df = label_sessions(
        slots_df, _KEYS, SAME_EVENT_SECONDS, "first_at", "first_call_at"
    )
    spans_slots = _slot("first_call_at") < _slot("last_call_at")
    return (
        calls_df.join(labelled_df, _SLOT_KEYS)
        .groupBy(*_SESSION_KEYS)
        .agg(
            F.max(OPENED_AT).alias("last_call_at"),
            F.count_distinct(INCIDENT_ID).alias("incidents"),
        )
        .where(spans_slots | (F.col("incidents") >= MIN_INCIDENTS))
    )


def _explode_slots(sessions_df: DataFrame) -> DataFrame:
    return explode_range(
        sessions_df, "slot", _slot("first_call_at"), _slot("last_call_at")
    )


def _update_sessions(
    warehouse: Warehouse, days: int, new_calls_df: DataFrame, batch_id: int
) -> None:
    """Upsert the sessions affected by ``new_calls_df`` and delete the ones they supersede."""
    calls = _call_table(warehouse, days)
    sessions = _session_table(warehouse, days)
    slot = _slot(OPENED_AT)
    period = _period(F.col("slot"), days)
    adjacent_slots_df = new_calls_df.select(
        *_KEYS, F.explode(F.sequence(slot - 1, slot + 1)).alias("slot")
    )
    candidates_df = sessions.read(
        {_CROSS_PERIOD_BUCKET, *sessions.sections_of(adjacent_slots_df, period)}
    )
    matched_df = _explode_slots(candidates_df).join(
        adjacent_slots_df, _SLOT_KEYS, "left_semi"
    )
    with materialized(matched_df.drop("slot").distinct()) as affected_sessions_df:
        affected_slots_df = adjacent_slots_df.union(
            _explode_slots(affected_sessions_df).select(*_SLOT_KEYS)
        )
        stored_df = calls.read(calls.sections_of(affected_slots_df, period)).select(
            "*", slot
        )
        with materialized(
            stored_df.join(affected_slots_df.distinct(), _SLOT_KEYS, "left_semi")
        ) as affected_calls_df:
            changes_df = (
                _sessionize_calls(affected_calls_df)
                .unionByName(affected_sessions_df.withColumn("incidents", F.lit(0)))
                .groupBy(*sessions.keys)
                .agg(F.max("incidents").alias("incidents"))
            )
            sessions.apply(changes_df, batch_id, deleted=F.col("incidents") == 0)


def keep_bursts(
    runner: StreamRunner, raw: DataFrame, period_days: int = 28
) -> list[StreamingQuery]:
    """Maintain the :func:`read_bursts` view. ``period_days`` cannot change after the first batch."""
    warehouse = runner.warehouse
    days = _call_table(warehouse, period_days).notes.get("period_days", period_days)
    calls = _call_table(warehouse, days)
    sessions = _session_table(warehouse, days)
    incoming_df = clean(raw, _CALL_COLUMNS).dropna()
    calls.create_if_missing(incoming_df.schema)
    sessions.create_if_missing(_SESSION_SCHEMA)
    bursts_sql = f"SELECT * FROM {{{sessions.name}}} WHERE incidents >= {MIN_INCIDENTS}"
    warehouse.define_view(BURST_VIEW, bursts_sql)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if is_batch_committed(warehouse, sessions.log, batch_id):
            return
        with materialized(batch_df.distinct()) as new_calls_df:
            calls.apply(new_calls_df, batch_id, notes={"period_days": days})
            _update_sessions(warehouse, days, new_calls_df, batch_id)
        warehouse.register(BURST_VIEW)

    return [runner.for_each_batch(incoming_df, sessions.name, write_batch, "append")]


def read_bursts(warehouse: Warehouse) -> DataFrame:
    """Return sessions with at least ``MIN_INCIDENTS`` distinct incidents, as of the latest batch."""
    return warehouse.read(BURST_VIEW)


@job
def stream_call_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect call bursts per zipcode and call type in the incident stream."""
    warehouse = Warehouse.temporary(spark)
    await_queries(
        keep_bursts(StreamRunner(warehouse), replay_table(spark, data_dir, RAW))
    )
    return read_bursts(warehouse)
