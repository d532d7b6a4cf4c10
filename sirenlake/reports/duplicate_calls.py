"""Detect likely duplicate calls: records with different ids that report the same event."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sirenlake.functions.incidents import SAME_EVENT_SECONDS
from sirenlake.jobs import job
from sirenlake.operators.components import connected_components, with_component
from sirenlake.operators.joins import null_safe_join, join_group_aggregate
from sirenlake.operators.sessions import (
    find_predecessors_within_gap,
    label_sessions,
    time_slot,
)
from sirenlake.plans.staging import read_incidents
from sirenlake.schema import INCIDENT_ID, OPENED_AT
from sirenlake.storage.scratch import materialize

_CALL_TYPE = "initial_call_type"
_LOCATION_COLUMNS = ("zipcode", "policeprecinct")


def repeats(incidents: DataFrame, gap_seconds: int = SAME_EVENT_SECONDS) -> DataFrame:
    """Return calls within ``gap_seconds`` of a prior call of the same type and zipcode, with its id."""
    keys = ["zipcode", _CALL_TYPE]
    calls = incidents.dropna(subset=[INCIDENT_ID, OPENED_AT, *keys])
    return find_predecessors_within_gap(
        calls, keys, OPENED_AT, INCIDENT_ID, gap_seconds
    ).select(INCIDENT_ID, "previous_id", *keys, "gap_seconds")


def call_clusters(
    incidents: DataFrame, gap_seconds: int = SAME_EVENT_SECONDS
) -> DataFrame:
    """Return calls in clusters of two or more, linked by type, time proximity and shared location.

    To avoid enumerating pairs, calls are grouped into cells by type, zipcode, precinct and time slot.
    Cells are sessionized by zipcode and by precinct, with each session identified by its first cell.
    Each cell is an edge between its two sessions, and the connected components are the clusters.
    """
    cell_keys = [_CALL_TYPE, *_LOCATION_COLUMNS, "slot"]
    calls = materialize(
        incidents.dropna(subset=[INCIDENT_ID, OPENED_AT, _CALL_TYPE])
        .dropna("all", subset=_LOCATION_COLUMNS)
        .select(
            INCIDENT_ID,
            OPENED_AT,
            _CALL_TYPE,
            *_LOCATION_COLUMNS,
            time_slot(OPENED_AT, gap_seconds),
        )
    )
    cells = calls.groupBy(*cell_keys).agg(
        F.min(INCIDENT_ID).alias("cell"),
        F.count("*").alias("calls"),
        F.min(OPENED_AT).alias("first_at"),
        F.max(OPENED_AT).alias("last_at"),
    )
    session_cols = [f"{location_col}_session" for location_col in _LOCATION_COLUMNS]
    for location_col, session_col in zip(_LOCATION_COLUMNS, session_cols):
        cells = materialize(cells)
        without_location = cells.where(F.col(location_col).isNull()).withColumn(
            session_col, F.col("cell")
        )
        with_location = cells.where(F.col(location_col).isNotNull())
        sessionized = label_sessions(
            with_location, [_CALL_TYPE, location_col], gap_seconds, "cell", session_col
        )
        cells = sessionized.unionByName(without_location)
    cells = materialize(cells)

    cells = with_component(
        cells, session_cols[0], connected_components(cells.select(*session_cols))
    )
    measures = {
        "cluster_id": F.min("cell"),
        "cluster_size": F.sum("calls"),
        "first_call_at": F.min("first_at"),
        "last_call_at": F.max("last_at"),
    }
    clusters = cells.groupBy("component").agg(
        *(m.alias(name) for name, m in measures.items())
    )
    clustered_cells = join_group_aggregate(
        cells, clusters.where("cluster_size > 1"), ["component"]
    )
    return null_safe_join(calls, clustered_cells, cell_keys).select(
        INCIDENT_ID, *measures
    )


@job
def repeat_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each likely duplicate call to the previous call with the same type and zipcode."""
    return repeats(read_incidents(spark, data_dir, through="zipcode"))


@job
def linked_call_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster calls about the same event, following links across zipcode and precinct boundaries."""
    return call_clusters(read_incidents(spark, data_dir, through="policeprecinct"))
