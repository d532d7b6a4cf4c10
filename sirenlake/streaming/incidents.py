"""Streaming queries that track the latest version of each incident.

The state holds the latest version per id, even if it has no known borough, so a superseded version
can never restore a deleted incident. Each batch emits updates only for the ids it contains.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType

from sirenlake.functions.incidents import has_known_borough, id_range, response_category
from sirenlake.jobs import job
from sirenlake.plans.staging import clean, columns_through, get_latest_versions
from sirenlake.schema import INCIDENT_ID, TOTAL, string_schema
from sirenlake.sources.tables import RAW, REPULLED
from sirenlake.storage.keyed_table import SIGN, KeyedTable
from sirenlake.storage.totals import add_to_totals
from sirenlake.storage.warehouse import Warehouse
from sirenlake.streaming.runtime import StreamRunner, await_queries, replay_table

CATEGORY_MART_TABLE = "live_response_categories"

_MART_KEYS = ("borough", "response_category")


def staged_table(warehouse: Warehouse) -> KeyedTable:
    """Return the table of staged incidents as of the latest batch."""
    return KeyedTable(warehouse, "live_incidents", [INCIDENT_ID], id_range())


def keep_staged(runner: StreamRunner, raw: DataFrame) -> list[StreamingQuery]:
    """Keep :func:`staged_table` in sync with the result of staging all rows received so far."""
    latest_df = get_latest_versions(clean(raw))
    return [
        runner.upsert(latest_df, staged_table(runner.warehouse), ~has_known_borough())
    ]


def keep_response_categories(
    runner: StreamRunner, raw: DataFrame
) -> list[StreamingQuery]:
    """Maintain incident counts per borough and response category, including corrections.

    A narrow table records the group each incident is assigned to. Each batch decrements its
    incidents' old groups and increments their new ones. The mart is never fully recomputed, and
    only the affected id ranges of the assignment table are read.
    """
    warehouse = runner.warehouse
    categorized_df = get_latest_versions(clean(raw, columns_through("borough"))).select(
        INCIDENT_ID, "borough", response_category()
    )
    assignments = KeyedTable(warehouse, "counted_incidents", [INCIDENT_ID], id_range())
    assignments.create_if_missing(categorized_df.schema)
    warehouse.create_if_missing(
        CATEGORY_MART_TABLE, string_schema(_MART_KEYS).add(TOTAL, LongType())
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        assignments.apply(batch_df, batch_id, deleted=~has_known_borough())
        deltas_df = assignments.difference_since(batch_id - 1).select(
            *_MART_KEYS, F.col(SIGN).alias(TOTAL)
        )
        add_to_totals(warehouse, CATEGORY_MART_TABLE, _MART_KEYS, deltas_df, batch_id)

    return [
        runner.for_each_batch(
            categorized_df, CATEGORY_MART_TABLE, write_batch, "update"
        )
    ]


@job
def stream_stage_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the staged table from the stream of raw records."""
    warehouse = Warehouse.temporary(spark)
    await_queries(
        keep_staged(StreamRunner(warehouse), replay_table(spark, data_dir, RAW))
    )
    return staged_table(warehouse).read()


@job
def stream_response_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the response category mart from two streams, reclassifying corrected incidents."""
    warehouse = Warehouse.temporary(spark)
    raw, repulled = (replay_table(spark, data_dir, name) for name in (RAW, REPULLED))
    await_queries(
        keep_response_categories(StreamRunner(warehouse), raw.union(repulled))
    )
    return warehouse.read(CATEGORY_MART_TABLE)
