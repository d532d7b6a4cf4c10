"""Incrementally update stored tables from a new load, without reprocessing the raw history.

A merge writes only changed incidents, and only those changes are applied to the daily counts.
Replacing months overwrites only those partitions, and also deletes withdrawn incidents.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sirenlake.functions.incidents import (
    has_known_borough,
    id_range,
    incident_date,
    incident_month,
    response_category,
)
from sirenlake.jobs import job
from sirenlake.operators.joins import null_safe_join
from sirenlake.plans.staging import (
    VERSION_RANKING,
    clean,
    differing_columns,
    get_latest_versions,
    stage,
)
from sirenlake.schema import (
    CLOSED_AT,
    INCIDENT_ID,
    MONTH,
    STAGED_COLUMNS,
    TOTAL,
    UNKNOWN_BOROUGH,
)
from sirenlake.sources.tables import RAW, REPULLED, read_table
from sirenlake.storage.batches import BATCH_ID
from sirenlake.storage.keyed_table import SIGN, KeyedTable
from sirenlake.storage.scratch import materialized
from sirenlake.storage.totals import add_to_totals
from sirenlake.storage.warehouse import Warehouse

LATEST_VERSION_TABLE = "incident_winners"
MERGED_VIEW = "merged_incidents"
DAILY_COUNT_TABLE = "daily_incident_counts"
MONTHLY_TABLE = "incidents_by_month"

DAILY_COUNT_KEYS = ("incident_date", "borough", "response_category")

# The months covered by the re-pull.
REPULLED_MONTHS = (date(2025, 11, 1), date(2025, 12, 1), date(2026, 1, 1))


def _in_months(month: Column, months: Sequence[date]) -> Column:
    return month.isNotNull() & month.isin(*months)


def _repartition_by_month(incidents: DataFrame) -> DataFrame:
    """Add the month column and rebalance on it, splitting skewed months for even file sizes."""
    return incidents.withColumn(MONTH, incident_month()).hint("rebalance", MONTH)


def latest_version_table(warehouse: Warehouse) -> KeyedTable:
    """Return the table holding the latest version of each merged incident.

    Versions with an unknown borough are stored too. The ``merged_incidents`` view excludes them,
    but they act as tombstones so that a late-arriving older version cannot restore the incident.
    """
    return KeyedTable(warehouse, LATEST_VERSION_TABLE, [INCIDENT_ID], id_range())


def _get_rows_to_upsert(target: KeyedTable, incoming: DataFrame) -> DataFrame:
    """Return the incoming rows that are new or rank higher than the stored version."""
    ranking = F.struct(*VERSION_RANKING)
    existing = target.look_up(incoming).select(INCIDENT_ID, ranking.alias("held"))
    joined = null_safe_join(incoming, existing, [INCIDENT_ID], "left")
    return joined.where(F.col("held").isNull() | (ranking > F.col("held"))).drop("held")


def merge_load(warehouse: Warehouse, raw: DataFrame) -> DataFrame:
    """Upsert raw records into the latest-version table and return all staged incidents."""
    target = latest_version_table(warehouse)
    incoming = get_latest_versions(clean(raw))
    if not warehouse.exists(MERGED_VIEW):
        target.create_if_missing(incoming.schema)
        view_sql = f"SELECT * FROM {{{LATEST_VERSION_TABLE}}} WHERE borough <> '{UNKNOWN_BOROUGH}'"
        warehouse.define_view(MERGED_VIEW, view_sql)
    if target.last_batch < 0:
        target.apply(incoming, 0)
    else:
        with materialized(incoming) as source, materialized(
            _get_rows_to_upsert(target, source)
        ) as changes:
            if not changes.isEmpty():
                target.apply(changes, target.last_batch + 1)
    return warehouse.register(MERGED_VIEW)


def _aggregate_daily_counts(versions: DataFrame, agg_expr: Column) -> DataFrame:
    staged = versions.where(has_known_borough())
    return staged.groupBy(incident_date(), "borough", response_category()).agg(
        agg_expr.alias(TOTAL)
    )


def refresh_daily_counts(warehouse: Warehouse) -> DataFrame:
    """Incrementally update the daily counts from the incidents changed since the last refresh.

    The mart checkpoints the last batch it processed, so it catches up after multiple merges or an
    interruption. It is fully recomputed on the first run, or if that batch has been compacted.
    """
    source = latest_version_table(warehouse)
    checkpoint = warehouse.notes(DAILY_COUNT_TABLE).get(BATCH_ID)
    last_batch = source.last_batch
    changes = None if checkpoint is None else source.difference_since(checkpoint)
    if changes is None:
        counts = _aggregate_daily_counts(source.read(), F.count("*"))
        return warehouse.replace(
            DAILY_COUNT_TABLE, counts, notes={BATCH_ID: last_batch}
        )
    if checkpoint < last_batch:
        deltas = _aggregate_daily_counts(changes, F.sum(SIGN))
        add_to_totals(
            warehouse, DAILY_COUNT_TABLE, DAILY_COUNT_KEYS, deltas, last_batch
        )
    return warehouse.read(DAILY_COUNT_TABLE)


def write_by_month(warehouse: Warehouse, incidents: DataFrame) -> DataFrame:
    """Write staged incidents partitioned by month, with ``origin`` set to "stored"."""
    rows = _repartition_by_month(incidents.withColumn("origin", F.lit("stored")))
    return warehouse.replace(MONTHLY_TABLE, rows, partition_by=MONTH)


def replace_months(
    warehouse: Warehouse, incidents: DataFrame, months: Sequence[date]
) -> DataFrame:
    """Overwrite the partitions for ``months`` with the given staged incidents from those months.

    Unlike a merge, this also propagates source deletions. Other partitions are not rewritten.
    """
    repulled = incidents.where(_in_months(incident_month(), months))
    rows = _repartition_by_month(repulled.withColumn("origin", F.lit("repulled")))
    return warehouse.replace_partitions(MONTHLY_TABLE, rows, MONTH, months)


def build_change_feed(
    old: DataFrame, new: DataFrame, months: Sequence[date]
) -> DataFrame:
    """Return the incidents in ``months`` added, removed or changed between two staged tables."""
    value_columns = STAGED_COLUMNS[1:]

    def select_snapshot(incidents: DataFrame, alias: str) -> DataFrame:
        in_scope = F.col(INCIDENT_ID).isNotNull() & _in_months(incident_month(), months)
        return incidents.where(in_scope).select(
            INCIDENT_ID, F.struct(*value_columns).alias(alias)
        )

    changed_columns = differing_columns("old", "new", value_columns)
    change_type = (
        F.when(F.col("old").isNull(), "added")
        .when(F.col("new").isNull(), "removed")
        .otherwise("changed")
    )
    return (
        select_snapshot(old, "old")
        .join(select_snapshot(new, "new"), INCIDENT_ID, "full")
        .where(~F.col("old").eqNullSafe(F.col("new")))
        .select(
            INCIDENT_ID,
            change_type.alias("change_type"),
            F.when(change_type == "changed", changed_columns).alias("changed_columns"),
            F.col(f"old.{CLOSED_AT}").alias("old_close"),
            F.col(f"new.{CLOSED_AT}").alias("new_close"),
        )
    )


@job
def upsert_staged_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the staged incidents, then merge the re-pull into them."""
    warehouse = Warehouse.temporary(spark)
    merge_load(warehouse, read_table(spark, data_dir, RAW))
    return merge_load(warehouse, read_table(spark, data_dir, REPULLED))


@job
def incremental_mart_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update stored daily counts from the re-pull, and show each count before and after."""
    warehouse = Warehouse.temporary(spark)

    def merge_and_count(table: str, alias: str) -> DataFrame:
        merge_load(warehouse, read_table(spark, data_dir, table))
        return refresh_daily_counts(warehouse).withColumnRenamed(
            "total_incidents", alias
        )

    before = merge_and_count(RAW, "total_before")
    after = merge_and_count(REPULLED, "total_after")
    return (
        before.unionByName(after, allowMissingColumns=True)
        .groupBy(*DAILY_COUNT_KEYS)
        .agg(
            *(
                F.zeroifnull(F.sum(name)).alias(name)
                for name in ("total_before", "total_after")
            )
        )
    )


@job
def replace_repulled_months(
    spark: SparkSession, data_dir: str, months: Sequence[date] = REPULLED_MONTHS
) -> DataFrame:
    """Overwrite the re-pulled month partitions, so that source deletions are applied too."""
    warehouse = Warehouse.temporary(spark)
    write_by_month(warehouse, stage(read_table(spark, data_dir, RAW)))
    table = replace_months(
        warehouse, stage(read_table(spark, data_dir, REPULLED)), months
    )
    return table.select(
        INCIDENT_ID, "origin", MONTH, CLOSED_AT, "borough", "final_call_type"
    )


@job
def repull_change_feed(
    spark: SparkSession, data_dir: str, months: Sequence[date] = REPULLED_MONTHS
) -> DataFrame:
    """List the incidents that the re-pull would add, remove or change, without applying it."""
    old, new = (stage(read_table(spark, data_dir, table)) for table in (RAW, REPULLED))
    return build_change_feed(old, new, months)
