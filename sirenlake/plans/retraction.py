"""Retract faulty loads and restore the incident versions that they superseded."""

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sirenlake.functions.clock import TimeWindow
from sirenlake.functions.incidents import has_known_borough
from sirenlake.jobs import job
from sirenlake.operators.joins import null_safe_join
from sirenlake.plans.incremental import MERGED_VIEW, merge_load, latest_version_table
from sirenlake.plans.ingest import RAW_TABLE
from sirenlake.plans.staging import clean, cleaned, get_latest_versions
from sirenlake.schema import CLOSED_AT, INCIDENT_ID, LOADED_AT, STAGED_COLUMNS
from sirenlake.session import settings
from sirenlake.sources.tables import RAW, read_table
from sirenlake.storage.scratch import materialize, materialized
from sirenlake.storage.warehouse import CONCURRENT_WRITE_CONF, Warehouse

LOAD_DATE = "load_date"

# The time window in which the faulty loads ran.
FAULTY_LOADS = TimeWindow(
    datetime(2025, 12, 1), datetime(2025, 12, 31, 23, 59, 59, 999999)
)


def write_by_load_date(
    warehouse: Warehouse, raw: DataFrame, table: str = RAW_TABLE
) -> DataFrame:
    """Write raw records partitioned by load date, so a retraction rewrites only affected dates."""
    with_load_date = raw.withColumn(LOAD_DATE, F.col(LOADED_AT).cast("date"))
    return warehouse.replace(table, with_load_date, partition_by=LOAD_DATE)


def _hash_join_conf(spark: SparkSession) -> dict[str, str]:
    """Return settings that enable shuffled hash joins on the affected ids, to avoid sorting.

    AQE picks a shuffled hash join only when every build-side partition is within the advisory
    size. Smaller id sets are still broadcast, and larger ones still use a sort-merge join.
    """
    limit = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    return {
        "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": limit,
        **CONCURRENT_WRITE_CONF,
    }


def _compute_corrections(
    warehouse: Warehouse, raw: DataFrame, is_retracted: Column
) -> DataFrame:
    """Return each affected id's row counts and its latest version ``before`` and ``after``."""

    def to_version_struct(versions: DataFrame, alias: str) -> DataFrame:
        version = F.struct(*STAGED_COLUMNS[1:], has_known_borough().alias("staged"))
        return versions.select(INCIDENT_ID, version.alias(alias))

    affected = materialize(
        raw.where(is_retracted)
        .groupBy(cleaned(INCIDENT_ID))
        .agg(F.count("*").alias("withdrawn_rows"))
    )
    trimmed = raw.where(~is_retracted).withColumn(INCIDENT_ID, cleaned(INCIDENT_ID))
    remaining = materialize(
        clean(null_safe_join(trimmed, affected, [INCIDENT_ID], "left_semi"))
    )
    for right_df in (
        remaining.groupBy(INCIDENT_ID).agg(F.count("*").alias("remaining_rows")),
        to_version_struct(latest_version_table(warehouse).look_up(affected), "before"),
        to_version_struct(get_latest_versions(remaining), "after"),
    ):
        affected = null_safe_join(affected, right_df, [INCIDENT_ID], "left")
    return affected.fillna(0, ["remaining_rows"])


def _remove_rows(warehouse: Warehouse, table: str, is_retracted: Column) -> None:
    raw = warehouse.read(table)
    metadata = warehouse.edition(table)
    if column := metadata.partition_by:
        values = [
            value
            for (value,) in raw.where(is_retracted).select(column).distinct().collect()
        ]
        remaining = warehouse.read(table, values).where(~is_retracted)
        warehouse.replace_partitions(
            table, remaining, column, values, notes=metadata.notes
        )
    else:
        warehouse.replace(table, raw.where(~is_retracted), notes=metadata.notes)


def retract(
    warehouse: Warehouse, run_ids: Collection[str], table: str = RAW_TABLE
) -> DataFrame:
    """Delete loads from a raw ``table`` and recompute affected incidents from the remaining rows.

    The table must contain every load that was merged. Returns each affected id with its
    ``withdrawn_rows``, ``remaining_rows`` and ``effect``. The raw table is updated last, so an
    interrupted run is safe to retry. Nothing is published if no rows match.
    """
    is_retracted = F.coalesce(F.col("run_id").isin(*run_ids), F.lit(False))
    was_staged, is_staged = (
        F.col(f"{side}.staged").eqNullSafe(True) for side in ("before", "after")
    )
    has_changed = ~F.col("before").eqNullSafe(F.col("after"))
    effect = (
        F.when(was_staged & ~is_staged, "removed")
        .when(is_staged & ~was_staged, "restored")
        .when(is_staged & has_changed, "changed")
        .otherwise("unchanged")
    )
    target = latest_version_table(warehouse)
    with (
        settings(warehouse.spark, _hash_join_conf(warehouse.spark)),
        materialized(
            _compute_corrections(warehouse, warehouse.read(table), is_retracted)
        ) as corrections,
    ):
        changes = corrections.where(has_changed).selectExpr(
            INCIDENT_ID, "after.* EXCEPT (staged)", "after IS NULL AS is_deleted"
        )
        if not changes.isEmpty():
            target.apply(changes, target.last_batch + 1, deleted=F.col("is_deleted"))
            warehouse.register(MERGED_VIEW)
        if not corrections.isEmpty():
            _remove_rows(warehouse, table, is_retracted)
        return materialize(
            corrections.withColumn("effect", effect).drop("before", "after")
        )


@job
def retract_load(
    spark: SparkSession, data_dir: str, window: TimeWindow = FAULTY_LOADS
) -> DataFrame:
    """Retract the loads that ran in a time window, and report the effect on each incident."""
    warehouse = Warehouse.temporary(spark)
    raw = write_by_load_date(warehouse, read_table(spark, data_dir, RAW))
    merge_load(warehouse, raw)
    loads = raw.where(window.contains(F.col(LOADED_AT))).select("run_id").distinct()
    effects = retract(warehouse, [run_id for (run_id,) in loads.collect()])
    corrected = warehouse.read(MERGED_VIEW).select(
        INCIDENT_ID, CLOSED_AT, "borough", "final_call_type"
    )
    return null_safe_join(effects, corrected, [INCIDENT_ID], "left")
