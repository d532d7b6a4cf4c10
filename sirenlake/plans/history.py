"""Track changes to incidents and incident counts across loads.

Each job first aggregates to one row per id and load. This bounds the size of later window
partitions by the number of loads, regardless of how many raw rows an id has.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sirenlake.functions.clock import month_start
from sirenlake.functions.incidents import has_known_borough
from sirenlake.jobs import job
from sirenlake.plans.staging import VERSION_RANKING, clean, columns_through
from sirenlake.schema import (
    CLOSED_AT,
    INCIDENT_ID,
    LOADED_AT,
    MONTH,
    OPENED_AT,
    RESPONSE_SECONDS,
    STAGED_COLUMNS,
)
from sirenlake.sources.tables import RAW, REPULLED, read_table
from sirenlake.storage.scratch import materialize
from sirenlake.storage.warehouse import Warehouse

HISTORY_TABLE = "incident_history"


def build_version_history(
    raw: DataFrame, columns: Sequence[str] = STAGED_COLUMNS
) -> DataFrame:
    """Build an SCD Type 2 history with a row per id and load that changed its top-ranked version.

    Rows have the staged ``columns``, ``version_no``, ``valid_from`` and ``valid_to``, which is null
    for the current version. Null ids are treated as a single id. No borough filter is applied.
    """
    ranking_columns = [name for name in VERSION_RANKING if name in columns]
    load_window = Window.partitionBy(INCIDENT_ID).orderBy(LOADED_AT)
    previous_top_version = F.max("version").over(
        load_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        clean(raw, columns, keep=[LOADED_AT])
        .select(INCIDENT_ID, LOADED_AT, F.struct(*ranking_columns).alias("version"))
        .groupBy(INCIDENT_ID, LOADED_AT)
        .agg(F.max("version").alias("version"))
        .withColumn(
            "improves", F.coalesce(F.col("version") > previous_top_version, F.lit(True))
        )
        .where("improves")
        .select(
            INCIDENT_ID,
            F.row_number().over(load_window).alias("version_no"),
            F.col(LOADED_AT).alias("valid_from"),
            F.lead(LOADED_AT).over(load_window).alias("valid_to"),
            *(f"version.{name}" for name in columns if name != INCIDENT_ID),
        )
    )


def summarize_field_revisions(history: DataFrame) -> DataFrame:
    """Summarize revision counts and delays per revised column in :func:`build_version_history`.

    A revision is ``filled`` (null to value), ``cleared`` (value to null) or ``changed``. Its delay
    is the number of calendar days since the incident was first loaded.
    """
    tracked_columns = STAGED_COLUMNS[1:]
    version_window = Window.partitionBy(INCIDENT_ID).orderBy("version_no")
    values = F.array(*(F.col(name).cast("string") for name in tracked_columns))
    first_loaded = F.first("valid_from").over(version_window)
    old, new = F.col("old"), F.col("new")
    return (
        history.select(
            values.alias("new"),
            F.lag(values).over(version_window).alias("old"),
            F.datediff(
                F.col("valid_from").cast("date"), first_loaded.cast("date")
            ).alias("delay"),
        )
        .where(old.isNotNull())
        .withColumn("column_name", F.lit(list(tracked_columns)))
        .select("delay", F.inline(F.arrays_zip("column_name", "old", "new")))
        .where(~old.eqNullSafe(new))
        .groupBy("column_name")
        .agg(
            F.count_if(old.isNull()).alias("filled"),
            F.count_if(new.isNull()).alias("cleared"),
            F.count_if(old != new).alias("changed"),
            F.avg("delay").alias("avg_delay_days"),
            F.max("delay").alias("max_delay_days"),
        )
    )


def _build_load_sequence(raw: DataFrame) -> DataFrame:
    """Materialize one row per load with its ``load_no`` and ``previous_load`` timestamp."""
    load_window = Window.orderBy(LOADED_AT)
    sequence_columns = {
        "load_no": F.row_number().over(load_window),
        "previous_load": F.lag(LOADED_AT).over(load_window),
    }
    return materialize(raw.select(LOADED_AT).distinct().withColumns(sequence_columns))


def counts_as_of_loads(raw: DataFrame) -> DataFrame:
    """Return monthly staged incident counts as of each load, with that load's net change.

    To avoid restaging for every load, counts are a running sum of deltas: each version contributes
    +1 to its month when it becomes current and -1 when it is superseded.
    """
    loads = _build_load_sequence(raw).select(F.col(LOADED_AT).alias("as_of"), "load_no")
    deltas = (
        build_version_history(raw, columns_through("borough"))
        .where(has_known_borough())
        .select(
            month_start(F.col(OPENED_AT)).alias(MONTH),
            F.expr("stack(2, valid_from, 1, valid_to, -1) AS (as_of, change)"),
        )
        .groupBy(MONTH, "as_of")
        .agg(F.sum("change").alias("revision"))
        .join(loads, "as_of")
    )
    month_window = Window.partitionBy(MONTH).orderBy("load_no")
    last_load_no = loads.agg(F.max("load_no")).scalar()
    running_totals = deltas.select(
        MONTH,
        "revision",
        F.col("load_no").alias("since"),
        F.coalesce(F.lead("load_no").over(month_window) - 1, last_load_no).alias(
            "until"
        ),
        F.sum("revision").over(month_window).alias("total_incidents"),
    )
    revision = F.when(F.col("load_no") == F.col("since"), F.col("revision")).otherwise(
        0
    )
    return (
        running_totals.withColumn("load_no", F.explode(F.sequence("since", "until")))
        .join(loads, "load_no")
        .select("as_of", MONTH, "total_incidents", revision.alias("revision"))
        .where("total_incidents > 0 OR revision <> 0")
    )


def summarize_late_arrivals(raw: DataFrame) -> DataFrame:
    """Return each load's row count, new, returning and late id counts, and max lag in days."""
    ids_per_load = (
        clean(raw, [INCIDENT_ID, OPENED_AT], keep=[LOADED_AT])
        .groupBy(INCIDENT_ID, LOADED_AT)
        .agg(F.count("*").alias("rows"), F.min(OPENED_AT).alias("opened"))
        .withColumn(
            "first_load", F.min(LOADED_AT).over(Window.partitionBy(INCIDENT_ID))
        )
        .join(_build_load_sequence(raw), LOADED_AT)
    )
    has_id = F.col(INCIDENT_ID).isNotNull()
    is_new = has_id & (F.col(LOADED_AT) == F.col("first_load"))
    lag_days = F.datediff(F.col(LOADED_AT).cast("date"), F.col("opened").cast("date"))
    return ids_per_load.groupBy(LOADED_AT).agg(
        F.sum("rows").alias("row_count"),
        F.count_if(is_new).alias("new_ids"),
        F.count_if(has_id & ~is_new).alias("returning_ids"),
        F.count_if(is_new & (F.col("opened") < F.col("previous_load"))).alias(
            "late_ids"
        ),
        F.max(F.when(is_new, lag_days)).alias("max_lag_days"),
    )


def _history_of_all_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_table(spark, data_dir, RAW).union(read_table(spark, data_dir, REPULLED))
    return build_version_history(raw.where(F.col(INCIDENT_ID).isNotNull()))


@job
def incident_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each incident's version history with validity periods."""
    warehouse = Warehouse.temporary(spark)
    history = warehouse.replace(HISTORY_TABLE, _history_of_all_loads(spark, data_dir))
    version_columns = ("version_no", "valid_from", "valid_to")
    return history.select(
        INCIDENT_ID,
        *version_columns,
        CLOSED_AT,
        "borough",
        "final_call_type",
        RESPONSE_SECONDS,
    )


@job
def field_revision_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which fields later loads revise and how late, to show when metrics stabilize."""
    return summarize_field_revisions(_history_of_all_loads(spark, data_dir))


@job
def monthly_counts_as_of_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly incident counts as of each load, and how later loads revised them."""
    return counts_as_of_loads(read_table(spark, data_dir, RAW))


@job
def load_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, resent and late-arriving incidents per load, to size the lookback window."""
    return summarize_late_arrivals(read_table(spark, data_dir, RAW))
