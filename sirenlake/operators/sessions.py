"""Sessionize events and find their predecessors without sorting a whole key in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sirenlake.functions.clock import period_index, seconds_between
from sirenlake.operators.joins import null_safe_join
from sirenlake.storage.scratch import materialize

_SLOTS_PER_BLOCK = 1024


def split_overlapping_blocks(df: DataFrame) -> DataFrame:
    """Range-partition distinct rows by all columns into blocks of roughly equal size.

    Adds a ``block`` column. The last row of each block is copied into the next and flagged as
    ``lent``, so that every row's predecessor is available within the same block.
    """
    partitioned_df = df.repartitionByRange(*df.columns)
    blocks = materialize(partitioned_df.withColumn("block", F.spark_partition_id()))
    next_block = F.lead("block").over(Window.orderBy("block"))
    boundary_rows = (
        blocks.groupBy("block")
        .agg(F.max(F.struct(*df.columns)).alias("last"))
        .select("last.*", next_block.alias("block"), F.lit(True).alias("lent"))
        .dropna(subset=["block"])
    )
    overlapping_blocks = blocks.withColumn("lent", F.lit(False)).unionByName(
        boundary_rows
    )
    # Use one partition per block. Hash partitioning would assign several blocks to some tasks.
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return overlapping_blocks.repartitionById(num_partitions, "block")


def find_predecessors_within_gap(
    events: DataFrame, keys: Sequence[str], time_col: str, id_col: str, gap_seconds: int
) -> DataFrame:
    """Return events at most ``gap_seconds`` after the key's previous event, ordered by time and ID.

    Adds the previous event's ID as ``previous_id`` and the elapsed time as ``gap_seconds``. Blocks
    are sorted independently, so a skewed key is split even if all its events share a timestamp.
    """
    event_window = Window.partitionBy(*keys, "block").orderBy(time_col, id_col)
    gap = F.col("gap")
    return (
        split_overlapping_blocks(events.select(*keys, time_col, id_col))
        .withColumns(
            {
                "previous_id": F.lag(id_col).over(event_window),
                "gap": seconds_between(
                    F.lag(time_col).over(event_window), F.col(time_col)
                ),
            }
        )
        .where(~F.col("lent") & (gap <= gap_seconds))
        .select(
            *keys,
            time_col,
            id_col,
            "previous_id",
            gap.cast("double").alias("gap_seconds"),
        )
    )


def time_slot(time_col: str, gap_seconds: int) -> Column:
    """Bucket timestamps into slots of ``gap_seconds``.

    Events in the same slot are always within the gap; events two or more slots apart never are.
    """
    return period_index(F.col(time_col), gap_seconds).alias("slot")


def label_sessions(
    slots: DataFrame,
    keys: Sequence[str],
    gap_seconds: int,
    label_col: str,
    output_col: str,
) -> DataFrame:
    """Add ``output_col`` with the ``label_col`` value of the first row in each session.

    Each row summarizes the events in one :func:`time_slot`, from ``first_at`` to ``last_at``. A
    session ends when a key is inactive for more than ``gap_seconds``. Blocks of slots are labelled
    independently to split skewed keys, then sessions are merged across blocks using one row per block.
    """
    block_keys = [*keys, "block"]

    def is_within_gap(previous_end: Column) -> Column:
        return (
            seconds_between(previous_end, F.col("first_at")) <= gap_seconds
        ).eqNullSafe(True)

    intra_block_window = Window.partitionBy(*block_keys).orderBy("first_at", label_col)
    running_window = intra_block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    previous_end = F.max("last_at").over(
        intra_block_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    labelled_df = (
        slots.withColumn(
            "block", period_index(F.col("first_at"), gap_seconds * _SLOTS_PER_BLOCK)
        )
        .withColumn("opens", ~is_within_gap(previous_end))
        .withColumns(
            {
                output_col: F.last(
                    F.when(F.col("opens"), F.col(label_col)), ignorenulls=True
                ).over(running_window),
                "leads": F.count_if("opens").over(running_window) == 1,
            }
        )
    )

    cross_block_window = Window.partitionBy(*keys).orderBy("block")
    is_boundary_slot = (time_slot("first_at", gap_seconds) + 1) % _SLOTS_PER_BLOCK <= 1
    session_spans_block = F.col("joins") & F.col("final.leads")
    preceding_blocks_window = cross_block_window.rowsBetween(
        Window.unboundedPreceding, -1
    )
    new_session_label = F.when(~session_spans_block, F.col(f"final.{output_col}"))
    inherited_label = F.last(new_session_label, ignorenulls=True).over(
        preceding_blocks_window
    )
    continued_sessions = (
        labelled_df.where(is_boundary_slot)
        .groupBy(*block_keys)
        .agg(
            F.min("first_at").alias("first_at"),
            F.max(F.struct("last_at", "leads", output_col)).alias("final"),
        )
        .withColumn(
            "joins", is_within_gap(F.lag("final.last_at").over(cross_block_window))
        )
        .select(*block_keys, "joins", inherited_label.alias("carried"))
        .where("joins")
    )
    session_label = F.when(F.col("leads") & F.col("joins"), F.col("carried")).otherwise(
        F.col(output_col)
    )
    return null_safe_join(labelled_df, continued_sessions, block_keys, "left").select(
        *slots.columns, session_label.alias(output_col)
    )
