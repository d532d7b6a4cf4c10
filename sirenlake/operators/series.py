"""Gap-free series and running totals."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sirenlake.operators.joins import null_safe_join
from sirenlake.storage.scratch import materialize

_RANGE_CHUNK = 10_000


def fill_calendar(
    counts: DataFrame, keys: Sequence[str], date_col: str, unit: str
) -> DataFrame:
    """Fill in each key's missing "day" or "month" rows over the date range of the whole input.

    ``counts`` must have one row per key and ``date_col``. Its other columns are 0 in added rows.
    """
    counts = materialize(counts)
    calendar = counts.agg(
        F.sequence(F.min(date_col), F.max(date_col), F.expr(f"INTERVAL 1 {unit}"))
    )
    spine = (
        counts.select(*keys)
        .distinct()
        .withColumn(date_col, calendar.scalar())
        .withColumn(date_col, F.explode_outer(date_col))
    )
    measures = [name for name in counts.columns if name not in spine.columns]
    return null_safe_join(spine, counts, spine.columns, "left").fillna(0, measures)


def explode_range(
    df: DataFrame, output_col: str, first: Column, last: Column
) -> DataFrame:
    """Repeat each row for every integer from ``first`` to ``last`` inclusive, as ``output_col``.

    Ranges are split into chunks and repartitioned before being exploded, so an outlier such as a
    mistyped year does not create a huge array or generate all of its rows in one task.
    """
    chunk_start = F.col("_chunk")
    return (
        df.withColumns({"_first": first, "_last": last})
        .withColumn(
            "_chunk", F.explode(F.sequence("_first", "_last", F.lit(_RANGE_CHUNK)))
        )
        .repartition(df.sparkSession.sparkContext.defaultParallelism)
        .withColumn(
            output_col,
            F.explode(
                F.sequence(
                    chunk_start, F.least("_last", chunk_start + _RANGE_CHUNK - 1)
                )
            ),
        )
        .drop("_first", "_last", "_chunk")
    )


def compute_block_offsets(
    df: DataFrame, keys: Sequence[str], block_col: str, amount: Column
) -> DataFrame:
    """Sum each key's ``amount`` ``before`` each block, ``inside`` it and ``overall``.

    This is the sequential step of a running total and processes one row per block. The remaining
    work runs independently per block, which spreads a skewed key across many tasks.
    """
    key_window = Window.partitionBy(*keys)
    return (
        df.groupBy(*keys, block_col)
        .agg(F.sum(amount).alias("inside"))
        .withColumns(
            {
                "before": F.sum("inside").over(key_window.orderBy(block_col))
                - F.col("inside"),
                "overall": F.sum("inside").over(key_window),
            }
        )
    )


def with_running_total(
    df: DataFrame,
    offsets: DataFrame,
    order: Sequence[str | Column],
    amount: Column,
    output_col: str,
) -> DataFrame:
    """Add a per-key running total of ``amount``, including the current row and ties in ``order``.

    ``offsets`` comes from :func:`compute_block_offsets`, and block IDs must increase with ``order``.
    Rows in blocks that were filtered out of ``offsets`` are dropped without being sorted.
    """
    block_keys = [column for column in offsets.columns if column in df.columns]
    block_running_total = F.sum(amount).over(
        Window.partitionBy(*block_keys).orderBy(*order)
    )
    return null_safe_join(df, offsets, block_keys).withColumn(
        output_col, F.col("before") + block_running_total
    )


def with_row_number(
    df: DataFrame, order: Sequence[Column], output_col: str
) -> DataFrame:
    """Add a global 1-based row number, sorting each range partition independently.

    ``df`` should be materialized, and ``order`` must have no ties.
    """
    partitioned_df = df.repartitionByRange(*order)
    blocks = materialize(partitioned_df.withColumn("_block", F.spark_partition_id()))
    offsets = materialize(compute_block_offsets(blocks, [], "_block", F.lit(1)))
    return with_running_total(blocks, offsets, order, F.lit(1), output_col).select(
        *df.columns, output_col
    )
