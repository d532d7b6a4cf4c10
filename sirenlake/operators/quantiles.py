"""Compute exact quantiles per group without collecting a group's values in a single task.

Spark's ``percentile`` keeps all distinct values of a group in one aggregation buffer. This module
instead builds a histogram, sums its counts in blocks of adjacent values, and sorts only the blocks
that contain a target rank.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sirenlake.operators.series import compute_block_offsets, with_running_total
from sirenlake.storage.scratch import materialize


def build_histogram(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute and materialize the ``frequency`` of each non-null ``value`` per key."""
    histogram = (
        df.where(F.col(value_col).isNotNull())
        .groupBy(*keys, F.col(value_col).alias("value"))
        .agg(F.count("*").alias("frequency"))
    )
    return materialize(histogram)


def exact_quantiles(
    histogram: DataFrame,
    keys: Sequence[str],
    quantiles: Mapping[str, float],
    block_width: int = 1024,
) -> DataFrame:
    """Return one row per key and one column per named quantile from :func:`build_histogram` output.

    The q-quantile is at position q(n-1) among the n sorted values, with linear interpolation.
    """
    frequency = F.col("frequency")
    positions = {name: q * (F.col("overall") - 1) for name, q in quantiles.items()}
    ranks = [
        round_fn(position)
        for position in positions.values()
        for round_fn in (F.floor, F.ceil)
    ]

    def contains_rank(start: Column, length: Column, rank: Column) -> Column:
        return (rank - start).between(0, length - 1)

    def get_value_at_rank(rank: Column) -> Column:
        is_match = contains_rank(F.col("through") - frequency, frequency, rank)
        return F.max(F.when(is_match, F.col("value"))).cast("double")

    def interpolate(position: Column) -> Column:
        low = get_value_at_rank(F.floor(position))
        high = get_value_at_rank(F.ceil(position))
        return low + (high - low) * (position - F.floor(position))

    blocks = histogram.withColumn("block", F.floor(F.col("value") / block_width))
    has_target_rank = reduce(
        or_, (contains_rank(F.col("before"), F.col("inside"), rank) for rank in ranks)
    )
    offsets = compute_block_offsets(blocks, keys, "block", frequency).where(
        has_target_rank
    )
    return (
        with_running_total(blocks, offsets, ["value"], frequency, "through")
        .groupBy(*keys, "overall")
        .agg(
            *(interpolate(position).alias(name) for name, position in positions.items())
        )
        .drop("overall")
    )
