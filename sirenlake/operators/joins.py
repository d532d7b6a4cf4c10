"""Join helpers for lookup tables and per-key aggregates.

No broadcast hints are used. The planner broadcasts a side whose measured size is within
``spark.sql.autoBroadcastJoinThreshold``. Otherwise it shuffles, and AQE splits skewed partitions.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sirenlake.storage.scratch import materialize


def look_up(
    rows: DataFrame, code: str, lookup_df: DataFrame, description: str
) -> DataFrame:
    """Add ``description`` by joining ``code`` to a lookup table of (unique code, description).

    Codes are matched as exact strings. Rows with a null or unmatched code get a null description.
    """
    entries = lookup_df.toDF("_listed_code", description)
    return rows.join(entries, F.col(code) == F.col("_listed_code"), "left").drop(
        "_listed_code"
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, keeping the key columns from ``left``.

    A downstream aggregation on the same keys does not rely on this join's partitioning, so AQE
    can still split skewed partitions.
    """
    aliases = {key: f"_right_{key}" for key in keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    ]
    return left.join(right.withColumnsRenamed(aliases), join_conditions, how).drop(
        *aliases.values()
    )


def join_group_aggregate(
    rows: DataFrame, aggregate_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join rows to their group's aggregate, avoiding a window that puts the group in one task.

    The aggregate is materialized first so that, if small, it is broadcast without shuffling ``rows``.
    """
    return null_safe_join(rows, materialize(aggregate_df), keys, how)
