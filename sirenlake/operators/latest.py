"""Deterministic deduplication to one row per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def get_top_row_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return each key's greatest row by ``order``, breaking ties on other columns, left to right.

    Nulls sort lowest, and null keys form their own group. All columns are compared, so the result
    does not depend on row order or partitioning. Partial aggregation before the shuffle means that
    even a heavily skewed key sends only one row per task. Also supports streaming DataFrames.
    """
    columns = df.columns
    sort_cols = [*order, *(name for name in columns if name not in (*keys, *order))]
    # Build the struct before aggregating so each row is copied as one block, not field by field.
    packed_df = df.select(*keys, F.struct(*sort_cols).alias("_row"))
    top_rows = packed_df.groupBy(*keys).agg(F.max("_row").alias("_winner"))
    return top_rows.selectExpr(
        *(name if name in keys else f"_winner.{name}" for name in columns)
    )
