"""Small tables of running totals, updated exactly once per micro-batch."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sirenlake.storage.warehouse import Warehouse
from sirenlake.storage.batches import BATCH_ID, drain_batch, is_batch_committed


def add_to_totals(
    warehouse: Warehouse,
    table: str,
    keys: Sequence[str],
    deltas_df: DataFrame,
    batch_id: int,
) -> None:
    """Add the non-key columns of ``deltas_df`` to the totals in ``table``, grouped by ``keys``.

    The first non-key column is the group's row count. Groups with no remaining rows are removed.
    """
    if is_batch_committed(warehouse, table, batch_id):
        drain_batch(deltas_df)
        return
    measures = [name for name in deltas_df.columns if name not in keys]
    totals_df = (
        warehouse.read(table)
        .unionByName(deltas_df)
        .groupBy(*keys)
        .agg(*(F.sum(name).alias(name) for name in measures))
        .where(F.col(measures[0]) > 0)
    )
    warehouse.replace(table, totals_df, notes={BATCH_ID: batch_id})
