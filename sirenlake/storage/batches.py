"""Exactly-once writes for streaming micro-batches.

A table is published atomically with the id of its last batch. If the stream stops after publishing
but before checkpointing, Spark replays the batch on restart, and the id identifies it as a replay.
"""

from pyspark.sql import DataFrame

from sirenlake.storage.warehouse import Warehouse

BATCH_ID = "batch_id"


def is_batch_committed(warehouse: Warehouse, table: str, batch_id: int) -> bool:
    """Return whether the batch has already been committed to ``table``."""
    return warehouse.notes(table).get(BATCH_ID, -1) >= batch_id


def drain_batch(batch_df: DataFrame) -> None:
    """Write a replayed batch to the noop sink. It must be evaluated for stream state to commit."""
    batch_df.write.format("noop").mode("append").save()
