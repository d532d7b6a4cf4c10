"""Utilities for starting streaming queries and replaying stored tables as streams.

Records may arrive months late and must still be counted, so no query uses a watermark. State is
stored in RocksDB, on executor disks rather than on the heap, and is checkpointed in the warehouse
alongside its tables. Restarting a query on the same warehouse resumes from its checkpoint.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from sirenlake.session import settings
from sirenlake.sources.tables import read_table, table_path
from sirenlake.storage.keyed_table import KeyedTable
from sirenlake.storage.totals import add_to_totals
from sirenlake.storage.warehouse import Warehouse

# Target batch count for a replay. More batches are used if one would exceed the files-per-core cap.
REPLAY_BATCHES = 3
REPLAY_FILES_PER_CORE = 4

_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamRunner:
    """Starts streaming queries that write to a warehouse.

    ``interval`` is the processing-time trigger, such as "1 minute". If it is unset, queries process
    all available data and stop.

    ``state_partitions`` defaults to the session's ``spark.sql.shuffle.partitions`` and cannot change
    after the first batch. Adaptive query execution cannot coalesce state partitions.
    """

    warehouse: Warehouse
    interval: str | None = None
    state_partitions: int | None = None

    def append(self, rows: DataFrame, table: str) -> StreamingQuery:
        """Append each row to ``table`` exactly once, using Spark's file sink."""
        self.warehouse.create_if_missing(table, rows.schema)
        writer = rows.writeStream.format("parquet").option(
            "path", self.warehouse.location(table)
        )
        return self._start(writer, table)

    def upsert(
        self, rows: DataFrame, table: KeyedTable, delete_condition: Column | None = None
    ) -> StreamingQuery:
        """Upsert the updated rows of a streaming aggregate into ``table`` on each batch."""

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            table.apply(batch_df, batch_id, delete_condition)

        table.create_if_missing(rows.schema)
        return self.for_each_batch(rows, table.name, write_batch, "update")

    def accumulate(
        self, deltas_df: DataFrame, table: str, keys: Sequence[str]
    ) -> StreamingQuery:
        """Add each batch's non-key columns to the running totals in ``table``, grouped by ``keys``."""
        self.warehouse.create_if_missing(table, deltas_df.schema)
        write_batch = partial(add_to_totals, self.warehouse, table, keys)
        return self.for_each_batch(deltas_df, table, write_batch, "update")

    def replace(self, rows: DataFrame, table: str) -> StreamingQuery:
        """Overwrite ``table`` with the full result of a small streaming aggregate on each batch."""

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            self.warehouse.replace(table, batch_df)

        self.warehouse.create_if_missing(table, rows.schema)
        return self.for_each_batch(rows, table, write_batch, "complete")

    def for_each_batch(
        self,
        rows: DataFrame,
        name: str,
        write_batch: Callable[[DataFrame, int], None],
        mode: str,
    ) -> StreamingQuery:
        """Call ``write_batch`` with each batch and its id.

        The callback must be idempotent, because the last batch may be retried.
        """
        return self._start(
            rows.writeStream.outputMode(mode).foreachBatch(write_batch), name
        )

    def _start(self, writer: DataStreamWriter, name: str) -> StreamingQuery:
        spark = self.warehouse.spark
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        checkpoint = f"{self.warehouse.root}/_streams/{name}"
        conf = {
            key: value
            for key, value in _STATE_STORE_CONF.items()
            if not spark.conf.get(key, None)
        }
        if self.state_partitions:
            conf["spark.sql.shuffle.partitions"] = str(self.state_partitions)
        with settings(spark, conf):
            return (
                writer.trigger(**trigger)
                .option("checkpointLocation", checkpoint)
                .start()
            )


def deduplicate_stream(rows: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the batch where it first appears. Requires update mode.

    ``dropDuplicates`` would shuffle every duplicate of a row to one task, whereas an aggregate
    combines them before the shuffle. In a streaming query, ``current_timestamp`` is the batch
    timestamp and is stable across retries.
    """
    return (
        rows.withColumn("batch_time", F.current_timestamp())
        .groupBy(*rows.columns)
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
        .where("is_new")
        .drop("is_new")
    )


def await_queries(queries: list[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        while not all([query.awaitTermination(1) for query in queries]):
            pass
    finally:
        for query in queries:
            query.stop()


def read_folder_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read the Parquet files arriving in ``path`` as a stream."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def replay_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Replay an entire stored table as a stream for a backfill, reading its files in place."""
    df = read_table(spark, data_dir, name)
    path = table_path(data_dir, name)
    max_files = REPLAY_FILES_PER_CORE * spark.sparkContext.defaultParallelism
    files_per_batch = min(math.ceil(len(df.inputFiles()) / REPLAY_BATCHES), max_files)
    # The file source requires a directory or a glob; this glob also matches a single-file table.
    return read_folder_stream(
        spark, f"{path[:-1]}[{path[-1]}]", df.schema, files_per_batch
    )
