"""Compact a raw table by deduplicating records appended by overlapping loads."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sirenlake.jobs import job
from sirenlake.operators.checks import DataTestError
from sirenlake.schema import LOADED_AT, SOURCE_FIELDS
from sirenlake.session import settings
from sirenlake.sources.tables import RAW, REPULLED, read_table
from sirenlake.storage.warehouse import Warehouse

COMPACT_TABLE = "compact_records"

ROWS_PER_TASK = 250_000


def distinct_records(raw: DataFrame) -> DataFrame:
    """Deduplicate records by exact text, adding a copy count and the first and last load times."""
    return raw.groupBy(*SOURCE_FIELDS).agg(
        F.count("*").alias("copies"),
        F.min(LOADED_AT).alias("first_loaded"),
        F.max(LOADED_AT).alias("last_loaded"),
    )


def _min_parallelism_conf(spark: SparkSession, min_tasks: int) -> dict[str, str]:
    """Return the config overrides needed to give scans and shuffles at least ``min_tasks``."""
    default_parallelism = spark.sparkContext.defaultParallelism
    keys = ("spark.sql.files.minPartitionNum", "spark.sql.shuffle.partitions")
    return {
        key: str(min_tasks)
        for key in keys
        if min_tasks > int(spark.conf.get(key) or default_parallelism)
    }


def compact(
    warehouse: Warehouse, raw: DataFrame, rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Publish the deduplicated records if their copy counts sum to the row count of ``raw``.

    Most records are distinct, so a task holds nearly all its input in memory, at many times the
    on-disk size. Parallelism therefore scales with row count both before and after the shuffle.
    """
    row_count = raw.count()

    def reconcile_row_counts(written: DataFrame) -> None:
        (total_copies,) = written.agg(F.zeroifnull(F.sum("copies"))).first()
        if total_copies != row_count:
            raise DataTestError(
                f"compacted table accounts for {total_copies} of {row_count} rows"
            )

    spark = raw.sparkSession
    with settings(
        spark, _min_parallelism_conf(spark, math.ceil(row_count / rows_per_task))
    ):
        return warehouse.replace(
            COMPACT_TABLE, distinct_records(raw), audit=reconcile_row_counts
        )


@job
def compact_raw_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the deduplicated records of all loads. Compaction does not affect staging output."""
    raw = read_table(spark, data_dir, RAW).union(read_table(spark, data_dir, REPULLED))
    return compact(Warehouse.temporary(spark), raw)
