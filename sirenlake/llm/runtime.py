"""Helpers for running NumPy kernels in Spark tasks and materializing intermediate results."""

import itertools
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sirenlake.session import settings
from sirenlake.storage import files, scratch
from sirenlake.storage.shipping import ship_library

Batches = Iterator[pa.RecordBatch]
Store = Callable[[DataFrame], DataFrame]

# Clean up shuffle files, which are never read again once a result is materialized. Limit the Arrow
# batch size because each batch sent to Python is held in several copies outside the executor heap.
_STEP_SPARK_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def _as_struct(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def map_batches(
    df: DataFrame, kernel: Callable[[Batches], Iterator[list]], schema: StructType | str
) -> DataFrame:
    """Run ``mapInArrow`` with a kernel that yields lists of NumPy, Arrow or Python columns."""
    ship_library(df.sparkSession)
    schema = _as_struct(schema)
    arrow_schema = to_arrow_schema(schema)

    def run_kernel(batches: Batches) -> Batches:
        for columns in kernel(batches):
            yield pa.record_batch(columns, schema=arrow_schema)
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(run_kernel, schema)


def map_groups(
    df: DataFrame, keys: list[str], kernel: Callable[[pa.Table], list], schema: str
) -> DataFrame:
    """Run ``applyInArrow`` with a kernel returning a list of columns. Group size must be bounded."""
    ship_library(df.sparkSession)
    arrow_schema = to_arrow_schema(_as_struct(schema))

    def run_kernel(group: pa.Table) -> pa.Table:
        return pa.table(kernel(group), schema=arrow_schema)

    return df.groupBy(*keys).applyInArrow(run_kernel, schema)


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Store]:
    """Yield a function that materializes DataFrames in a shared scratch folder, deleted on exit.

    Materialized results survive executor loss and give the planner accurate size statistics. They
    also let Spark apply skew join optimization, which it cannot do directly after an aggregation.
    """
    step_ids = itertools.count()
    with files.temporary_folder(
        spark, scratch.get_scratch_root(spark), "sirenlake-steps"
    ) as temp_dir:

        def materialize(df: DataFrame) -> DataFrame:
            path = f"{temp_dir}/{next(step_ids)}"
            with settings(spark, _STEP_SPARK_CONF):
                df.write.parquet(path)
            return spark.read.schema(df.schema).parquet(path)

        yield materialize


def keep(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame in the shared scratch folder for the lifetime of the application."""
    with settings(df.sparkSession, _STEP_SPARK_CONF):
        return scratch.materialize(df)
