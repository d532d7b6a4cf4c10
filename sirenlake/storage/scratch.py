"""Persist intermediate results to shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from sirenlake.storage import files


@cache
def _local_temp_folder() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="sirenlake-", ignore_cleanup_errors=True)


def get_scratch_root(spark: SparkSession) -> str:
    """The folder that the cluster names in ``spark.checkpoint.dir``.

    Only a session on a single machine may leave it unset. It then gets a temporary folder, which
    is removed when the program ends.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return f"file:{_local_temp_folder().name}"


def make_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a unique folder under the scratch root that is deleted on application exit."""
    return files.make_temporary_folder(
        spark, get_scratch_root(spark), f"sirenlake-{label}"
    )


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch table and return a scan of that table.

    This truncates the lineage and gives the planner accurate size statistics. Joins then
    broadcast the result exactly when it fits ``spark.sql.autoBroadcastJoinThreshold``, and
    otherwise use a plain shuffle join whose skewed partitions adaptive execution can split.
    """
    return _store(df, make_scratch_folder(df.sparkSession, "scratch"))


@contextmanager
def materialized(df: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but clean up on context exit, as long-running streams require."""
    spark = df.sparkSession
    with files.temporary_folder(
        spark, get_scratch_root(spark), "sirenlake-scratch"
    ) as folder:
        yield _store(df, folder)


def _store(df: DataFrame, folder: str) -> DataFrame:
    path = f"{folder}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def observe_row_count(df: DataFrame) -> tuple[DataFrame, Observation]:
    """Attach an observation to ``df``; after a write, its ``.get["rows"]`` is the row count."""
    observation = Observation()
    return df.observe(observation, F.count("*").alias("rows")), observation
