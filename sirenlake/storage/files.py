"""Lightweight metadata operations on any Hadoop-compatible file system that Spark can access."""

import hashlib
import math
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_PATHS_PER_TASK = 5000


def _resolve(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of ``path``, including its scheme."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = _resolve(spark, path)
    fs.mkdirs(hadoop_path)


def make_temporary_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a uniquely named folder in ``parent`` that is deleted on application exit."""
    path = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


@contextmanager
def temporary_folder(spark: SparkSession, parent: str, prefix: str) -> Iterator[str]:
    """Create a uniquely named folder in ``parent`` and delete it when the context exits."""
    path = make_temporary_folder(spark, parent, prefix)
    try:
        yield path
    finally:
        fs, hadoop_path = _resolve(spark, path)
        fs.delete(hadoop_path, True)
        fs.cancelDeleteOnExit(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted non-hidden names in ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def list_input_files(df: DataFrame) -> DataFrame:
    """Return the ``path`` of every input file of ``df``, including empty files.

    The paths stay in the JVM; ``DataFrame.inputFiles`` would transfer them to Python one by one.
    """
    spark = df.sparkSession
    array_seq = getattr(spark._jvm, "scala.collection.immutable.ArraySeq")
    encoder = getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()
    input_files = array_seq.unsafeWrapArray(df._jdf.inputFiles())
    num_partitions = max(math.ceil(input_files.size() / _PATHS_PER_TASK), 1)
    paths_rdd = spark._jsc.sc().parallelize(
        input_files, num_partitions, encoder.clsTag()
    )
    return DataFrame(
        spark._jsparkSession.createDataset(paths_rdd, encoder).toDF(), spark
    ).toDF("path")


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_new_text(spark: SparkSession, path: str, text: str) -> None:
    """Write UTF-8 text to a new file using :func:`write_new_bytes`."""
    write_new_bytes(spark, path, text.encode())


def write_new_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file atomically. An existing file is never overwritten."""
    fs, hadoop_path = _resolve(spark, path)
    _, temp_path = _resolve(
        spark, f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
    )
    stream = fs.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(path)


def _digest(df: DataFrame, *values: Column) -> str:
    row_hash = F.xxhash64(*values).cast("decimal(38,0)")
    row_count, hash_sum = df.agg(F.count("*"), F.sum(row_hash)).first()
    return hashlib.sha256(f"{row_count}:{hash_sum}".encode()).hexdigest()


def content_fingerprint(df: DataFrame) -> str:
    """Return an order-independent hash of the rows of ``df``."""
    return _digest(df, F.to_json(F.struct("*")))


def _escape_glob_path(uri: str) -> str:
    """Decode a file URI and escape glob characters so that Spark reads the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(uri))


def file_fingerprint(table: DataFrame) -> str:
    """Hash the paths, sizes and modification times of a table's files without opening them.

    Fall back to a content fingerprint if the DataFrame is not a Parquet scan.
    """
    try:
        table.select(
            table.metadataColumn("_metadata")["row_index"]
        )  # Only Parquet scans expose row_index
    except AnalysisException:
        return content_fingerprint(table)
    paths = [_escape_glob_path(uri) for uri in table.inputFiles()]
    files_df = table.sparkSession.read.format("binaryFile").load(paths)
    metadata_fields = ("file_path", "file_size", "file_modification_time")
    return _digest(files_df, *(F.col(f"_metadata.{name}") for name in metadata_fields))
