"""JSON file I/O for saved responses (one document per file) and extracts (JSON Lines)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sirenlake.schema import RECORD_SCHEMA, SOURCE_FIELDS
from sirenlake.session import settings
from sirenlake.storage import files, scratch

RECORDS_PER_FILE = 50_000

# Spark's default file open cost of 4 MB limits each task to a few dozen files, however small.
# Lowering it packs partitions evenly by size, so each task writes one large file.
SMALL_FILES_CONF = {"spark.sql.files.openCostInBytes": "8k"}


def write_records(
    raw: DataFrame, folder: str, records_per_file: int = RECORDS_PER_FILE
) -> None:
    """Write the source fields as JSON Lines to a new folder. Null fields are omitted."""
    raw.select(*SOURCE_FIELDS).write.option("maxRecordsPerFile", records_per_file).json(
        folder
    )


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read JSON Lines using ``RECORD_SCHEMA``. Missing fields are null."""
    return spark.read.schema(RECORD_SCHEMA).json(folder, mode="FAILFAST")


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read each ``<request_id>.json`` file in ``folder`` as a row of ``request_id`` and ``body``.

    Spark's reader skips zero-byte files, which failed downloads often leave, so these are recovered
    from its file listing and materialized once. Scan the result with ``SMALL_FILES_CONF`` applied.
    """
    file_name = F.substring_index("path", "/", -1)
    request_id = F.substring_index(file_name, ".", 1).cast("long").alias("request_id")
    loaded_files = spark.read.load(folder, "binaryFile", pathGlobFilter="*.json")
    listed_ids = files.list_input_files(loaded_files).select(request_id)
    skipped_ids = listed_ids.join(
        loaded_files.select(request_id), "request_id", "left_anti"
    )
    with settings(spark, SMALL_FILES_CONF):
        empty_file_ids = scratch.materialize(skipped_ids.hint("rebalance"))
    documents = loaded_files.select(
        request_id, F.col("content").cast("string").alias("body")
    )
    return documents.union(empty_file_ids.withColumn("body", F.lit("")))
