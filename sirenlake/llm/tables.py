"""Corpus tables, each stored as ``<name>.parquet`` in the data directory."""

from pyspark.sql import DataFrame, SparkSession

from sirenlake.sources.tables import table_path

DOCUMENTS = "documents"
EMBEDDINGS = "embeddings"
PAGES = "pages"
CONVERSATIONS = "conversations"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table with all of its columns."""
    return spark.read.parquet(table_path(data_dir, name))
