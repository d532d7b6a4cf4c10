"""Input tables, each stored as ``<name>.parquet`` in a data folder.

Explicit schemas avoid a schema inference job, and a column that is missing from an entire load
is read as null.
"""

from pyspark.sql import DataFrame, SparkSession

from sirenlake import schema

RAW = "raw_incidents"
REPULLED = "repulled_incidents"
RESPONSES = "api_pages"
CALL_TYPES = "call_types"
DISPOSITIONS = "dispositions"
CODE_FILES = "code_files"

SCHEMAS = {
    RAW: schema.RAW_SCHEMA,
    REPULLED: schema.RAW_SCHEMA,
    RESPONSES: schema.RESPONSE_SCHEMA,
    CALL_TYPES: schema.CALL_TYPE_SCHEMA,
    DISPOSITIONS: schema.DISPOSITION_SCHEMA,
    CODE_FILES: schema.CODE_FILE_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path to an input table's Parquet file or folder."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
