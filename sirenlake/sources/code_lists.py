"""Readers for the call type and disposition code lists, from tables or incoming CSV files."""

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sirenlake.schema import CALL_TYPE_SCHEMA, DISPOSITION_SCHEMA
from sirenlake.session import run_concurrently
from sirenlake.sources.tables import CALL_TYPES, CODE_FILES, DISPOSITIONS, read_table
from sirenlake.storage import scratch

CALL_TYPE_FILE = "call_types.csv"
DISPOSITION_FILE = "dispositions.csv"

# RFC 4180: a quote is escaped by doubling it, so a backslash is an ordinary character.
_CSV_OPTIONS = {"header": True, "escape": '"', "multiLine": True, "encoding": "UTF-8"}


class CodeLists(NamedTuple):
    """Call type and disposition lookups, each with two string columns: code and description."""

    call_types: DataFrame
    dispositions: DataFrame

    def for_column(self, code_col: str) -> DataFrame:
        """Return the lookup table for an incident code column."""
        return {
            "initial_call_type": self.call_types,
            "final_call_type": self.call_types,
            "incident_disposition_code": self.dispositions,
        }[code_col]


def read_current_code_lists(spark: SparkSession, data_dir: str) -> CodeLists:
    """Read the current version of both code lists from their tables."""
    return CodeLists(
        read_table(spark, data_dir, CALL_TYPES),
        read_table(spark, data_dir, DISPOSITIONS),
    )


def read_code_file(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV code list as strings, matching columns by position.

    Leading zeros and whitespace are preserved, and only empty fields become null.
    """
    return spark.read.options(**_CSV_OPTIONS).schema(schema).csv(path)


def read_code_files(
    spark: SparkSession, call_types_path: str, dispositions_path: str
) -> CodeLists:
    """Read both code lists from CSV files."""
    return CodeLists(
        read_code_file(spark, call_types_path, CALL_TYPE_SCHEMA),
        read_code_file(spark, dispositions_path, DISPOSITION_SCHEMA),
    )


def unpack_code_file(spark: SparkSession, data_dir: str, file_name: str) -> str:
    """Extract a CSV file from the code files table to shared storage and return its path."""
    file_rows = read_table(spark, data_dir, CODE_FILES).where(
        F.col("file_name") == file_name
    )
    csv_text, observation = scratch.observe_row_count(file_rows.select("csv_text"))
    path = f"{scratch.make_scratch_folder(spark, 'codes')}/{file_name}"
    csv_text.write.text(path, lineSep="\r\n")
    if not observation.get["rows"]:
        raise FileNotFoundError(
            f"{file_name} is not among the code files in {data_dir}"
        )
    return path


def read_incoming_code_lists(spark: SparkSession, data_dir: str) -> CodeLists:
    """Read the incoming version of both code lists from the code files table."""
    names = (CALL_TYPE_FILE, DISPOSITION_FILE)
    paths = run_concurrently(
        spark, *(partial(unpack_code_file, spark, data_dir, n) for n in names)
    )
    return read_code_files(spark, *paths)
