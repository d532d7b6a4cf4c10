"""Helpers for building small test inputs and comparing results."""

import math
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sirenlake.plans.staging import stage
from sirenlake.schema import RAW_SCHEMA
from sirenlake.session import settings
from sirenlake.sources.tables import SCHEMAS, table_path
from sirenlake.storage import files

FIRST_LOAD = datetime(2026, 1, 2, 4)

_COLUMN_ALIASES = {
    "id": "cad_incident_id",
    "opened": "incident_datetime",
    "assigned": "first_assignment_datetime",
    "on_scene": "first_on_scene_datetime",
    "closed": "incident_close_datetime",
    "initial": "initial_call_type",
    "final": "final_call_type",
    "severity": "final_severity_level_code",
    "disposition": "incident_disposition_code",
    "dispatch": "dispatch_response_seconds_qy",
    "seconds": "incident_response_seconds_qy",
    "dispatch_valid": "valid_dispatch_rspns_time_indc",
    "response_valid": "valid_incident_rspns_time_indc",
    "special": "special_event_indicator",
    "area": "incident_dispatch_area",
    "precinct": "policeprecinct",
    "loaded": "ingestion_time",
}
_DEFAULTS = {
    "borough": "BRONX",
    "dispatch_valid": "Y",
    "response_valid": "Y",
    "run_id": "load-1",
    "loaded": FIRST_LOAD,
}


def record(id: str | None, **fields) -> dict:
    """Build a raw row from column names or aliases. Most omitted fields default to null."""
    values = {"id": id, **_DEFAULTS, **fields}
    row = {_COLUMN_ALIASES.get(name, name): value for name, value in values.items()}
    assert set(row) <= set(RAW_SCHEMA.names)
    return row


def make_arrow_table(rows: list, schema: StructType) -> pa.Table:
    """Build an Arrow table from ``rows``, given as dicts or tuples."""
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, rows: list, schema: StructType | str = RAW_SCHEMA
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def staged(spark: SparkSession, records: list[dict]) -> DataFrame:
    return stage(make_df(spark, records))


def write_parquet(path: Path, rows: list, schema: StructType = RAW_SCHEMA) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, schema), path)
    return str(path)


def write_tables(folder: Path, **tables: list) -> str:
    """Write all source tables to ``folder`` and return its path. Omitted tables are empty."""
    for name, schema in SCHEMAS.items():
        write_parquet(folder / f"{name}.parquet", tables.get(name, []), schema)
    return str(folder)


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in order, optionally selecting only ``columns``."""
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def row_multiset(df: DataFrame, *columns: str) -> Counter:
    """Count occurrences of each row for order-independent comparison."""
    return Counter(rows(df, *columns))


@contextmanager
def stop_before(table_name: str) -> Iterator[None]:
    """Simulate a job failure after ``table_name`` is written but before it is published."""
    original_write = files.write_new_text

    def fail_on_publish(spark: SparkSession, path: str, text: str) -> None:
        if f"/{table_name}/_published/" in path:
            raise RuntimeError("power cut")
        original_write(spark, path, text)

    with mock.patch.object(files, "write_new_text", fail_on_publish):
        with pytest.raises(Exception, match="power cut"):
            yield


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def plans_of_writes(spark: SparkSession) -> Iterator[list[str]]:
    """Capture the executed plan of each Parquet write. Writes must not run concurrently."""
    plans = []
    original_write = DataFrameWriter.parquet

    def write_and_capture_plan(writer: DataFrameWriter, path: str, **options) -> None:
        original_write(writer, path, **options)
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        executions = spark._jsparkSession.sharedState().statusStore().executionsList()
        plans.append(
            executions.last().physicalPlanDescription().partition("Initial Plan")[0]
        )

    with mock.patch.object(DataFrameWriter, "parquet", write_and_capture_plan):
        with settings(spark, {"spark.sql.ui.explainMode": "simple"}):
            yield plans


def run_sql(data_dir: str, query: str) -> pa.Table:
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.read_parquet(table_path(data_dir, name)).create_view(name)
        return pa.table(conn.sql(query))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal columns, types and rows, ignoring row order, with a 1e-9 float tolerance."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    sort_fields = sorted(
        expected.schema, key=lambda column: pa.types.is_floating(column.type)
    )
    order = [(column.name, "ascending") for column in sort_fields]
    for actual_row, expected_row in zip(
        actual.sort_by(order).to_pylist(), expected.sort_by(order).to_pylist()
    ):
        if not all(
            _close(actual_row[name], expected_row[name]) for name in expected_row
        ):
            assert actual_row == expected_row


def _close(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected
