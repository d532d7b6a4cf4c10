"""Register published tables in the Spark catalog for SQL users and BI tools."""

from collections.abc import Mapping

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _quote_literal(value: str | None) -> str:
    return (
        "NULL"
        if value is None
        else "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    )


def create_database(
    spark: SparkSession, database: str, location: str | None = None
) -> None:
    """Create a database if it does not exist, at ``location`` or Spark's default location."""
    location_clause = f"LOCATION {_quote_literal(location)}" if location else ""
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)} {location_clause}"
    )


def qualified_name(database: str, name: str) -> str:
    """Return the quoted, database-qualified name of a table or view."""
    return f"{_quote_identifier(database)}.{_quote_identifier(name)}"


def _get_table_type(spark: SparkSession, name: str) -> str | None:
    """Return ``"TABLE"`` for an external table, ``"VIEW"`` for a view, or None if not found.

    Raise for any other type: a managed table owns its files and must never be replaced.
    """
    if not spark.catalog.tableExists(name):
        return None
    table_type = {"EXTERNAL": "TABLE", "VIEW": "VIEW"}.get(
        spark.catalog.getTable(name).tableType
    )
    if table_type is None:
        raise ValueError(f"{name} exists and is not an external table")
    return table_type


def define_view(spark: SparkSession, database: str, name: str, query: str) -> None:
    """Create or replace a persistent view, visible to every session that shares this catalog."""
    create_database(spark, database)
    name = qualified_name(database, name)
    if _get_table_type(spark, name) == "TABLE":
        spark.sql(f"DROP TABLE {name}")
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS {query}")


class ExternalTable:
    """An external Parquet table in the catalog. Altering it never modifies the data files."""

    def __init__(
        self, spark: SparkSession, database: str, name: str, schema: StructType
    ):
        self._spark = spark
        self._name = qualified_name(database, name)
        self._schema = schema
        create_database(spark, database)

    def point_at(self, location: str) -> None:
        """Set the table's location, atomically unless its schema has changed."""
        if (
            _get_table_type(self._spark, self._name) == "TABLE"
            and self._is_unpartitioned_with_same_columns()
        ):
            self._spark.sql(
                f"ALTER TABLE {self._name} SET LOCATION {_quote_literal(location)}"
            )
        else:
            self._recreate(location)

    def point_at_partitions(
        self, base_path: str, partition_col: str, locations: Mapping[str | None, str]
    ) -> None:
        """Recreate the table partitioned by ``partition_col``, with one location per partition."""
        self._recreate(
            base_path, f"PARTITIONED BY ({_quote_identifier(partition_col)})"
        )
        partition_specs = " ".join(
            f"PARTITION ({_quote_identifier(partition_col)} = {_quote_literal(value)}) LOCATION {_quote_literal(location)}"
            for value, location in locations.items()
        )
        if partition_specs:
            self._spark.sql(f"ALTER TABLE {self._name} ADD {partition_specs}")

    def _is_unpartitioned_with_same_columns(self) -> bool:
        actual = self._spark.catalog.listColumns(self._name)
        expected = [
            (column.name, column.dataType.simpleString(), False)
            for column in self._schema
        ]
        return [
            (column.name, column.dataType, column.isPartition) for column in actual
        ] == expected

    def _recreate(self, location: str, layout: str = "") -> None:
        if table_type := _get_table_type(self._spark, self._name):
            self._spark.sql(f"DROP {table_type} {self._name}")
        self._spark.sql(
            f"CREATE TABLE {self._name} ({self._schema.toDDL()}) USING parquet {layout} "
            f"LOCATION {_quote_literal(location)}"
        )
