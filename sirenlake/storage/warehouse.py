"""Write-audit-publish for named Parquet tables.

Overwriting a Parquet folder deletes the old data before the new data is written. Instead, a job
writes to a new folder, optionally audits the output, and then publishes a small pointer file::

    <root>/<table>/write_id=<id>/[<partition column>=<value>/]part-*.parquet
    <root>/<table>/_published/<sequence number>.json

Readers follow the latest pointer, so they see a complete snapshot even if a job fails midway.
A table supports one writer at a time. Files are never deleted: see ``unused_folders``.
"""

import json
import string
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterable, Mapping
from dataclasses import asdict, dataclass, field, replace
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from sirenlake.session import settings
from sirenlake.storage import catalog, files, scratch

Audit = Callable[[DataFrame], None]
PartitionValue = date | int | None

# Without concurrent writers, a task sorts all its rows, uncompressed, before a partitioned write.
# Each open file buffers one row group, so the default 128 MB row group size is split among them.
# A task with more partitions than this limit falls back to sorting the remaining rows.
_MAX_OPEN_FILES = 16
CONCURRENT_WRITE_CONF = {
    "spark.sql.maxConcurrentOutputFileWriters": str(_MAX_OPEN_FILES),
    "parquet.block.size": str(128 * 2**20 // _MAX_OPEN_FILES),
}

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class MissingTableError(LookupError):
    """Raised when the requested table has never been published."""


@dataclass(frozen=True)
class TableSnapshot:
    """A published version of a table. ``notes`` holds custom metadata set by the writing job.

    A view has a ``query`` instead of a schema and folders.
    """

    number: int
    schema: dict[str, Any]
    folders: list[str]
    partition_by: str | None = None
    notes: dict[str, Any] = field(default_factory=dict)
    query: str | None = None

    @property
    def sources(self) -> set[str]:
        """The names of the tables and views that the view's query references."""
        return {
            name for _, name, _, _ in string.Formatter().parse(self.query or "") if name
        }

    @property
    def partitions(self) -> dict[str | None, str]:
        """A mapping from each partition value, as a string, to its folder."""
        values = (folder.rpartition("=")[2] for folder in self.folders)
        return {
            None if value == _NULL_PARTITION else value: folder
            for value, folder in zip(values, self.folders)
        }


def publish_temp_view(name: str, df: DataFrame) -> DataFrame:
    """Register ``df`` as the temporary view ``name`` and return it."""
    df.createOrReplaceTempView(name)
    return df


class Warehouse:
    """A collection of tables stored under one root folder.

    Publishing a table also registers it for SQL: as an external table of ``database`` in the Spark
    catalog, or as a temporary view if no database is set.
    """

    def __init__(self, spark: SparkSession, root: str, database: str | None = None):
        self.spark = spark
        self.root = files.qualify(spark, root)
        self.database = database

    @classmethod
    def temporary(cls, spark: SparkSession, with_database: bool = False) -> "Warehouse":
        """Create an empty warehouse under the scratch root that is deleted on application exit."""
        root = scratch.make_scratch_folder(spark, "warehouse")
        if not with_database:
            return cls(spark, root)
        database = f"sirenlake_{uuid.uuid4().hex}"
        catalog.create_database(spark, database, f"{root}/_database")
        return cls(spark, root, database)

    def edition(self, name: str) -> TableSnapshot | None:
        """Return the table's current snapshot, or None if it has never been published."""
        if not self.exists(name):
            return None
        pointer_path = self._pointer(name, self._last_number(name))
        return TableSnapshot(**json.loads(files.read_text(self.spark, pointer_path)))

    def exists(self, name: str) -> bool:
        """Return whether the table has ever been published."""
        return files.exists(self.spark, self._pointer(name, 1))

    def tables(self) -> list[str]:
        """Return the names of all published tables."""
        names = files.list_names(self.spark, self.root)
        return [name for name in names if name.isidentifier() and self.exists(name)]

    def notes(self, name: str) -> dict[str, Any]:
        """Return the metadata published with the table, or an empty dict if it does not exist."""
        snapshot = self.edition(name)
        return snapshot.notes if snapshot else {}

    def read(
        self, name: str, partitions: Iterable[PartitionValue] | None = None
    ) -> DataFrame:
        """Read the current snapshot. Replacing the table later does not affect the result.

        If ``partitions`` is given, all other partitions are pruned before file listing.
        """
        snapshot = self._require(name)
        if partitions is not None:
            selected_values = _to_strings(partitions)
            folders = [
                folder
                for value, folder in snapshot.partitions.items()
                if value in selected_values
            ]
            snapshot = replace(snapshot, folders=folders)
        return self._scan(name, snapshot)

    def define_view(self, name: str, query: str) -> DataFrame:
        """Publish a view that tracks its sources, which ``query`` references as ``{table}``."""
        snapshot = TableSnapshot(
            _next_snapshot_number(self.edition(name)), {}, [], query=query
        )
        return self._publish(name, snapshot)

    def location(self, name: str) -> str:
        """Return the data folder of an unpartitioned table."""
        snapshot = self._require(name)
        if snapshot.partition_by:
            raise ValueError(f"{name} has a folder per {snapshot.partition_by}")
        return f"{self._home(name)}/{snapshot.folders[0]}"

    def create_if_missing(
        self, name: str, schema: StructType, partition_by: str | None = None
    ) -> None:
        """Publish an empty table with ``schema``, unless the table exists."""
        if self.exists(name):
            return
        folders = [] if partition_by else [_new_write_folder()]
        for folder in folders:
            files.make_folder(self.spark, f"{self._home(name)}/{folder}")
        self._publish(name, TableSnapshot(1, schema.jsonValue(), folders, partition_by))

    def append(self, name: str, rows: DataFrame) -> DataFrame:
        """Append ``rows`` as new files, creating the table from their schema if it is missing."""
        self.create_if_missing(name, rows.schema)
        _conform_to_schema(rows, self._require(name)).write.mode("append").parquet(
            self.location(name)
        )
        return self.register(name)

    def replace(
        self,
        name: str,
        rows: DataFrame,
        *,
        partition_by: str | None = None,
        scattered: bool = False,
        audit: Audit | None = None,
        notes: Mapping[str, Any] | None = None,
    ) -> DataFrame:
        """Overwrite the table with ``rows``. Nothing is published if ``audit`` raises on the output.

        ``partition_by`` is a date or integer column. Set ``scattered`` if its values are spread
        across all tasks: each task then sorts its rows, which is cheaper than keeping a file open
        per partition.
        """
        snapshot_number = _next_snapshot_number(self.edition(name))
        use_concurrent_writers = partition_by and not scattered
        with settings(
            rows.sparkSession, CONCURRENT_WRITE_CONF if use_concurrent_writers else {}
        ):
            folders = self._write(name, rows, partition_by)
        snapshot = TableSnapshot(
            snapshot_number,
            rows.schema.jsonValue(),
            folders,
            partition_by,
            dict(notes or {}),
        )
        if audit:
            audit(self._scan(name, snapshot))
        return self._publish(name, snapshot)

    def replace_partitions(
        self,
        name: str,
        rows: DataFrame,
        partition_by: str,
        values: Iterable[PartitionValue],
        *,
        notes: Mapping[str, Any] | None = None,
    ) -> DataFrame:
        """Atomically overwrite the partitions listed in ``values`` with ``rows``.

        A listed partition with no data in ``rows`` becomes empty. Unlisted ones keep their files.
        """
        current = self.edition(name) or TableSnapshot(
            0, rows.schema.jsonValue(), [], partition_by
        )
        if current.partition_by != partition_by:
            raise ValueError(f"{name} is not partitioned by {partition_by}")
        replaced_values = _to_strings(values)
        new_folders = self._write(name, _conform_to_schema(rows, current), partition_by)
        unexpected_values = (
            TableSnapshot(0, {}, new_folders).partitions.keys() - replaced_values
        )
        if unexpected_values:
            raise ValueError(
                f"rows for {name} lie outside the replaced partitions: {unexpected_values}"
            )
        retained_folders = [
            folder
            for value, folder in current.partitions.items()
            if value not in replaced_values
        ]
        snapshot = TableSnapshot(
            current.number + 1,
            current.schema,
            retained_folders + new_folders,
            partition_by,
            dict(notes or {}),
        )
        return self._publish(name, snapshot)

    def register(self, name: str) -> DataFrame:
        """Register the current snapshot for SQL, as publishing does, and return its DataFrame."""
        snapshot = self._require(name)
        return self._register(name, snapshot, self._scan(name, snapshot))

    def unused_folders(self, name: str) -> list[str]:
        """List superseded and orphaned write folders for a storage retention policy to expire."""
        referenced = {
            folder.partition("/")[0] for folder in self._require(name).folders
        }
        base_path = self._home(name)
        return [
            f"{base_path}/{entry}"
            for entry in files.list_names(self.spark, base_path)
            if entry not in referenced
        ]

    def _home(self, name: str) -> str:
        if not name.isidentifier():
            raise ValueError(f"{name!r} is not a valid table name")
        return f"{self.root}/{name}"

    def _pointer(self, name: str, snapshot_number: int) -> str:
        return f"{self._home(name)}/_published/{snapshot_number:010d}.json"

    def _last_number(self, name: str) -> int:
        """Find the latest snapshot number by binary search over the contiguous sequence.

        A streaming job quickly produces too many pointer files to list.
        """

        def is_unpublished(snapshot_number: int) -> bool:
            return not files.exists(self.spark, self._pointer(name, snapshot_number))

        upper_bound = 2
        while not is_unpublished(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_unpublished
            )
            - 1
        )

    def _require(self, name: str) -> TableSnapshot:
        snapshot = self.edition(name)
        if snapshot is None:
            raise MissingTableError(f"no table {name} in {self.root}")
        return snapshot

    def _write(self, name: str, rows: DataFrame, partition_by: str | None) -> list[str]:
        folder = _new_write_folder()
        path = f"{self._home(name)}/{folder}"
        rows.write.parquet(path, partitionBy=partition_by)
        if partition_by is None:
            return [folder]
        return [
            f"{folder}/{partition}" for partition in files.list_names(self.spark, path)
        ]

    def _scan(self, name: str, snapshot: TableSnapshot) -> DataFrame:
        if snapshot.query:
            return self.spark.sql(
                snapshot.query, **{n: self.read(n) for n in snapshot.sources}
            )
        schema = StructType.fromJson(snapshot.schema)
        paths = [f"{self._home(name)}/{folder}" for folder in snapshot.folders]
        if not paths:
            return _empty_dataframe(self.spark, schema)
        if snapshot.partition_by is None:
            return self.spark.read.schema(schema).parquet(*paths)
        read_schema = StructType(list(schema.fields)).add("write_id", StringType())
        reader = self.spark.read.schema(read_schema).option(
            "basePath", self._home(name)
        )
        return reader.parquet(*paths).select(*schema.names)

    def _publish(self, name: str, snapshot: TableSnapshot) -> DataFrame:
        df = self._scan(name, snapshot)
        pointer_path = self._pointer(name, snapshot.number)
        files.write_new_text(self.spark, pointer_path, json.dumps(asdict(snapshot)))
        return self._register(name, snapshot, df)

    def _register(self, name: str, snapshot: TableSnapshot, df: DataFrame) -> DataFrame:
        if self.database is None:
            return publish_temp_view(name, df)
        if snapshot.query:
            source_names = {
                source: catalog.qualified_name(self.database, source)
                for source in snapshot.sources
            }
            for source, qualified_name in source_names.items():
                if not self.spark.catalog.tableExists(qualified_name):
                    self.register(source)
            catalog.define_view(
                self.spark, self.database, name, snapshot.query.format(**source_names)
            )
            return df
        base_path = self._home(name)
        external_table = catalog.ExternalTable(
            self.spark, self.database, name, df.schema
        )
        if snapshot.partition_by:
            locations = {
                value: f"{base_path}/{folder}"
                for value, folder in snapshot.partitions.items()
            }
            external_table.point_at_partitions(
                base_path, snapshot.partition_by, locations
            )
        else:
            external_table.point_at(f"{base_path}/{snapshot.folders[0]}")
        return df


def _to_strings(values: Iterable[PartitionValue]) -> set[str | None]:
    return {None if value is None else str(value) for value in values}


def _new_write_folder() -> str:
    return f"write_id={uuid.uuid4().hex}"


def _empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    return (
        spark.range(1)
        .select(F.lit(None).cast(schema).alias("row"))
        .select("row.*")
        .limit(0)
    )


def _next_snapshot_number(snapshot: TableSnapshot | None) -> int:
    return snapshot.number + 1 if snapshot else 1


def _conform_to_schema(rows: DataFrame, snapshot: TableSnapshot) -> DataFrame:
    """Validate the column names and types of ``rows`` and reorder them to match the table."""
    expected = {
        f.name: f.dataType.simpleString() for f in StructType.fromJson(snapshot.schema)
    }
    if dict(rows.dtypes) != expected:
        mismatched_cols = sorted(set(rows.dtypes) ^ set(expected.items()))
        raise ValueError(f"rows do not match the table's schema: {mismatched_cols}")
    return rows.select(*expected)
