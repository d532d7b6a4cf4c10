"""A merge-on-read table that supports batched upserts and deletes by key.

To avoid rewriting the whole table for every batch, changes are appended to the change log
``<name>_changes``, and ``<name>`` is a view of the latest change per key. The log is partitioned by
batch and by key-range bucket (``section``). A batch therefore reads only the buckets it modifies,
and a bucket is compacted into a single partition only after many batches have written to it.
"""

from collections import Counter
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sirenlake.operators.joins import null_safe_join
from sirenlake.operators.latest import get_top_row_per_key
from sirenlake.storage.batches import BATCH_ID, drain_batch, is_batch_committed
from sirenlake.storage.warehouse import Warehouse

SIGN = "sign"

# Compact a bucket once this many batches have written to it.
FOLD_AFTER = 32

# Bucket ids are taken modulo this value, which bounds the size of bucket lists.
# Partition ids are encoded as batch_id * _NUM_BUCKETS + bucket_id.
_NUM_BUCKETS = 10_000
_PARTITION = "batch_and_section"
_METADATA_COLUMNS = f"is_deleted, is_revision, {_PARTITION}"


@dataclass(frozen=True, eq=False)
class KeyedTable:
    """The warehouse view ``name``, with at most one row per value of ``keys``.

    ``section`` is an integer bucketing expression over the keys. Rows that change together should
    share a bucket.
    """

    warehouse: Warehouse
    name: str
    keys: Sequence[str]
    section: Column

    @property
    def log(self) -> str:
        """The name of the change log table."""
        return f"{self.name}_changes"

    @property
    def notes(self) -> dict[str, Any]:
        """The metadata committed with the last batch."""
        return self.warehouse.notes(self.log)

    @property
    def last_batch(self) -> int:
        """The id of the last committed batch, or -1 if there is none."""
        return self.notes.get(BATCH_ID, -1)

    def create_if_missing(self, schema: StructType) -> None:
        """Publish an empty table if none exists, so that it can be read before the first batch."""
        log_schema = (
            StructType(list(schema))
            .add("is_deleted", "boolean")
            .add("is_revision", "boolean")
        )
        self.warehouse.create_if_missing(
            self.log, log_schema.add(_PARTITION, "long"), _PARTITION
        )
        if not self.warehouse.exists(self.name):
            self.warehouse.define_view(self.name, self._latest_changes())

    def apply(
        self,
        changes_df: DataFrame,
        batch_id: int,
        deleted: Column | None = None,
        notes: Mapping[str, Any] | None = None,
    ) -> None:
        """Upsert a batch with one row per key, deleting the keys where ``deleted`` is true.

        The batch is committed atomically, and replayed batches are ignored.
        """
        if is_batch_committed(self.warehouse, self.log, batch_id):
            drain_batch(changes_df)
            return
        self._fold_crowded_sections()
        log_df = self._marked(
            changes_df, batch_id, deleted, revised=set(self._partition_counts())
        )
        # The affected buckets are not known until the batch is written.
        candidate_partitions = range(
            batch_id * _NUM_BUCKETS, (batch_id + 1) * _NUM_BUCKETS
        )
        notes = {**self.notes, **(notes or {}), BATCH_ID: batch_id}
        self.warehouse.replace_partitions(
            self.log, log_df, _PARTITION, candidate_partitions, notes=notes
        )
        self.warehouse.register(self.name)

    def sections_of(
        self, rows: DataFrame, bucket_expr: Column | None = None
    ) -> set[int]:
        """Return the distinct bucket ids of ``rows``, using ``bucket_expr`` if given."""
        bucket_col = _bucket_id(self.section if bucket_expr is None else bucket_expr)
        return {bucket for (bucket,) in rows.select(bucket_col).distinct().collect()}

    def read(self, buckets: Collection[int] | None = None) -> DataFrame:
        """Return the current rows, optionally restricted to ``buckets``."""
        changes_df = self._changes(buckets)
        return self.warehouse.spark.sql(
            self._latest_changes(), **{self.log: changes_df}
        )

    def look_up(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows for the keys in ``keys_df``, which should be materialized."""
        return self._latest_of(self._changes(self.sections_of(keys_df)), keys_df)

    def difference_since(self, batch_id: int) -> DataFrame | None:
        """Return the delta since ``batch_id``: ``SIGN`` is -1 for retracted rows, 1 for added rows.

        Return None if compaction has since merged that batch with later ones.
        """
        if batch_id < self.notes.get("folded_through", -1):
            return None
        start_partition = (batch_id + 1) * _NUM_BUCKETS
        changes_df = self._changes(
            {p % _NUM_BUCKETS for p in self._partitions() if p >= start_partition}
        )
        new_df = changes_df.where(F.col(_PARTITION) >= start_partition)
        retracted_df = self._latest_of(
            changes_df.where(F.col(_PARTITION) < start_partition), new_df
        )
        if batch_id + 1 < self.last_batch:
            new_df = get_top_row_per_key(new_df, self.keys, [_PARTITION])
        return retracted_df.withColumn(SIGN, F.lit(-1)).union(
            _drop_tombstones(new_df).withColumn(SIGN, F.lit(1))
        )

    def _latest_changes(self) -> str:
        """Build the SQL that selects the latest change per key, excluding deleted keys.

        A bucket's first partition holds most of its rows and cannot supersede any, so
        ``is_revision`` excludes it from the right side of the anti join.
        """
        join_condition = " AND ".join(
            f"change.{key} <=> later.{key}" for key in self.keys
        )
        return f"""
            SELECT * EXCEPT ({_METADATA_COLUMNS}) FROM {{{self.log}}} AS change
            LEFT ANTI JOIN {{{self.log}}} AS later
            ON {join_condition} AND later.is_revision AND later.{_PARTITION} > change.{_PARTITION}
            WHERE NOT is_deleted"""

    def _latest_of(self, changes_df: DataFrame, keys_df: DataFrame) -> DataFrame:
        matched_df = null_safe_join(
            changes_df, keys_df.select(*self.keys), self.keys, "left_semi"
        )
        return _drop_tombstones(
            get_top_row_per_key(matched_df, self.keys, [_PARTITION])
        )

    def _partitions(self, buckets: Collection[int] | None = None) -> list[int]:
        partition_ids = map(int, self.warehouse.edition(self.log).partitions)
        return [
            p for p in partition_ids if buckets is None or p % _NUM_BUCKETS in buckets
        ]

    def _partition_counts(self) -> Counter[int]:
        return Counter(p % _NUM_BUCKETS for p in self._partitions())

    def _changes(self, buckets: Collection[int] | None) -> DataFrame:
        return self.warehouse.read(self.log, self._partitions(buckets))

    def _marked(
        self,
        rows: DataFrame,
        batch_id: int,
        deleted: Column | None,
        revised: Collection[int],
    ) -> DataFrame:
        bucket_col = _bucket_id(self.section)
        metadata_cols = {
            "is_deleted": F.lit(False) if deleted is None else deleted,
            "is_revision": bucket_col.isin(*revised),
            _PARTITION: bucket_col + batch_id * _NUM_BUCKETS,
        }
        # Rebalance to avoid writing one small file per task and bucket.
        return rows.withColumns(metadata_cols).hint("rebalance", _PARTITION)

    def _fold_crowded_sections(self) -> None:
        buckets_to_compact = {
            bucket for bucket, n in self._partition_counts().items() if n >= FOLD_AFTER
        }
        if buckets_to_compact:
            compacted_df = self._marked(
                self.read(buckets_to_compact), self.last_batch, None, revised=()
            )
            target_partitions = [
                self.last_batch * _NUM_BUCKETS + bucket for bucket in buckets_to_compact
            ]
            notes = {**self.notes, "folded_through": self.last_batch}
            self.warehouse.replace_partitions(
                self.log,
                compacted_df,
                _PARTITION,
                self._partitions(buckets_to_compact) + target_partitions,
                notes=notes,
            )


def _bucket_id(bucket_expr: Column) -> Column:
    return F.pmod(F.zeroifnull(bucket_expr.cast("long")), F.lit(_NUM_BUCKETS))


def _drop_tombstones(changes_df: DataFrame) -> DataFrame:
    return changes_df.where("NOT is_deleted").selectExpr(
        f"* EXCEPT ({_METADATA_COLUMNS})"
    )
