"""Atomic, idempotent upserts into Parquet directories. Spark reads, merges and writes all rows."""

import math
from collections import deque
from collections.abc import Callable, Iterable, Sequence
from itertools import accumulate
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillbook.operators.hot_keys import find_hot_keys
from tillbook.operators.lookups import split_by_keys
from tillbook.session import get_shuffle_partitions
from tillbook.sinks.catalog import TableName, create_database, identifier, replace_view
from tillbook.sinks.parquet import write_parquet
from tillbook.storage.folders import (
    Journal,
    DirectoryManager,
    qualify_path,
    list_child_names,
)

# Compact a bucket once appends have spread it over this many directories.
_MAX_PARTS = 32
# A DataFrame from ``read`` stays valid for at least this many subsequent commits.
_KEPT_VERSIONS = 10
# Up to this many buckets, having every task write a file per bucket is cheaper than an extra shuffle.
_FEW_BUCKETS = 8
# Bounds on rows per task in ``merge_by_key``: enough to avoid small files, few enough to sort in memory.
_MIN_TASK_ROWS = 20_000
_MAX_TASK_ROWS = 1_000_000


class BatchId(NamedTuple):
    """Idempotency key for a commit. Batch numbers increase per source, and a table skips any up to the last applied."""

    source: str
    number: int = 0


class VersionedTable:
    """A Parquet table with a fixed number of buckets, where each commit rewrites only the affected buckets.

    A commit writes a new directory, then adds one journal entry listing each bucket's current parts and the batches
    applied so far. Readers see the previous version until that entry exists. Directories written by this instance are
    deleted several commits after being superseded; those from earlier runs are left in place. A commit fails if a
    concurrent writer commits while it is in progress.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        key: Column | None = None,
        buckets: int = 1,
    ):
        """Rows are bucketed by the integer ``key`` modulo ``buckets``. Rows updated together should share a key."""
        self._spark = spark
        self._folder = folder
        self._schema = StructType.fromDDL(schema)
        self._buckets = buckets
        self._journal = Journal(spark, f"{folder}/_versions")
        self._written = DirectoryManager(spark, folder)
        self._recently_used: deque[set[str]] = deque(maxlen=_KEPT_VERSIONS + 1)
        self.bucket = (
            F.lit(0)
            if key is None
            else F.pmod(F.coalesce(key, F.lit(0)), buckets).cast("int")
        )
        if (stored_buckets := self._version()["buckets"]) != buckets:
            raise ValueError(
                f"{folder} was written with {stored_buckets} buckets, and cannot be opened with {buckets}"
            )

    def read(self, buckets: Iterable[int] | None = None) -> DataFrame:
        """Read the current version of the table, optionally limited to the given buckets."""
        paths = self.current_folders(buckets)
        if not paths:
            null_columns = [
                F.lit(None).cast(field.dataType).alias(field.name)
                for field in self._schema
            ]
            return self._spark.range(0).select(null_columns).filter(F.lit(False))
        return (
            self._spark.read.schema(self._schema)
            .option("recursiveFileLookup", "true")
            .parquet(*paths)
        )

    def current_folders(self, buckets: Iterable[int] | None = None) -> list[str]:
        """Return the current version's data directories. Any other data directory belongs to an older version."""
        parts = self._version()["parts"]
        selected_buckets = parts if buckets is None else map(str, buckets)
        return [
            f"{self._folder}/{part}"
            for bucket in selected_buckets
            for part in parts.get(bucket, [])
        ]

    def show_as_view(self, name: TableName) -> None:
        """Create or replace a catalog view of the current version for SQL readers. Call this after each commit."""
        relation = (
            f"(SELECT inline(CAST(array() AS array<{self._schema.simpleString()}>)))"
        )
        if parts := [
            part
            for bucket_parts in self._version()["parts"].values()
            for part in bucket_parts
        ]:
            relation = "parquet." + identifier(
                f"{qualify_path(self._spark, self._folder)}/{{{','.join(parts)}}}"
            )
        create_database(self._spark, name.database)
        replace_view(
            self._spark,
            name,
            f"SELECT {', '.join(map(identifier, self._schema.names))} FROM {relation}",
        )

    def note(self, name: str) -> Any:
        """Return a metadata value stored with an earlier commit, or None if it is not set."""
        return self._version()["notes"].get(name)

    def has_applied(self, batch: BatchId | None) -> bool:
        """Return whether this batch, or a later one from the same source, has already been committed."""
        last_applied = self._version()["batches"]
        return (
            batch is not None
            and batch.source in last_applied
            and batch.number <= last_applied[batch.source]
        )

    def buckets_of(self, rows: DataFrame) -> list[int]:
        """Return the distinct buckets of the rows, at most the fixed bucket count. Skips the scan for one bucket."""
        if self._buckets == 1:
            return [0]
        return sorted(row[0] for row in rows.select(self.bucket).distinct().collect())

    def last_written_buckets(self) -> list[int]:
        """Return the buckets that received rows in the latest commit."""
        return self._version()["written"]

    def split(
        self, buckets: Sequence[int], changes: DataFrame, on: Sequence[str]
    ) -> tuple[DataFrame, DataFrame]:
        """Split the buckets' rows into those that may match ``changes`` by the ``on`` columns, and the rest."""
        if on and self.current_folders(buckets):
            return split_by_keys(self.read(buckets), self._conformed(changes), on)
        return self.read(buckets), self.read([])

    def merge(
        self,
        changes: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        batch: BatchId | None = None,
        on: Sequence[str] = (),
        **notes: Any,
    ) -> None:
        """Upsert ``changes``. ``merge_fn`` reduces their union with their buckets' existing rows to the new rows.

        If a batch updates only a small part of a bucket, pass the grouping columns of ``merge_fn`` as ``on`` so that
        unaffected rows are copied without a shuffle. ``changes`` is evaluated more than once, so cache it if expensive.
        """
        if not self.has_applied(batch):
            affected_buckets = self.buckets_of(changes)
            affected_df, unaffected_df = self.split(affected_buckets, changes, on)
            self.replace(
                affected_buckets,
                unaffected_df.unionByName(merge_fn(affected_df.unionByName(changes))),
                batch,
                **notes,
            )

    def merge_by_key(
        self,
        changes: DataFrame,
        merge_fn: Callable[[DataFrame, Sequence[str]], DataFrame],
        on: Sequence[str],
        batch: BatchId | None = None,
    ) -> None:
        """Upsert like :meth:`merge` in a single shuffle. ``on`` must be a unique key that determines the bucket.

        ``merge_fn`` must also group by and retain the extra columns passed to it, and accept its own output as input.
        """
        if self.has_applied(batch):
            return
        # An empty table has no buckets to read or replace, which saves the initial load one pass over its input.
        affected_buckets = self.buckets_of(changes) if self.current_folders() else []
        affected_df, unaffected_df = self.split(affected_buckets, changes, on)
        hot_keys = find_hot_keys(changes, on)
        if hot_keys.tasks:
            is_hot = hot_keys.pieces() > 1
            changes = changes.filter(~is_hot).unionByName(
                merge_fn(changes.filter(is_hot), [])
            )
        merged_df = merge_fn(
            self._dealt(affected_df.unionByName(changes), on), ["bucket", "task"]
        ).drop("task")
        rows = unaffected_df.withColumn("bucket", self.bucket).unionByName(merged_df)
        self._change(affected_buckets, self._conformed(rows, "bucket"), None, batch, {})

    def append(
        self,
        rows: DataFrame,
        batch: BatchId | None = None,
        compact_fn: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Append rows. Only buckets spread over too many directories are compacted, using ``compact_fn`` if given."""
        fragmented_buckets = [
            int(bucket)
            for bucket, parts in self._version()["parts"].items()
            if len(parts) >= _MAX_PARTS
        ]
        compacted_df = (
            compact_fn(self.read(fragmented_buckets))
            if compact_fn
            else self.read(fragmented_buckets)
        )
        self._change(
            fragmented_buckets,
            compacted_df.unionByName(self._conformed(rows)),
            self._buckets,
            batch,
            {},
        )

    def overwrite(
        self, rows: DataFrame, batch: BatchId | None = None, **notes: Any
    ) -> None:
        """Overwrite the entire table."""
        self.replace(range(self._buckets), rows, batch, **notes)

    def replace(
        self,
        buckets: Sequence[int],
        rows: DataFrame,
        batch: BatchId | None = None,
        **notes: Any,
    ) -> None:
        """Atomically replace the contents of the given buckets with ``rows``."""
        self._change(buckets, self._conformed(rows), len(buckets), batch, notes)

    def _version(self) -> dict[str, Any]:
        empty_version = {
            "buckets": self._buckets,
            "parts": {},
            "written": [],
            "batches": {},
            "notes": {},
        }
        return self._journal.last() or empty_version

    def _conformed(self, rows: DataFrame, *extra_columns: str) -> DataFrame:
        return rows.select(
            *(F.col(field.name).cast(field.dataType) for field in self._schema),
            *extra_columns,
        )

    def _dealt(self, rows: DataFrame, on: Sequence[str]) -> DataFrame:
        """Add ``bucket`` and ``task`` columns and repartition by ``task``. Each task covers a range of buckets."""
        bucketed_df = rows.withColumn("bucket", self.bucket)
        sizes = dict(bucketed_df.groupBy("bucket").count().collect()) or {0: 1}
        *offsets, total_rows = accumulate(sizes.values(), initial=0)
        rows_per_task = min(
            max(
                math.ceil(total_rows / get_shuffle_partitions(self._spark)),
                _MIN_TASK_ROWS,
            ),
            _MAX_TASK_ROWS,
        )
        buckets = F.lit(list(sizes))
        offset, size = (
            F.map_from_arrays(buckets, F.lit(values))[F.col("bucket")]
            for values in (offsets, [*sizes.values()])
        )
        task_id = ((offset + F.pmod(F.xxhash64(*on), size)) / rows_per_task).cast("int")
        return bucketed_df.withColumn("task", task_id).repartitionById(
            math.ceil(total_rows / rows_per_task), "task"
        )

    def _change(
        self,
        replaced_buckets: Iterable[int],
        rows: DataFrame,
        max_buckets: int | None,
        batch: BatchId | None,
        notes: dict[str, Any],
    ) -> None:
        """Write the rows, commit them with one journal entry, and delete this instance's expired directories."""
        if self.has_applied(batch):
            return
        version = self._version()
        parts = version["parts"]
        new_parts = self._write(rows, max_buckets)
        for bucket in replaced_buckets:
            parts.pop(str(bucket), None)
        for bucket, part in new_parts.items():
            parts.setdefault(str(bucket), []).append(part)
        if batch is not None:
            version["batches"][batch.source] = batch.number
        self._journal.add(
            version | {"written": sorted(new_parts), "notes": version["notes"] | notes}
        )

        self._recently_used.append(
            {
                part.partition("/")[0]
                for bucket_parts in parts.values()
                for part in bucket_parts
            }
        )
        self._written.remove_all(keep=set().union(*self._recently_used))

    def _write(self, rows: DataFrame, max_buckets: int | None) -> dict[int, str]:
        """Write the rows to a new directory and return the relative path of each bucket's new part.

        If ``max_buckets`` is None, the rows must already have a ``bucket`` column and be clustered by it.
        """
        name = self._written.new_name()
        folder = f"{self._folder}/{name}"
        if self._buckets == 1:
            return (
                {0: name}
                if write_parquet(rows.select(self._schema.names), folder)
                else {}
            )
        if max_buckets is None:
            rows.write.parquet(folder, partitionBy="bucket")
        elif max_buckets <= _FEW_BUCKETS:
            rows.withColumn("bucket", self.bucket).write.parquet(
                folder, partitionBy="bucket"
            )
        else:
            write_parquet(rows.withColumn("bucket", self.bucket), folder, ["bucket"])
        bucket_dirs = [
            child
            for child in list_child_names(self._spark, folder)
            if child.startswith("bucket=")
        ]
        return {
            int(bucket_dir.removeprefix("bucket=")): f"{name}/{bucket_dir}"
            for bucket_dir in bucket_dirs
        }


def list_superseded_version_dirs(spark: SparkSession, folder: str) -> list[str]:
    """List a :class:`VersionedTable`'s data directories unused by its current version. Do not call during a write."""
    version = Journal(spark, f"{folder}/_versions").last()
    if not version or "parts" not in version:
        raise ValueError(f"{folder} is not an upserted table")
    referenced_dirs = {
        part.partition("/")[0]
        for bucket_parts in version["parts"].values()
        for part in bucket_parts
    }
    data_dirs = (
        name for name in list_child_names(spark, folder) if name.startswith("rows-")
    )
    return [f"{folder}/{name}" for name in data_dirs if name not in referenced_dirs]
