"""Isolated storage for a single job run."""

import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from tillbook.plans.warehouse import Warehouse
from tillbook.sinks.catalog import TableName, create_database
from tillbook.storage.scratch import allocate_scratch_dir

_WAREHOUSE_LOCK = threading.Lock()


class Workspace:
    """A per-run directory on shared storage and a per-run database, isolating each run's files and tables."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._root = allocate_scratch_dir(spark, "run")
        self._database = f"tillbook_{uuid.uuid4().hex}"

    def folder(self, name: str) -> str:
        """Return a path under this run's directory. The same name always maps to the same path."""
        return f"{self._root}/{name}"

    def table(self, name: str) -> TableName:
        """Return a table name in this run's database, creating the database on first use."""
        create_database(self._spark, self._database, self.folder("database"))
        return TableName(self._database, name)

    @contextmanager
    def warehouse(self) -> Iterator[Warehouse]:
        """Yield a warehouse in this run's directory. Its table names are fixed, so a lock serializes runs in a process.

        A DataFrame read inside the block still returns this run's rows after the block exits.
        """
        with _WAREHOUSE_LOCK:
            yield Warehouse(self.folder("warehouse"))
