"""Directory and JSON metadata helpers for any Hadoop-compatible file system. Table data is never read or written here."""

import json
import re
import uuid
from collections.abc import Set
from typing import Any

from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is an existing file rather than a directory."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.isFile(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, so that it resolves the same way everywhere."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def to_uri(spark: SparkSession, path: str) -> str:
    """Return the qualified path (see :func:`qualify_path`) as a percent-encoded URI for Arrow's file systems."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return re.sub(
        "^s3a:", "s3:", file_system.makeQualified(hadoop_path).toUri().toASCIIString()
    )


def make_directory(spark: SparkSession, path: str) -> None:
    """Create a directory unless the path already exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        file_system.mkdirs(hadoop_path)


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a directory's entries, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory. Fails if the target already exists."""
    file_system, target_path = _resolve_hadoop_path(spark, target)
    if file_system.exists(target_path):
        raise FileExistsError(target)
    if not file_system.rename(_resolve_hadoop_path(spark, source)[1], target_path):
        raise OSError(f"could not move {source} to {target}")


def read_json_file(spark: SparkSession, path: str) -> Any:
    """Read and parse a JSON file written by :func:`write_json_atomic`."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def write_json_atomic(spark: SparkSession, path: str, payload: Any) -> None:
    """Write a JSON file atomically by renaming a temporary file. Fails if the path already exists."""
    parent_dir, filename = path.rsplit("/", 1)
    temp_path = f"{parent_dir}/.{filename}.{uuid.uuid4().hex}"
    file_system, hadoop_path = _resolve_hadoop_path(spark, temp_path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(json.dumps(payload).encode())
    finally:
        stream.close()
    move(spark, temp_path, path)


class DirectoryManager:
    """Allocates unique subdirectory names and cleans up those directories. No other code in the package deletes files."""

    def __init__(self, spark: SparkSession, parent: str):
        self._spark = spark
        self._names: set[str] = set()
        self.parent = parent

    def new_name(self) -> str:
        """Generate and track a directory name that is unique across runs."""
        name = f"rows-{uuid.uuid4().hex}"
        self._names.add(name)
        return name

    def remove_all(self, keep: Set[str] = frozenset()) -> None:
        """Delete the directories allocated by this instance, except those in ``keep``."""
        for name in self._names - keep:
            file_system, hadoop_path = _resolve_hadoop_path(
                self._spark, f"{self.parent}/{name}"
            )
            file_system.delete(hadoop_path, True)
            self._names.remove(name)


class Journal:
    """A single-writer, append-only log of numbered JSON files. The latest entry holds the current state."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        names = [
            name for name in list_child_names(spark, folder) if name.endswith(".json")
        ]
        self._number = max(
            (int(name.removesuffix(".json")) for name in names), default=0
        )

    def last(self) -> Any:
        """Return the latest entry, or None if the journal is empty."""
        while exists(self._spark, self._location(self._number + 1)):
            self._number += 1
        return (
            read_json_file(self._spark, self._location(self._number))
            if self._number
            else None
        )

    def add(self, entry: Any) -> None:
        """Append an entry. Fails if another writer has appended one since :meth:`last` was called."""
        write_json_atomic(self._spark, self._location(self._number + 1), entry)
        self._number += 1

    def _location(self, sequence_number: int) -> str:
        return f"{self._folder}/{sequence_number:010d}.json"


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
