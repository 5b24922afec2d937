"""CLI commands that list stale directories from earlier runs. Deleting them is left to the storage owner."""

from pyspark.sql import SparkSession

from tillbook.sinks.catalog import TableName, list_superseded_load_dirs
from tillbook.sinks.versioned import list_superseded_version_dirs


def old_loads(spark: SparkSession, table: TableName) -> None:
    """Print a warehouse table's superseded load directories, which are no longer visible to readers."""
    for path in list_superseded_load_dirs(spark, table):
        print(path)


def old_versions(spark: SparkSession, state: str) -> None:
    """Print an upserted table's version directories that contain no current rows."""
    for path in list_superseded_version_dirs(spark, state):
        print(path)


COMMANDS = (old_loads, old_versions)
