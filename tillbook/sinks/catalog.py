"""Manage databases, external tables and views in the session catalog."""

import json
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillbook.storage.folders import qualify_path, list_child_names, make_directory


def identifier(name: str) -> str:
    """Escape and quote a name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def quote_sql_string(text: str) -> str:
    """Escape and quote text as a SQL string literal."""
    return (
        "'"
        + text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


@dataclass(frozen=True)
class TableName:
    """A database-qualified table or view name. ``str`` returns the quoted SQL identifier."""

    database: str
    table: str

    def __str__(self) -> str:
        return f"{identifier(self.database)}.{identifier(self.table)}"

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the table through the catalog."""
        return spark.table(str(self))

    def exists(self, spark: SparkSession) -> bool:
        """Return whether both the database and the table exist in the catalog."""
        return spark.catalog.tableExists(str(self))


def create_database(
    spark: SparkSession, database: str, folder: str | None = None
) -> None:
    """Create the database if it does not exist, by default under the session's warehouse directory."""
    location_clause = _location(spark, folder) if folder else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {identifier(database)} {location_clause}")


def register_table(
    spark: SparkSession,
    name: TableName,
    folder: str,
    schema: str,
    partition_by: Sequence[str] = (),
    file_format: str = "parquet",
) -> None:
    """Create the database and external table if they do not exist, and sync the table's metadata with ``folder``.

    Adds new partitions and drops missing ones without reading or writing data files. Raises ``ValueError`` if the
    table is already registered at another location, since its readers would never see the data in ``folder``.
    """
    create_database(spark, name.database)
    make_directory(spark, folder)
    if not name.exists(spark):
        partition_clause = (
            f"PARTITIONED BY ({', '.join(map(identifier, partition_by))})"
            if partition_by
            else ""
        )
        spark.sql(
            f"CREATE TABLE {name} ({schema}) USING {file_format} {partition_clause} {_location(spark, folder)}"
        )
    elif (current_location := _get_table_location(spark, name)) != qualify_path(
        spark, folder
    ):
        raise ValueError(
            f"{name} is registered over {current_location}, and not over {folder}"
        )
    if partition_by:
        spark.sql(f"MSCK REPAIR TABLE {name} SYNC PARTITIONS")
    else:
        spark.catalog.refreshTable(str(name))


def unregister_table(spark: SparkSession, name: TableName, folder: str) -> None:
    """Drop an external table located at ``folder``. Raises for any other table, as dropping it could delete files."""
    if spark.catalog.getTable(str(name)).tableType != "EXTERNAL" or _get_table_location(
        spark, name
    ) != qualify_path(spark, folder):
        raise ValueError(f"{name} is not an external table over {folder}")
    spark.sql(f"DROP TABLE {name}")


def add_columns(spark: SparkSession, name: TableName, schema: str) -> None:
    """Append columns to a table's schema. They are read as null from files that lack them."""
    spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({schema})")


def set_table_location(
    spark: SparkSession, name: TableName, folder: str, schema: StructType
) -> None:
    """Point an unpartitioned external table at ``folder`` in one catalog operation, creating the table if needed."""
    if name.exists(spark):
        spark.sql(f"ALTER TABLE {name} SET {_location(spark, folder)}")
    else:
        register_table(spark, name, folder, schema.toNullable().toDDL())


def replace_table(df: DataFrame, name: TableName, parent_folder: str) -> None:
    """Atomically replace a table's contents. Readers see the old rows until the write completes."""
    folder = f"{parent_folder}/{name.database}/{name.table}/load-{uuid.uuid4().hex}"
    df.write.parquet(folder)
    set_table_location(df.sparkSession, name, folder, df.schema)


def list_superseded_load_dirs(spark: SparkSession, name: TableName) -> list[str]:
    """List the directories that :func:`replace_table` wrote for the table, excluding its current location."""
    parent, _, current_dir = _get_table_location(spark, name).rpartition("/")
    load_dirs = (
        child for child in list_child_names(spark, parent) if child.startswith("load-")
    )
    return [f"{parent}/{load_dir}" for load_dir in load_dirs if load_dir != current_dir]


def replace_view(spark: SparkSession, name: TableName, query: str) -> None:
    """Create or replace a permanent view."""
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS {query}")


def _location(spark: SparkSession, folder: str) -> str:
    """Build a LOCATION clause with a qualified path, as the catalog and writers resolve relative paths differently."""
    return f"LOCATION {quote_sql_string(qualify_path(spark, folder))}"


def _get_table_location(spark: SparkSession, name: TableName) -> str:
    (description,) = spark.sql(f"DESCRIBE TABLE EXTENDED {name} AS JSON").first()
    return qualify_path(spark, json.loads(description)["location"])
