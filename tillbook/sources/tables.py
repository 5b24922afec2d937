"""Batch and streaming readers for the Parquet tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tillbook import schemas
from tillbook.storage.folders import is_file

TABLE_SCHEMAS = {
    "sale_transactions": schemas.SALE_TRANSACTIONS,
    "upload_lines": schemas.TEXT_LINES,
    "survey_downloads": schemas.DOWNLOADS_SCHEMA,
    "landing_lines": schemas.TEXT_LINES,
    "monthly_figures": schemas.FIGURES_SCHEMA,
    "series_tree": schemas.SERIES_HIERARCHY_SCHEMA,
    "topic_messages": schemas.TOPIC_MESSAGES_SCHEMA,
}

# Approximate input size limit for each micro-batch when processing a backlog.
BYTES_PER_BATCH = 256 * 1024**3
# By default a file stream skips files over a week older than the newest one, which can drop copied or moved files.
UNLIMITED_FILE_AGE = "36500d"


def get_table_location(data_dir: str, table_name: str) -> str:
    """Return a table's path in the data directory. It may be a single file or a directory."""
    return f"{data_dir.rstrip('/')}/{table_name}.parquet"


def read_parquet(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read Parquet with an explicit schema. Columns are matched by name; an empty directory yields no rows."""
    return spark.read.schema(schema).parquet(path)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table registered in :data:`TABLE_SCHEMAS`."""
    return read_parquet(
        spark, get_table_location(data_dir, table_name), TABLE_SCHEMAS[table_name]
    )


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: str,
    batch_bytes: int | None = BYTES_PER_BATCH,
) -> DataFrame:
    """Stream a Parquet file or directory, including files added to the directory later.

    If ``batch_bytes`` is None, each micro-batch processes all available files.
    """
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup="true", maxFileAge=UNLIMITED_FILE_AGE
    )
    if batch_bytes is not None:
        reader = reader.option("maxBytesPerTrigger", batch_bytes)
    if is_file(spark, path):
        # The file source only accepts directories and glob patterns.
        parent_dir, _, filename = path.rpartition("/")
        path = f"{parent_dir or '.'}/{{{filename}}}"
    return reader.parquet(path)


def read_table_stream(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    batch_bytes: int | None = BYTES_PER_BATCH,
) -> DataFrame:
    """Stream a table registered in :data:`TABLE_SCHEMAS`."""
    return read_parquet_stream(
        spark,
        get_table_location(data_dir, table_name),
        TABLE_SCHEMAS[table_name],
        batch_bytes,
    )
