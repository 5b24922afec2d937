"""Writers for plain Parquet directories that any engine can read."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillbook.session import using_settings
from tillbook.storage.folders import Journal, DirectoryManager, qualify_path

# Opening a file has a fixed cost regardless of row count, so keep small writes to many partitions parallel.
PARALLEL_WRITE = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1"}


def rebalance_by_partition(rows: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rebalance by the partition columns to avoid small files. Oversized partitions are split across tasks."""
    return rows.hint("rebalance", *partition_by) if partition_by else rows


def write_parquet(
    rows: DataFrame,
    folder: str,
    partition_by: Sequence[str] = (),
    mode: str = "overwrite",
) -> int:
    """Overwrite the whole directory, or append to it with ``mode="append"``. Returns the number of rows written."""
    return _write(rows, folder, partition_by, mode, "static")


def overwrite_partitions(
    rows: DataFrame, folder: str, partition_by: Sequence[str]
) -> int:
    """Overwrite only the partitions present in ``rows``, which may be read from ``folder`` itself.

    Spark swaps partitions one at a time, so an interruption can lose one. The new data is therefore first staged in
    a hidden subdirectory and recorded in a journal, so :func:`finish_replacement` can always complete the overwrite.
    A run that completes its own overwrite deletes its staged data.
    """
    spark = rows.sparkSession
    journal = _get_overwrite_journal(spark, folder)
    if journal.last():
        raise RuntimeError(
            f"{folder} has an unfinished replacement: call finish_replacement before reading it"
        )
    staging_dirs = DirectoryManager(spark, f"{folder}/_replacements")
    staging_path = f"{staging_dirs.parent}/{staging_dirs.new_name()}"
    rows.write.parquet(staging_path)
    journal.add(
        {
            "staged": qualify_path(spark, staging_path),
            "partition_by": list(partition_by),
        }
    )
    rows_written = finish_replacement(spark, folder)
    staging_dirs.remove_all()
    return rows_written


def write_batch(
    rows: DataFrame, folder: str, name: str, partition_by: Sequence[str] = ()
) -> int:
    """Write the rows to a ``batch=NAME`` subdirectory of each partition. A retry overwrites the previous attempt."""
    if not partition_by:
        return write_parquet(rows, f"{folder}/batch={name}")
    return _write(
        rows.withColumn("batch", F.lit(name)),
        folder,
        [*partition_by, "batch"],
        "overwrite",
        "dynamic",
    )


def finish_replacement(spark: SparkSession, folder: str) -> int:
    """Complete a pending :func:`overwrite_partitions`, if there is one. Returns the number of rows written."""
    journal = _get_overwrite_journal(spark, folder)
    pending = journal.last()
    if not pending:
        return 0
    rows_written = _write(
        spark.read.parquet(pending["staged"]),
        folder,
        pending["partition_by"],
        "overwrite",
        "dynamic",
    )
    journal.add(None)
    return rows_written


def counted(rows: DataFrame) -> tuple[DataFrame, Observation]:
    """Return the DataFrame and an attached observation whose ``rows`` metric holds the row count after the write."""
    observation = Observation()
    return rows.observe(observation, F.count("*").alias("rows")), observation


def _get_overwrite_journal(spark: SparkSession, folder: str) -> Journal:
    return Journal(spark, f"{folder}/_replacements")


def _write(
    rows: DataFrame,
    folder: str,
    partition_by: Sequence[str],
    mode: str,
    overwrite_mode: str,
) -> int:
    rows, observation = counted(rebalance_by_partition(rows, partition_by))
    writer = (
        rows.write.mode(mode)
        .option("partitionOverwriteMode", overwrite_mode)
        .partitionBy(*partition_by)
    )
    with using_settings(rows.sparkSession, PARALLEL_WRITE if partition_by else {}):
        writer.parquet(folder, compression="snappy")
    return observation.get["rows"]
