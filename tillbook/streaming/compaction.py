"""Small-file compaction for streaming output.

The stream's output directory is never modified, so the stream can keep running and an interrupted compaction loses no
data. Each run rewrites the month partitions that have new files into a new *version* directory, then commits a single
journal entry that maps each partition to its version.
"""

import uuid
from collections import Counter
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.operators.lookups import join_lookup
from tillbook.schemas import FIGURES_SCHEMA, MONTH_PARTITION_COLUMNS
from tillbook.session import using_settings
from tillbook.sinks.parquet import PARALLEL_WRITE
from tillbook.sources.tables import read_parquet
from tillbook.storage.folders import Journal
from tillbook.storage.scratch import materialize

# Maps version -> month partition path -> number of source files compacted into that partition.
PartitionVersions = dict[str, dict[str, int]]


class CompactionMismatchError(RuntimeError):
    """The compacted row count differs from the source row count, so the new version was not published."""


def compact(
    spark: SparkSession,
    stream_folder: str,
    folder: str,
    file_bytes: int = 128 * 1024**2,
) -> DataFrame:
    """Incrementally compact the stream's committed rows into a separate copy, with files of about ``file_bytes``.

    Returns the row count, total sales, and file counts before and after compaction for each rewritten month.
    """
    journal = _journal(spark, folder)
    published_versions: PartitionVersions = journal.last() or {}
    committed_df = read_parquet(spark, stream_folder, FIGURES_SCHEMA).drop("batch")
    files_df = (
        _with_file_metadata(committed_df)
        .groupBy(*MONTH_PARTITION_COLUMNS, "file", "bytes")
        .agg(F.count("*").alias("rows"))
    )
    files_df = materialize(files_df)
    file_counts = Counter(
        dict(files_df.groupBy(_month_partition_path()).count().collect())
    )
    unchanged_versions = _filter_unchanged_partitions(published_versions, file_counts)
    stale_partitions = file_counts.keys() - set().union(*unchanged_versions.values())

    version = f"rows-{uuid.uuid4().hex}"
    source_files_df = _filter_month_partitions(files_df, stale_partitions)
    _write_compacted_files(
        _filter_month_partitions(committed_df, stale_partitions),
        source_files_df,
        f"{folder}/{version}",
        file_bytes,
    )
    report_df = _build_validated_report(
        source_files_df, read_parquet(spark, f"{folder}/{version}", FIGURES_SCHEMA)
    )
    journal.add(
        unchanged_versions
        | {
            version: {
                partition: file_counts[partition] for partition in stale_partitions
            }
        }
    )
    return report_df


def read_compacted(spark: SparkSession, folder: str) -> DataFrame:
    """Read the latest snapshot published by :func:`compact`."""
    published_versions: PartitionVersions | None = _journal(spark, folder).last()
    if published_versions is None:
        raise FileNotFoundError(f"nothing has been published in {folder}")
    version_dfs = [
        _filter_month_partitions(
            read_parquet(spark, f"{folder}/{version}", FIGURES_SCHEMA), partitions
        )
        for version, partitions in published_versions.items()
    ]
    return reduce(DataFrame.unionByName, version_dfs)


def _journal(spark: SparkSession, folder: str) -> Journal:
    return Journal(spark, f"{folder}/_versions")


def _filter_unchanged_partitions(
    published_versions: PartitionVersions, file_counts: Counter[str]
) -> PartitionVersions:
    """Return the unchanged partitions by version. The stream is append-only, so comparing file counts is enough."""
    unchanged_versions = {
        version: {
            partition: file_count
            for partition, file_count in partitions.items()
            if file_count == file_counts[partition]
        }
        for version, partitions in published_versions.items()
    }
    return {
        version: partitions
        for version, partitions in unchanged_versions.items()
        if partitions
    }


def _month_partition_path() -> Column:
    return F.format_string("year=%d/month=%d", *MONTH_PARTITION_COLUMNS)


def _filter_month_partitions(
    figures: DataFrame, partition_paths: Iterable[str]
) -> DataFrame:
    return figures.filter(_month_partition_path().isin(list(partition_paths)))


def _write_compacted_files(
    figures: DataFrame, files_df: DataFrame, folder: str, file_bytes: int
) -> None:
    """Rewrite each month's files in groups of about ``file_bytes``, so large months are spread across many tasks."""
    preceding_window = (
        Window.partitionBy(MONTH_PARTITION_COLUMNS)
        .orderBy("file")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    file_groups_df = files_df.select(
        "file",
        F.floor(F.zeroifnull(F.sum("bytes").over(preceding_window)) / file_bytes).alias(
            "group"
        ),
    )
    repartitioned_df = join_lookup(
        _with_file_metadata(figures), file_groups_df, "file"
    ).repartition(*MONTH_PARTITION_COLUMNS, "group")
    with using_settings(figures.sparkSession, PARALLEL_WRITE):
        repartitioned_df.select(figures.columns).write.partitionBy(
            MONTH_PARTITION_COLUMNS
        ).parquet(folder)


def _build_validated_report(
    source_files_df: DataFrame, compacted_df: DataFrame
) -> DataFrame:
    source_stats_df = source_files_df.groupBy(MONTH_PARTITION_COLUMNS).agg(
        F.sum("rows").alias("rows_before"), F.count("*").alias("files_before")
    )
    compacted_stats_df = (
        _with_file_metadata(compacted_df)
        .groupBy(MONTH_PARTITION_COLUMNS)
        .agg(
            F.count("*").alias("row_count"),
            F.sum("sales").alias("total_sales"),
            F.count_distinct("file").alias("files_after"),
        )
    )
    report_df = materialize(
        source_stats_df.join(compacted_stats_df, MONTH_PARTITION_COLUMNS, "full")
    )
    mismatch = report_df.filter(~F.equal_null("rows_before", "row_count")).first()
    if mismatch:
        raise CompactionMismatchError(str(mismatch))
    return report_df.select(
        *MONTH_PARTITION_COLUMNS,
        "row_count",
        "total_sales",
        "files_before",
        "files_after",
    )


def _with_file_metadata(figures: DataFrame) -> DataFrame:
    return figures.withColumns(
        {"file": F.col("_metadata.file_path"), "bytes": F.col("_metadata.file_size")}
    )
