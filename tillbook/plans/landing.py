"""Jobs that land downloaded release files in the raw folder and register it in the catalog."""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.paths import source_file_path
from tillbook.operators.downloads import RAW_PREFIX, resolve_landing_outcomes
from tillbook.operators.releases import (
    SUFFIXES,
    extract_ingest_date,
    summarize_raw_partitions,
)
from tillbook.schemas import TEXT_LINES
from tillbook.sinks.catalog import TableName, register_table
from tillbook.sinks.named_files import write_named_files
from tillbook.sinks.parquet import write_parquet
from tillbook.sources.listing import list_files
from tillbook.sources.text_files import is_line_archive, read_lines
from tillbook.storage.scratch import materialize

log = logging.getLogger(__name__)


class DownloadsFailed(RuntimeError):
    """Raised when some sources had no successful download. All other sources have been landed."""


@dataclass(frozen=True)
class LandingResult:
    """A manifest of the landing outcome per source and ingest date, and the number of failures."""

    manifest: DataFrame
    failures: int

    def raise_on_failure(self) -> None:
        """Raise :class:`DownloadsFailed` if any source had no successful download."""
        if self.failures:
            raise DownloadsFailed(f"{self.failures} downloads could not be landed")


def land_downloads(
    downloads: DataFrame,
    target_folder: str,
    ingest_date: date | None = None,
    dry_run: bool = False,
) -> LandingResult:
    """Write the latest successful download per source and date, unchanged, to its file key under the target folder.

    Failed sources do not stop the job. They are counted and logged at the end, and can be turned into an error with
    :meth:`LandingResult.raise_on_failure`. A dry run writes nothing to the target folder.
    """
    outcomes = resolve_landing_outcomes(downloads, ingest_date)
    if dry_run:
        manifest = materialize(
            outcomes.drop("body").replace("ok", "dry_run", subset="status")
        )
    else:
        manifest = write_named_files(outcomes, target_folder)
    file_count, failure_count = manifest.agg(
        F.count("file_key"), F.count("error")
    ).first()
    log.info(
        "%s %d files in %s",
        "would land" if dry_run else "landed",
        file_count,
        target_folder,
    )
    if failure_count:
        log.warning("%d downloads could not be landed", failure_count)
    return LandingResult(manifest, failure_count)


def landed_lines(spark: SparkSession, target_folder: str) -> DataFrame:
    """Read the lines of all data files landed under the folder, with ``file_path`` set to the file key."""
    file_key = F.concat(
        F.lit(f"{RAW_PREFIX}/"), F.substring_index("file_path", f"/{RAW_PREFIX}/", -1)
    )
    return read_lines(spark, f"{target_folder}/{RAW_PREFIX}", SUFFIXES).withColumn(
        "file_path", file_key
    )


def list_landed_files(spark: SparkSession, target_folder: str) -> DataFrame:
    """List each data ``file`` landed under the folder, with the count and total bytes of its non-empty lines."""
    return (
        landed_lines(spark, target_folder)
        .filter(F.col("line") != "")
        .groupBy(F.substr("file_path", F.lit(len(f"{RAW_PREFIX}/") + 1)).alias("file"))
        .agg(
            F.count("*").alias("line_count"),
            F.sum(F.octet_length("line")).alias("byte_count"),
        )
    )


def archive_by_ingest_date(lines: DataFrame, archive_path: str) -> int:
    """Write the lines of landed files to a Parquet line archive partitioned by ingest date."""
    dated_lines = lines.withColumn(
        "ingest_date", extract_ingest_date(F.col("file_path"))
    ).dropna(subset="ingest_date")
    return write_parquet(dated_lines, archive_path, ["ingest_date"])


def crawl_raw_folder(spark: SparkSession, location: str, table: TableName) -> DataFrame:
    """Register a raw folder or its line archive as a table partitioned by ``ingest_date``, and summarize its partitions."""
    if is_line_archive(location):
        register_table(
            spark, table, location, f"{TEXT_LINES}, ingest_date date", ["ingest_date"]
        )
        return summarize_raw_partitions(table.read(spark))
    # Declare the partition column as a string, so a folder name with an invalid date cannot make the table unreadable.
    schema_ddl = "line string, ingest_date string"
    register_table(
        spark,
        table,
        location,
        schema_ddl,
        ["ingest_date"],
        r"text OPTIONS (lineSep '\n')",
    )
    lines = table.read(spark).select("line", source_file_path().alias("file_path"))
    listing = list_files(spark, location, SUFFIXES)
    return summarize_raw_partitions(lines.unionByName(listing.read(listing.hidden())))
