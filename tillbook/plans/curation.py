"""Jobs that build the curated long-format figures table, its revision history and its views from landed text files."""

import logging
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.calendar import month_index
from tillbook.operators import releases
from tillbook.operators.downloads import downloads_to_lines
from tillbook.operators.lookups import materialize_lookup, join_lookup
from tillbook.operators.releases import DEFAULT_CURATION_RULES, CurationRules
from tillbook.plans.figures import create_views, register_figures
from tillbook.plans.landing import LandingResult, land_downloads, landed_lines
from tillbook.schemas import CATEGORY_MONTH_KEY, FIGURES_SCHEMA, MONTH_PARTITION_COLUMNS
from tillbook.session import using_settings
from tillbook.sinks.catalog import TableName, replace_table
from tillbook.sinks.parquet import (
    finish_replacement,
    overwrite_partitions,
    write_parquet,
)
from tillbook.sources.tables import read_parquet
from tillbook.sources.text_files import read_lines, read_ordered_lines
from tillbook.storage.folders import list_child_names, make_directory

log = logging.getLogger(__name__)

# With one open writer per verdict partition, a task does not have to buffer and sort all its rows before writing.
_CONCURRENT_WRITERS_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "8"}
# Each open file buffers one row group.
_ROW_GROUP_BYTES = 32 * 1024**2


def curate(
    spark: SparkSession,
    raw_location: str,
    curated_folder: str,
    table: TableName,
    rules: CurationRules = DEFAULT_CURATION_RULES,
) -> int:
    """Rebuild the curated table from all landed files, register it, and return the number of records written.

    If the files contain no valid values, the job succeeds and leaves the existing table unchanged.
    """
    return curate_lines(
        read_lines(spark, raw_location, releases.SUFFIXES), curated_folder, table, rules
    )


def curate_lines(
    lines: DataFrame,
    curated_folder: str,
    table: TableName,
    rules: CurationRules = DEFAULT_CURATION_RULES,
) -> int:
    """Rebuild the curated table like :func:`curate`, from lines that have already been read."""
    valid_values = releases.parse_valid_values(lines, rules)
    if valid_values.filter(F.exists("sales", F.isnotnull)).isEmpty():
        log.warning(
            "no valid figures were found, so %s is left as it is", curated_folder
        )
        rows_written = 0
    else:
        rows_written = write_parquet(
            releases.to_curated_schema(releases.select_latest_cells(valid_values)),
            curated_folder,
            MONTH_PARTITION_COLUMNS,
        )
        log.info("wrote %d figures to %s", rows_written, curated_folder)
    register_figures(lines.sparkSession, curated_folder, table)
    return rows_written


def merge_release(
    spark: SparkSession,
    raw_location: str,
    ingest_date: date,
    curated_folder: str,
    rules: CurationRules = DEFAULT_CURATION_RULES,
) -> int:
    """Upsert one ingest date's figures, rewriting only the affected partitions. Return the number of rows written."""
    lines = read_lines(
        spark, raw_location, releases.SUFFIXES, subfolder=f"ingest_date={ingest_date}"
    )
    valid_values = releases.parse_valid_values(lines, rules).filter(
        F.col("ingest_date") == ingest_date
    )
    return upsert_figures(releases.select_latest_cells(valid_values), curated_folder)


def upsert_figures(cells: DataFrame, curated_folder: str) -> int:
    """Upsert valid cells into the curated table by category and month. Return the number of rows written."""
    spark = cells.sparkSession
    make_directory(spark, curated_folder)
    finish_replacement(spark, curated_folder)
    figures = releases.to_curated_schema(cells)
    if not list_child_names(spark, curated_folder):
        return overwrite_partitions(figures, curated_folder, MONTH_PARTITION_COLUMNS)
    observation = Observation()
    updates = materialize_lookup(
        figures.observe(observation, F.collect_set(month_index()).alias("months"))
    )
    # Valid cells are limited to the published years, so this list is small enough to collect.
    affected_months = observation.get["months"]
    if not affected_months:
        return 0
    # Check the range too: a stored month of 0 or 13 has the same month index as an adjacent valid month.
    is_affected = month_index().isin(affected_months) & F.col("month").between(1, 12)
    existing = read_parquet(spark, curated_folder, FIGURES_SCHEMA).filter(is_affected)
    merged = join_lookup(
        existing, updates, CATEGORY_MONTH_KEY, "left_anti"
    ).unionByName(updates.rows)
    return overwrite_partitions(merged, curated_folder, MONTH_PARTITION_COLUMNS)


def daily_run(
    downloads: DataFrame,
    lake_folder: str,
    curated_folder: str,
    table: TableName,
    ingest_date: date | None = None,
    archive: str | None = None,
) -> LandingResult:
    """Land the downloads, rebuild the curated table and replace its views. Failed downloads do not stop the run.

    New files are curated directly from ``downloads`` to avoid reading them back. Files already in the lake or in the
    line ``archive`` are also included, unless superseded by a new file with the same path.
    """
    spark = downloads.sparkSession
    # Read the lake before the new files are landed in it.
    existing_lines = landed_lines(spark, lake_folder)
    if archive is not None:
        existing_lines = existing_lines.unionByName(
            read_lines(spark, archive, releases.SUFFIXES)
        )
    landing_result = land_downloads(downloads, lake_folder, ingest_date)
    new_files = landing_result.manifest.select(
        F.col("file_key").alias("file_path")
    ).dropna()
    retained_lines = join_lookup(existing_lines, new_files, "file_path", "left_anti")
    curate_lines(
        retained_lines.unionByName(downloads_to_lines(downloads, ingest_date)),
        curated_folder,
        table,
    )
    create_views(spark, table)
    return landing_result


def store_revision_history(
    spark: SparkSession, raw_location: str, table: TableName, parent_folder: str
) -> None:
    """Rebuild the revision history table, which holds every published version of each figure."""
    history = releases.revision_history(
        read_lines(spark, raw_location, releases.SUFFIXES)
    )
    replace_table(history, table, parent_folder)


def store_cell_verdicts(
    spark: SparkSession, raw_location: str, folder: str
) -> DataFrame:
    """Write all cells with their raw text, partitioned by validation ``verdict``, and return them.

    The cells that curation rejects are those in every partition other than ``verdict=ok``.
    """
    cells = releases.validate_cells(
        read_ordered_lines(spark, raw_location, suffixes=releases.SUFFIXES)
    )
    writer = cells.write.option("partitionOverwriteMode", "static").option(
        "parquet.block.size", _ROW_GROUP_BYTES
    )
    with using_settings(spark, _CONCURRENT_WRITERS_CONF):
        writer.parquet(folder, mode="overwrite", partitionBy="verdict")
    return spark.read.schema(cells.schema).parquet(folder)
