"""Ingestion and curation of the published trade figures, from download to curated table.

``survey_downloads`` holds the files that have not been landed yet, and ``landing_lines`` holds the lines of previously
landed files. See :mod:`tillbook.operators.releases` for the file format and validation rules.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators import releases
from tillbook.operators.downloads import source_freshness
from tillbook.plans import curation
from tillbook.plans.landing import (
    archive_by_ingest_date,
    crawl_raw_folder,
    land_downloads,
)
from tillbook.queries.workspace import Workspace
from tillbook.schemas import FIGURES_SCHEMA, MONTH_PARTITION_COLUMNS
from tillbook.sinks.parquet import write_parquet
from tillbook.sources.tables import read_parquet, read_table, get_table_location


def survey_land_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the downloads in raw folders partitioned by ingest date, one file per series, and return the manifest.

    For each series and day, the last attempt with a non-empty body and no error status is written unchanged. The
    manifest has one row per ``ingest_date`` and category: ``ok`` with the ``file_key`` and file size, or ``failed``
    with the last ``error``.
    """
    return land_downloads(
        read_table(spark, data_dir, "survey_downloads"), Workspace(spark).folder("lake")
    ).manifest


def ingest_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the manifest from a dry run of :func:`survey_land_downloads`, to check the sources before writing.

    Files that would be landed have the status ``dry_run``.
    """
    downloads_df = read_table(spark, data_dir, "survey_downloads")
    return land_downloads(
        downloads_df, Workspace(spark).folder("lake"), dry_run=True
    ).manifest


def survey_source_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each source's last successful download, last content change and consecutive failures.

    A source can be stale even when downloads succeed, so ``last_change_date`` tracks the content while
    ``last_good_date`` tracks only the download outcome. ``failing_streak`` counts the attempts since the last success.
    """
    return source_freshness(read_table(spark, data_dir, "survey_downloads"))


def crawl_landing_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the landed files as a table partitioned by ingest date and return a summary of each partition.

    A release that is much smaller than the previous one is probably incomplete. Files named ``*.csv`` or ``*.txt`` are
    counted as ``data_files``, and only those contribute to the series, line and byte counts.
    """
    workspace = Workspace(spark)
    archive_path = workspace.folder("raw.parquet")
    archive_by_ingest_date(read_table(spark, data_dir, "landing_lines"), archive_path)
    return crawl_raw_folder(spark, archive_path, workspace.table("raw_retail_sales"))


def survey_wide_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the landed files into a wide table with one row per line that contains a year and twelve cells.

    Each row includes its source file and line number. Titles, notes and partial years are skipped. Columns ``m01`` to
    ``m12`` are still strings, and no range validation has been applied yet.
    """
    return releases.parse_wide_table(read_table(spark, data_dir, "landing_lines"))


def survey_unpivot_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the landed files and validate each monthly cell, to help diagnose missing figures.

    ``verdict`` is ``ok`` or the first failed check among ``bad_year``, ``not_a_number``, ``too_small``, ``too_large``
    and ``short_year``. The cells are stored with their raw text, partitioned by verdict.
    """
    location = get_table_location(data_dir, "landing_lines")
    return curation.store_cell_verdicts(
        spark, location, Workspace(spark).folder("cells")
    ).drop("cell")


def survey_curate(
    spark: SparkSession,
    data_dir: str,
    rules: releases.CurationRules = releases.DEFAULT_CURATION_RULES,
) -> DataFrame:
    """Rebuild the curated table from all landed files and read it back through the catalog.

    The table has one row per series and month and is partitioned by year and month. Each figure comes from the latest
    release with a valid value for that month, so a missing or malformed value in a later release does not erase it.
    """
    workspace = Workspace(spark)
    table = workspace.table("retail_sales")
    curation.curate(
        spark,
        get_table_location(data_dir, "landing_lines"),
        workspace.folder("curated"),
        table,
        rules,
    )
    return table.read(spark)


def survey_curate_short_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the curated table including partial years, whose cells are mapped to months starting from January.

    The default rules exclude the current year from every report until its December figure is released.
    """
    return survey_curate(spark, data_dir, releases.CurationRules(min_months=1))


def survey_merge_ingest_date(
    spark: SparkSession, data_dir: str, ingest_date: date = date(2026, 1, 15)
) -> DataFrame:
    """Upsert the release for one ingest date into the stored long-format table and return the result.

    This is the cheaper, incremental alternative to a full rebuild for daily runs. Starting from ``monthly_figures``,
    each figure in the release replaces all stored rows for its series and month. All other rows are left unchanged,
    even if they are invalid or duplicated.
    """
    folder = Workspace(spark).folder("curated")
    write_parquet(
        read_table(spark, data_dir, "monthly_figures"), folder, MONTH_PARTITION_COLUMNS
    )
    curation.merge_release(
        spark, get_table_location(data_dir, "landing_lines"), ingest_date, folder
    )
    return read_parquet(spark, folder, FIGURES_SCHEMA)


def survey_daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily pipeline end to end (land, curate, replace the views) and return the year-over-year growth view.

    New files are curated together with previously landed files. Failed downloads are reported but do not stop the run.
    """
    workspace = Workspace(spark)
    curation.daily_run(
        read_table(spark, data_dir, "survey_downloads"),
        workspace.folder("lake"),
        workspace.folder("curated"),
        workspace.table("retail_sales"),
        archive=get_table_location(data_dir, "landing_lines"),
    )
    return workspace.table("retail_sales_yoy_growth").read(spark)


def survey_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the revision history of every figure (SCD Type 2), so that reports can be rerun as of any date.

    A ``version`` is valid from the release that first published its value until the release that changed it.
    ``valid_to`` is null for the current version. A release that omits a month does not close that month's version.
    """
    workspace = Workspace(spark)
    table = workspace.table("revision_history")
    curation.store_revision_history(
        spark,
        get_table_location(data_dir, "landing_lines"),
        table,
        workspace.folder("tables"),
    )
    return table.read(spark)


def survey_figures_as_of(
    spark: SparkSession, data_dir: str, day: date = date(2025, 12, 31)
) -> DataFrame:
    """Return a snapshot of the curated table as of ``day`` from the revision history, to reproduce past reports.

    Each figure has the ``version`` that was current on that day. Figures first released after it are excluded.
    """
    return releases.figures_as_of(survey_revision_history(spark, data_dir), day)


def survey_release_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each release of a series with that series' previous release.

    Returns one row per category and ``ingest_date`` with the number of months ``added``, ``withdrawn``, ``revised`` and
    ``unchanged``, and the ``largest_revision`` in millions of dollars.
    """
    return releases.diff_releases(read_table(spark, data_dir, "landing_lines"))
