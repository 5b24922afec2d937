"""CLI commands for the trade figures pipeline, from raw downloads to the curated table and its views."""

from datetime import date

from pyspark.sql import SparkSession

from tillbook.cli.reports import show_or_save
from tillbook.operators.releases import CurationRules
from tillbook.plans import curation, discovery, figures, landing
from tillbook.schemas import DOWNLOADS_SCHEMA, FIGURES_SCHEMA
from tillbook.sinks.catalog import TableName
from tillbook.sources.tables import read_parquet


def daily_run(
    spark: SparkSession,
    downloads: str,
    lake: str,
    curated: str,
    table: TableName,
    ingest_date: date | None = None,
    archive: str | None = None,
) -> None:
    """Land the downloads, rebuild the curated table and replace its views.

    A failed source does not abort the run, but the command exits with status 1 at the end.
    """
    attempts_df = read_parquet(spark, downloads, DOWNLOADS_SCHEMA)
    curation.daily_run(
        attempts_df, lake, curated, table, ingest_date, archive
    ).raise_on_failure()


def land(
    spark: SparkSession,
    downloads: str,
    lake: str,
    ingest_date: date | None = None,
    dry_run: bool = False,
) -> None:
    """Land downloaded files in directories partitioned by ingest date.

    A failed source does not abort the run, but the command exits with status 1 at the end.
    """
    result = landing.land_downloads(
        read_parquet(spark, downloads, DOWNLOADS_SCHEMA), lake, ingest_date, dry_run
    )
    result.manifest.groupBy("ingest_date", "status").count().orderBy(
        "ingest_date", "status"
    ).show()
    result.raise_on_failure()


def curate(
    spark: SparkSession,
    raw: str,
    curated: str,
    table: TableName,
    min_months: int = 12,
    category: str | None = None,
) -> None:
    """Rebuild and register the curated table from all landed files."""
    curation.curate(
        spark, raw, curated, table, CurationRules(min_months, category=category)
    )


def merge_release(
    spark: SparkSession,
    raw: str,
    ingest_date: date,
    curated: str,
    table: TableName | None = None,
    min_months: int = 12,
) -> None:
    """Upsert one ingest date's figures into the curated directory.

    If a table is given, also register any new month partitions in the catalog.
    """
    curation.merge_release(spark, raw, ingest_date, curated, CurationRules(min_months))
    if table:
        figures.register_figures(spark, curated, table)


def restate_year(spark: SparkSession, curated: str, year: int) -> None:
    """Overwrite one year of curated data with its valid rows, deduplicated by series and month."""
    figures.restate_year(spark, curated, year)


def create_views(spark: SparkSession, curated: str, table: TableName) -> None:
    """Register a curated directory with all its partitions, and create or replace its three views."""
    figures.register_figures(spark, curated, table)
    figures.create_views(spark, table)


def crawl(spark: SparkSession, folder: str, table: TableName) -> None:
    """Create or update a table from the schema and partitions discovered in a Parquet directory."""
    discovery.crawl_parquet_folder(spark, folder, table)


def crawl_raw(
    spark: SparkSession, raw: str, table: TableName, save: str | None = None
) -> None:
    """Register the landed files as a table partitioned by ingest date, and summarise each partition."""
    show_or_save(landing.crawl_raw_folder(spark, raw, table), save)


def check_cells(spark: SparkSession, raw: str, output: str) -> None:
    """Write every cell of the landed files by validation result, to show what curation drops and why."""
    curation.store_cell_verdicts(spark, raw, output).groupBy("verdict").count().show()


def store_history(spark: SparkSession, raw: str, table: TableName, output: str) -> None:
    """Rebuild the revision history table, which holds every published version of each figure."""
    curation.store_revision_history(spark, raw, table, output)


def export_text(spark: SparkSession, curated: str, output: str) -> None:
    """Export the curated figures as wide-format text, with a year and its twelve monthly values on each line."""
    figures.export_wide_text(read_parquet(spark, curated, FIGURES_SCHEMA), output)


COMMANDS = (
    daily_run,
    land,
    curate,
    merge_release,
    restate_year,
    create_views,
    crawl,
    crawl_raw,
    check_cells,
    store_history,
    export_text,
)
