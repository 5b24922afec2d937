"""Queries over the raw sales CSV files, stored one line per row in ``upload_lines``.

The first line of each file is its header. All remaining lines are records, except empty lines and repeated
headers. A field that is missing, empty or invalid for its declared type is read as null.
"""

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators import uploads
from tillbook.plans.discovery import sync_catalog_columns
from tillbook.plans.uploads import ScreeningTables, screen_records
from tillbook.plans.warehouse import process_uploads, run_sales_flow
from tillbook.queries.workspace import Workspace
from tillbook.schemas import MONTHLY_TOTALS_SCHEMA
from tillbook.sources.tables import read_parquet, read_table, get_table_location


def uploads_to_processed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the CSV files into monthly totals, overwrite the processed directory and read it back.

    Returns one row per category and month with the quantity, revenue and record count. Malformed values never fail
    the job. Records and files are not deduplicated, so anything uploaded twice is counted twice.
    """
    processed_dir = Workspace(spark).folder("processed")
    process_uploads(spark, get_table_location(data_dir, "upload_lines"), processed_dir)
    return read_parquet(spark, processed_dir, MONTHLY_TOTALS_SCHEMA)


def uploads_to_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the sales pipeline end to end, from the CSV files to both marts, and return each stage's control totals.

    Returns one row per ``stage`` with its row count, quantity and revenue, so data loss can be traced to a stage. The
    totals should drop only at ``warehouse``, which rejects categories that exceed the column width.
    """
    workspace = Workspace(spark)
    with workspace.warehouse() as warehouse:
        return run_sales_flow(
            spark,
            get_table_location(data_dir, "upload_lines"),
            workspace.folder("processed"),
            warehouse,
        )


def uploads_union_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the records of all files into one typed DataFrame that includes ``file_path`` and ``line_no``.

    Exports have different columns and column orders, so fields are matched by name. Declared columns missing from a
    file are null, and undeclared columns are ignored.
    """
    return uploads.typed_records(read_table(spark, data_dir, "upload_lines"))


def uploads_infer_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of each column in each file to detect drift from the declared schema.

    Returns one row per file and header ``position``, with the non-empty value count (``filled``) and the narrowest of
    ``int``, ``bigint``, ``double``, ``date`` and ``string`` that fits all values, or ``empty`` if there are none.
    """
    return uploads.inferred_types(read_table(spark, data_dir, "upload_lines"))


def uploads_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the records into a clean, typed table and a quarantine table, and return the quarantined records.

    Invalid records keep their file path, line number and raw text so the sender can fix them. ``reason`` is the first
    failed check among ``field_count``, ``bad_id``, ``bad_quantity``, ``bad_price`` and ``bad_date``.
    """
    workspace = Workspace(spark)
    tables = ScreeningTables(
        workspace.folder("records"),
        workspace.table("clean_sales"),
        workspace.table("quarantined_sales"),
    )
    screen_records(spark, get_table_location(data_dir, "upload_lines"), tables)
    return tables.quarantine.read(spark)


def uploads_duplicate_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate files that were re-uploaded under another name and would be double-counted.

    Duplicates have the same header and the same records, in any order. Returns one row per file with its
    ``record_count`` and ``original``, the lexicographically first path among the file and its duplicates.
    """
    return uploads.duplicate_files(read_table(spark, data_dir, "upload_lines"))


def catalog_schema_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync a catalog table's schema with the file headers and return each column's history.

    Files are processed in path order. New columns are appended and none are dropped, so existing queries keep
    working. Each row gives a column's ``position``, the first and last file containing it, how many files contain it,
    how many have omitted it since it first appeared, and whether it is missing from the latest file (``vanished``).
    """
    workspace = Workspace(spark)
    location = get_table_location(data_dir, "upload_lines")
    return sync_catalog_columns(
        spark, location, workspace.table("uploads"), workspace.folder("uploads")
    )
