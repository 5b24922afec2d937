"""CLI commands for the retailer's sales pipeline, from uploaded files to the dashboard."""

from pyspark.sql import SparkSession

from tillbook.cli.reports import show_or_save
from tillbook.plans import discovery
from tillbook.plans import warehouse as flow
from tillbook.plans.transactions import IncrementalTotals, SalesLedger
from tillbook.plans.uploads import ScreeningTables, screen_records
from tillbook.schemas import MONTHLY_TOTALS_SCHEMA, SALE_TRANSACTIONS
from tillbook.sinks.catalog import TableName, register_table
from tillbook.sinks.versioned import BatchId
from tillbook.sources.tables import read_parquet


def sales_flow(
    spark: SparkSession, uploads: str, processed: str, warehouse: str
) -> None:
    """Run the sales pipeline from CSV files through the processed layer and the warehouse to both marts.

    Prints each stage's row count, units and revenue on completion.
    """
    flow.run_sales_flow(spark, uploads, processed, flow.Warehouse(warehouse)).show()


def process_uploads(spark: SparkSession, uploads: str, processed: str) -> None:
    """Aggregate sales CSV files into monthly totals per category, overwriting the processed directory."""
    flow.process_uploads(spark, uploads, processed)


def load_warehouse(
    spark: SparkSession, processed: str, warehouse: str, marts_as_views: bool = False
) -> None:
    """Reload raw.sales_processed from the processed directory, and rebuild staging and both marts from it."""
    flow.reload_warehouse(spark, processed, flow.Warehouse(warehouse))
    flow.build_marts(spark, flow.Warehouse(warehouse, marts_as_views=marts_as_views))


def export_tiles(
    spark: SparkSession, processed: str, table: TableName, output: str
) -> None:
    """Register the processed directory as a table, and export both dashboard tiles from it as CSV."""
    register_table(spark, table, processed, MONTHLY_TOTALS_SCHEMA)
    flow.export_tiles(spark, table, output)


def export_mart_tiles(spark: SparkSession, warehouse: str, output: str) -> None:
    """Export both dashboard tiles from the warehouse's marts as CSV."""
    flow.export_tiles(spark, flow.Warehouse(warehouse), output)


def screen_uploads(
    spark: SparkSession,
    uploads: str,
    output: str,
    clean: TableName,
    quarantine: TableName,
) -> None:
    """Validate sales CSV records and split them into a clean table and a quarantine table."""
    screen_records(spark, uploads, ScreeningTables(output, clean, quarantine))


def sync_columns(
    spark: SparkSession,
    uploads: str,
    table: TableName,
    folder: str,
    save: str | None = None,
) -> None:
    """Add new columns from the file headers to a table's schema, and report columns that are no longer present."""
    show_or_save(discovery.sync_catalog_columns(spark, uploads, table, folder), save)


def upsert_sales(
    spark: SparkSession,
    sales: str,
    state: str,
    batch: int,
    table: TableName | None = None,
    save: str | None = None,
) -> None:
    """Upsert one batch of sales and corrections into the current sales table.

    If a table is given, also expose the current sales as a SQL view with that name.
    """
    ledger = SalesLedger(spark, state)
    ledger.upsert(
        read_parquet(spark, sales, SALE_TRANSACTIONS), BatchId("uploads", batch)
    )
    if table:
        ledger.current.show_as_view(table)
    show_or_save(ledger.current.read(), save)


def refresh_totals(
    spark: SparkSession, sales: str, state: str, save: str | None = None
) -> None:
    """Incrementally update the stored monthly totals with sales uploaded since the last run."""
    show_or_save(
        IncrementalTotals(spark, state).refresh(
            read_parquet(spark, sales, SALE_TRANSACTIONS)
        ),
        save,
    )


COMMANDS = (
    sales_flow,
    process_uploads,
    load_warehouse,
    export_tiles,
    export_mart_tiles,
    screen_uploads,
    sync_columns,
    upsert_sales,
    refresh_totals,
)
