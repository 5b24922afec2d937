"""Sales pipeline: CSV uploads -> processed folder -> warehouse table -> staging -> marts -> dashboard tiles.

Each stage fully overwrites its output from the persisted output of the previous stage, so every stage is idempotent.
"""

import logging
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators import marts
from tillbook.operators.sales import monthly_totals, revenue
from tillbook.operators.uploads import typed_records
from tillbook.schemas import MONTHLY_TOTALS_SCHEMA
from tillbook.sinks.catalog import (
    TableName,
    create_database,
    replace_table,
    replace_view,
)
from tillbook.sinks.csv import write_csv
from tillbook.sinks.parquet import counted, write_parquet
from tillbook.sources.tables import read_parquet
from tillbook.sources.text_files import read_ordered_lines

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Warehouse:
    """Warehouse configuration: storage location, table names, and whether marts are views or tables.

    The catalog cannot replace a table with a view or vice versa, so drop the marts before changing ``marts_as_views``.
    """

    folder: str
    raw_schema: str = "raw"
    analytics_schema: str = "analytics"
    marts_as_views: bool = False

    @property
    def totals(self) -> TableName:
        """The table of monthly totals from the latest load."""
        return TableName(self.raw_schema, "sales_processed")

    @property
    def rejected(self) -> TableName:
        """The table of rows rejected by the latest load, with the rejection reason."""
        return TableName(self.raw_schema, "sales_processed_rejected")

    @property
    def staging(self) -> TableName:
        """The staging copy of :attr:`totals` that the marts are built from."""
        return TableName(self.raw_schema, "stg_sales")

    @property
    def by_category(self) -> TableName:
        """The mart with one row per category."""
        return TableName(self.analytics_schema, "fct_sales_by_category")

    @property
    def over_time(self) -> TableName:
        """The mart with one row per month."""
        return TableName(self.analytics_schema, "fct_sales_over_time")


def process_sales(sales: DataFrame, processed_folder: str) -> int:
    """Overwrite the processed folder with the monthly totals of typed sales and return the number of rows written."""
    row_count = write_parquet(monthly_totals(sales), processed_folder)
    log.info("wrote %d monthly totals to %s", row_count, processed_folder)
    return row_count


def process_uploads(
    spark: SparkSession, input_location: str, processed_folder: str
) -> int:
    """Run :func:`process_sales` on a folder of sales CSV files, or on a line archive of them."""
    return process_sales(_read_upload_records(spark, input_location), processed_folder)


def reload_warehouse(
    spark: SparkSession, processed_folder: str, warehouse: Warehouse
) -> None:
    """Overwrite the warehouse table with the processed totals and quarantine the rows that fail validation."""
    for schema in (warehouse.raw_schema, warehouse.analytics_schema):
        create_database(spark, schema, f"{warehouse.folder}/{schema}")
    totals_df = read_parquet(spark, processed_folder, MONTHLY_TOTALS_SCHEMA)
    rejected_df, observation = counted(
        totals_df.withColumn("reason", marts.load_rejection()).dropna(subset="reason")
    )
    replace_table(rejected_df, warehouse.rejected, warehouse.folder)
    replace_table(marts.warehouse_rows(totals_df), warehouse.totals, warehouse.folder)
    if observation.get["rows"]:
        log.warning(
            "%d totals were rejected: see %s",
            observation.get["rows"],
            warehouse.rejected,
        )


def build_staging(spark: SparkSession, warehouse: Warehouse) -> None:
    """Snapshot the warehouse table into staging so that both marts are built from the same load."""
    replace_table(warehouse.totals.read(spark), warehouse.staging, warehouse.folder)


def build_category_mart(spark: SparkSession, warehouse: Warehouse) -> None:
    """Rebuild the sales-by-category mart from staging."""
    _build_mart(spark, warehouse, warehouse.by_category, marts.SALES_BY_CATEGORY)


def build_time_mart(spark: SparkSession, warehouse: Warehouse) -> None:
    """Rebuild the sales-by-month mart from staging."""
    _build_mart(spark, warehouse, warehouse.over_time, marts.SALES_OVER_TIME)


def build_marts(spark: SparkSession, warehouse: Warehouse) -> None:
    """Rebuild the staging table and then both marts."""
    build_staging(spark, warehouse)
    build_category_mart(spark, warehouse)
    build_time_mart(spark, warehouse)


def run_sales_flow(
    spark: SparkSession,
    input_location: str,
    processed_folder: str,
    warehouse: Warehouse,
) -> DataFrame:
    """Run all stages in order, stopping at the first failure, and return each stage's control totals.

    The record totals are recomputed from the uploads so that they provide an independent check. This second scan is
    lazy and only runs when the result is evaluated.
    """
    records_df = _read_upload_records(spark, input_location)
    process_sales(records_df, processed_folder)
    reload_warehouse(spark, processed_folder, warehouse)
    build_marts(spark, warehouse)
    stage_dfs = {
        "records": records_df.withColumns(
            {"total_quantity": F.col("quantity"), "total_revenue": revenue()}
        ),
        "processed": read_parquet(spark, processed_folder, MONTHLY_TOTALS_SCHEMA),
        "warehouse": warehouse.totals.read(spark),
        "staging": warehouse.staging.read(spark),
        marts.BY_CATEGORY: warehouse.by_category.read(spark),
        marts.OVER_TIME: warehouse.over_time.read(spark),
    }
    return reduce(
        DataFrame.unionByName,
        (marts.control_totals(stage, df) for stage, df in stage_dfs.items()),
    )


def read_tiles(spark: SparkSession, backend: TableName | Warehouse) -> DataFrame:
    """Return both dashboard tiles, aggregated from a table of processed totals or read from a warehouse's marts."""
    if isinstance(backend, Warehouse):
        return marts.tiles(
            backend.over_time.read(spark), backend.by_category.read(spark)
        )
    return marts.tiles_from_totals(backend.read(spark))


def export_tiles(
    spark: SparkSession, backend: TableName | Warehouse, export_folder: str
) -> DataFrame:
    """Write each tile from :func:`read_tiles` to its own CSV folder in display order and return the tiles' rows."""
    all_tiles_df = read_tiles(spark, backend)
    tile_dfs = {
        tile: marts.numbered_tile(all_tiles_df, tile) for tile in marts.TILE_LABELS
    }
    for tile, df in tile_dfs.items():
        sorted_df = df.orderBy("position").select(
            "position", marts.TILE_LABELS[tile], "total_revenue"
        )
        write_csv(sorted_df, f"{export_folder}/{tile}")
    return reduce(DataFrame.unionByName, tile_dfs.values())


def reconcile_backends(
    spark: SparkSession, processed: TableName, warehouse: Warehouse
) -> DataFrame:
    """Compare the tiles computed from the processed table with those read from the marts."""
    return marts.reconcile_tiles(
        read_tiles(spark, processed), read_tiles(spark, warehouse)
    )


def _build_mart(
    spark: SparkSession, warehouse: Warehouse, name: TableName, definition: str
) -> None:
    query = definition.format(totals=warehouse.staging)
    if warehouse.marts_as_views:
        replace_view(spark, name, query)
    else:
        replace_table(spark.sql(query), name, warehouse.folder)


def _read_upload_records(spark: SparkSession, location: str) -> DataFrame:
    return typed_records(read_ordered_lines(spark, location, numbered=False))
