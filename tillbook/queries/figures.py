"""Views and maintenance jobs for the long-format table of monthly figures.

All queries read ``monthly_figures``, which enforces no constraints and stores sales in millions of dollars. The three
views do not deduplicate its rows or filter out invalid months.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators import views
from tillbook.operators.figures import summarize_month_partitions, repair_figures
from tillbook.plans.figures import (
    create_view,
    export_wide_text,
    register_figures,
    restate_year,
)
from tillbook.queries.workspace import Workspace
from tillbook.schemas import FIGURES_SCHEMA, MONTH_PARTITION_COLUMNS
from tillbook.sinks.catalog import register_table
from tillbook.sinks.parquet import write_parquet
from tillbook.sources.tables import read_parquet, read_table, get_table_location


def retail_sales_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the base reporting view: rows with a year, a month and positive sales, with ``sales_dollars`` added."""
    return _read_view(spark, data_dir, "retail_sales_monthly")


def retail_sales_yoy_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the view of annual totals and year-over-year growth per category, latest year first.

    Growth is a percentage rounded to two decimals. It is null when the previous year is missing or sums to zero, and
    for rows with a null category, which do not form a single series.
    """
    return _read_view(spark, data_dir, "retail_sales_yoy_growth")


def retail_sales_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the view of month-over-month growth within each category and year, latest month first.

    The view shows the pattern within a year, so January is not compared with December. Missing months are skipped, and
    duplicate rows for a month are ordered by ascending sales. Growth is a percentage rounded to two decimals.
    """
    return _read_view(spark, data_dir, "retail_sales_seasonality")


def yoy_self_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute :func:`retail_sales_yoy_growth` directly with a self-join, without a catalog table or view."""
    return views.yoy_growth(read_table(spark, data_dir, "monthly_figures"))


def crawl_curated_folder(
    spark: SparkSession, data_dir: str, added_from: int = 2024
) -> DataFrame:
    """Discover partitions that were written outside the catalog and return a summary of every partition.

    Years before ``added_from`` are written and registered first. The remaining rows are then appended directly as files
    and discovered by registering the table again. The result has the row count, distinct ``categories`` and
    ``total_sales`` for each year and month.
    """
    workspace = Workspace(spark)
    folder = workspace.folder("curated")
    table = workspace.table("retail_sales")
    figures_df = read_table(spark, data_dir, "monthly_figures")
    year = F.col("year")
    for batch_filter in (year < added_from, (year >= added_from) | year.isNull()):
        write_parquet(
            figures_df.filter(batch_filter),
            folder,
            MONTH_PARTITION_COLUMNS,
            mode="append",
        )
        register_figures(spark, folder, table)
    return summarize_month_partitions(table.read(spark))


def figures_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the table to one row per category and month, and recompute ``date``.

    The table does not record load order, so the maximum value is kept. ``copies`` is the number of rows for the key,
    and ``conflicting`` flags keys whose values differ. Rows without a category, a valid month or a finite value are
    dropped.
    """
    return repair_figures(read_table(spark, data_dir, "monthly_figures"))


def figures_overwrite_months(
    spark: SparkSession, data_dir: str, year: int = 2024
) -> DataFrame:
    """Restate one year and return a summary of every partition, including whether it was ``replaced``.

    The year's rows are filtered to those that curation would have kept. Only month partitions that still have rows are
    overwritten; all other files are left untouched.
    """
    folder = Workspace(spark).folder("curated")
    write_parquet(
        read_table(spark, data_dir, "monthly_figures"), folder, MONTH_PARTITION_COLUMNS
    )
    is_replaced = (F.col("year") == year) & F.col("month").isin(
        restate_year(spark, folder, year)
    )
    summary_df = summarize_month_partitions(
        read_parquet(spark, folder, FIGURES_SCHEMA)
    ).drop("categories")
    return summary_df.withColumn("replaced", is_replaced.eqNullSafe(True))


def figures_wide_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the table in the wide text format of the source releases and return the lines.

    Each series and year produces one ``line`` containing the year and twelve integers, with ``(NA)`` for missing
    months.
    """
    return export_wide_text(
        read_table(spark, data_dir, "monthly_figures"),
        Workspace(spark).folder("export"),
    )


def _read_view(spark: SparkSession, data_dir: str, view: str) -> DataFrame:
    table = Workspace(spark).table("retail_sales")
    register_table(
        spark, table, get_table_location(data_dir, "monthly_figures"), FIGURES_SCHEMA
    )
    return create_view(spark, table, view).read(spark)
