"""Jobs that register, restate, export, publish and backfill a stored long-format figures table."""

import logging

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators import messages
from tillbook.operators.figures import (
    pivot_figures_by_year,
    restated_year,
    format_titled_tables,
    format_wide_lines,
)
from tillbook.operators.views import VIEWS
from tillbook.schemas import FIGURES_SCHEMA, MONTH_PARTITION_COLUMNS
from tillbook.sinks.catalog import TableName, register_table, replace_view
from tillbook.sinks.parquet import (
    finish_replacement,
    overwrite_partitions,
    write_parquet,
)
from tillbook.sources.tables import read_parquet
from tillbook.sources.topics import Topic
from tillbook.storage.folders import exists
from tillbook.storage.scratch import materialize

log = logging.getLogger(__name__)


def register_figures(spark: SparkSession, folder: str, table: TableName) -> None:
    """Register a figures folder as a table partitioned by year and month. Rerun to discover new partitions."""
    register_table(spark, table, folder, FIGURES_SCHEMA, MONTH_PARTITION_COLUMNS)


def create_view(spark: SparkSession, table: TableName, view_name: str) -> TableName:
    """Create or replace one of :data:`tillbook.operators.views.VIEWS` in the table's database. No data is read."""
    qualified_name = TableName(table.database, view_name)
    replace_view(spark, qualified_name, VIEWS[view_name].format(figures=table))
    return qualified_name


def create_views(spark: SparkSession, table: TableName) -> list[TableName]:
    """Create or replace all three reporting views in the table's database."""
    return [create_view(spark, table, view_name) for view_name in VIEWS]


def restate_year(spark: SparkSession, folder: str, year: int) -> list[int]:
    """Overwrite a year's month partitions with their validated, deduplicated rows. Return the months overwritten."""
    finish_replacement(spark, folder)
    restated = restated_year(read_parquet(spark, folder, FIGURES_SCHEMA), year)
    # Safe to collect: there are at most twelve months.
    months = sorted(row.month for row in restated.select("month").distinct().collect())
    if months:
        overwrite_partitions(restated, folder, MONTH_PARTITION_COLUMNS)
    log.info("replaced %d months of %d in %s", len(months), year, folder)
    return months


def export_wide_text(figures: DataFrame, folder: str) -> DataFrame:
    """Export the table as text in the wide format of the original releases, and return the lines."""
    lines = materialize(format_wide_lines(pivot_figures_by_year(figures)))
    format_titled_tables(lines).write.mode("overwrite").text(folder)
    return lines


def publish_figures(figures: DataFrame, topic: Topic) -> int:
    """Publish each row as a JSON message and return the message count. A failed write fails the job."""
    messages_sent = topic.publish(messages.encode(figures))
    log.info("sent %d messages", messages_sent)
    return messages_sent


def backfill_from_topic(spark: SparkSession, topic: Topic, folder: str) -> int:
    """Rebuild a curated table from all messages retained in the topic. Return the number of records written."""
    if exists(spark, f"{folder}/_spark_metadata"):
        raise ValueError(
            f"{folder} is the output of a stream: backfill into a folder of its own"
        )
    rows_written = write_parquet(
        messages.curate_messages(topic.read(spark)), folder, MONTH_PARTITION_COLUMNS
    )
    log.info("wrote %d figures to %s", rows_written, folder)
    return rows_written
