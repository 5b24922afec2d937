"""Validation of sales CSV files: valid records go to a typed table, and invalid records to a quarantine table."""

from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tillbook.operators.uploads import checked_records
from tillbook.schemas import UPLOAD_FIELD_TYPES
from tillbook.sinks.catalog import TableName, set_table_location
from tillbook.sources.text_files import read_ordered_lines
from tillbook.storage.folders import make_directory


@dataclass(frozen=True)
class ScreeningTables:
    """The clean and quarantine output tables for uploaded records, and their parent folder."""

    folder: str
    clean: TableName
    quarantine: TableName


def screen_records(
    spark: SparkSession, input_location: str, output_tables: ScreeningTables
) -> None:
    """Write valid records to the typed clean table and quarantine the invalid ones. Each line is parsed once."""
    records = checked_records(read_ordered_lines(spark, input_location))
    outcome = F.when(F.col("reason").isNull(), "clean").otherwise("quarantined")
    writer = records.withColumn("outcome", outcome).write.option(
        "partitionOverwriteMode", "static"
    )
    writer.parquet(output_tables.folder, mode="overwrite", partitionBy="outcome")
    for table, partition_value, columns in (
        (output_tables.clean, "clean", UPLOAD_FIELD_TYPES),
        (output_tables.quarantine, "quarantined", ("line", "reason")),
    ):
        partition_folder = f"{output_tables.folder}/outcome={partition_value}"
        make_directory(spark, partition_folder)
        set_table_location(
            spark,
            table,
            partition_folder,
            records.select("file_path", "line_no", *columns).schema,
        )
