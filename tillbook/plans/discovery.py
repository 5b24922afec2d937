"""Schema discovery: sync catalog tables with folders written by other jobs. Columns are added but never dropped."""

import logging
from itertools import islice
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructType

from tillbook.operators.ordering import with_position
from tillbook.operators.uploads import column_history
from tillbook.sinks.catalog import (
    TableName,
    add_columns,
    identifier,
    quote_sql_string,
    register_table,
    unregister_table,
)
from tillbook.sources.footers import infer_merged_schema
from tillbook.sources.text_files import read_ordered_lines

log = logging.getLogger(__name__)

_COLUMNS_PER_STATEMENT = 2000


class ColumnChanges(NamedTuple):
    """Schema changes found by a crawl: added columns, columns missing from all files, and columns with a new type."""

    added: list[str]
    vanished: list[str]
    retyped: list[str]


def crawl_parquet_folder(
    spark: SparkSession, folder: str, table: TableName
) -> ColumnChanges:
    """Create or update an external table from the schema and partitions discovered in a Parquet folder.

    Only file footers are read, and no files are rewritten. Conflicting column types are widened. If the types are
    incompatible, the crawl fails and leaves the table unchanged.
    """
    file_schema = infer_merged_schema(spark, folder)
    discovered_schema = spark.read.schema(file_schema).parquet(folder).schema
    data_columns = file_schema.names
    partition_columns = [
        name for name in discovered_schema.names if name not in data_columns
    ]
    discovered_fields = {field.name.casefold(): field for field in discovered_schema}
    catalog_fields = (
        {field.name.casefold(): field for field in table.read(spark).schema}
        if table.exists(spark)
        else {}
    )

    added_schema = StructType(
        [field for key, field in discovered_fields.items() if key not in catalog_fields]
    )
    missing_columns = [
        field.name
        for key, field in catalog_fields.items()
        if key not in discovered_fields
    ]
    common_data_fields = (
        field
        for key, field in discovered_fields.items()
        if key in catalog_fields and field.name in data_columns
    )
    retyped_columns = [
        field.name
        for field in common_data_fields
        if field.dataType != catalog_fields[field.name.casefold()].dataType
    ]
    if retyped_columns:
        unregister_table(spark, table, folder)
    elif catalog_fields and added_schema.fields:
        add_columns(spark, table, added_schema.toDDL())
    register_table(
        spark,
        table,
        folder,
        StructType(list((catalog_fields | discovered_fields).values())).toDDL(),
        partition_columns,
    )
    for name in missing_columns:
        log.warning("column %r of %s is in none of its files", name, table)
    log.info(
        "%s is up to date, with %d new and %d retyped columns",
        table,
        len(added_schema),
        len(retyped_columns),
    )
    return ColumnChanges(added_schema.names, missing_columns, retyped_columns)


def build_column_report(df: DataFrame, previous_schema: StructType) -> DataFrame:
    """Profile all columns in a single scan to verify that a table is still readable after a schema change.

    Reports each column's previous and current type and its non-null count (``filled``). Numeric columns whose type
    changed also get a ``total``, for reconciliation against the source.
    """
    previous_types = {
        field.name: field.dataType.simpleString() for field in previous_schema
    }
    column_reports = []
    for field in df.schema:
        column = F.col(identifier(field.name))
        data_type = field.dataType.simpleString()
        is_retyped_numeric = (
            isinstance(field.dataType, NumericType)
            and previous_types.get(field.name, data_type) != data_type
        )
        column_reports.append(
            F.struct(
                F.lit(field.name).alias("column_name"),
                F.lit(previous_types.get(field.name))
                .cast("string")
                .alias("type_before"),
                F.lit(data_type).alias("type_after"),
                F.count(column).alias("filled"),
                (
                    F.sum(column.cast("double"))
                    if is_retyped_numeric
                    else F.lit(None).cast("double")
                ).alias("total"),
            )
        )
    return df.agg(F.array(column_reports).alias("reports")).select(F.inline("reports"))


def sync_catalog_columns(
    spark: SparkSession, input_location: str, table: TableName, table_folder: str
) -> DataFrame:
    """Add a string column to the table for every name found in any file header, and return each column's history.

    Columns are never dropped: one missing from the latest file is logged and kept. The catalog is case-insensitive, so
    colliding names get a numeric suffix, and each column's comment stores the original header name.
    """
    history = column_history(read_ordered_lines(spark, input_location, numbered=False))
    history = with_position(history, ["first_file", "first_index"])
    ordered_columns = (
        history.orderBy("position").select("column_name", "vanished").toLocalIterator()
    )
    while batch := list(islice(ordered_columns, _COLUMNS_PER_STATEMENT)):
        _add_text_columns(
            spark, table, table_folder, [column.column_name for column in batch]
        )
        for column in batch:
            if column.vanished:
                log.warning(
                    "column %r of %s is missing from the newest file",
                    column.column_name,
                    table,
                )
    position = F.col("position").cast("int")
    return history.select(
        "column_name",
        position,
        "first_file",
        "last_file",
        "files_with",
        "files_missing",
        "vanished",
    )


def _add_text_columns(
    spark: SparkSession, table: TableName, folder: str, header_names: list[str]
) -> None:
    existing_fields = table.read(spark).schema.fields if table.exists(spark) else []
    known_headers = {
        field.metadata.get("comment", field.name) for field in existing_fields
    }
    used_names = {field.name.casefold() for field in existing_fields}
    column_definitions = []
    for header_name in header_names:
        if header_name in known_headers:
            continue
        column_name, suffix = header_name, 1
        while column_name.casefold() in used_names:
            suffix += 1
            column_name = f"{header_name}_{suffix}"
        used_names.add(column_name.casefold())
        column_definitions.append(
            f"{identifier(column_name)} string COMMENT {quote_sql_string(header_name)}"
        )
    if column_definitions and existing_fields:
        add_columns(spark, table, ", ".join(column_definitions))
    elif column_definitions:
        register_table(spark, table, folder, ", ".join(column_definitions))
