"""Schema merging for Parquet directories whose schema has evolved over time. Executors read only the file footers."""

import re
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyarrow import fs, parquet
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ByteType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tillbook.session import get_shuffle_partitions
from tillbook.sources.listing import list_files

# Lossless type promotions that Spark's Parquet reader supports for each stored type, narrowest first.
_TYPE_PROMOTIONS = {
    ByteType(): [ShortType(), IntegerType(), LongType(), DoubleType()],
    ShortType(): [IntegerType(), LongType(), DoubleType()],
    IntegerType(): [LongType(), DoubleType()],
    FloatType(): [DoubleType()],
    DateType(): [TimestampNTZType()],
}


def infer_merged_schema(spark: SparkSession, folder: str) -> StructType:
    """Merge the schemas of all files, giving each column the narrowest type that every file can be read as.

    Raises ``ValueError`` if no such type exists, e.g. when a column is a string in one file and numeric in another.
    """
    try:
        return spark.read.parquet(
            folder, mergeSchema=True, recursiveFileLookup=True
        ).schema
    except (Py4JJavaError, PySparkException) as error:
        if "CANNOT_MERGE" not in str(error):
            raise
    fields_by_name: dict[str, list[StructField]] = {}
    for schema in _iter_distinct_schemas(spark, folder):
        for field in schema:
            fields_by_name.setdefault(field.name.casefold(), []).append(field)
    return StructType([_widen_field(fields) for fields in fields_by_name.values()])


def _iter_distinct_schemas(spark: SparkSession, folder: str) -> Iterator[StructType]:
    """Yield each distinct file schema. Executors group the files by schema, so the driver opens only one per group."""
    listing = list_files(spark, folder)
    files_df = listing.visible().repartition(get_shuffle_partitions(spark), "key")
    schemas_df = files_df.mapInArrow(
        partial(_read_footer_schemas, listing.folder_uri),
        "file_path string, layout binary",
    )
    sample_paths_df = (
        schemas_df.groupBy("layout")
        .agg(F.min("file_path").alias("path"))
        .select("path")
        .orderBy("path")
    )
    for (path,) in sample_paths_df.toLocalIterator():
        yield spark.read.parquet(re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", path)).schema


def _read_footer_schemas(
    folder_uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, root = fs.FileSystem.from_uri(folder_uri)
    for batch in batches:
        schemas = (
            parquet.read_schema(root + key, filesystem=file_system)
            for key in batch["key"].to_pylist()
        )
        serialized_schemas = pa.array(
            [schema.remove_metadata().serialize().to_pybytes() for schema in schemas],
            pa.binary(),
        )
        yield pa.record_batch(
            {"file_path": batch["file_path"], "layout": serialized_schemas}
        )


def _widen_field(fields: list[StructField]) -> StructField:
    candidate_types, *other_type_lists = (
        [field.dataType, *_TYPE_PROMOTIONS.get(field.dataType, [])] for field in fields
    )
    for data_type in candidate_types:
        if all(data_type in compatible_types for compatible_types in other_type_lists):
            return StructField(fields[0].name, data_type)
    stored_types = sorted({field.dataType.simpleString() for field in fields})
    raise ValueError(
        f"no type can read column {fields[0].name!r}, which is stored as {' and '.join(stored_types)}"
    )
