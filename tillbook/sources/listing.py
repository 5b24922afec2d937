"""Distributed file listing and reading with Arrow, including the hidden files that Spark's readers ignore.

Spark treats names that start with a dot or an underscore as metadata files, but they can be valid series names.
"""

import codecs
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from io import BufferedReader

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.paths import file_name
from tillbook.session import get_shuffle_partitions
from tillbook.storage.folders import qualify_path, to_uri
from tillbook.storage.scratch import materialize

_ENTRY_SCHEMA = "key string, bytes bigint"
_BATCH_BYTES = 16 * 1024**2


@dataclass(frozen=True)
class FileListing:
    """A snapshot of the non-empty ``files`` under a directory, with their ``file_path`` and relative path (``key``)."""

    folder_uri: str
    files: DataFrame

    def hidden(self) -> DataFrame:
        """Return the files that Spark's readers ignore because of their names."""
        return self.files.filter(_is_hidden(file_name(F.col("key"))))

    def visible(self) -> DataFrame:
        """Return the files that Spark's readers load: those with no hidden component in their relative path."""
        return self.files.filter(~F.exists(F.split("key", "/"), _is_hidden))

    def read(self, files_df: DataFrame) -> DataFrame:
        """Read the given files into ``file_path`` and ``line`` rows, skipping any that cannot be opened."""
        repartitioned_df = files_df.repartition(
            get_shuffle_partitions(files_df.sparkSession), "key"
        )
        lines_df = repartitioned_df.mapInArrow(
            partial(_read_files, self.folder_uri), "file_path string, line binary"
        )
        return lines_df.withColumn("line", F.col("line").cast("string"))


def list_files(
    spark: SparkSession, directory: str, suffixes: Sequence[str] = ()
) -> FileListing:
    """List non-empty files recursively, optionally filtered by suffix. Subdirectories are listed in parallel."""
    uri = to_uri(spark, directory)
    root_df = spark.range(1, numPartitions=1).select(
        F.lit("").alias("key"), F.lit(None).cast("long").alias("bytes")
    )
    children_df = root_df.mapInArrow(
        partial(_expand_directories, uri, False), _ENTRY_SCHEMA
    ).repartition(get_shuffle_partitions(spark), "key")
    entries_df = children_df.mapInArrow(
        partial(_expand_directories, uri, True), _ENTRY_SCHEMA
    )
    file_filter = F.col("bytes") > 0
    if suffixes:
        file_filter &= F.substring_index("key", ".", -1).isin(*suffixes)
    path = F.concat(F.lit(qualify_path(spark, directory)), "key").alias("file_path")
    return FileListing(
        uri, materialize(entries_df.filter(file_filter).select(path, "key"))
    )


def _is_hidden(name: Column) -> Column:
    return name.startswith(".") | name.startswith("_") & ~name.contains("=")


def _expand_directories(
    folder_uri: str, recursive: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replace each directory entry, identified by a null size, with its contents."""
    file_system, root = fs.FileSystem.from_uri(folder_uri)
    for batch in batches:
        yield batch.drop_null()
        for key in batch.filter(batch["bytes"].is_null())["key"].to_pylist():
            file_infos = file_system.get_file_info(
                fs.FileSelector(root + key, allow_not_found=True, recursive=recursive)
            )
            entries = [
                {"key": info.path.removeprefix(root), "bytes": info.size}
                for info in file_infos
            ]
            yield pa.RecordBatch.from_pylist(entries, batch.schema)


def _read_files(
    folder_uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, root = fs.FileSystem.from_uri(folder_uri)
    for file in (file for batch in batches for file in batch.to_pylist()):
        try:
            stream = file_system.open_input_stream(root + file["key"], compression=None)
        except OSError:
            continue
        with BufferedReader(stream) as reader:
            if reader.peek().startswith(codecs.BOM_UTF8):
                reader.read(len(codecs.BOM_UTF8))
            while lines := [
                line.removesuffix(b"\n") for line in reader.readlines(_BATCH_BYTES)
            ]:
                yield pa.record_batch(
                    {"file_path": [file["file_path"]] * len(lines), "line": lines}
                )
