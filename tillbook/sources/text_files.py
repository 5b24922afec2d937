"""Read raw text files into rows of ``file_path``, ``line_no`` and ``line``.

An input path is either a directory of text files or a *line archive*: a Parquet table named ``*.parquet`` that
consolidates many small files into those three columns. Jobs accept either format.
"""

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook import schemas
from tillbook.functions.paths import source_file_path
from tillbook.operators.lookups import join_lookup
from tillbook.sources.listing import list_files
from tillbook.sources.tables import (
    UNLIMITED_FILE_AGE,
    BYTES_PER_BATCH,
    read_parquet,
    read_parquet_stream,
)
from tillbook.storage.folders import exists, make_directory
from tillbook.storage.scratch import cached, materialize, temporary_copies

log = logging.getLogger(__name__)

# Sentinel line number, larger than any generated row ID.
_AFTER_FIRST_SPLIT = 2**62


def is_line_archive(path: str) -> bool:
    """Return whether the path refers to a Parquet line archive rather than a directory of text files."""
    return path.rstrip("/").endswith(".parquet")


def read_lines(
    spark: SparkSession,
    path: str,
    suffixes: Sequence[str],
    subfolder: str | None = None,
) -> DataFrame:
    """Read ``file_path`` and ``line`` from all files with a matching suffix, including hidden files.

    Lines are split on LF only. Each file is read once, eagerly, and its lines are materialized. Unreadable files are
    logged by name and skipped, and a missing directory yields no rows. If ``subfolder`` is set, only that subdirectory
    is listed and read.
    """
    if is_line_archive(path):
        lines_df = read_parquet(spark, path, schemas.TEXT_LINES).select(
            "file_path", "line"
        )
        return (
            lines_df.filter(F.col("file_path").contains(f"/{subfolder}/"))
            if subfolder
            else lines_df
        )
    input_dir = f"{path}/{subfolder}" if subfolder else path
    if not exists(spark, input_dir):
        return _select_lines_with_path(spark.read.text([]))
    listing = list_files(spark, input_dir, suffixes)
    visible_lines_df = _select_lines_with_path(
        spark.read.options(**_build_text_read_options(suffixes)).text(input_dir)
    )
    lines_df = materialize(visible_lines_df.unionByName(listing.read(listing.hidden())))
    _log_unread_files(listing.files, lines_df)
    return lines_df


class TextLineStream:
    """Streaming equivalent of :func:`read_lines`. Each file is read once, regardless of its modification time.

    Spark's file source ignores names that start with a dot or an underscore. :meth:`expecting_files` stages these
    hidden files in a line archive under the ``checkpoint`` directory, which the stream also reads.

    With ``as_csv``, a file's rows must stay in the same micro-batch as its header, so all new data in a line archive
    is processed as one batch. CRLF is then also treated as a line ending.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        suffixes: Sequence[str],
        checkpoint: str,
        as_csv: bool = False,
    ):
        self._spark = spark
        self._location = path
        self._suffixes = suffixes
        self._as_csv = as_csv
        self._archive = (
            path if is_line_archive(path) else f"{checkpoint}/hidden_files.parquet"
        )
        self._received = f"{checkpoint}/received_files"
        for directory in (path, self._archive, self._received):
            make_directory(spark, directory)

    def stream(self) -> DataFrame:
        """Stream the lines in size-limited micro-batches. Pass each batch through :meth:`receiving`."""
        batch_bytes = None if self._as_csv else BYTES_PER_BATCH
        archive_df = read_parquet_stream(
            self._spark, self._archive, schemas.TEXT_LINES, batch_bytes
        )
        if is_line_archive(self._location):
            return archive_df
        options = _build_text_read_options(self._suffixes) | {
            "maxFileAge": UNLIMITED_FILE_AGE,
            "maxBytesPerTrigger": BYTES_PER_BATCH,
        }
        line_no = F.when(
            F.col("_metadata.file_block_start") > 0, _AFTER_FIRST_SPLIT
        ).alias("line_no")
        lines_df = _select_lines_with_path(
            self._spark.readStream.options(**options).text(self._location), line_no
        )
        lines_df = lines_df.unionByName(archive_df)
        return (
            lines_df.withColumn("line", F.rtrim("line", F.lit("\r")))
            if self._as_csv
            else lines_df
        )

    @contextmanager
    def receiving(self, batch_df: DataFrame) -> Iterator[DataFrame]:
        """Yield the cached batch, then record its file paths. Each file's first line has its lowest ``line_no``."""
        with cached(
            batch_df.withColumn(
                "line_no", F.coalesce("line_no", F.monotonically_increasing_id())
            )
        ) as lines_df:
            yield lines_df
            lines_df.select("file_path").distinct().write.parquet(
                self._received, mode="append"
            )

    @contextmanager
    def expecting_files(self) -> Iterator[None]:
        """Wrap a block in which the stream processes all available files.

        On entry, stage new hidden files for the stream. On exit, log a warning for each file that produced no lines.
        """
        if is_line_archive(self._location):
            yield
            return
        with temporary_copies(self._spark):
            listing = list_files(self._spark, self._location, self._suffixes)
            new_files_df = _find_unread_files(
                listing.hidden(),
                read_parquet(self._spark, self._archive, schemas.TEXT_LINES),
            )
            if not new_files_df.isEmpty():
                numbered_df = listing.read(new_files_df).withColumn(
                    "line_no", F.monotonically_increasing_id()
                )
                numbered_df.write.parquet(self._archive, mode="append")
            yield
            _log_unread_files(
                listing.files,
                read_parquet(self._spark, self._received, "file_path string"),
            )


def read_ordered_lines(
    spark: SparkSession,
    path: str,
    numbered: bool = True,
    suffixes: Sequence[str] | None = None,
) -> DataFrame:
    """Read all lines with their ``line_no``. Large files are still read in parallel across input splits.

    Numbering text files requires materializing their lines and counting them per split. ``numbered=False`` skips this
    and only guarantees that each file's first line has its lowest ``line_no``. With ``suffixes``, file selection and
    line endings match :func:`read_lines`. Otherwise, CR also ends a line and hidden files are ignored.
    """
    if is_line_archive(path):
        return read_parquet(spark, path, schemas.TEXT_LINES)
    reader = spark.read.options(
        **(
            _build_text_read_options(suffixes)
            if suffixes
            else {"recursiveFileLookup": "true"}
        )
    )
    split_start = F.col("_metadata.file_block_start").alias("split")
    lines_df = reader.text(path).select(
        source_file_path().alias("file_path"), split_start, F.col("value").alias("line")
    )
    if suffixes:
        listing = list_files(spark, path, suffixes)
        lines_df = lines_df.unionByName(
            listing.read(listing.hidden()).withColumn("split", F.lit(0))
        )
    lines_df = lines_df.withColumn("serial", F.monotonically_increasing_id())
    if not numbered:
        line_no = F.when(F.col("split") == 0, F.col("serial")).otherwise(
            _AFTER_FIRST_SPLIT
        )
        return lines_df.select("file_path", line_no.alias("line_no"), "line")
    lines_df = materialize(lines_df)
    preceding_window = (
        Window.partitionBy("file_path")
        .orderBy("split")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    split_offsets_df = (
        lines_df.groupBy("file_path", "split")
        .agg(F.count("*").alias("lines"), F.min("serial").alias("first"))
        .select(
            "file_path",
            "split",
            (
                F.zeroifnull(F.sum("lines").over(preceding_window)) + 1 - F.col("first")
            ).alias("shift"),
        )
    )
    line_no = (F.col("serial") + F.col("shift")).alias("line_no")
    return join_lookup(lines_df, split_offsets_df, ["file_path", "split"]).select(
        "file_path", line_no, "line"
    )


def _build_text_read_options(suffixes: Sequence[str]) -> dict[str, str]:
    return {
        "pathGlobFilter": "*.{" + ",".join(suffixes) + "}",
        "recursiveFileLookup": "true",
        "lineSep": "\n",
        "ignoreCorruptFiles": "true",
        "ignoreMissingFiles": "true",
    }


def _select_lines_with_path(text_df: DataFrame, *extra_cols: Column) -> DataFrame:
    return text_df.select(
        source_file_path().alias("file_path"), F.col("value").alias("line"), *extra_cols
    )


def _find_unread_files(files_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    return files_df.join(
        lines_df.select("file_path").distinct(), "file_path", "left_anti"
    )


def _log_unread_files(files_df: DataFrame, lines_df: DataFrame) -> None:
    for row in _find_unread_files(files_df, lines_df).toLocalIterator():
        log.warning("skipped %s, which could not be read", row.file_path)
