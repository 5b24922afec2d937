"""Write files with exact names. Spark's writers generate their own file names, so tasks write these with Arrow."""

import posixpath
import uuid
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.paths import is_safe_key
from tillbook.storage.folders import to_uri
from tillbook.storage.scratch import materialize


def write_named_files(files_df: DataFrame, folder: str) -> DataFrame:
    """Write each row's ``body`` to ``folder/file_key`` and return the rows without the ``body`` column.

    Each file is written atomically, so failed or retried tasks are safe. No file is written for a row with a null
    key, and an unsafe key fails the job.
    """
    key = F.col("file_key")
    validated_key = F.when(
        ~is_safe_key(key), F.raise_error(F.concat(F.lit("unsafe file key: "), key))
    ).otherwise(key)
    write_fn = partial(_write_batches, to_uri(files_df.sparkSession, folder))
    prepared_df = files_df.withColumns(
        {"file_key": validated_key, "body": F.col("body").cast("binary")}
    )
    return materialize(
        prepared_df.mapInArrow(write_fn, prepared_df.drop("body").schema)
    )


def _write_batches(
    folder_uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, root = fs.FileSystem.from_uri(folder_uri)
    for batch in batches:
        files = batch.filter(batch["file_key"].is_valid())
        for key, body in zip(files["file_key"], files["body"], strict=True):
            target_path = f"{root}/{key.as_py()}"
            temp_path = f"{posixpath.dirname(target_path)}/.{uuid.uuid4().hex}"
            file_system.create_dir(posixpath.dirname(target_path))
            with file_system.open_output_stream(temp_path, compression=None) as stream:
                stream.write(body.as_buffer())
            file_system.move(temp_path, target_path)
        yield batch.drop_columns("body")
