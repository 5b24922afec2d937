"""Helpers for starting streaming queries.

Given a trigger ``interval`` such as ``"1 minute"``, a job runs until it is stopped. Without one, it processes all
available data and terminates (the ``availableNow`` trigger), which suits scheduled runs.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillbook.session import using_settings
from tillbook.sinks.parquet import PARALLEL_WRITE, rebalance_by_partition
from tillbook.sinks.versioned import BatchId
from tillbook.storage.folders import list_child_names, exists
from tillbook.storage.scratch import temporary_copies


def start_append_stream(
    df: DataFrame,
    folder: str,
    checkpoint: str,
    interval: str | None,
    partition_by: Sequence[str] = (),
) -> StreamingQuery:
    """Append to a Parquet folder with exactly-once semantics. The commit log hides uncommitted files from readers.

    The folder is tied to one checkpoint. With a new one, Spark would skip the first batches as already committed.
    """
    spark = df.sparkSession
    if list_child_names(spark, f"{folder}/_spark_metadata") and not exists(
        spark, f"{checkpoint}/offsets"
    ):
        raise ValueError(
            f"{folder} was written under another checkpoint than {checkpoint}"
        )
    if list_child_names(spark, folder) and not exists(
        spark, f"{folder}/_spark_metadata"
    ):
        raise ValueError(f"{folder} holds files that a commit log would hide")
    writer = (
        rebalance_by_partition(df, partition_by)
        .writeStream.format("parquet")
        .partitionBy(*partition_by)
    )
    with using_settings(spark, PARALLEL_WRITE):
        return _start_query(
            writer.options(path=folder, compression="snappy"), checkpoint, interval
        )


def start_foreach_batch(
    df: DataFrame,
    batch_handler: Callable[[DataFrame, BatchId], None],
    checkpoint: str,
    interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call ``batch_handler`` for each micro-batch. A restart may replay the last batch with the same ``BatchId``."""

    def apply_batch(batch_df: DataFrame, batch_number: int) -> None:
        spark = batch_df.sparkSession
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        with temporary_copies(spark):
            batch_handler(batch_df, BatchId(query_id or checkpoint, batch_number))

    return _start_query(
        df.writeStream.outputMode(output_mode).foreachBatch(apply_batch),
        checkpoint,
        interval,
    )


class TableJob(ABC):
    """A streaming job that persists its state in tables. Batches can also be applied manually, e.g. for a backfill."""

    def start(
        self, df: DataFrame, checkpoint: str, interval: str | None = None
    ) -> StreamingQuery:
        """Start a streaming query that calls :meth:`apply` for each micro-batch of ``df``."""
        return start_foreach_batch(df, self.apply, checkpoint, interval)

    @abstractmethod
    def apply(self, df: DataFrame, batch_id: BatchId, /) -> None:
        """Process one batch. Must be idempotent: a retry after any interruption completes the batch without duplicates."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current result."""


def _start_query(
    writer: DataStreamWriter, checkpoint: str, interval: str | None
) -> StreamingQuery:
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    return writer.option("checkpointLocation", checkpoint).start()
