"""Streaming ingestion of topic messages into tables, with or without deduplication."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillbook.functions.calendar import utc_day
from tillbook.operators.messages import byte_count, decode, parse_valid_messages
from tillbook.schemas import (
    FIGURES_SCHEMA,
    MESSAGE_FIELD_TYPES,
    MONTH_PARTITION_COLUMNS,
    TOPIC_MESSAGES_SCHEMA,
)
from tillbook.sinks.parquet import write_batch
from tillbook.sinks.versioned import BatchId, VersionedTable
from tillbook.sources.tables import read_parquet
from tillbook.sources.topics import StartingOffsets, Topic
from tillbook.storage.folders import exists, make_directory
from tillbook.storage.scratch import cached
from tillbook.streaming.runs import TableJob, start_append_stream, start_foreach_batch

DEAD_LETTERS = f"{TOPIC_MESSAGES_SCHEMA}, byte_count int, reason string"

# Each bucket covers one week. Bucket IDs wrap around after about ten years.
_WEEK_BUCKETS = 520


def start_topic_ingest(
    spark: SparkSession,
    topic: Topic,
    start: StartingOffsets,
    folder: str,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Subscribe to a topic and run :func:`start_figures_ingest` on it."""
    return start_figures_ingest(
        topic.stream(spark, start, checkpoint), folder, checkpoint, interval
    )


def start_figures_ingest(
    messages_df: DataFrame, folder: str, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Append one row per valid message, partitioned by year and month. Invalid messages are dropped."""
    figures_df = parse_valid_messages(messages_df).select(*MESSAGE_FIELD_TYPES)
    return start_append_stream(
        figures_df, folder, checkpoint, interval, MONTH_PARTITION_COLUMNS
    )


def read_figures(spark: SparkSession, folder: str) -> DataFrame:
    """Return a snapshot of the rows committed by :func:`start_figures_ingest`. Later batches do not affect it."""
    return read_parquet(spark, folder, FIGURES_SCHEMA).select(*MESSAGE_FIELD_TYPES)


def start_ingest_with_dead_letters(
    messages_df: DataFrame,
    folder: str,
    dead_letter_folder: str,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Append valid messages, partitioned by year and month, and dead-letter the rest with their payload and reason.

    A single query decodes each message once, so the two outputs together always cover all messages. Each batch
    overwrites its own directories, making replays idempotent. This replaces the commit log used by
    :func:`start_figures_ingest`, so the two functions must never write to the same output directory.
    """
    if exists(messages_df.sparkSession, f"{folder}/_spark_metadata"):
        raise ValueError(
            f"{folder} was written without dead letters: start on a new folder and checkpoint"
        )
    for output_dir in (folder, dead_letter_folder):
        make_directory(messages_df.sparkSession, output_dir)

    def route_batch(batch_df: DataFrame, batch: BatchId) -> None:
        batch_name = f"{batch.source}-{batch.number}"
        is_valid = F.isnull("reason")
        with cached(
            decode(batch_df).withColumn("value", F.when(~is_valid, F.col("value")))
        ) as decoded_df:
            write_batch(
                decoded_df.filter(is_valid).select(*MESSAGE_FIELD_TYPES),
                folder,
                batch_name,
                MONTH_PARTITION_COLUMNS,
            )
            rejected_df = (
                decoded_df.filter(~is_valid)
                .withColumn("byte_count", byte_count())
                .drop(*MESSAGE_FIELD_TYPES)
            )
            write_batch(rejected_df, dead_letter_folder, batch_name)

    return start_foreach_batch(messages_df, route_batch, checkpoint, interval)


class FigureDeduplicationJob(TableJob):
    """Appends valid messages, deduplicated by payload within each UTC day.

    Duplicates can arrive arbitrarily late, so a watermark could never safely expire a key. The keys are therefore
    stored in the table itself, bucketed by week, rather than in streaming state. Each batch reads only the buckets
    that its messages fall into.
    """

    def __init__(self, spark: SparkSession, folder: str):
        bucket_expr = F.floor(F.unix_date("produced_day") / 7)
        schema = f"produced_day date, digest binary, {FIGURES_SCHEMA}"
        self._table = VersionedTable(spark, folder, schema, bucket_expr, _WEEK_BUCKETS)

    def apply(self, messages_df: DataFrame, batch: BatchId) -> None:
        """Append the valid messages whose (day, digest) key is not already in the table."""
        dedup_keys = {
            "produced_day": utc_day(F.col("produced_at")),
            "digest": F.unhex(F.sha2("value", 256)),
        }
        figures_df = (
            parse_valid_messages(messages_df)
            .withColumns(dedup_keys)
            .select(*dedup_keys, *MESSAGE_FIELD_TYPES)
        )
        with cached(figures_df.distinct()) as incoming_df:
            existing_df, _ = self._table.split(
                self._table.buckets_of(incoming_df), incoming_df, list(dedup_keys)
            )
            self._table.append(
                incoming_df.join(existing_df, list(dedup_keys), "left_anti"), batch
            )

    def read(self) -> DataFrame:
        """Return ``produced_day`` and the parsed fields of each deduplicated message."""
        return self._table.read().select("produced_day", *MESSAGE_FIELD_TYPES)
