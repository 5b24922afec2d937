"""Streaming jobs that monitor the topic. Late messages are always counted, regardless of how late they arrive."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillbook.operators import traffic
from tillbook.session import using_settings
from tillbook.sinks.versioned import BatchId, VersionedTable
from tillbook.streaming.ordered import MESSAGES_PER_RANGE, OffsetOrderedJob
from tillbook.streaming.runs import TableJob, start_foreach_batch

# Use few partitions: each state partition commits a file per batch, and the state only grows a few thousand rows a year.
_SMALL_STATE_CONF = {"spark.sql.shuffle.partitions": "4"}


class HourlyThroughputJob(TableJob):
    """Aggregates message, rejection and byte counts per hour. Spark's state store holds one row per hour."""

    def __init__(self, spark: SparkSession, folder: str):
        schema = "hour_start timestamp, messages bigint, rejected bigint, rejected_share double, byte_count bigint"
        self._table = VersionedTable(spark, folder, schema)

    def start(
        self, messages: DataFrame, checkpoint: str, interval: str | None = None
    ) -> StreamingQuery:
        """Start a streaming aggregation in update mode, passing only the changed hours to :meth:`apply`."""
        with using_settings(messages.sparkSession, _SMALL_STATE_CONF):
            return start_foreach_batch(
                traffic.hourly_throughput(messages),
                self.apply,
                checkpoint,
                interval,
                "update",
            )

    def apply(self, updated_hours: DataFrame, _: BatchId) -> None:
        """Keep the row with the highest message count per hour. This is idempotent because counts only increase.

        A replayed batch must not be skipped here: Spark commits its state only when the batch is read.
        """
        max_count_row = F.max_by(F.struct(*updated_hours.columns), "messages").alias(
            "hour"
        )
        self._table.merge(
            updated_hours,
            lambda df: df.groupBy("hour_start").agg(max_count_row).select("hour.*"),
        )

    def read(self) -> DataFrame:
        """Return one row for each hour that has messages."""
        return self._table.read()


class ProducerSessionsJob(TableJob):
    """Groups each partition's messages into sessions with inactivity gap ``gap``. A late message can merge two sessions."""

    def __init__(
        self, spark: SparkSession, folder: str, gap: timedelta = timedelta(minutes=30)
    ):
        schema = "topic_partition bigint, first_at timestamp, last_at timestamp, messages bigint, byte_count bigint"
        self._table = VersionedTable(spark, folder, schema)
        self._gap_micros = gap // timedelta(microseconds=1)

    def apply(self, messages: DataFrame, batch_id: BatchId) -> None:
        """Aggregate the messages into partial sessions, then merge those with each other and with the stored sessions."""
        partial_sessions = traffic.build_partial_sessions(messages, self._gap_micros)
        self._table.merge(
            partial_sessions,
            lambda df: traffic.merge_sessions(df, self._gap_micros),
            batch_id,
        )

    def read(self) -> DataFrame:
        """Return one row per session. A partition's latest session may still be open."""
        return self._table.read()


class LatenessJob(OffsetOrderedJob):
    """Measures how far out of order each partition's messages arrive, based on producer timestamps."""

    def __init__(
        self, spark: SparkSession, folder: str, range_messages: int = MESSAGES_PER_RANGE
    ):
        schema = (
            "topic_partition bigint, messages bigint, late bigint, over_hour bigint, over_day bigint, "
            "max_lateness_seconds bigint, last_offset bigint, clock timestamp"
        )
        self._table = VersionedTable(spark, folder, schema)
        super().__init__(self._table, range_messages)

    def start(
        self, messages: DataFrame, checkpoint: str, interval: str | None = None
    ) -> StreamingQuery:
        """Start the stream, dropping the unused message payload."""
        return super().start(messages.drop("value"), checkpoint, interval)

    def apply_range(self, messages: DataFrame, batch_id: BatchId) -> None:
        """Compute lateness against each partition's event-time clock so far, and add the metrics to the totals."""
        messages_with_clock = traffic.with_partition_clock(messages, self._table.read())
        self._table.merge(
            traffic.to_lateness_metrics(messages_with_clock),
            traffic.total_lateness,
            batch_id,
        )

    def read(self) -> DataFrame:
        """Return one row of lateness metrics per partition."""
        return self._table.read().drop("clock")
