"""Finalized daily message counts per series from an unbounded stream."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.calendar import utc_day
from tillbook.operators.messages import decode
from tillbook.operators.ordering import with_previous_value
from tillbook.operators.traffic import with_partition_clock
from tillbook.schemas import TOPIC_MESSAGES_SCHEMA
from tillbook.sinks.versioned import BatchId, VersionedTable
from tillbook.storage.scratch import cached, materialize
from tillbook.streaming.ordered import MESSAGES_PER_RANGE, OffsetOrderedJob

_KEY_COLUMNS = ["day", "category"]
_PARTITION_CLOCK_SCHEMA = (
    "topic_partition bigint, clock timestamp, last_offset bigint, last_at timestamp"
)
# Each bucket covers four weeks. Bucket IDs wrap around after about forty years.
_DAYS_PER_BUCKET, _BUCKETS = 28, 520


class DailyCountsJob(OffsetOrderedJob):
    """Counts messages per UTC day and series, finalizes each day once, and routes late messages to a separate table.

    Spark's watermarks drop late rows without exposing them, so this job tracks its own. A partition stops accepting
    messages for a day once its event-time clock is more than ``grace_days`` past that day. When this is true of all
    partitions, the day is closed and its counts are final. No state is held in memory between batches, and each batch
    rewrites only the buckets for the open days it updates.

    A message advances its partition's clock only if it is at most ``jump_days`` later than the previous message. A
    single outlier timestamp therefore has no effect, and after a real gap the second message advances the clock.

    An idle partition prevents days from closing. If ``idle_days`` is set, the job does not wait for partitions that lag
    the most advanced one by that many days. Whether their messages are late may then depend on batch boundaries.
    Otherwise, batch boundaries do not affect partitions that have already received messages.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        grace_days: int = 2,
        jump_days: int = 2,
        idle_days: int | None = None,
        range_messages: int = MESSAGES_PER_RANGE,
    ):
        self._grace_days = grace_days
        self._jump_days = jump_days
        self._idle_days = idle_days
        bucket_expr = F.floor(F.unix_date("day") / _DAYS_PER_BUCKET)
        key_schema = "day date, category string"
        self._counts = VersionedTable(
            spark,
            f"{folder}/counts",
            f"{key_schema}, messages bigint",
            bucket_expr,
            _BUCKETS,
        )
        self._late = VersionedTable(
            spark,
            f"{folder}/late",
            f"{key_schema}, {TOPIC_MESSAGES_SCHEMA}",
            bucket_expr,
            _BUCKETS,
        )
        self._clocks = VersionedTable(
            spark, f"{folder}/clocks", _PARTITION_CLOCK_SCHEMA
        )
        super().__init__(self._clocks, range_messages)

    def apply_range(self, messages_df: DataFrame, batch_id: BatchId) -> None:
        """Process an offset range. Clocks are committed last, so a replayed batch uses the same lateness cutoff."""
        with cached(self._with_lateness(messages_df)) as flagged_df:
            self._late.append(flagged_df.filter("is_late"), batch_id)
            on_time_df = flagged_df.filter(~F.col("is_late")).select(
                *_KEY_COLUMNS, F.lit(1).alias("messages")
            )
            self._counts.merge(on_time_df, _sum_daily_counts, batch_id)
            clocks_df = self._clocks.read().union(
                flagged_df.select(
                    "topic_partition", "clock", "msg_offset", "produced_at"
                )
            )
            clocks_df = clocks_df.groupBy("topic_partition").agg(
                F.max("clock").alias("clock"),
                F.max("last_offset").alias("last_offset"),
                F.max_by("last_at", "last_offset").alias("last_at"),
            )
            self._clocks.overwrite(
                clocks_df, batch_id, first_open_day=self._first_open_day(clocks_df)
            )

    def final_counts(self) -> DataFrame:
        """Return ``day``, ``category`` and ``messages`` for closed days. These rows never change."""
        return self._counts.read().filter(self._is_closed())

    def late_messages(self) -> DataFrame:
        """Return the messages that arrived after their day's cutoff, including their raw payloads."""
        return self._late.read()

    def read(self) -> DataFrame:
        """Return on-time and late message counts per day and series, with an ``is_final`` flag."""
        return (
            self._counts.read()
            .unionByName(
                self.late_messages().select(*_KEY_COLUMNS, "msg_offset"),
                allowMissingColumns=True,
            )
            .groupBy(_KEY_COLUMNS)
            .agg(
                F.zeroifnull(F.sum("messages")).alias("messages"),
                F.count("msg_offset").alias("late_messages"),
            )
            .withColumn("is_final", self._is_closed())
        )

    def _with_lateness(self, messages_df: DataFrame) -> DataFrame:
        """Add ``day``, ``category``, the partition's ``clock`` and ``is_late``. Only late messages keep their payload."""
        # Seed each partition with its last processed timestamp. The seed row has a null offset, so it sorts first.
        seed_df = self._clocks.read().select(
            "topic_partition", F.col("last_at").alias("produced_at")
        )
        combined_df = messages_df.unionByName(seed_df, allowMissingColumns=True)
        lagged_df = with_previous_value(
            combined_df, ["topic_partition"], ["msg_offset"], "produced_at"
        ).dropna(subset="msg_offset")
        gap_days = F.datediff(
            utc_day(F.col("produced_at")), utc_day(F.col("previous_produced_at"))
        )
        is_late = (
            F.datediff(utc_day(F.col("clock")), "day") > self._grace_days
        ) | self._is_closed()
        return (
            decode(
                with_partition_clock(
                    materialize(lagged_df),
                    self._clocks.read(),
                    gap_days <= self._jump_days,
                )
            )
            .withColumn("day", utc_day(F.col("produced_at")))
            .select(
                *messages_df.columns,
                *_KEY_COLUMNS,
                "clock",
                is_late.eqNullSafe(True).alias("is_late"),
            )
            .withColumn("value", F.when(F.col("is_late"), F.col("value")))
        )

    def _is_closed(self) -> Column:
        return (
            F.unix_date("day") < F.lit(self._clocks.note("first_open_day")).cast("int")
        ).eqNullSafe(True)

    def _first_open_day(self, clocks_df: DataFrame) -> int | None:
        """Return the first open day in epoch days. It never decreases, even if a new partition has an older clock."""
        clock_day = F.unix_date(utc_day(F.col("clock")))
        min_clock_day = F.when(F.count("clock") == F.count("*"), F.min(clock_day))
        watermark_day = (
            F.greatest(
                min_clock_day, F.max(clock_day) - F.lit(self._idle_days).cast("int")
            )
            - self._grace_days
        )
        return clocks_df.agg(
            F.greatest(
                watermark_day, F.lit(self._clocks.note("first_open_day")).cast("int")
            )
        ).first()[0]


def _sum_daily_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy(_KEY_COLUMNS).agg(F.sum("messages").alias("messages"))
