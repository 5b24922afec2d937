"""Streaming jobs that must process each partition's messages in offset order."""

import math
from abc import abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.traffic import with_offset_range
from tillbook.sinks.versioned import BatchId, VersionedTable
from tillbook.storage.scratch import materialize
from tillbook.streaming.runs import TableJob

MESSAGES_PER_RANGE = 500_000_000
# Each range is committed under its own batch number, whose low bits hold the range index.
_RANGE_BITS = 32


class OutOfOrderError(RuntimeError):
    """Raised when a batch contains a message at or before its partition's last processed offset."""


class OffsetOrderedJob(TableJob):
    """Processes each batch in consecutive offset ranges of about ``range_messages`` messages, committing each separately.

    Files may not be in offset order, so a file-based topic must deliver all available data in one batch: open its stream
    with ``in_order``. ``offsets_table`` holds the ``last_offset`` of each ``topic_partition`` and is committed last.
    """

    def __init__(self, offsets_table: VersionedTable, range_messages: int):
        self._positions = offsets_table
        self._range_messages = range_messages

    def apply(self, messages: DataFrame, batch_id: BatchId) -> None:
        """Apply the batch by range. Raises :class:`OutOfOrderError` before any write if a new batch is out of order."""
        base_number = batch_id.number << _RANGE_BITS
        partition_stats = messages.groupBy("topic_partition").agg(
            F.count("*").alias("count"), F.min("msg_offset").alias("start")
        )
        partition_stats = partition_stats.join(
            self._positions.read().select("topic_partition", "last_offset"),
            "topic_partition",
            "left",
        )
        num_messages, num_out_of_order = partition_stats.agg(
            F.sum("count"), F.count_if(F.col("start") <= F.col("last_offset"))
        ).first()
        if num_out_of_order and not self._positions.has_applied(
            BatchId(batch_id.source, base_number)
        ):
            raise OutOfOrderError(
                f"batch {batch_id.number} goes back behind the last offset of {num_out_of_order} partitions"
            )

        num_ranges = math.ceil((num_messages or 0) / self._range_messages)
        if num_ranges == 1:
            self.apply_range(messages, BatchId(batch_id.source, base_number))
        elif num_ranges:
            # Sort by range to enable data skipping when scanning a single range.
            messages_with_range = materialize(
                with_offset_range(messages, num_ranges).sortWithinPartitions(
                    "offset_range"
                )
            )
            for range_index in range(num_ranges):
                if not self._positions.has_applied(
                    range_batch_id := BatchId(
                        batch_id.source, base_number + range_index
                    )
                ):
                    self.apply_range(
                        messages_with_range.filter(
                            F.col("offset_range") == range_index
                        ).drop("offset_range"),
                        range_batch_id,
                    )

    @abstractmethod
    def apply_range(self, messages: DataFrame, batch_id: BatchId, /) -> None:
        """Process the next offset range of each partition. Implementations must be idempotent."""
