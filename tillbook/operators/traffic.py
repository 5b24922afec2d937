"""Topic-level traffic metrics: throughput, sessionization and out-of-order messages."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.calendar import (
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    MICROS_PER_SECOND,
    floor_time,
)
from tillbook.operators.lookups import join_lookup
from tillbook.operators.messages import byte_count, decode
from tillbook.operators.ordering import with_preceding_aggregates

# Offsets are unique within a partition, so a band of 2**16 offsets contains at most 2**16 messages.
_OFFSET_BAND_BITS = 16


def hourly_throughput(messages: DataFrame) -> DataFrame:
    """Count messages, rejected messages and bytes per UTC hour of the producer timestamp."""
    total_count = F.count("*")
    rejected_count = F.count("reason")
    return (
        decode(messages)
        .groupBy(floor_time(F.col("produced_at"), MICROS_PER_HOUR).alias("hour_start"))
        .agg(
            total_count.alias("messages"),
            rejected_count.alias("rejected"),
            (rejected_count / total_count).alias("rejected_share"),
            F.sum(byte_count()).alias("byte_count"),
        )
    )


def build_partial_sessions(messages: DataFrame, gap_micros: int) -> DataFrame:
    """Pre-aggregate messages per partition into ``gap_micros`` time buckets, too short to contain a session break."""
    return (
        messages.groupBy(
            "topic_partition",
            floor_time(F.col("produced_at"), gap_micros).alias("slot"),
        )
        .agg(
            F.min("produced_at").alias("first_at"),
            F.max("produced_at").alias("last_at"),
            F.count("*").alias("messages"),
            F.sum(byte_count()).alias("byte_count"),
        )
        .drop("slot")
    )


def merge_sessions(sessions: DataFrame, gap_micros: int) -> DataFrame:
    """Merge partial or complete sessions that overlap or are at most ``gap_micros`` apart."""
    time_window = Window.partitionBy("topic_partition").orderBy("first_at", "last_at")
    max_previous_end = F.max("last_at").over(
        time_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        sessions.withColumn(
            "is_break",
            F.unix_micros("first_at") - F.unix_micros(max_previous_end) > gap_micros,
        )
        .withColumn("session", F.count_if("is_break").over(time_window))
        .groupBy("topic_partition", "session")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("messages").alias("messages"),
            F.sum("byte_count").alias("byte_count"),
        )
        .drop("session")
    )


def with_offset_range(messages: DataFrame, num_ranges: int) -> DataFrame:
    """Add a zero-based ``offset_range`` that splits each partition's offsets into ``num_ranges`` equal-width ranges."""
    offset = F.col("msg_offset").cast("double")
    offset_bounds = messages.groupBy("topic_partition").agg(
        F.min(offset).alias("first"), F.max(offset).alias("last")
    )
    relative_offset = F.zeroifnull(
        F.try_divide(offset - F.col("first"), F.col("last") - F.col("first"))
    )
    range_index = F.least(
        (relative_offset * num_ranges).cast("int"), F.lit(num_ranges - 1)
    ).alias("offset_range")
    return join_lookup(messages, offset_bounds, "topic_partition").select(
        *messages.columns, range_index
    )


def with_partition_clock(
    messages: DataFrame, previous_clocks: DataFrame, is_plausible: Column | None = None
) -> DataFrame:
    """Add ``clock``: the running maximum of ``produced_at`` within each partition, in offset order.

    ``previous_clocks`` holds each partition's ``clock`` from before these messages. It is unioned in as a seed row with
    a null offset, which sorts first. If ``is_plausible`` is given, only messages that satisfy it advance the clock.
    """
    event_time = F.col("produced_at")
    if is_plausible is not None:
        event_time = F.when(F.isnull("msg_offset") | is_plausible, event_time)
    seed_rows = previous_clocks.select(
        "topic_partition", F.col("clock").alias("produced_at")
    )
    with_preceding_max = with_preceding_aggregates(
        messages.unionByName(seed_rows, allowMissingColumns=True),
        ["topic_partition"],
        ["msg_offset"],
        maxima={"clock": event_time},
        band=F.shiftright("msg_offset", _OFFSET_BAND_BITS),
    )
    return with_preceding_max.filter(F.col("msg_offset").isNotNull()).withColumn(
        "clock", F.greatest("clock", event_time)
    )


def to_lateness_metrics(messages_with_clock: DataFrame) -> DataFrame:
    """Convert the output of :func:`with_partition_clock` to per-message metrics for :func:`total_lateness`."""
    lateness_micros = F.unix_micros("clock") - F.unix_micros("produced_at")
    thresholds = {"late": 0, "over_hour": MICROS_PER_HOUR, "over_day": MICROS_PER_DAY}
    return messages_with_clock.select(
        "topic_partition",
        F.lit(1).cast("long").alias("messages"),
        *(
            (lateness_micros > threshold).cast("long").alias(name)
            for name, threshold in thresholds.items()
        ),
        F.call_function("div", lateness_micros, F.lit(MICROS_PER_SECOND)).alias(
            "max_lateness_seconds"
        ),
        F.col("msg_offset").alias("last_offset"),
        "clock",
    )


def total_lateness(rows: DataFrame) -> DataFrame:
    """Aggregate lateness metrics per partition. The input may include previous totals, for incremental updates."""
    return rows.groupBy("topic_partition").agg(
        *(
            F.sum(name).alias(name)
            for name in ("messages", "late", "over_hour", "over_day")
        ),
        *(
            F.max(name).alias(name)
            for name in ("max_lateness_seconds", "last_offset", "clock")
        ),
    )
