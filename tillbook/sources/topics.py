"""Kafka and Parquet topics, both read as ``topic_partition``, ``msg_offset``, ``produced_at`` and ``value``."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.schemas import TOPIC_MESSAGES_SCHEMA
from tillbook.sinks.parquet import counted, write_parquet
from tillbook.sinks.versioned import BatchId, VersionedTable
from tillbook.sources.tables import BYTES_PER_BATCH, read_parquet, read_parquet_stream
from tillbook.storage.folders import make_directory

# Applies only to a stream's first run. Later runs resume from the checkpoint.
StartingOffsets = Literal["earliest", "latest"]

_MESSAGES_PER_TASK = 1_000_000


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector on the classpath; ``options`` are forwarded to it."""

    bootstrap_servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all retained messages as a batch."""
        return normalize_kafka_records(
            spark.read.load(format="kafka", **self.source_options("earliest"))
        )

    def stream(
        self,
        spark: SparkSession,
        starting_offsets: StartingOffsets,
        checkpoint: str,
        in_order: bool = False,
    ) -> DataFrame:
        """Stream the topic. The connector checkpoints the ``latest`` offsets itself and always batches in order."""
        return normalize_kafka_records(
            spark.readStream.load(
                format="kafka", **self.source_options(starting_offsets)
            )
        )

    def publish(self, values_df: DataFrame) -> int:
        """Publish each row's ``value`` with at-least-once delivery and return the message count."""
        values_df, observation = counted(values_df.select("value"))
        values_df.write.save(format="kafka", topic=self.name, **self._connection())
        return observation.get["rows"]

    def source_options(self, starting_offsets: StartingOffsets) -> dict[str, str]:
        """Build source options that split large partitions, which the connector would otherwise read in one task."""
        read_options = {
            "subscribe": self.name,
            "startingOffsets": starting_offsets,
            "maxRecordsPerPartition": str(_MESSAGES_PER_TASK),
        }
        return read_options | self._connection()

    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.bootstrap_servers, **self.options}


def normalize_kafka_records(records_df: DataFrame) -> DataFrame:
    """Map Kafka connector records to the common topic message schema."""
    return records_df.select(
        F.col("partition").cast("long").alias("topic_partition"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("produced_at"),
        "value",
    )


@dataclass(frozen=True)
class ParquetTopic:
    """A topic backed by Parquet files, used as an archive or in place of Kafka when no broker is available."""

    location: str

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all retained messages as a batch."""
        return read_parquet(spark, self.location, TOPIC_MESSAGES_SCHEMA)

    def stream(
        self,
        spark: SparkSession,
        starting_offsets: StartingOffsets,
        checkpoint: str,
        in_order: bool = False,
    ) -> DataFrame:
        """Stream the topic. For ``latest``, the first run saves each partition's end offset under ``checkpoint``.

        File order may differ from offset order. With ``in_order``, a backlog is therefore read as one micro-batch, and
        the job must split it into offset ranges.
        """
        messages_df = read_parquet_stream(
            spark,
            self.location,
            TOPIC_MESSAGES_SCHEMA,
            None if in_order else BYTES_PER_BATCH,
        )
        if starting_offsets == "earliest":
            return messages_df
        if starting_offsets != "latest":
            raise ValueError(f"unknown starting position: {starting_offsets!r}")
        offsets_table = VersionedTable(
            spark, f"{checkpoint}/start", "topic_partition bigint, end_offset bigint"
        )
        end_offsets_df = (
            self.read(spark)
            .groupBy("topic_partition")
            .agg(F.max("msg_offset").alias("end_offset"))
        )
        offsets_table.append(end_offsets_df, BatchId("first start"))
        is_new = F.col("end_offset").isNull() | (
            F.col("msg_offset") > F.col("end_offset")
        )
        return (
            messages_df.join(offsets_table.read(), "topic_partition", "left")
            .filter(is_new)
            .drop("end_offset")
        )

    def publish(self, values_df: DataFrame) -> int:
        """Append each row's ``value`` after the highest existing offset and return the message count."""
        spark = values_df.sparkSession
        make_directory(spark, self.location)
        next_offset = (
            self.read(spark).agg(F.zeroifnull(F.max("msg_offset") + 1)).first()[0]
        )
        records_df = values_df.select(
            F.spark_partition_id().cast("long").alias("topic_partition"),
            (F.monotonically_increasing_id() + next_offset).alias("msg_offset"),
            F.current_timestamp().alias("produced_at"),
            "value",
        )
        return write_parquet(records_df, self.location, mode="append")


Topic = KafkaTopic | ParquetTopic
