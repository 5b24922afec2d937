"""Batch jobs that read the full ``topic_messages`` topic or publish to a topic.

:mod:`tillbook.operators.messages` defines which messages are valid. When a series and month has multiple messages, the
one with the latest producer timestamp is used.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators import messages
from tillbook.plans.figures import backfill_from_topic, publish_figures
from tillbook.queries.workspace import Workspace
from tillbook.schemas import FIGURES_SCHEMA, MESSAGE_FIELD_TYPES
from tillbook.sources.tables import read_parquet, read_table, get_table_location
from tillbook.sources.topics import ParquetTopic


def json_parse_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the topic in one batch and return the valid messages with their partition and offset.

    These are the same rows that the streaming job appends. Use them to trace a figure back to its source message.
    """
    return messages.parse_valid_messages(_read_messages(spark, data_dir)).select(
        "topic_partition", "msg_offset", *MESSAGE_FIELD_TYPES
    )


def figures_publish_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every row of ``monthly_figures`` as a JSON message and return the messages as a consumer decodes them.

    The result has the published ``value`` and its five decoded fields, which match the stored row. The exception is NaN
    and infinite sales, which JSON cannot represent and which decode as null.
    """
    topic = ParquetTopic(Workspace(spark).folder("topic"))
    publish_figures(read_table(spark, data_dir, "monthly_figures"), topic)
    return messages.decode(topic.read(spark)).select(
        F.col("value").cast("string"), *MESSAGE_FIELD_TYPES
    )


def topic_replay_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a curated table by replaying all retained messages, for use when the streaming output is unreliable.

    Unlike the streaming job, this applies the curation bounds and keeps only the latest in-range message for each
    series and month.
    """
    folder = Workspace(spark).folder("backfill")
    backfill_from_topic(
        spark, ParquetTopic(get_table_location(data_dir, "topic_messages")), folder
    )
    return read_parquet(spark, folder, FIGURES_SCHEMA)


def topic_field_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fields observed in the messages, to detect producer schema drift.

    Returns one row per top-level ``field_name`` and ``json_type``, with its message count, when it was first and last
    seen, and whether the field is ``declared`` in the schema.
    """
    return messages.discover_fields(_read_messages(spark, data_dir))


def batch_stream_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the latest streamed figure for each series and month with ``monthly_figures``.

    ``status`` is ``agree`` if the difference is within the tolerance for rounding to whole millions, ``differ`` if it
    is larger, and ``stream_only`` if there is no stored figure.
    """
    return messages.reconcile_with_stored(
        _read_messages(spark, data_dir), read_table(spark, data_dir, "monthly_figures")
    )


def figures_with_live_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current figures by overlaying the latest message for each series and month on the stored history.

    ``origin`` is ``stream`` or ``stored``, depending on the row's source. Rows from both sources must have a valid
    month within the published year range and positive sales.
    """
    return messages.overlay_streamed_figures(
        read_table(spark, data_dir, "monthly_figures"), _read_messages(spark, data_dir)
    )


def _read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "topic_messages")
