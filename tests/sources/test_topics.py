"""Tests for topics and replays. Kafka needs a broker, so only the connector options and record mapping are checked."""

import pytest

from tests.support.compare import collect_sorted
from tests.support.tables import BASE_TIME, make_df
from tillbook.schemas import TOPIC_MESSAGES_SCHEMA
from tillbook.sources.topics import ParquetTopic, KafkaTopic, normalize_kafka_records


def test_kafka_options_subscribe_to_topic_and_limit_records_per_partition():
    options = KafkaTopic(
        "broker.example:9092", "figures", {"failOnDataLoss": "false"}
    ).source_options("latest")
    assert options == {
        "kafka.bootstrap.servers": "broker.example:9092",
        "subscribe": "figures",
        "startingOffsets": "latest",
        "maxRecordsPerPartition": "1000000",
        "failOnDataLoss": "false",
    }


def test_normalizes_kafka_records_to_topic_messages_schema():
    schema = (
        "key binary, value binary, partition int, offset bigint, timestamp timestamp"
    )
    kafka_df = make_df(schema, [(b"", b"v", 3, 7, BASE_TIME)])
    expected_df = make_df(TOPIC_MESSAGES_SCHEMA, [(3, 7, BASE_TIME, b"v")])
    assert normalize_kafka_records(kafka_df).dtypes == expected_df.dtypes
    assert collect_sorted(normalize_kafka_records(kafka_df)) == collect_sorted(
        expected_df
    )


def test_parquet_topic_appends_after_last_offset(spark, tmp_path):
    topic = ParquetTopic(str(tmp_path / "topic"))
    assert topic.publish(make_df("value binary", [(b"a",), (b"a",)])) == 2
    assert topic.publish(make_df("value binary", [(b"b",)])) == 1
    assert [
        value for _, value in collect_sorted(topic.read(spark), "msg_offset", "value")
    ] == [b"a", b"a", b"b"]
