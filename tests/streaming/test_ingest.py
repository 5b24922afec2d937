"""Tests for append-only streaming ingestion and compaction of its output."""

import json
import shutil
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException, StreamingQueryException

from tests.support.compare import assert_matches_sql, collect_sorted
from tests.support.faults import InjectedFailure, stopping_at
from tests.support.tables import BASE_TIME, make_df, make_message, write_files
from tillbook.plans.figures import backfill_from_topic, publish_figures
from tillbook.queries import messages, streams, streams_sql
from tillbook.schemas import FIGURES_SCHEMA, TOPIC_MESSAGES_SCHEMA
from tillbook.sinks.parquet import write_parquet
from tillbook.sources.tables import read_parquet
from tillbook.sources.topics import ParquetTopic
from tillbook.storage.folders import Journal
from tillbook.streaming import compaction, ingest
from tillbook.streaming.compaction import compact, read_compacted


class MessageJob:
    """Test harness for an ingest job, with its topic, output and checkpoint under one directory."""

    def __init__(self, spark, folder: Path):
        self.spark = spark
        self.topic = ParquetTopic(str(folder / "topic"))
        self.output = str(folder / "output")
        self.checkpoint = str(folder / "checkpoint")

    def send(self, *records: tuple) -> None:
        write_parquet(
            make_df(TOPIC_MESSAGES_SCHEMA, list(records)),
            self.topic.location,
            mode="append",
        )

    def stream(self):
        return self.topic.stream(self.spark, "earliest", self.checkpoint)

    def run(self, start: str = "earliest") -> list[float]:
        ingest.start_topic_ingest(
            self.spark, self.topic, start, self.output, self.checkpoint
        ).awaitTermination()
        return self.sales()

    def sales(self) -> list[float]:
        return [
            sales
            for (sales,) in collect_sorted(
                ingest.read_figures(self.spark, self.output), "sales"
            )
        ]

    def leave_an_unfinished_file(self) -> None:
        committed_file = next(Path(self.output).rglob("*.parquet"))
        shutil.copy(committed_file, committed_file.with_name("unfinished.parquet"))


@pytest.fixture
def job(spark, tmp_path) -> MessageJob:
    return MessageJob(spark, tmp_path)


def test_writes_messages_exactly_once_and_ignores_uncommitted_files(job):
    job.send(
        make_message(1, sales=1),
        make_message(2, year="2024"),
        make_message(3, sales=3, category=None),
    )
    assert job.run() == job.run() == [1, 3]
    job.leave_an_unfinished_file()
    job.send(make_message(4, sales=1))
    assert job.run() == [1, 1, 3]


def test_rejects_new_checkpoint_for_existing_output(job, tmp_path):
    job.send(make_message(1))
    job.run()
    with pytest.raises(ValueError, match="another checkpoint"):
        ingest.start_figures_ingest(job.stream(), job.output, str(tmp_path / "new"))


def test_latest_offset_skips_only_messages_present_at_first_start(job):
    job.send(make_message(1, sales=1))
    assert job.run("latest") == []
    job.send(make_message(2, sales=2), make_message(0, partition=1, sales=3))
    assert job.run("latest") == [2, 3]


def test_query_with_trigger_interval_runs_until_stopped(job):
    job.send(make_message(1, sales=1))
    query = ingest.start_figures_ingest(
        job.stream(), job.output, job.checkpoint, interval="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert job.sales() == [1]


def test_dead_letters_preserve_raw_bytes_and_restart_writes_no_duplicates(
    spark, job, tmp_path
):
    def start():
        return ingest.start_ingest_with_dead_letters(
            job.stream(), job.output, str(tmp_path / "dead"), job.checkpoint
        )

    # The invalid UTF-8 payload is synthetic test data.
    for records in (
        [make_message(1, sales=1), (0, 2, BASE_TIME, b"{\xff}")],
        [make_message(3, sales=3), (0, 4, BASE_TIME, None)],
    ):
        job.send(*records)
        with stopping_at(ingest, "write_batch", call=2), pytest.raises(
            StreamingQueryException
        ):
            start().awaitTermination()
        start().awaitTermination()
    assert job.sales() == [1, 3]
    dead_letters_df = read_parquet(spark, str(tmp_path / "dead"), ingest.DEAD_LETTERS)
    assert collect_sorted(dead_letters_df, "msg_offset", "value", "reason") == [
        (2, b"{\xff}", "not_an_object"),
        (4, None, "empty"),
    ]
    assert collect_sorted(
        compact(spark, job.output, str(tmp_path / "compacted")),
        "row_count",
        "files_after",
    ) == [(2, 1)]
    with pytest.raises(ValueError, match="commit log would hide"):
        job.run()


def test_dead_letter_ingest_rejects_output_whose_commit_log_would_hide_new_rows(
    job, tmp_path
):
    job.send(make_message(1))
    job.run()
    with pytest.raises(ValueError, match="without dead letters"):
        ingest.start_ingest_with_dead_letters(
            job.stream(), job.output, str(tmp_path / "dead"), job.checkpoint
        )


def test_backfill_does_not_overwrite_streaming_output(spark, job):
    job.send(make_message(1))
    job.run()
    with pytest.raises(ValueError, match="output of a stream"):
        backfill_from_topic(spark, job.topic, job.output)


def test_compaction_reads_only_committed_files_and_keeps_previous_version_on_failure(
    spark, job, tmp_path
):
    compacted_dir = str(tmp_path / "compacted")
    job.send(make_message(1))
    job.run()
    compact(spark, job.output, compacted_dir)
    job.send(make_message(2))
    job.run()
    job.leave_an_unfinished_file()
    with stopping_at(Journal, "add"), pytest.raises(InjectedFailure):
        compact(spark, job.output, compacted_dir)
    assert read_compacted(spark, compacted_dir).count() == 1
    assert collect_sorted(
        compact(spark, job.output, compacted_dir),
        "row_count",
        "files_before",
        "files_after",
    ) == [(2, 2, 1)]
    assert read_compacted(spark, compacted_dir).count() == 2


def test_compaction_rewrites_only_month_partitions_with_new_files(spark, job, tmp_path):
    compacted_dir = str(tmp_path / "compacted")
    rewritten_months = []
    for records in (
        [make_message(1, month=1), make_message(2, month=2)],
        [make_message(3, month=2)],
        [make_message(4, month=None)],
    ):
        job.send(*records)
        job.run()
        rewritten_months.append(
            collect_sorted(compact(spark, job.output, compacted_dir), "month")
        )
    assert rewritten_months == [[(1,), (2,)], [(2,)], []]
    assert collect_sorted(read_compacted(spark, compacted_dir), "month") == [
        (1,),
        (2,),
        (2,),
    ]


def test_compaction_does_not_publish_output_with_missing_rows(
    spark, job, tmp_path, monkeypatch
):
    job.send(make_message(1, sales=1), make_message(2, sales=2))
    job.run()
    monkeypatch.setattr(
        compaction,
        "join_lookup",
        lambda df, lookup_df, on: df.filter("sales = 1").join(lookup_df, on),
    )
    with pytest.raises(compaction.CompactionMismatchError):
        compact(spark, job.output, str(tmp_path / "compacted"))
    with pytest.raises(FileNotFoundError):
        read_compacted(spark, str(tmp_path / "compacted"))


def test_compaction_preserves_rows_and_writes_one_file_per_small_partition(
    spark, awkward_dir
):
    report_df = streams.stream_output_compaction(spark, awkward_dir)
    monthly_sql = streams_sql.STREAM_RESUME_AFTER_STOP
    sql = f"SELECT year, month, row_count, total_sales, 1::BIGINT AS files_after FROM ({monthly_sql})"
    assert_matches_sql(report_df.drop("files_before"), sql, awkward_dir)
    assert max(collect_sorted(report_df, "files_before")) == (3,)


def test_published_messages_deserialize_to_source_rows(spark, awkward_dir):
    published_df = messages.figures_publish_json(spark, awkward_dir)
    sql = "SELECT year, month, category, if(isfinite(sales), sales, NULL) AS sales, date FROM monthly_figures"
    assert_matches_sql(published_df.drop("value"), sql, awkward_dir)
    for row in published_df.toArrow().to_pylist():
        payload = row.pop("value")
        assert "\n" not in payload
        assert json.loads(payload) == {
            name: value for name, value in row.items() if value is not None
        }


def test_publisher_raises_on_write_failure(tmp_path):
    unwritable_path = write_files(tmp_path, {"file": ""}) + "/file/topic"
    with pytest.raises((Py4JJavaError, PySparkException)):
        publish_figures(
            make_df(FIGURES_SCHEMA, [("toys", 1.0, None, 2024, 1)]),
            ParquetTopic(unwritable_path),
        )
