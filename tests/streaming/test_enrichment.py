"""Tests for stream enrichment against the static figures table."""

import pytest

from tests.support.compare import collect_sorted
from tests.support.tables import make_df, make_message, write_files
from tillbook.schemas import (
    FIGURES_SCHEMA,
    MONTH_PARTITION_COLUMNS,
    SERIES_HIERARCHY_SCHEMA,
    TOPIC_MESSAGES_SCHEMA,
)
from tillbook.sinks.parquet import write_parquet
from tillbook.sinks.versioned import BatchId
from tillbook.sources.tables import read_parquet_stream
from tillbook.streaming.enrichment import FigureEnrichmentJob


def write_figure(base_dir, sales: float) -> None:
    write_parquet(
        make_df(FIGURES_SCHEMA, [("toys", sales, None, 2023, 1)]),
        str(base_dir / "figures"),
        MONTH_PARTITION_COLUMNS,
    )


@pytest.fixture
def job(spark, tmp_path) -> FigureEnrichmentJob:
    write_figure(tmp_path, 1000.0)
    write_parquet(
        make_df(SERIES_HIERARCHY_SCHEMA, [("toys", "goods")]), str(tmp_path / "tree")
    )
    return FigureEnrichmentJob(
        spark, *(str(tmp_path / name) for name in ("output", "figures", "tree"))
    )


def test_enrichment_resumes_from_checkpoint(spark, tmp_path, job):
    topic = str(tmp_path / "topic")
    checkpoint = str(tmp_path / "checkpoint")
    for message in (make_message(1), make_message(2, category=None)):
        write_parquet(make_df(TOPIC_MESSAGES_SCHEMA, [message]), topic, mode="append")
        job.start(
            read_parquet_stream(spark, topic, TOPIC_MESSAGES_SCHEMA), checkpoint
        ).awaitTermination()
    enriched = collect_sorted(
        job.read(), "msg_offset", "parent_category", "yoy_growth_pct"
    )
    assert enriched == [(1, "goods", 100), (2, None, None)]


def test_batch_replay_is_idempotent_and_next_batch_reads_rebuilt_table(tmp_path, job):
    for _ in range(2):
        job.apply(
            make_df(TOPIC_MESSAGES_SCHEMA, [make_message(1)]), BatchId("topic", 0)
        )
    write_figure(tmp_path, 500.0)
    job.apply(make_df(TOPIC_MESSAGES_SCHEMA, [make_message(2)]), BatchId("topic", 1))
    assert collect_sorted(job.read(), "msg_offset", "prior_year_sales") == [
        (1, 1000),
        (2, 500),
    ]


def test_prunes_month_partitions_not_needed_by_batch(tmp_path, job):
    write_files(
        tmp_path / "figures",
        {"year=2022/month=1/broken.parquet": "made up for the test, and not Parquet"},
    )
    job.apply(make_df(TOPIC_MESSAGES_SCHEMA, [make_message(1)]), BatchId("topic"))
    assert collect_sorted(job.read(), "prior_year_sales") == [(1000,)]
