"""Stateful streaming jobs must match their batch results regardless of micro-batch boundaries or failure points."""

import pytest

from tests.support.compare import assert_matches_sql, plans_run, collect_sorted
from tests.support.faults import InjectedFailure, stopping_at
from tests.support.tables import BASE_TIME, make_df, make_message, sale
from tillbook.queries import streams_sql as sql
from tillbook.schemas import SALE_TRANSACTIONS, TOPIC_MESSAGES_SCHEMA
from tillbook.sinks.versioned import BatchId
from tillbook.sources.tables import read_table
from tillbook.storage.folders import Journal
from tillbook.streaming.ingest import FigureDeduplicationJob
from tillbook.streaming.monitors import LatenessJob, ProducerSessionsJob
from tillbook.streaming.ordered import OutOfOrderError
from tillbook.streaming.revisions import LiveTotalsJob, RevisionAlertsJob


def test_processes_backlog_in_offset_ranges_and_rejects_out_of_order_batch(
    spark, tmp_path, awkward_dir
):
    messages_df = read_table(spark, awkward_dir, "topic_messages")
    job = LatenessJob(spark, str(tmp_path), range_messages=messages_df.count() // 3 + 1)
    with stopping_at(Journal, "add", call=2), pytest.raises(InjectedFailure):
        job.apply(messages_df, BatchId("topic", 0))
    job.apply(messages_df, BatchId("topic", 0))
    assert len(list(tmp_path.glob("_versions/*.json"))) == 3
    with pytest.raises(OutOfOrderError):
        job.apply(messages_df.limit(1), BatchId("topic", 1))
    assert_matches_sql(job.read(), sql.STREAM_LATENESS, awkward_dir)


def test_late_message_can_retract_alert(spark, tmp_path):
    job = RevisionAlertsJob(spark, str(tmp_path))
    job.apply(
        make_df(
            TOPIC_MESSAGES_SCHEMA,
            [make_message(1, sales=100), make_message(2, hours=48, sales=108)],
        ),
        BatchId("topic", 0),
    )
    assert collect_sorted(job.read(), "sales", "previous_sales") == [(108, 100)]
    job.apply(
        make_df(TOPIC_MESSAGES_SCHEMA, [make_message(3, hours=24, sales=104)]),
        BatchId("topic", 1),
    )
    assert collect_sorted(job.read()) == []


def test_late_message_can_merge_two_sessions(spark, tmp_path):
    job = ProducerSessionsJob(spark, str(tmp_path))
    job.apply(
        make_df(TOPIC_MESSAGES_SCHEMA, [make_message(1), make_message(2, hours=1)]),
        BatchId("topic", 0),
    )
    assert collect_sorted(job.read(), "messages") == [(1,), (1,)]
    job.apply(
        make_df(TOPIC_MESSAGES_SCHEMA, [make_message(3, hours=0.5)]),
        BatchId("topic", 1),
    )
    assert collect_sorted(job.read(), "messages") == [(3,)]


def test_correction_retracts_sale_with_nan_price(spark, tmp_path):
    job = LiveTotalsJob(spark, str(tmp_path))
    job.apply(
        make_df(
            SALE_TRANSACTIONS,
            [(1, "Kite", "Tea", 1, float("nan"), "2024-01-05", BASE_TIME)],
        ),
        BatchId("uploads", 0),
    )
    job.apply(
        make_df(
            SALE_TRANSACTIONS, [(1, "Kite", "Toys", 2, 1.5, "2024-01-05", BASE_TIME)]
        ),
        BatchId("uploads", 1),
    )
    assert collect_sorted(job.read()) == [("Toys", 2, 3.0, 1, 2024, 1)]


def test_first_sales_batch_skips_stored_bucket_lookup(spark, tmp_path):
    job = LiveTotalsJob(spark, str(tmp_path))
    with plans_run(spark) as plans:
        job.apply(
            make_df(
                SALE_TRANSACTIONS, [sale(2.0, id=sale_id) for sale_id in range(100)]
            ),
            BatchId("uploads", 0),
        )
    assert sum("InMemoryTableScan" in plan for plan in plans) == 4
    assert collect_sorted(job.read()) == [("Toys", 100, 200, 100, 2024, 1)]


def test_deduplicates_sales_by_id_and_keeps_null_ids_across_empty_batches(
    spark, tmp_path
):
    job = LiveTotalsJob(spark, str(tmp_path))
    null_id_sale = sale(None, None, id=None, category=None)
    batches = [
        [],
        [null_id_sale, null_id_sale],
        [sale(2.0), sale(2.0), sale(5.0, id=2)],
        [],
        [sale(3.0)],
    ]
    for batch_number, sales in enumerate(batches):
        job.apply(make_df(SALE_TRANSACTIONS, sales), BatchId("uploads", batch_number))
    assert collect_sorted(job.read()) == [
        (None, 2, None, 2, None, None),
        ("Toys", 2, 8, 2, 2024, 1),
    ]
