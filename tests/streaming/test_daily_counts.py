"""Tests for daily windowed counts and their finalization."""

from collections import Counter
from datetime import date

import pytest

from tests.support.compare import collect_sorted, run_sql
from tests.support.faults import InjectedFailure, stopping_at
from tests.support.tables import make_df, make_message
from tillbook.queries.shared_sql import MESSAGES_CTE
from tillbook.queries.streams import stream_windows_with_cutoff
from tillbook.schemas import TOPIC_MESSAGES_SCHEMA
from tillbook.sinks.versioned import BatchId
from tillbook.storage.folders import Journal
from tillbook.streaming.daily_counts import DailyCountsJob

FIRST_DAY = date(2025, 3, 1)


def batch(*records: tuple):
    return make_df(TOPIC_MESSAGES_SCHEMA, list(records))


def test_day_is_final_and_immutable_once_all_partition_watermarks_pass_it(
    spark, tmp_path
):
    job = DailyCountsJob(spark, str(tmp_path), grace_days=1)
    job.apply(
        batch(make_message(1), make_message(2, hours=48), make_message(1, partition=1)),
        BatchId("topic", 0),
    )
    assert collect_sorted(job.final_counts()) == []

    second_batch = batch(
        make_message(3),
        make_message(2, partition=1),
        make_message(3, hours=48, partition=1),
    )
    with stopping_at(Journal, "add", call=3), pytest.raises(InjectedFailure):
        job.apply(second_batch, BatchId("topic", 1))
    job.apply(second_batch, BatchId("topic", 1))
    assert collect_sorted(job.final_counts()) == [(FIRST_DAY, "toys", 3)]

    job.apply(batch(make_message(1, partition=2)), BatchId("topic", 2))
    assert collect_sorted(job.final_counts()) == [(FIRST_DAY, "toys", 3)]
    late_rows = collect_sorted(
        job.late_messages(), "topic_partition", "msg_offset", "value"
    )
    assert late_rows == [(0, 3, make_message(0)[-1]), (2, 1, make_message(0)[-1])]


def test_far_future_timestamp_does_not_finalize_any_day(spark, tmp_path):
    job = DailyCountsJob(spark, str(tmp_path))
    job.apply(
        batch(make_message(1, hours=24 * 365 * 500), make_message(2)), BatchId("topic")
    )
    assert (
        collect_sorted(job.read(), "messages", "late_messages", "is_final")
        == [(1, 0, False)] * 2
    )


@pytest.mark.parametrize("range_messages", [100, 12])
def test_outlier_timestamp_marks_no_messages_late_regardless_of_batch_boundaries(
    spark, tmp_path, range_messages
):
    in_order = [make_message(offset, hours=6 * offset) for offset in range(20)]
    with_outlier = [
        make_message(offset, hours, partition=1)
        for offset, hours in ((0, 0), (1, 24 * 200), (9, 1))
    ]
    job = DailyCountsJob(
        spark, str(tmp_path), idle_days=30, range_messages=range_messages
    )
    job.apply(batch(*in_order, *with_outlier), BatchId("topic"))
    assert job.read().groupBy().sum("messages", "late_messages").first() == (23, 0)


def test_counts_match_per_partition_reference_implementation(spark, awkward_dir):
    sql = f"WITH {MESSAGES_CTE} SELECT topic_partition, produced_at, category FROM messages ORDER BY msg_offset"
    watermarks = {}
    previous_days = {}
    on_time_counts = Counter()
    late_counts = Counter()
    for row in run_sql(sql, awkward_dir).to_pylist():
        day = date.fromordinal(
            date(1970, 1, 1).toordinal() + int(row["produced_at"].timestamp() // 86400)
        )
        partition = row["topic_partition"]
        is_plausible = (
            partition in previous_days and (day - previous_days[partition]).days <= 2
        )
        watermark = watermarks[partition] = max(
            day if is_plausible else date.min, watermarks.get(partition, date.min)
        )
        previous_days[partition] = day
        (late_counts if (watermark - day).days > 2 else on_time_counts)[
            day, row["category"]
        ] += 1
    min_watermark = min(watermarks.values())
    expected = {
        key: [on_time_counts[key], late_counts[key], (min_watermark - key[0]).days > 2]
        for key in on_time_counts + late_counts
    }
    actual = {
        (day, category): rest
        for day, category, *rest in collect_sorted(
            stream_windows_with_cutoff(spark, awkward_dir)
        )
    }
    assert late_counts and actual == expected
