"""Tests for versioned tables that support upserts."""

import pytest
from pyspark.sql import functions as F

from tests.support.compare import collect_sorted
from tests.support.faults import InjectedFailure, stopping_at
from tests.support.tables import make_df
from tillbook.operators.lookups import BROADCAST_BYTES_KEY
from tillbook.session import using_settings
from tillbook.sinks import versioned
from tillbook.sinks.versioned import BatchId, VersionedTable
from tillbook.storage.folders import Journal

SCHEMA = "key bigint, amount bigint"


def add_up(rows):
    return rows.groupBy("key").agg(F.sum("amount").alias("amount"))


@pytest.fixture
def open_table(spark, tmp_path):
    return lambda: VersionedTable(spark, str(tmp_path), SCHEMA, F.col("key"), buckets=4)


def test_merge_rewrites_only_affected_buckets(open_table):
    table = open_table()
    table.merge(make_df(SCHEMA, [(None, 1), (1, 1), (-2, 1)]), add_up)
    untouched_dirs = table.current_folders([0, 2])
    table.merge(make_df(SCHEMA, [(1, 10), (3, 10)]), add_up)
    assert collect_sorted(table.read()) == [(None, 1), (-2, 1), (1, 11), (3, 10)]
    assert table.current_folders([0, 2]) == untouched_dirs
    assert table.last_written_buckets() == [1, 3]


@pytest.mark.parametrize(
    ("broadcast_bytes", "combined_keys"), [("1000", {None, 4}), ("0", {None, 4, 8})]
)
def test_keyed_merge_skips_unmatched_rows_when_keys_can_be_broadcast(
    spark, open_table, broadcast_bytes, combined_keys
):
    def assert_keys_and_sum(rows):
        assert {key for (key,) in collect_sorted(rows, "key")} == combined_keys
        return add_up(rows)

    table = open_table()
    table.append(make_df(SCHEMA, [(None, 1), (4, 1), (8, 1)]))
    with using_settings(spark, {BROADCAST_BYTES_KEY: broadcast_bytes}):
        table.merge(
            make_df("key int, amount int", [(None, 10), (4, 10)]),
            assert_keys_and_sum,
            on=["key"],
        )
    assert collect_sorted(table.read()) == [(None, 11), (4, 11), (8, 1)]


def test_concurrent_write_conflict_fails_without_data_loss(open_table, monkeypatch):
    slow_writer = open_table()
    original_write = slow_writer._write

    def write_after_concurrent_commit(*args):
        open_table().merge(make_df(SCHEMA, [(1, 1)]), add_up)
        return original_write(*args)

    monkeypatch.setattr(slow_writer, "_write", write_after_concurrent_commit)
    with pytest.raises(FileExistsError):
        slow_writer.merge(make_df(SCHEMA, [(1, 10)]), add_up)
    assert collect_sorted(open_table().read()) == [(1, 1)]


def test_batch_is_applied_exactly_once_across_restarts(open_table):
    for batch_id in (
        BatchId("a", 0),
        BatchId("a", 0),
        BatchId("a", 1),
        BatchId("a", 0),
        BatchId("b", 0),
    ):
        open_table().merge(make_df(SCHEMA, [(1, 1)]), add_up, batch_id)
    assert collect_sorted(open_table().read()) == [(1, 3)]


def test_uncommitted_merge_is_not_visible_and_can_be_retried(open_table):
    open_table().append(make_df(SCHEMA, [(1, 1)]))
    with stopping_at(Journal, "add"), pytest.raises(InjectedFailure):
        open_table().merge(make_df(SCHEMA, [(1, 10)]), add_up, BatchId("a"))
    assert collect_sorted(open_table().read()) == [(1, 1)]
    open_table().merge(make_df(SCHEMA, [(1, 10)]), add_up, BatchId("a"))
    assert collect_sorted(open_table().read()) == [(1, 11)]


def test_rejects_bucket_count_change(spark, open_table, tmp_path):
    open_table().append(make_df(SCHEMA, [(5, 1)]))
    with pytest.raises(ValueError, match="written with 4 buckets"):
        VersionedTable(spark, str(tmp_path), SCHEMA, F.col("key"), buckets=8)


def test_repeated_appends_are_compacted_into_one_directory(open_table, monkeypatch):
    monkeypatch.setattr(versioned, "_MAX_PARTS", 2)
    table = open_table()
    for amount in range(3):
        table.append(make_df(SCHEMA, [(1, amount)]))
    assert len(table.current_folders()) == 1
    assert collect_sorted(table.read()) == [(1, 0), (1, 1), (1, 2)]


def test_cleanup_removes_old_versions_from_current_run_only(
    open_table, tmp_path, monkeypatch
):
    monkeypatch.setattr(versioned, "_KEPT_VERSIONS", 1)
    open_table().overwrite(make_df(SCHEMA, [(1, 0)]))
    table = open_table()
    snapshots = [table.read()]
    for amount in (1, 2, 3):
        table.overwrite(make_df(SCHEMA, [(1, amount)]))
        snapshots.append(table.read())
    assert len(list(tmp_path.glob("rows-*"))) == 3
    assert [collect_sorted(snapshots[version]) for version in (0, 2, 3)] == [
        [(1, 0)],
        [(1, 2)],
        [(1, 3)],
    ]


def test_view_exposes_only_current_rows_and_superseded_versions_are_listed(
    spark, open_table, tmp_path, table
):
    open_table().show_as_view(table)
    assert collect_sorted(table.read(spark)) == []
    for rows in ([(1, 1)], [(1, 1), (2, 1)], [(1, 1)]):
        open_table().merge(make_df(SCHEMA, rows), add_up)
    open_table().show_as_view(table)
    assert collect_sorted(table.read(spark)) == [(1, 3), (2, 1)]
    (superseded_dir,) = versioned.list_superseded_version_dirs(spark, str(tmp_path))
    assert collect_sorted(spark.read.parquet(superseded_dir), "key", "amount") == [
        (1, 1)
    ]
