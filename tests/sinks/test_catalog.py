"""Tests for external catalog tables."""

import os

import pytest

from tests.support.compare import collect_sorted
from tests.support.tables import make_df
from tillbook.sinks.catalog import create_database, register_table, replace_table


def test_catalog_and_writer_resolve_relative_path_to_same_location(
    spark, tmp_path, table
):
    relative_dir = os.path.relpath(tmp_path / "a 100% relative folder")
    create_database(spark, table.database, relative_dir)
    for amount in (1, 2):
        replace_table(make_df("amount int", [(amount,)]), table, relative_dir)
        assert collect_sorted(table.read(spark)) == [(amount,)]


def test_existing_reader_keeps_snapshot_after_table_is_replaced(spark, tmp_path, table):
    replace_table(make_df("amount int", [(1,)]), table, str(tmp_path))
    snapshot_df = table.read(spark)
    replace_table(make_df("amount int", [(2,)]), table, str(tmp_path))
    assert [collect_sorted(df) for df in (snapshot_df, table.read(spark))] == [
        [(1,)],
        [(2,)],
    ]


def test_rejects_table_already_registered_at_different_location(spark, tmp_path, table):
    for path_variant in ("é 100%", "é 100%/"):
        register_table(spark, table, f"{tmp_path}/{path_variant}", "amount int")
    with pytest.raises(ValueError, match="is registered over"):
        register_table(spark, table, str(tmp_path / "other"), "amount int")
