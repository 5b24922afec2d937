"""Tests for writing plain Parquet directories and registering them as catalog tables."""

import pytest
from pyspark.sql import functions as F

from tests.support.compare import collect_sorted
from tests.support.faults import InjectedFailure, stopping_at
from tests.support.tables import make_df, list_parquet_files
from tillbook.session import using_settings
from tillbook.sinks import parquet
from tillbook.sinks.catalog import register_table
from tillbook.sinks.parquet import (
    finish_replacement,
    overwrite_partitions,
    write_parquet,
)
from tillbook.sources.tables import read_parquet

SCHEMA = "amount int, month int"


@pytest.fixture
def folder(tmp_path) -> str:
    table_dir = str(tmp_path / "it's $table")
    assert (
        write_parquet(
            make_df(SCHEMA, [(1, 1), (1, 2), (1, None)]), table_dir, ["month"]
        )
        == 3
    )
    return table_dir


def test_overwrite_replaces_all_partitions_even_in_dynamic_overwrite_mode(
    spark, folder
):
    with using_settings(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        write_parquet(make_df(SCHEMA, [(9, 2)]), folder, ["month"])
    assert collect_sorted(read_parquet(spark, folder, SCHEMA)) == [(9, 2)]


def test_partition_overwrite_preserves_files_in_other_partitions(spark, folder):
    untouched_files = {
        file for file in list_parquet_files(folder) if not file.startswith("month=2/")
    }
    assert overwrite_partitions(make_df(SCHEMA, [(9, 2)]), folder, ["month"]) == 1
    assert collect_sorted(read_parquet(spark, folder, SCHEMA)) == [
        (1, None),
        (1, 1),
        (9, 2),
    ]
    assert (
        untouched_files < list_parquet_files(folder)
        and len(list_parquet_files(folder)) == 3
    )


def test_interrupted_partition_overwrite_blocks_next_overwrite_until_recovered(
    spark, folder
):
    with stopping_at(parquet, "_write"), pytest.raises(InjectedFailure):
        overwrite_partitions(make_df(SCHEMA, [(9, 2)]), folder, ["month"])
    with pytest.raises(RuntimeError, match="unfinished"):
        overwrite_partitions(make_df(SCHEMA, [(8, 1)]), folder, ["month"])
    assert [finish_replacement(spark, folder) for _ in range(2)] == [1, 0]
    assert collect_sorted(read_parquet(spark, folder, SCHEMA)) == [
        (1, None),
        (1, 1),
        (9, 2),
    ]


def test_splits_skewed_partition_and_writes_one_file_per_small_partition(
    spark, tmp_path
):
    skewed_df = spark.range(0, 300_000, 1, 8).select(
        F.xxhash64("id"), F.least(F.col("id"), F.lit(3)).alias("month")
    )
    with using_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "500k"}
    ):
        write_parquet(skewed_df.toDF("amount", "month"), str(tmp_path), ["month"])
    file_counts = [
        len(list_parquet_files(tmp_path / f"month={month}")) for month in range(4)
    ]
    assert file_counts[:3] == [1, 1, 1] and file_counts[3] > 3


def test_reregistering_table_syncs_added_and_removed_partitions(spark, folder, table):
    register_table(spark, table, folder, SCHEMA, ["month"])
    assert collect_sorted(table.read(spark)) == [(1, None), (1, 1), (1, 2)]
    write_parquet(make_df(SCHEMA, [(9, 2), (9, 3)]), folder, ["month"])
    register_table(spark, table, folder, SCHEMA, ["month"])
    assert collect_sorted(table.read(spark)) == [(9, 2), (9, 3)]
    assert collect_sorted(spark.sql(f"SHOW PARTITIONS {table}")) == [
        ("month=2",),
        ("month=3",),
    ]
