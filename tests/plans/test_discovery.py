"""Tests for crawling a directory of Parquet files with conflicting column types."""

import pytest

from tests.support.compare import collect_sorted
from tests.support.tables import list_parquet_files
from tillbook.plans.discovery import crawl_parquet_folder


def append_parquet_file(spark, output_dir, value: int, data_type: str) -> None:
    df = spark.sql(f"SELECT CAST({value} AS {data_type}) AS units, {value} AS batch")
    df.write.parquet(str(output_dir), mode="append", partitionBy="batch")


@pytest.mark.parametrize(
    ("old", "new", "wider"),
    [
        ("int", "double", "double"),
        ("bigint", "smallint", "bigint"),
        ("int", "float", "double"),
    ],
)
def test_crawl_widens_column_type_to_read_old_and_new_files(
    spark, tmp_path, table, old, new, wider
):
    append_parquet_file(spark, tmp_path, 1, old)
    crawl_parquet_folder(spark, str(tmp_path), table)
    append_parquet_file(spark, tmp_path, 2, new)
    append_parquet_file(spark, tmp_path / "_unfinished", 3, "string")
    files_before = list_parquet_files(tmp_path)

    assert crawl_parquet_folder(spark, str(tmp_path), table) == (
        [],
        [],
        [] if wider == old else ["units"],
    )
    assert table.read(spark).dtypes == [("units", wider), ("batch", "int")]
    assert collect_sorted(table.read(spark)) == [(1, 1), (2, 2)]
    assert collect_sorted(table.read(spark).filter("units < 2")) == [(1, 1)]
    assert crawl_parquet_folder(spark, str(tmp_path), table) == ([], [], [])
    assert list_parquet_files(tmp_path) == files_before


def test_crawl_rejects_incompatible_types_and_leaves_table_unchanged(
    spark, tmp_path, table
):
    append_parquet_file(spark, tmp_path, 1, "int")
    crawl_parquet_folder(spark, str(tmp_path), table)
    append_parquet_file(spark, tmp_path, 2, "string")
    with pytest.raises(ValueError, match="'units', which is stored as int and string"):
        crawl_parquet_folder(spark, str(tmp_path), table)
    assert collect_sorted(table.read(spark)) == [(1, 1)]
