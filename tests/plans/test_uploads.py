"""Tests for validating uploads and syncing the catalog with incoming files."""

from datetime import date

from tests.support.compare import collect_sorted
from tests.support.tables import make_df, write_files
from tillbook.plans import discovery
from tillbook.plans.uploads import ScreeningTables, screen_records
from tillbook.sinks.catalog import TableName
from tillbook.sinks.parquet import write_parquet


def test_casts_valid_records_and_quarantines_invalid_records(spark, tmp_path, table):
    # The invalid records are synthetic test data.
    invalid_lines = {
        "2,1,1.5": "field_count",
        '3,1,1.5,"2024-01-05': "field_count",
        "x,two,1.5,2024-01-05": "bad_id",
        "5,1.0,1.5,2024-01-05": "bad_quantity",
        "6,1,$1.50,2024-01-05": "bad_price",
        "7,1,1.5,2023-02-29": "bad_date",
    }
    csv_text = "\n".join(
        ["id,quantity,unit_price,sale_date", "1,-2,1.5,2024-01-05", *invalid_lines]
    )
    output_tables = ScreeningTables(
        str(tmp_path / "records"), table, TableName(table.database, "quarantine")
    )
    for _ in range(2):
        screen_records(
            spark, write_files(tmp_path / "raw", {"a.csv": csv_text}), output_tables
        )
        assert collect_sorted(
            table.read(spark), "line_no", "id", "quantity", "sale_date"
        ) == [(2, 1, -2, date(2024, 1, 5))]
        quarantined = collect_sorted(
            output_tables.quarantine.read(spark), "line_no", "line", "reason"
        )
        assert quarantined == [
            (line_no, *line_and_reason)
            for line_no, line_and_reason in enumerate(invalid_lines.items(), 3)
        ]


def test_header_columns_are_added_once_and_never_dropped(
    spark, tmp_path, table, caplog
):
    def sync_and_get_columns(files: dict[str, str]) -> list[str]:
        discovery.sync_catalog_columns(
            spark, write_files(tmp_path / "raw", files), table, str(tmp_path / "table")
        )
        return table.read(spark).columns

    assert sync_and_get_columns({"1.csv": "id,till_no\n1,2"}) == ["id", "till_no"]
    assert sync_and_get_columns({"2.csv": "channel,,id,ID"}) == [
        "id",
        "till_no",
        "channel",
        "ID_2",
    ]
    assert sync_and_get_columns({}) == ["id", "till_no", "channel", "ID_2"]
    assert "'till_no'" in caplog.text


def test_registers_all_columns_of_very_wide_header(spark, tmp_path, table):
    column_names = [f"c{i}" for i in range(10_001)]
    raw_dir = write_files(tmp_path / "raw", {"1.csv": ",".join(column_names)})
    history_df = discovery.sync_catalog_columns(
        spark, raw_dir, table, str(tmp_path / "table")
    )
    assert collect_sorted(history_df, "position", "column_name") == list(
        enumerate(column_names, 1)
    )
    assert table.read(spark).columns == column_names


def test_crawl_detects_schema_drift_and_new_partitions(spark, tmp_path, table):
    def write_and_crawl(schema: str, row: tuple, mode: str):
        write_parquet(make_df(schema, [row]), str(tmp_path), ["year"], mode)
        return discovery.crawl_parquet_folder(spark, str(tmp_path), table)

    assert write_and_crawl("sales double, year int", (1.0, 2023), "append") == (
        ["sales", "year"],
        [],
        [],
    )
    assert write_and_crawl("unit string, year int", ("m", 2024), "append") == (
        ["unit"],
        [],
        [],
    )
    assert collect_sorted(table.read(spark), "year", "sales", "unit") == [
        (2023, 1.0, None),
        (2024, None, "m"),
    ]
    assert write_and_crawl("unit string, year int", ("m", 2025), "overwrite") == (
        [],
        ["sales"],
        [],
    )
    assert collect_sorted(table.read(spark), "year", "sales", "unit") == [
        (2025, None, "m")
    ]
    assert write_and_crawl("unit double, year int", (1e6, 2026), "overwrite") == (
        [],
        ["sales"],
        ["unit"],
    )
    assert collect_sorted(table.read(spark), "year", "sales", "unit") == [
        (2026, None, 1e6)
    ]
