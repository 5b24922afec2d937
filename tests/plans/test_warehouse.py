"""End-to-end tests for the sales pipeline, from CSV files on disk to dashboard exports."""

import csv
from datetime import date
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from tests.support.compare import collect_sorted
from tests.support.faults import InjectedFailure, stopping_at
from tests.support.tables import make_df, write_files
from tillbook.plans import warehouse as flow
from tillbook.schemas import MONTHLY_TOTALS_SCHEMA
from tillbook.sinks.catalog import register_table, list_superseded_load_dirs
from tillbook.sinks.parquet import write_parquet
from tillbook.sources.tables import read_parquet

OVERSIZED_TEXT = "é" * 33
HEADER = "id,product,category,quantity,unit_price,sale_date"
UPLOADS = {
    "first.csv": f"""{HEADER}
1,Kite,Toys,2,1.25,2024-01-05
2,"Soap, 7"" bar","Bath, Body",4,2.5,2024-02-01 09:00

{HEADER}
3,Kite,Toys,-1,1.25,someday
""",
    "new/second.csv": f"sale_date,unit_price,quantity,category\r\n2024-01-31,,3,Toys\r\n2024-01-31,1,1,{OVERSIZED_TEXT}\r\n",
    "only_a_header.csv": HEADER,
    "nothing.csv": "",
}


@pytest.fixture
def warehouse(tmp_path, table):
    return flow.Warehouse(
        str(tmp_path / "warehouse"),
        f"{table.database}_raw",
        f"{table.database}_analytics",
    )


@pytest.fixture
def processed(tmp_path) -> str:
    return str(tmp_path / "processed")


@pytest.fixture
def uploads(tmp_path) -> str:
    return write_files(tmp_path / "raw", UPLOADS)


def read_exported_rows(export_dir: Path) -> list[list[str]]:
    return [
        row
        for file in sorted(export_dir.glob("*.csv"))
        for row in csv.reader(file.read_text().splitlines())
    ]


def test_process_uploads_uses_per_file_headers_and_is_idempotent(
    spark, uploads, processed
):
    for _ in range(2):
        assert flow.process_uploads(spark, uploads, processed) == 4
        assert collect_sorted(
            read_parquet(spark, processed, MONTHLY_TOTALS_SCHEMA)
        ) == [
            ("Bath, Body", 4, 10.0, 1, 2024, 2),
            ("Toys", -1, -1.25, 1, None, None),
            ("Toys", 5, 2.5, 2, 2024, 1),
            (OVERSIZED_TEXT, 1, 1.0, 1, 2024, 1),
        ]


def test_pipeline_stops_on_stage_failure_and_completes_on_restart(
    spark, uploads, processed, warehouse
):
    with stopping_at(flow, "build_staging"), pytest.raises(InjectedFailure):
        flow.run_sales_flow(spark, uploads, processed, warehouse)
    assert warehouse.totals.exists(spark) and not warehouse.by_category.exists(spark)
    assert collect_sorted(
        flow.run_sales_flow(spark, uploads, processed, warehouse)
    ) == [
        ("by_category", 2, 8, 11.25),
        ("over_time", 3, 8, 11.25),
        ("processed", 4, 9, 12.25),
        ("records", 5, 9, 12.25),
        ("staging", 3, 8, 11.25),
        ("warehouse", 3, 8, 11.25),
    ]
    assert collect_sorted(warehouse.rejected.read(spark), "category", "reason") == [
        (OVERSIZED_TEXT, "category_too_long")
    ]
    monthly_revenue = collect_sorted(
        warehouse.over_time.read(spark), "sale_month", "total_revenue"
    )
    assert monthly_revenue == [
        (None, -1.25),
        (date(2024, 1, 1), 2.5),
        (date(2024, 2, 1), 10.0),
    ]


def test_reload_matches_columns_by_name_sorts_by_month_and_overwrites_table(
    spark, processed, warehouse
):
    for totals in (
        [("Old", 1, 1.0, 1, 2020, 1)],
        [("Toys", 7, 2.0, 3, 2024, month) for month in (3, 1, 2)],
    ):
        df = make_df(MONTHLY_TOTALS_SCHEMA, totals)
        write_parquet(df.select(*reversed(df.columns)), processed)
        flow.reload_warehouse(spark, processed, warehouse)
        flow.build_marts(spark, warehouse)
    assert warehouse.totals.read(spark).collect() == [
        ("Toys", 7, 2.0, 3, 2024, month) for month in (1, 2, 3)
    ]
    assert collect_sorted(warehouse.by_category.read(spark)) == [("Toys", 6.0, 21, 9)]


def test_failed_load_preserves_existing_data(spark, processed, warehouse):
    totals = [("Toys", 1, 1.0, 1, 2024, 1)]
    write_parquet(make_df(MONTHLY_TOTALS_SCHEMA, totals), processed)
    flow.reload_warehouse(spark, processed, warehouse)
    write_files(
        Path(processed), {"broken.parquet": "made up for the test, and not Parquet"}
    )
    with pytest.raises((Py4JJavaError, PySparkException), match="broken.parquet"):
        flow.reload_warehouse(spark, processed, warehouse)
    assert collect_sorted(warehouse.totals.read(spark)) == totals


def test_tiles_are_exported_in_display_order(spark, tmp_path, processed, table):
    totals = [
        (' Tea, "loose"', 1, 1.0, 1, 2024, 2),
        ("Toys", 1, 5.0, 1, None, None),
        (None, 1, None, 1, 2024, 1),
    ]
    write_parquet(make_df(MONTHLY_TOTALS_SCHEMA, totals), processed)
    register_table(spark, table, processed, MONTHLY_TOTALS_SCHEMA)
    flow.export_tiles(spark, table, str(tmp_path))
    over_time = read_exported_rows(tmp_path / "over_time")
    by_category = read_exported_rows(tmp_path / "by_category")
    assert over_time[1:] == [
        ["1", "2024-01-01", ""],
        ["2", "2024-02-01", "1.0"],
        ["3", "", "5.0"],
    ]
    assert by_category[1:] == [
        ["1", "Toys", "5.0"],
        ["2", ' Tea, "loose"', "1.0"],
        ["3", "", ""],
    ]


def test_empty_table_exports_header_only_tiles(spark, tmp_path, processed, table):
    register_table(spark, table, processed, MONTHLY_TOTALS_SCHEMA)
    flow.export_tiles(spark, table, str(tmp_path))
    assert read_exported_rows(tmp_path / "over_time") == [
        ["position", "sale_month", "total_revenue"]
    ]
    assert read_exported_rows(tmp_path / "by_category") == [
        ["position", "category", "total_revenue"]
    ]


def test_mart_views_reflect_staging_and_superseded_loads_are_listed(
    spark, tmp_path, table
):
    view_warehouse = flow.Warehouse(
        str(tmp_path / "warehouse"),
        table.database,
        f"{table.database}_marts",
        marts_as_views=True,
    )
    for quantity in (1, 2):
        write_parquet(
            make_df(MONTHLY_TOTALS_SCHEMA, [("Toys", quantity, 3.0, 1, 2024, 1)]),
            str(tmp_path / "processed"),
        )
        flow.reload_warehouse(spark, str(tmp_path / "processed"), view_warehouse)
        (flow.build_marts if quantity == 1 else flow.build_staging)(
            spark, view_warehouse
        )
        assert collect_sorted(view_warehouse.by_category.read(spark)) == [
            ("Toys", 3.0, quantity, 1)
        ]
    (superseded_dir,) = list_superseded_load_dirs(spark, view_warehouse.totals)
    assert collect_sorted(spark.read.parquet(superseded_dir), "total_quantity") == [
        (1,)
    ]
