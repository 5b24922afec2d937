"""Tests for curating text files on disk and maintaining the curated table."""

from datetime import date
from pathlib import Path

import pytest

from tests.support.compare import plans_run, collect_sorted
from tests.support.faults import InjectedFailure, stopping_at
from tests.support.tables import (
    downloads,
    make_df,
    list_parquet_files,
    write_files,
    make_year_line,
)
from tillbook.operators.lookups import BROADCAST_BYTES_KEY
from tillbook.operators.views import VIEWS
from tillbook.plans import curation
from tillbook.plans.figures import export_wide_text, restate_year
from tillbook.schemas import FIGURES_SCHEMA, MONTH_PARTITION_COLUMNS
from tillbook.session import using_settings
from tillbook.sinks import parquet
from tillbook.sinks.catalog import TableName
from tillbook.sources.tables import read_parquet

RELEASES = {
    "ingest_date=2026-01-15/toys.csv": "Toy sales\n"
    + make_year_line(2024, 2001, 2002, rest="(NA)"),
    "ingest_date=2026-02-15/toys.txt": make_year_line(2024, 3001, rest="(NA)"),
}


@pytest.fixture
def curated(tmp_path) -> str:
    return str(tmp_path / "curated")


def stored(spark, path: str) -> list[tuple]:
    return collect_sorted(
        read_parquet(spark, path, FIGURES_SCHEMA), "year", "month", "category", "sales"
    )


def write_figures(path: str, rows: list[tuple]) -> None:
    figures_df = make_df(
        FIGURES_SCHEMA,
        [(category, sales, None, year, month) for year, month, category, sales in rows],
    )
    parquet.write_parquet(figures_df, path, MONTH_PARTITION_COLUMNS)


def test_curate_partitions_by_month_registers_table_and_returns_row_count(
    spark, tmp_path, curated, table
):
    assert (
        curation.curate(spark, write_files(tmp_path / "raw", RELEASES), curated, table)
        == 2
    )
    assert collect_sorted(table.read(spark)) == [
        ("toys", 2002, "2024-02-01", 2024, 2),
        ("toys", 3001, "2024-01-01", 2024, 1),
    ]
    layout = sorted(
        (str(Path(file).parent), file.endswith(".snappy.parquet"))
        for file in list_parquet_files(curated)
    )
    assert layout == [("year=2024/month=1", True), ("year=2024/month=2", True)]


@pytest.mark.parametrize(
    "files", [{}, {"ingest_date=2026-01-15/toys.csv": make_year_line(2024, rest=0.98)}]
)
def test_curate_preserves_existing_output_when_no_values_are_valid(
    spark, tmp_path, curated, table, files
):
    write_figures(curated, [(2020, 1, "old", 1.0)])
    files_before = list_parquet_files(curated)
    assert (
        curation.curate(spark, write_files(tmp_path / "raw", files), curated, table)
        == 0
    )
    assert list_parquet_files(curated) == files_before


def test_merge_of_one_release_rewrites_only_affected_partitions_and_recovers_from_failure(
    spark, tmp_path, curated
):
    unchanged_rows = [
        (None, None, "toys", 1.0),
        (2024, 1, None, 1.0),
        (2024, 1, None, 1.0),
        (2024, 2, "toys", 1.0),
    ]
    write_figures(
        curated, [*unchanged_rows, (2024, 1, "toys", 1.0), (2024, 1, "toys", 2.0)]
    )
    untouched_files = {
        file for file in list_parquet_files(curated) if "month=1/" not in file
    }
    raw_dir = write_files(tmp_path / "raw", RELEASES)
    with stopping_at(parquet, "_write"), pytest.raises(InjectedFailure):
        curation.merge_release(spark, raw_dir, date(2026, 2, 15), curated)
    for _ in range(2):
        assert curation.merge_release(spark, raw_dir, date(2026, 2, 15), curated) == 3
        assert stored(spark, curated) == [
            *unchanged_rows[:3],
            (2024, 1, "toys", 3001),
            unchanged_rows[3],
        ]
    assert untouched_files < list_parquet_files(curated)


def test_merge_preserves_partitions_with_out_of_range_months(spark, tmp_path, curated):
    write_figures(curated, [(2023, 13, "toys", 1.0), (2025, 0, "toys", 1.0)])
    files_before = list_parquet_files(curated)
    raw_dir = write_files(
        tmp_path / "raw", {"ingest_date=2026-01-15/toys.csv": make_year_line(2024)}
    )
    assert curation.merge_release(spark, raw_dir, date(2026, 1, 15), curated) == 12
    assert (
        files_before < list_parquet_files(curated)
        and len(list_parquet_files(curated)) == 14
    )


def cells(*rows: tuple):
    return make_df("year int, month int, category string, sales double", list(rows))


def test_upsert_avoids_extra_scan_for_affected_months_and_join_to_empty_table(
    spark, curated
):
    with plans_run(spark) as insert_plans:
        assert (
            curation.upsert_figures(
                cells((2024, 1, "toys", 1.0), (2024, 2, "toys", 2.0)), curated
            )
            == 2
        )
    with plans_run(spark) as update_plans:
        assert curation.upsert_figures(cells((2024, 2, "toys", 3.0)), curated) == 1
    assert len(insert_plans) == 2 and not any("Join" in plan for plan in insert_plans)
    assert len(update_plans) == 3 and all(
        "InsertIntoHadoopFsRelationCommand" in plan for plan in update_plans
    )
    assert stored(spark, curated) == [(2024, 1, "toys", 1), (2024, 2, "toys", 3)]


@pytest.mark.parametrize("broadcast_bytes", ["1000", "0"])
def test_upsert_keeps_source_duplicates_and_never_replaces_null_category_rows(
    spark, curated, broadcast_bytes
):
    null_category_row = (2024, 1, None, 1.0)
    toys_row = (2024, 1, "toys", 2.0)
    with using_settings(spark, {BROADCAST_BYTES_KEY: broadcast_bytes}):
        assert [
            curation.upsert_figures(
                cells(null_category_row, toys_row, toys_row), curated
            )
            for _ in range(2)
        ] == [3, 4]
    assert stored(spark, curated) == [
        null_category_row,
        null_category_row,
        toys_row,
        toys_row,
    ]


def test_upsert_with_empty_input_writes_no_data_files(curated):
    assert curation.upsert_figures(cells(), curated) == 0
    assert list_parquet_files(curated) == set()
    assert curation.upsert_figures(cells((2024, 1, "toys", 1.0)), curated) == 1
    files_before = list_parquet_files(curated)
    assert curation.upsert_figures(cells(), curated) == 0
    assert list_parquet_files(curated) == files_before


def test_daily_run_retains_series_with_hidden_file_names_missing_from_later_batch(
    spark, tmp_path, curated, table
):
    body = make_year_line(2024, 2500, rest=0)
    lake_dir = str(tmp_path / "lake")
    for day, names in ((1, [".x", "_total", "toys"]), (2, ["toys"])):
        curation.daily_run(
            downloads(*((day, name, 200, body) for name in names)),
            lake_dir,
            curated,
            table,
        )
    assert stored(spark, curated) == [
        (2024, 1, name, 2500) for name in (".x", "_total", "toys")
    ]


def test_cell_validation_is_consistent_with_curation(spark, tmp_path, curated, table):
    line = make_year_line(2024).replace(" ", "\r", 3)
    raw_dir = write_files(
        tmp_path / "raw",
        {f"ingest_date=2026-01-15/{name}.csv": line for name in ("toys", "_total")},
    )
    verdicts_df = curation.store_cell_verdicts(spark, raw_dir, str(tmp_path / "cells"))
    assert (
        collect_sorted(verdicts_df, "verdict")
        == [("ok",)] * curation.curate(spark, raw_dir, curated, table)
        == [("ok",)] * 24
    )


def test_cells_are_written_to_verdict_partitions_without_sorting(spark, tmp_path):
    archive_path = str(tmp_path / "lines.parquet")
    output_dir = str(tmp_path / "cells")
    lines = [("raw/ingest_date=2026-01-15/toys.csv", 1, "2024 n/a 5 1e9 2000 n/a")]
    spark.createDataFrame(
        lines, "file_path string, line_no bigint, line string"
    ).write.parquet(archive_path)
    verdicts_df = curation.store_cell_verdicts(spark, archive_path, output_dir)
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    plan = (
        spark._jsparkSession.sharedState()
        .statusStore()
        .executionsList()
        .last()
        .physicalPlanDescription()
    )
    assert "InsertIntoHadoopFsRelationCommand" in plan and "Sort" not in plan
    expected = ["not_a_number", "too_small", "too_large", "short_year", "not_a_number"]
    assert collect_sorted(verdicts_df, "month", "verdict") == list(
        enumerate(expected, 1)
    )


def test_daily_run_tolerates_failed_downloads_and_is_idempotent(
    spark, tmp_path, curated, table
):
    body = "\n".join(
        [make_year_line(2023, 2000, rest=0), make_year_line(2024, 2500, rest=0)]
    )
    attempts = downloads(
        (1, "toys", 200, body), (1, "_total", 200, body), (1, "tea", 404, "Not found")
    )
    for _ in range(2):
        assert (
            curation.daily_run(
                attempts, str(tmp_path / "lake"), curated, table
            ).failures
            == 1
        )
        view_dfs = {view: TableName(table.database, view).read(spark) for view in VIEWS}
        assert [df.count() for df in view_dfs.values()] == [4, 4, 4]
    growth_df = view_dfs["retail_sales_yoy_growth"].filter("year = 2024")
    assert collect_sorted(growth_df, "category", "yoy_growth_pct") == [
        ("_total", 25),
        ("toys", 25),
    ]


def test_daily_run_keeps_earlier_files_and_drops_stale_rows_of_overwritten_file(
    spark, tmp_path, curated, table
):
    two_year_body = "\n".join(
        make_year_line(year, 2000, rest=0) for year in (2023, 2024)
    )
    initial_attempts = downloads(
        (1, "toys", 200, two_year_body),
        (1, "tea", 200, make_year_line(2024, 4000, rest=0)),
    )
    for attempts in (
        initial_attempts,
        downloads((1, "toys", 200, make_year_line(2024, 2500, rest=0))),
    ):
        curation.daily_run(attempts, str(tmp_path / "lake"), curated, table)
    assert stored(spark, curated) == [(2024, 1, "tea", 4000), (2024, 1, "toys", 2500)]


def test_restate_year_overwrites_only_partitions_with_valid_rows(spark, curated):
    unchanged_rows = [(2023, 1, "toys", 2000.0), (2024, 2, "toys", 5.0)]
    write_figures(
        curated,
        [
            *unchanged_rows,
            (2024, 1, "toys", 2000.0),
            (2024, 1, "toys", 3000.0),
            (2024, 1, None, 2000.0),
        ],
    )
    untouched_files = {
        file for file in list_parquet_files(curated) if "2024/month=1/" not in file
    }
    for _ in range(2):
        assert restate_year(spark, curated, 2024) == [1]
        assert stored(spark, curated) == [
            unchanged_rows[0],
            (2024, 1, "toys", 3000),
            unchanged_rows[1],
        ]
    assert untouched_files < list_parquet_files(curated)


def test_export_groups_lines_by_series_and_sorts_by_year(tmp_path):
    figures_df = make_df(
        FIGURES_SCHEMA,
        [
            (name, 1999.5, None, year, 2)
            for year in (2024, 2023)
            for name in ("toys", "tea")
        ],
    )
    export_wide_text(figures_df, str(tmp_path))
    text = "".join(file.read_text() for file in tmp_path.glob("*.txt"))
    year_lines = "".join(
        make_year_line(year, "(NA)", 2000, rest="(NA)") + "\n" for year in (2023, 2024)
    )
    assert sorted(text.split(year_lines)) == [
        "",
        '{"category":"tea"}\n',
        '{"category":"toys"}\n',
    ]
