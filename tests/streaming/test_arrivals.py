"""Tests for streaming curation and aggregation of files as they arrive on disk."""

import pytest

from tests.support.compare import collect_sorted
from tests.support.tables import write_files, make_year_line
from tillbook.cli.streams import curate_on_arrival
from tillbook.schemas import TEXT_LINES


def make_release(release_month: int, *sales: object) -> tuple:
    """Build a landing row of toy sales for the first months of 2024, released in the given month of 2026."""
    return (
        f"raw/ingest_date=2026-{release_month:02d}-15/toys.csv",
        1,
        make_year_line(2024, *sales, rest="(NA)"),
    )


def test_applies_category_override_and_logs_unreadable_file(
    spark, tmp_path, table, caplog
):
    # The fake checksum does not match, so reading c.csv fails.
    files = {
        f"{name}.csv": make_year_line(2024, sales, rest=0)
        for name, sales in (("a", 2000), ("b", 3000), ("c", 4000))
    }
    write_files(
        tmp_path / "raw/ingest_date=2026-01-15",
        files | {".c.csv.crc": "crc\0\0\0\2\0nope"},
    )
    raw_dir, curated_dir, state_dir, checkpoint_dir = (
        str(tmp_path / name) for name in ("raw", "curated", "state", "checkpoint")
    )
    curate_on_arrival(
        spark, raw_dir, curated_dir, table, state_dir, checkpoint_dir, category="all"
    )

    assert collect_sorted(table.read(spark), "category", "year", "month", "sales") == [
        ("all", 2024, 1, 3000)
    ]
    warnings = [
        record.args for record in caplog.records if record.levelname == "WARNING"
    ]
    assert warnings == [(f"file:{raw_dir}/ingest_date=2026-01-15/c.csv",)]
