"""Tests for landing downloads as files and registering the raw folder."""

from datetime import date
from pathlib import Path

import pytest

from tests.support.compare import collect_sorted
from tests.support.tables import downloads, write_files
from tillbook.operators.downloads import RAW_PREFIX
from tillbook.plans.landing import DownloadsFailed, crawl_raw_folder, land_downloads


def landed(lake_dir: Path) -> dict[str, str]:
    files = (path for path in lake_dir.rglob("*") if path.is_file())
    return {
        str(path.relative_to(lake_dir / RAW_PREFIX)): path.read_bytes().decode()
        for path in files
    }


def test_lands_latest_successful_body_unchanged_and_defers_failures(tmp_path):
    toys_attempts = [
        (1, "toys", 200, "old"),
        (1, "toys", 200, "né\r\n\n"),
        (1, "toys", 503, "down"),
    ]
    attempts_df = downloads(*toys_attempts, (1, "tea", 200, ""))
    result = land_downloads(attempts_df, str(tmp_path / "a lake"))
    assert landed(tmp_path / "a lake") == {
        "ingest_date=2026-03-01/toys.csv": "né\r\n\n"
    }
    manifest = collect_sorted(
        result.manifest, "category", "status", "attempts", "byte_count", "error"
    )
    assert manifest == [
        ("tea", "failed", 1, None, "empty body"),
        ("toys", "ok", 3, 6, None),
    ]
    with pytest.raises(DownloadsFailed):
        result.raise_on_failure()


def test_dry_run_writes_no_files(tmp_path):
    result = land_downloads(
        downloads((1, "toys", 200, "text")), str(tmp_path), dry_run=True
    )
    assert collect_sorted(result.manifest, "status") == [("dry_run",)]
    assert not list(tmp_path.iterdir())


def test_rerun_overwrites_only_requested_ingest_date(tmp_path):
    land_downloads(
        downloads((1, "toys", 200, "old"), (2, "toys", 200, "old")), str(tmp_path)
    )
    land_downloads(
        downloads((1, "toys", 200, "new"), (2, "toys", 200, "new")),
        str(tmp_path),
        date(2026, 3, 2),
    )
    assert landed(tmp_path) == {
        "ingest_date=2026-03-01/toys.csv": "old",
        "ingest_date=2026-03-02/toys.csv": "new",
    }


def test_rejects_path_traversal_in_category(tmp_path):
    # The malicious category name is synthetic test data.
    result = land_downloads(
        downloads((1, "../../../../outside", 200, "text")), str(tmp_path / "lake")
    )
    assert collect_sorted(result.manifest, "status", "error") == [
        ("failed", "unusable file name")
    ]
    assert not list(tmp_path.iterdir())


def test_recrawl_adds_new_partitions(spark, tmp_path, table):
    files = {
        "ingest_date=2026-03-01/toys.csv": "é\n\n",
        "ingest_date=2026-03-01/toys.txt": "ab\r\n",
    }
    raw_dir = write_files(
        tmp_path, files | {"ingest_date=someday/toys.csv": "left out\n"}
    )
    first_partition = (date(2026, 3, 1), 2, 0, 1, 3, 8)
    assert collect_sorted(crawl_raw_folder(spark, raw_dir, table)) == [first_partition]
    write_files(tmp_path, {"ingest_date=2026-03-02/notes.md": "text\n"})
    assert collect_sorted(crawl_raw_folder(spark, raw_dir, table)) == [
        first_partition,
        (date(2026, 3, 2), 0, 1, 0, 0, 0),
    ]
