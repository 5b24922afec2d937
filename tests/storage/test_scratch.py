"""Tests for scratch directories and journals on the shared file system."""

from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest

from tillbook.storage.folders import Journal, DirectoryManager
from tillbook.storage.scratch import (
    SCRATCH_DIR_CONF_KEY,
    materialize,
    allocate_scratch_dir,
    temporary_copies,
)


def get_input_files(df) -> list[Path]:
    return [Path(urlparse(uri).path) for uri in df.inputFiles()]


def test_materialize_writes_to_configured_scratch_dir(spark):
    materialized_df = materialize(spark.range(5))
    assert materialized_df.count() == 5
    assert all(
        file.is_relative_to(spark.conf.get(SCRATCH_DIR_CONF_KEY))
        for file in get_input_files(materialized_df)
    )


def test_rejects_cluster_without_shared_scratch_dir():
    mock_spark = Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(ValueError, match=SCRATCH_DIR_CONF_KEY):
        allocate_scratch_dir(mock_spark, "rows")


def test_temporary_copies_removes_only_data_materialized_in_its_scope(spark):
    before_df = materialize(spark.range(1))
    with temporary_copies(spark):
        scoped_df = materialize(spark.range(1))
    after_df = materialize(spark.range(1))
    assert [
        get_input_files(df)[0].exists() for df in (before_df, scoped_df, after_df)
    ] == [True, False, True]


def test_directory_manager_removes_only_directories_it_allocated(spark, tmp_path):
    manager = DirectoryManager(spark, str(tmp_path))
    other_manager = DirectoryManager(spark, str(tmp_path))
    removed_dir = manager.new_name()
    retained_dir = manager.new_name()
    other_dir = other_manager.new_name()
    for name in (removed_dir, retained_dir, other_dir):
        (tmp_path / name).mkdir()
    manager.remove_all(keep={retained_dir})
    assert {child.name for child in tmp_path.iterdir()} == {retained_dir, other_dir}


def test_journal_rejects_stale_writer(spark, tmp_path):
    first_writer = Journal(spark, str(tmp_path))
    second_writer = Journal(spark, str(tmp_path))
    assert first_writer.last() is None
    first_writer.add({"by": "first"})
    with pytest.raises(FileExistsError):
        second_writer.add({"by": "second"})
    assert second_writer.last() == {"by": "first"}
