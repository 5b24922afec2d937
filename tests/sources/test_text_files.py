"""Tests for reading directories of text files line by line."""

from pathlib import Path

from tests.support.compare import collect_sorted
from tests.support.tables import write_files
from tillbook.session import using_settings
from tillbook.sources.text_files import read_lines, read_ordered_lines


def rows_with_file_names(lines_df) -> list[tuple]:
    return [(Path(path).name, *rest) for path, *rest in collect_sorted(lines_df)]


def test_filters_files_by_subfolder_and_extension(spark, tmp_path):
    files = {
        "a/1 + 1%.csv": "x\r\ny",
        "a/2.txt": "z",
        "a/3.CSV": "no",
        "a/4.csv.bak": "no",
        "b/5.csv": "other",
    }
    input_dir = write_files(tmp_path, files)
    subfolder_rows = [("1 + 1%.csv", "x\r"), ("1 + 1%.csv", "y"), ("2.txt", "z")]
    assert rows_with_file_names(read_lines(spark, input_dir, ["csv", "txt"])) == [
        *subfolder_rows,
        ("5.csv", "other"),
    ]
    assert (
        rows_with_file_names(
            read_lines(spark, input_dir, ["csv", "txt"], subfolder="a")
        )
        == subfolder_rows
    )
    assert (
        rows_with_file_names(
            read_lines(spark, input_dir, ["csv", "txt"], subfolder="missing")
        )
        == []
    )


def test_skips_and_logs_unreadable_file(spark, tmp_path, caplog):
    # The fake checksum does not match, so reading bad.csv fails.
    files = {"good.csv": "kept", "bad.csv": "lost", ".bad.csv.crc": "crc\0\0\0\2\0nope"}
    assert rows_with_file_names(
        read_lines(spark, write_files(tmp_path, files), ["csv"])
    ) == [("good.csv", "kept")]
    assert [record.args for record in caplog.records] == [(f"file:{tmp_path}/bad.csv",)]


def test_reads_hidden_files_like_regular_files(spark, tmp_path, caplog):
    file_names = [".x.csv", "_a=b.csv", "_total 1%.csv", "plain.csv"]
    input_dir = write_files(
        tmp_path / "my lake",
        {f"day/{name}": "\ufeffé\r\n\nlast" for name in [*file_names, "_SUCCESS"]},
    )
    assert rows_with_file_names(read_lines(spark, input_dir, ["csv"])) == [
        (name, line) for name in file_names for line in ("", "last", "é\r")
    ]
    assert not caplog.records


def test_line_numbers_are_continuous_across_file_splits(spark, tmp_path):
    line_counts = {"large.csv": 3000, "small.csv": 2}
    files = {
        name: "".join(f"{line_no}\n" for line_no in range(1, count + 1))
        for name, count in line_counts.items()
    }
    with using_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        lines = rows_with_file_names(
            read_ordered_lines(spark, write_files(tmp_path, files))
        )
    assert lines == [
        (name, line_no, str(line_no))
        for name, count in line_counts.items()
        for line_no in range(1, count + 1)
    ]
