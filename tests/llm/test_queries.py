"""Tests for invariants shared by all corpus queries."""

import inspect
import re

import pytest
from pyspark.sql import DataFrameWriter

from tests.llm.corpora import write_corpus
from tests.support.compare import get_final_plan
from tillbook.llm import queries

QUERIES = [
    function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if function.__module__ == queries.__name__ and not name.startswith("_")
]
QUERIES_WITHOUT_PYTHON_UDFS = [
    queries.url_verdicts,
    queries.exact_copies,
    queries.deduplicated_lines,
]


@pytest.mark.parametrize("query", QUERIES)
def test_empty_tables_return_no_rows(spark, tmp_path, query):
    assert query(spark, write_corpus(tmp_path)).collect() == []


@pytest.mark.parametrize("query", QUERIES_WITHOUT_PYTHON_UDFS)
def test_plans_have_no_python_udf_cross_join_or_single_partition(
    spark, small_dir, monkeypatch, capsys, query
):
    original_parquet = DataFrameWriter.parquet

    def explain_and_write(writer: DataFrameWriter, path: str) -> None:
        writer._df.explain()
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    plans = get_final_plan(query(spark, small_dir)) + capsys.readouterr().out
    assert plans.count("== Physical Plan ==") > 1
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop|SinglePartition", plans
    )
