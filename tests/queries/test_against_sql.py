"""Tests comparing each query with its DuckDB reference SQL on typical, edge-case and empty tables."""

import importlib
import importlib.util
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pytest

from tests.support.compare import assert_same_rows, run_sql
from tillbook.queries.registry import all_queries

QUERIES = all_queries()


def get_reference_sql(query_name: str) -> str | None:
    module_name = f"{QUERIES[query_name].__module__}_sql"
    return (
        getattr(importlib.import_module(module_name), query_name.upper(), None)
        if importlib.util.find_spec(module_name)
        else None
    )


def run_query_concurrently(
    spark, query_name: str, data_dirs: list[str]
) -> list[pa.Table]:
    """Run a query on all data directories concurrently, which also checks that its runs are isolated."""
    with ThreadPoolExecutor() as pool:
        return list(
            pool.map(
                lambda data_dir: QUERIES[query_name](
                    spark.newSession(), data_dir
                ).toArrow(),
                data_dirs,
            )
        )


@pytest.mark.parametrize("name", [name for name in QUERIES if get_reference_sql(name)])
def test_query_matches_reference_sql(
    spark, subtests, small_dir, awkward_dir, empty_dir, name
):
    data_dirs = [small_dir, awkward_dir, empty_dir]
    for data_dir, actual in zip(
        data_dirs, run_query_concurrently(spark, name, data_dirs), strict=True
    ):
        with subtests.test(data_dir=data_dir):
            assert_same_rows(actual, run_sql(get_reference_sql(name), data_dir))


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if not get_reference_sql(name)]
)
def test_query_without_reference_sql_handles_edge_case_and_empty_tables(
    spark, awkward_dir, empty_dir, name
):
    """Smoke-test queries that have no exact result. Their accuracy is covered by the operator and model tests."""
    edge_case_result, empty_result = run_query_concurrently(
        spark, name, [awkward_dir, empty_dir]
    )
    assert edge_case_result.column_names == empty_result.column_names
    assert empty_result.num_rows == 0
