"""Helpers for running reference SQL in DuckDB and comparing the results with Spark's."""

import io
import math
from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tillbook.sources.tables import TABLE_SCHEMAS, get_table_location


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        location = get_table_location(data_dir, name)
        connection.read_parquet(
            f"{location}/*.parquet" if Path(location).is_dir() else location
        ).create_view(name)
    return connection


def run_sql(sql: str, data_dir: str, **tables: DataFrame) -> pa.Table:
    """Run SQL against the tables in ``data_dir`` and any DataFrames passed by table name."""
    with connect(data_dir) as connection:
        for name, df in tables.items():
            connection.register(name, df.toArrow())
        return pa.table(connection.sql(sql))


def fetch_one_row(sql: str, data_dir: str, **tables: DataFrame) -> dict:
    (row,) = run_sql(sql, data_dir, **tables).to_pylist()
    return row


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, nulls first."""
    return sorted(
        (tuple(row) for row in df.select(*columns or "*").collect()), key=_sort_key
    )


def get_final_plan(df: DataFrame) -> str:
    """Run the query and return the final physical plan chosen by adaptive query execution."""
    df.collect()
    with redirect_stdout(io.StringIO()) as explain_output:
        df.explain()
    return explain_output.getvalue().partition("== Initial Plan ==")[0]


@contextmanager
def plans_run(spark: SparkSession) -> Iterator[list[str]]:
    """Capture the initial physical plan of each query run in the block. The yielded list is populated on exit."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    listener_bus = spark.sparkContext._jsc.sc().listenerBus()

    def get_last_execution_id() -> int:
        listener_bus.waitUntilEmpty()
        return (
            status_store.executionsList().last().executionId()
            if status_store.executionsCount()
            else -1
        )

    plans, previous_id = [], get_last_execution_id()
    yield plans
    for execution_id in range(previous_id + 1, get_last_execution_id() + 1):
        plans.append(
            status_store.execution(execution_id)
            .get()
            .physicalPlanDescription()
            .split("\n+- == Initial Plan ==")[-1]
        )


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    assert_same_rows(actual.toArrow(), run_sql(sql, data_dir))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal columns, types and rows, ignoring row order. Doubles use a tolerance, as summation order can vary."""
    assert _column_types(actual) == _column_types(
        expected
    ), f"{_column_types(actual)} != {_column_types(expected)}"
    for actual_row, expected_row in zip(
        _sorted_rows(actual), _sorted_rows(expected), strict=False
    ):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, str(field.type).removeprefix("large_").partition("[")[0])
        for field in table.schema
    ]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    columns_floats_last = sorted(
        table.columns, key=lambda column: pa.types.is_floating(column.type)
    )
    return sorted(
        zip(*(column.to_pylist() for column in columns_floats_last), strict=True),
        key=_sort_key,
    )


def _sort_key(row: tuple) -> list[tuple]:
    return [
        (
            (0,)
            if value is None
            else (2,) if value != value else (1, _to_comparable(value))
        )
        for value in row
    ]


def _to_comparable(value):
    if isinstance(value, float):
        return float(f"{value:.9g}")
    return value.timestamp() if isinstance(value, datetime) else value


def _values_equal(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted
