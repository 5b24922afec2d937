"""Fixture for running queries on small inputs with hand-computed expected results."""

import pytest

from tests.support.compare import collect_sorted
from tests.support.tables import write_tables


@pytest.fixture
def answer(spark, tmp_path):
    """Return a function that runs a query and collects its sorted rows.

    It selects the given columns (all by default) and rounds doubles to six decimal places.
    """

    def run_query(query, columns: str = "", **tables: list[tuple]) -> list[tuple]:
        rows = collect_sorted(
            query(spark, write_tables(tmp_path, tables)), *columns.split()
        )
        return [
            tuple(
                round(value, 6) if isinstance(value, float) else value for value in row
            )
            for row in rows
        ]

    return run_query
