"""Registry for looking up queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillbook.queries import (
    figures,
    messages,
    models,
    quality,
    releases,
    revenue,
    series,
    streams,
    uploads,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    uploads,
    releases,
    figures,
    messages,
    streams,
    quality,
    revenue,
    series,
    models,
)


def all_queries() -> dict[str, Query]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def summary(function: Callable) -> str:
    """Return the first line of a query's or command's docstring."""
    return inspect.getdoc(function).partition("\n")[0]
