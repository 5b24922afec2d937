"""Window functions over calendar months and years.

Intended for tables with one row per series and period, where the number of periods bounds each partition's size.
"""

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F


def monthly_window(*keys: str) -> WindowSpec:
    """Return a window partitioned by ``keys`` (default: ``category``) and ordered by ``month_no``."""
    return Window.partitionBy(*(keys or ["category"])).orderBy("month_no")


def lag_months(column: Column | str, months: int, *keys: str) -> Column:
    """Return the value from exactly ``months`` calendar months earlier; null if that month has no row."""
    return F.first(column).over(monthly_window(*keys).rangeBetween(-months, -months))


def lag_year(column: Column | str, *keys: str) -> Column:
    """Return the previous ``year``'s value for the same keys; null if that year has no row."""
    return F.first(column).over(
        Window.partitionBy(*keys).orderBy("year").rangeBetween(-1, -1)
    )
