"""Strict numeric parsing, plus helpers for monetary amounts and growth rates."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's casts also accept "NaN", "1d" and padded strings, so the format is validated first.
INTEGER_PATTERN = r"^[+-]?[0-9]++\z"
DECIMAL_PATTERN = r"^[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def whole_number(text: Column, data_type: str = "int") -> Column:
    """Parse optionally signed ASCII digits as ``data_type``; null if malformed or out of range."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast(data_type))


def decimal_number(text: Column) -> Column:
    """Parse ASCII digits with an optional sign, decimal point and exponent as a double; null if malformed."""
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def is_finite(value: Column) -> Column:
    """Check whether a value is neither NaN nor infinite; null for null input."""
    return F.abs(value) < float("inf")


def is_positive(value: Column) -> Column:
    """Check whether a value is finite and positive, using two comparisons that push down to the Parquet scan."""
    return (value > 0) & (value < float("inf"))


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp a value to the range from ``low`` to ``high``. The value must not be null."""
    return F.greatest(F.lit(low), F.least(value, F.lit(high)))


def to_cents(amount: Column) -> Column:
    """Round to two decimal places, with ties rounded away from zero."""
    return F.round(amount, 2)


def snap_to_zero(total: Column, tolerance: float = 1e-6) -> Column:
    """Set near-zero totals to zero, removing the floating-point error left when sales and returns cancel out."""
    return F.when(F.abs(total) <= tolerance, 0.0).otherwise(total)


def growth_pct(current: Column, previous: Column) -> Column:
    """Return the percent change; null if ``previous`` is null or zero."""
    return F.try_divide(100 * (current - previous), previous)
