"""Date and month expressions, all independent of the session time zone."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

_DATE_LENGTH = len("yyyy-MM-dd")
_DATE_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"


def extract_date_prefix(text: Column) -> Column:
    """Return the prefix that :func:`leading_date` parses. Distinct prefixes never parse to the same date."""
    return F.substring(text, 1, _DATE_LENGTH)


def leading_date(text: Column) -> Column:
    """Parse a yyyy-MM-dd date from the start of the text; null if it is missing or invalid."""
    return F.when(text.rlike(_DATE_PATTERN), extract_date_prefix(text).try_cast("date"))


def exact_date(text: Column) -> Column:
    """Parse the entire text as a yyyy-MM-dd date; null if it is invalid."""
    return F.when(F.octet_length(text) == _DATE_LENGTH, leading_date(text))


def month_start() -> Column:
    """Return the first day of the row's ``year`` and ``month``."""
    return F.make_date("year", "month", F.lit(1))


def month_label() -> Column:
    """Return the first day of the row's ``year`` and ``month`` as a yyyy-MM-dd string."""
    return month_start().cast("string")


def month_index() -> Column:
    """Encode the row's ``year`` and ``month`` as an integer index in which consecutive months differ by one."""
    return F.col("year").cast("long") * 12 + F.col("month") - 1


def split_month_index(index: Column) -> list[Column]:
    """Split a :func:`month_index` value into ``year`` and ``month`` columns."""
    return [
        F.floor(index / 12).cast("int").alias("year"),
        (F.pmod(index, 12) + 1).cast("int").alias("month"),
    ]


def build_monthly_array(value_fn: Callable[[int], Column]) -> Column:
    """Build an array of the values for months 1 to 12, so that a full year fits in one row."""
    return F.array(*(value_fn(month) for month in range(1, 13)))


def value_in_month(month: int, value: Column) -> Column:
    """Return ``value`` for rows in the given ``month``, and null for all other rows."""
    return F.when(F.col("month") == month, value)


def floor_time(instant: Column, interval_micros: int) -> Column:
    """Round a timestamp down to the start of its UTC interval of ``interval_micros`` microseconds."""
    epoch_micros = F.unix_micros(instant)
    return F.timestamp_micros(epoch_micros - F.pmod(epoch_micros, interval_micros))


def utc_day(instant: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        (F.unix_micros(floor_time(instant, MICROS_PER_DAY)) / MICROS_PER_DAY).cast(
            "int"
        )
    )


def utc_midnight(day: date) -> Column:
    """Return the timestamp of midnight UTC at the start of ``day``."""
    return F.timestamp_micros(F.lit((day - date(1970, 1, 1)).days * MICROS_PER_DAY))
