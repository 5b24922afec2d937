"""Tests for parsing dates, numbers and paths from untrusted text."""

from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F

from tests.support.tables import make_df
from tillbook.functions.calendar import exact_date, leading_date, utc_day
from tillbook.functions.numbers import (
    decimal_number,
    growth_pct,
    snap_to_zero,
    to_cents,
    whole_number,
)
from tillbook.functions.paths import folder_name, is_safe_key

LEAP_DAY = date(2024, 2, 29)

CASES = {
    "leading_date": (
        leading_date,
        "string",
        {"2024-02-29": LEAP_DAY, "2024-02-29 23:59": LEAP_DAY, "2024-02-290": LEAP_DAY}
        | dict.fromkeys(
            [
                None,
                "",
                "2023-02-29",
                "2024-2-9",
                " 2024-02-29",
                "2024-02-2 ",
                "2024",
                "0000-01-01",
            ]
        ),
    ),
    "exact_date": (
        exact_date,
        "string",
        {"2024-02-29": LEAP_DAY, "2024-02-29 ": None, "2024-02-30": None},
    ),
    "utc_day": (
        utc_day,
        "timestamp",
        {
            datetime(2024, 2, 29, tzinfo=UTC): LEAP_DAY,
            datetime(1969, 12, 31, 23, 59, tzinfo=UTC): date(1969, 12, 31),
        },
    ),
    "whole_number": (
        whole_number,
        "string",
        {"007": 7, "+1": 1, "-2147483648": -(2**31)}
        | dict.fromkeys(["", " 1", "1\n", "1.0", "2147483648", "٣"]),
    ),
    "decimal_number": (
        decimal_number,
        "string",
        {"5.": 5.0, "-.5": -0.5, "1E+2": 100.0}
        | dict.fromkeys([".", "1e", "NaN", "Infinity", "1d", "1,5", "0x1p3"]),
    ),
    "to_cents": (
        to_cents,
        "double",
        {0.125: 0.13, -0.125: -0.13, 1.005: 1.01, None: None},
    ),
    "snap_to_zero": (
        snap_to_zero,
        "double",
        {1e-7: 0.0, -1e-6: 0.0, 2e-6: 2e-6, None: None},
    ),
    "growth_pct": (
        lambda previous: growth_pct(F.lit(3.0), previous),
        "double",
        {2.0: 50.0, 0.0: None, None: None},
    ),
    "folder_name": (
        folder_name,
        "string",
        {"a/b/c": "b", "/b/c": "b", "b/c": None, "c": None},
    ),
    "is_safe_key": (
        is_safe_key,
        "string",
        {"a/b..c": True, "a/../b": False, "a\0": False, "x" * 256: False},
    ),
}


@pytest.mark.parametrize("name", CASES)
def test_returns_expected_value_or_null(name):
    function, data_type, expected = CASES[name]
    input_df = make_df(f"value {data_type}", [(value,) for value in expected])
    results = [row[0] for row in input_df.select(function(F.col("value"))).collect()]
    assert dict(zip(expected, results, strict=True)) == expected
