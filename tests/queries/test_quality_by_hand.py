"""Tests for the sales and upload data quality reports against hand-computed results."""

import math
from datetime import date

from tests.support.tables import sale
from tillbook.queries import quality, uploads


def upload_lines(**files: list[str]) -> list[tuple]:
    return [
        (file_name, line_no, line)
        for file_name, lines in files.items()
        for line_no, line in enumerate(lines, 1)
    ]


def test_profile_counts_signed_zeros_and_nans_as_one_distinct_value_each(answer):
    rows = [
        sale(0.0, None, product="é"),
        sale(-0.0, None, product=""),
        *[sale(math.nan, None, product=None)] * 3,
    ]
    stats_by_column = {
        column: stats
        for column, *stats in answer(
            quality.transactions_profile, sale_transactions=rows
        )
    }
    assert stats_by_column["unit_price"] == [5, 0, 2, 3, None]
    assert stats_by_column["product"] == [5, 3, 2, 1, 2]
    assert stats_by_column["sale_date"] == [5, 5, 0, 0, None]


def test_row_can_fail_multiple_quality_checks(answer):
    rows = [sale(1, "2025-03-01"), sale(1, "2025-03-02", id=2), sale(0, id=2)]
    rows += [sale(1, id=None, category="", quantity=0)]
    actual = answer(quality.transactions_quality_checks, sale_transactions=rows)
    assert actual == [(date(2025, 3, 1), 4, 1, 2, 1, 1, 1, 1, 1)]


def test_spelling_cleanup_normalizes_case_whitespace_and_unicode_but_preserves_accents(
    answer,
):
    rows = [
        sale(1, category="thé"),
        sale(2, category=" THE\u0301\t"),
        sale(math.inf, category="the"),
    ]
    actual = answer(
        quality.category_spelling_cleanup,
        "match_key canonical merged_revenue",
        sale_transactions=rows,
    )
    assert actual == [("the", "the", 0), *[("thé", " THE\u0301\t", 3)] * 2]


def test_frequent_products_require_at_least_half_a_percent_of_yearly_sales(answer):
    rows = [
        sale(1, product=product)
        for product, count in {"a": 992, "b": 5, "c": 3, None: 9}.items()
        for _ in range(count)
    ]
    actual = answer(quality.approx_frequent_products, sale_transactions=rows)
    assert actual == [(2024, "a", 1000, 992), (2024, "b", 1000, 5)]


def test_infers_narrowest_type_that_fits_all_column_values(answer):
    lines = upload_lines(
        a=[
            "a,b,c,d,e,f",
            "-2147483648,2147483648,1,2024-02-29,2024-02-29,",
            "+1,1,1e3,,2023-02-29",
        ]
    )
    actual = answer(
        uploads.uploads_infer_types, "position filled inferred_type", upload_lines=lines
    )
    assert [filled_count for _, filled_count, _ in actual] == [2, 2, 2, 1, 2, 0]
    assert [inferred_type for *_, inferred_type in actual] == [
        "int",
        "bigint",
        "double",
        "date",
        "string",
        "empty",
    ]


def test_duplicate_files_require_same_header_and_record_multiset(answer):
    lines = upload_lines(
        a=["h", "1", "2"],
        b=["h", "2", "", "h", "1"],
        c=["h", "1", "2", "2"],
        d=["g", "1", "2"],
    )
    actual = answer(uploads.uploads_duplicate_files, upload_lines=lines)
    assert actual == [
        ("a", 2, "a", False),
        ("b", 2, "a", True),
        ("c", 3, "c", False),
        ("d", 2, "d", False),
    ]
