"""Tests for the revenue and price reports against hand-computed results."""

import math
from datetime import UTC, date, datetime

from tests.support.tables import make_monthly_rows, sale
from tillbook.queries import revenue


def test_growth_uses_exact_one_and_twelve_month_lags(answer):
    rows = [
        sale(10, "2023-01-31"),
        sale(0, "2023-12-01"),
        sale(15, "2024-01-01"),
        sale(12, "2024-02-01"),
    ]
    rows += [sale(7, "2024-04-01"), sale(math.nan, "2024-04-01"), sale(9, "2024-02-30")]
    columns = "year month mom_growth_pct yoy_growth_pct"
    assert answer(revenue.category_revenue_growth, columns, sale_transactions=rows) == [
        (2023, 1, None, None),
        (2023, 12, None, None),
        (2024, 1, None, 50),
        (2024, 2, -20, None),
        (2024, 4, None, None),
    ]


def test_subtotals_distinguish_null_category_from_all_categories(answer):
    rows = [sale(2, "2024-04-01"), sale(3, None, category=None)]
    columns = "period all_categories category quarter total_revenue"
    actual = answer(revenue.revenue_subtotals, columns, sale_transactions=rows)
    assert len(actual) == 15
    assert actual[:3] == [
        ("all", False, None, None, 3),
        ("all", False, "Toys", None, 2),
        ("all", True, None, None, 5),
    ]
    assert {("quarter", True, None, 2, 2), ("quarter", True, None, None, 3)} < set(
        actual
    )


def test_tied_categories_share_a_rank(answer):
    prices_by_day = {
        "2023-12-01": {"a": 1, "b": 3},
        "2024-01-01": {"a": 4, "b": 4, "c": 2},
    }
    rows = [
        sale(price, day, category=category)
        for day, prices in prices_by_day.items()
        for category, price in prices.items()
    ]
    actual = answer(revenue.category_share_by_month, sale_transactions=rows)
    assert [row[2:] for row in actual[2:]] == [
        ("a", 4, 0.4, 1, 1),
        ("b", 4, 0.4, 1, 0),
        ("c", 2, 0.2, 3, None),
    ]


def test_trailing_revenue_windows_use_calendar_days(answer):
    rows = [
        sale(1, "2024-01-04"),
        sale(10, "2024-01-05"),
        sale(100, "2024-01-11"),
        sale(1000, "2024-02-01"),
    ]
    actual = answer(
        revenue.daily_revenue_trend,
        "revenue trailing_7 trailing_28 month_to_date",
        sale_transactions=rows,
    )
    assert actual == [
        (1, 1, 1, 1),
        (10, 11, 11, 11),
        (100, 110, 111, 111),
        (1000, 1000, 1110, 1000),
    ]


def test_restatement_cutoff_is_start_of_sixth_day_of_next_month(answer):
    upload_times = {
        1: datetime(2024, 2, 5, 23, 59, 59, tzinfo=UTC),
        2: datetime(2024, 2, 6, tzinfo=UTC),
    }
    rows = [
        sale(price, "2024-01-31", uploaded_at=uploaded_at)
        for price, uploaded_at in upload_times.items()
    ]
    assert answer(revenue.revenue_restatement, sale_transactions=rows) == [
        ("Toys", 2024, 1, 1, 2, 1, 6)
    ]


def test_compares_own_growth_with_market_growth_where_available(answer):
    rows = [
        sale(10, "2023-01-05"),
        sale(30),
        sale(10, "2023-02-05"),
        sale(5, "2024-02-05"),
        sale(5, "2024-03-05"),
    ]
    market_rows = make_monthly_rows(
        "all_trade_national", 2023, [100] * 12 + [150]
    ) + make_monthly_rows("all_trade_national", 2024, [120])
    actual = answer(
        revenue.own_vs_market_growth,
        sale_transactions=rows,
        monthly_figures=market_rows,
    )
    assert actual == [
        ("Toys", 2024, 1, 30, 3, 1.5, 2),
        ("Toys", 2024, 2, 5, 0.5, None, None),
    ]


def test_top_five_products_break_ties_by_code_point(answer):
    rows = [
        *(sale(1, product=product) for product in "abcdEz"),
        sale(1, product="z"),
        sale(9, product=None),
    ]
    actual = answer(
        revenue.top_products_by_month, "position product units", sale_transactions=rows
    )
    assert actual == [(1, "z", 2), (2, "E", 1), (3, "a", 1), (4, "b", 1), (5, "c", 1)]


def test_abc_classes_end_at_exactly_80_and_95_percent(answer):
    rows = [
        sale(price, product=product)
        for product, price in zip("abcde", (50, 30, 15, 5, 0), strict=True)
    ]
    actual = answer(
        revenue.product_abc_classes,
        "product cumulative_share abc_class",
        sale_transactions=rows,
    )
    assert actual == [("a", 0.5, "A"), ("b", 0.8, "A"), ("c", 0.95, "B"), ("d", 1, "C")]


def test_cohort_age_is_measured_in_calendar_quarters(answer):
    rows = [
        sale(9, "1970-01-01"),
        sale(1, "2023-12-31"),
        sale(2, "2023-10-01", product="Top"),
        sale(4, "2024-04-01"),
    ]
    cohort = date(2023, 10, 1)
    actual = answer(revenue.product_launch_cohorts, sale_transactions=rows)
    assert actual == [(cohort, 0, 2, 2, 3), (cohort, 2, 2, 1, 4)]


def test_price_volume_bridge_decomposes_revenue_change(answer):
    rows = [
        sale(2, "2023-01-05", quantity=10),
        sale(3, quantity=14),
        sale(3, quantity=-5),
    ]
    rows += [sale(7, "2023-01-05", product="Lost"), sale(5, product="New")]
    assert answer(revenue.price_volume_bridge, sale_transactions=rows) == [
        ("Toys", 2024, 8, 14, 5, 7)
    ]


def test_price_periods_span_days_without_sales_and_break_ties_by_lower_price(answer):
    rows = [
        sale(price, f"2024-01-0{day}")
        for day, price in ((1, 5), (4, 5), (4, 6), (5, 4), (6, 5))
    ]
    actual = answer(revenue.product_price_periods, sale_transactions=rows)
    assert [
        (start_date.day, end_date.day, *rest)
        for _, start_date, end_date, *rest in actual
    ] == [
        (1, 4, 5, 2, None),
        (5, 5, 4, 1, 5),
        (6, 6, 5, 1, 4),
    ]


def test_outliers_require_five_prices_and_over_fivefold_deviation_from_median(answer):
    rows = [
        *map(sale, (1, 1, 2, 9, 11, 50, 51, 51)),
        *(sale(price, product="Rare") for price in (1, 1, 1, 99)),
    ]
    actual = answer(
        revenue.price_outliers, "unit_price median_price ratio", sale_transactions=rows
    )
    assert actual == [(1, 10, 0.1), (1, 10, 0.1), (51, 10, 5.1), (51, 10, 5.1)]


def test_price_index_chains_geometric_means_and_carries_forward_over_gaps(answer):
    prices_by_day = {"2024-01-05": (1, 1), "2024-02-05": (8, 0.5), "2024-04-05": (3, 3)}
    rows = [
        sale(price, day, product=str(i))
        for day, prices in prices_by_day.items()
        for i, price in enumerate(prices)
    ]
    actual = answer(
        revenue.category_price_index,
        "month matched_products link price_index",
        sale_transactions=rows,
    )
    assert actual == [(1, 0, 1, 100), (2, 2, 2, 200), (4, 0, 1, 200)]


def test_elasticity_compares_prices_only_within_a_product(answer):
    rows = [
        sale(1, quantity=4),
        sale(2),
        sale(50, product="Top", quantity=90),
        sale(3, category="Tea"),
    ]
    assert answer(revenue.price_elasticity, sale_transactions=rows) == [
        ("Tea", 1, 1, None),
        ("Toys", 3, 2, -2),
    ]
