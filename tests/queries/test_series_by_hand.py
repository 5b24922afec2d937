"""Tests for the trade figure reports against hand-computed results."""

import math
from datetime import date

from tests.support.tables import make_message, make_monthly_rows, make_year_line
from tillbook.queries import figures, messages, releases, series


def landed(cells_by_ingest_date: dict[str, tuple]) -> list[tuple]:
    """Build landing rows with one line of 2024 figures per release."""
    lines = {
        ingest_date: make_year_line(2024, *cells, rest="(NA)")
        for ingest_date, cells in cells_by_ingest_date.items()
    }
    return [
        (f"raw/ingest_date={ingest_date}/toys.csv", 1, line)
        for ingest_date, line in lines.items()
    ]


def test_gap_fill_interpolates_linearly_across_year_boundary(answer):
    actual = answer(
        series.series_gap_fill,
        monthly_figures=make_monthly_rows("a", 2023, [None] * 10 + [10, 0, None, 40]),
    )
    assert actual == [
        ("a", 2023, 11, 10, 0),
        ("a", 2023, 12, 20, 2),
        ("a", 2024, 1, 30, 2),
        ("a", 2024, 2, 40, 0),
    ]


def test_latest_year_growth_compares_only_months_present_in_both_years(answer):
    latest_year_sales = {"a": [801], "b": [801, None, 5000], "c": [400, 400]}
    rows = [
        row
        for category, sales in latest_year_sales.items()
        for row in make_monthly_rows(category, 2023, [800, 800, *[None] * 10, *sales])
    ]
    actual = answer(
        series.latest_year_growth,
        "category months_compared growth_pct growth_rank",
        monthly_figures=rows,
    )
    assert actual == [("a", 1, 0.13, 1), ("b", 1, 0.13, 1), ("c", 2, -50, 3)]


def test_trailing_year_total_requires_all_twelve_months(answer):
    actual = answer(
        series.series_trailing_totals,
        monthly_figures=make_monthly_rows("a", 2023, [10] * 12 + [15, None, 5]),
    )
    assert [row[2:] for row in actual[-4:]] == [
        (11, 10, 110, None, None),
        (12, 10, 120, 120, None),
        (1, 15, 15, 125, 50),
        (3, 5, 20, None, -50),
    ]


def test_seasonal_adjustment_removes_recurring_december_peak(answer):
    rows = make_monthly_rows("a", 2023, ([10] * 11 + [130]) * 2) + make_monthly_rows(
        "short", 2023, [10] * 23
    )
    columns = "category sales trend seasonal_factor adjusted_sales"
    actual = set(answer(series.series_seasonal_adjust, columns, monthly_figures=rows))
    expected_adjusted = {
        ("a", sales, trend, sales / 20, 20)
        for sales in (10, 130)
        for trend in (None, 20)
    }
    assert actual == expected_adjusted | {
        ("short", 10, trend, None, None) for trend in (None, 10)
    }


def test_decline_spell_requires_three_consecutive_months_of_strict_decline(answer):
    rows = make_monthly_rows(
        "a", 2022, [10] * 12 + [10, 9, 9, 10, 9, None, 9, 9, 10, 10, 8, 5] + [9]
    )
    actual = answer(series.series_decline_spells, monthly_figures=rows)
    assert actual == [("a", date(2023, 11, 1), date(2024, 1, 1), 3, 8, 0.5)]


def test_anomaly_score_is_relative_to_median_change(answer):
    # The log changes are 0.1 (12 times), -0.1 (11 times) and -2 (once),
    # so the median is 0 and the median absolute deviation is 0.1.
    sales = [
        100 * math.exp(log_ratio)
        for log_ratio in [0] * 12 + [0.1] * 12 + [0] * 11 + [-1.9]
    ]
    rows = make_monthly_rows("a", 2022, sales) + make_monthly_rows(
        "short", 2022, [None, *sales[1:]]
    )
    actual = answer(
        series.series_anomalies, "category year month score", monthly_figures=rows
    )
    assert actual == [("a", 2024, 12, round(-2 / 0.14826, 6))]


def test_share_of_parent_requires_parent_figure_but_not_parent_hierarchy_row(answer):
    rows = make_monthly_rows("a", 2023, [20, 1, *[None] * 10, 300]) + make_monthly_rows(
        "all", 2023, [100, *[None] * 11, 200]
    )
    actual = answer(
        series.series_share_of_parent, monthly_figures=rows, series_tree=[("a", "all")]
    )
    assert actual == [("a", 2023, 1, "all", 0.2, None), ("a", 2024, 1, "all", 1.5, 280)]


def test_deduplication_keeps_highest_sales_per_month(answer):
    rows = (
        make_monthly_rows("a", 2024, [-1, 5, math.nan])
        + make_monthly_rows("a", 2024, [0, 5])
        + make_monthly_rows(None, 2024, [1])
    )
    actual = answer(figures.figures_dedupe, monthly_figures=rows)
    assert actual == [
        ("a", 2024, 1, 0, "2024-01-01", 2, True),
        ("a", 2024, 2, 5, "2024-02-01", 2, False),
    ]


def test_latest_valid_message_overrides_stored_figure(answer):
    message_rows = [
        make_message(1, hours=1, sales=7),
        make_message(2, sales=8),
        make_message(3, month=2, sales=-1),
        make_message(4, month=13),
    ]
    stored_rows = make_monthly_rows("toys", 2024, [5, 6])
    actual = answer(
        messages.figures_with_live_updates,
        monthly_figures=stored_rows,
        topic_messages=message_rows,
    )
    assert actual == [("toys", 2024, 1, 7, "stream"), ("toys", 2024, 2, 6, "stored")]


def test_batch_stream_reconciliation_tolerance_is_half_a_million(answer):
    message_rows = [
        make_message(month, month=month, sales=sales)
        for month, sales in enumerate((5.5, 5.6, 5), 1)
    ]
    stored_rows = make_monthly_rows("toys", 2024, [5, 5, math.nan, 5])
    actual = answer(
        messages.batch_stream_reconcile,
        "month status",
        monthly_figures=stored_rows,
        topic_messages=message_rows,
    )
    assert actual == [(1, "agree"), (2, "differ"), (3, "stream_only")]


def test_release_diff_compares_with_previous_release(answer):
    lines = landed(
        {
            "2025-11-01": (2000, 2000, 2000),
            "2025-12-01": (2000, 2300, 0, 2000),
            "2026-01-01": (0, 0, 2000),
        }
    )
    actual = [
        row[3:] for row in answer(releases.survey_release_diff, landing_lines=lines)
    ]
    assert actual == [(3, 0, 0, 0, None), (1, 1, 1, 1, 300), (1, 3, 0, 0, None)]


def test_as_of_query_returns_point_in_time_versions(answer):
    lines = landed(
        {
            "2025-11-01": (2000, 2000),
            "2025-12-31": (2100,),
            "2026-01-01": (2200, 2200, 2200),
        }
    )
    actual = answer(
        releases.survey_figures_as_of, "month sales version", landing_lines=lines
    )
    assert actual == [(1, 2100, 2), (2, 2000, 1)]


def test_freshness_distinguishes_successful_download_from_content_change(answer):
    attempts = [
        ("a", 200, "x"),
        ("a", 200, "y"),
        ("a", 404, "z"),
        ("a", 399, "y"),
        ("a", 200, ""),
        ("b", None, None),
    ]
    rows = [
        (day, date(2026, 3, day), category, "url", *response, None)
        for day, (category, *response) in enumerate(attempts, 1)
    ]
    actual = answer(releases.survey_source_freshness, survey_downloads=rows)
    assert actual == [
        ("a", 5, 2, 1, date(2026, 3, 4), date(2026, 3, 2)),
        ("b", 1, 1, 1, None, None),
    ]
