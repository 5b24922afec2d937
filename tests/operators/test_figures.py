"""Tests for cleaning stored figures and rolling them up the series hierarchy."""

import math

from pyspark.sql import functions as F

from tests.support.compare import get_final_plan, collect_sorted
from tests.support.tables import make_df
from tillbook.operators import hierarchy, series
from tillbook.operators.figures import clean_figures, pivot_figures_by_year
from tillbook.schemas import FIGURES_SCHEMA, SERIES_HIERARCHY_SCHEMA


def stored(*rows: tuple):
    return make_df(
        FIGURES_SCHEMA,
        [(category, sales, None, year, month) for category, year, month, sales in rows],
    )


def test_pivot_keeps_max_valid_figure_per_month_and_null_for_missing_months():
    invalid_sales_rows = [
        ("a", 2024, 2, sales) for sales in (None, 0.0, math.nan, math.inf)
    ]
    invalid_key_rows = [(None, 2024, 1, 1.0), ("a", 1991, 1, 1.0), ("a", 2024, 13, 1.0)]
    figures_df = stored(
        ("a", 2024, 1, 5.0),
        ("a", 2024, 1, 7.0),
        ("a", 2024, 12, 9.0),
        *invalid_sales_rows,
        *invalid_key_rows
    )
    assert collect_sorted(pivot_figures_by_year(figures_df)) == [
        ("a", 2024, [7.0, *[None] * 10, 9.0])
    ]
    assert collect_sorted(clean_figures(figures_df), "month", "sales") == [
        (1, 7.0),
        (12, 9.0),
    ]


def test_no_shuffle_after_exploding_to_monthly_rows():
    report_df = series.seasonal_adjustment(
        clean_figures(stored(("a", 2024, 1, 5.0), ("b", 2024, 1, 5.0)))
    )
    plan_after_explode, explode_node, _ = get_final_plan(report_df).partition(
        "Generate explode"
    )
    assert explode_node and "Exchange" not in plan_after_explode


def test_find_ancestors_traverses_cycle_once_and_stops_at_missing_parent():
    tree_df = make_df(
        SERIES_HIERARCHY_SCHEMA,
        [("leaf", "a"), ("a", "b"), ("b", "c"), ("c", "a"), ("orphan", "unlisted")],
    )
    ancestors_df = hierarchy.find_ancestors(tree_df).filter(
        F.col("category").isin("leaf", "orphan")
    )
    assert collect_sorted(ancestors_df, "category", "ancestor", "steps") == [
        ("leaf", "a", 1),
        ("leaf", "b", 2),
        ("leaf", "c", 3),
    ]


def test_rollup_aggregates_leaves_with_data_for_each_month():
    tree_df = make_df(
        SERIES_HIERARCHY_SCHEMA,
        [("top", None), ("near", "top"), ("middle", "top"), ("far", "middle")],
    )
    figures_df = stored(
        ("near", 2024, 1, 1.0),
        ("near", 2024, 2, 1.0),
        ("far", 2024, 2, 2.0),
        ("top", 2024, 2, 6.0),
    )
    assert collect_sorted(
        hierarchy.roll_up_leaves(pivot_figures_by_year(figures_df), tree_df)
    ) == [
        ("middle", 2024, 2, 1, 2.0, 1, None, None),
        ("top", 2024, 1, 1, 1.0, 1, None, None),
        ("top", 2024, 2, 2, 3.0, 2, 6.0, 0.5),
    ]
