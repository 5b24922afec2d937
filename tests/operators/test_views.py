"""Tests for the three reporting views."""

import math
import random

import pytest
from pyspark.sql import functions as F

from tests.support.compare import assert_same_rows, get_final_plan, collect_sorted
from tests.support.tables import make_df
from tillbook.operators import views
from tillbook.plans.figures import create_view, create_views, register_figures
from tillbook.schemas import FIGURES_SCHEMA, MONTH_PARTITION_COLUMNS
from tillbook.sinks.parquet import write_parquet


def figures(*rows: tuple):
    return make_df(
        FIGURES_SCHEMA,
        [(category, sales, None, year, month) for category, year, month, sales in rows],
    )


def plain_seasonality(rows):
    """Compute the reference seasonality view with a single window, which sorts each category and year in one task."""
    sql = """
    SELECT year, month, category, sales,
           lag(sales) OVER (PARTITION BY category, year ORDER BY month, sales) AS prev_month_sales,
           round(try_divide(100 * (sales - prev_month_sales), prev_month_sales), 2) AS mom_growth_pct
    FROM {figures}
    """
    return rows.sparkSession.sql(sql, figures=rows)


def test_monthly_sales_requires_year_month_and_positive_sales():
    invalid_sales_rows = [
        ("a", 2024, 1, sales) for sales in (0.0, -1.0, math.nan, None)
    ]
    figures_df = figures(
        (None, 2024, 13, 1.5),
        ("a", None, 1, 1.0),
        ("a", 2024, None, 1.0),
        *invalid_sales_rows,
    )
    assert collect_sorted(views.monthly_sales(figures_df)) == [
        (2024, 13, None, 1.5, None, 1_500_000)
    ]


def test_yoy_growth_requires_consecutive_years_and_non_null_category():
    totals = {2019: 0.0, 2020: 800.0, 2021: 801.0, 2023: 900.0}
    null_category_rows = [(None, 2020, 1, 1.0), (None, 2021, 1, 2.0)]
    figures_df = figures(
        *(("a", year, 1, sales) for year, sales in totals.items()), *null_category_rows
    )
    assert collect_sorted(
        views.yoy_growth(figures_df),
        "category",
        "year",
        "prior_year_sales",
        "yoy_growth_pct",
    ) == [
        (None, 2020, None, None),
        (None, 2021, None, None),
        ("a", 2019, None, None),
        ("a", 2020, 0, None),
        ("a", 2021, 800, 0.13),
        ("a", 2023, None, None),
    ]


@pytest.mark.parametrize("view", [plain_seasonality, views.seasonality])
def test_mom_growth_skips_missing_months_and_resets_each_year(view):
    figures_df = figures(
        ("a", 2023, 10, 100.0),
        ("a", 2023, 12, 150.0),
        ("a", 2024, 1, 0.0),
        ("a", 2024, 2, 5.0),
    )
    assert collect_sorted(
        view(figures_df), "year", "month", "prev_month_sales", "mom_growth_pct"
    ) == [
        (2023, 10, None, None),
        (2023, 12, 100, 50),
        (2024, 1, None, None),
        (2024, 2, 0, None),
    ]


def test_seasonality_preserves_heavily_duplicated_rows():
    copies = F.explode(
        F.array_repeat(F.lit(0), F.when(F.col("month") == 2, 150_000).otherwise(1))
    )
    figures_df = figures(
        ("a", 2024, 1, 1.0), ("a", 2024, 2, 2.0), ("a", 2024, 3, 3.0)
    ).withColumn("copy", copies)
    counts_df = (
        views.seasonality(figures_df).groupBy("month", "prev_month_sales").count()
    )
    assert collect_sorted(counts_df) == [
        (1, None, 1),
        (2, 1, 1),
        (2, 2, 149_999),
        (3, 2, 1),
    ]


def test_seasonality_matches_reference_with_many_close_values_per_month():
    rng = random.Random(0)
    sales = [rng.choice([-1, 1]) * rng.randint(20_000, 20_100) / 4 for _ in range(3000)]
    sales += [0.0, -0.0, 1e-9, -1e-9, 1e300, math.inf, -math.inf, math.nan] * 5
    figures_df = figures(
        *(
            (rng.choice(["a", None]), 2024, rng.choice([0, 1, 3]), value)
            for value in sales
        )
    )
    assert_same_rows(
        views.seasonality(figures_df).toArrow(), plain_seasonality(figures_df).toArrow()
    )


def test_create_views_triggers_no_spark_jobs(spark, tmp_path, table):
    write_parquet(figures(("a", 2024, 1, 1.0)), str(tmp_path), MONTH_PARTITION_COLUMNS)
    register_figures(spark, str(tmp_path), table)
    get_job_ids = spark.sparkContext.statusTracker().getJobIdsForGroup
    last_job_id = max(get_job_ids())
    create_views(spark, table)
    assert max(get_job_ids()) == last_job_id


@pytest.mark.parametrize("view", [views.yoy_growth, views.seasonality])
def test_rows_are_sorted_by_year_descending_with_null_categories_last(view):
    figures_df = figures(
        *(
            (category, year, 1, 1.0)
            for year in (2023, 2024)
            for category in (None, "b", "a")
        )
    )
    actual_order = [(row.year, row.category) for row in view(figures_df).collect()]
    assert actual_order == [
        (year, category) for year in (2024, 2023) for category in ("a", "b", None)
    ]


def build_growth_view(spark, output_dir, table, rows):
    write_parquet(rows, str(output_dir), MONTH_PARTITION_COLUMNS)
    register_figures(spark, str(output_dir), table)
    return create_view(spark, table, "retail_sales_yoy_growth").read(spark)


def test_growth_view_scans_figures_once(spark, tmp_path, table):
    growth_df = build_growth_view(
        spark, tmp_path, table, figures(("a", 2023, 1, 4.0), ("a", 2024, 1, 5.0))
    )
    assert get_final_plan(growth_df).count("FileScan") == 1
    assert collect_sorted(growth_df.filter("year = 2024")) == [(2024, "a", 5, 4, 25)]


def test_growth_view_matches_self_join_on_edge_cases(spark, tmp_path, table):
    years = [None, -(2**31), 2020, 2021, 2023, 2**31 - 2, 2**31 - 1]
    sales_by_category = {
        None: 1.0,
        "": 2.0,
        "empty": None,
        "endless": math.inf,
        "loss": -3.0,
        "nan": math.nan,
        "zero": 0.0,
    }
    base_rows = [
        (category, year, 1, sales)
        for category, sales in sales_by_category.items()
        for year in years
    ]
    figures_df = figures(
        *base_rows, *base_rows, ("empty", 2021, None, 7.0), ("loss", 2021, 13, 1.0)
    )
    growth_df = build_growth_view(spark, tmp_path, table, figures_df)
    self_join_df = views.yoy_growth(figures_df)
    assert_same_rows(growth_df.toArrow(), self_join_df.toArrow())
    assert [row[:2] for row in growth_df.collect()] == [
        row[:2] for row in self_join_df.collect()
    ]


@pytest.mark.parametrize("view", views.VIEWS)
def test_year_filter_prunes_partitions_in_every_scan_of_catalog_view(
    spark, tmp_path, table, view
):
    figures_df = figures(*(("a", year, 1, 1.0) for year in (2022, 2023, 2024, 2024)))
    write_parquet(figures_df, str(tmp_path), MONTH_PARTITION_COLUMNS)
    register_figures(spark, str(tmp_path), table)
    plan = get_final_plan(
        create_view(spark, table, view).read(spark).filter("year = 2024")
    )
    partition_filters = [
        scan.partition("PushedFilters")[0]
        for scan in plan.split("PartitionFilters")[1:]
    ]
    assert partition_filters and all(
        "2024" in predicate for predicate in partition_filters
    )
