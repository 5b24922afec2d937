"""Tests for approximate aggregates and sampling, checked against exact results."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.support.compare import fetch_one_row, collect_sorted
from tests.support.tables import BASE_TIME, make_df
from tillbook.operators import estimates
from tillbook.operators.sampling import draw_audit_sample
from tillbook.queries import quality
from tillbook.queries.shared_sql import SALES_CTE
from tillbook.schemas import SALE_TRANSACTIONS
from tillbook.sources.tables import read_table


def test_approx_distinct_products_are_within_five_percent_in_every_period(
    spark, data_dir
):
    sql = f"""
    WITH {SALES_CTE}, exact AS (
        SELECT category, year, month, count(*) AS sales, count(DISTINCT product) AS products
        FROM sales WHERE product IS NOT NULL AND year IS NOT NULL GROUP BY category, ROLLUP (year, month)
    )
    SELECT count(*) AS groups, count(*) FILTER (
               sales = sale_count AND distinct_products >= 1
               AND abs(distinct_products - products) <= greatest(3, 0.05 * products)
               AND period = CASE WHEN e.year IS NULL THEN 'all' WHEN e.month IS NULL THEN 'year' ELSE 'month' END
           ) AS good
    FROM exact e FULL JOIN found f ON (e.category, e.year, e.month) IS NOT DISTINCT FROM (f.category, f.year, f.month)
    """
    result = fetch_one_row(
        sql, data_dir, found=quality.approx_distinct_products(spark, data_dir)
    )
    assert result["good"] == result["groups"] > 0


def test_approx_quantiles_are_group_values_within_rank_error(spark, data_dir):
    checks = " AND ".join(
        f"""list_contains(amounts, {column})
            AND len([x FOR x IN amounts IF x < {column}]) <= ({quantile} + 0.002) * sale_count + 1
            AND len([x FOR x IN amounts IF x <= {column}]) >= ({quantile} - 0.002) * sale_count - 1"""
        for column, quantile in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99))
    )
    sql = f"""
    WITH {SALES_CTE}, exact AS (SELECT category, year, list(revenue) AS amounts FROM valued WHERE revenue > 0 GROUP BY ALL)
    SELECT count(*) AS groups, count(*) FILTER (len(amounts) = sale_count AND {checks}) AS good
    FROM exact e FULL JOIN found f ON (e.category, e.year) IS NOT DISTINCT FROM (f.category, f.year)
    """
    result = fetch_one_row(
        sql, data_dir, found=quality.approx_sale_value_quantiles(spark, data_dir)
    )
    assert result["good"] == result["groups"] > 0


def test_error_bounds_hold_for_group_much_larger_than_sketch(spark):
    row_count = 300_000
    sales_df = spark.range(1, row_count + 1, 1, 8).selectExpr(
        "string(id) AS product", "double(id) AS unit_price"
    )
    sales_df = sales_df.withColumns(
        {
            "category": F.lit("Toys"),
            "quantity": F.lit(1),
            "sale_date": F.lit("2024-01-05"),
        }
    )
    for row in estimates.distinct_products(
        estimates.build_product_sketches(sales_df)
    ).collect():
        assert row.distinct_products == pytest.approx(row_count, rel=0.05)
    (quantiles,) = collect_sorted(
        estimates.sale_value_quantiles(sales_df), "p50", "p90", "p99"
    )
    assert quantiles == pytest.approx(
        (0.5 * row_count, 0.9 * row_count, 0.99 * row_count), abs=0.002 * row_count
    )


def test_audit_sample_is_uniform_subset_stratified_by_category(spark, data_dir):
    sql = """
    WITH sizes AS (
        SELECT category, count(*) AS size, median(epoch(uploaded_at)) AS middle FROM sale_transactions GROUP BY 1
    ), strata AS (
        SELECT list(draw_no ORDER BY draw_no) = range(1, least(size, 100) + 1)
               AND bool_and(category_rows = size AND abs(weight * least(size, 100) - size) < 1e-6)
               AND (size <= 100 OR avg((epoch(uploaded_at) < middle)::INT) BETWEEN 0.3 AND 0.7) AS good
        FROM sizes s LEFT JOIN found f ON s.category IS NOT DISTINCT FROM f.category GROUP BY s.category, size
    ), invented AS (
        SELECT id, product, category, quantity, unit_price, sale_date, uploaded_at FROM found
        EXCEPT ALL SELECT * FROM sale_transactions
    )
    SELECT bool_and(good IS TRUE) AS good, (SELECT count(*) FROM invented) AS invented FROM strata
    """
    result = fetch_one_row(
        sql, data_dir, found=quality.transactions_audit_sample(spark, data_dir)
    )
    assert result == {"good": True, "invented": 0}


def test_audit_sample_depends_on_seed_but_not_row_order(spark, medium_dir):
    sales_df = read_table(spark, medium_dir, "sale_transactions")
    sample = collect_sorted(draw_audit_sample(sales_df, size=5))
    assert collect_sorted(draw_audit_sample(sales_df.repartition(7), size=5)) == sample
    assert collect_sorted(draw_audit_sample(sales_df, size=5, seed=1)) != sample


def test_duplicate_rows_are_sampled_proportionally():
    rows = [(min(i, 600), "Kite", "Toys", 1, 1.0, None, BASE_TIME) for i in range(1000)]
    sample_counts = Counter(
        collect_sorted(draw_audit_sample(make_df(SALE_TRANSACTIONS, rows)), "id")
    )
    assert sample_counts.pop((600,)) == 40
    assert list(sample_counts.values()) == [1] * 60
