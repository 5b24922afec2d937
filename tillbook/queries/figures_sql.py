"""DuckDB reference queries for :mod:`tillbook.queries.figures`."""

from tillbook.queries.shared_sql import FIGURES_CTE, growth_pct_sql, yearly_growth

RETAIL_SALES_MONTHLY = """
SELECT year, month, category, sales, date, sales * 1000000 AS sales_dollars FROM monthly_figures
WHERE sales > 0 AND NOT isnan(sales) AND year IS NOT NULL AND month IS NOT NULL
"""

RETAIL_SALES_YOY_GROWTH = (
    f"WITH {yearly_growth('monthly_figures')} SELECT * FROM yearly_growth"
)

YOY_SELF_JOIN = RETAIL_SALES_YOY_GROWTH

RETAIL_SALES_SEASONALITY = f"""
SELECT *, {growth_pct_sql("sales", "prev_month_sales")} AS mom_growth_pct FROM (
    SELECT year, month, category, sales,
           lag(sales) OVER (PARTITION BY category, year ORDER BY month, sales) AS prev_month_sales
    FROM monthly_figures WHERE year IS NOT NULL AND month IS NOT NULL AND sales IS NOT NULL
)
"""

CRAWL_CURATED_FOLDER = """
SELECT year, month, count(*) AS row_count, count(DISTINCT category) AS categories, sum(sales) AS total_sales
FROM monthly_figures GROUP BY ALL
"""

FIGURES_DEDUPE = """
SELECT category, year, month, max(sales) AS sales, make_date(year, month, 1)::VARCHAR AS date, count(*) AS copies,
       count(DISTINCT sales) > 1 AS conflicting
FROM monthly_figures
WHERE category IS NOT NULL AND year BETWEEN 1992 AND 2030 AND month BETWEEN 1 AND 12 AND isfinite(sales)
GROUP BY category, year, month
"""

FIGURES_OVERWRITE_MONTHS = """
WITH restated AS (
    SELECT year, month, max(sales) AS sales FROM monthly_figures
    WHERE year = 2024 AND category IS NOT NULL AND month BETWEEN 1 AND 12 AND sales > 1000 AND sales < 10000000
    GROUP BY category, year, month
)
SELECT year, month, count(*) AS row_count, sum(sales) AS total_sales, replaced FROM (
    SELECT *, true AS replaced FROM restated
    UNION ALL SELECT year, month, sales, false FROM monthly_figures ANTI JOIN restated USING (year, month)
) GROUP BY ALL
"""

FIGURES_WIDE_EXPORT = f"""
WITH {FIGURES_CTE}, calendar AS (
    SELECT *, unnest(range(1, 13)) AS month FROM (SELECT DISTINCT category, year FROM figures)
)
SELECT category, year, count(sales)::INT AS months_filled,
       year || ' ' || string_agg(coalesce(round(sales)::HUGEINT::VARCHAR, '(NA)'), ' ' ORDER BY month) AS line
FROM calendar LEFT JOIN figures USING (category, year, month) GROUP BY category, year
"""
