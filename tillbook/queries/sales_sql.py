"""DuckDB SQL equivalents of the queries in :mod:`tillbook.queries.sales`."""

from tillbook.queries.shared_sql import (
    FITS_WAREHOUSE_PREDICATE,
    LATEST_VERSION_ORDER,
    SALES_CTE,
    monthly_totals_sql,
    round_total_sql,
)

_TOTAL_REVENUE_EXPR = f"{round_total_sql('sum(revenue)')} AS total_revenue"

AGG_CATEGORY_MONTH = f"WITH {SALES_CTE} {monthly_totals_sql('sales')}"

CRAWL_PROCESSED_FOLDER = AGG_CATEGORY_MONTH

WAREHOUSE_RELOAD = f"""
SELECT * REPLACE (year::SMALLINT AS year, month::SMALLINT AS month) FROM ({AGG_CATEGORY_MONTH}) WHERE {FITS_WAREHOUSE_PREDICATE}
"""

STG_SALES = WAREHOUSE_RELOAD

FCT_SALES_BY_CATEGORY = f"""
WITH {SALES_CTE}
SELECT category, {_TOTAL_REVENUE_EXPR}, sum(quantity)::BIGINT AS total_quantity, count(*) AS transaction_count
FROM sales WHERE {FITS_WAREHOUSE_PREDICATE} GROUP BY category
"""

FCT_SALES_OVER_TIME = f"""
WITH {SALES_CTE}
SELECT year, month, make_date(year, month, 1) AS sale_month, {_TOTAL_REVENUE_EXPR}, sum(quantity)::BIGINT AS total_quantity
FROM sales WHERE {FITS_WAREHOUSE_PREDICATE} GROUP BY year, month
"""

TILE_REVENUE_OVER_TIME = f"""
WITH {SALES_CTE} SELECT make_date(year, month, 1) AS sale_month, {_TOTAL_REVENUE_EXPR} FROM sales GROUP BY 1
"""

TILE_REVENUE_BY_CATEGORY = (
    f"WITH {SALES_CTE} SELECT category, {_TOTAL_REVENUE_EXPR} FROM sales GROUP BY 1"
)

_TILE_SALES_CTE = f"""{SALES_CTE}, tile_sales AS (
    SELECT 'over_time' AS tile, make_date(year, month, 1) AS sale_month, NULL::VARCHAR AS label, revenue,
           {FITS_WAREHOUSE_PREDICATE} AS fits
    FROM sales
    UNION ALL
    SELECT 'by_category', NULL, category, revenue, {FITS_WAREHOUSE_PREDICATE} FROM sales
)"""

DASHBOARD_TILES_EXPORT = f"""
WITH {_TILE_SALES_CTE}
SELECT tile, row_number() OVER (
           PARTITION BY tile ORDER BY sale_month NULLS LAST, total_revenue DESC NULLS LAST, category NULLS LAST
       )::INT AS position, sale_month, category, total_revenue
FROM (SELECT tile, sale_month, label AS category, round(sum(revenue), 2) AS total_revenue FROM tile_sales GROUP BY ALL)
"""

DASHBOARD_BACKENDS_RECONCILE = f"""
WITH {_TILE_SALES_CTE}
SELECT tile, sale_month, label AS category, round(sum(revenue), 2) AS processed_revenue,
       round(sum(revenue) FILTER (fits), 2) AS mart_revenue,
       processed_revenue IS NOT DISTINCT FROM mart_revenue AS agree
FROM tile_sales GROUP BY tile, sale_month, label
"""

TRANSACTIONS_UPSERT = f"""
SELECT *, count(*) OVER (PARTITION BY id) AS versions FROM sale_transactions WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY {LATEST_VERSION_ORDER}) = 1
"""

PROCESSED_INCREMENTAL_REFRESH = f"""
WITH {SALES_CTE}
SELECT category, sum(quantity)::BIGINT AS total_quantity, {_TOTAL_REVENUE_EXPR}, count(*) AS transaction_count, year, month,
       CASE WHEN max(upload_date) < DATE '2025-12-01' THEN 'kept'
            WHEN min(upload_date) >= DATE '2025-12-01' THEN 'inserted' ELSE 'updated' END AS change
FROM sales GROUP BY category, year, month
"""
