"""DuckDB reference queries for the :mod:`tillbook.queries.quality` queries that have exact results."""

from tillbook.queries.shared_sql import SALES_CTE


def _column_profile_sql(name: str) -> str:
    max_bytes = (
        f"max(strlen({name}))"
        if name in ("product", "category", "sale_date")
        else "NULL"
    )
    return f"""
    SELECT '{name}' AS column_name, count(*) AS row_count, count(*) - count({name}) AS null_count,
           count(DISTINCT {name}) AS distinct_count,
           (SELECT coalesce(max(n), 0) FROM (SELECT count({name}) AS n FROM sale_transactions GROUP BY {name}))
               AS top_count,
           {max_bytes}::INT AS max_bytes
    FROM sale_transactions"""


TRANSACTIONS_PROFILE = " UNION ALL ".join(
    map(
        _column_profile_sql,
        ("id", "product", "category", "quantity", "unit_price", "sale_date"),
    )
)

TRANSACTIONS_QUALITY_CHECKS = f"""
WITH {SALES_CTE}, checked AS (
    SELECT upload_date, id IS NULL AS no_id, count(id) OVER (PARTITION BY id) > 1 AS repeated,
           coalesce(category = '' OR strlen(category) > 64, true) AS misfiled, coalesce(quantity, 0) = 0 AS no_units,
           coalesce(NOT isfinite(unit_price) OR unit_price <= 0, true) AS mispriced,
           coalesce(sale_day > upload_date, true) AS misdated
    FROM sales
)
SELECT upload_date, count(*) AS row_count, count(*) FILTER (no_id) AS missing_id,
       count(*) FILTER (repeated) AS repeated_id, count(*) FILTER (misfiled) AS bad_category,
       count(*) FILTER (no_units) AS bad_quantity, count(*) FILTER (mispriced) AS bad_price,
       count(*) FILTER (misdated) AS bad_date,
       count(*) FILTER (NOT (no_id OR repeated OR misfiled OR no_units OR mispriced OR misdated)) AS clean
FROM checked GROUP BY 1
"""

CATEGORY_SPELLING_CLEANUP = rf"""
WITH {SALES_CTE}, spellings AS (
    SELECT category, trim(regexp_replace(lower(nfc_normalize(category)), '[ \t\n\v\f\r]+', ' ', 'g'), ' ') AS match_key,
           count(*) AS row_count, coalesce(sum(revenue) FILTER (isfinite(revenue)), 0) AS revenue
    FROM sales WHERE category IS NOT NULL GROUP BY category
)
SELECT category, match_key,
       first(category) OVER (PARTITION BY match_key ORDER BY row_count DESC, category) AS canonical,
       row_count, round(sum(revenue) OVER (PARTITION BY match_key), 2) AS merged_revenue
FROM spellings
"""

APPROX_FREQUENT_PRODUCTS = f"""
WITH {SALES_CTE}
SELECT year, product, (sum(count(*)) OVER (PARTITION BY year))::BIGINT AS year_sales, count(*) AS estimated_count
FROM sales WHERE product IS NOT NULL AND year IS NOT NULL GROUP BY year, product
QUALIFY 200 * estimated_count >= year_sales
"""
