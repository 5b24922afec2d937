"""DuckDB SQL equivalents of the queries in :mod:`tillbook.queries.revenue`."""

from tillbook.queries.shared_sql import SALES_CTE, round_total_sql

_MONTHLY_REVENUE_CTE = f"""{SALES_CTE}, months AS (
    SELECT category, year, month, year * 12 + month AS n, round(sum(revenue), 2) AS revenue FROM valued GROUP BY ALL
)"""

CATEGORY_REVENUE_GROWTH = f"""
WITH {_MONTHLY_REVENUE_CTE}
SELECT a.category, a.year, a.month, a.revenue, m.revenue AS prev_month_revenue, y.revenue AS prior_year_revenue,
       100 * (a.revenue - m.revenue) / nullif(m.revenue, 0) AS mom_growth_pct,
       100 * (a.revenue - y.revenue) / nullif(y.revenue, 0) AS yoy_growth_pct
FROM months a
LEFT JOIN months m ON m.category IS NOT DISTINCT FROM a.category AND m.n = a.n - 1
LEFT JOIN months y ON y.category IS NOT DISTINCT FROM a.category AND y.n = a.n - 12
"""

REVENUE_SUBTOTALS = f"""
WITH {SALES_CTE}, scopes AS (
    SELECT *, unnest([false, true]) AS all_categories FROM sales
), periods AS (
    SELECT *, unnest(['month', 'quarter', 'year', 'all']) AS period FROM scopes
)
SELECT period, all_categories, if(all_categories, NULL, category) AS category, if(period = 'all', NULL, year) AS year,
       if(period IN ('month', 'quarter'), quarter(sale_day)::INT, NULL) AS quarter,
       if(period = 'month', month, NULL) AS month, round(sum(revenue), 2) AS total_revenue,
       sum(quantity)::BIGINT AS total_quantity, count(*) AS transaction_count
FROM periods GROUP BY 1, 2, 3, 4, 5, 6
"""

CATEGORY_SHARE_BY_MONTH = f"""
WITH {_MONTHLY_REVENUE_CTE}, ranked AS (
    SELECT *, revenue / nullif(round(sum(revenue) OVER (PARTITION BY n), 2), 0) AS share,
           rank() OVER (PARTITION BY n ORDER BY revenue DESC)::INT AS revenue_rank
    FROM months
)
SELECT a.year, a.month, a.category, a.revenue, a.share, a.revenue_rank, b.revenue_rank - a.revenue_rank AS rank_gain
FROM ranked a LEFT JOIN ranked b ON b.category IS NOT DISTINCT FROM a.category AND b.n = a.n - 1
"""

DAILY_REVENUE_TREND = f"""
WITH {SALES_CTE}, days AS (SELECT category, sale_day, month, sum(revenue) AS revenue FROM valued GROUP BY ALL)
SELECT a.category, a.sale_day, round(a.revenue, 2) AS revenue,
       round(sum(b.revenue) FILTER (a.sale_day - b.sale_day < 7), 2) AS trailing_7,
       round(sum(b.revenue) FILTER (a.sale_day - b.sale_day < 28), 2) AS trailing_28,
       round(sum(b.revenue) FILTER (a.month = b.month), 2) AS month_to_date
FROM days a JOIN days b ON b.category IS NOT DISTINCT FROM a.category AND a.sale_day - b.sale_day BETWEEN 0 AND 30
GROUP BY ALL
"""

REVENUE_RESTATEMENT = f"""
WITH {SALES_CTE}, marked AS (
    SELECT *, upload_date >= make_date(year, month, 6) + INTERVAL 1 MONTH AS late FROM valued
)
SELECT category, year, month, round(sum(if(late, 0, revenue)), 2) AS revenue_at_close,
       round(sum(if(late, revenue, 0)), 2) AS late_revenue, count(*) FILTER (late) AS late_rows,
       max(upload_date - sale_day)::INT AS max_delay_days
FROM marked GROUP BY ALL
"""

OWN_VS_MARKET_GROWTH = f"""
WITH {_MONTHLY_REVENUE_CTE}, market AS (
    SELECT year, month, max(sales) AS sales FROM monthly_figures
    WHERE category = 'all_trade_national' AND isfinite(sales) AND sales > 0 GROUP BY ALL
)
SELECT a.category, a.year, a.month, a.revenue, a.revenue / b.revenue AS own_ratio, x.sales / y.sales AS market_ratio,
       own_ratio / market_ratio AS relative_growth
FROM months a JOIN months b ON b.category IS NOT DISTINCT FROM a.category AND b.n = a.n - 12
LEFT JOIN market x ON x.year = a.year AND x.month = a.month
LEFT JOIN market y ON y.year = b.year AND y.month = b.month
WHERE a.revenue > 0 AND b.revenue > 0
"""

TOP_PRODUCTS_BY_MONTH = f"""
WITH {SALES_CTE}, products AS (
    SELECT category, year, month, product, round(sum(revenue), 2) AS revenue, sum(quantity)::BIGINT AS units
    FROM valued WHERE product IS NOT NULL GROUP BY ALL
)
SELECT category, year, month,
       row_number() OVER (PARTITION BY category, year, month ORDER BY revenue DESC, product)::INT AS position,
       product, revenue, units
FROM products QUALIFY position <= 5
"""

PRODUCT_ABC_CLASSES = f"""
WITH {SALES_CTE}, products AS (
    SELECT product, round(sum(revenue) * 100)::HUGEINT AS cents FROM sales
    WHERE product IS NOT NULL AND isfinite(revenue) GROUP BY 1 HAVING cents > 0
), running AS (
    SELECT *, row_number() OVER best AS position, sum(cents) OVER best AS through, sum(cents) OVER () AS total
    FROM products WINDOW best AS (ORDER BY cents DESC, product)
)
SELECT product, cents / 100 AS revenue, position, through / total AS cumulative_share,
       CASE WHEN 100 * (through - cents) < 80 * total THEN 'A'
            WHEN 100 * (through - cents) < 95 * total THEN 'B' ELSE 'C' END AS abc_class
FROM running
"""

PRODUCT_LAUNCH_COHORTS = f"""
WITH {SALES_CTE}, launched AS (
    SELECT *, date_trunc('quarter', min(sale_day) OVER (PARTITION BY product))::DATE AS cohort
    FROM valued WHERE product IS NOT NULL AND year BETWEEN 1992 AND 2030
), sizes AS (
    SELECT cohort, count(DISTINCT product) AS cohort_size FROM launched GROUP BY 1
)
SELECT cohort, date_diff('quarter', cohort, sale_day)::INT AS age_quarters, cohort_size,
       count(DISTINCT product) AS active_products, round(sum(revenue), 2) AS revenue
FROM launched JOIN sizes USING (cohort) GROUP BY ALL
"""

PRICE_VOLUME_BRIDGE = f"""
WITH {SALES_CTE}, sold AS (
    SELECT category, product, year, sum(quantity) AS q, sum(revenue) AS r
    FROM purchases WHERE category IS NOT NULL AND year IS NOT NULL GROUP BY ALL
), sold_before AS (
    SELECT category, product, year + 1 AS year, q AS q0, r AS r0 FROM sold
)
SELECT category, year, {round_total_sql("coalesce(sum((q - q0) * (r0 / q0)), 0)")} AS volume_effect,
       {round_total_sql("coalesce(sum((r / q - r0 / q0) * q), 0)")} AS price_effect,
       {round_total_sql("sum(if(q0 IS NULL, r, 0))")} AS new_revenue, {round_total_sql("sum(if(q IS NULL, r0, 0))")} AS lost_revenue
FROM sold FULL JOIN sold_before USING (category, product, year) GROUP BY ALL HAVING count(q) > 0 AND count(q0) > 0
"""

PRODUCT_PRICE_PERIODS = f"""
WITH {SALES_CTE}, days AS (
    SELECT product, sale_day, unit_price FROM purchases WHERE sale_day IS NOT NULL GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (PARTITION BY product, sale_day ORDER BY count(*) DESC, unit_price) = 1
), runs AS (
    SELECT *, row_number() OVER (PARTITION BY product ORDER BY sale_day)
              - row_number() OVER (PARTITION BY product, unit_price ORDER BY sale_day) AS run
    FROM days
)
SELECT product, min(sale_day) AS first_day, max(sale_day) AS last_day, unit_price, count(*) AS selling_days,
       lag(unit_price) OVER (PARTITION BY product ORDER BY min(sale_day)) AS previous_price
FROM runs GROUP BY product, unit_price, run
"""

PRICE_OUTLIERS = """
WITH priced AS (
    SELECT * FROM sale_transactions WHERE product IS NOT NULL AND isfinite(unit_price) AND unit_price > 0
), usual AS (
    SELECT product, list(unit_price ORDER BY unit_price) AS prices,
           (prices[(count(*) + 1) // 2] + prices[count(*) // 2 + 1]) / 2 AS median_price
    FROM priced GROUP BY 1 HAVING count(*) >= 5
)
SELECT id, product, sale_date, unit_price, median_price, unit_price / median_price AS ratio
FROM priced JOIN usual USING (product) WHERE unit_price > 5 * median_price OR unit_price < median_price / 5
"""

CATEGORY_PRICE_INDEX = f"""
WITH {SALES_CTE}, prices AS (
    SELECT category, product, year, month, year * 12 + month AS n, sum(revenue) / sum(quantity) AS price
    FROM purchases WHERE category IS NOT NULL AND year IS NOT NULL GROUP BY ALL
), links AS (
    SELECT a.category, a.year, a.month, count(b.price) AS matched_products,
           coalesce(geomean(a.price / b.price), 1) AS link
    FROM prices a LEFT JOIN prices b ON b.category = a.category AND b.product = a.product AND b.n = a.n - 1 GROUP BY ALL
)
SELECT *, 100 * product(link) OVER (PARTITION BY category ORDER BY year, month) AS price_index FROM links
"""

PRICE_ELASTICITY = f"""
WITH {SALES_CTE}, centred AS (
    SELECT category, product, ln(unit_price) - avg(ln(unit_price)) OVER own AS x,
           ln(quantity) - avg(ln(quantity)) OVER own AS y, min(unit_price) OVER own < max(unit_price) OVER own AS varies
    FROM purchases WHERE category IS NOT NULL WINDOW own AS (PARTITION BY category, product)
)
SELECT * REPLACE (if(abs(elasticity) <= 1e-9, 0, elasticity) AS elasticity) FROM (
    SELECT category, count(*) AS sale_count, count(DISTINCT product) AS product_count,
           sum(x * y) FILTER (varies) / sum(x * x) FILTER (varies) AS elasticity
    FROM centred GROUP BY 1
)
"""
