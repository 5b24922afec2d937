"""DuckDB SQL equivalents of the queries in :mod:`tillbook.queries.series`."""

from tillbook.queries.shared_sql import FIGURES_CTE, growth_pct_sql

_PRIOR_YEAR_CTE = f"""{FIGURES_CTE}, paired AS (
    SELECT a.*, b.sales AS prior FROM figures a LEFT JOIN figures b ON b.category = a.category AND b.n = a.n - 12
)"""

SERIES_GAP_FILL = f"""
WITH {FIGURES_CTE}, calendar AS (SELECT category, unnest(range(min(n), max(n) + 1)) AS n FROM figures GROUP BY 1)
SELECT c.category, (c.n // 12)::INT AS year, (c.n % 12 + 1)::INT AS month,
       if(a.n = b.n, a.sales, (a.sales * (b.n - c.n) + b.sales * (c.n - a.n)) / (b.n - a.n)) AS sales,
       greatest(b.n - a.n - 1, 0) AS gap_length
FROM calendar c
ASOF JOIN figures a ON a.category = c.category AND a.n <= c.n
ASOF JOIN figures b ON b.category = c.category AND b.n >= c.n
"""

LATEST_YEAR_GROWTH = f"""
WITH {_PRIOR_YEAR_CTE}
SELECT *, rank() OVER (ORDER BY growth_pct DESC) AS growth_rank FROM (
    SELECT category, year, count(*)::INT AS months_compared, sum(sales) AS total_sales, sum(prior) AS prior_year_sales,
           {growth_pct_sql("sum(sales)", "sum(prior)")} AS growth_pct
    FROM paired WHERE prior IS NOT NULL AND year = (SELECT max(year) FROM figures) GROUP BY category, year
)
"""

SERIES_TRAILING_TOTALS = f"""
WITH {_PRIOR_YEAR_CTE}
SELECT a.category, a.year, a.month, a.sales, sum(b.sales) FILTER (b.year = a.year) AS year_to_date,
       CASE WHEN count(*) = 12 THEN sum(b.sales) END AS trailing_12,
       {growth_pct_sql("a.sales", "a.prior")} AS yoy_growth_pct
FROM paired a JOIN figures b ON b.category = a.category AND b.n BETWEEN a.n - 11 AND a.n GROUP BY ALL
"""

SERIES_SEASONAL_ADJUST = f"""
WITH {FIGURES_CTE}, trends AS (
    SELECT a.category, a.year, a.month, a.sales,
           CASE WHEN count(*) = 13 THEN sum(b.sales / if(abs(a.n - b.n) = 6, 24, 12)) END AS trend
    FROM figures a JOIN figures b ON b.category = a.category AND abs(a.n - b.n) <= 6 GROUP BY ALL
), means AS (
    SELECT category, month, avg(sales / trend) AS ratio FROM trends WHERE trend IS NOT NULL GROUP BY ALL
), factors AS (
    SELECT category, month, ratio / avg(ratio) OVER (PARTITION BY category) AS seasonal_factor FROM means
    QUALIFY count(*) OVER (PARTITION BY category) = 12
)
SELECT *, sales / seasonal_factor AS adjusted_sales FROM trends LEFT JOIN factors USING (category, month)
"""

SERIES_DECLINE_SPELLS = f"""
WITH {_PRIOR_YEAR_CTE}, down AS (
    SELECT *, lag(n) OVER (PARTITION BY category ORDER BY n) IS DISTINCT FROM n - 1 AS starts
    FROM paired WHERE sales < prior
), spells AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY category ORDER BY n) AS spell FROM down
)
SELECT category, min(make_date(year, month, 1)) AS first_month, max(make_date(year, month, 1)) AS last_month,
       count(*)::INT AS months, sum(prior - sales) AS lost_sales, min(sales / prior) AS worst_ratio
FROM spells GROUP BY category, spell HAVING count(*) >= 3
"""

SERIES_ANOMALIES = f"""
WITH {_PRIOR_YEAR_CTE}, changes AS (
    SELECT *, ln(sales / prior) AS change FROM paired WHERE prior IS NOT NULL
), usual AS (
    SELECT category, median(change) AS m, mad(change) AS d FROM changes GROUP BY 1 HAVING count(*) >= 24 AND d >= 1e-9
)
SELECT category, year, month, sales, prior AS prior_year_sales, (change - m) / (1.4826 * d) AS score
FROM changes JOIN usual USING (category) WHERE abs(score) > 5
"""

SERIES_SHARE_OF_PARENT = f"""
WITH {_PRIOR_YEAR_CTE}
SELECT c.category, c.year, c.month, parent_category, c.sales / p.sales AS share,
       100 * (c.sales - c.prior) / p.prior AS contribution_pct
FROM paired c JOIN series_tree USING (category) JOIN paired p ON p.category = parent_category AND p.n = c.n
"""

SERIES_TREE_ROLLUP = f"""
WITH RECURSIVE {FIGURES_CTE}, climb AS (
    SELECT category AS leaf, category, parent_category, [category] AS path FROM series_tree t
    WHERE NOT EXISTS (SELECT 1 FROM series_tree WHERE parent_category = t.category)
    UNION ALL
    SELECT leaf, t.category, t.parent_category, list_append(path, t.category)
    FROM climb JOIN series_tree t ON t.category = climb.parent_category WHERE NOT list_contains(path, t.category)
), sums AS (
    SELECT climb.category, year, month, count(*) AS leaf_count, sum(sales) AS leaf_sales,
           max(len(path) - 1)::INT AS deepest_leaf
    FROM climb JOIN figures ON figures.category = leaf WHERE len(path) > 1 GROUP BY ALL
)
SELECT sums.*, sales AS own_sales, leaf_sales / sales AS coverage
FROM sums LEFT JOIN figures USING (category, year, month)
"""
