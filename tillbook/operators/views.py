"""The three reporting views over a table of trade figures.

They are written in SQL so that each definition can back both a persistent catalog view and a DataFrame transformation.
"""

from pyspark.sql import DataFrame

MONTHLY = """
SELECT year, month, category, sales, date, sales * 1000000 AS sales_dollars
FROM {figures}
WHERE sales > 0 AND NOT isnan(sales) AND year IS NOT NULL AND month IS NOT NULL
"""

_YEARLY_TOTALS = """
WITH totals AS (
    SELECT year, category, sum(sales) AS total FROM {figures}
    WHERE year IS NOT NULL AND sales IS NOT NULL
    GROUP BY year, category
), a_year_later AS (
    SELECT try_add(year, 1) AS year, category, total FROM totals
)"""

# Emit each total under its own year and the next, so both union branches share one scan. A join would filter nulls
# from one side only and therefore scan twice. A filter on year still prunes partitions, which a window function would
# prevent. Rows with a null category do not form a single series, so they get no prior-year total.
YOY_GROWTH = f"""{_YEARLY_TOTALS}, both_years AS (
    SELECT year, category, total, NULL AS prior_total FROM totals
    UNION ALL
    SELECT year, category, NULL, if(category IS NULL, NULL, total) FROM a_year_later
), paired AS (
    SELECT year, category, max(total) AS total_sales, max(prior_total) AS prior_year_sales FROM both_years
    GROUP BY year, category
)
SELECT *, round(try_divide(100 * (total_sales - prior_year_sales), prior_year_sales), 2) AS yoy_growth_pct
FROM paired
WHERE total_sales IS NOT NULL
ORDER BY year DESC, category NULLS LAST
"""

YOY_SELF_JOIN = f"""{_YEARLY_TOTALS}
SELECT now.year, now.category, now.total AS total_sales, before.total AS prior_year_sales,
       round(try_divide(100 * (now.total - before.total), before.total), 2) AS yoy_growth_pct
FROM totals now LEFT JOIN a_year_later before ON before.year = now.year AND before.category = now.category
ORDER BY year DESC, category NULLS LAST
"""

# Computes lag(sales) per category and year, ordered by month and sales. A skewed partition could overload one task, so:
#   distinct_rows  deduplicates and counts rows, since the lag of each additional duplicate is its own value;
#   in_bands       computes the lag within bands of the same month's sales, each about 0.1% wide;
#   runs           windows only each band's first and last rows over the whole year, and sorts duplicates in chunks;
#   every_row      explodes the chunks back into individual rows, preserving the sort order.
SEASONALITY = """
WITH distinct_rows AS (
    SELECT year, month, category, sales, count(*) AS copies, signum(sales) * rint(1000 * log1p(abs(sales))) AS band
    FROM {figures}
    WHERE year IS NOT NULL AND month IS NOT NULL AND sales IS NOT NULL
    GROUP BY year, month, category, sales
), in_bands AS (
    SELECT *, lag(sales) OVER same_band AS below, lead(sales) OVER same_band AS above
    FROM distinct_rows
    WINDOW same_band AS (PARTITION BY band, year, month, category ORDER BY sales)
), runs AS (
    SELECT year, month, category, sales, copies, explode(sequence(0, copies - 1, 65536)) AS first_copy,
           coalesce(below, lag(sales) OVER (
               PARTITION BY category, year, if(below IS NULL OR above IS NULL, NULL, band) ORDER BY month, sales
           )) AS before
    FROM in_bands
    ORDER BY year DESC, month DESC, category NULLS LAST, sales, first_copy
), every_row AS (
    SELECT year, month, category, sales, if(copy = 0, before, sales) AS prev_month_sales
    FROM runs LATERAL VIEW explode(sequence(first_copy, least(first_copy + 65536, copies) - 1)) AS copy
)
SELECT *, round(try_divide(100 * (sales - prev_month_sales), prev_month_sales), 2) AS mom_growth_pct
FROM every_row
"""

VIEWS = {
    "retail_sales_monthly": MONTHLY,
    "retail_sales_yoy_growth": YOY_GROWTH,
    "retail_sales_seasonality": SEASONALITY,
}


def monthly_sales(figures: DataFrame) -> DataFrame:
    """Keep rows with a non-null year and month and positive sales, and add ``sales_dollars``."""
    return figures.sparkSession.sql(MONTHLY, figures=figures)


def yoy_growth(figures: DataFrame) -> DataFrame:
    """Compute yearly totals and year-over-year growth per category using a self-join, latest year first."""
    return figures.sparkSession.sql(YOY_SELF_JOIN, figures=figures)


def seasonality(figures: DataFrame) -> DataFrame:
    """Compute each row's growth over the previous row in its category and year, latest month first."""
    return figures.sparkSession.sql(SEASONALITY, figures=figures)
