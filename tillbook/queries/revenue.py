"""Reports on the retailer's own revenue, products and prices, from ``sale_transactions``.

Revenue reports use sales with a valid date and finite revenue, including returns, and round totals to cents. Price
reports use *purchases*: sales with a non-null product, a positive quantity and a positive price.
"""

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators import prices, products, revenue
from tillbook.sources.tables import read_table


def category_revenue_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue per category with month-over-month and year-over-year growth percentages.

    Growth is null when the comparison month has no sales or zero total revenue.
    """
    return revenue.revenue_growth(_sales(spark, data_dir))


def revenue_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up revenue, units and transaction counts by month, quarter, year and all time for drill-down reporting.

    Each ``period`` has per-category rows and an overall total flagged ``all_categories``. All sales are included;
    those without a date appear at each level under a null year.
    """
    return revenue.subtotals(_sales(spark, data_dir))


def category_share_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's ``share`` of monthly revenue and its rank. Equal revenues share a rank.

    ``rank_gain`` is the improvement in rank since the previous calendar month.
    """
    return revenue.share_by_month(_sales(spark, data_dir))


def daily_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue per category with rolling 7-day, rolling 28-day and month-to-date totals.

    Only days with sales get a row. The rolling windows span calendar days, so every weekday is equally represented.
    """
    return revenue.daily_trend(_sales(spark, data_dir))


def revenue_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change in each category's monthly revenue after month-end close, on the sixth of the next month.

    ``late_revenue`` and ``late_rows`` cover sales uploaded on or after the close date. ``max_delay_days`` is the
    longest delay between sale and upload among the month's sales.
    """
    return revenue.late_revenue_restatement(_sales(spark, data_dir))


def own_vs_market_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each category's monthly year-over-year growth with that of the overall market.

    ``own_ratio`` and ``market_ratio`` divide each month by the same month of the prior year; the latter uses the
    national series in ``monthly_figures``. A ``relative_growth`` above 1 means the category outperformed the market.
    """
    return revenue.growth_against_market(
        _sales(spark, data_dir), read_table(spark, data_dir, "monthly_figures")
    )


def top_products_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five products by revenue per category and month, with their ``position`` and units sold.

    Ties are broken by product name.
    """
    return products.top_products(_sales(spark, data_dir))


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products with positive all-time revenue and assign each an ABC class.

    Class A covers the first 80% of cumulative revenue, class B the next 15% and class C the remainder. A product that
    straddles a threshold is assigned to the higher class.
    """
    return products.abc_classes(_sales(spark, data_dir))


def product_launch_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track sales over time for product cohorts, grouped by quarter of first sale.

    Returns the active product count and revenue per ``cohort`` and ``age_quarters``. Dates outside 1992 to 2030 are
    excluded as invalid.
    """
    return products.launch_cohorts(_sales(spark, data_dir))


def price_volume_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each category's year-over-year revenue change into price, volume and assortment effects.

    Products sold in both years contribute ``volume_effect`` (at prior-year prices) and ``price_effect`` (at
    current-year volumes). These two effects plus ``new_revenue`` minus ``lost_revenue`` equal the total change.
    """
    return prices.price_volume_bridge(_sales(spark, data_dir))


def product_price_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each product's price history from its sales, since no price list is stored.

    The daily price is the most frequent price paid. Each row covers consecutive selling days at the same price and
    includes the ``previous_price``. Days without sales do not end a period.
    """
    return prices.price_periods(_sales(spark, data_dir))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales priced above five times or below one fifth of the product's median, e.g. cents entered as dollars.

    Uses all sales with a non-null product and a positive price. Products with fewer than five such sales are skipped.
    """
    return prices.find_price_outliers(_sales(spark, data_dir))


def category_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a chained monthly price index per category (base 100) to separate price increases from real growth.

    A month's ``link`` is the geometric mean of the price ratios of products also sold in the previous month, so
    assortment changes do not affect it. The index is the cumulative product of the links.
    """
    return prices.price_index(_sales(spark, data_dir))


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price elasticity per category: the percentage change in units per sale for a 1% price increase.

    Only within-product variation is used, because expensive products tend to sell in smaller quantities regardless.
    ``elasticity`` is null if no product's price varied.
    """
    return prices.price_elasticity(_sales(spark, data_dir))


def _sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sale_transactions")
