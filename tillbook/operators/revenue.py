"""Revenue reports per category. Each report first aggregates sales by category and day or month."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.calendar import month_index, utc_day
from tillbook.functions.columns import first_matching_rule
from tillbook.functions.numbers import growth_pct, is_positive, to_cents
from tillbook.functions.windows import lag_months
from tillbook.operators.sales import (
    daily_revenue,
    filter_dated_sales,
    monthly_revenue,
    monthly_totals,
    filter_valued_sales,
)
from tillbook.schemas import CATEGORY_MONTH_KEY


def revenue_growth(sales: DataFrame) -> DataFrame:
    """Compute month-over-month and year-over-year revenue growth for each category and calendar month."""
    revenue = F.col("revenue")
    return (
        _monthly_revenue_with_month_no(sales)
        .select(
            *CATEGORY_MONTH_KEY,
            revenue,
            lag_months(revenue, 1).alias("prev_month_revenue"),
            lag_months(revenue, 12).alias("prior_year_revenue"),
        )
        .withColumn("mom_growth_pct", growth_pct(revenue, F.col("prev_month_revenue")))
        .withColumn("yoy_growth_pct", growth_pct(revenue, F.col("prior_year_revenue")))
    )


def subtotals(sales: DataFrame) -> DataFrame:
    """Roll up totals by month, quarter, year and all time, both per category and across all categories."""
    period_cols = ["year", "quarter", "month"]
    grouping_sets = [
        scope + period_cols[:depth]
        for scope in (["category"], [])
        for depth in range(len(period_cols) + 1)
    ]
    period = first_matching_rule(
        {name: F.grouping(name) == 0 for name in reversed(period_cols)}
    ).otherwise("all")
    measures = ["total_revenue", "total_quantity", "transaction_count"]
    return (
        monthly_totals(sales)
        .withColumn("quarter", F.ceil(F.col("month") / 3).cast("int"))
        .groupingSets(grouping_sets, "category", *period_cols)
        .agg(
            period.alias("period"),
            (F.grouping("category") == 1).alias("all_categories"),
            *(F.sum(name).alias(name) for name in measures),
        )
        .withColumn("total_revenue", to_cents(F.col("total_revenue")))
        .select("period", "all_categories", "category", *period_cols, *measures)
    )


def share_by_month(sales: DataFrame) -> DataFrame:
    """Compute each category's monthly revenue share, rank and rank gain since the previous month."""
    month_window = Window.partitionBy("year", "month")
    return (
        _monthly_revenue_with_month_no(sales)
        .withColumn(
            "share",
            F.try_divide("revenue", to_cents(F.sum("revenue").over(month_window))),
        )
        .withColumn(
            "revenue_rank", F.rank().over(month_window.orderBy(F.desc("revenue")))
        )
        .withColumn("rank_gain", lag_months("revenue_rank", 1) - F.col("revenue_rank"))
        .select(
            "year", "month", "category", "revenue", "share", "revenue_rank", "rank_gain"
        )
    )


def daily_trend(sales: DataFrame) -> DataFrame:
    """Compute daily revenue per category, with rolling sums over 7 and 28 calendar days and a month-to-date total."""
    category_window = Window.partitionBy("category").orderBy(F.unix_date("sale_day"))
    windows = {
        "trailing_7": category_window.rangeBetween(-6, 0),
        "trailing_28": category_window.rangeBetween(-27, 0),
        "month_to_date": Window.partitionBy(CATEGORY_MONTH_KEY).orderBy("sale_day"),
    }
    trend_df = daily_revenue(sales)
    for name, window in windows.items():
        trend_df = trend_df.withColumn(name, F.sum("revenue").over(window))
    return trend_df.select(
        "category",
        "sale_day",
        *(to_cents(F.col(name)).alias(name) for name in ("revenue", *windows)),
    )


def late_revenue_restatement(sales: DataFrame, closing_day: int = 6) -> DataFrame:
    """Split each category's monthly revenue into revenue at month-end close and late-arriving revenue.

    A sale is late if it was uploaded on or after ``closing_day`` of the following month.
    """
    is_late = F.col("upload_day") >= F.date_add(F.last_day("sale_day"), closing_day)
    return (
        filter_dated_sales(
            filter_valued_sales(sales).withColumn(
                "upload_day", utc_day(F.col("uploaded_at"))
            )
        )
        .withColumn("late", is_late)
        .groupBy(CATEGORY_MONTH_KEY)
        .agg(
            to_cents(F.sum(F.when(F.col("late"), 0).otherwise(F.col("revenue")))).alias(
                "revenue_at_close"
            ),
            to_cents(F.sum(F.when(F.col("late"), F.col("revenue")).otherwise(0))).alias(
                "late_revenue"
            ),
            F.count_if("late").alias("late_rows"),
            F.max(F.datediff("upload_day", "sale_day")).alias("max_delay_days"),
        )
    )


def growth_against_market(
    sales: DataFrame, figures: DataFrame, market: str = "all_trade_national"
) -> DataFrame:
    """Compute each category's monthly year-over-year growth relative to that of the ``market`` series."""
    market_growth = (
        figures.filter(
            (F.col("category") == market)
            & is_positive(F.col("sales"))
            & F.col("month").between(1, 12)
        )
        .groupBy("month", month_index().alias("month_no"))
        .agg(F.max("sales").alias("sales"))
        .select(
            "month_no",
            (F.col("sales") / lag_months("sales", 12, "month")).alias("market_ratio"),
        )
    )
    return (
        _monthly_revenue_with_month_no(sales)
        .filter(F.col("revenue") > 0)
        .withColumn("own_ratio", F.col("revenue") / lag_months("revenue", 12))
        .filter(F.col("own_ratio").isNotNull())
        .join(market_growth, "month_no", "left")
        .select(*CATEGORY_MONTH_KEY, "revenue", "own_ratio", "market_ratio")
        .withColumn("relative_growth", F.try_divide("own_ratio", "market_ratio"))
    )


def _monthly_revenue_with_month_no(sales: DataFrame) -> DataFrame:
    return monthly_revenue(sales).withColumn("month_no", month_index())
