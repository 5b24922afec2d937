"""Time-series reports on the output of :func:`tillbook.operators.figures.clean_figures`, which bounds series length."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.calendar import month_start, split_month_index
from tillbook.functions.numbers import growth_pct
from tillbook.functions.windows import monthly_window, lag_months
from tillbook.operators.lookups import join_lookup
from tillbook.operators.ordering import with_prefix_sums
from tillbook.schemas import CATEGORY_MONTH_KEY
from tillbook.storage.scratch import materialize

# Scale factor from median absolute deviation (MAD) to standard deviation, for normally distributed data.
MAD_TO_SIGMA = 1.4826


def fill_gaps(figures: DataFrame) -> DataFrame:
    """Fill the missing months of each series by linear interpolation."""
    sales = F.col("sales")
    step = F.col("step")
    span = F.col("span")
    return (
        figures.withColumns(
            {
                "span": F.coalesce(
                    F.lead("month_no").over(monthly_window()) - F.col("month_no"),
                    F.lit(1),
                ).cast("int"),
                "rise": F.zeroifnull(F.lead(sales).over(monthly_window()) - sales),
            }
        )
        .withColumn("step", F.explode(F.sequence(F.lit(0), span - 1)))
        .select(
            "category",
            *split_month_index(F.col("month_no") + step),
            (sales + F.col("rise") * (step / span)).alias("sales"),
            F.when(step == 0, 0).otherwise(span - 1).alias("gap_length"),
        )
    )


def trailing_totals(figures: DataFrame) -> DataFrame:
    """Compute year-to-date totals, trailing twelve-month totals and year-over-year growth for each month."""
    trailing_window = monthly_window().rangeBetween(-11, 0)
    return (
        figures.withColumns(
            {
                "trailing_12": F.when(
                    F.count("*").over(trailing_window) == 12,
                    F.sum("sales").over(trailing_window),
                ),
                "yoy_growth_pct": F.round(
                    growth_pct(F.col("sales"), lag_months("sales", 12)), 2
                ),
            }
        )
        .withColumn(
            "year_to_date", F.sum("sales").over(monthly_window("category", "year"))
        )
        .select(
            *CATEGORY_MONTH_KEY,
            "sales",
            "year_to_date",
            "trailing_12",
            "yoy_growth_pct",
        )
    )


def like_for_like_growth(figures: DataFrame, year: int | None) -> DataFrame:
    """Rank series by year-over-year growth in ``year``, comparing only the months present in both years."""
    target_year = F.lit(year).cast("int")
    current_total = F.sum("sales")
    prior_total = F.sum("prior")
    growth = materialize(
        figures.filter(F.col("year").between(target_year - 1, target_year))
        .withColumn("prior", lag_months("sales", 12))
        .filter(F.col("prior").isNotNull())
        .groupBy("category", "year")
        .agg(
            F.count("*").cast("int").alias("months_compared"),
            current_total.alias("total_sales"),
            prior_total.alias("prior_year_sales"),
            F.round(growth_pct(current_total, prior_total), 2).alias("growth_pct"),
        )
    )
    # Compute ranks over the distinct growth rates, so a rate shared by many series is sorted as a single row.
    rate = F.col("growth_pct")
    rate_counts = with_prefix_sums(
        growth.groupBy(rate).count(), [rate.desc()], {"faster": F.col("count")}
    )
    ranks = rate_counts.select(rate, (F.col("faster") + 1).alias("growth_rank"))
    return join_lookup(growth, ranks, "growth_pct").select(
        *growth.columns, "growth_rank"
    )


def centred_trend(value: Column | str) -> Column:
    """Return the centred 2x12 moving average, which removes annual seasonality. Null unless all 13 months exist."""
    outer_window = monthly_window().rangeBetween(-6, 6)
    inner_window = monthly_window().rangeBetween(-5, 5)
    return F.when(
        F.count(value).over(outer_window) == 13,
        (F.sum(value).over(outer_window) + F.sum(value).over(inner_window)) / 24,
    )


def seasonal_adjustment(figures: DataFrame) -> DataFrame:
    """Seasonally adjust sales using classical multiplicative decomposition.

    A calendar month's seasonal factor is its mean ratio to the trend, normalized so that the factors average 1.
    """
    calendar_month_window = Window.partitionBy("category", "month")
    series_window = Window.partitionBy("category")
    first_year_ratio = F.when(F.col("year") == F.col("first_year"), F.col("ratio"))
    mean_ratio = F.when(
        F.count(first_year_ratio).over(series_window) == 12,
        F.avg(first_year_ratio).over(series_window),
    )
    return (
        figures.withColumn("trend", centred_trend("sales"))
        .withColumns(
            {
                "ratio": F.avg(F.try_divide("sales", "trend")).over(
                    calendar_month_window
                ),
                "first_year": F.min("year").over(calendar_month_window),
            }
        )
        .select(
            *CATEGORY_MONTH_KEY,
            "sales",
            "trend",
            F.try_divide("ratio", mean_ratio).alias("seasonal_factor"),
        )
        .withColumn("adjusted_sales", F.try_divide("sales", "seasonal_factor"))
    )


def find_decline_spells(figures: DataFrame, min_months: int = 3) -> DataFrame:
    """Find runs of at least ``min_months`` consecutive months of year-over-year decline."""
    sales = F.col("sales")
    prior_year_sales = F.col("prior")
    return (
        figures.withColumn("prior", lag_months(sales, 12))
        .filter(sales < prior_year_sales)
        .withColumn("spell", F.col("month_no") - F.row_number().over(monthly_window()))
        .groupBy("category", "spell")
        .agg(
            F.min(month_start()).alias("first_month"),
            F.max(month_start()).alias("last_month"),
            F.count("*").cast("int").alias("months"),
            F.sum(prior_year_sales - sales).alias("lost_sales"),
            F.min(sales / prior_year_sales).alias("worst_ratio"),
        )
        .filter(F.col("months") >= min_months)
        .drop("spell")
    )


def detect_anomalies(
    figures: DataFrame, threshold: float = 5, min_changes: int = 24
) -> DataFrame:
    """Return figures whose year-over-year log change is an outlier in its series, by robust z-score (median/MAD)."""
    series_window = Window.partitionBy("category")
    return (
        figures.withColumn("prior_year_sales", lag_months("sales", 12))
        .withColumn("change", F.log(F.col("sales") / F.col("prior_year_sales")))
        .filter(F.col("prior_year_sales").isNotNull())
        .withColumns(
            {
                "deviation": F.col("change") - F.median("change").over(series_window),
                "changes": F.count("*").over(series_window),
            }
        )
        .withColumn("spread", F.median(F.abs("deviation")).over(series_window))
        .withColumn("score", F.try_divide("deviation", MAD_TO_SIGMA * F.col("spread")))
        .filter(
            (F.col("changes") >= min_changes)
            & (F.col("spread") >= 1e-9)
            & (F.abs("score") > threshold)
        )
        .select(*CATEGORY_MONTH_KEY, "sales", "prior_year_sales", "score")
    )
