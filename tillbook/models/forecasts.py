"""Forecast one year from the preceding years. Each forecast includes that year's actuals for backtesting."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.calendar import (
    value_in_month,
    month_index,
    build_monthly_array,
    split_month_index,
)
from tillbook.functions.numbers import clamp
from tillbook.models.decomposition import decompose
from tillbook.operators.sales import monthly_revenue
from tillbook.schemas import CATEGORY_MONTH_KEY

# The level is the median of this many latest observations: enough to resist an outlier, few enough to track a shift.
_LEVEL_WINDOW_SIZE = 9
# Bound on the log forecast that keeps exp() within the range of a double.
_MAX_LOG = 700.0
# Fraction of a category's historical annual growth that is expected to continue.
_GROWTH_DAMPING = 0.7
# Weight of each adjacent month when smoothing the seasonal ratios.
_NEIGHBOUR_WEIGHT = 0.2


def forecast_series(
    figures: DataFrame, year: int, min_observations: int = 24
) -> DataFrame:
    """Forecast each active series by extrapolating its recent level with its drift and seasonality."""
    recency_rank = F.row_number().over(Window.partitionBy("category").orderBy("age"))
    models = (
        decompose(figures.filter(F.col("year") < year))
        .withColumn("recency", recency_rank)
        .groupBy("category")
        .agg(
            F.count("*").alias("figures"),
            F.max("month_no").alias("last_month_no"),
            F.max("drift").alias("drift"),
            F.median(
                F.when(F.col("recency") <= _LEVEL_WINDOW_SIZE, F.col("level"))
            ).alias("level"),
            _aggregate_by_calendar_month(F.max, F.col("season")).alias("seasons"),
        )
        .filter(
            (F.col("figures") >= min_observations)
            & (F.col("last_month_no") >= (year - 1) * 12)
        )
    )
    log_forecast = (
        F.col("level")
        + F.col("season")
        + F.col("drift") * (month_index() - F.col("last_month_no"))
    )
    forecast = F.exp(clamp(log_forecast, -_MAX_LOG, _MAX_LOG))
    actuals = figures.filter(F.col("year") == year).select(
        "category", "month", F.col("sales").alias("actual")
    )
    return (
        _explode_months(models, year)
        .withColumn("season", F.element_at("seasons", F.col("month")))
        .join(actuals, ["category", "month"], "left")
        .select(*CATEGORY_MONTH_KEY, forecast.alias("forecast"), "actual")
    )


def forecast_revenue(
    sales: DataFrame, year: int, history_years: int = 3, min_months: int = 12
) -> DataFrame:
    """Forecast each category's monthly revenue as its damped annual trend times a seasonal ratio.

    The seasonal ratio is a month's revenue relative to its year's mean. Ratios are medians across years, smoothed over
    adjacent months, because a single mispriced sale can double a month's revenue. History starts at a category's first
    sale; later months without sales are filled with zero.
    """
    start_month_no = year * 12
    month_no = F.col("month_no")
    year_mean = F.col("year_mean")
    categories = (
        monthly_revenue(sales.filter(F.col("category").isNotNull()))
        .filter(F.col("year").between(year - history_years, year))
        .withColumn("month_no", month_index())
        .groupBy("category")
        .agg(
            F.map_from_entries(F.collect_list(F.struct(month_no, "revenue"))).alias(
                "revenues"
            ),
            F.min(month_no).alias("first_month_no"),
            F.count_if(month_no < start_month_no).alias("months_sold"),
        )
        .filter(F.col("months_sold") >= min_months)
    )
    models = (
        categories.withColumn(
            "month_no",
            F.explode(F.sequence("first_month_no", F.lit(start_month_no - 1))),
        )
        .select(
            "*",
            *split_month_index(month_no),
            F.zeroifnull(F.try_element_at("revenues", month_no)).alias("revenue"),
        )
        .withColumn(
            "year_mean", F.avg("revenue").over(Window.partitionBy("category", "year"))
        )
        .groupBy("category")
        .agg(
            (
                F.max_by(year_mean, "year")
                + _GROWTH_DAMPING * F.zeroifnull(F.regr_slope(year_mean, "year"))
            ).alias("level"),
            _aggregate_by_calendar_month(
                F.median, F.when(year_mean > 0, F.col("revenue") / year_mean)
            ).alias("ratios"),
            F.first("revenues").alias("revenues"),
        )
    )
    prev_ratio, current_ratio, next_ratio = (
        F.col("ratios")[F.pmod(F.col("month") - 1 + offset, 12)]
        for offset in (-1, 0, 1)
    )
    smoothed_ratio = current_ratio + _NEIGHBOUR_WEIGHT * (
        prev_ratio + next_ratio - 2 * current_ratio
    )
    return _explode_months(models, year).select(
        *CATEGORY_MONTH_KEY,
        (
            F.greatest("level", F.lit(0.0)) * F.greatest(smoothed_ratio, F.lit(0.0))
        ).alias("forecast"),
        F.zeroifnull(F.try_element_at("revenues", month_index())).alias("actual"),
    )


def _aggregate_by_calendar_month(
    agg_fn: Callable[[Column], Column], value: Column
) -> Column:
    """Aggregate ``value`` into an array of twelve, January to December, with 0 for months without values."""
    return build_monthly_array(
        lambda month: F.zeroifnull(agg_fn(value_in_month(month, value)))
    )


def _explode_months(models: DataFrame, year: int) -> DataFrame:
    return models.withColumn("year", F.lit(year)).withColumn(
        "month", F.explode(F.sequence(F.lit(1), F.lit(12)))
    )
