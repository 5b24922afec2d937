"""Trend and seasonal decomposition, estimated with medians for robustness to temporary dips and outliers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.windows import lag_months

_MEDIAN_POLISH_ITERATIONS = 2


def decompose(figures: DataFrame) -> DataFrame:
    """Decompose the log of each cleaned sales figure into ``level + season - drift * age``.

    ``age`` is the number of months before the series' last observation and ``drift`` is its median monthly growth.
    Seasonal effects come from a median polish of the year-by-month table.
    """
    series_window = Window.partitionBy("category")
    year_window = Window.partitionBy("category", "age_years")
    month_window = Window.partitionBy("category", "month")
    log_sales = F.col("log_sales")
    detrended = F.col("flat")
    season = F.col("season")
    components = (
        figures.withColumn("log_sales", F.log("sales"))
        .withColumn("growth", log_sales - lag_months(log_sales, 12))
        .withColumns(
            {
                "age": F.max("month_no").over(series_window) - F.col("month_no"),
                "drift": F.zeroifnull(F.median("growth").over(series_window)) / 12,
            }
        )
        .withColumns(
            {
                "flat": log_sales + F.col("drift") * F.col("age"),
                "age_years": F.floor(F.col("age") / 12),
                "season": F.lit(0.0),
            }
        )
    )
    for _ in range(_MEDIAN_POLISH_ITERATIONS):
        components = components.withColumn(
            "year_level", F.median(detrended - season).over(year_window)
        )
        components = components.withColumn(
            "season", F.median(detrended - F.col("year_level")).over(month_window)
        )
    return components.select(
        *figures.columns, "age", "drift", season, (detrended - season).alias("level")
    )
