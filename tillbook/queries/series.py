"""Time-series reports on the trade figures in ``monthly_figures``.

Each category is one *series*. Its *figures* are the positive sales values for valid months within the published year
range. Duplicate rows for a month are resolved by keeping the maximum value.
"""

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators import hierarchy, series
from tillbook.operators.figures import (
    clean_figures,
    pivot_figures_by_year,
    get_latest_year,
)
from tillbook.sources.tables import read_table


def series_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing months between each series' first and last figure, for tools that need a continuous time series.

    Missing values are linearly interpolated. ``gap_length`` is the number of consecutive missing months in the gap,
    or 0 for an observed figure.
    """
    return series.fill_gaps(_read_clean_figures(spark, data_dir))


def latest_year_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank series by year-over-year growth in the latest year with data.

    That year may be incomplete, so each series is compared only over months present in both it and the prior year.
    Equal growth rates share a rank.
    """
    figures_df = read_table(spark, data_dir, "monthly_figures")
    return series.like_for_like_growth(
        clean_figures(figures_df), get_latest_year(figures_df)
    )


def series_trailing_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each figure with its year-to-date total, trailing twelve-month total and year-over-year growth.

    ``trailing_12`` is null unless all twelve months are present, so missing data is not mistaken for a decline.
    """
    return series.trailing_totals(_read_clean_figures(spark, data_dir))


def series_seasonal_adjust(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each figure with its trend, seasonal factor and seasonally adjusted value.

    Uses classical decomposition: the trend is a centred twelve-month moving average, and the factors are constant
    across years. Factors are null for a series that is too short or too sparse to estimate all twelve.
    """
    return series.seasonal_adjustment(_read_clean_figures(spark, data_dir))


def series_decline_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of three or more consecutive months of year-over-year decline in each series.

    ``lost_sales`` is the total shortfall over the period, and ``worst_ratio`` is its lowest year-over-year ratio.
    """
    return series.find_decline_spells(_read_clean_figures(spark, data_dir))


def series_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return figures whose year-over-year change is an outlier for their series, for review before reporting.

    ``score`` is a robust z-score relative to the median change, and its absolute value must exceed five. Series with
    fewer than 24 year-over-year changes are skipped.
    """
    return series.detect_anomalies(_read_clean_figures(spark, data_dir))


def series_share_of_parent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each figure's ``share`` of its parent series in ``series_tree``.

    ``contribution_pct`` is its contribution to the parent's year-over-year growth, in percentage points.
    """
    return hierarchy.share_of_parent(
        _read_figures_by_year(spark, data_dir),
        read_table(spark, data_dir, "series_tree"),
    )


def series_tree_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the monthly sales of leaf series to each of their ancestors in ``series_tree``.

    ``coverage`` is the leaf total divided by the ancestor's own published figure. Not every trade is listed, so it
    should stay below 1. A sudden change suggests an incorrect or missing figure.
    """
    return hierarchy.roll_up_leaves(
        _read_figures_by_year(spark, data_dir),
        read_table(spark, data_dir, "series_tree"),
    )


def _read_clean_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_figures(read_table(spark, data_dir, "monthly_figures"))


def _read_figures_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return pivot_figures_by_year(read_table(spark, data_dir, "monthly_figures"))
