"""Forecasts and other fitted models.

The time series queries use the figures described in :mod:`tillbook.queries.series`; the others use
``sale_transactions``. Predictive models hold out part of the data and return the actual values with the predictions.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.models import classifier, forecasts, peers, quantity
from tillbook.models.level_shifts import detect_level_shifts
from tillbook.models.shapes import cluster_shapes
from tillbook.models.smoothing import smooth
from tillbook.models.structural import model_based_adjustment
from tillbook.operators.figures import clean_figures
from tillbook.queries.workspace import Workspace
from tillbook.sinks.catalog import replace_table
from tillbook.sources.tables import read_table
from tillbook.storage.scratch import materialize


def series_trend_smoothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each figure with its one-step-ahead forecast and the series' updated smoothed level.

    Level, trend and seasonality are updated month by month, so ``expected_sales`` depends only on earlier figures. It
    is null for the first figure of a series.
    """
    return smooth(_read_clean_figures(spark, data_dir))


def series_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect permanent level shifts in each series, so that structural breaks are not mistaken for growth.

    ``shift_pct`` is the size of the shift and ``score`` is its strength relative to the series' noise. Isolated
    outliers and temporary dips are not reported.
    """
    return detect_level_shifts(_read_clean_figures(spark, data_dir))


def series_model_based_adjust(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seasonally adjust each figure with a model fitted to its series, as in official statistics.

    Unlike classical decomposition, this allows seasonality to evolve, accounts for trading-day and Easter effects,
    handles missing months and covers both ends of a series. ``outlier`` flags spikes and level shifts.
    """
    return model_based_adjustment(_read_clean_figures(spark, data_dir))


def series_forecast(spark: SparkSession, data_dir: str, year: int = 2024) -> DataFrame:
    """Forecast each series for the twelve months of the holdout ``year``, alongside the ``actual`` figures.

    A series needs at least 24 earlier observations, including at least one in the previous year.
    """
    return forecasts.forecast_series(_read_clean_figures(spark, data_dir), year)


def approx_similar_series(
    spark: SparkSession, data_dir: str, years: tuple[int, int] = (2022, 2024)
) -> DataFrame:
    """Find the five most correlated peers of each series, for cross-checking its figures.

    Only series with complete data over the inclusive ``years`` range are considered. ``correlation`` is computed on
    month-over-month changes. With many series the nearest-neighbour search is approximate, but the reported
    correlations are always exact.
    """
    return peers.find_nearest_peers(
        peers.build_growth_vectors(_read_clean_figures(spark, data_dir), *years)
    )


def seasonal_shape_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the series into five clusters by seasonal profile, such as a December peak or a summer peak.

    A profile is each month's typical share of a complete year. Returns each series' ``cluster`` and its ``distance``
    from the cluster centroid. The centroids are saved to a table.
    """
    workspace = Workspace(spark)
    clusters = cluster_shapes(_read_clean_figures(spark, data_dir))
    replace_table(
        clusters.centres, workspace.table("cluster_shapes"), workspace.folder("models")
    )
    return clusters.members


def category_revenue_forecast(
    spark: SparkSession, data_dir: str, year: int = 2025
) -> DataFrame:
    """Forecast each category's revenue for the twelve months of the holdout ``year``, alongside the ``actual`` revenue.

    A category needs sales in at least twelve months of the previous three years.
    """
    return forecasts.forecast_revenue(
        read_table(spark, data_dir, "sale_transactions"), year
    )


def product_category_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each product's category from its name, to classify products whose sales never have a category.

    ``label`` is the product's most frequent category and ``predicted`` is the model's output. The model is trained on
    products whose ``role`` is ``train`` and saved to a table. The ``test`` products indicate the accuracy to expect on
    the ``unlabelled`` ones.
    """
    workspace = Workspace(spark)
    products_df = materialize(
        classifier.label_products(read_table(spark, data_dir, "sale_transactions"))
    )
    rules_table = workspace.table("category_rules")
    replace_table(
        classifier.learn_rules(products_df.filter(F.col("role") == "train")),
        rules_table,
        workspace.folder("models"),
    )
    return classifier.classify(products_df, rules_table.read(spark))


def sale_quantity_model(
    spark: SparkSession, data_dir: str, test_from: int = 2025
) -> DataFrame:
    """Predict the quantity per sale for a given product, price and day, for planning promotions.

    The model is trained on the years before ``test_from``. Returns the ``predicted_quantity`` and the observed
    ``mean_quantity`` for each product, day and price in the holdout period.
    """
    purchases_df = materialize(
        quantity.aggregate_daily_purchases(
            read_table(spark, data_dir, "sale_transactions")
        )
    )
    is_holdout = F.year("sale_day") >= test_from
    return quantity.fit_quantity_model(purchases_df.filter(~is_holdout)).predict(
        purchases_df.filter(is_holdout).drop("log_quantity")
    )


def _read_clean_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_figures(read_table(spark, data_dir, "monthly_figures"))
