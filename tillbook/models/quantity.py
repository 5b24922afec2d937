"""Model that predicts the quantity of a sale from its product, price and date.

Log quantity is modelled as the product's mean plus linear effects of the deviation from the product's mean log price,
the month and the weekday. The fewer sales a product has, the more its mean is shrunk towards a price-based estimate,
since price is all that is known about a new product. Predicting on the log scale estimates a typical sale rather than
an arithmetic mean inflated by bulk orders.
"""

from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.numbers import clamp
from tillbook.operators.lookups import Lookup, materialize_lookup, join_lookup
from tillbook.operators.sales import aggregate_by_day, filter_purchases

# Number of sales at which a product's own mean gets a weight of 0.5.
_HALF_WEIGHT_SALES_COUNT = 2
# A larger deviation from the product's mean log price is more likely a data entry error than a promotion.
_MAX_PRICE_GAP = 0.7
# Quantities are integers from 1 to about e**21.5.
_MAX_LOG_QUANTITY = 21.5


@dataclass(frozen=True)
class QuantityModel:
    """A lookup table of per-product statistics, and the regression coefficients shared by all products."""

    products: Lookup
    intercept: float
    coefficients: list[float]

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``predicted_quantity`` to a DataFrame with ``product``, ``sale_day`` and ``unit_price`` columns."""
        effects = sum(
            weight * feature
            for weight, feature in zip(self.coefficients, _features(), strict=True)
        )
        prediction = F.exp(
            clamp(
                _weighted_product_mean() + self.intercept + effects,
                0.0,
                _MAX_LOG_QUANTITY,
            )
        )
        joined_df = join_lookup(df, self.products, "product", "left")
        return joined_df.select(*df.columns, prediction.alias("predicted_quantity"))


def aggregate_daily_purchases(sales_df: DataFrame) -> DataFrame:
    """Aggregate purchases by product, day and price. All sales in such a group get the same prediction."""
    daily_df = aggregate_by_day(
        filter_purchases(sales_df),
        ["product", "unit_price"],
        F.count("*").alias("sale_count"),
        F.avg("quantity").alias("mean_quantity"),
        F.avg(F.log("quantity")).alias("log_quantity"),
    )
    return daily_df.select(
        "product",
        "sale_day",
        "unit_price",
        "sale_count",
        "mean_quantity",
        "log_quantity",
    )


def fit_quantity_model(daily_df: DataFrame) -> QuantityModel:
    """Fit on :func:`aggregate_daily_purchases` output in two passes: product means, then weighted least squares."""
    sale_count = F.col("sale_count")
    product_stats = materialize_lookup(
        daily_df.groupBy("product").agg(
            (F.sum(sale_count) / (F.sum(sale_count) + _HALF_WEIGHT_SALES_COUNT)).alias(
                "trust"
            ),
            (F.sum(sale_count * F.col("log_quantity")) / F.sum(sale_count)).alias(
                "usual_log_quantity"
            ),
            (F.sum(sale_count * F.log("unit_price")) / F.sum(sale_count)).alias(
                "usual_log_price"
            ),
        )
    )
    if product_stats.rows.isEmpty():
        return QuantityModel(product_stats, 0.0, [0.0] * len(_features()))
    training_df = join_lookup(daily_df, product_stats, "product").select(
        array_to_vector(F.array(*_features())).alias("features"),
        (F.col("log_quantity") - _weighted_product_mean()).alias("label"),
        sale_count,
    )
    model = LinearRegression(
        weightCol="sale_count", solver="normal", regParam=1e-4
    ).fit(training_df)
    return QuantityModel(
        product_stats, model.intercept, model.coefficients.toArray().tolist()
    )


def _weighted_product_mean() -> Column:
    return F.zeroifnull(F.col("trust") * F.col("usual_log_quantity"))


def _features() -> list[Column]:
    shrinkage = 1 - F.zeroifnull("trust")
    log_price = F.log("unit_price")
    return [
        shrinkage,
        shrinkage * log_price,
        clamp(
            F.zeroifnull(log_price - F.col("usual_log_price")),
            -_MAX_PRICE_GAP,
            _MAX_PRICE_GAP,
        ),
        *((F.month("sale_day") == month).cast("double") for month in range(2, 13)),
        *((F.weekday("sale_day") == weekday).cast("double") for weekday in range(1, 7)),
    ]
