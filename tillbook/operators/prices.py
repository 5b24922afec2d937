"""Price analytics derived from sales: price history, outliers, indexes and elasticity."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.calendar import month_index, split_month_index
from tillbook.functions.numbers import is_positive, snap_to_zero
from tillbook.functions.windows import monthly_window, lag_months, lag_year
from tillbook.operators.lookups import join_lookup
from tillbook.operators.ordering import with_preceding_aggregates
from tillbook.operators.sales import (
    filter_dated_sales,
    aggregate_by_day,
    filter_purchases,
    revenue,
)
from tillbook.storage.scratch import materialize

# Prices are bucketed into log-scale bands about 0.1% wide, so one product's prices can be sorted in parallel.
_BANDS_PER_LOG_UNIT = 1000


def price_volume_bridge(sales: DataFrame) -> DataFrame:
    """Decompose each category's yearly revenue change into volume, price, new and discontinued product effects."""
    units = F.col("units")
    product_revenue = F.col("money")
    prior_units = F.col("prior_units")
    prior_price = F.col("prior_price")
    next_year_window = (
        Window.partitionBy("category", "product").orderBy("year").rangeBetween(1, 1)
    )
    effects = {
        "volume_effect": (units - prior_units) * prior_price,
        "price_effect": (product_revenue / units - prior_price) * units,
        "new_revenue": F.when(prior_units.isNull(), product_revenue),
        "ending_revenue": F.when(F.col("ends"), product_revenue),
    }
    return (
        filter_dated_sales(_categorized_purchases(sales))
        .groupBy("category", "product", "year")
        .agg(F.sum("quantity").alias("units"), F.sum(revenue()).alias("money"))
        .withColumns(
            {
                "prior_units": lag_year(units, "category", "product"),
                "prior_price": lag_year(product_revenue / units, "category", "product"),
                "ends": F.count("*").over(next_year_window) == 0,
            }
        )
        .groupBy("category", "year")
        .agg(
            *(
                snap_to_zero(F.zeroifnull(F.sum(effect))).alias(name)
                for name, effect in effects.items()
            )
        )
        .withColumn("lost_revenue", lag_year("ending_revenue", "category"))
        .filter(F.col("lost_revenue").isNotNull())
        .drop("ending_revenue")
    )


def price_periods(sales: DataFrame) -> DataFrame:
    """Return each product's price history as runs of consecutive selling days with the same most frequent price."""
    product_window = Window.partitionBy("product").orderBy("sale_day")
    is_period_start = ~F.col("unit_price").eqNullSafe(F.col("previous_price"))
    return (
        aggregate_by_day(
            filter_purchases(sales),
            ["product", "unit_price"],
            F.count("*").alias("count"),
        )
        .groupBy("product", "sale_day")
        .agg(
            F.min(F.struct(-F.col("count"), "unit_price"))["unit_price"].alias(
                "unit_price"
            )
        )
        .withColumn("previous_price", F.lag("unit_price").over(product_window))
        .withColumn(
            "first_day",
            F.max(F.when(is_period_start, F.col("sale_day"))).over(product_window),
        )
        .groupBy("product", "first_day")
        .agg(
            F.max("sale_day").alias("last_day"),
            F.max("unit_price").alias("unit_price"),
            F.count("*").alias("selling_days"),
            F.min_by("previous_price", "sale_day").alias("previous_price"),
        )
    )


def median_prices(priced_df: DataFrame) -> DataFrame:
    """Compute each product's exact ``median_price`` and ``sale_count`` from price counts, without collecting lists."""
    counts_df = materialize(priced_df.groupBy("product", "unit_price").count())
    totals_df = counts_df.groupBy("product").agg(F.sum("count").alias("sale_count"))
    band = F.floor(F.log("unit_price") * _BANDS_PER_LOG_UNIT)
    ranked_df = with_preceding_aggregates(
        counts_df,
        ["product"],
        ["unit_price"],
        sums={"cheaper": F.col("count")},
        band=band,
    )
    contains_median = F.col("sale_count").between(
        2 * F.col("cheaper"), 2 * (F.col("cheaper") + F.col("count"))
    )
    return (
        join_lookup(ranked_df, totals_df, "product")
        .filter(contains_median)
        .groupBy("product", "sale_count")
        .agg((F.min("unit_price") / 2 + F.max("unit_price") / 2).alias("median_price"))
    )


def find_price_outliers(
    sales: DataFrame, factor: float = 5, min_sales: int = 5
) -> DataFrame:
    """Return sales priced more than ``factor`` times above or below their product's median.

    This catches data entry errors such as cents entered as dollars.
    """
    price = F.col("unit_price")
    median = F.col("median_price")
    priced_df = sales.filter(F.col("product").isNotNull() & is_positive(price))
    medians_df = (
        median_prices(priced_df)
        .filter(F.col("sale_count") >= min_sales)
        .select("product", median)
    )
    return (
        join_lookup(priced_df, medians_df, "product")
        .filter((price > median * factor) | (price < median / factor))
        .select(
            "id", "product", "sale_date", price, median, (price / median).alias("ratio")
        )
    )


def price_index(sales: DataFrame) -> DataFrame:
    """Compute a chained Jevons index per category, linking consecutive months through the products sold in both."""
    log_link = F.col("log_link")
    return (
        filter_dated_sales(_categorized_purchases(sales))
        .groupBy("category", "product", month_index().alias("month_no"))
        .agg(F.log(F.sum(revenue()) / F.sum("quantity")).alias("log_price"))
        .withColumn(
            "change",
            F.col("log_price") - lag_months("log_price", 1, "category", "product"),
        )
        .groupBy("category", "month_no")
        .agg(
            F.count("change").alias("matched_products"),
            F.zeroifnull(F.avg("change")).alias("log_link"),
        )
        .select(
            "category",
            *split_month_index(F.col("month_no")),
            "matched_products",
            F.exp(log_link).alias("link"),
            (100 * F.exp(F.sum(log_link).over(monthly_window()))).alias("price_index"),
        )
    )


def price_elasticity(sales: DataFrame) -> DataFrame:
    """Estimate elasticity per category by regressing log quantity on log price with product fixed effects.

    The slope is the ratio of the weighted sums of per-product covariances and variances, so it takes a single pass.
    """
    log_price = F.log("unit_price")
    log_quantity = F.log("quantity")
    weight = F.when(F.col("price_varies"), F.col("sales"))
    slope = F.try_divide(
        F.sum(weight * F.col("covariance")), F.sum(weight * F.col("variance"))
    )
    return (
        _categorized_purchases(sales)
        .groupBy("category", "product")
        .agg(
            F.count("*").alias("sales"),
            (F.min("unit_price") < F.max("unit_price")).alias("price_varies"),
            F.covar_pop(log_price, log_quantity).alias("covariance"),
            F.var_pop(log_price).alias("variance"),
        )
        .groupBy("category")
        .agg(
            F.sum("sales").alias("sale_count"),
            F.count("*").alias("product_count"),
            snap_to_zero(slope, tolerance=1e-9).alias("elasticity"),
        )
    )


def _categorized_purchases(sales: DataFrame) -> DataFrame:
    return filter_purchases(sales).filter(F.col("category").isNotNull())
