"""Bounded-size sales summaries: distinct-count sketches, approximate quantiles and heavy hitters."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.columns import first_matching_rule
from tillbook.operators.sales import filter_dated_sales, filter_valued_sales
from tillbook.schemas import CATEGORY_MONTH_KEY
from tillbook.session import using_settings
from tillbook.storage.scratch import materialize

# 2**14 registers give a standard error of 0.8% in at most 16 kB.
_SKETCH_BITS = 14
# The relative rank error of a quantile is at most the reciprocal of this value.
_QUANTILE_ACCURACY = 2000
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# By default, a task falls back to sort-based aggregation above 128 groups. These sketches are small enough to keep
# thousands in memory, so run sketch aggregations with this setting.
SKETCH_AGGREGATION_CONF = {
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096"
}


def build_product_sketches(sales_df: DataFrame) -> DataFrame:
    """Return the sale count and a HyperLogLog sketch of the products sold, per category and month."""
    # Product names are hashed first because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.col("product_hash"), _SKETCH_BITS)
    return (
        _dated_product_sales(sales_df)
        .select(*CATEGORY_MONTH_KEY, F.xxhash64("product").alias("product_hash"))
        .groupBy(CATEGORY_MONTH_KEY)
        .agg(F.count("*").alias("sale_count"), sketch.alias("sketch"))
    )


def distinct_products(sketches_df: DataFrame) -> DataFrame:
    """Estimate distinct products per category by month, by year and overall, using only the sketches."""
    period = first_matching_rule(
        {name: F.grouping(name) == 0 for name in ("month", "year")}
    ).otherwise("all")
    return (
        sketches_df.groupingSets(
            [CATEGORY_MONTH_KEY, ["category", "year"], ["category"]],
            *CATEGORY_MONTH_KEY
        )
        .agg(
            period.alias("period"),
            F.sum("sale_count").alias("sale_count"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_products"),
        )
        .select(
            "category", "period", "year", "month", "sale_count", "distinct_products"
        )
    )


def sale_value_quantiles(sales_df: DataFrame) -> DataFrame:
    """Estimate the median and upper percentiles of sale value per category and year, excluding returns."""
    quantiles = F.percentile_approx(
        "revenue", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    quantiles_df = (
        filter_dated_sales(filter_valued_sales(sales_df).filter(F.col("revenue") > 0))
        .groupBy("category", "year")
        .agg(
            F.count("*").alias("sale_count"),
            *(quantiles[index].alias(name) for index, name in enumerate(_QUANTILES))
        )
    )
    with using_settings(sales_df.sparkSession, SKETCH_AGGREGATION_CONF):
        return materialize(quantiles_df)


def frequent_products(sales_df: DataFrame, inverse_support: int = 200) -> DataFrame:
    """Return the products that account for at least ``1 / inverse_support`` of a year's sale count.

    The counts are exact. Partial aggregation means only one row per product and task is shuffled, and the same
    shuffle also provides the yearly totals.
    """
    counts_df = (
        _dated_product_sales(sales_df)
        .groupBy("year", "product")
        .agg(F.count("*").alias("estimated_count"))
    )
    # Years have four digits, which bounds the broadcast size.
    yearly_totals_df = F.broadcast(
        counts_df.groupBy("year").agg(F.sum("estimated_count").alias("year_sales"))
    )
    return (
        counts_df.join(yearly_totals_df, "year")
        .filter(F.col("estimated_count") * inverse_support >= F.col("year_sales"))
        .select("year", "product", "year_sales", "estimated_count")
    )


def _dated_product_sales(sales_df: DataFrame) -> DataFrame:
    return filter_dated_sales(sales_df.filter(F.col("product").isNotNull()))
