"""Product reports. Sales are aggregated per product before any window function to avoid skew from best sellers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.columns import first_matching_rule
from tillbook.functions.numbers import to_cents
from tillbook.operators.ordering import top_n_per_group, with_prefix_sums
from tillbook.operators.sales import filter_dated_sales, filter_valued_sales
from tillbook.schemas import CATEGORY_MONTH_KEY, FIRST_YEAR, LAST_YEAR
from tillbook.storage.scratch import materialize

# A product gets the first class whose threshold exceeds the cumulative revenue share (%) of higher-ranked products.
_ABC_THRESHOLDS = {"A": 80, "B": 95}


def top_products(sales: DataFrame, n: int = 5) -> DataFrame:
    """Return the top ``n`` products by revenue for each category and month."""
    totals_df = (
        filter_dated_sales(_product_sales(sales))
        .groupBy(*CATEGORY_MONTH_KEY, "product")
        .agg(
            to_cents(F.sum("revenue")).alias("revenue"),
            F.sum("quantity").alias("units"),
        )
    )
    top_df = top_n_per_group(
        totals_df, CATEGORY_MONTH_KEY, [F.desc("revenue"), "product"], n
    )
    return top_df.select(*CATEGORY_MONTH_KEY, "position", "product", "revenue", "units")


def abc_classes(sales: DataFrame) -> DataFrame:
    """Rank products with positive revenue and assign ABC classes by cumulative revenue share.

    The running sum uses whole cents, so a product exactly on a threshold is classified deterministically.
    """
    products_df = materialize(
        _product_sales(sales)
        .groupBy("product")
        .agg(to_cents(F.sum("revenue")).alias("revenue"))
        .filter(F.col("revenue") > 0)
        .withColumn("cents", F.rint(F.col("revenue") * 100))
    )
    total_cents = F.lit(products_df.agg(F.sum("cents")).first()[0]).cast("double")
    sum_exprs = {"ahead": F.lit(1), "cents_ahead": F.col("cents")}
    ranked_df = with_prefix_sums(products_df, [F.desc("revenue"), "product"], sum_exprs)
    class_rules = {
        name: F.col("cents_ahead") * 100 < total_cents * limit
        for name, limit in _ABC_THRESHOLDS.items()
    }
    return ranked_df.select(
        "product",
        "revenue",
        (F.col("ahead") + 1).alias("position"),
        ((F.col("cents_ahead") + F.col("cents")) / total_cents).alias(
            "cumulative_share"
        ),
        first_matching_rule(class_rules).otherwise("C").alias("abc_class"),
    )


def launch_cohorts(sales: DataFrame) -> DataFrame:
    """Group products into cohorts by quarter of first sale, and report active products and revenue per quarter."""
    quarter = F.col("quarter_no")
    launch_quarter = F.col("launch_no")
    cohort = F.make_date(
        F.floor(launch_quarter / 4).cast("int"), launch_quarter % 4 * 3 + 1, F.lit(1)
    )
    cohort_size = F.first("active_products").over(
        Window.partitionBy("cohort").orderBy("age_quarters")
    )
    return (
        filter_dated_sales(_product_sales(sales))
        .filter(F.col("year").between(FIRST_YEAR, LAST_YEAR))
        .groupBy(
            "product",
            (F.col("year") * 4 + F.quarter("sale_day") - 1).alias("quarter_no"),
        )
        .agg(F.sum("revenue").alias("revenue"))
        .withColumn("launch_no", F.min(quarter).over(Window.partitionBy("product")))
        .groupBy(
            cohort.alias("cohort"), (quarter - launch_quarter).alias("age_quarters")
        )
        .agg(
            F.count("*").alias("active_products"),
            to_cents(F.sum("revenue")).alias("revenue"),
        )
        .select(
            "cohort",
            "age_quarters",
            cohort_size.alias("cohort_size"),
            "active_products",
            "revenue",
        )
    )


def _product_sales(sales: DataFrame) -> DataFrame:
    return filter_valued_sales(sales).filter(F.col("product").isNotNull())
