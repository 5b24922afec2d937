"""Profiling, data quality checks, approximate aggregates and sampling for the typed sales in ``sale_transactions``."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators import estimates, quality
from tillbook.operators.sampling import draw_audit_sample
from tillbook.plans.sketches import read_product_sketches, store_product_sketches
from tillbook.queries.workspace import Workspace
from tillbook.sources.tables import read_table


def transactions_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each uploaded column to help choose its data type and width.

    Returns one row per column with its null count and exact ``distinct_count``. ``top_count`` is the frequency of the
    most common value, which reveals hot keys. ``max_bytes`` is the byte length of the longest string.
    """
    return quality.profile(_sales(spark, data_dir).drop("uploaded_at"))


def transactions_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sales that would distort the totals or fail the warehouse load, per UTC upload date.

    The checks cover missing or duplicate ids, empty or overlong categories, null or zero quantities, non-positive
    prices, and dates that are unparseable or later than the upload. A sale can fail multiple checks; ``clean`` counts
    the sales that pass all of them.
    """
    return quality.run_daily_checks(_sales(spark, data_dir))


def category_spelling_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each category spelling to its ``canonical`` form, so that totals are not split across variants.

    Spellings share a ``match_key`` if they differ only in case, whitespace or Unicode normalization. The most frequent
    spelling is the canonical one, and ``merged_revenue`` is the combined revenue of all variants.
    """
    return quality.build_category_spelling_map(_sales(spark, data_dir))


def approx_distinct_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct products sold in each category by month, by year and overall.

    Distinct counts are not additive, but sketches are mergeable. One sketch is stored per category and month, and every
    ``period`` is rolled up from those, typically with an error within one percent. ``sale_count`` is exact.
    """
    folder = Workspace(spark).folder("sketches")
    store_product_sketches(_sales(spark, data_dir), folder)
    return estimates.distinct_products(read_product_sketches(spark, folder))


def approx_sale_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of sale value per category and year.

    Only sales with a positive value are included. Each percentile is an observed value with a relative rank error of at
    most 1/2000.
    """
    return estimates.sale_value_quantiles(_sales(spark, data_dir))


def approx_frequent_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the products that account for at least 0.5% of a year's sales, as these hot keys cause join skew.

    ``estimated_count`` is the product's number of sales that year, and ``year_sales`` is the number of sales that year
    with a non-null product.
    """
    return estimates.frequent_products(_sales(spark, data_dir))


def transactions_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a stratified random sample of 100 sales per category, for audits and quick estimates.

    Smaller categories are included in full. The sample is deterministic and independent of row order. Multiply by
    ``weight`` to estimate a category's totals.
    """
    return draw_audit_sample(_sales(spark, data_dir))


def _sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sale_transactions")
