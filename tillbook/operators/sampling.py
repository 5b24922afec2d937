"""Reproducible stratified sampling with a fixed sample size per category.

Each category's rows are logically ordered by a seeded hash of their content. Systematic sampling then selects evenly
spaced positions from a random start, so every row, including duplicates, has exactly the same inclusion probability
regardless of input order. No full sort is needed: one scan counts rows per hash bucket to find the buckets that
contain a sampled position, and a second scan keeps only those buckets.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.operators.lookups import join_lookup

_CONTENT_COLUMNS = [
    "id",
    "product",
    "quantity",
    "unit_price",
    "sale_date",
    "uploaded_at",
]


def draw_audit_sample(sales: DataFrame, size: int = 100, seed: int = 0) -> DataFrame:
    """Sample up to ``size`` rows per category. ``weight`` scales the sample back up to the category's row count."""
    stratified = sales.select(F.struct("category").alias("stratum"), *_CONTENT_COLUMNS)
    # This keeps both the number of buckets and the rows in sampled buckets proportional to sqrt(category size).
    num_buckets = stratified.groupBy("stratum").agg(
        F.ceil(F.sqrt(F.count("*") * size)).alias("buckets")
    )
    bucket = F.pmod(F.xxhash64(F.lit(seed), *_CONTENT_COLUMNS), F.col("buckets")).alias(
        "bucket"
    )
    bucketed = join_lookup(stratified, num_buckets, "stratum").select(
        "stratum", bucket, *_CONTENT_COLUMNS
    )
    stratum_window = Window.partitionBy("stratum")
    row_count = F.col("rows")
    rows_before = F.col("before")
    contains_draw = _count_draws_before(rows_before + row_count) > _count_draws_before(
        rows_before
    )
    sampled_buckets = (
        bucketed.groupBy("stratum", "bucket")
        .agg(F.count("*").alias("rows"))
        .withColumn(
            "before",
            F.sum(row_count).over(stratum_window.orderBy("bucket")) - row_count,
        )
        .withColumn("category_rows", F.sum(row_count).over(stratum_window))
        .withColumn("draws", F.least("category_rows", F.lit(size)))
        .withColumn(
            "start", F.pmod(F.xxhash64(F.lit(seed), "stratum"), F.col("category_rows"))
        )
        .filter(contains_draw)
        .drop("rows")
    )
    candidates = join_lookup(bucketed, sampled_buckets, ["stratum", "bucket"])
    bucket_window = Window.partitionBy("stratum", "bucket").orderBy(
        F.xxhash64(F.lit(seed), *_CONTENT_COLUMNS), *_CONTENT_COLUMNS
    )
    return (
        candidates.groupBy(candidates.columns)
        .agg(F.count("*").alias("rows"))
        .withColumn(
            "before", rows_before + F.sum(row_count).over(bucket_window) - row_count
        )
        .filter(contains_draw)
        .select(
            "stratum.category",
            F.explode(
                F.sequence(
                    _count_draws_before(rows_before) + 1,
                    _count_draws_before(rows_before + row_count),
                )
            ).alias("draw_no"),
            *_CONTENT_COLUMNS,
            "category_rows",
            (F.col("category_rows") / F.col("draws")).alias("weight"),
        )
    )


def _count_draws_before(position: Column) -> Column:
    """Count the draws before ``position``, where draw j is at position (j * category_rows + start) // draws."""
    category_rows = F.col("category_rows")
    return F.call_function(
        "div",
        position * F.col("draws") - F.col("start") + category_rows - 1,
        category_rows,
    ).cast("int")
