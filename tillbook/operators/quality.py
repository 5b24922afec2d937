"""Data profiling, quality checks and cleansing for typed sales."""

from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.calendar import utc_day
from tillbook.functions.numbers import is_finite, is_positive, to_cents
from tillbook.operators.lookups import join_lookup
from tillbook.operators.sales import revenue, with_sale_day
from tillbook.schemas import MAX_CATEGORY_BYTES
from tillbook.storage.scratch import materialize


def profile(df: DataFrame) -> DataFrame:
    """Compute each column's null count, exact cardinality, top value frequency and maximum string length in bytes.

    Columns are aggregated separately, so each Parquet column is read once and shuffle keys stay narrow.
    """
    return reduce(
        DataFrame.unionByName,
        (_profile_column(df, name, data_type) for name, data_type in df.dtypes),
    )


def run_daily_checks(sales: DataFrame) -> DataFrame:
    """Count the sales that fail each check, and those that pass all checks, per upload day.

    Duplicates are counted by subtracting the ids that occur exactly once from the rows that have an id. This uses an
    aggregation, which avoids the skew a heavily duplicated id would cause in a join or window.
    """
    checks = {
        "bad_category": F.octet_length("category").between(1, MAX_CATEGORY_BYTES),
        "bad_quantity": F.col("quantity") != 0,
        "bad_price": is_positive(F.col("unit_price")),
        "bad_date": F.col("sale_day") <= F.col("upload_date"),
    }
    flagged_df = (
        with_sale_day(sales)
        .withColumn("upload_date", utc_day(F.col("uploaded_at")))
        .withColumns(
            {
                name: ~pass_condition.eqNullSafe(True)
                for name, pass_condition in checks.items()
            }
        )
    )
    daily_counts = flagged_df.groupBy("upload_date").agg(
        F.count("*").alias("row_count"),
        F.count("id").alias("with_id"),
        *(F.count_if(name).alias(name) for name in checks),
    )
    unique_id_counts = (
        flagged_df.where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(
            F.count("*").alias("rows"),
            F.max("upload_date").alias("upload_date"),
            F.bool_or(F.greatest(*checks)).alias("fails"),
        )
        .where(F.col("rows") == 1)
        .groupBy("upload_date")
        .agg(
            F.count("*").alias("unrepeated"), F.count_if(~F.col("fails")).alias("clean")
        )
    )
    return daily_counts.join(unique_id_counts, "upload_date", "left").select(
        "upload_date",
        "row_count",
        (F.col("row_count") - F.col("with_id")).alias("missing_id"),
        (F.col("with_id") - F.zeroifnull("unrepeated")).alias("repeated_id"),
        *checks,
        F.zeroifnull("clean").alias("clean"),
    )


def build_category_spelling_map(sales: DataFrame) -> DataFrame:
    """Map each category spelling to its most frequent variant, ignoring case, whitespace and Unicode form."""
    normalized_category = F.pandas_udf(_normalize_lowercase, "string")("category")
    spellings_df = materialize(
        sales.where(F.col("category").isNotNull())
        .groupBy("category")
        .agg(
            F.count("*").alias("row_count"),
            F.sum(F.when(is_finite(revenue()), revenue())).alias("revenue"),
        )
        .withColumn(
            "match_key", F.trim(F.regexp_replace(normalized_category, r"\s+", " "))
        )
    )
    canonical_df = spellings_df.groupBy("match_key").agg(
        F.min(F.struct(-F.col("row_count"), "category"))["category"].alias("canonical"),
        to_cents(F.zeroifnull(F.sum("revenue"))).alias("merged_revenue"),
    )
    return join_lookup(spellings_df, canonical_df, "match_key").select(
        "category", "match_key", "canonical", "row_count", "merged_revenue"
    )


def _profile_column(df: DataFrame, name: str, data_type: str) -> DataFrame:
    value, count = F.col("value"), F.col("count")
    max_bytes = (
        F.max(F.octet_length(value))
        if data_type == "string"
        else F.lit(None).cast("int")
    )
    value_counts = df.groupBy(df[name].alias("value")).count()
    return value_counts.select(
        F.lit(name).alias("column_name"),
        F.zeroifnull(F.sum(count)).alias("row_count"),
        F.zeroifnull(F.sum(F.when(value.isNull(), count))).alias("null_count"),
        F.count(value).alias("distinct_count"),
        F.zeroifnull(F.max(F.when(value.isNotNull(), count))).alias("top_count"),
        max_bytes.alias("max_bytes"),
    )


def _normalize_lowercase(texts: pd.Series) -> pd.Series:
    """Normalize strings to NFC and lowercase them.

    Spark has no built-in Unicode normalization. The UDF processes each distinct spelling only once.
    """
    return texts.str.normalize("NFC").map(str.lower)
