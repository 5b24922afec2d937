"""Select which download attempts to land in the raw zone, and report source freshness."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.paths import is_safe_key
from tillbook.operators.lookups import join_lookup
from tillbook.operators.ordering import top_n_per_group
from tillbook.storage.scratch import materialize

RAW_PREFIX = "raw/retail_sales"


def is_successful_download() -> Column:
    """Return whether an attempt has a non-error HTTP status and a non-empty body."""
    return ((F.col("http_status") < 400) & (F.col("body") != "")).eqNullSafe(True)


def resolve_landing_outcomes(
    downloads_df: DataFrame, ingest_date: date | None = None
) -> DataFrame:
    """Return the latest successful ``body`` and its ``file_key``, or an ``error``, per ingest date and category.

    A category that is not safe to use in a file name is also reported as an error.
    """
    if ingest_date is not None:
        downloads_df = downloads_df.filter(F.col("ingest_date") == ingest_date)
    attempt = F.struct(
        is_successful_download().alias("good"),
        "fetch_id",
        F.when(is_successful_download(), F.col("body")).alias("body"),
        "error",
    )
    file_key = F.format_string(
        f"{RAW_PREFIX}/ingest_date=%s/%s.csv",
        F.col("ingest_date").cast("string"),
        "category",
    )
    error = F.when(~F.col("last.good"), F.coalesce("last.error", F.lit("empty body")))
    is_landed = F.col("error").isNull()
    return (
        downloads_df.groupBy("ingest_date", "category")
        .agg(F.count("*").alias("attempts"), F.max(attempt).alias("last"))
        .withColumn("file_key", file_key)
        .withColumn(
            "error", error.when(~is_safe_key(F.col("file_key")), "unusable file name")
        )
        .select(
            "ingest_date",
            "category",
            F.when(is_landed, "ok").otherwise("failed").alias("status"),
            "attempts",
            F.when(is_landed, F.col("file_key")).alias("file_key"),
            F.when(is_landed, F.octet_length("last.body").cast("long")).alias(
                "byte_count"
            ),
            "error",
            F.when(is_landed, F.col("last.body")).alias("body"),
        )
    )


def downloads_to_lines(
    downloads_df: DataFrame, ingest_date: date | None = None
) -> DataFrame:
    """Explode the downloads that would be landed into ``file_path`` and ``line`` rows."""
    outcomes_df = resolve_landing_outcomes(downloads_df, ingest_date)
    return outcomes_df.select(
        F.col("file_key").alias("file_path"),
        F.explode(F.split("body", "\n")).alias("line"),
    )


def source_freshness(downloads_df: DataFrame) -> DataFrame:
    """Return each category's last successful download date, last content change date and consecutive failure count.

    Bodies are read once and reduced to digests. The last change is the first successful attempt after the last one
    whose content differs from the current content. Aggregations find it without sorting a source's attempts.
    """
    attempts_df = materialize(
        downloads_df.select(
            "category",
            "fetch_id",
            "ingest_date",
            F.when(is_successful_download(), F.sha2("body", 256)).alias("digest"),
        )
    )
    is_success = F.col("digest").isNotNull()
    fetch_id = F.col("fetch_id")
    versions_df = (
        attempts_df.filter(is_success)
        .groupBy("category", "digest")
        .agg(F.max(fetch_id).alias("fetch_id"))
    )
    last_fetch_ids_df = (
        top_n_per_group(versions_df, ["category"], [fetch_id.desc()], 2)
        .groupBy("category")
        .agg(
            F.max(fetch_id).alias("last_good"),
            F.max(F.when(F.col("position") == 2, fetch_id)).alias("last_other"),
        )
    )

    def is_after(fetch_id_column: str) -> Column:
        return F.col(fetch_id_column).isNull() | (fetch_id > F.col(fetch_id_column))

    return (
        join_lookup(attempts_df, last_fetch_ids_df, "category", "left")
        .groupBy("category")
        .agg(
            F.count("*").alias("attempts"),
            F.count_if(~is_success).alias("failures"),
            F.count_if(is_after("last_good")).alias("failing_streak"),
            F.max_by("ingest_date", F.when(is_success, fetch_id)).alias(
                "last_good_date"
            ),
            F.min_by(
                "ingest_date", F.when(is_success & is_after("last_other"), fetch_id)
            ).alias("last_change_date"),
        )
    )
