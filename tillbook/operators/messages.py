"""Encode, decode and analyze topic messages: JSON objects that each hold one series' figure for one month.

A message is valid if it has unquoted 32-bit integers ``year`` and ``month`` and an unquoted number ``sales``. Decoding
is stateless, so batch and streaming jobs share it.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions import json_text
from tillbook.functions.columns import evaluate_once, first_matching_rule
from tillbook.functions.numbers import growth_pct, is_finite
from tillbook.operators.figures import (
    finite_figures,
    deduplicate_by_max_sales,
    is_valid_figure,
    has_valid_category_month,
)
from tillbook.operators.lookups import Lookup, join_lookup
from tillbook.operators.ordering import with_previous_value
from tillbook.operators.releases import DEFAULT_CURATION_RULES, to_curated_schema
from tillbook.schemas import CATEGORY_MONTH_KEY, MESSAGE_FIELD_TYPES

# Sort key that determines which revision is the latest, regardless of arrival order.
MESSAGE_ORDER = ["produced_at", "topic_partition", "msg_offset"]

_REQUIRED_FIELDS = ["year", "month", "sales"]

# Stored figures are rounded to whole millions, so differences within this tolerance are rounding error.
_STORED_PRECISION = 0.5


def encode(figures: DataFrame) -> DataFrame:
    """Serialize each row to a JSON message ``value``. JSON has no NaN or infinity, so these are omitted like nulls."""
    sanitized_df = figures.withColumn(
        "sales", F.when(is_finite(F.col("sales")), F.col("sales"))
    )
    return sanitized_df.select(
        F.to_json(F.struct(*MESSAGE_FIELD_TYPES)).cast("binary").alias("value")
    )


def decode(messages: DataFrame) -> DataFrame:
    """Parse the schema fields into columns and add a validation failure ``reason`` (null for valid messages).

    All fields are null if the message is not a JSON object.
    """
    body = F.col("body")
    reason = first_matching_rule(
        {
            "empty": byte_count() == 0,
            "not_an_object": body.isNull(),
            **{f"bad_{name}": body[name].isNull() for name in _REQUIRED_FIELDS},
        }
    )
    full_body = F.when(json_text.is_fully_parsed(_text(), body), body)
    return (
        _with_parsed_body(messages)
        .withColumn("body", full_body)
        .select(*messages.columns, *_body_columns(), reason.alias("reason"))
    )


def byte_count() -> Column:
    """Return the size of the message value in bytes, or 0 if it is null."""
    return F.zeroifnull(F.octet_length("value"))


def parse_valid_messages(messages: DataFrame) -> DataFrame:
    """Decode messages and drop invalid ones. Value ranges are not checked."""
    parsed_df = _with_parsed_body(messages).dropna(
        subset=[f"body.{name}" for name in _REQUIRED_FIELDS]
    )
    return parsed_df.filter(json_text.is_fully_parsed(_text(), F.col("body"))).select(
        *messages.columns, *_body_columns()
    )


def parse_series_messages(messages: DataFrame) -> DataFrame:
    """Decode the valid messages whose ``category`` is a JSON string."""
    return parse_valid_messages(messages).filter(
        json_text.is_string_field(_text(), "category", F.col("category"))
    )


def to_revisions(valid_df: DataFrame) -> DataFrame:
    """Project valid messages to the input schema of :func:`latest_revisions`."""
    return valid_df.select(
        *CATEGORY_MONTH_KEY,
        *MESSAGE_ORDER,
        "sales",
        F.lit(1).cast("long").alias("messages"),
    )


def latest_revisions(revisions: DataFrame) -> DataFrame:
    """Return the latest message and the message count for each category and month.

    Previous results can be included in the input for incremental aggregation.
    """
    return (
        revisions.groupBy(CATEGORY_MONTH_KEY)
        .agg(
            F.max(F.struct(*MESSAGE_ORDER, "sales")).alias("latest"),
            F.sum("messages").alias("messages"),
        )
        .select(*CATEGORY_MONTH_KEY, "latest.*", "messages")
    )


def curate_messages(messages: DataFrame) -> DataFrame:
    """Build the curated table from messages, applying the same bounds as the batch job."""
    valid_df = parse_series_messages(messages).filter(
        has_valid_category_month() & DEFAULT_CURATION_RULES.allows_sales(F.col("sales"))
    )
    return to_curated_schema(_get_latest_sales(valid_df))


def reconcile_with_stored(messages: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Compare the latest streamed figure for each category and month with the stored figure."""
    difference = F.abs(F.col("stream_sales") - F.col("stored_sales"))
    status = first_matching_rule(
        {"stream_only": difference.isNull(), "agree": difference <= _STORED_PRECISION}
    )
    return (
        _get_latest_sales(parse_series_messages(messages))
        .withColumnRenamed("sales", "stream_sales")
        .join(
            finite_figures(stored_df).withColumnRenamed("sales", "stored_sales"),
            CATEGORY_MONTH_KEY,
            "left",
        )
        .withColumn("status", status.otherwise("differ"))
    )


def overlay_streamed_figures(stored_df: DataFrame, messages: DataFrame) -> DataFrame:
    """Merge stored and streamed figures, preferring the latest streamed figure for each category and month."""
    streamed_df = _get_latest_sales(
        parse_series_messages(messages).filter(is_valid_figure())
    ).withColumnRenamed("sales", "live")
    origin = F.when(F.col("live").isNull(), "stored").otherwise("stream")
    return (
        deduplicate_by_max_sales(stored_df.filter(is_valid_figure()))
        .join(streamed_df, CATEGORY_MONTH_KEY, "full")
        .select(
            *CATEGORY_MONTH_KEY,
            F.coalesce("live", "sales").alias("sales"),
            origin.alias("origin"),
        )
    )


def enrich_messages(
    valid_df: DataFrame, stored_df: DataFrame, hierarchy: DataFrame | Lookup
) -> DataFrame:
    """Add ``parent_category``, the stored prior-year figure and year-over-year growth to each message."""
    next_year = F.try_add("year", F.lit(1)).alias("year")
    prior_df = finite_figures(stored_df).select(
        "category", next_year, "month", F.col("sales").alias("prior_year_sales")
    )
    joined_df = join_lookup(
        join_lookup(valid_df, hierarchy, "category", "left"),
        prior_df,
        CATEGORY_MONTH_KEY,
        "left",
    )
    growth = growth_pct(F.col("sales"), F.col("prior_year_sales")).alias(
        "yoy_growth_pct"
    )
    return joined_df.select(
        *valid_df.columns, "parent_category", "prior_year_sales", growth
    )


def discover_fields(messages: DataFrame) -> DataFrame:
    """Report each observed field and JSON type with its message count and first and last seen timestamps.

    Messages are pre-aggregated by JSON outline, so each distinct structure is parsed only once.
    """
    outline = F.col("outline")
    timestamp = F.col("produced_at")
    return (
        messages.filter(F.is_valid_utf8(_text()))
        .groupBy(json_text.outline(_text()).alias("outline"))
        .agg(
            F.count("*").alias("messages"),
            F.min(timestamp).alias("first_seen"),
            F.max(timestamp).alias("last_seen"),
        )
        .select(
            "*",
            F.inline(
                F.when(json_text.is_object(outline), json_text.field_types(outline))
            ),
        )
        .groupBy("field_name", "json_type")
        .agg(
            F.sum("messages").alias("messages"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            F.col("field_name").isin(*MESSAGE_FIELD_TYPES).alias("declared"),
        )
    )


def find_large_revisions(revisions: DataFrame, threshold: float) -> DataFrame:
    """Return messages that change a month's figure by more than ``threshold``, as a fraction of its previous value."""
    previous_sales = F.col("previous_sales")
    return (
        with_previous_value(revisions, CATEGORY_MONTH_KEY, MESSAGE_ORDER, "sales")
        .filter(
            F.abs(F.col("sales") - previous_sales) > threshold * F.abs(previous_sales)
        )
        .select(
            "topic_partition",
            "msg_offset",
            "produced_at",
            *CATEGORY_MONTH_KEY,
            "sales",
            previous_sales,
        )
    )


def _get_latest_sales(valid_df: DataFrame) -> DataFrame:
    return latest_revisions(to_revisions(valid_df)).select(*CATEGORY_MONTH_KEY, "sales")


def _text() -> Column:
    return F.col("value").cast("string")


def _with_parsed_body(messages: DataFrame) -> DataFrame:
    return messages.withColumn(
        "body", evaluate_once(json_text.parse_fields(_text(), MESSAGE_FIELD_TYPES))
    )


def _body_columns() -> list[Column]:
    return [F.col("body")[name].alias(name) for name in MESSAGE_FIELD_TYPES]
