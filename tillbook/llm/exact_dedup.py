"""Skew-resistant exact deduplication, using only DataFrame operations.

Duplicates are aggregated in three stages: within each task, within each salted digest group, and across salts. Every
stage groups by the full content as well as its digest, so a hash collision can never merge different texts.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.llm.corpus import text_or_empty
from tillbook.llm.row_keys import row_sort_key, row_key, replicate_rows
from tillbook.operators.lookups import materialize_lookup, join_lookup
from tillbook.session import get_shuffle_partitions
from tillbook.storage.scratch import materialize

# Matches any run of whitespace except a single space, which is already normalised.
_IRREGULAR_WHITESPACE = r"[\x20\x09-\x0D](?:(?<!\x20)|[\x20\x09-\x0D])[\x20\x09-\x0D]*"


def sha256(content: Column) -> Column:
    """Return the lowercase hex SHA-256 digest of a string's UTF-8 bytes."""
    return F.sha2(content, 256)


def find_exact_duplicates(
    docs: DataFrame, digest: Callable[[Column], Column] = sha256
) -> DataFrame:
    """Group rows of ``doc_id`` and ``text`` whose texts are equal after collapsing each whitespace run to one space.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept``, the normalised text's ``digest``, and ``row_key``.
    The row with the smallest id is kept, with null ids sorted last. Exactly one row per group is kept, even if ids tie
    or entire rows are duplicated. Null text is treated as empty. Texts are compared in full, regardless of length.

    A text with a unique digest cannot be a duplicate, so only the remaining texts are shuffled.
    """
    content = F.regexp_replace(text_or_empty(), _IRREGULAR_WHITESPACE, " ")
    keyed = docs.select(row_key(), "text")
    digests = materialize(keyed.select("row_key", digest(content).alias("digest")))
    dup_digests = materialize_lookup(
        digests.groupBy("digest").count().filter(F.col("count") > 1).select("digest")
    )

    candidates = join_lookup(
        keyed,
        join_lookup(digests, dup_digests, "digest", "left_semi").distinct(),
        "row_key",
    )
    # Duplicates within a task share a salt, so partial aggregation reduces them to one row.
    # Materializing the salt keeps it stable across task retries.
    salt = F.pmod(F.spark_partition_id(), get_shuffle_partitions(docs.sparkSession))
    grouped = _group_duplicates(
        materialize(
            candidates.select(
                "row_key", "digest", salt.alias("salt"), content.alias("content")
            )
        )
    )

    unique_docs = join_lookup(digests, dup_digests, "digest", "left_anti").withColumns(
        {
            "keep_id": F.col("row_key.doc_id"),
            "group_size": F.lit(1).cast("long"),
            "kept": F.lit(True),
        }
    )
    return grouped.unionByName(unique_docs).select(
        "row_key.doc_id", "keep_id", "group_size", "kept", "digest", "row_key"
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows kept by :func:`find_exact_duplicates`, unchanged and with all their columns."""
    return replicate_rows(
        docs, row_key(), find_exact_duplicates(docs), F.count_if("kept")
    )


def _group_duplicates(candidates: DataFrame) -> DataFrame:
    salted_keys = ["digest", "salt", "content"]
    # The partial aggregate deduplicates within each task, and the final aggregate merges each salted group.
    salt_groups = candidates.groupBy(*salted_keys).agg(
        F.min(row_sort_key()).alias("winner"), F.count("*").alias("rows")
    )

    # Each text has at most one row per salt at this point.
    content_window = Window.partitionBy("digest", "content").orderBy("winner", "salt")
    unbounded_window = content_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    groups = salt_groups.select(
        *salted_keys,
        F.first("winner.row_key.doc_id").over(unbounded_window).alias("keep_id"),
        F.sum("rows").over(unbounded_window).alias("group_size"),
        (F.row_number().over(content_window) == 1).alias("salt_wins"),
    )

    is_first_in_salt = (
        F.row_number().over(Window.partitionBy(*salted_keys).orderBy(row_sort_key()))
        == 1
    )
    is_kept = F.col("salt_wins") & is_first_in_salt
    members = candidates.join(groups.hint("merge"), salted_keys)
    return members.select(
        "row_key", "digest", "keep_id", "group_size", is_kept.alias("kept")
    )
