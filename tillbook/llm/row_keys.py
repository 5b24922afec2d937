"""Row keys for computing per-document decisions on narrow rows and joining them back to the full rows.

Ids may be null or duplicated, so rows are identified by ``row_key``: the id combined with a content hash. Rows with
the same key are interchangeable.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.operators.lookups import Lookup, materialize_lookup, join_lookup


def row_key(
    content_cols: Sequence[str] = ("text",), id_cols: Sequence[str] = ("doc_id",)
) -> Column:
    """Build a null-safe join key: a struct of the id columns and ``content_hash`` that is never null itself."""
    return F.struct(*id_cols, F.xxhash64(*content_cols).alias("content_hash")).alias(
        "row_key"
    )


def row_sort_key(*tiebreakers: str) -> Column:
    """Build a struct that sorts rows by ``row_key.doc_id`` (nulls last), then by content hash and ``tiebreakers``."""
    return F.struct(F.isnull("row_key.doc_id").alias("no_id"), "row_key", *tiebreakers)


def select_representatives(
    keyed_df: DataFrame,
    group_cols: Sequence[str],
    order_by: Column,
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Return each group's size (``copies``), its first row's ``row_key`` and ``extra_cols``, and that key's count (``rows``)."""
    key_counts = keyed_df.groupBy(*group_cols, "row_key", *extra_cols).agg(
        F.count("*").alias("rows")
    )
    first_row = F.min_by(F.struct("row_key", "rows", *extra_cols), order_by).alias(
        "first"
    )
    return (
        key_counts.groupBy(*group_cols)
        .agg(F.sum("rows").alias("copies"), first_row)
        .select(*group_cols, "copies", "first.*")
    )


def join_representatives(
    keyed_df: DataFrame, representatives: DataFrame | Lookup
) -> DataFrame:
    """Join the full rows to the output of :func:`select_representatives`, returning one row per ``row_key``."""
    lookup = (
        representatives
        if isinstance(representatives, Lookup)
        else materialize_lookup(representatives)
    )
    return _deduplicate_by_row_key(join_lookup(keyed_df, lookup, "row_key"), lookup)


def replicate_rows(
    df: DataFrame, key: Column, decisions: DataFrame, copies: Column
) -> DataFrame:
    """Replicate or drop rows so that each key's row count equals the aggregate ``copies``, preserving all columns.

    ``decisions`` has one row per input row, and only keys whose count changes are joined back. If rows with such a key
    differ in other columns, the one whose JSON representation sorts first is used for every copy.
    """
    key_counts = decisions.groupBy("row_key").agg(
        F.count("*").alias("rows"), copies.cast("long").alias("copies")
    )
    changed_counts = materialize_lookup(
        key_counts.filter(F.col("rows") != F.col("copies"))
    )
    joined_df = join_lookup(
        df.select(key, F.struct("*").alias("row")), changed_counts, "row_key", "left"
    )
    selected_df = _deduplicate_by_row_key(
        joined_df.fillna(1, ["rows", "copies"]).filter(F.col("copies") > 0),
        changed_counts,
    )
    return selected_df.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select(
        "row.*"
    )


def _deduplicate_by_row_key(joined_df: DataFrame, counts: Lookup) -> DataFrame:
    """Deduplicate by ``row_key``, shuffling only the rows that were counted as duplicates."""
    is_duplicate = F.col("rows") > 1
    if counts.rows.filter(is_duplicate).isEmpty():
        return joined_df
    row = F.struct(*joined_df.columns)
    deduplicated_df = (
        joined_df.filter(is_duplicate)
        .groupBy("row_key")
        .agg(F.min_by(row, F.to_json(row)).alias("first"))
    )
    return joined_df.filter(~is_duplicate).unionByName(
        deduplicated_df.select("first.*")
    )
