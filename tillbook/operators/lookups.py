"""Skew-tolerant joins of a large DataFrame to a lookup table with one or a few rows per key."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, AtomicType, BinaryType, DataType, StringType

from tillbook.operators.hot_keys import find_hot_keys
from tillbook.storage.scratch import materialize

BROADCAST_BYTES_KEY = "spark.tillbook.broadcastBytes"
_DEFAULT_BROADCAST_BYTES = 32 * 1024**2
_BYTES_PER_FIELD = 16


class Lookup(NamedTuple):
    """A materialized lookup table, and whether its measured size is small enough to broadcast."""

    rows: DataFrame
    is_small: bool


def materialize_lookup(df: DataFrame) -> Lookup:
    """Write a table to shared storage, checking its size against ``spark.tillbook.broadcastBytes`` in the same pass."""
    size_observation = Observation()
    stored_df = materialize(df.observe(size_observation, _total_bytes(df)))
    return _build_sized_lookup(stored_df, size_observation.get["bytes"])


def lookup_from_stored(stored_df: DataFrame) -> Lookup:
    """Like :func:`materialize_lookup`, but measure a table read directly from files without copying it."""
    return _build_sized_lookup(
        stored_df, stored_df.agg(_total_bytes(stored_df)).first()["bytes"]
    )


def join_lookup(
    df: DataFrame,
    table: DataFrame | Lookup,
    on: str | Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Run a skew-tolerant ``df.join(table, on, how)``. Supports inner, left, semi and anti joins.

    A small table is broadcast, so ``df`` is never shuffled. For a large table, the join keys in ``df`` are counted
    first. Each hot key's rows are then salted across as many tasks as they would fill, and the matching lookup rows
    are replicated for each salt value.

    Pass the result of :func:`materialize_lookup` to reuse a table across joins.
    """
    lookup = table if isinstance(table, Lookup) else materialize_lookup(table)
    keys = [on] if isinstance(on, str) else list(on)
    if lookup.is_small:
        return df.join(F.broadcast(lookup.rows), keys, how)
    return _salted_join(df, lookup.rows, keys, how)


def join_sparse_lookup(df: DataFrame, lookup: Lookup, key: str) -> DataFrame:
    """Like :func:`join_lookup`, but optimized for a lookup table in which most keys have the same values.

    The table must contain every key in ``df`` and have no nulls. If it is too large to broadcast, its most frequent
    values become literal defaults and only the other keys are joined, which avoids shuffling rows with default values.
    """
    if lookup.is_small or lookup.rows.isEmpty():
        return join_lookup(df, lookup, key)
    value_schema = lookup.rows.drop(key).schema
    most_frequent_row = (
        lookup.rows.groupBy(value_schema.names).count().orderBy(F.desc("count")).first()
    )
    defaults = {
        field.name: F.lit(most_frequent_row[field.name]).cast(field.dataType)
        for field in value_schema
    }
    overrides = materialize_lookup(
        lookup.rows.filter(F.struct(*defaults) != F.struct(*defaults.values()))
    )
    if overrides.is_small:
        joined_df = join_lookup(df, overrides, key, "left")
    else:
        affected_df, unaffected_df = split_by_keys(df, overrides.rows, [key])
        joined_df = join_lookup(affected_df, overrides, key, "left").unionByName(
            unaffected_df, allowMissingColumns=True
        )
    return joined_df.withColumns(
        {name: F.coalesce(name, value) for name, value in defaults.items()}
    )


def split_by_keys(
    stored_df: DataFrame, changes_df: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``stored_df`` into rows that may share a key with ``changes_df`` and rows that definitely do not.

    The hashes of the changed keys are broadcast to avoid shuffling ``stored_df``. If there are too many to broadcast,
    all rows are treated as affected.
    """
    key_hash = F.xxhash64(*on).alias("_key")
    changed_keys = materialize_lookup(changes_df.select(key_hash).distinct())
    if not changed_keys.is_small:
        return stored_df, stored_df.filter(F.lit(False))
    hashed_df = stored_df.select("*", key_hash)
    affected_df, unaffected_df = (
        join_lookup(hashed_df, changed_keys, "_key", how).drop("_key")
        for how in ("left_semi", "left_anti")
    )
    return affected_df, unaffected_df


def _salted_join(
    df: DataFrame, lookup_df: DataFrame, keys: list[str], how: str
) -> DataFrame:
    if df.select(keys).dtypes != lookup_df.select(keys).dtypes:
        raise TypeError(
            f"the keys {keys} must have the same types on both sides, or they would hash differently"
        )
    num_salts = find_hot_keys(df, keys).pieces()
    # Salting by partition ID spreads even identical rows, and is deterministic across task retries.
    salted_df = df.withColumn("_salt", F.pmod(F.spark_partition_id(), num_salts))
    replicated_df = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_df.hint("merge"), [*keys, "_salt"], how).drop(
        "_salt"
    )


def _build_sized_lookup(stored_df: DataFrame, size_bytes: int | None) -> Lookup:
    broadcast_threshold = int(
        stored_df.sparkSession.conf.get(
            BROADCAST_BYTES_KEY, str(_DEFAULT_BROADCAST_BYTES)
        )
    )
    return Lookup(stored_df, (size_bytes or 0) <= broadcast_threshold)


def _total_bytes(df: DataFrame) -> Column:
    return F.sum(
        sum(_field_bytes(df[field.name], field.dataType) for field in df.schema)
    ).alias("bytes")


def _field_bytes(value: Column, data_type: DataType) -> Column:
    fixed_bytes = F.lit(_BYTES_PER_FIELD).cast("long")
    if _has_fixed_width(data_type):
        return fixed_bytes
    if isinstance(data_type, ArrayType) and _has_fixed_width(data_type.elementType):
        return fixed_bytes * (1 + F.greatest(F.size(value), F.lit(0)))
    return fixed_bytes + F.coalesce(F.octet_length(value.cast("string")), F.lit(0))


def _has_fixed_width(data_type: DataType) -> bool:
    return isinstance(data_type, AtomicType) and not isinstance(
        data_type, StringType | BinaryType
    )
