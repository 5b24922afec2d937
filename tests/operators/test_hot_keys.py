"""Tests for the operators that handle skewed groups too large for a single task."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.support.compare import get_final_plan, collect_sorted
from tests.support.tables import make_df
from tillbook.operators.hot_keys import find_hot_keys
from tillbook.operators.lookups import (
    BROADCAST_BYTES_KEY,
    materialize_lookup,
    join_lookup,
)
from tillbook.operators.ordering import (
    top_n_per_group,
    with_position,
    with_preceding_aggregates,
    with_previous_value,
    with_prefix_sums,
)
from tillbook.session import get_shuffle_partitions, using_settings

SCHEMA = "key string, place int, value int"


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(0)
    keys = ["hot"] * 6 + [None, "", "a", "b"]
    return [
        (rng.choice(keys), position, rng.choice([None, -5, 1, 7]))
        for position in range(300)
    ]


@pytest.fixture
def many_tasks(spark):
    """Disable AQE partition coalescing, which would sort this small input in one task and produce a single band."""
    with using_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


@pytest.mark.parametrize("band_width", [1, 25, 1000])
def test_preceding_sums_and_maxima_match_python_reference(rows, band_width):
    band = F.floor(F.col("place") / band_width)
    sums = {"sum": F.col("value")}
    maxima = {"max": F.col("value")}
    result_df = with_preceding_aggregates(
        make_df(SCHEMA, rows), ["key"], ["place"], sums=sums, maxima=maxima, band=band
    )
    expected = []
    for key, position, _ in rows:
        preceding_values = [
            value
            for other_key, _, value in rows[:position]
            if other_key == key and value is not None
        ]
        expected.append(
            (position, sum(preceding_values), max(preceding_values, default=None))
        )
    assert collect_sorted(result_df, "place", "sum", "max") == expected


@pytest.mark.usefixtures("many_tasks")
@pytest.mark.parametrize("has_hot_key", [True, False])
def test_previous_value_matches_lag_including_nulls(rows, has_hot_key):
    rows = (
        rows
        if has_hot_key
        else [
            (key and f"{key}{position % 9}", position, value)
            for key, position, value in rows
        ]
    )
    result_df = with_previous_value(make_df(SCHEMA, rows), ["key"], ["place"], "value")
    last_value_by_key, expected = {}, []
    for key, position, value in rows:
        expected.append((position, last_value_by_key.get(key)))
        last_value_by_key[key] = value
    assert collect_sorted(result_df, "place", "previous_value") == expected
    assert ("rangepartitioning" in get_final_plan(result_df)) == has_hot_key


@pytest.mark.usefixtures("many_tasks")
def test_global_prefix_sums_match_python_reference(rows):
    result_df = with_prefix_sums(
        make_df(SCHEMA, rows), ["place"], {"sum": F.col("value")}
    )
    expected = [
        (position, sum(value or 0 for *_, value in rows[:position]))
        for _, position, _ in rows
    ]
    assert collect_sorted(result_df, "place", "sum") == expected


@pytest.mark.usefixtures("many_tasks")
def test_all_rows_are_numbered_without_gaps(rows):
    numbered_df = with_position(make_df(SCHEMA, rows), [F.desc("place")])
    assert len(numbered_df.inputFiles()) > 1
    assert collect_sorted(numbered_df, "place", "position") == [
        (i, len(rows) - i) for i in range(len(rows))
    ]


def test_top_n_applies_partial_limit_before_shuffle(spark):
    top_df = top_n_per_group(
        spark.range(0, 100, 1, 4).withColumn("key", F.col("id") % 2),
        ["key"],
        [F.desc("id")],
        2,
    )
    assert "Partial" in get_final_plan(top_df).partition("Exchange")[2]
    assert collect_sorted(top_df, "id", "position") == [
        (96, 2),
        (97, 2),
        (98, 1),
        (99, 1),
    ]


def test_lookup_is_broadcast_only_when_measured_size_is_within_threshold(spark):
    with using_settings(spark, {BROADCAST_BYTES_KEY: "5000"}):
        small_lookup, large_lookup = (
            materialize_lookup(spark.range(10).withColumn("text", F.lit("x" * width)))
            for width in (10, 1000)
        )
    assert "BroadcastHashJoin" in get_final_plan(
        join_lookup(spark.range(100), small_lookup, "id")
    )
    assert "SortMergeJoin" in get_final_plan(
        join_lookup(spark.range(100), large_lookup, "id")
    )


def test_hot_key_salt_count_is_proportional_to_its_row_share(spark):
    keys_df = make_df(
        "key string", [(None,)] * 50 + [("warm",)] * 20 + [(str(i),) for i in range(30)]
    )
    salt_counts = dict(
        keys_df.select("key", find_hot_keys(keys_df, ["key"]).pieces()).collect()
    )
    assert salt_counts.pop(None) == get_shuffle_partitions(spark) / 2
    assert set(salt_counts.values()) == {1}


@pytest.mark.parametrize("hot_key", [100, None])
def test_hot_key_is_salted_when_lookup_is_too_large_to_broadcast(spark, hot_key):
    """The hot key's rows are identical and AQE is disabled, so only salting can spread them across partitions."""
    skewed_df = spark.range(0, 30_000, 1, 8).select(
        F.when(F.col("id") < 100, F.col("id")).otherwise(hot_key).alias("key")
    )
    with using_settings(
        spark, {BROADCAST_BYTES_KEY: "0", "spark.sql.adaptive.enabled": "false"}
    ):
        joined_df = join_lookup(
            skewed_df,
            skewed_df.groupBy("key").agg(F.count("*").alias("rows")),
            "key",
            "left",
        )
        partition_sizes = Counter(
            partition_id
            for partition_id, _ in joined_df.select(
                F.spark_partition_id(), "rows"
            ).collect()
        )
    assert partition_sizes.total() == 30_000 and max(partition_sizes.values()) < 15_000


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, rows, how):
    skewed_df = make_df(SCHEMA, rows)
    lookup_df = make_df(
        "key string, note int", [("hot", 1), ("", 2), (None, 3), ("unused", 4)]
    )
    with using_settings(spark, {BROADCAST_BYTES_KEY: "0"}):
        assert collect_sorted(
            join_lookup(skewed_df, lookup_df, "key", how)
        ) == collect_sorted(skewed_df.join(lookup_df, "key", how))


def test_salted_join_rejects_mismatched_key_types(spark):
    with using_settings(spark, {BROADCAST_BYTES_KEY: "0"}), pytest.raises(
        TypeError, match="same types"
    ):
        join_lookup(spark.range(3), make_df("id int", [(1,)]), "id")
