"""Tests for checking a lookup table's size before broadcasting it."""

from tillbook.operators.lookups import BROADCAST_BYTES_KEY, lookup_from_stored
from tillbook.session import using_settings
from tillbook.sources.tables import read_table


def test_stored_table_size_is_measured_without_materializing(spark, small_dir):
    tree_df = read_table(spark, small_dir, "series_tree")
    lookup_df, is_small = lookup_from_stored(tree_df)
    assert lookup_df is tree_df and is_small
    with using_settings(spark, {BROADCAST_BYTES_KEY: "10"}):
        assert not lookup_from_stored(tree_df).is_small
