"""Running totals, row numbers and lagged values for data too large to sort in a single task.

A window function sorts each window partition in one task. These operators split a group, or the whole table, into
*bands*: contiguous ranges of the sort order. Each band is sorted independently, then offset by an aggregate of the
preceding bands.
"""

from collections.abc import Mapping, Sequence

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillbook.operators.hot_keys import find_hot_keys
from tillbook.storage.scratch import materialize

Order = Sequence[Column | str]


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Order, n: int
) -> DataFrame:
    """Return the top ``n`` rows per group with their ``position``. Each task applies the limit before the shuffle."""
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).filter(F.col("position") <= n)


def with_position(df: DataFrame, order_by: Order) -> DataFrame:
    """Add a global 1-based row number, ``position``, using one distributed sort with one band per partition."""
    row_id = F.monotonically_increasing_id()
    banded_df = materialize(
        df.orderBy(*order_by).withColumns(
            {"_band": F.spark_partition_id(), "_serial": row_id}
        )
    )
    band_stats = banded_df.groupBy("_band").agg(
        F.count("*").alias("_rows"), F.min("_serial").alias("_first")
    )
    position = (F.col("_rows") + F.col("_serial") - F.col("_first") + 1).alias(
        "position"
    )
    return banded_df.join(_compute_band_offsets(band_stats, ["_rows"]), "_band").select(
        *df.columns, position
    )


def with_prefix_sums(
    df: DataFrame, order_by: Order, sums: Mapping[str, Column]
) -> DataFrame:
    """Add a global exclusive prefix sum for each entry in ``sums``. The sums are 0 on the first row."""
    banded_df = materialize(
        df.repartitionByRange(*order_by).withColumn("_band", F.spark_partition_id())
    )
    band_stats = banded_df.groupBy("_band").agg(
        *(F.zeroifnull(F.sum(value)).alias(name) for name, value in sums.items())
    )
    band_window = _preceding_rows_window(["_band"], order_by)
    totals = [
        (F.col(name) + F.zeroifnull(F.sum(value).over(band_window))).alias(name)
        for name, value in sums.items()
    ]
    return banded_df.join(
        _compute_band_offsets(band_stats, list(sums)), "_band"
    ).select(*df.columns, *totals)


def with_preceding_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    band: Column,
    sums: Mapping[str, Column] | None = None,
    maxima: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running sums and maxima over all preceding rows with the same keys.

    With no preceding rows, sums are 0 and maxima are null. ``band`` must be non-decreasing in the sort order.
    """
    sums, maxima = sums or {}, maxima or {}
    df = df.withColumn("_band", band)
    # A struct key makes the join null-safe and lets the join and the window share one shuffle.
    join_key = F.struct(*keys, "_band").alias("_segment")
    aggregations = {name: (F.sum, value) for name, value in sums.items()}
    aggregations |= {name: (F.max, value) for name, value in maxima.items()}

    prior_bands_window = _preceding_rows_window(keys, ["_band"])
    prior_aggs = F.struct(
        *(
            agg_fn(name).over(prior_bands_window).alias(name)
            for name, (agg_fn, _) in aggregations.items()
        )
    )
    offsets_df = (
        df.groupBy(*keys, "_band")
        .agg(
            *(
                agg_fn(value).alias(name)
                for name, (agg_fn, value) in aggregations.items()
            )
        )
        .select(join_key, prior_aggs.alias("_carried"))
    )

    band_window = _preceding_rows_window(["_segment"], order_by)
    offset = F.col("_carried")
    result_cols = {
        name: F.greatest(F.max(value).over(band_window), offset[name])
        for name, value in maxima.items()
    }
    for name, value in sums.items():
        result_cols[name] = F.zeroifnull(F.sum(value).over(band_window)) + F.zeroifnull(
            offset[name]
        )
    joined_df = df.select("*", join_key).join(offsets_df, "_segment")
    return joined_df.withColumns(result_cols).drop("_segment", "_band", "_carried")


def with_previous_value(
    df: DataFrame, keys: Sequence[str], order_by: Order, column: str
) -> DataFrame:
    """Add ``previous_<column>``, the value from the preceding row with the same keys.

    Without hot keys, this is a plain ``lag`` window. Otherwise, rows are range-partitioned into bands, where every row
    but a group's first finds its predecessor locally. Only a group's first and last rows in each band are then
    windowed together across bands.
    """
    previous_name = f"previous_{column}"
    if not find_hot_keys(df, keys).tasks:
        return df.withColumn(
            previous_name,
            F.lag(column).over(Window.partitionBy(*keys).orderBy(*order_by)),
        )
    band_window = Window.partitionBy("_band", *keys).orderBy(*order_by)
    boundary_window = Window.partitionBy("_inside_of", *keys).orderBy(*order_by)
    is_first, is_last = (
        shift_fn(F.lit(False), default=True).over(band_window)
        for shift_fn in (F.lag, F.lead)
    )
    return (
        df.repartitionByRange(*keys, *order_by)
        .withColumn("_band", F.spark_partition_id())
        .withColumns(
            {
                previous_name: F.lag(column).over(band_window),
                "_first": is_first,
                "_last": is_last,
            }
        )
        .withColumn(
            "_inside_of", F.when(~F.col("_first") & ~F.col("_last"), F.col("_band"))
        )
        .withColumn(
            previous_name,
            F.when(F.col("_first"), F.lag(column).over(boundary_window)).otherwise(
                F.col(previous_name)
            ),
        )
        .select(*df.columns, previous_name)
    )


def _preceding_rows_window(keys: Sequence[str], order_by: Order) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _compute_band_offsets(band_stats: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace each of ``columns`` with its sum over the preceding bands, and mark the result for broadcast.

    There is one band per shuffle partition regardless of row count, so the table is small enough to collect.
    """
    table = band_stats.toArrow().sort_by("_band")
    for name in columns:
        prefix_sum = pc.subtract(pc.cumulative_sum(table[name]), table[name])
        table = table.drop_columns(name).append_column(name, prefix_sum)
    return F.broadcast(band_stats.sparkSession.createDataFrame(table))
