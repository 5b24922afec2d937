"""Holt-Winters exponential smoothing of each series on the log scale."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.calendar import split_month_index
from tillbook.operators.figures import collect_series


class Gains(NamedTuple):
    """Smoothing parameters: the fraction of each one-step forecast error added to each state component."""

    level: float = 0.3
    trend: float = 0.01
    season: float = 0.2


DEFAULT_GAINS = Gains()


def smooth(figures_df: DataFrame, gains: Gains = DEFAULT_GAINS) -> DataFrame:
    """Return the one-step-ahead forecast and the updated level for each cleaned figure."""

    @F.arrow_udf("array<struct<expected: double, level: double>>")
    def smoothing_udf(months: pa.Array, sales: pa.Array) -> pa.Array:
        lengths = months.value_lengths().to_numpy()
        forecast, level = _run_smoothing_filter(
            lengths,
            months.flatten().to_numpy(),
            np.log(sales.flatten().to_numpy()),
            gains,
        )
        states = pa.StructArray.from_arrays(
            [pa.array(forecast, from_pandas=True), level], ["expected", "level"]
        )
        return pa.ListArray.from_arrays(np.append(0, lengths.cumsum()), states)

    return (
        collect_series(figures_df)
        .withColumn("state", smoothing_udf("month_no", "sales"))
        .select("category", F.inline(F.arrays_zip("month_no", "sales", "state")))
        .select(
            "category",
            *split_month_index(F.col("month_no")),
            "sales",
            F.exp("state.expected").alias("expected_sales"),
            F.exp("state.level").alias("level_sales"),
        )
    )


def _run_smoothing_filter(
    lengths: np.ndarray, months: np.ndarray, log_sales: np.ndarray, gains: Gains
) -> tuple[np.ndarray, np.ndarray]:
    """Run the Holt-Winters recursion over concatenated series, vectorized across series at each step."""
    offsets = lengths.cumsum() - lengths
    forecast = np.full(len(log_sales), np.nan)
    level = log_sales.copy()
    trend = np.zeros(len(lengths))
    seasonal = np.zeros((len(lengths), 12))
    for step in range(1, lengths.max(initial=0)):
        active_series = np.flatnonzero(lengths > step)
        idx = offsets[active_series] + step
        month = months[idx] % 12
        projected_level = level[idx - 1] + trend[active_series] * (
            months[idx] - months[idx - 1]
        )
        forecast[idx] = projected_level + seasonal[active_series, month]
        error = log_sales[idx] - forecast[idx]
        level[idx] = projected_level + gains.level * error
        trend[active_series] += gains.trend * error
        seasonal[active_series, month] += gains.season * error
    return forecast, level
