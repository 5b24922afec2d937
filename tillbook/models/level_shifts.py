"""Detect level shifts: months in which a series changes level abruptly and persistently."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.windows import monthly_window
from tillbook.models.decomposition import decompose
from tillbook.operators.series import MAD_TO_SIGMA
from tillbook.schemas import CATEGORY_MONTH_KEY

# Window sizes, in observations on each side of a month, for measuring the step and for checking that it persists.
_NEAR, _FAR = 3, 36
# The single-month change and the persistent change must each be at least this fraction of the step.
_MIN_AGREEMENT = 0.6
# The month itself must account for this fraction of the persistent change, which excludes the end of a slow recovery.
_MIN_SINGLE_MONTH_SHARE = 0.5
# Floor on the noise estimate, which keeps the score of a noiseless series finite.
_MIN_NOISE = 0.001


def detect_level_shifts(
    figures: DataFrame,
    min_shift: float = 0.05,
    min_score: float = 5,
    min_observations: int = 12,
) -> DataFrame:
    """Return one row per level shift, at the first month on the new level.

    A level shift must be abrupt, which excludes the start or end of a downturn, and must persist between the medians of
    the three years on either side, which excludes a temporary dip. It requires ``min_observations`` on both sides.
    ``shift_pct`` is the persistent change and ``score`` is its size in standard deviations of the series' noise.
    ``months_missing`` is the gap just before the month: the shift may lie anywhere in it, and the noise grows with it.
    """
    shift = F.col("shift")
    step = F.col("step")
    position = F.col("place")
    min_log_shift = math.log1p(min_shift)
    lookback = F.least(position - 1, F.lit(_FAR))
    persistent_change = _array_median(
        F.slice("levels", position, _FAR)
    ) - _array_median(F.slice("levels", position - lookback, lookback))
    noise = F.col("noise") * F.sqrt(F.col("months_missing") + 1)
    return (
        _find_abrupt_steps(_compute_level_changes(figures), min_log_shift)
        .filter(
            position.between(
                min_observations + 1, F.size("levels") - min_observations + 1
            )
        )
        .withColumn("shift", persistent_change)
        .filter(
            (F.abs(shift) >= min_log_shift)
            & (F.try_divide(shift, step) >= _MIN_AGREEMENT)
        )
        .filter(F.try_divide("surprise", shift) >= _MIN_SINGLE_MONTH_SHARE)
        .filter(F.least(F.abs(shift), F.abs(step)) >= min_score * noise)
        .select(
            *CATEGORY_MONTH_KEY,
            (100 * F.expm1(shift)).alias("shift_pct"),
            (F.abs(shift) / noise).alias("score"),
            "months_missing",
        )
    )


def _compute_level_changes(figures: DataFrame) -> DataFrame:
    """Compute changes in each series' level, which is its detrended and seasonally adjusted log value.

    ``change`` is the difference from the previous observation, and ``surprise`` is that difference minus the median
    for its calendar month. ``jump`` and ``step`` are the changes over one and over several observations, after a
    three-point rolling median has removed isolated outliers.
    """
    level = F.col("level")
    smoothed = F.col("smooth")
    change = F.col("change")
    prev_level, next_level = (
        F.coalesce(offset_fn(level).over(monthly_window()), level)
        for offset_fn in (F.lag, F.lead)
    )
    leading_window = monthly_window().rowsBetween(0, _NEAR - 1)
    trailing_window = monthly_window().rowsBetween(-_NEAR, -1)
    return (
        decompose(figures)
        .withColumns(
            {
                "before": prev_level,
                "after": next_level,
                "place": F.row_number().over(monthly_window()),
            }
        )
        .withColumn(
            "smooth",
            F.greatest(
                F.least("before", "after"),
                F.least(F.greatest("before", "after"), level),
            ),
        )
        .withColumns(
            {
                "change": level - F.col("before"),
                "jump": smoothed - F.lag(smoothed).over(monthly_window()),
                "step": F.avg(smoothed).over(leading_window)
                - F.avg(smoothed).over(trailing_window),
                "months_missing": (
                    F.col("month_no") - F.lag("month_no").over(monthly_window()) - 1
                ).cast("int"),
            }
        )
        .withColumn(
            "is_peak",
            F.abs("jump")
            == F.max(F.abs("jump")).over(monthly_window().rowsBetween(-_NEAR, _NEAR)),
        )
        .withColumn(
            "surprise",
            change - F.median(change).over(Window.partitionBy("category", "month")),
        )
    )


def _find_abrupt_steps(changes: DataFrame, min_log_shift: float) -> DataFrame:
    """Return the large single-month steps, each with its series' ordered ``levels`` and ``noise`` estimate."""
    is_abrupt = (
        F.col("is_peak")
        & (F.try_divide("jump", "step") >= _MIN_AGREEMENT)
        & (F.abs("step") >= min_log_shift)
    )
    abrupt_step = F.when(
        is_abrupt,
        F.struct("year", "month", "place", "step", "surprise", "months_missing"),
    )
    noise = F.greatest(
        MAD_TO_SIGMA / math.sqrt(2) * F.median(F.abs("change")), F.lit(_MIN_NOISE)
    )
    return (
        changes.groupBy("category")
        .agg(
            F.sort_array(F.collect_list(F.struct("place", "level")))["level"].alias(
                "levels"
            ),
            noise.alias("noise"),
            F.collect_list(abrupt_step).alias("steps"),
        )
        .select("category", "levels", "noise", F.inline("steps"))
    )


def _array_median(values: Column) -> Column:
    """Return the upper median of an array, or null if it is empty."""
    return F.get(F.sort_array(values), (F.size(values) / 2).cast("int"))
