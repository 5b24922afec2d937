"""Model-based seasonal adjustment.

Each log series is modelled as the sum of a trend (a random walk with drift), slowly varying seasonality (Harvey's
trigonometric form), calendar effects, outliers and noise. Missing months need no imputation. The variances of the
trend, seasonal and calendar components are estimated per series by maximum likelihood. Additive outliers and level
shifts are detected iteratively, following Chen and Liu (1993). For the decomposition, each component is represented by
a covariance matrix over the series' months, which the published year range limits to 468.
"""

import calendar
from collections.abc import Iterator, Sequence
from datetime import date, timedelta
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.calendar import split_month_index
from tillbook.models.compass import compass_search
from tillbook.models.likelihood import (
    INITIAL_SEASONAL_COVARIANCE,
    INITIAL_VARIANCES,
    DIFFUSE_VARIANCE,
    MIN_NOISE,
    SEASONAL_STEP_COVARIANCE,
    Likelihood,
    Series,
    stack_values_and_regressors,
    smooth_series,
)
from tillbook.operators.figures import collect_series
from tillbook.operators.series import MAD_TO_SIGMA
from tillbook.schemas import FIRST_YEAR, LAST_YEAR
from tillbook.session import get_shuffle_partitions
from tillbook.storage.scratch import materialize

# Seasonality cannot be distinguished from noise with less than three years of data.
MIN_OBSERVATIONS = 36

# Maximum number of series whose regressors a task holds in memory at once.
_SERIES_IN_MEMORY = 1024
_CRITICAL_T = 4.0
# Below this relative information, a candidate outlier is indistinguishable from effects already in the model.
_MIN_INFORMATION = 1e-6
# Candidates can be equivalent, e.g. level shifts at a known additive outlier and just after it. Ties go to the first.
_TIE_TOLERANCE = 1e-9
_SHOPPING_DAYS_BEFORE_EASTER = 8
_OBSERVATION_COLUMNS = ["month_no", "sales"]
_COMPONENTS = ["trend", "season", "calendar", "spike", "shift"]


def model_based_adjustment(figures_df: DataFrame) -> DataFrame:
    """Return each cleaned figure with its trend, seasonal and calendar factors, and adjusted value.

    By convention, outliers remain in ``adjusted_sales`` and are only prevented from distorting the factors. Series that
    are too short pass through with factors of 1 and ``modelled`` set to false.
    """
    sales = F.col("sales")
    series_df = materialize(
        collect_series(figures_df).withColumn(
            "modelled", F.size(sales) >= MIN_OBSERVATIONS
        )
    )
    fitted_df = with_components(
        with_outliers(with_variances(series_df.where("modelled")))
    )
    default_components = dict.fromkeys(
        _COMPONENTS, F.array_repeat(F.lit(0.0), F.size(sales))
    ) | {"trend": F.transform(sales, F.ln)}
    return (
        fitted_df.drop("variances", "outliers")
        .unionByName(
            series_df.where(~F.col("modelled")).withColumns(default_components)
        )
        .select(
            "category",
            "modelled",
            F.inline(F.arrays_zip("month_no", "sales", *_COMPONENTS)),
        )
        .select(
            "category",
            *split_month_index(F.col("month_no")),
            sales,
            F.exp("trend").alias("trend"),
            F.exp("season").alias("seasonal_factor"),
            F.exp("calendar").alias("calendar_factor"),
            (sales * F.exp(-F.col("season") - F.col("calendar"))).alias(
                "adjusted_sales"
            ),
            F.when(F.col("shift") != 0, "level_shift")
            .when(F.col("spike") != 0, "additive")
            .alias("outlier"),
            "modelled",
        )
    )


def with_variances(series: DataFrame) -> DataFrame:
    """Add maximum likelihood ``variances`` to :func:`collect_series` output, controlling for pre-detected outliers."""

    @F.pandas_udf("array<double>")
    def deviances_udf(
        months: pd.Series,
        sales: pd.Series,
        outliers: pd.Series,
        candidates: pd.Series,
        target_cost: pd.Series,
    ) -> pd.Series:
        results = {}
        for indices, regressions in _group_by_length(months, sales):
            likelihood = Likelihood(
                list(map(_add_outlier_regressors, regressions, outliers.iloc[indices]))
            )
            is_active = np.ones(len(indices), bool)
            deviances = []
            for variances in np.array(
                [list(row) for row in candidates.iloc[indices]]
            ).swapaxes(0, 1):
                deviances.append(likelihood.deviance(variances, is_active))
                is_active &= ~(deviances[-1] < target_cost.to_numpy()[indices])
            results.update(zip(indices, np.column_stack(deviances), strict=True))
        return pd.Series(results).sort_index()

    def evaluate_until_target(candidates: Column, target_cost: Column) -> Column:
        return deviances_udf(*_OBSERVATION_COLUMNS, "outliers", candidates, target_cost)

    def evaluate_cost(candidate: Column) -> Column:
        return evaluate_until_target(F.array(candidate), F.lit(0.0))[0]

    initial_variances = list(INITIAL_VARIANCES.values())
    with_outliers_df = with_outliers(
        series.withColumn("variances", F.lit(initial_variances))
    ).drop("variances")
    optimized_df = compass_search(
        with_outliers_df,
        "category",
        initial_variances,
        evaluate_cost,
        evaluate_until_target,
    )
    return optimized_df.select(*series.columns, F.col("best").alias("variances"))


def with_outliers(series: DataFrame) -> DataFrame:
    """Add each series' ``outliers`` given its ``variances``, indexed as in :func:`_build_outlier_regressors`."""

    @F.pandas_udf("array<int>")
    def outliers_udf(
        months: pd.Series, sales: pd.Series, variances: pd.Series
    ) -> pd.Series:
        results = {}
        for indices, regressions in _group_by_length(months, sales):
            results.update(
                zip(
                    indices,
                    _find_outliers(
                        regressions, np.vstack(list(variances.iloc[indices]))
                    ),
                    strict=True,
                )
            )
        return pd.Series(results).sort_index()

    # Each series is expensive to process relative to its size, so AQE must not coalesce these partitions.
    repartitioned_df = series.repartition(
        get_shuffle_partitions(series.sparkSession), F.hash("category")
    )
    return repartitioned_df.withColumn(
        "outliers", outliers_udf(*_OBSERVATION_COLUMNS, "variances")
    )


def with_components(series: DataFrame) -> DataFrame:
    """Add an array column for each component of the log series, given its ``variances`` and ``outliers``."""

    @F.pandas_udf(", ".join(f"{component} array<double>" for component in _COMPONENTS))
    def components_udf(
        months: pd.Series, sales: pd.Series, variances: pd.Series, outliers: pd.Series
    ) -> pd.DataFrame:
        decompositions = zip(
            sales,
            map(_decompose, _iter_regressions(months, sales), variances, outliers),
            strict=True,
        )
        return pd.DataFrame(
            [
                [np.log(series_sales).mean() + trend, *rest]
                for series_sales, (trend, *rest) in decompositions
            ],
            columns=_COMPONENTS,
        )

    return series.withColumn(
        "fit", components_udf(*_OBSERVATION_COLUMNS, "variances", "outliers")
    ).select(*series.columns, "fit.*")


@cache
def calendar_regressors() -> np.ndarray:
    """Return trading-day, month-length and Easter regressors, with one row per published month.

    The trading-day regressors are the counts of Mondays through Saturdays, each minus the count of Sundays. Each
    calendar month's long-run mean is subtracted, since it belongs to the seasonal component.
    """
    rows = []
    for year in range(FIRST_YEAR, LAST_YEAR + 1):
        easter = date(year, 1, 1) + pd.offsets.Easter()
        shopping_day_months = [
            (easter - timedelta(days=offset + 1)).month
            for offset in range(_SHOPPING_DAYS_BEFORE_EASTER)
        ]
        for month in range(1, 13):
            first_weekday, num_days = calendar.monthrange(year, month)
            weekday_counts = np.bincount((first_weekday + np.arange(num_days)) % 7)
            rows.append(
                [
                    *(weekday_counts[:6] - weekday_counts[6]),
                    num_days,
                    shopping_day_months.count(month) / len(shopping_day_months),
                ]
            )
    by_year = np.reshape(rows, (-1, 12, len(rows[0])))
    return (by_year - by_year.mean(axis=0)).reshape(len(rows), -1)


def build_regression(
    months: np.ndarray, log_sales: np.ndarray, regressors: np.ndarray
) -> Series:
    """Build a mean-centred series with regressors for an unconstrained slope, per-month slopes and calendar effects."""
    time = months - months[0]
    seasonal_dummies = (np.eye(12) - 1 / 12)[time % 12]
    linear_trend = time[:, None] / time[-1]
    return Series(
        time,
        log_sales - log_sales.mean(),
        time[:, None] * seasonal_dummies,
        regressors[months - FIRST_YEAR * 12],
        linear_trend,
    )


def component_covariances(
    series: Series, variances: Sequence[float]
) -> list[np.ndarray]:
    """Return the trend, seasonal and calendar covariance matrices. The noise covariance is the identity."""
    trend_var, seasonal_var, seasonal_slope_var, calendar_var = variances
    time = series.time.astype(float)
    month = series.time % 12
    slopes = series.season_slope
    random_walk_cov = np.minimum.outer(time, time)
    initial_cov, step_cov = (
        monthly_cov[:, month][month]
        for monthly_cov in (
            INITIAL_SEASONAL_COVARIANCE,
            seasonal_var * SEASONAL_STEP_COVARIANCE,
        )
    )
    return [
        DIFFUSE_VARIANCE
        + DIFFUSE_VARIANCE * series.free @ series.free.T
        + trend_var * random_walk_cov,
        initial_cov
        + random_walk_cov * step_cov
        + seasonal_slope_var * slopes @ slopes.T,
        calendar_var * series.calendar @ series.calendar.T,
    ]


def _iter_regressions(months: pd.Series, sales: pd.Series) -> Iterator[Series]:
    for series_months, series_sales in zip(months, sales, strict=True):
        yield build_regression(
            series_months, np.log(series_sales), calendar_regressors()
        )


def _group_by_length(
    months: pd.Series, sales: pd.Series
) -> Iterator[tuple[np.ndarray, list[Series]]]:
    """Yield the row indices and regressions of a batch's series, in chunks of series with similar length."""
    order = np.argsort([len(series_months) for series_months in months], kind="stable")
    for start in range(0, len(order), _SERIES_IN_MEMORY):
        indices = order[start : start + _SERIES_IN_MEMORY]
        yield indices, list(
            _iter_regressions(months.iloc[indices], sales.iloc[indices])
        )


def _add_outlier_regressors(series: Series, outliers: np.ndarray) -> Series:
    """Return the series with an unconstrained regressor added for each outlier."""
    if not len(outliers):
        return series
    return series._replace(
        free=np.hstack(
            [series.free, _build_outlier_regressors(len(series.time), outliers)]
        )
    )


def _decompose(
    series: Series, variances: np.ndarray, outliers: np.ndarray
) -> list[np.ndarray]:
    """Decompose one series into its components, in ``_COMPONENTS`` order."""
    n_obs = len(series.time)
    covariances = component_covariances(series, variances)
    outlier_regressors = _build_outlier_regressors(n_obs, outliers)
    weights = np.linalg.solve(
        np.eye(n_obs)
        + sum(covariances)
        + DIFFUSE_VARIANCE * outlier_regressors @ outlier_regressors.T,
        series.values,
    )
    trend, seasonal, calendar_effect = (
        covariance @ weights for covariance in covariances
    )
    outlier_effects = np.zeros(2 * n_obs)
    outlier_effects[outliers] = DIFFUSE_VARIANCE * outlier_regressors.T @ weights
    spike, shift = outlier_effects.reshape(2, n_obs)
    return [trend + shift.cumsum(), seasonal, calendar_effect, spike, shift]


def _build_outlier_regressors(n_obs: int, outliers: Sequence[int]) -> np.ndarray:
    """Build one column per outlier: index i is an additive outlier at observation i, ``n_obs + i`` a level shift."""
    obs_idx = np.arange(n_obs)[:, None]
    outlier_idx = np.array(outliers, dtype=int)
    return np.where(
        outlier_idx < n_obs, obs_idx == outlier_idx, obs_idx >= outlier_idx - n_obs
    ).astype(float)


def _find_outliers(series: Sequence[Series], variances: np.ndarray) -> list[list[int]]:
    """Iteratively select each series' most significant additive outlier or level shift until none is significant."""
    outliers, information_floors, pending = (
        [[] for _ in series],
        {},
        list(range(len(series))),
    )
    while pending:
        batch, augmented_series, pending = (
            pending,
            [_add_outlier_regressors(series[idx], outliers[idx]) for idx in pending],
            [],
        )
        for batch_idx, precision_weighted, information in smooth_series(
            augmented_series, variances[batch]
        ):
            idx, n_obs = batch[batch_idx], len(precision_weighted)
            scores, information = _partial_out_regressors(
                augmented_series[batch_idx],
                variances[idx],
                precision_weighted,
                information,
            )
            floor = information_floors.setdefault(
                idx, _MIN_INFORMATION * information.max()
            )
            information[outliers[idx]] = 0
            if (is_candidate := information > floor)[:n_obs].any():
                t_stats = np.where(
                    is_candidate,
                    np.abs(scores) / np.sqrt(np.maximum(information, floor)),
                    0,
                )
                best_candidate = int(
                    (t_stats >= t_stats.max() * (1 - _TIE_TOLERANCE)).argmax()
                )
                robust_sigma = MAD_TO_SIGMA * np.median(
                    t_stats[:n_obs][is_candidate[:n_obs]]
                )
                if t_stats[best_candidate] >= _CRITICAL_T * max(
                    robust_sigma, MIN_NOISE
                ):
                    outliers[idx].append(best_candidate)
                    pending.append(idx)
    return outliers


def _partial_out_regressors(
    series: Series,
    variances: np.ndarray,
    precision_weighted: np.ndarray,
    information: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each candidate outlier's score and information from :func:`smooth_series` output, net of regressors."""
    block_widths = [
        series.season_slope.shape[1],
        series.calendar.shape[1],
        1,
        series.free.shape[1] - 1,
    ]
    prior_variances = np.repeat(
        [*variances[-2:], DIFFUSE_VARIANCE, np.inf], block_widths
    )
    gram = stack_values_and_regressors(series).T @ precision_weighted
    # Row j is outlier j's regressor times the precision matrix times the stacked values and regressors.
    cross_products = np.vstack(
        [precision_weighted, precision_weighted[::-1].cumsum(axis=0)[::-1]]
    )
    projection = cross_products[:, 1:] @ np.linalg.inv(
        gram[1:, 1:] + np.diag(1 / prior_variances)
    )
    return cross_products[:, 0] - projection @ gram[1:, 0], information - np.einsum(
        "oc,oc->o", projection, cross_products[:, 1:]
    )
