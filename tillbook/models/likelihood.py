"""Likelihood of the structural time-series model, vectorized across series.

The state holds the combined stochastic trend and seasonal effect for each calendar month. A Kalman filter is applied to
both the full series and its regressors, after which the regression effects are integrated out (de Jong, 1991).
All variances are relative to the observation noise variance.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

# The variances to fit, with their initial values for the search.
INITIAL_VARIANCES = {
    "trend": 0.3,
    "season": 1e-3,
    "season_slope": 1e-2,
    "calendar": 1.0,
}
# Diffuse prior variance, large enough to leave an effect unconstrained.
DIFFUSE_VARIANCE = 1e6
MIN_NOISE = 1e-4
# Covariance of the seasonal disturbances by lag in months. Low harmonics vary most, which keeps the pattern smooth.
SEASONAL_KERNEL = sum(
    np.cos(2 * np.pi * harmonic * np.arange(12) / 12) / harmonic**2
    for harmonic in range(1, 7)
)
SEASONAL_STEP_COVARIANCE = SEASONAL_KERNEL[
    np.abs(np.subtract.outer(np.arange(12), np.arange(12)))
]
# The initial seasonal effects have a diffuse prior, as does the initial level.
INITIAL_SEASONAL_COVARIANCE = DIFFUSE_VARIANCE * (np.eye(12) - 1 / 12)

_SERIES_BATCH_SIZE = 128
_NUM_STATE_VARIANCES = 2
_INITIAL_STATE_COVARIANCE = DIFFUSE_VARIANCE + INITIAL_SEASONAL_COVARIANCE


class Series(NamedTuple):
    """A series' ``values``, their month offsets from the first observation (``time``), and three design matrices."""

    time: np.ndarray
    values: np.ndarray
    season_slope: np.ndarray
    calendar: np.ndarray
    free: np.ndarray


class Likelihood:
    """Likelihood of a batch of series. ``variances`` has one row per series, ordered as :data:`INITIAL_VARIANCES`."""

    def __init__(self, series: Sequence[Series]):
        self._series = series
        self._widths = [series[0].season_slope.shape[1], series[0].calendar.shape[1]]
        self._widths.append(max(s.free.shape[1] for s in series))
        self._degrees = np.array([_degrees_of_freedom(s) for s in series])
        self._filtered_with = np.full((len(series), _NUM_STATE_VARIANCES), np.nan)
        self._products = [np.empty(0)] * len(series)
        self._spread = np.zeros(len(series))

    def deviance(
        self, variances: np.ndarray, mask: np.ndarray | bool = True
    ) -> np.ndarray:
        """Return -2 times each series' log likelihood, up to a constant, with the noise variance concentrated out.

        The result is infinite where ``mask`` is false. Filter output is cached, and recomputed for a series only when
        its state variances change.
        """
        state_variances = variances[:, :_NUM_STATE_VARIANCES]
        deviances = np.full(len(variances), np.inf)
        for batch in _batch_by_length(
            self._series,
            np.flatnonzero(mask & (state_variances != self._filtered_with).any(1)),
        ):
            filtered, scales = _kalman_filter(
                [self._series[i] for i in batch], variances[batch]
            )
            self._filtered_with[batch] = state_variances[batch]
            self._spread[batch] = -2 * np.log(np.where(scales > 0, scales, 1)).sum(
                axis=0
            )
            innovations = filtered[:, :, 12:].swapaxes(0, 1)
            for i, cross_products in zip(
                batch, innovations.mT @ innovations, strict=True
            ):
                width = 1 + sum(self._widths[:-1]) + self._series[i].free.shape[1]
                self._products[i] = cross_products[:width, :width].copy()
        widths = np.where(
            mask, [len(cross_products) for cross_products in self._products], 0
        )
        for width in np.unique(widths[widths > 0]):
            deviances[widths == width] = self._deviance(
                np.flatnonzero(widths == width), variances
            )
        return deviances

    def _deviance(self, indices: np.ndarray, variances: np.ndarray) -> np.ndarray:
        cross_products = np.array([self._products[i] for i in indices])
        prior_variances = np.column_stack(
            [
                variances[indices, _NUM_STATE_VARIANCES:],
                np.full(len(indices), DIFFUSE_VARIANCE),
            ]
        )
        prior_std = np.sqrt(prior_variances).repeat(self._widths, axis=1)[
            :, : cross_products.shape[1] - 1, None
        ]
        information = np.eye(prior_std.shape[1]) + prior_std * cross_products[
            :, 1:, 1:
        ] * prior_std.transpose(0, 2, 1)
        score = prior_std * cross_products[:, 1:, :1]
        rss = cross_products[:, 0, 0] - (
            score * np.linalg.solve(information, score)
        ).sum(axis=(1, 2))
        fit_term = self._degrees[indices] * np.log(np.maximum(rss, MIN_NOISE**2))
        return (
            fit_term + self._spread[indices] + np.linalg.slogdet(information).logabsdet
        )


def smooth_series(
    series: Sequence[Series], variances: np.ndarray
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Run the Kalman smoother and yield one tuple per series, in arbitrary order.

    Each tuple holds the series' index, its :func:`stack_values_and_regressors` matrix multiplied by the precision matrix
    of state plus noise, and the information under that precision matrix for an additive outlier at each observation,
    followed by that for a level shift starting at each (de Jong and Penzer, 1998).
    """
    for batch in _batch_by_length(series, range(len(series))):
        filtered, scales = _kalman_filter([series[i] for i in batch], variances[batch])
        filtered *= scales[:, :, None]
        backward_state = np.zeros((len(batch), 12, filtered.shape[-1]))
        information = np.zeros((2, *scales.shape))
        for t in reversed(range(len(filtered))):
            month = t % 12
            gain = filtered[t, :, :12]
            weighted_innovations = filtered[t, :, 12:]
            correction = (gain[:, None] @ backward_state)[:, 0]
            weighted_innovations -= correction[:, 12:]
            outlier_information = scales[t] ** 2 + np.vecdot(gain, correction[:, :12])
            backward_state[:, month, 12:] += weighted_innovations
            backward_state[:, month, :12] -= correction[:, :12]
            backward_state[:, :, month] -= correction[:, :12]
            backward_state[:, month, month] += outlier_information
            information[0, t], information[1, t] = (
                outlier_information,
                outlier_information - 2 * correction[:, :12].sum(axis=1),
            )
        information[1] = information[1, ::-1].cumsum(axis=0)[::-1]
        for batch_pos, i in enumerate(batch):
            yield i, filtered[series[i].time, batch_pos, 12:], information[
                :, series[i].time, batch_pos
            ].ravel()


def stack_values_and_regressors(series: Series) -> np.ndarray:
    """Return a matrix with the values in the first column, followed by all regressors."""
    return np.concatenate(
        [series.values[:, None], series.season_slope, series.calendar, series.free],
        axis=1,
    )


def _batch_by_length(
    series: Sequence[Series], indices: Sequence[int]
) -> list[np.ndarray]:
    sorted_indices = sorted(indices, key=lambda i: series[i].time[-1])
    return (
        np.array_split(sorted_indices, -(-len(sorted_indices) // _SERIES_BATCH_SIZE))
        if sorted_indices
        else []
    )


def _degrees_of_freedom(series: Series) -> int:
    """Count the year-over-year differences, in which level and seasonality cancel, less the rank of the free effects."""
    order = np.argsort(series.time % 12, kind="stable")
    seasonal_diffs = np.diff(series.free[order], axis=0)[
        np.diff(series.time[order]) % 12 == 0
    ]
    return (
        max(1, len(seasonal_diffs) - np.linalg.matrix_rank(seasonal_diffs))
        if len(seasonal_diffs)
        else 1
    )


def _kalman_filter(
    series: Sequence[Series], variances: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each month's standardized observation-state covariance and per-column innovations, and the scales used.

    The axes are month, series and column. Months without an observation are all zero. A calendar month's row of the
    state is needed only once a year, so its twelve pending updates are applied in a single matrix product.
    """
    num_months = max(s.time[-1] for s in series) + 1
    width = max(s.free.shape[1] for s in series)
    width += 13 + series[0].season_slope.shape[1] + series[0].calendar.shape[1]
    filtered = np.zeros((12 + num_months, len(series), width))
    scales = np.zeros((num_months, len(series)))
    for i, s in enumerate(series):
        columns = stack_values_and_regressors(s)
        filtered[12 + s.time, i, 12 : 12 + columns.shape[1]], scales[s.time, i] = (
            columns,
            1,
        )
    annual_process_cov = 12 * (
        variances[:, :1] + variances[:, 1:2] * SEASONAL_STEP_COVARIANCE[:, None]
    )
    state = np.zeros((12, len(series), width))
    state[:, :, :12] = (
        _INITIAL_STATE_COVARIANCE[:, None]
        + annual_process_cov * np.arange(12)[:, None, None] / 12
    )
    for t, (current, scale) in enumerate(zip(filtered[12:], scales, strict=True)):
        month = t % 12
        pending_updates = filtered[t : t + 12].swapaxes(0, 1)
        month_state = state[month]
        month_state -= (pending_updates[:, None, :, month].copy() @ pending_updates)[
            :, 0
        ]
        scale /= np.sqrt(1 + month_state[:, month])
        current += month_state
        current *= scale[:, None]
        month_state[:, :12] += annual_process_cov[month]
    return filtered[12:], scales
