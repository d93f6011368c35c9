"""ARIMA with automatic order selection per series.

KPSS tests select the differencing order and AICc the AR and MA orders (Hyndman and Khandakar, 2008). Coefficients are
estimated by two-stage regression (Hannan and Rissanen, 1982), so all candidate orders for a series share one set of
normal equations.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.ml import Estimator
from pyspark.sql import DataFrame

from shelfcast.features.stage import Stage
from shelfcast.models.autoregression import RecursiveModel
from shelfcast.models.per_series import (
    MIN_SEARCH_OBSERVATIONS,
    WEEK,
    fit_recursive_models,
    estimate_seasonal_pattern,
    is_search_eligible,
)
from shelfcast.series import Series

STATE_SCHEMA = (
    "p int, d int, q int, constant double, weights array<double>, recent array<double>, shocks array<double>, "
    "season array<double>"
)

# The 5% critical value of the KPSS test for level stationarity.
KPSS_CRITICAL = 0.463
# Seasonality is kept if it explains this fraction of the first-difference variance, beyond that expected by chance.
SEASON_STRENGTH = 0.02
# Drift is kept if it is more than this many standard errors from zero.
DRIFT_ERRORS = 2.0


@dataclass(eq=False)
class AutoArima(Stage, Estimator):
    """Select and fit an ARIMA model with optional drift and seasonal period ``season`` for each daily series.

    Gaps are forward-filled. A series that is constant, or shorter than ``min_observations`` or two seasonal periods,
    falls back to its mean. The selected orders are stored in ``fit.state.p``, ``.d`` and ``.q``.
    """

    series: Series
    max_order: int = 5
    max_differences: int = 2
    season: int = WEEK
    min_observations: int = MIN_SEARCH_OBSERVATIONS

    def _fit(self, training: DataFrame) -> RecursiveModel:
        kernel = partial(
            fit_arimas,
            max_order=self.max_order,
            max_differences=self.max_differences,
            season=self.season,
        )
        is_eligible = is_search_eligible(
            self.series, max(self.min_observations, 2 * self.season)
        )
        fits = fit_recursive_models(
            training, self.series, kernel, STATE_SCHEMA, is_eligible
        )
        return RecursiveModel(self.series, fits)


def fit_arimas(
    batch: list[np.ndarray], max_order: int, max_differences: int, season: int = WEEK
) -> list[dict]:
    """Fit each gap-free series in the batch and return its ``RecursiveModel`` state."""
    return [_fit_arima(values, max_order, max_differences, season) for values in batch]


def _fit_arima(
    values: np.ndarray, max_order: int, max_differences: int, length: int
) -> dict:
    season = estimate_seasonal_pattern(values, length)
    adjusted = values - np.resize(season, len(values))
    if (
        np.diff(adjusted).var()
        >= (1 - SEASON_STRENGTH - 2 * (length - 1) / len(values))
        * np.diff(values).var()
    ):
        season, adjusted = np.zeros(length), values

    differenced = adjusted
    d = 0
    tolerance = 1e-9 * np.abs(values).max()
    while (
        d < max_differences
        and differenced.std() > tolerance
        and kpss_statistic(differenced) > KPSS_CRITICAL
    ):
        differenced, d = np.diff(differenced), d + 1
    has_drift = (
        d == 1
        and abs(differenced.mean()) * np.sqrt(len(differenced))
        > DRIFT_ERRORS * differenced.std()
    )
    mean = differenced.mean() if d == 0 or has_drift else 0.0

    ar = ma = residuals = np.zeros(0)
    if differenced.std() > tolerance:
        ar, ma, residuals = _select_best_arma(
            differenced - mean, min(max_order, len(differenced) // 12)
        )

    # Multiply the AR polynomial by the differencing operator to get weights on the undifferenced series.
    polynomial = np.r_[1.0, -ar]
    state_size = max_order + max_differences
    for _ in range(d):
        polynomial = np.convolve(polynomial, [1.0, -1.0])
    return {
        "p": len(ar),
        "d": d,
        "q": len(ma),
        "constant": mean * (1 - ar.sum()),
        "weights": np.pad(-polynomial[1:], (0, state_size + 1 - len(polynomial))),
        "recent": adjusted[len(adjusted) - state_size :],
        "shocks": [
            ma[step:] @ residuals[::-1][: len(ma[step:])] for step in range(state_size)
        ],
        "season": np.roll(season, -len(values)),
    }


def kpss_statistic(values: np.ndarray) -> float:
    """Compute the KPSS test statistic. Large values indicate a non-stationary level."""
    n, centred = len(values), values - values.mean()
    lags = int(3 * np.sqrt(n) / 13)
    autocovariance_sum = sum(
        (1 - lag / (lags + 1)) * (centred[lag:] @ centred[:-lag])
        for lag in range(1, lags + 1)
    )
    return (np.cumsum(centred) ** 2).sum() / (
        n * (centred @ centred + 2 * autocovariance_sum)
    )


def _select_best_arma(
    values: np.ndarray, max_lag: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Select the stationary, invertible ARMA model with the lowest AICc, among orders up to ``max_lag``.

    Returns its AR and MA coefficients and the residuals of the first-stage autoregression.
    """
    long_order = min(int(10 * np.log10(len(values))), len(values) // 4)
    lags = _build_lag_matrix(values, long_order)
    residuals = values[long_order:] - lags @ np.linalg.solve(
        _regularise_gram(lags.T @ lags), lags.T @ values[long_order:]
    )

    design = np.hstack(
        [
            _build_lag_matrix(values[long_order:], max_lag),
            _build_lag_matrix(residuals, max_lag),
        ]
    )
    target = values[long_order + max_lag :]
    orders = np.array([(p, q) for p in range(max_lag + 1) for q in range(max_lag + 1)])
    lag_mask = np.hstack(
        [np.arange(max_lag) < orders[:, :1], np.arange(max_lag) < orders[:, 1:]]
    )
    grams = np.where(
        lag_mask[:, :, None] & lag_mask[:, None, :],
        _regularise_gram(design.T @ design),
        np.eye(2 * max_lag),
    )
    moments = lag_mask * (design.T @ target)
    coefficients = np.linalg.solve(grams, moments[:, :, None])[:, :, 0]

    n = len(target)
    num_params = orders.sum(axis=1) + 1
    squared_error = np.maximum(
        target @ target - (coefficients * moments).sum(axis=1),
        1e-12 * (values @ values),
    )
    for best in np.argsort(
        n * np.log(squared_error) + 2 * num_params * n / (n - num_params - 1),
        kind="stable",
    ):
        p, q = orders[best]
        ar = coefficients[best, :p]
        ma = coefficients[best, max_lag : max_lag + q]
        if is_stationary(ar) and is_stationary(-ma):
            break
    return ar, ma, residuals


def _build_lag_matrix(values: np.ndarray, num_lags: int) -> np.ndarray:
    """Build a row of lagged values, newest first, for each value after the first ``num_lags``."""
    return sliding_window_view(values, num_lags + 1)[:, -2::-1].copy()


def _regularise_gram(gram: np.ndarray) -> np.ndarray:
    """Add a small ridge penalty so the Gram matrix stays invertible for exactly periodic or mostly constant series."""
    return gram + (1e-9 * gram.max(initial=0.0) or 1.0) * np.eye(len(gram))


def is_stationary(weights: np.ndarray) -> bool:
    """Return whether an autoregressive process with these weights is stationary."""
    return np.abs(weights).sum() < 1 or np.abs(np.roots(np.r_[1.0, -weights])).max() < 1
