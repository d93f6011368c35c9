"""Multiplicative seasonal ARIMA with all six orders selected per series (Hyndman and Khandakar, 2008).

Strongly seasonal series are seasonally differenced, KPSS tests set the non-seasonal differencing order, and a stepwise
AICc search selects the other four orders. Coefficients minimize the conditional sum of squares, with pre-sample values
set to zero so that all orders are scored on the same observations.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial, reduce
from statistics import NormalDist
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_repeat,
    arrow_udf,
    col,
    get,
    greatest,
    lit,
    size,
    sqrt,
    struct,
)

from shelfcast.features.stage import Stage
from shelfcast.models.arima import (
    DRIFT_ERRORS,
    KPSS_CRITICAL,
    STATE_SCHEMA,
    is_stationary,
    kpss_statistic,
)
from shelfcast.models.autoregression import RecursiveModel, roll_forward
from shelfcast.models.per_series import (
    MIN_SEARCH_OBSERVATIONS,
    WEEK,
    days_ahead,
    fit_recursive_models,
    is_search_eligible,
)
from shelfcast.operators.columns import alias_columns
from shelfcast.operators.intervals import LEVEL, bounds, validate_level
from shelfcast.series import Series

ORDER_NAMES = ("p", "d", "q", "seasonal_p", "seasonal_d", "seasonal_q")
# The expanded MA polynomial, the residual sum of squares, and the degrees of freedom used by the fit.
ERROR_SCHEMA = "echoes array<double>, squares double, spent int"

# Difference seasonally if the pattern averaged over this many seasons on each side explains this fraction of variance.
NEARBY_SEASONS, STRONG_SEASON = 5, 0.64
# Orders are (p, q, seasonal p, seasonal q). The search starts from these, then tries each move in both directions.
INITIAL_ORDERS = ((0, 0, 0, 0), (1, 0, 1, 0), (0, 1, 0, 1), (1, 1, 1, 1))
STEPWISE_MOVES = (
    (0, 0, 1, 0),
    (0, 0, 0, 1),
    (0, 0, 1, 1),
    (1, 0, 0, 0),
    (0, 1, 0, 0),
    (1, 1, 0, 0),
)
VALUES_PER_COEFFICIENT = 5
# Stop fitting after this many iterations, or once a step reduces the sum of squares by less than this fraction.
MAX_TRIALS, SETTLED = 40, 1e-5
# FFT wraparound is damped to this fraction of its original magnitude.
WRAPAROUND_TOLERANCE = 1e-10

Orders = tuple[int, int, int, int]


@dataclass(eq=False)
class SeasonalArima(Stage, Estimator):
    """Select and fit an ARIMA model with seasonal period ``season`` for each daily series.

    Unlike the fixed pattern of ``AutoArima``, the seasonality may change over time. Gaps are imputed with the local
    level plus the mean seasonal effect. A series that is constant, or has fewer than ``min_observations`` or three
    seasons, falls back to its mean. The selected orders are stored in ``fit.state`` under ``ORDER_NAMES``.
    """

    series: Series
    season: int = WEEK
    max_order: int = 5
    max_seasonal_order: int = 2
    min_observations: int = MIN_SEARCH_OBSERVATIONS

    def _fit(self, train_df: DataFrame) -> SeasonalArimaModel:
        if self.season < 2:
            raise ValueError("a season must have at least two steps")
        series = self.series
        limits = (self.max_order,) * 2 + (self.max_seasonal_order,) * 2
        kernel = partial(fit_seasonal_arimas, season=self.season, limits=limits)
        schema = f"{STATE_SCHEMA}, seasonal_p int, seasonal_d int, seasonal_q int, {ERROR_SCHEMA}"
        is_eligible = is_search_eligible(
            series, max(self.min_observations, 3 * self.season)
        )
        fill_gaps = partial(filled_by_season, season=self.season)
        fits_df = fit_recursive_models(
            series.spread(train_df), series, kernel, schema, is_eligible, fill_gaps
        )
        return SeasonalArimaModel(series, fits_df)


@dataclass(eq=False)
class SeasonalArimaModel(RecursiveModel):
    """A recursive model with analytic prediction intervals."""

    def bounded(self, rows: DataFrame, level: float = LEVEL) -> DataFrame:
        """Add the forecast ``step``, ``prediction``, ``standard_error``, ``conf_lo`` and ``conf_hi`` to each row.

        Each day adds a new error, which the coefficients propagate to later days (Box and Jenkins, 1970). Intervals
        therefore level off for a stationary series and keep widening for a non-stationary one. They need no backtest,
        but assume normal errors and known coefficients. Imputed values don't count as observed errors. Bounds are null
        for a series that falls back to its mean, and for days that are not after its training period.
        """
        fits_df = self.fits_for(rows)
        fit = col("fit")
        state = col("fit.state")
        zeros = array_repeat(lit(0.0), size(state["weights"]))
        impulse = {
            "constant": 0.0,
            "weights": state["weights"],
            "recent": zeros,
            "shocks": state["echoes"],
        }
        growth = arrow_udf(_variance_growth, "array<double>")(
            struct(*alias_columns(impulse)), size(fit["path"])
        )
        joined_df = self.series.join(rows, fits_df.withColumn("_growth", growth))

        step = days_ahead(fit, col(self.series.time))
        variance = state["squares"] / greatest(fit["n"] - state["spent"], lit(1))
        standard_error = sqrt(variance * get("_growth", step - 1)).alias(
            "standard_error"
        )
        half_width = NormalDist().inv_cdf((1 + validate_level(level)) / 2) * col(
            "standard_error"
        )
        predictions_df = joined_df.select(
            *rows.columns, step.alias("step"), self._own_prediction, standard_error
        )
        return predictions_df.withColumns(bounds(col("prediction"), half_width))


class Arma(NamedTuple):
    """Four lag polynomial ``factors`` like 1 + c1 B + c2 B^2, ordered as in ``Orders``, and the residual ``errors``."""

    factors: list[np.ndarray]
    errors: np.ndarray

    @property
    def orders(self) -> Orders:
        """The number of coefficients in each factor."""
        return tuple(map(len, self.factors))

    @property
    def aicc(self) -> float:
        """The Akaike information criterion with small-sample correction, up to a constant."""
        n = len(self.errors)
        num_params = sum(self.orders) + 1
        return n * np.log(self.errors @ self.errors) + 2 * num_params * n / max(
            n - num_params - 1, 1
        )


class ArmaSearch:
    """Fits seasonal ARMA models to a single zero-mean stationary series.

    Dividing by a lag polynomial is a recursion, which NumPy cannot vectorize. In the frequency domain it becomes an
    element-wise division, provided the series is damped so that its end does not wrap around to the start.
    """

    def __init__(self, values: np.ndarray, season: int) -> None:
        self._n = len(values)
        self._strides = (1, 1, season, season)
        self._size = 1 << (2 * self._n).bit_length()
        self._damping = WRAPAROUND_TOLERANCE ** (np.arange(self._n) / self._size)
        self._spectrum = np.fft.rfft(values * self._damping, self._size)
        lag = np.fft.rfft([0.0, self._damping[1]], self._size)
        self._lags = [lag**stride for stride in self._strides]

    def best(self, limits: Orders) -> Arma:
        """Run a stepwise search over neighbouring orders until the AICc stops improving."""

        def is_allowed(orders: Orders) -> bool:
            max_orders = np.minimum(limits, self._n // (2 * np.array(self._strides)))
            return (
                min(orders) >= 0
                and (orders <= max_orders).all()
                and sum(orders) * VALUES_PER_COEFFICIENT <= self._n
            )

        visited = set(INITIAL_ORDERS)
        initial_fits = (
            self.fit([np.zeros(order) for order in orders])
            for orders in filter(is_allowed, INITIAL_ORDERS)
        )
        best = min(initial_fits, key=lambda model: model.aicc)
        while True:
            neighbours = (
                tuple(best.orders + sign * np.array(move))
                for move in STEPWISE_MOVES
                for sign in (-1, 1)
            )
            orders = next(
                (
                    orders
                    for orders in neighbours
                    if orders not in visited and is_allowed(orders)
                ),
                None,
            )
            if orders is None:
                return best
            visited.add(orders)
            resized = (
                np.append(factor, 0.0)[:order]
                for factor, order in zip(best.factors, orders)
            )
            model = self.fit([factor * is_stationary(-factor) for factor in resized])
            best = min(best, model, key=lambda model: model.aicc)

    def fit(self, factors: list[np.ndarray]) -> Arma:
        """Optimize stable ``factors`` with Levenberg-Marquardt (Marquardt, 1963), rejecting unstable steps."""
        offsets, (errors, jacobian), damping = (
            np.cumsum([len(factor) for factor in factors]),
            self._errors(factors),
            1e-3,
        )
        for _ in range(MAX_TRIALS if offsets[-1] else 0):
            sse = errors @ errors
            step = np.linalg.solve(
                jacobian @ jacobian.T + damping * sse * np.eye(len(jacobian)),
                jacobian @ errors,
            )
            candidate = np.split(np.concatenate(factors) - step, offsets[:-1])
            trial = (
                self._errors(candidate)
                if all(is_stationary(-factor) for factor in candidate)
                else None
            )
            if trial is None or trial[0] @ trial[0] > sse:
                damping *= 8
                continue
            factors, (errors, jacobian), damping = (
                candidate,
                trial,
                max(damping / 4, 1e-9),
            )
            if errors @ errors > (1 - SETTLED) * sse:
                break
        return Arma(factors, errors)

    def _errors(self, factors: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Return the one-step errors and their Jacobian, with one row per coefficient."""
        ar, ma, seasonal_ar, seasonal_ma = (
            np.polyval([*c[::-1], 1.0], lag) for c, lag in zip(factors, self._lags)
        )
        spectrum = self._spectrum * ar * seasonal_ar / (ma * seasonal_ma)
        jacobian = []
        for factor, divisor, stride in zip(
            factors, (ar, -ma, seasonal_ar, -seasonal_ma), self._strides
        ):
            if len(factor):
                padded = np.concatenate(
                    [np.zeros(self._n), self._in_time(spectrum / divisor)]
                )
                jacobian += [
                    padded[self._n - lag : -lag]
                    for lag in range(stride, stride * len(factor) + 1, stride)
                ]
        return self._in_time(spectrum), np.array(jacobian)

    def _in_time(self, spectrum: np.ndarray) -> np.ndarray:
        return np.fft.irfft(spectrum, self._size)[: self._n] / self._damping


def fit_seasonal_arimas(
    batch: list[np.ndarray], season: int, limits: Orders
) -> list[dict]:
    """Fit each gap-free series in the batch and return its ``RecursiveModel`` state."""
    return [_fit(values, season, limits) for values in batch]


def filled_by_season(days: np.ndarray, values: np.ndarray, season: int) -> np.ndarray:
    """Impute gaps as level plus seasonal effect. Forward filling would carry one weekday's effect into the next."""
    offsets = days - days[0]
    grid = np.arange(days[-1] - days[0] + 1)
    counts = np.maximum(np.bincount(offsets % season, minlength=season), 1)
    level = values.mean()
    # The level and seasonal effects bias each other's estimates, so estimate them alternately.
    for _ in range(2):
        effects = np.bincount(offsets % season, values - level, season) / counts
        level = _centered_moving_average(values - effects[offsets % season], season)
    filled = np.interp(grid, offsets, level) + effects[grid % season]
    filled[offsets] = values
    return filled


def _fit(values: np.ndarray, season: int, limits: Orders) -> dict:
    tolerance, diff_lags = 1e-9 * np.abs(values).max(), (
        [season] if _has_strong_season(values, season) else []
    )
    diffs = values[season:] - values[:-season] if diff_lags else values
    while (
        len(diff_lags) < 2
        and diffs.std() > tolerance
        and kpss_statistic(diffs) > KPSS_CRITICAL
    ):
        diffs, diff_lags = np.diff(diffs), [*diff_lags, 1]
    has_drift = (
        len(diff_lags) == 1
        and abs(diffs.mean()) * np.sqrt(len(diffs)) > DRIFT_ERRORS * diffs.std()
    )
    mean = diffs.mean() if has_drift or not diff_lags else 0.0
    model = Arma([np.zeros(0)] * 4, diffs - mean)
    if diffs.std() > tolerance:
        model = ArmaSearch(diffs - mean, season).best(limits)

    # Expand the factors and differences into weights on the lagged values and lagged errors.
    ar, ma, seasonal_ar, seasonal_ma = map(
        _lag_polynomial, model.factors, (1, 1, season, season)
    )
    ar_poly = np.convolve(ar, seasonal_ar)
    ma_poly = np.convolve(ma, seasonal_ma)
    weights = -reduce(
        np.convolve, (_lag_polynomial([-1.0], lag) for lag in diff_lags), ar_poly
    )[1:]
    shocks = np.convolve(model.errors, ma_poly)[len(model.errors) :]
    width = max(limits[:2]) + 2 + season * (max(limits[2:]) + 1)
    p, q, seasonal_p, seasonal_q = model.orders
    return {
        **dict(
            zip(
                ORDER_NAMES,
                (
                    p,
                    diff_lags.count(1),
                    q,
                    seasonal_p,
                    diff_lags.count(season),
                    seasonal_q,
                ),
            )
        ),
        "constant": mean * ar_poly.sum(),
        "weights": np.pad(weights, (0, width - len(weights))),
        "recent": np.pad(values, (width, 0))[-width:],
        "shocks": np.pad(shocks, (0, width - len(shocks))),
        "season": [0.0],
        "echoes": np.pad(ma_poly, (0, width - len(ma_poly))),
        "squares": model.errors @ model.errors,
        "spent": sum(diff_lags) + sum(model.orders),
    }


def _variance_growth(states: pa.Array, lengths: pa.Array) -> pa.Array:
    """Return the forecast variance at each horizon as a multiple of the one-step variance, from unit impulse states."""
    responses = roll_forward(states, lengths)
    return pa.array(
        [np.cumsum(response.values.to_numpy() ** 2) for response in responses],
        pa.list_(pa.float64()),
    )


def _has_strong_season(values: np.ndarray, season: int) -> bool:
    detrended = values - _centered_moving_average(values, season // 2)
    subseries = (detrended[phase::season] for phase in range(season))
    remainders = (
        series - _centered_moving_average(series, NEARBY_SEASONS)
        for series in subseries
    )
    return sum(remainder @ remainder for remainder in remainders) < (
        1 - STRONG_SEASON
    ) * (detrended @ detrended)


def _centered_moving_average(values: np.ndarray, reach: int) -> np.ndarray:
    """Return the moving average over a window extending up to ``reach`` positions on each side."""
    indices = np.arange(len(values))
    prefix_sums = np.append(0.0, np.cumsum(values))
    starts = np.maximum(indices - reach, 0)
    ends = np.minimum(indices + reach + 1, len(values))
    return (prefix_sums[ends] - prefix_sums[starts]) / (ends - starts)


def _lag_polynomial(coefficients: np.ndarray, stride: int) -> np.ndarray:
    """Expand a factor whose terms are ``stride`` lags apart into dense weights, starting at lag 0."""
    weights = np.zeros(len(coefficients) * stride + 1)
    weights[::stride] = 1.0, *coefficients
    return weights
