"""Exponential smoothing of level, trend and seasonality, in error-correction form (Hyndman et al., 2008)."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import product

import numpy as np
from pyspark.ml import Estimator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, get, inline, size, try_divide, when

from shelfcast.features.stage import Stage
from shelfcast.models.per_series import (
    MIN_SEARCH_OBSERVATIONS,
    WEEK,
    SeriesModel,
    days_ahead,
    fit_recursive_models,
    estimate_seasonal_pattern,
    is_search_eligible,
)
from shelfcast.operators.accuracy import flag_best
from shelfcast.series import Series

STATE_SCHEMA = (
    "has_trend boolean, has_season boolean, alpha double, beta double, gamma double, damping double, "
    "level double, trend double, season array<double>, multiplicative boolean"
)

# Search grid: level weights (alpha), trends as (beta / alpha, damping), and seasonal weights as gamma / (1 - alpha).
# None omits that component from the model.
ALPHAS = (0.003, 0.01, 0.03, 0.07, 0.15, 0.3, 0.5, 0.75, 1.0)
TRENDS = (None, (0.0, 1.0), (0.05, 0.9))
SEASONS = (None, 0.0, 0.05)

Corrections = tuple[np.ndarray, np.ndarray]


@dataclass(eq=False)
class SmoothingModel(SeriesModel):
    """Forecasts from each series' final level, damped trend and seasonality, or its mean if it has no state."""

    def prediction(self, fit: Column, time: Column) -> Column:
        state, days = fit["state"], days_ahead(fit, time)
        damping = state["damping"]
        trend_days = when(
            damping < 1, try_divide(damping * (1 - damping**days), 1 - damping)
        ).otherwise(days)
        season = get(state["season"], (days - 1) % size(state["season"]))
        baseline = state["level"] + trend_days * state["trend"]
        return (
            when(state.isNull(), fit["mean"])
            .when(state["multiplicative"], baseline * season)
            .otherwise(baseline + season)
        )


@dataclass(eq=False)
class HoltWinters(Stage, Estimator):
    """Fit Holt-Winters with fixed smoothing parameters to each daily series, initialized from its first week.

    Gaps are forward-filled. A series that spans less than two weeks falls back to its mean.
    """

    series: Series
    alpha: float = 0.2
    beta: float = 0.002
    gamma: float = 0.1

    def _fit(self, train_df: DataFrame) -> SmoothingModel:
        day = when(col(self.series.value).isNotNull(), self.series.day)
        kernel = partial(_fit_fixed, weights=(self.alpha, self.beta, self.gamma, 1.0))
        fits_df = fit_recursive_models(
            train_df,
            self.series,
            kernel,
            STATE_SCHEMA,
            F.max(day) - F.min(day) + 1 >= 2 * WEEK,
        )
        return SmoothingModel(self.series, fits_df)


@dataclass(eq=False)
class AutoEts(Stage, Estimator):
    """Select the smoothing parameters, trend and seasonality (of period ``season``) by AICc for each daily series.

    Gaps are forward-filled. A series that is constant, or has fewer than ``min_observations`` or two seasons, falls
    back to its mean. The selected model is stored in ``fit.state``.

    With ``multiplicative``, the search also considers multiplicative seasonality and errors for strictly positive
    series.
    """

    series: Series
    season: int = WEEK
    min_observations: int = MIN_SEARCH_OBSERVATIONS
    multiplicative: bool = False

    def _fit(self, train_df: DataFrame) -> SmoothingModel:
        is_eligible = is_search_eligible(
            self.series, max(self.min_observations, 2 * self.season)
        )
        kernel = partial(
            _fit_either_form if self.multiplicative else _fit_best, length=self.season
        )
        return SmoothingModel(
            self.series,
            fit_recursive_models(
                train_df, self.series, kernel, STATE_SCHEMA, is_eligible
            ),
        )


def score_level_weights(
    panel_df: DataFrame, series: Series, alphas: Sequence[float]
) -> DataFrame:
    """Evaluate simple exponential smoothing for each ``alpha`` on series with two or more rows, without filling gaps.

    The result has the one-step ``mse``, the ``next_forecast``, and ``chosen`` for the best alpha (smallest on a tie).
    """
    schema = "trials array<struct<alpha: double, mse: double, next_forecast: double>>"
    kernel = partial(_score_levels, alphas=tuple(alphas))
    fits_df = fit_recursive_models(
        panel_df,
        series,
        kernel,
        schema,
        count(series.value) >= 2,
        fill=lambda days, values: values,
    )
    return flag_best(
        fits_df.select(*series.keys, inline("fit.state.trials")),
        series.keys,
        "mse",
        "alpha",
    )


class Smoother:
    """Runs additive exponential smoothing one day at a time, vectorized across series and parameter settings.

    A setting is ``(alpha, beta, gamma, damping)``. State arrays are indexed by series and setting; ``season`` also has
    a leading axis for the seasonal phase, counted from each series' start. Set the initial states, then call ``run``.
    """

    def __init__(
        self,
        batch: list[np.ndarray],
        settings: Sequence[Sequence[float]],
        season: int = WEEK,
    ) -> None:
        self.batch = batch
        self.settings = np.array(settings, dtype=float)
        shape = (len(batch), len(settings))
        self.level = np.zeros(shape)
        self.trend = np.zeros(shape)
        self.squared_error = np.zeros(shape)
        self.season = np.zeros((season, *shape))

    def run(self) -> None:
        """Process all observations. The batch must be sorted longest first, so active series always form a prefix."""
        lengths = np.array([len(values) for values in self.batch])
        values = np.concatenate(self.batch)
        offsets = (lengths.cumsum() - lengths)[:, None]
        alpha, beta, gamma, damping = self.settings.T.copy()
        for day in range(lengths.max()):
            active = slice(np.count_nonzero(lengths > day))
            level = self.level[active]
            trend = self.trend[active]
            season = self.season[day % len(self.season), active]
            trend *= damping
            level += trend
            level_correction, season_correction = self._observe(
                active, values[offsets[active] + day], level, season
            )
            level += alpha * level_correction
            trend += beta * level_correction
            season += gamma * season_correction

    def first_season(self, values: np.ndarray, has_season: np.ndarray) -> np.ndarray:
        """Return a series' initial seasonal component for each setting."""
        return np.outer(estimate_seasonal_pattern(values, len(self.season)), has_season)

    def misfit(self, series: int) -> np.ndarray:
        """Return -2 * log-likelihood for each setting, up to a constant."""
        return len(self.batch[series]) * np.log(
            self.squared_error[series] + 1e-12 * self.batch[series].var()
        )

    def state(self, series: int, setting: int) -> dict:
        """Return the final state, with the seasonal component rotated to start on the first forecast day."""
        return {
            **dict(zip(("alpha", "beta", "gamma", "damping"), self.settings[setting])),
            "level": self.level[series, setting],
            "trend": self.trend[series, setting],
            "season": np.roll(
                self.season[:, series, setting], -len(self.batch[series])
            ),
            "multiplicative": isinstance(self, MultiplicativeSmoother),
        }

    def _observe(
        self, active: slice, value: np.ndarray, level: np.ndarray, season: np.ndarray
    ) -> Corrections:
        """Accumulate the squared one-step error and return the unweighted level and seasonal corrections."""
        error = value - level - season
        self.squared_error[active] += error * error
        return error, error


class MultiplicativeSmoother(Smoother):
    """A ``Smoother`` for positive series, with multiplicative seasonality and errors relative to the forecast."""

    def __init__(
        self,
        batch: list[np.ndarray],
        settings: Sequence[Sequence[float]],
        season: int = WEEK,
    ) -> None:
        super().__init__(batch, settings, season)
        self.log_forecasts = np.zeros_like(self.level)

    def run(self) -> None:
        # A setting whose trend drives the level below zero has an undefined likelihood and is never selected.
        with np.errstate(all="ignore"):
            super().run()

    def first_season(self, values: np.ndarray, has_season: np.ndarray) -> np.ndarray:
        return np.exp(super().first_season(np.log(values), has_season))

    def misfit(self, series: int) -> np.ndarray:
        deviance = (
            len(self.batch[series]) * np.log(self.squared_error[series] + 1e-12)
            + 2 * self.log_forecasts[series]
        )
        return np.where(np.isfinite(deviance), deviance, np.inf)

    def _observe(
        self, active: slice, value: np.ndarray, level: np.ndarray, season: np.ndarray
    ) -> Corrections:
        relative_error = value / (level * season) - 1
        self.squared_error[active] += relative_error * relative_error
        self.log_forecasts[active] += np.log(level * season)
        return level * relative_error, season * relative_error


def _fit_fixed(batch: list[np.ndarray], weights: tuple[float, ...]) -> list[dict]:
    smoother = Smoother([values[WEEK:] for values in batch], [weights])
    first_weeks = np.array([values[:WEEK] for values in batch])
    smoother.level[:] = first_weeks.mean(axis=1, keepdims=True)
    smoother.season[:, :, 0] = (first_weeks - smoother.level).T
    smoother.run()
    return [
        {"has_trend": True, "has_season": True, **smoother.state(row, 0)}
        for row in range(len(batch))
    ]


def _fit_either_form(batch: list[np.ndarray], length: int) -> list[dict]:
    states = _fit_best(batch, length)
    positive_rows = [row for row, values in enumerate(batch) if values.min() > 0]
    if positive_rows:
        for row, state in zip(
            positive_rows,
            _fit_best(
                [batch[row] for row in positive_rows], length, MultiplicativeSmoother
            ),
        ):
            states[row] = min(
                states[row], state, key=lambda candidate: candidate["aicc"]
            )
    return states


def _fit_best(
    batch: list[np.ndarray], length: int, form: type[Smoother] = Smoother
) -> list[dict]:
    grid = list(product(ALPHAS, TRENDS, SEASONS))
    settings = [
        (a, a * t[0] if t else 0.0, (1 - a) * (s or 0.0), t[1] if t else 1.0)
        for a, t, s in grid
    ]
    has_trend, has_season = np.array(
        [(trend is not None, season is not None) for _, trend, season in grid]
    ).T

    smoother = form(batch, settings, length)
    for row, values in enumerate(batch):
        slope = has_trend * np.polyfit(np.arange(len(values)), values, 1)[0]
        smoother.trend[row] = slope
        smoother.level[row] = values[: 2 * length].mean() - slope * (length + 0.5)
        smoother.season[:, row] = smoother.first_season(values, has_season)
    smoother.run()

    states = []
    num_params = 3 + 2 * has_trend + (smoother.settings[:, 3] < 1) + length * has_season
    for row, values in enumerate(batch):
        scores = smoother.misfit(row) + 2 * num_params * len(values) / (
            len(values) - num_params - 1
        )
        best = scores.argmin()
        selection = {
            "has_trend": has_trend[best],
            "has_season": has_season[best],
            "aicc": scores[best],
        }
        states.append(selection | smoother.state(row, best))
    return states


def _score_levels(batch: list[np.ndarray], alphas: tuple[float, ...]) -> list[dict]:
    smoother = Smoother(
        [values[1:] for values in batch], [(alpha, 0.0, 0.0, 1.0) for alpha in alphas]
    )
    smoother.level[:] = [values[:1] for values in batch]
    smoother.run()
    return [
        {"trials": list(zip(alphas, sse / len(values), levels))}
        for values, sse, levels in zip(
            smoother.batch, smoother.squared_error, smoother.level
        )
    ]
