"""Autoregressive models that predict each day from lagged values and forecast multiple steps recursively."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    coalesce,
    col,
    datediff,
    element_at,
    get,
    greatest,
    lit,
    max_by,
    regr_count,
    regr_intercept,
    regr_slope,
    reverse,
    sequence,
    size,
    struct,
    transform,
    try_divide,
    unix_date,
    when,
)

from shelfcast.features.stage import Stage
from shelfcast.functions.periods import shift
from shelfcast.models.per_series import SeriesModel, days_ahead, fit_aggregates
from shelfcast.operators.columns import alias_columns
from shelfcast.operators.histories import history
from shelfcast.operators.windows import DayWindows
from shelfcast.series import Series
from shelfcast.session import register_pickle_by_value
from shelfcast.sources.folders import materialize

MIN_PAIRS = 3
MAX_STABLE_PHI = 0.999

# Normal equations are treated as singular if the ratio of smallest to largest eigenvalue is below this value.
SINGULARITY_TOLERANCE = 1e-13


@dataclass(eq=False)
class RecursiveModel(SeriesModel):
    """Forecasts each series recursively as ``value = constant + dot(weights, reversed(recent)) + shock``.

    ``fit.state`` holds the ``constant``, the ``weights``, the ``recent`` values (oldest first) and the ``shocks``
    applied to the first forecast steps. These three arrays have the same length, in every series. The ``season``
    pattern, aligned to the first forecast day, is added to the result. A series without a state predicts its mean.
    """

    def fits_for(self, rows: DataFrame) -> DataFrame:
        end_dates = rows.groupBy(*self.series.keys).agg(
            F.max(self.series.time).alias("_until")
        )
        return self._with_paths(
            self.series.join(self.fits, end_dates, "inner"), col("_until")
        )

    def _fits_through(self, horizon: str) -> DataFrame:
        return self._with_paths(self.fits, shift(col("fit.last"), horizon))

    def prediction(self, fit: Column, time: Column) -> Column:
        step = days_ahead(fit, time) - 1
        season = fit["state"]["season"]
        forecast = get(fit["path"], step) + get(season, step % size(season))
        return when(fit["state"].isNull(), fit["mean"]).otherwise(forecast)

    def _with_paths(self, fits: DataFrame, end_date: Column) -> DataFrame:
        register_pickle_by_value()
        state = col("fit.state")
        days = greatest(datediff(end_date, "fit.last"), lit(1))
        path = arrow_udf(roll_forward, "array<double>")(
            state, when(state.isNotNull(), days).otherwise(0)
        )
        return fits.select(
            *self.series.keys, struct("fit.*", path.alias("path")).alias("fit")
        )


@dataclass(eq=False)
class AR1(Stage, Estimator):
    """Per-series least-squares regression of each day's value on the previous day's.

    ``fit.status`` is ``ar1`` or the fallback used: ``mean`` if there are fewer than three pairs of consecutive days or
    the lagged values have no variance, and ``naive`` (repeat the last value) if the fitted process is unstable.
    """

    series: Series

    def _fit(self, training: DataFrame) -> AR1Model:
        series = self.series
        windows = DayWindows(self.series)
        value, lag_1 = col(series.value), col("lag_1")
        slope = regr_slope(value, lag_1)
        intercept = regr_intercept(value, lag_1)
        degenerate = (regr_count(value, lag_1) < MIN_PAIRS) | slope.isNull()
        unstable = F.abs(slope) > MAX_STABLE_PHI

        def select_by_status(mean: object, naive: object, fitted: object) -> Column:
            return when(degenerate, mean).when(unstable, naive).otherwise(fitted)

        parameters = {
            "status": select_by_status("mean", "naive", "ar1"),
            "intercept": select_by_status(avg(value), 0.0, intercept),
            "phi": select_by_status(0.0, 1.0, slope),
            "latest": max_by(value, series.time),
        }
        lagged = windows.add(training.filter(value.isNotNull()), windows.lags([1]))
        return AR1Model(series, fit_aggregates(lagged, series, parameters))


@dataclass(eq=False)
class AR1Model(SeriesModel):
    """Fitted AR(1) model whose forecasts decay from the latest value to the long-run mean by a factor ``phi`` a day."""

    def prediction(self, fit: Column, time: Column) -> Column:
        long_run_mean = coalesce(try_divide(fit["intercept"], 1 - fit["phi"]), lit(0.0))
        return long_run_mean + (fit["latest"] - long_run_mean) * fit[
            "phi"
        ] ** days_ahead(fit, time)


@dataclass(eq=False)
class PooledAutoregression(Stage, Estimator):
    """Fits one weight per lag across all series, by least squares with no intercept on rows with no missing lags.

    If the system is singular, the model repeats the value at the shortest lag. When forecasting, missing days are
    forward-filled, falling back to the series' first value.
    """

    series: Series
    lags: Sequence[int] = (1, 7)

    def _fit(self, training: DataFrame) -> RecursiveModel:
        series = self.series
        windows = DayWindows(self.series)
        order = max(self.lags)
        lags = windows.lags(self.lags)
        has_all_lags = lit(True)
        for name in lags:
            has_all_lags &= col(name).isNotNull()
        terms = [
            when(has_all_lags, col(name).cast("double"))
            for name in (*lags, series.value)
        ]
        products = [F.sum(left * right) for left in terms[:-1] for right in terms]

        # Aggregate in one pass to a row per series, with its partial sums for the normal equations and latest points.
        summary = {
            "products": array(*products),
            "tail": F.slice(reverse(history(series)), 1, order),
        }
        lagged = windows.add(training.filter(col(series.value).isNotNull()), lags)
        fits = materialize(fit_aggregates(lagged, series, summary), "lag-summaries")
        sums = fits.agg(
            *(F.sum(col("fit.products")[i]) for i in range(len(products)))
        ).first()
        weights = self._solve(
            np.array([total or 0.0 for total in sums]).reshape(len(lags), -1)
        )

        tail = col("fit.tail")
        last_day = unix_date("fit.last")

        def forward_fill(day: Column) -> Column:
            latest = get(F.filter(tail, lambda point: point["day"] <= day), 0)
            return coalesce(latest, element_at(tail, -1))["value"]

        recent = transform(sequence(last_day - order + 1, last_day), forward_fill)
        state = {
            "constant": 0.0,
            "weights": weights,
            "recent": recent,
            "shocks": [0.0] * order,
            "season": [0.0] * 7,
        }
        fit = (
            col("fit")
            .withField("state", struct(*alias_columns(state)))
            .dropFields("products", "tail")
        )
        return RecursiveModel(series, fits.withColumn("fit", fit))

    def _solve(self, equations: np.ndarray) -> list[float]:
        gram = equations[:, :-1]
        moments = equations[:, -1]
        weights = np.zeros(max(self.lags))
        eigenvalues = np.linalg.eigvalsh(gram)
        if eigenvalues[0] > SINGULARITY_TOLERANCE * eigenvalues[-1]:
            weights[np.array(self.lags) - 1] = np.linalg.solve(gram, moments)
        else:
            weights[min(self.lags) - 1] = 1.0
        return weights.tolist()


def roll_forward(states: pa.Array, lengths: pa.Array) -> pa.Array:
    """Forecast ``lengths`` steps per series, vectorised over the batch. A series without a state must have length 0."""
    days = lengths.to_numpy()
    offsets = np.r_[0, days.cumsum()]
    forecasts = np.empty(offsets[-1])
    if len(forecasts):
        states, starts, days = (
            states.filter(days > 0),
            offsets[:-1][days > 0],
            days[days > 0],
        )
        constant = states.field("constant").to_numpy()
        weights, recent, shocks = (
            states.field(name).flatten().to_numpy().reshape(len(days), -1)
            for name in ("weights", "recent", "shocks")
        )
        for step in range(days.max()):
            value = (
                constant
                + (weights * recent[:, ::-1]).sum(axis=1)
                + shocks[:, step : step + 1].sum(axis=1)
            )
            recent = np.column_stack([recent, value])[:, 1:]
            forecasts[starts[days > step] + step] = value[days > step]
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), forecasts)
