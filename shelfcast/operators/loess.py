"""Robust trend estimation using locally weighted regression (Cleveland, 1979)."""

from __future__ import annotations

from functools import partial

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_zip, col, date_from_unix_date, inline

from shelfcast.operators.histories import history, map_history
from shelfcast.series import Series

# A row gets zero weight once its residual reaches this multiple of the median absolute residual.
OUTLIER_RESIDUAL_MULTIPLIER = 6
# Stop reweighting when the outlier threshold falls below this, as the trend already fits most rows exactly.
EXACT_FIT_TOLERANCE = 1e-6


def loess(
    panel: DataFrame, series: Series, reach: int = 91, passes: int = 3
) -> DataFrame:
    """Return the non-null observations of a daily panel with their LOESS ``trend`` and final ``robust_weight``.

    The trend at each date is a tricube-weighted linear fit to the rows less than ``reach`` days away. Unlike a moving
    average, it doesn't flatten at the series boundaries. Each additional pass downweights rows with large residuals,
    making the fit robust to spikes. Missing days are skipped. A row whose window has fewer than two nonzero weights
    keeps its previous trend, which is initialized to its own value.
    """
    if reach < 1 or passes < 1:
        raise ValueError(
            "a local regression needs a reach of at least one day and at least one pass"
        )
    fit_trend = partial(robust_trend, reach=reach, passes=passes)
    fit = map_history(
        col("_points"),
        fit_trend,
        "struct<trend: array<double>, robust_weight: array<double>>",
    )
    fits = (
        series.spread(panel)
        .groupBy(*series.keys)
        .agg(history(series).alias("_points"))
        .withColumn("_fit", fit)
    )
    fits = fits.select(*series.keys, "_points", "_fit.*")
    exploded = fits.select(
        *series.keys, inline(arrays_zip("_points", "trend", "robust_weight"))
    )
    time = date_from_unix_date("_points.day").alias(series.time)
    value = col("_points.value").alias(series.value)
    return exploded.select(*series.keys, time, value, "trend", "robust_weight")


def robust_trend(
    days: np.ndarray, values: np.ndarray, reach: int, passes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Fit LOESS to one series and return its trend and robustness weights."""
    day_offsets = days - days[0]
    distances = np.arange(1 - reach, reach)
    tricube_weights = (1 - (np.abs(distances) / reach) ** 3) ** 3

    def build_windows(array: np.ndarray) -> np.ndarray:
        return sliding_window_view(
            np.pad(np.bincount(day_offsets, array), reach - 1), len(distances)
        )[day_offsets]

    value_windows = build_windows(values)
    trend = values.copy()
    robust_weights = np.ones(len(values))
    for iteration in range(passes):
        if iteration:
            threshold = OUTLIER_RESIDUAL_MULTIPLIER * np.median(np.abs(values - trend))
            if threshold < EXACT_FIT_TOLERANCE:
                break
            robust_weights = np.maximum(1 - ((values - trend) / threshold) ** 2, 0) ** 2
        weights = build_windows(robust_weights) * tricube_weights
        can_fit = np.count_nonzero(weights, axis=1) >= 2
        trend[can_fit] = _fit_weighted_intercepts(
            distances, value_windows[can_fit], weights[can_fit]
        )
    return trend, robust_weights


def _fit_weighted_intercepts(
    x: np.ndarray, y: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return the intercept of the weighted least-squares fit of each row of ``y`` on ``x``."""
    weights = weights / weights.sum(axis=1, keepdims=True)
    mean_x = np.vecdot(weights, x)
    mean_y = np.vecdot(weights, y)
    centred = x - mean_x[:, None]
    return mean_y - mean_x * np.vecdot(
        weights * centred, y - mean_y[:, None]
    ) / np.vecdot(weights * centred, centred)
