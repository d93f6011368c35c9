"""Detect changepoints in the level or slope of a series using PELT (Killick, Fearnhead and Eckley, 2012)."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
from pyspark.ml import Estimator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    element_at,
    posexplode,
    size,
    transform,
    unix_date,
)

from shelfcast.features.stage import Stage
from shelfcast.models.per_series import SeriesModel, fit_aggregates
from shelfcast.operators.columns import alias_columns
from shelfcast.operators.histories import history, map_history
from shelfcast.series import Series

SEGMENTS_SCHEMA = "array<struct<first: int, last: int, n_obs: bigint, start_value: double, slope: double>>"
# Minimum penalty per segment, so that rounding noise cannot split a perfectly linear series.
MIN_PENALTY = 0.001


@dataclass(eq=False)
class PiecewiseTrend(Stage, Estimator):
    """Fit a piecewise linear trend to each daily series, with at least ``min_length`` observations per segment.

    The segmentation minimizes the squared error plus a per-segment penalty of ``strength * ln(n)`` times the mean
    squared error of a single linear fit to all n values. Segments need not be continuous, so level shifts are also
    changepoints. Missing days are skipped, and a series too short for two segments gets one.
    """

    series: Series
    min_length: int = 28
    strength: float = 3.0

    def _fit(self, train_df: DataFrame) -> PiecewiseTrendModel:
        if self.min_length < 2 or self.strength < 0:
            raise ValueError(
                "a segment needs at least two values, and the penalty cannot be negative"
            )
        series = self.series
        fit_segments = partial(
            best_segments, min_length=self.min_length, strength=self.strength
        )
        fits_df = fit_aggregates(
            series.spread(train_df),
            series,
            {"segments": map_history(history(series), fit_segments, SEGMENTS_SCHEMA)},
        )
        return PiecewiseTrendModel(series, fits_df).stored()


@dataclass(eq=False)
class PiecewiseTrendModel(SeriesModel):
    """Predicts from the latest segment starting on or before each day, or from the first segment for earlier days."""

    def segments(self) -> DataFrame:
        """Return one row per series and 1-based ``segment_no``, with its date range, observation count and linear fit.

        The columns are ``start_date``, ``end_date``, ``n_obs``, the fitted ``start_value`` and the ``slope`` per day.
        """
        segments_df = self.fits.select(
            *self.series.keys, posexplode("fit.segments").alias("_place", "_segment")
        )
        segment = col("_segment")
        columns = {
            "segment_no": col("_place") + 1,
            "start_date": date_from_unix_date(segment["first"]),
            "end_date": date_from_unix_date(segment["last"]),
            **{name: segment[name] for name in ("n_obs", "start_value", "slope")},
        }
        return segments_df.select(*self.series.keys, *alias_columns(columns))

    def changes(self, output_col: str) -> DataFrame:
        """Return each series' changepoints in ``output_col``, as an array of the epoch days that start a new segment."""
        start_days = col("fit.segments.first")
        return self.fits.select(
            *self.series.keys,
            F.slice(start_days, 2, size(start_days)).alias(output_col),
        )

    def prediction(self, fit: Column, time: Column) -> Column:
        day = unix_date(time)
        started_segments = F.filter(
            fit["segments"],
            lambda segment, index: (index == 0) | (segment["first"] <= day),
        )
        predictions = transform(
            started_segments,
            lambda segment: segment["start_value"]
            + segment["slope"] * (day - segment["first"]),
        )
        return element_at(predictions, -1)


def best_segments(
    days: np.ndarray, values: np.ndarray, min_length: int, strength: float
) -> list[tuple]:
    """Segment one series and return each segment's first day, last day, observation count, start value and slope."""
    intercept, slope = _fit_line(days, values)
    # Detrending doesn't change any segment's error, and it keeps the cumulative sums small.
    residuals = values - intercept - slope * (days - days[0])
    penalty = MIN_PENALTY + strength * np.log(len(values)) * np.mean(residuals**2)
    return [
        (
            days[start],
            days[end - 1],
            end - start,
            *_fit_line(days[start:end], values[start:end]),
        )
        for start, end in pairwise(
            _find_optimal_breakpoints(
                days - days[len(days) // 2], residuals, min_length, penalty
            )
        )
    ]


def _find_optimal_breakpoints(
    x: np.ndarray, y: np.ndarray, min_length: int, penalty: float
) -> list[int]:
    """Return the segment start indices of the minimum-cost segmentation, followed by the series length.

    The optimal costs of ``min_length`` consecutive end positions are independent, so they are computed as one batch. A
    candidate start is pruned if its cost at the batch's first end exceeds the best by more than the penalty, since it
    can never be optimal once a full segment fits after that end.
    """
    n = len(x)
    prefix_sums = np.pad(
        np.cumsum([np.ones(n), x, y, x * x, x * y, y * y], axis=1), ((0, 0), (1, 0))
    )
    costs = np.zeros(n + 1)
    backpointers = np.zeros(n + 1, int)
    starts = np.zeros(1, int)
    for first_end in range(min_length, n + 1, min_length):
        ends = np.arange(first_end, min(first_end + min_length, n + 1))
        count, sx, sy, sxx, sxy, syy = (
            prefix_sums[:, ends, None] - prefix_sums[:, None, starts]
        )
        too_short = count < min_length
        explained_ss = (sxy - sx * sy / count) ** 2 / np.where(
            too_short, 1, sxx - sx * sx / count
        )
        candidate_costs = np.where(
            too_short, np.inf, costs[starts] + syy - sy * sy / count - explained_ss
        )
        costs[ends], backpointers[ends] = (
            candidate_costs.min(axis=1) + penalty,
            starts[candidate_costs.argmin(axis=1)],
        )
        starts = np.append(
            starts[too_short[0] | (candidate_costs[0] <= costs[first_end])], ends
        )
    breakpoints = [n]
    while breakpoints[-1]:
        breakpoints.append(backpointers[breakpoints[-1]])
    return breakpoints[::-1]


def _fit_line(days: np.ndarray, values: np.ndarray) -> tuple[float, float]:
    """Return the least-squares line's value on the first day and its slope, which is 0 for a single observation."""
    x = days - days.mean()
    slope = x @ (values - values.mean()) / (x @ x) if len(days) > 1 else 0.0
    return values.mean() + slope * x[0], slope
