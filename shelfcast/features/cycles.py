"""Detect each series' cycles with a least-squares periodogram (Vanicek, 1971) and encode them as Fourier features."""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.ml import Estimator, Model
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    cos,
    get,
    lit,
    pmod,
    posexplode_outer,
    sin,
)

from shelfcast.features.stage import Stage
from shelfcast.operators.columns import alias_columns
from shelfcast.operators.histories import history, map_history
from shelfcast.series import Series
from shelfcast.sources.folders import materialize

CYCLES_SCHEMA = "array<struct<period_days: int, power: double>>"
# Tie tolerance for powers, and the residual sum of squares below which a series counts as fully explained.
TIED, EXPLAINED = 1e-9, 1e-6
# Fourier terms with a smaller mean square on the observed days are treated as zero, e.g. the sine of a two-day period.
CONSTANT_SERIES_TOLERANCE = 1e-12


@dataclass(eq=False)
class CycleDetector(Stage, Estimator):
    """Select up to ``cycles`` periods per daily series, from 2 to ``longest`` days and at most half the series' span.

    A period's power is the fraction of detrended variance explained by its sine and cosine. These are fitted jointly
    with the linear trend on observed days only, so gaps need no imputation. Each iteration selects the strongest
    period (the longest on a tie) and subtracts its fit from the residuals. For n observations, noise has a power of
    about 2 / n; the search stops when the best power is at most ``evidence`` / n.
    """

    series: Series
    cycles: int = 3
    longest: int = 400
    evidence: float = 25.0

    def _fit(self, train_df: DataFrame) -> CycleDetectorModel:
        kernel = partial(
            strongest_periods,
            cycles=self.cycles,
            longest=self.longest,
            evidence=self.evidence,
        )
        cycles_col = map_history(history(self.series), kernel, CYCLES_SCHEMA).alias(
            "_picks"
        )
        cycles_df = (
            self.series.spread(train_df).groupBy(*self.series.keys).agg(cycles_col)
        )
        return CycleDetectorModel(
            self.series, self.cycles, materialize(cycles_df, "cycles")
        )


@dataclass(eq=False)
class CycleDetectorModel(Stage, Model):
    """Adds ``cycle_<k>_sin`` and ``cycle_<k>_cos`` for each series' k-th period, or 0 if it has no such period.

    Phase is measured from 1970-01-01, so it is consistent across training, test and future rows.
    """

    series: Series
    cycles: int
    picks: DataFrame

    def periods(self) -> DataFrame:
        """Return ``period_days`` and ``power`` for each series and 1-based ``pick_no``.

        A series with no detected cycles gets a single row with ``pick_no`` 0 and nulls.
        """
        exploded_df = self.picks.select(
            *self.series.keys, posexplode_outer("_picks").alias("_place", "_pick")
        )
        return exploded_df.select(
            *self.series.keys,
            coalesce(col("_place") + 1, lit(0)).alias("pick_no"),
            "_pick.*",
        )

    def _transform(self, rows: DataFrame) -> DataFrame:
        fourier_terms = {}
        for index in range(self.cycles):
            period = get("_picks", index)["period_days"]
            angle = pmod(self.series.day, period) * (2 * math.pi) / period
            for name, trig_func in {"sin": sin, "cos": cos}.items():
                fourier_terms[f"cycle_{index + 1}_{name}"] = coalesce(
                    trig_func(angle), lit(0.0)
                )
        return self.series.join(rows, self.picks).select(
            *rows.columns, *alias_columns(fourier_terms)
        )


def strongest_periods(
    days: np.ndarray, values: np.ndarray, cycles: int, longest: int, evidence: float
) -> list[tuple[int, float]]:
    """Return the dominant periods of one series as ``(period, power)`` pairs."""
    day_offsets, n = days - days[0], len(days)
    periods = np.arange(2, min(longest, day_offsets[-1] // 2) + 1)
    if not len(periods) or n <= evidence:
        return []
    trend_basis = np.linalg.qr(
        np.column_stack([np.ones(n), day_offsets - day_offsets.mean()])
    )[0]

    def detrend(rows: np.ndarray) -> np.ndarray:
        return rows - rows @ trend_basis @ trend_basis.T

    fourier_terms = detrend(
        _compute_fourier_terms(day_offsets, periods).reshape(-1, n)
    ).reshape(len(periods), 2, n)
    eigvals, eigvecs = np.linalg.eigh(fourier_terms @ fourier_terms.mT)
    gram_pinv = (
        eigvecs
        / np.where(eigvals > CONSTANT_SERIES_TOLERANCE * n, eigvals, np.inf)[:, None]
        @ eigvecs.mT
    )
    residuals = detrend(values - values.mean())
    selected = []
    while len(selected) < cycles and residuals @ residuals > EXPLAINED:
        moments = fourier_terms @ residuals
        amplitudes = np.einsum("pij,pj->pi", gram_pinv, moments)
        powers = np.vecdot(amplitudes, moments) / (residuals @ residuals)
        best_index = np.flatnonzero(powers >= powers.max() - TIED)[-1]
        if powers[best_index] <= evidence / n:
            break
        selected.append((periods[best_index], powers[best_index]))
        residuals = residuals - amplitudes[best_index] @ fourier_terms[best_index]
    return selected


def _compute_fourier_terms(days: np.ndarray, periods: np.ndarray) -> np.ndarray:
    """Return the sine and cosine for each period and day, using a lookup table of one full cycle per period."""
    offsets = np.cumsum(periods) - periods
    angles = (
        2
        * np.pi
        * (np.arange(periods.sum()) - np.repeat(offsets, periods))
        / np.repeat(periods, periods)
    )
    indices = (
        offsets[:, None] + days.astype(np.int32) % periods.astype(np.int32)[:, None]
    )
    return np.stack([np.sin(angles)[indices], np.cos(angles)[indices]], axis=1)
