"""Compute stock levels for intermittent series from the full distribution of lead-time demand.

A daily rate describes such series poorly, and their errors are far from normal. Demand occurrence is instead modeled as
a two-state Markov chain, and demand sizes follow the series' empirical distribution (Willemain, Smart and Schwarz,
2004). The distribution of the total is computed by convolution rather than simulation, so no seed is needed.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull

from shelfcast.operators.histories import history, map_history
from shelfcast.operators.intervals import LEVEL, validate_level
from shelfcast.series import Series

# Total demand is discretized on a grid with this many points per lead-time day, which bounds the work per series.
POINTS_PER_DAY = 128
# Tolerance for floating-point error in probabilities computed by FFT.
ROUNDING_TOLERANCE = 1e-9
RESULT_SCHEMA = "struct<n_demands: long, expected: double, chance_of_none: double, stock: double, fill_rate: double>"


@dataclass(frozen=True)
class LeadTimeDemand:
    """Computes stock for the ``lead_days`` after each series' last date, from its last ``window`` days (all if None).

    A demand is a positive value, rounded up to a multiple of ``unit``. If the stock level exceeds the grid, the unit is
    doubled until it fits, which overstates the stock by less than 2%. A single outlier therefore does not reduce the
    resolution for typical demand sizes.
    """

    series: Series
    lead_days: int = 14
    service_level: float = LEVEL
    window: int | None = 365
    unit: float = 1.0

    def __post_init__(self) -> None:
        validate_level(self.service_level)
        if (
            self.lead_days < 1
            or not self.unit > 0
            or (self.window is not None and self.window < 1)
        ):
            raise ValueError(
                "the lead time and the window must be at least a day, and the unit positive"
            )

    def stock_levels(self, panel: DataFrame) -> DataFrame:
        """Return each non-empty series' last date and the minimum ``stock`` that meets ``service_level``.

        ``service_level`` is the probability of no stockout during the lead time. ``expected`` is the mean lead-time
        demand, ``chance_of_none`` is the probability that it is zero, and ``fill_rate`` is the fraction of demanded
        units served from stock. ``n_demands`` counts the demands used for fitting; if there are none, the stock is 0
        and the fill rate is null.
        """
        series = self.series
        grouped = panel.filter(isnotnull(series.value)).groupBy(*series.keys)
        histories = grouped.agg(
            F.max(series.time).alias(series.time), history(series).alias("_points")
        )
        stock_df = histories.withColumn(
            "_level", map_history(col("_points"), self.stock_level, RESULT_SCHEMA)
        )
        return stock_df.select(*series.point, "_level.*")

    def stock_level(
        self, days: np.ndarray, values: np.ndarray
    ) -> dict[str, float | None]:
        """Compute the ``stock_levels`` metrics for a single series."""
        in_window = days > days[-1] - (self.window or np.inf)
        days, values = days[in_window], values[in_window]
        sizes = values[values > 0]
        if not len(sizes):
            return {
                "n_demands": 0,
                "expected": 0.0,
                "chance_of_none": 1.0,
                "stock": 0.0,
                "fill_rate": None,
            }

        chain = DemandMarkovChain.of(days, values > 0)
        unit = self.unit
        grid_size = POINTS_PER_DAY * self.lead_days
        while True:
            sizes_in_units = np.ceil(sizes / unit)
            cdf = np.cumsum(chain.totals(sizes_in_units, self.lead_days, grid_size))
            if cdf[-1] >= self.service_level - ROUNDING_TOLERANCE:
                break
            unit *= 2
        stock = np.argmax(cdf >= self.service_level - ROUNDING_TOLERANCE)
        count_pmf = chain.totals(np.ones(1), self.lead_days, self.lead_days + 1)
        expected_count = count_pmf @ np.arange(len(count_pmf))
        return {
            "n_demands": len(sizes),
            "expected": expected_count * sizes.mean(),
            "chance_of_none": count_pmf[0],
            "stock": float(stock * unit),
            "fill_rate": min(
                (1 - cdf[:stock]).sum() / (expected_count * sizes_in_units.mean()), 1.0
            ),
        }


class DemandMarkovChain(NamedTuple):
    """Two-state Markov chain of daily demand occurrence.

    ``chances`` holds the probability of demand after a day without demand and after a day with demand. ``latest`` is
    the last observed state.
    """

    chances: np.ndarray
    latest: int

    @classmethod
    def of(cls, days: np.ndarray, has_demand: np.ndarray) -> DemandMarkovChain:
        """Estimate transition probabilities from consecutive days, each with one pseudo-count at the overall rate."""
        pair_indices = np.flatnonzero(np.diff(days) == 1)
        from_states = has_demand[pair_indices].astype(int)
        to_states = has_demand[pair_indices + 1]
        probabilities = (np.bincount(from_states, to_states, 2) + has_demand.mean()) / (
            np.bincount(from_states, minlength=2) + 1
        )
        return cls(probabilities, int(has_demand[-1]))

    def totals(self, sizes: np.ndarray, num_days: int, grid_size: int) -> np.ndarray:
        """Return the PMF of total demand over the next ``num_days``, for totals below ``grid_size``.

        Each demand is drawn uniformly from the integer-valued ``sizes``.
        """
        size_pmf = np.bincount(
            sizes[sizes < grid_size].astype(int), minlength=grid_size
        ) / len(sizes)
        size_spectrum = np.fft.rfft(size_pmf, 2 * grid_size)
        pmf_by_state = np.zeros((2, grid_size))
        pmf_by_state[self.latest, 0] = 1.0
        for _ in range(num_days):
            demand_mass = self.chances @ pmf_by_state
            convolved_mass = np.fft.irfft(
                np.fft.rfft(demand_mass, 2 * grid_size) * size_spectrum
            )[:grid_size]
            pmf_by_state = np.array(
                [pmf_by_state.sum(axis=0) - demand_mass, convolved_mass]
            )
        return np.maximum(pmf_by_state.sum(axis=0), 0.0)
