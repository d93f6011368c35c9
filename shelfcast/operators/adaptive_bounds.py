"""Adaptive conformal prediction intervals that maintain coverage as errors drift (Gibbs and Candès, 2021)."""

from __future__ import annotations

import math
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    get,
    inline_outer,
    struct,
    transform,
)

from shelfcast.operators.accuracy import FLOAT_TOLERANCE
from shelfcast.operators.histories import history, map_history
from shelfcast.operators.intervals import LEVEL, bounds, validate_level
from shelfcast.series import Series


@dataclass(frozen=True)
class AdaptiveBounds:
    """Per-series prediction intervals that widen after each miss and narrow slightly after each covered observation.

    The half-width is a multiplier times the mean absolute error, which is exponentially smoothed with weight
    ``1 / memory`` after the first ``memory`` errors. The initial multiplier assumes normally distributed errors. A
    miss increases it by ``rate * level``, and a covered observation decreases it by ``rate * (1 - level)``, with a
    floor of zero. For any error sequence, the number of misses in excess of the target fraction ``1 - level`` is
    therefore bounded by the multiplier's increase divided by ``rate``.
    """

    level: float = LEVEL
    rate: float = 0.5
    memory: int = 20

    def __post_init__(self) -> None:
        validate_level(self.level)
        if self.rate < 0 or self.memory < 1:
            raise ValueError(
                "the rate must not be negative, and the memory must be at least 1"
            )

    def apply(self, scored_df: DataFrame, series: Series) -> DataFrame:
        """Add ``n_errors``, ``conf_lo``, ``conf_hi`` and ``covered`` to daily rows of ``predicted`` and ``observed``.

        A row's bounds are computed from the ``n_errors`` earlier observed days in its series, and are null if there
        are none. Days without an observation do not update the interval width. Each series is shuffled once.
        """
        predicted = col("predicted")
        half_width = col("_half_width")
        abs_error = F.abs(col("observed") - predicted)
        preceding_window = series.in_time_order().rowsBetween(
            Window.unboundedPreceding, -1
        )
        df = scored_df.withColumns(
            {"n_errors": F.count(abs_error).over(preceding_window), "_error": abs_error}
        )
        aggs = history(series.of("_error")).alias("_errors"), collect_list(
            struct(*df.columns)
        ).alias("_rows")
        widths = map_history(
            col("_errors"), lambda _, errors: self.half_widths(errors), "array<double>"
        )
        widths_df = (
            df.groupBy(*series.keys).agg(*aggs).select("_rows", widths.alias("_widths"))
        )

        rows_with_width = transform(
            "_rows",
            lambda row: row.withField(
                "_half_width", get("_widths", row["n_errors"].cast("int") - 1)
            ),
        )
        output_cols = bounds(predicted, half_width) | {
            "covered": abs_error <= half_width + FLOAT_TOLERANCE
        }
        return (
            widths_df.select(inline_outer(rows_with_width))
            .withColumns(output_cols)
            .drop("_error", "_half_width")
        )

    def half_widths(self, errors: np.ndarray) -> list[float]:
        """Return the interval half-width after each absolute error of a single series."""
        multiplier = NormalDist().inv_cdf((1 + self.level) / 2) * math.sqrt(math.pi / 2)
        scale = 0.0
        widths = []
        for count, error in enumerate(errors.tolist(), start=1):
            if widths:
                multiplier = max(
                    multiplier
                    + self.rate
                    * (self.level - (error <= widths[-1] + FLOAT_TOLERANCE)),
                    0.0,
                )
            scale += (error - scale) / min(count, self.memory)
            widths.append(multiplier * scale)
        return widths
