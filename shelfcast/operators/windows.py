"""Lag, rolling and smoothing windows for daily series. Offsets are in calendar days, so gaps don't shift them."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, lag, row_number, stddev_samp

from shelfcast.series import Series

STATISTICS = {
    "n": count,
    "sum": F.sum,
    "mean": avg,
    "sd": stddev_samp,
    "min": F.min,
    "max": F.max,
}


class DayWindows:
    """Builds window columns for a daily panel. All columns share the same partitioning and sort order.

    For example::

        windows = DayWindows(series)
        windows.add(panel_df, {**windows.lags([7]), **windows.trailing([28], ["mean"])})
    """

    def __init__(self, series: Series) -> None:
        self.series = series
        self._ordered = Window.partitionBy(*series.keys).orderBy("_day")

    def add(self, panel_df: DataFrame, columns: dict[str, Column]) -> DataFrame:
        """Add window columns built by the other methods to ``panel_df``."""
        return (
            panel_df.withColumn("_day", self.series.day)
            .withColumns(columns)
            .drop("_day")
        )

    def lags(self, days: Iterable[int]) -> dict[str, Column]:
        """Return ``lag_<k>`` columns with the value exactly ``k`` days earlier, or null if it is missing."""
        return {
            f"lag_{k}": F.max(self.series.value).over(self._earlier(k, k)) for k in days
        }

    def previous(self, column: str) -> Column:
        """Return ``column`` from the previous row of the series, regardless of the time gap."""
        return lag(column).over(self._ordered)

    def trailing(
        self,
        widths: Iterable[int],
        statistics: Sequence[str] = tuple(STATISTICS),
        age: int = 1,
    ) -> dict[str, Column]:
        """Return rolling aggregates named ``<statistic>_<width>``.

        Each window spans ``width`` days and ends ``age`` days before the current row. Missing days are ignored.
        """
        return {
            f"{name}_{width}": STATISTICS[name](self.series.value).over(
                self._earlier(age + width - 1, age)
            )
            for width in widths
            for name in statistics
        }

    def expanding_mean(self, age: int = 1) -> Column:
        """Return the mean of all values at least ``age`` days before the current row."""
        return avg(self.series.value).over(
            self._earlier(-Window.unboundedPreceding, age)
        )

    def centred_mean(self, reach: int) -> Column:
        """Return the centred moving average over ``reach`` days on either side of the current row.

        The window includes future values, so use it as a trend line and not as a feature.
        """
        return avg(self.series.value).over(self._ordered.rangeBetween(-reach, reach))

    def point_number(self) -> Column:
        """Return the one-based row number within the series."""
        return row_number().over(self._ordered)

    def _earlier(self, max_lag: int, min_lag: int) -> WindowSpec:
        if not 1 <= min_lag <= max_lag:
            raise ValueError(
                "a predictor must cover at least one day and end before the row's own day"
            )
        return self._ordered.rangeBetween(-max_lag, -min_lag)
