"""Column roles for a long-format time series table."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import unix_date

from shelfcast.operators.joins import null_safe_join


@dataclass(frozen=True)
class Series:
    """The key, time and value column names of a panel, a table with one row per series and time step.

    Because rows are unique per series and time step, the length of a series is bounded by the time range rather than
    the number of raw records. This makes per-series windows and model fits safe at any scale.

    ``null_keys`` enables null-safe joins on the keys. Disable it for keys that are never null, so that joins
    can reuse an existing partitioning by those keys.
    """

    keys: tuple[str, ...]
    time: str
    value: str
    null_keys: bool = True

    def __post_init__(self) -> None:
        keys = (self.keys,) if isinstance(self.keys, str) else tuple(self.keys)
        if not keys:
            raise ValueError(
                "a panel needs at least one key column; add a constant one for a single series"
            )
        object.__setattr__(self, "keys", keys)

    @property
    def point(self) -> tuple[str, ...]:
        """The columns that uniquely identify a row."""
        return (*self.keys, self.time)

    @property
    def day(self) -> Column:
        """Days since 1970-01-01, for a panel whose time column is a date."""
        return unix_date(self.time)

    def in_time_order(self) -> WindowSpec:
        """Return a window partitioned by the series keys and ordered by ascending time."""
        return Window.partitionBy(*self.keys).orderBy(self.time)

    def gather(self, panel: DataFrame) -> DataFrame:
        """Repartition by the series keys, unless the panel is already partitioned by them.

        Call this before exploding rows or adding columns to minimize the data shuffled.
        """
        return panel.repartition(*self.keys)

    def spread(self, panel: DataFrame) -> DataFrame:
        """Like ``gather``, for compute-heavy work: a fixed partition count stops AQE coalescing small partitions."""
        spark = panel.sparkSession
        num_partitions = max(
            int(spark.conf.get("spark.sql.shuffle.partitions")),
            spark.sparkContext.defaultParallelism,
        )
        return panel.repartition(num_partitions, *self.keys)

    def by(self, *keys: str) -> Series:
        """Return a copy with additional key columns, such as a fold or a backtest slice."""
        return replace(self, keys=(*self.keys, *keys))

    def of(self, value_col: str) -> Series:
        """Return a copy with a different value column."""
        return replace(self, value=value_col)

    def join(
        self, rows: DataFrame, per_series_df: DataFrame, how: str = "left"
    ) -> DataFrame:
        """Join ``rows`` on the series keys to a table with one row per series."""
        if self.null_keys:
            return null_safe_join(rows, per_series_df, self.keys, how)
        return rows.join(per_series_df, list(self.keys), how).select(
            *rows.columns, *_get_other_columns(per_series_df, self.keys)
        )


def _get_other_columns(df: DataFrame, excluded_cols: Sequence[str]) -> list[str]:
    return [name for name in df.columns if name not in excluded_cols]
