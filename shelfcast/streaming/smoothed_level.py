"""Streaming next-day forecasts per series using exponential smoothing, with support for out-of-order reports."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, date_from_unix_date
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

from shelfcast.operators.records import filter_finite_reports
from shelfcast.series import Series
from shelfcast.session import register_pickle_by_value
from shelfcast.sources.folders import Folder
from shelfcast.sources.upserts import UpsertTable
from shelfcast.streaming.job import StreamJob, drop_local_duplicates

STATE_SCHEMA = "last_day int, seen binary, weighted_sum double, weight double"
UPDATE_SCHEMA = "n_obs bigint, last_day int, next_forecast double"


class LevelState(NamedTuple):
    """Exponentially weighted sums for one series as of ``last_day``.

    ``seen`` is a bitmap of the days already counted, indexed backwards from ``last_day``. It distinguishes
    duplicates from late reports at a cost of 46 bytes per year.
    """

    last_day: int
    seen: bytes = b""
    weighted_sum: float = 0.0
    weight: float = 0.0

    @property
    def n_obs(self) -> int:
        """The number of distinct days observed."""
        return int.from_bytes(self.seen).bit_count()

    def absorb(self, days: np.ndarray, values: np.ndarray, decay: float) -> LevelState:
        """Return the state updated with the given reports, skipping days that were already counted."""
        days, first_indices = np.unique(days, return_index=True)
        last_day = max(self.last_day, int(days[-1]))
        elapsed_days = last_day - self.last_day
        ages = last_day - days
        seen_ages = (
            np.flatnonzero(np.unpackbits(np.frombuffer(self.seen, np.uint8)))
            + elapsed_days
        )
        seen = np.zeros(max(seen_ages.max(initial=0), ages[0]) + 1, dtype=bool)
        seen[seen_ages] = True
        weights = np.where(seen[ages], 0.0, decay**ages)
        seen[ages] = True
        return LevelState(
            last_day,
            np.packbits(seen).tobytes(),
            float(
                self.weighted_sum * decay**elapsed_days
                + weights @ values[first_indices]
            ),
            float(self.weight * decay**elapsed_days + weights.sum()),
        )


def smoothed_level_job(
    reports: DataFrame, series: Series, folder: Folder, decay: float = 0.9
) -> StreamJob:
    """Build a job that upserts the exponentially weighted mean of each series into ``forecasts``.

    Weights shrink by a factor of ``decay`` per day of age. Each micro-batch writes one row per series it contains.
    """
    register_pickle_by_value()
    keys = list(series.keys)
    valid_df = filter_finite_reports(reports, series).select(
        *keys, series.day.alias("_day"), col(series.value).alias("_value")
    )
    schema = StructType(
        [*(valid_df.schema[key] for key in keys), *StructType.fromDDL(UPDATE_SCHEMA)]
    )
    columns = schema.fieldNames()

    def update_state(
        key: tuple, batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        level = LevelState(*state.get) if state.exists else None
        for pdf in batches:
            days = pdf["_day"].to_numpy()
            level = (level or LevelState(int(days[0]))).absorb(
                days, pdf["_value"].to_numpy(), decay
            )
        state.update(tuple(level))
        yield pd.DataFrame(
            [(*key, level.n_obs, level.last_day, level.weighted_sum / level.weight)],
            columns=columns,
        )

    grouped = drop_local_duplicates(valid_df).groupBy(*keys)
    levels_df = grouped.applyInPandasWithState(
        update_state, schema, STATE_SCHEMA, "update", GroupStateTimeout.NoTimeout
    )
    levels_df = levels_df.select(
        *keys,
        "n_obs",
        date_from_unix_date("last_day").alias("last_date"),
        "next_forecast",
    )
    forecasts_table = UpsertTable(folder / "forecasts", levels_df.schema, keys)
    return StreamJob(levels_df, forecasts_table.upsert, forecasts_table.read, folder)
