"""Base classes and helpers for models fitted separately to each daily series.

Fitting aggregates each series into one row of parameters. Prediction joins to that row and evaluates an expression.
"""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator, Model
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    col,
    count,
    date_from_unix_date,
    datediff,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from shelfcast.features.stage import Stage
from shelfcast.functions.dates import step_number
from shelfcast.operators.columns import alias_columns
from shelfcast.operators.grids import extend
from shelfcast.operators.histories import days_and_values, history
from shelfcast.series import Series
from shelfcast.session import register_pickle_by_value
from shelfcast.sources.folders import materialize

WEEK = 7
# Default minimum number of observations for automatic model selection.
MIN_SEARCH_OBSERVATIONS = 30
# Batch size: large enough to vectorize across series, and small enough for their states to fit in the CPU cache.
SERIES_PER_CALL = 256

Kernel = Callable[[list[np.ndarray]], list[dict]]
GapFiller = Callable[[np.ndarray, np.ndarray], np.ndarray]


@dataclass(eq=False)
class SeriesModel(Stage, Model):
    """Base class for fitted per-series models.

    ``fits`` holds the keys of each series and a ``fit`` struct of its parameters, including its ``last`` training day.
    A series without a fit gets a null prediction.
    """

    series: Series
    fits: DataFrame

    def explain(self, rows: DataFrame) -> DataFrame:
        """Add each row's ``prediction`` and the ``fit`` that produced it."""
        return self.series.join(rows, self.fits_for(rows)).select(
            *rows.columns, self._own_prediction, "fit"
        )

    def forecast(self, horizon: str) -> DataFrame:
        """Return ``prediction``, ``step_no`` and ``fit`` for each day after a series ends, through ``horizon``."""
        origins_df = self._fits_through(horizon).withColumn(
            self.series.time, col("fit.last")
        )
        return extend(origins_df, self.series, horizon).select(
            *self.series.point, "step_no", self._own_prediction, "fit"
        )

    def fits_for(self, rows: DataFrame) -> DataFrame:
        """Return the fits with any precomputed per-series values needed to predict ``rows``."""
        return self.fits

    @abstractmethod
    def prediction(self, fit: Column, time: Column) -> Column:
        """Return the prediction expression for a given day, using a ``fit`` from ``fits_for``."""

    @property
    def cycle(self) -> int | None:
        """The period in days after which every fit's predictions repeat, or None if they are not periodic."""
        return None

    def stored(self) -> Self:
        """Return a copy of the model with its fits materialized for reuse."""
        return replace(self, fits=materialize(self.fits, "fits"))

    def _transform(self, rows: DataFrame) -> DataFrame:
        return self.explain(rows).select(*rows.columns, "prediction")

    def _fits_through(self, horizon: str) -> DataFrame:
        """Return the fits with any precomputed per-series values needed to forecast through ``horizon``."""
        return self.fits

    @property
    def _own_prediction(self) -> Column:
        return self.prediction(col("fit"), col(self.series.time)).alias("prediction")


@dataclass(eq=False)
class FrequencyAdapter(Stage, Estimator):
    """Adapt a daily per-series ``estimator`` to a panel with a different time ``step``, such as an hour or a month."""

    estimator: Estimator
    step: str

    def as_days(self, rows: DataFrame) -> DataFrame:
        """Map each time step to one synthetic day, keeping the original time in ``_time``."""
        time_col = self.estimator.series.time
        synthetic_date = date_from_unix_date(
            step_number(col(time_col), self.step).cast("int")
        )
        return rows.withColumns({"_time": col(time_col), time_col: synthetic_date})

    def _fit(self, train_df: DataFrame) -> FrequencyAdapterModel:
        return FrequencyAdapterModel(self, self.estimator.fit(self.as_days(train_df)))


@dataclass(eq=False)
class FrequencyAdapterModel(Stage, Model):
    """A fitted per-series model that treats each time step as one day."""

    spec: FrequencyAdapter
    model: SeriesModel

    def explain(self, rows: DataFrame) -> DataFrame:
        """Add each row's ``prediction`` and the ``fit`` that produced it."""
        predictions_df = self.model.explain(self.spec.as_days(rows))
        return predictions_df.withColumn(self.model.series.time, col("_time")).drop(
            "_time"
        )

    def _transform(self, rows: DataFrame) -> DataFrame:
        return self.explain(rows).drop("fit")


def fit_aggregates(
    train_df: DataFrame, series: Series, aggregates: Mapping[str, Column]
) -> DataFrame:
    """Build one ``fit`` struct per series with its count ``n``, ``mean``, ``last`` day and the given aggregates."""
    base_aggs = {
        "n": count(series.value),
        "mean": avg(series.value),
        "last": F.max(series.time),
    }
    return train_df.groupBy(*series.keys).agg(
        struct(*alias_columns({**base_aggs, **aggregates})).alias("fit")
    )


def days_ahead(fit: Column, time: Column) -> Column:
    """Return the number of days from the last day of ``fit`` to ``time``, or null if ``time`` is not later."""
    days = datediff(time, fit["last"])
    return when(days > 0, days)


def carried_forward(days: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Forward-fill the values onto a daily grid."""
    return np.repeat(values, np.diff(days, append=days[-1] + 1))


def is_search_eligible(series: Series, min_observations: int) -> Column:
    """Return an aggregate expression that checks if a series is non-constant and long enough for model selection."""
    return (count(series.value) >= min_observations) & (
        F.min(series.value) < F.max(series.value)
    )


def fit_recursive_models(
    train_df: DataFrame,
    series: Series,
    kernel: Kernel,
    schema: str,
    is_eligible: Column,
    fill: GapFiller = carried_forward,
) -> DataFrame:
    """Fit models that process each series sequentially and so cannot be expressed as aggregates.

    Spark aggregates each series into one row, and ``fill`` converts its days and values to an array. ``kernel`` takes
    a batch of these arrays, longest first, and returns one dictionary matching ``schema`` per series. The result is
    stored in ``fit.state``, which is null where the aggregate ``is_eligible`` is false. The fits are materialized to
    avoid recomputing them each time the model is used.
    """
    register_pickle_by_value()
    state_type = StructType.fromDDL(schema)
    arrow_type = to_arrow_type(state_type)

    @arrow_udf(state_type)
    def fit_batch(histories: pa.Array) -> pa.Array:
        values = {
            i: fill(*days_and_values(points))
            for i, points in enumerate(histories)
            if points.is_valid
        }
        indices = sorted(values, key=lambda i: -len(values[i]))
        states = {}
        for start in range(0, len(indices), SERIES_PER_CALL):
            batch_indices = indices[start : start + SERIES_PER_CALL]
            states.update(
                zip(batch_indices, kernel([values[i] for i in batch_indices]))
            )
        return pa.array([states.get(i) for i in range(len(histories))], arrow_type)

    fits_df = fit_aggregates(
        train_df, series, {"state": when(is_eligible, history(series))}
    )
    return materialize(
        fits_df.withColumn(
            "fit", col("fit").withField("state", fit_batch("fit.state"))
        ),
        "fits",
    )


def fit_status() -> Column:
    """Return the status of a ``fit`` from ``fit_recursive_models``: ``fitted``, ``mean`` (fallback) or ``no_history``."""
    return (
        when(col("fit.state").isNotNull(), "fitted")
        .when(col("fit.n") > 0, "mean")
        .otherwise("no_history")
    )


def estimate_seasonal_pattern(values: np.ndarray, season: int) -> np.ndarray:
    """Estimate additive seasonal indices as mean deviations from a centred moving average.

    The series must have no gaps. The indices are aligned with its first ``season`` steps.
    """
    # An even-length season has no midpoint, so give both ends of the window half weight.
    weights = (
        np.ones(season) if season % 2 else np.convolve(np.ones(season), [0.5, 0.5])
    )
    midpoints = np.arange(season // 2, len(values) - season // 2)
    detrended = values[midpoints] - np.convolve(values, weights / season, "valid")
    pattern = np.bincount(midpoints % season, detrended, season) / np.bincount(
        midpoints % season, minlength=season
    )
    return pattern - pattern.mean()
